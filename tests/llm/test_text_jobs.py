"""The jobs over landed tables, and the stages of the corpus pipeline, on small tables made up for the tests."""

from __future__ import annotations

import random
import zlib

import pytest

import corpus_pipeline
from chartloom.llm import jobs

NAN, INF = float("nan"), float("inf")
VOCABULARY = ["river", "stone", "morning", "letter", "window", "garden", "answer", "winter", "table", "music", "paper", "road"]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, _key string, copy int, predicted string"


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(VOCABULARY)}{rng.randint(0, 30)}" + "." * (i % 9 == 8) for i in range(n))


def documents(spark, rows):
    """Rows (doc_id, text, source) as a documents table with more columns, named like some that operators add."""
    return spark.createDataFrame([(i, t, "aa", s, len(t or ""), "k", 7, "p") for i, t, s in rows], DOCUMENTS)


def held_out(doc_id: int | None, folds: int, which: int) -> bool:
    return zlib.crc32(str("" if doc_id is None else doc_id).encode()) % folds == which


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """A data folder with 200 documents, every fourth of them shouted and of bad quality."""
    folder = str(tmp_path_factory.mktemp("landed"))
    rows = [(i, prose(i) if i % 4 else prose(i).upper().replace(" ", "!! "), f"s{i % 3}") for i in range(200)]
    documents(spark, [*rows, (None, None, None), (200, "", None), (201, "12 34", None)]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet")
    rng = random.Random(5)
    vectors = [(i, [rng.uniform(-1, 1) for _ in range(4)]) for i in range(250)]
    odd = [(300, None), (301, [1.0, None, 1.0, 1.0]), (400, [NAN, 9.0, 9.0, 9.0]), (401, [INF, 9.0, 9.0, 9.0])]
    spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def test_quality_job_marks_the_fifth_it_did_not_learn_from(spark, landed):
    out = jobs.quality_scores(spark, landed).collect()
    assert len(out) == 203 and all(r["held_out"] == held_out(r["doc_id"], 5, 0) for r in out)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in out)
    fresh = [r for r in out if r["held_out"] and r["doc_id"] is not None and r["doc_id"] < 200]
    assert sum(r["predicted"] == (r["doc_id"] % 4 > 0) for r in fresh) >= 0.9 * len(fresh)


def test_language_job_marks_the_quarter_it_did_not_learn_from(spark, landed):
    out = jobs.document_languages(spark, landed).collect()
    assert len(out) == 203 and all(r["held_out"] == held_out(r["doc_id"], 4, 2) for r in out)
    assert {r["doc_id"] for r in out if r["lang_pred"] == "und"} == {None, 200, 201}


def test_verdict_job_has_no_column_that_depends_on_measured_times(spark, landed):
    out = jobs.rule_verdicts(spark, landed)
    assert {"doc_id", "n_words", "base_failed", "kept"} <= set(out.columns) and "rejected_by" not in out.columns


def test_vectors_with_missing_or_infinite_parts_take_no_part_in_a_search(spark, landed):
    import numpy as np
    rows = {r["vec_id"]: np.floor(1024 * np.array(r["embedding"], np.float64)).astype(int)
            for r in spark.read.parquet(f"{landed}/embeddings.parquet").where("vec_id < 250").collect()}
    want = {(q, rank, i, -s) for q in (0, 100, 200) for rank, (s, i) in enumerate(
        sorted((-int(rows[q] @ rows[i]), i) for i in rows if i != q)[:10], 1)}
    out = jobs.nearest_embeddings(spark, landed).select("query_id", "rank", "vec_id", "score").collect()
    assert {tuple(r) for r in out} == want


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_takes_odd_rows_and_empty_tables(spark, landed, name, stage):
    docs = documents(spark, [(None, None, None), (None, prose(1), "a"), (1, None, "a"), (2, "", "b"), (3, " \n", None),
                             (4, prose(4), "a"), (4, prose(4), "a"), (5, "word " * 30_000, "b")])
    for table in (docs, docs.limit(0)):
        out = stage(spark, table, landed)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert out.schema.simpleString() == docs.schema.simpleString()
            assert {tuple(r) for r in out.select("_key", "copy", "predicted").collect()} <= {("k", 7, "p")}
        assert bool(out.count()) <= bool(table.count())


def test_stages_drop_what_they_should_and_keep_the_rest(spark, landed):
    stages = dict(corpus_pipeline.STAGES)
    docs = spark.read.parquet(f"{landed}/documents.parquet")
    good = {r["doc_id"] for r in stages["quality classifier"](spark, docs, landed).collect()}
    assert sum((i in good) == (i % 4 > 0) for i in range(200)) >= 180

    notice = "\n".join(prose(i, 12) for i in range(3))
    lines = documents(spark, [(1, f"{prose(11)}\n{notice}", "a"), (2, f"{notice}\n{prose(12)}", "a"), (3, notice, "a")])
    left = {r["doc_id"]: (r["text"].strip(), r["n_chars"] == len(r["text"])) for r in stages["line dedup"](spark, lines, landed).collect()}
    assert left == {1: (f"{prose(11)}\n{notice}", True), 2: (prose(12), True)}

    near = prose(20, 200)
    copies = documents(spark, [(7, near, "a"), (5, near.replace("river", "brook", 1), "b"), (9, near, "a"), (8, prose(21), "a")])
    assert {r["doc_id"] for r in stages["n-gram jaccard join"](spark, copies, landed).collect()} == {5, 8}
