"""Each text operator against plain Python on small rows. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartloom.llm import jaccard, language, lattice, line_dedup, mixing, packing, quality, rules, span_dedup, topk

SCHEMA = "doc_id long, text string, lang string, source string, score string, _key string, hash int"
RNG = random.Random(4)
WORDS = ["".join(RNG.choices("abcdefghij", k=RNG.randint(2, 8))) for _ in range(400)]


def prose(rng: random.Random, n: int) -> str:
    words = [rng.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(n)]
    return " ".join(words)


def table(spark, rows):
    """A documents table from (doc_id, text[, lang, source]), with more columns whose names operators use themselves."""
    return spark.createDataFrame([(*r, *[None] * (4 - len(r)), "mine", "k", 7) for r in rows], SCHEMA)


#: Rows that every operator must take: null and empty values, a repeated row, white space only, one very long text.
ODD = [(None, None), (1, None), (2, ""), (3, " \n\t "), (4, "short"), (4, "short"), (5, "é ß 日本 \U0001f600"),
       (None, "no id here"), (6, "word " * 60_000), (7, "x" * 200_000), (8, "\n\n\n")]


OPERATORS = {
    "line_dedup": line_dedup.remove_repeated,
    "span_dedup": span_dedup.remove_repeated,
    "rules": rules.apply_rules,
    "quality": lambda d: quality.score(d, quality.fit(d, d.where("doc_id = 4"))),
    "language": lambda d: language.identify(d, language.fit(d.withColumn("lang", F.lit("aa")))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_foreign_columns_pass(spark, name):
    docs = table(spark, ODD)
    out = OPERATORS[name](docs)
    assert out.count() == len(ODD)
    assert {r["_key"] for r in out.select("_key").collect()} == {"k"}
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_odd_rows_in_operators_with_their_own_columns(spark):
    docs = table(spark, ODD)
    groups = jaccard.similarity_groups(docs).collect()
    assert len(groups) == len(ODD)
    assert {r["component_id"] for r in groups if r["doc_id"] == 4} == {4}
    assert all(r["n_shingles"] == 0 for r in groups if r["doc_id"] in (1, 2, 3, 8))
    assert jaccard.similarity_groups(docs.limit(0)).count() == 0
    mixed = mixing.replicate(docs, mixing.repetition_rates(docs, epochs=3.0))
    assert mixed.columns == [*docs.columns, "copy"]
    assert mixing.replicate(docs.limit(0), mixing.repetition_rates(docs.limit(0))).count() == 0
    packed = packing.pack(docs, 1000)
    assert packed.agg(F.sum("n_chars")).first()[0] == sum(len(t or "") for _, t in ODD)
    assert packing.pack(docs.limit(0)).count() == 0


def test_quality_finds_bad_text_without_bad_labels(spark):
    rng = random.Random(1)
    good = [(i, prose(rng, 80)) for i in range(600)]
    bad = [(i, " ".join(rng.choice(WORDS).upper() + "!!" for _ in range(80))) for i in range(600, 800)]
    docs = table(spark, good + bad)
    model = quality.fit(docs, docs.where("doc_id < 200"), max_rows=500, steps=800)
    assert 0.6 < model.prior < 0.9
    out = {r["doc_id"]: r["predicted"] for r in quality.score(docs, model).collect()}
    assert sum(out[i] for i, _ in good) >= 590 and sum(out[i] for i, _ in bad) <= 10


def test_samples_stay_bounded_when_ids_and_texts_repeat(spark, monkeypatch):
    sizes = []
    learn, descend = language._learn, quality._descend
    monkeypatch.setattr(language, "_learn", lambda rows, *a: (sizes.append(len(rows)), learn(rows, *a))[1])
    monkeypatch.setattr(quality, "_descend", lambda p, u, *a: (sizes.append(len(p) + len(u)), descend(p, u, *a))[1])
    docs = table(spark, [(max(i - 9900, 1), f"text {max(i - 9900, 1)}", "aa") for i in range(10_000)])
    language.fit(docs, per_language=1000)
    quality.fit(docs, docs.where("doc_id < 50"), max_rows=60, steps=20)
    assert 60 <= sizes[0] <= 99 and sizes[-1] == 49 + 60


def test_equal_rows_are_spread_when_mixing(spark):
    docs = table(spark, [(1, "same", None, "a")] * 4000)
    rates = spark.createDataFrame([("a", 2.0)], "source string, rate double")
    joined = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(joined)
    spark.conf.set(joined, "false")
    try:
        out = mixing.replicate(docs, rates).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(joined, before)
    n = [r["count"] for r in out]
    assert len(n) > 1 and max(n) < 2 * min(n)


def test_prior_estimate():
    rng = np.random.default_rng(0)
    good, bad = rng.normal(3, 1, 4000), rng.normal(-3, 1, 4000)
    assert abs(quality.estimate_prior(good, np.concatenate([good[:1400], bad[:2600]])) - 0.35) < 0.05


def test_language_of_unseen_texts(spark):
    alphabets = {"aa": "abcdeé", "bb": "defghß", "cc": "ghijk日"}
    rng = random.Random(2)
    say = lambda k: " ".join("".join(rng.choices(alphabets[k], k=5)) for _ in range(30))
    docs = table(spark, [(i, say(k), k) for i, k in enumerate(list(alphabets) * 60)])
    model = language.fit(docs.where("doc_id < 120"))
    out = language.identify(docs.where("doc_id >= 120"), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in out) >= 58
    assert model.predict("12 34 ½") == ("und", 0.0) and model.predict(None) == ("und", 0.0)


def test_lattice_sums_all_segmentations():
    model = lattice.PieceModel(["▁", "a", "b", "ab", "▁a", "ba"], np.log([0.3, 0.1, 0.2, 0.15, 0.05, 0.2]), math.log(0.01))

    def brute(word):
        total = 0.0
        for cuts in itertools.product([0, 1], repeat=len(word) - 1):
            ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(word)]
            p = 1.0
            for a, b in zip([0, *ends], ends):
                piece = word[a:b]
                p *= math.exp(model.logp[model.pieces.index(piece)]) if piece in model.pieces else 0.01 * (b - a == 1)
            total += p
        return math.log(total)

    words = ["a", "ab", "abab", "bazab", "ba" * 5]
    assert np.allclose(model.word_logp(words), [brute("▁" + w) for w in words])
    long = "ab" * 60
    assert math.isclose(model.word_logp([long])[0], model._long("▁" + long)) and model.word_logp([long])[0] < -50
    # Expected counts cover every character once.
    used = model.expected(["abab"], np.array([2.0]))
    assert math.isclose(sum(n * len(p) for n, p in zip(used, [*model.pieces, "?"])), 2 * 5)


def test_long_words_count_in_full_for_the_pieces(monkeypatch):
    model = lattice.PieceModel(["▁", "a", "b", "ab", "▁a", "ba"], np.log([0.3, 0.1, 0.2, 0.15, 0.05, 0.2]), math.log(0.01))
    used = model.expected(["abbaz" * 40], np.array([3.0]))
    assert math.isclose(sum(n * len(p) for n, p in zip(used, [*model.pieces, "?"])), 3 * 201)
    assert math.isclose(used[-1], 3 * 40)
    monkeypatch.setattr(lattice, "LONG_WORD", 1000)
    assert np.allclose(used, model.expected(["abbaz" * 40], np.array([3.0])))


def test_text_likelihood_of_each_document(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = [*ODD[:8], (9, "The cat the CAT"), (10, "a cat unseen")]
    docs = table(spark, rows).withColumn("train", F.coalesce(F.col("doc_id") != 10, F.lit(True)))
    model = lattice.fit(docs, path)
    for common in (0, 2, 1000):
        got = {(r["doc_id"], r["n_tokens"]): r for r in lattice.score(docs, model, common).collect()}
        counts = Counter(w for i, t in rows if i != 10 for w in [*lattice.words_of(t), None])
        share = counts.total() + len(counts) + 1
        for i, text in rows:
            words = [*lattice.words_of(text), None]
            row = got[i, len(words)]
            assert math.isclose(row["base_score"], sum(math.log10((counts[w] + 1) / share) for w in words))
            assert row["n_known"] == sum(counts[w] > 0 for w in words) and row["score"] < 0
    assert lattice.score(docs.limit(0), lattice.fit(docs.limit(0), path)).count() == 0


def test_score_sums_all_segmentations_of_a_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = [(1, "the cats sat there"), (2, "a hatter, \u65e5 too"), (3, "the the")]
    model = lattice.fit(table(spark, rows).withColumn("train", F.lit(True)), path)
    known = dict(zip(model.pieces.pieces, np.exp(model.pieces.logp)))

    def ways(text):
        """Probabilities of all ways to cut a whole text, word marks included, into pieces that don't cross one."""
        if not text:
            yield 1.0
        for n in range(1, len(text) + 1):
            if lattice.START in text[1:n]:
                break
            p = known.get(text[:n], np.exp(model.pieces.unknown) if n == 1 else 0.0)
            if p:
                yield from (p * rest for rest in ways(text[n:]))
    for r in lattice.score(table(spark, rows), model).collect():
        text = "".join(lattice.START + w for w in dict(rows)[r["doc_id"]].split())
        assert math.isclose(r["score"], math.log10(sum(ways(text))) + model.pieces.end / math.log(10), rel_tol=1e-9)


def test_rule_counts_and_verdicts(spark):
    rng = random.Random(3)
    texts = [prose(rng, 120), prose(rng, 30), "a b c a b c", "x\ny\nx\n \nx", "one # two $$ three", prose(rng, 40) * 3,
             " ".join(w + "###" for w in prose(rng, 90).split())]
    out = {r["doc_id"]: r for r in rules.apply_rules(table(spark, enumerate(texts))).collect()}
    for i, text in enumerate(texts):
        words = text.split()
        seen = Counter(zip(words, words[1:], words[2:]))
        covered = {j + k for j in range(len(words) - 2) if seen[tuple(words[j:j + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip()]
        r = out[i]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
    assert [out[i]["kept"] for i in range(7)] == [True, False, False, False, False, False, False]
    # Several rules reject the sixth text; which comes first depends on what they cost.
    assert out[6]["rejected_by"] in ("symbols", "few_letters") and out[5]["base_failed"]


def test_scripts_with_vowel_signs_pass_the_letter_rule(spark):
    rng = random.Random(11)
    hindi = "यह एक छोटी कहानी है जिसमें किसान अपने खेत में सुबह से शाम तक काम करता रहता और बच्चों को पढ़ाता भी था".split()
    texts = [" ".join(rng.choice(hindi) for _ in range(120)), " ".join(
        rng.choice(WORDS) if i % 3 else str(rng.randint(100, 99999)) for i in range(120))]
    out = {r["doc_id"]: r["rejected_by"] for r in rules.apply_rules(table(spark, enumerate(texts))).collect()}
    assert out == {0: None, 1: "few_letters"}


def test_rules_are_ordered_by_rejections_per_cost(spark):
    rows = spark.range(1000)
    order = rules.order_rules(rows, [rules.Rule("few", F.col("id") < 10), rules.Rule("most", F.col("id") < 900)])
    assert [r.name for r in order] == ["most", "few"]
    assert order[1].rejected == 0  # the first rule leaves it nothing


def test_line_groups_are_found_wherever_they_stand(spark):
    rng = random.Random(5)
    passage = "\n".join(prose(rng, 8) for _ in range(40))
    own = [prose(rng, 9) for _ in range(4)]
    docs = table(spark, [(1, f"{own[0]}\n{passage}"), (2, f"{own[1]}\n{own[2]}\n{passage}\n{own[3]}"), (3, own[0]), (4, "a\nb")])
    out = {r["doc_id"]: (r["text"], r["n_cut_lines"]) for r in line_dedup.remove_repeated(docs).collect()}
    assert out[1] == (f"{own[0]}\n{passage}", 0) and out[3] == (own[0], 0) and out[4] == ("a\nb", 0)
    assert out[2] == ("\n".join(own[1:]), 40)


def test_short_line_groups_go_and_single_lines_stay(spark):
    rows = [(1, "a\nb\nc\nd\ne"), (2, "x\nb\nc\ny\nd\nz\na\nb"), (3, "a\nb\nc\nd\ne"), (4, "q\nq\nq"), (5, "r\ns\nr\ns"),
            (6, "\n\nt"), (7, "\n\nu"), (None, "v\nw"), (8, "v\nw\nv")]
    out = {r["doc_id"]: (r["text"], r["n_cut_lines"]) for r in line_dedup.remove_repeated(table(spark, rows)).collect()}
    assert out == {1: (rows[0][1], 0), 2: ("x\ny\nd\nz", 4), 3: ("", 5), 4: ("q\nq\nq", 0), 5: ("r\ns", 2),
                   6: ("\n\nt", 0), 7: ("\n\nu", 0), None: ("v\nw", 0), 8: ("v", 2)}


def plain_line_dedup(rows):
    """Lines cut from each document: those in two neighbouring lines, not both blank, that came before without a shared line."""
    first, cut = {}, {i: set() for i, _ in rows}
    for i, text in sorted(rows):
        lines = text.split("\n")
        for k in range(len(lines) - 1):
            pair = tuple(lines[k:k + 2])
            if "".join(pair).strip():
                where = first.setdefault(pair, (i, k))
                if where[0] != i or k >= where[1] + 2:
                    cut[i] |= {k, k + 1}
    return {i: ("\n".join(x for k, x in enumerate(t.split("\n")) if k not in cut[i]), len(cut[i])) for i, t in rows}


def test_line_dedup_against_plain_search(spark):
    rng = random.Random(9)
    for kinds in (3, 12, 60):
        passages = [[f"line {rng.randrange(kinds)}" for _ in range(rng.randint(1, 14))] for _ in range(12)]
        rows = [(i, "\n".join(x for _ in range(rng.randint(1, 5)) for x in [*rng.choice(passages), *["", f"own {rng.random()}"][:rng.randint(0, 2)]]))
                for i in range(80)]
        out = {r["doc_id"]: (r["text"], r["n_cut_lines"]) for r in line_dedup.remove_repeated(table(spark, rows)).collect()}
        assert out == plain_line_dedup(rows)


def test_chunks_of_a_passage_do_not_depend_on_what_comes_before(spark):
    rng = random.Random(10)
    passage = [prose(rng, 6) for _ in range(60)]
    rows = [(0, "\n".join(passage)), (1, "\n".join(["new", *passage])), (2, "\n".join([prose(rng, 5) for _ in range(7)] + passage))]
    found = table(spark, rows).select("doc_id", F.explode(line_dedup.chunks(F.split("text", "\n"))).alias("c")).select("doc_id", "c.*").collect()
    texts = [{tuple(rows[i][1].split("\n")[r["start"]:r["start"] + r["n"]]) for r in found if r["doc_id"] == i} for i in range(3)]
    assert len(texts[0] & texts[1] & texts[2]) >= len(texts[0]) - 2 >= 5


def test_repeated_passages_go_and_first_ones_stay(spark):
    rng = random.Random(6)
    passage, a, b = prose(rng, 72), prose(rng, 45), prose(rng, 45)
    docs = table(spark, [(1, f"{a} {passage}"), (2, f"{passage}\n{b}"), (3, f"{b[:50]}. {passage} {a}"), (4, passage)])
    out = {r["doc_id"]: r["text"] for r in span_dedup.remove_repeated(docs).collect()}
    assert out == {1: f"{a} {passage}", 2: b, 3: f"{b[:50]}. ", 4: ""}


def test_short_sentences_and_brute_force_agree(spark):
    rng = random.Random(21)
    known = [" ".join(rng.choices(WORDS, k=rng.choice([1, 2, 3, 5, 9, 14]))) + "." for _ in range(30)]
    texts = []
    for _ in range(40):
        text = []
        while len(text) < 12:
            at = rng.randrange(28)
            text += known[at:at + rng.randint(1, 6)] if rng.random() < 0.5 else [prose(rng, 8).replace(".", "") + "."]
        texts.append(text)

    def passage(run):
        n = [len(x.split()) for x in run]
        return len(run) >= 2 and sum(n) >= 20 or sum(x >= 3 for x in n) >= 3
    seen, want = set(), {}
    for i, text in enumerate(texts):
        gone = set()
        for a, b in itertools.combinations(range(len(text) + 1), 2):
            run = tuple(text[a:b])
            if passage(run):
                if run in seen:
                    gone.update(range(a, b))
                seen.add(run)
        want[i] = " ".join(x for j, x in enumerate(text) if j not in gone)
    docs = table(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])
    got = {r["doc_id"]: r["text"].strip() for r in span_dedup.remove_repeated(docs).collect()}
    assert got == want and sum(map(len, want.values())) < 0.8 * sum(len(" ".join(t)) for t in texts)


def test_initials_and_list_numbers_are_no_passage(spark):
    rows = [(i, f"J. R. R. {prose(random.Random(i), 8)}. 1. 2. 3. {prose(random.Random(-i), 8)}.") for i in range(1, 9)]
    assert {r["doc_id"]: r["text"] for r in span_dedup.remove_repeated(table(spark, rows)).collect()} == dict(rows)


def test_repeated_passages_go_in_any_script_and_without_full_stops(spark):
    rng = random.Random(12)
    say = lambda first, n: "".join(chr(first + rng.randrange(80)) for _ in range(n))
    chinese = "".join(say(0x4E00, 15) + "。" for _ in range(6))
    thai = "".join(chr(0x0E01 + rng.randrange(46)) for _ in range(150))
    notice = prose(rng, 60).replace(".", "")
    single = prose(rng, 25).replace(".", "")
    rows = [(1, f"{say(0x5000, 9)}。{chinese}"), (2, f"{chinese}{say(0x6000, 9)}。"), (3, f"one\n{thai}"), (4, f"{thai}\ntwo"),
            (5, f"Three. {notice}. Four."), (6, f"Five. {notice}. Six."), (7, single), (8, single)]
    out = {r["doc_id"]: r["text"] for r in span_dedup.remove_repeated(table(spark, rows)).collect()}
    assert all(out[i] == rows[i - 1][1] for i in (1, 3, 5, 7))
    assert [out[i] for i in (2, 4, 6, 8)] == [rows[1][1][-10:], "two", "Five. Six.", ""]


def test_poisson_rates_are_met(spark):
    docs = table(spark, [(i, f"t{i}", None, "big" if i % 3 else None) for i in range(6000)])
    rates = spark.createDataFrame([("big", 0.5), (None, 2.5)], "source string, rate double")
    out = mixing.replicate(docs, rates).groupBy("source").agg(
        F.count("*").alias("n"), F.countDistinct("doc_id").alias("docs")).collect()
    n = {r["source"]: (r["n"], r["docs"]) for r in out}
    assert abs(n["big"][0] - 2000) < 180 and abs(n["big"][1] - 4000 * (1 - math.exp(-0.5))) < 160
    assert abs(n[None][0] - 5000) < 280 and abs(n[None][1] - 2000 * (1 - math.exp(-2.5))) < 80
    share = mixing.repetition_rates(docs, weights={"big": 1, None: 3}).collect()
    chars = {None: sum(len(f"t{i}") for i in range(0, 6000, 3)), "big": sum(len(f"t{i}") for i in range(6000) if i % 3)}
    text = {r["source"]: r["rate"] * chars[r["source"]] for r in share}
    assert abs(text[None] / text["big"] - 3) < 0.01 and abs(sum(text.values()) / sum(chars.values()) - 1) < 0.01


def test_packing_gives_texts_back_and_keeps_conflicts_apart(spark):
    rng = random.Random(7)
    rows = [(i, prose(rng, rng.randint(1, 300)), None, f"s{rng.randint(0, 9)}") for i in range(500)] + [
        (1000 + i, "the same text", None, f"s{i % 10}") for i in range(60)]
    out = packing.pack(table(spark, rows), 1200, shard_rows=200).collect()
    bins, docs = defaultdict(list), defaultdict(list)
    for r in out:
        bins[r["bin_id"]].append(r)
        docs[r["doc_id"]].append((r["start"], r["text"]))
    assert {i: "".join(t for _, t in sorted(x)) for i, x in docs.items()} == {r[0]: r[1] for r in rows}
    for held in bins.values():
        assert sum(r["n_chars"] for r in held) <= 1200 and sorted(r["slot"] for r in held) == list(range(len(held)))
        assert len({r["source"] for r in held}) == len(held) == len({r["text"] for r in held})


def test_best_fit_takes_the_tightest_compatible_sequence():
    # Sequences after the first three pieces have room 1, 3 and 4; the fourth piece conflicts with the tightest fit.
    assert packing.best_fit([9, 7, 6, 3], ["a", "b", "c", "b"], [1, 2, 3, 4], 10)[3] == 2


@pytest.mark.parametrize("spread", [1, 40])
def test_top_k_equals_brute_force(spark, spread):
    rng = np.random.default_rng(8)
    x = np.repeat(rng.integers(-500, 500, (60, 8)), 10, 0) * (spread > 1) + rng.integers(-spread, spread + 1, (600, 8))
    x[100:200] = x[100]  # a vector with many copies
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    odd = [(None, [1] * 8), (9000, None), (9001, [1, None] + [1] * 6), (9002, []), (9003, [5, 5])]
    data = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    got = defaultdict(list)
    for r in topk.top_k(data, data.where("vec_id % 50 = 0 or vec_id > 8000"), 7).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((-r["score"], r["vec_id"]))
    assert got == {q: sorted((-int(x[q] @ x[i]), i) for i in range(600) if i != q)[:7] for q in range(0, 600, 50)}


def test_top_k_skips_far_groups():
    rng = np.random.default_rng(9)
    x = np.repeat(rng.integers(-5000, 5000, (30, 8)), 200, 0) + rng.integers(-3, 4, (6000, 8))
    search = topk.Search(np.array([0]), x[:1], 5)
    compared = []
    search._compare = lambda q, d, f=search._compare: (compared.append(len(d)), f(q, d))
    search.add(np.arange(6000), x)
    assert sum(compared) < 2000


@pytest.mark.parametrize(("size", "percent", "exact"), [(3, 90, True), (5, 80, True), (5, 80, False)])
def test_similarity_groups_equal_brute_force(spark, size, percent, exact):
    rng = random.Random(10)
    rows = []
    for base in range(60):
        words = prose(rng, rng.choice([4, 12, 40, 150, 400])).split()
        for _ in range(6):
            edited = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 45))):
                edited[rng.randrange(len(edited))] = rng.choice(WORDS)
            rows.append((len(rows), " ".join(edited).title()))
    found = jaccard.similarity_groups(table(spark, rows), size, percent, exact)
    got = {r["doc_id"]: r["component_id"] for r in found.collect()}

    def shingle(text):
        w = text.lower().split()
        return {tuple(w[i:i + size]) for i in range(max(len(w) - size + 1, 1))}

    sets, top = [shingle(t) for _, t in rows], list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and top[a] != top[b]:
            low, high = sorted((top[a], top[b]))
            top = [low if t == high else t for t in top]
    assert got == dict(enumerate(top)) and len(set(top)) < len(rows)


@pytest.mark.parametrize("percent", [60, 80, 90, 97])
def test_sets_right_at_the_threshold_share_a_part(percent):
    rng = np.random.default_rng(percent)
    for n in [*range(1, 120), 700, 5000]:
        whole = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
        less = rng.permutation(whole)[:-(-n * percent // 100)]
        added = rng.integers(0, 1 << 63, max(100 * len(less) // percent - n, 0)).astype(np.uint64)
        other = np.unique(np.concatenate([less, added]))
        assert 100 * len(less) >= percent * len(np.union1d(whole, other))
        assert len(np.intersect1d(jaccard.part_keys(whole, percent), jaccard.part_keys(other, percent)))


def test_sets_with_empty_parts_are_dealt_again(monkeypatch):
    monkeypatch.setattr(jaccard, "DEALS", 2)
    rng = np.random.default_rng(1)
    for n in range(20, 200):
        whole = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
        half = whole[:-(-n // 2)]
        assert len(np.intersect1d(jaccard.part_keys(whole, 50), jaccard.part_keys(half, 50)))
