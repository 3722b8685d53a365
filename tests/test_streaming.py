"""Streams stopped and restarted part-way give the batch result; sinks are idempotent."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from chartloom.operators import dimensions
from chartloom.sources.chart_csv import read_download_folder
from chartloom.sources.tables import read_table
from chartloom.streaming import ingest, outcomes
from tests.conftest import canon, data_dir, duck

SF = "sf0.01"


def _landing(spark, table, order_col, parts=4):
    """Split a landed table into files that land one after another (oldest first)."""
    src = read_table(spark, data_dir(SF), table)
    land = tempfile.mkdtemp(prefix="chartloom-landing-")
    ordered = src.withColumn("_b", F.ntile(parts).over(Window.orderBy(order_col)))
    for b in range(1, parts + 1):
        ordered.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{land}/part={b:02d}")
    return land, src.schema


def test_ingest_stream_reads_a_download_folder_once(spark):
    folder = tempfile.mkdtemp(prefix="chartloom-inbox-")
    rows = duck(SF).sql("SELECT file_name, content FROM inbox_files").fetchall()
    for name, content in rows:
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(content)
    out, ckpt = tempfile.mkdtemp(prefix="chartloom-out-"), tempfile.mkdtemp(prefix="chartloom-ckpt-")
    for _ in range(2):
        ingest.ingest_chart_stream(read_download_folder(spark, folder, streaming=True), out, ckpt)
    got = ingest.read_ingested(spark, out)
    n_lines = sum(len([x for x in c.split("\r\n")[1:] if x]) for n, c in rows if n.endswith(".csv"))
    assert got.count() == n_lines
    assert got.select("source_file").distinct().count() == len([n for n, _ in rows if n.endswith(".csv")])


def test_dimension_batches_in_time_order_equal_one_merge(spark):
    d = data_dir(SF)
    ups = dimensions.track_updates(read_table(spark, d, "catalog_tracks"), read_table(spark, d, "api_responses"))
    cut = ups.agg(F.percentile_approx("updated_at", 0.5)).first()[0]
    step = dimensions.merge_tracks(dimensions.merge_tracks(None, ups.where(F.col("updated_at") <= cut)),
                                   ups.where(F.col("updated_at") > cut))
    once = dimensions.merge_tracks(None, ups)
    assert canon(step.collect()) == canon(once.collect())
    again = dimensions.merge_tracks(once, ups)
    assert canon(again.collect()) == canon(once.collect())


def test_csv_folder_reader_agrees_with_text_parsing(spark):
    from chartloom.sources.chart_csv import parse_chart_files, read_chart_csv_folder
    folder = tempfile.mkdtemp(prefix="chartloom-inbox-")
    rows = duck(SF).sql("SELECT file_name, content FROM inbox_files").fetchall()
    for name, content in rows:
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(content)
    direct, _ = read_chart_csv_folder(spark, folder)
    via_text, _ = parse_chart_files(read_download_folder(spark, folder).where(F.col("file_name").endswith(".csv")))
    assert canon(direct.collect()) == canon(via_text.collect())
    assert direct.count() > 0


def test_late_attempts_change_only_their_call(spark, tmp_path):
    """Attempts, made up for the test, land in every possible split of three batches and give the same outcomes."""
    minute = lambda m: datetime(2026, 1, 1, 0, m)
    landed = [("tracks", "a", 1, 1, 429, minute(1)), ("tracks", "a", 1, 2, 200, minute(2)),  # retried, then found
              ("tracks", "a", 1, 1, 404, minute(5)), ("tracks", "a", 1, 2, 200, minute(6)),  # decided by its first attempt
              ("search", "a", 1, 2, 200, minute(1)),  # its first attempt never landed
              ("search", "b", 1, 1, None, minute(3)), ("search", "b", 1, 2, None, minute(3))]
    schema = "endpoint string, request_key string, page_no int, attempt int, status int, received_at timestamp"
    want = {("tracks", "a", minute(1), "ok", 2, 200, 2), ("tracks", "a", minute(5), "not_found", 1, 404, 1),
            ("search", "b", minute(3), "exhausted", None, None, 2)}
    for k, order in enumerate(([0, 1, 2], [2, 1, 0])):
        where = str(tmp_path / str(k))
        for part in order:
            spark.createDataFrame(landed[part::3] + landed[:1], schema).coalesce(1).write.mode("append").parquet(where + "/in")
            outcomes.outcome_stream(spark.readStream.schema(schema).parquet(where + "/in"), where + "/log", where + "/ckpt")
        got = outcomes.current_outcomes(spark, where + "/log").drop("page_no")
        assert {tuple(r) for r in got.collect()} == want
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass").endswith("HDFSBackedStateStoreProvider")


def test_outcomes_are_decided_without_python_and_logged_when_they_change(spark, tmp_path):
    """Attempts are made up for the test: the second batch decides one call otherwise, adds one and repeats one."""
    minute = lambda m: datetime(2026, 1, 1, 0, m)
    schema = "endpoint string, request_key string, page_no int, attempt int, status int, received_at timestamp"
    first = [("tracks", "a", 1, 1, 429, minute(1)), ("tracks", "a", 1, 1, 200, minute(5)), ("tracks", "b", 1, 1, 200, minute(1))]
    second = [("tracks", "a", 1, 2, 200, minute(2)), ("tracks", "c", 1, 1, 404, minute(3)), first[2]]
    land, log, ckpt = (str(tmp_path / d) for d in ("in", "log", "ckpt"))
    for rows in (first, second):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(land)
        outcomes.outcome_stream(spark.readStream.schema(schema).parquet(land), log, ckpt)
    logged = spark.read.schema(outcomes.LOG_SCHEMA).parquet(log).select("version", "request_key", "started_at", "outcome").collect()
    versions = sorted({r["version"] for r in logged})
    assert len(versions) == 2
    assert {tuple(r)[1:] for r in logged if r["version"] == versions[0]} == {
        ("a", minute(1), "exhausted"), ("a", minute(5), "ok"), ("b", minute(1), "ok")}
    assert {tuple(r)[1:] for r in logged if r["version"] == versions[1]} == {("a", minute(1), "ok"), ("c", minute(3), "not_found")}
    kept = {r["operatorName"] for r in spark.read.format("state-metadata").load(ckpt).select("operatorName").collect()}
    assert kept == {"stateStoreSave"}
