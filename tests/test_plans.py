"""Plan checks: core jobs stay in the JVM, push filters into scans, prune columns,
and never funnel item-level rows into a single partition."""

from __future__ import annotations

import contextlib
import io

import pytest
from chartloom.sources.tables import read_table
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_credits_remove_copies_by_hashing(spark):
    from chartloom.operators import charts
    plan = _plan(charts.dated_rows(read_table(spark, data_dir("sf0.01"), "chart_entries"), *charts.CHART_COLUMNS))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_stored_rows_of_other_files_are_never_shuffled(spark):
    from chartloom.operators.reconcile import compare_with_stored
    from chartloom.sources.chart_csv import CHART_CSV_HEADER
    small = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(small)
    spark.conf.set(small, "-1")
    try:
        stored = read_table(spark, data_dir("sf0.01"), "chart_entries").select("source_file", *CHART_CSV_HEADER)
        files = spark.createDataFrame([("regional-x-weekly-2026-01-01.csv", "made up for the test")], "file_name string, content string")
        plan = _plan(compare_with_stored(files, stored))
    finally:
        spark.conf.set(small, before)
    assert "BroadcastHashJoin LeftSemi" in plan and "SortMergeJoin LeftSemi" not in plan
