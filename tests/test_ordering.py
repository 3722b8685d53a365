"""Distributed row numbers and running sums agree with a plain sort, hot groups included."""

from __future__ import annotations

from pyspark.sql import functions as F

from chartloom.operators.ordering import global_row_number, global_running_sum, rank_within


def _rows(spark):
    # One group holds a third of the rows; scores repeat so the id tie-break matters.
    data = [(0 if i % 3 == 0 else i % 97, f"id{i:06d}", (i * 7919) % 101, i % 5) for i in range(30000)]
    return spark.createDataFrame(data, "grp int, id string, score int, v int").repartition(7), data


def test_rank_within_matches_sorted_positions(spark):
    df, data = _rows(spark)
    got = {r.id: r.rank for r in rank_within(df, "grp", [F.col("score").desc(), F.col("id")]).collect()}
    want = {}
    for g in {d[0] for d in data}:
        members = sorted((d for d in data if d[0] == g), key=lambda d: (-d[2], d[1]))
        want.update({d[1]: i + 1 for i, d in enumerate(members)})
    assert got == want


def test_global_row_number_and_running_sum(spark):
    df, data = _rows(spark)
    order = sorted(data, key=lambda d: (d[2], d[1]))
    nums = {r.id: r.n for r in global_row_number(df, [F.col("score"), F.col("id")], "n").collect()}
    assert nums == {d[1]: i + 1 for i, d in enumerate(order)}
    sums = {r.id: r.s for r in global_running_sum(df, [F.col("score"), F.col("id")], "v", "s").collect()}
    total, want = 0, {}
    for d in order:
        total += d[3]
        want[d[1]] = total
    assert sums == want
