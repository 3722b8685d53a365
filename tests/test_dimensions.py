"""Stored dimensions on small rows made up for the tests."""

from __future__ import annotations

import itertools

from chartloom.operators.dimensions import newest_tracks
from chartloom.plans.dimensions import FULL_EVERY, read_versions, upsert, upsert_history
from chartloom.session import complete_versions

SCHEMA = "artist_id string, time int, popularity int, followers long"


def test_history_does_not_depend_on_the_order_of_arrival(spark, tmp_path):
    seen = [("a", 1, 50, 10), ("a", 3, 60, 10), ("a", 5, 50, 10)]
    want = [("a", 1, 3, 50, 10, False), ("a", 3, 5, 60, 10, False), ("a", 5, None, 50, 10, True)]
    for k, order in enumerate(itertools.permutations(seen)):
        for batch in (order[:2], order[2:], order[:1]):
            out = upsert_history(spark, str(tmp_path / str(k)), spark.createDataFrame(batch, SCHEMA))
        assert sorted(map(tuple, out.collect()), key=lambda r: r[1]) == want


def test_equal_observations_in_a_row_are_one_interval(spark, tmp_path):
    rows = [("a", 1, None, None), ("a", 2, None, None), ("a", 3, 7, None), ("b", 2, 7, 1)]
    out = upsert_history(spark, str(tmp_path), spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in out} == {("a", 1, 3, None, None, False), ("a", 3, None, 7, None, True),
                                       ("b", 2, None, 7, 1, True)}


def test_one_observation_counts_for_a_time(spark, tmp_path):
    rows = [("a", 1, 50, 10), ("a", 1, None, 12), ("a", 1, 3, 12), ("a", 1, 99, None)]
    for part in (rows[1:], rows[:1]):
        out = upsert_history(spark, str(tmp_path), spark.createDataFrame(part, SCHEMA)).collect()
    assert [tuple(r) for r in out] == [("a", 1, None, 3, 12, True)]


def test_a_small_update_is_a_small_write(spark, tmp_path):
    store, schema = str(tmp_path), "id string, name string, updated_at int, source string, request_key string"

    def update(*rows):
        return {r["id"]: r["name"] for r in upsert(spark, store, spark.createDataFrame(rows, schema), newest_tracks).collect()}
    many = [(str(i), "old", 1, "catalog", None) for i in range(500)]
    want = update(*many)
    for n in range(2, FULL_EVERY + 3):
        want["7"] = f"new {n}"
        assert update(("7", f"new {n}", n, "lookup", "k"), ("8", "older", 0, "lookup", "k")) == want
        assert spark.read.parquet(f"{store}/version={n}").count() == (500 if n % FULL_EVERY == 1 else 1)
    assert update(*many) == want and complete_versions(spark, store)[-1] == FULL_EVERY + 2
    assert read_versions(spark, store).count() == 501
