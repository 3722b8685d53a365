"""Neighbour search, components and per-date output on small rows made up for the tests."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from chartloom.operators import similarity
from chartloom.operators.graph import connected_components
from tests.test_plans import _plan

VECTORS = "id string, v0 double, v1 double, v2 double, v3 double, v4 double, v5 double, v6 double"


def test_vectors_on_a_line_all_have_ten_neighbours(spark):
    rows = [(f"t{i:02}", *[i / 24] * 7) for i in range(24)] + [(f"u{i:02}", *[0.5] * 7) for i in range(15)]
    out = similarity.exact_neighbors(spark.createDataFrame(rows, VECTORS)).collect()
    got = {i: [] for i, *_ in rows}
    for r in sorted(out, key=lambda r: r["neighbor_rank"]):
        got[r["track_id"]].append(r["neighbor_id"])
    place = {r[0]: r[1] for r in rows}
    for i in place:
        # Rounded, as different orders of summing give distances that differ in their last bits.
        best = sorted((round(abs(place[i] - place[j]), 9), j) for j in place if j != i)[:10]
        assert len(got[i]) == 10 and sorted(round(abs(place[i] - place[j]), 9) for j in got[i]) == [d for d, _ in best]


def test_exact_search_across_many_leaves(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.integers(0, 4, (300, 7)) / 4, rng.random((200, 7)).round(2), np.full((14, 7), 0.25), np.full((1, 7), 9.0)])
    ids = [f"t{i:03}" for i in range(len(x))]
    vecs = spark.createDataFrame([(i, *v.tolist()) for i, v in zip(ids, x)], VECTORS)
    got = {i: [] for i in ids}
    for r in sorted(similarity.exact_neighbors(vecs, leaf=20).collect(), key=lambda r: r["neighbor_rank"]):
        got[r["track_id"]].append(r["neighbor_id"])
    for i, own in enumerate(x):
        squares = sum((own[c] - x[:, c]) ** 2 for c in range(7))
        best = sorted((d, j) for d, j in zip(np.sqrt(squares), ids) if j != ids[i])[:10]
        assert got[ids[i]] == [j for _, j in best]


def test_neighbours_are_chosen_before_the_shuffle(spark):
    vecs = spark.createDataFrame([(f"t{i:02}", *[i / 40] * 7) for i in range(40)], VECTORS)
    for search in (similarity.exact_neighbors, similarity.approx_neighbors):
        plan = _plan(search(vecs))
        assert "FlatMapCoGroupsInArrow" in plan and "Window" not in plan


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(500).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    pair = spark.createDataFrame([(900, 800), (7000, 7000)], "src long, dst long")
    out = {r["node"]: r["label"] for r in connected_components(chain.unionByName(pair)).collect()}
    assert out == {**{i: 0 for i in range(501)}, 800: 800, 900: 800}


def test_leaves_of_a_region_are_searched_together(spark):
    x = np.random.default_rng(5).integers(0, 30, (500, 7)) / 30
    tree = similarity._tree(x, 4, np.eye(7))
    leaves = np.unique(tree.leaf_of(x))
    assert 32 <= len(np.unique(tree.region[leaves])) < len(leaves) / 2
    ids = [f"t{i:03}" for i in range(len(x))]
    out = similarity.exact_neighbors(spark.createDataFrame([(i, *v.tolist()) for i, v in zip(ids, x)], VECTORS), leaf=4).collect()
    got = {(r["track_id"], r["neighbor_rank"]): r["neighbor_id"] for r in out}
    for i, own in enumerate(x):
        squares = sum((own[c] - x[:, c]) ** 2 for c in range(7))
        best = sorted((d, j) for d, j in zip(np.sqrt(squares), ids) if j != ids[i])[:10]
        assert [got[ids[i], rank] for rank in range(1, 11)] == [j for _, j in best]
