"""Exact top-k search by inner product with cover trees over queries and data.

Vectors are grouped in a tree whose every node has a centre and a covering
radius: no vector below it is farther from the centre. With one such tree over
the queries and one over the data, a single bound holds for all pairs below two
nodes, and a pair of nodes is skipped when that bound can't beat the worst kth
score among the node's queries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.llm.common import python_ready

LEAF = 128
#: Vectors of one tree, and of one task.
TREE_ROWS, TASK_ROWS, QUERY_ROWS = 8192, 32_768, 2048


@dataclass
class Node:
    """A cover-tree node: the rows below it, their centre and the distance of the farthest."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(x: np.ndarray, rows: np.ndarray | None = None, leaf: int = LEAF) -> Node:
    """A cover tree over the rows of ``x``. Centres on a level are farther apart than its covering radius.

    A node stays whole when its vectors lie so evenly that a smaller radius
    would split nearly all of them off: bounds can't skip any of those.
    """
    rows = np.arange(len(x)) if rows is None else rows
    own = x[rows]
    gaps = np.linalg.norm(own - own[np.argmin(np.linalg.norm(own - own.mean(0), axis=1))], axis=1)
    node = Node(rows, own[np.argmin(gaps)], float(gaps.max()))
    if len(rows) <= leaf or node.radius == 0:
        return node
    left, parts = np.arange(len(rows)), []
    while len(left):
        near = np.linalg.norm(own[left] - own[left[0]], axis=1) <= node.radius / 1.5
        parts.append(left[near])
        left = left[~near]
        if len(parts) > 8 + len(rows) // leaf:
            return node
    node.children = [cover_tree(x, rows[p], leaf) for p in parts]
    return node


class Search:
    """The k best data rows of each query so far, over one tree of data after another."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.x, self.k = query_ids, queries, k
        self.near = queries.astype(np.float64)
        self.tree = cover_tree(self.near)
        self.best = np.full((len(queries), k), np.iinfo(np.int64).min)
        self.who = np.full((len(queries), k), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, x: np.ndarray) -> None:
        """Search a block of data vectors, building a tree over it."""
        near = x.astype(np.float64)
        # Products stay exact in floating point as long as no sum can reach 2^53; that is the fast way.
        peak = max(np.abs(self.near).max(initial=0), 1) * max(np.abs(near).max(initial=0), 1) * near.shape[1]
        self.data_ids, self.data = ids, near if peak < 2**53 else x
        self.queries = self.near if peak < 2**53 else self.x
        self._visit(self.tree, cover_tree(near))

    def _bound(self, q: Node, d: Node) -> float:
        """No query below ``q`` has a higher product with any vector below ``d``."""
        size = np.linalg.norm(q.centre)
        top = q.centre @ d.centre + size * d.radius + np.linalg.norm(d.centre) * q.radius + q.radius * d.radius
        return top + 1e-9 * (abs(top) + size * np.linalg.norm(d.centre)) + 1e-6

    def _visit(self, q: Node, d: Node) -> None:
        if self._bound(q, d) < self.best[q.rows, -1].min():
            return
        if not q.children and not d.children:
            self._compare(q.rows, d.rows)
        elif d.children and (not q.children or d.radius >= q.radius):
            for child in sorted(d.children, key=lambda c: -self._bound(q, c)):
                self._visit(q, child)
        else:
            for child in q.children:
                self._visit(child, d)

    def _compare(self, q: np.ndarray, d: np.ndarray) -> None:
        scores = (self.queries[q] @ self.data[d].T).astype(np.int64)
        scores[self.ids[q][:, None] == self.data_ids[d]] = np.iinfo(np.int64).min
        floor = self.best[q, -1]
        if len(d) > self.k:
            floor = np.maximum(floor, np.partition(scores, len(d) - self.k, axis=1)[:, len(d) - self.k])
        row, col = np.nonzero((scores >= floor[:, None]) & (scores > np.iinfo(np.int64).min))
        if not len(row):
            return
        hit = np.unique(row)
        rows = np.concatenate([row, np.repeat(hit, self.k)])
        score = np.concatenate([scores[row, col], self.best[q[hit]].ravel()])
        who = np.concatenate([self.data_ids[d[col]], self.who[q[hit]].ravel()])
        order = np.lexsort((who, -score.astype(np.float64), rows)) if np.abs(scores).max() < 2**53 else np.array(
            sorted(range(len(rows)), key=lambda i: (rows[i], -int(score[i]), who[i])))
        first = np.searchsorted(rows[order], hit)
        take = order[first[:, None] + np.arange(self.k)]
        self.best[q[hit]], self.who[q[hit]] = score[take], who[take]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of each of ``queries`` with the other rows of ``vectors``.

    Both have a whole-number ``vec_id`` and ``vector``, an array of longs.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id, and a query with fewer partners has fewer rows. A row is not its
    own partner, nor is another with the same id. Null ids and vectors, and
    vectors that hold nulls, take no part. Vectors of different lengths don't
    meet. Rows that repeat an id and a vector count once.

    Blocks of queries meet blocks of data, each pair in a task of its own.
    """
    spark = vectors.sparkSession
    python_ready(spark)
    usable = lambda df: df.select("vec_id", "vector", F.size("vector").alias("dims")).where(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda v: v.isNull())).distinct()
    data, asked = usable(vectors), usable(queries)
    n_data = max(-(-vectors.count() // TASK_ROWS), 2 * spark.sparkContext.defaultParallelism)
    n_asked = max(-(-queries.count() // QUERY_ROWS), 1)
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    data = data.withColumn("block", deal(n_data)).withColumn("part", each(n_asked))
    asked = asked.withColumn("part", deal(n_asked)).withColumn("block", each(n_data))

    def matrix(table):
        order = np.argsort(np.array(table.column("vec_id")), kind="stable")
        flat = np.array(table.column("vector").combine_chunks().flatten(), np.int64)
        return np.array(table.column("vec_id"), np.int64)[order], flat.reshape(len(order), -1)[order]

    def search(q: pa.Table, d: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if q.num_rows and d.num_rows:
            found, (ids, x) = Search(*matrix(q), k), matrix(d)
            # Of equal vectors only the k + 1 with the smallest ids can be among the best.
            same = np.unique(x, axis=0, return_inverse=True)[1].ravel()
            order = np.argsort(same, kind="stable")
            place = np.arange(len(order)) - np.searchsorted(same[order], same[order])
            keep = np.sort(order[place <= k])
            for at in range(0, len(keep), TREE_ROWS):
                found.add(ids[keep[at:at + TREE_ROWS]], x[keep[at:at + TREE_ROWS]])
            real = found.who < np.iinfo(np.int64).max
            out = {"query_id": np.repeat(found.ids, k)[real.ravel()], "vec_id": found.who[real], "score": found.best[real]}
        return pa.table({name: pa.array(v, pa.int64()) for name, v in out.items()})

    keys = ("dims", "part", "block")
    found = asked.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
