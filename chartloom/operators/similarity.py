"""Nearest-neighbour tracks over the seven 0-1 audio features, without a cross join.

Points are cut into leaves of about the same size by a tree whose cuts come
from a sample. A leaf's points are compared in one task, in memory, and only
the best of each point leave it. Tracks with equal vectors are searched once,
and no more of them than can be among anyone's neighbours are searched for.

Approximate search: every point looks into its own leaf of several trees, each
cut along other random directions.

Exact search: a point's own leaf bounds the distance of its k-th neighbour.
It then looks into every other leaf that reaches into the ball of this radius.
Leaves that lie together are searched in one task, a region, so a point is
sent once to each region that its ball reaches, and brings back one short list.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.operators.catalog_docs import merged_features
from chartloom.session import checkpointed, ship_by_value

SOUND = ("danceability", "energy", "speechiness", "acousticness", "instrumentalness", "liveness", "valence")
VECTOR = [f"v{i}" for i in range(len(SOUND))]
#: Points that the cuts of a tree are chosen from.
SAMPLE = 200_000
#: Points of a leaf in the exact search, and distances that are held at once.
LEAF, PAIRS = 4096, 1 << 20
#: Leaves of a region at most, and regions at least while these have a leaf's points.
TOGETHER, REGIONS = 16, 32
#: A small allowance for rounding, as a part of the squared lengths.
MARGIN = 1e-9
FOUND = "id string, near array<struct<distance:double,id:string>>"


def feature_vectors(audio_features: DataFrame) -> DataFrame:
    """(id, v0..v6): one vector per id, the max non-null value per feature; incomplete ids dropped."""
    merged = merged_features(audio_features, SOUND).dropna(subset=list(SOUND))
    return merged.select("id", *[F.col(c).alias(v) for c, v in zip(SOUND, VECTOR)])


@dataclass
class Tree:
    """Cuts of space along ``axes``. Node i sends points below ``cut[i]`` to ``below[i]``, others to ``above[i]``; a leaf to itself.

    ``region[i]`` is the part of the tree that a leaf is searched with.
    """

    axes: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    below: np.ndarray
    above: np.ndarray
    region: np.ndarray

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        x, node = x @ self.axes, np.zeros(len(x), int)
        while True:
            down = np.where(x[np.arange(len(x)), self.axis[node]] < self.cut[node], self.below[node], self.above[node])
            if (down == node).all():
                return node
            node = down

    def leaves_within(self, x: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) of every leaf that a point of ``x`` has within its radius."""
        x, row, node, gap = x @ self.axes, np.arange(len(x)), np.zeros(len(x), int), np.zeros(x.shape)
        done = []
        while len(row):
            end = self.below[node] == node
            done.append((row[end], node[end]))
            row, node, gap = row[~end], node[~end], gap[~end]
            axis, at = self.axis[node], np.arange(len(row))
            past = x[row, axis] - self.cut[node]
            sides = []
            for child, away in ((self.below[node], past), (self.above[node], -past)):
                wider = gap.copy()
                wider[at, axis] = np.maximum(gap[at, axis], away)
                near = np.sqrt((wider ** 2).sum(1)) <= radius[row] + MARGIN
                sides.append((row[near], child[near], wider[near]))
            row, node, gap = (np.concatenate(part) for part in zip(*sides))
        return tuple(np.concatenate(part) for part in zip(*done))


def _tree(sample: np.ndarray, leaf: float, axes: np.ndarray) -> Tree:
    """Halve the sample along its widest axis until at most ``leaf`` of its points are left together."""
    x = sample @ axes
    most = max(leaf, min(TOGETHER * leaf, len(x) / REGIONS))
    nodes, left = [[0, 0.0, 0, 0, 0]], [(0, np.arange(len(x)))]
    while left:
        at, rows = left.pop()
        spread = np.ptp(x[rows], axis=0) if len(rows) > max(leaf, 1) else np.zeros(1)
        if not spread.max() > 0:
            continue
        axis = int(spread.argmax())
        values = x[rows, axis]
        cut = np.median(values)
        if not (values < cut).any():
            cut = values[values > cut].min()
        nodes[at][:4] = [axis, cut, len(nodes), len(nodes) + 1]
        for side in (values < cut, values >= cut):
            left.append((len(nodes), rows[side]))
            nodes.append([0, 0.0, len(nodes), len(nodes), nodes[at][4] if len(rows) <= most else len(nodes)])
    return Tree(axes, *(np.array(column) for column in zip(*nodes)))


def _trees(points: DataFrame, leaf: int, turns: list[np.ndarray]) -> list[Tree]:
    n = points.count()
    some = points.select(*VECTOR) if n <= SAMPLE else points.select(*VECTOR).sample(SAMPLE / n, 17)
    sample = np.array(some.collect(), float).reshape(-1, len(VECTOR))
    return [_tree(sample, leaf * min(1.0, SAMPLE / max(n, 1)), axes) for axes in turns]


def _matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([np.asarray(rows.column(v), float) for v in VECTOR])


def _placed(points: DataFrame, trees: list[Tree]) -> DataFrame:
    """The points once for each tree, with their leaf there."""
    def place(batches):
        for batch in batches:
            x = _matrix(batch)
            for t, tree in enumerate(trees):
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(x), t), pa.int32()), pa.array(tree.leaf_of(x), pa.int32())],
                                                 [*batch.schema.names, "tree", "leaf"])
    return points.mapInArrow(place, points.schema.simpleString()[7:-1].replace(":", " ") + ", tree int, leaf int")


def _best(x: np.ndarray, radius: np.ndarray, y: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of x, row of y, distance): the k nearest of ``y`` within the radius of each ``x``, the earlier row first among equals."""
    size = (y ** 2).sum(1)
    own = (x ** 2).sum(1)
    slack = MARGIN * (1 + own + size.max())
    # Squared distances less the own squared length, by one product of matrices; the few that may count are then worked out in full.
    short = np.column_stack([-2 * x, np.ones(len(x))]) @ np.column_stack([y, size]).T
    most = radius ** 2 - own
    if len(y) > k and not np.isfinite(radius).all():
        most = np.minimum(most, np.partition(short, k - 1, axis=1)[:, k - 1])
    row, col = np.nonzero(short <= (most + slack)[:, None])
    squares = np.zeros(len(row))
    for i in range(x.shape[1]):
        squares += (x[row, i] - y[col, i]) ** 2
    distance = np.sqrt(squares)
    order = np.lexsort((col, distance, row))
    row, col, distance = row[order], col[order], distance[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], col[first], distance[first]


def _nearest(asked: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """(id, near): for each row of ``asked`` its k nearest points of the same leaf within ``radius``, by distance and id."""
    def search(q: pa.Table, d: pa.Table) -> pa.Table:
        ids, near, sizes = q.column("id"), [], [np.zeros(0, int)]
        if q.num_rows and d.num_rows:
            d = d.sort_by("id")
            x, y, radius = _matrix(q), _matrix(d), np.asarray(q.column("radius"), float)
            step = max(1, PAIRS // len(y))
            for at in range(0, len(x), step):
                row, col, distance = _best(x[at:at + step], radius[at:at + step], y, k)
                near.append((col, distance))
                sizes.append(np.bincount(row, minlength=len(x[at:at + step])))
        else:
            ids = ids.slice(0, 0)
        col, distance = (np.concatenate(part) for part in zip(*near)) if near else (np.zeros(0, int), np.zeros(0))
        pairs = pa.StructArray.from_arrays([pa.array(distance, pa.float64()), d.column("id").take(pa.array(col, pa.int64())).combine_chunks()],
                                           ["distance", "id"])
        ends = pa.array(np.concatenate([[0], np.cumsum(np.concatenate(sizes))]), pa.int32())
        return pa.table({"id": ids, "near": pa.ListArray.from_arrays(ends, pairs)})

    keys = ("tree", "leaf")
    return asked.groupBy(*keys).cogroup(points.groupBy(*keys)).applyInArrow(search, FOUND)


def _merged(found: DataFrame, k: int) -> DataFrame:
    """The k best of all that was found for an id."""
    # Dealt first, as gathering lists before that would sort them and save nothing.
    return (found.repartition("id").groupBy("id").agg(F.flatten(F.collect_list("near")).alias("near"))
            .select("id", F.slice(F.sort_array(F.array_distinct("near")), 1, k).alias("near")))


def _searched(vecs: DataFrame, k: int) -> DataFrame:
    """(id, v0..v6, copy): the k + 1 smallest ids of every distinct vector, numbered. More can't be among anyone's neighbours."""
    w = Window.partitionBy(*VECTOR).orderBy("id")
    return checkpointed(vecs.withColumn("copy", F.row_number().over(w)).where(F.col("copy") <= k + 1))


def _for_every_id(vecs: DataFrame, points: DataFrame, near: DataFrame, k: int) -> DataFrame:
    """Neighbours of all ids: the k + 1 ids nearest to their vector, without themselves."""
    by_vector = points.where("copy = 1").select("id", *VECTOR).join(near, "id").drop("id")
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("id")), 1, k)
    return (vecs.join(by_vector, VECTOR).select(F.col("id").alias("track_id"), F.posexplode(others).alias("at", "n"))
            .select("track_id", (F.col("at") + 1).alias("neighbor_rank"), F.col("n.id").alias("neighbor_id"), "n.distance"))


def approx_neighbors(vecs: DataFrame, k: int = 10, trees: int = 8, leaf: int = 1000, seed: int = 17) -> DataFrame:
    """Up to k neighbours per id, with exact distances, nearly all of them among the true nearest."""
    ship_by_value()
    vecs = checkpointed(vecs)
    points = _searched(vecs, k)
    rng = np.random.default_rng(seed)
    turns = [np.linalg.qr(rng.normal(size=(len(VECTOR), len(VECTOR))))[0] for _ in range(trees)]
    placed = _placed(points, _trees(points.where("copy = 1"), leaf, turns))
    asked = placed.where("copy = 1").withColumn("radius", F.lit(float("inf")))
    return _for_every_id(vecs, points, _merged(_nearest(asked, placed, k + 1), k + 1), k)


def _nearest_in_region(asked: DataFrame, points: DataFrame, tree: Tree, k: int) -> DataFrame:
    """(id, near): for each row of ``asked`` its k nearest points of the same region within ``radius``, by distance and id.

    Without a radius, a row's own leaf is searched first and sets one. Rows that find nothing are left out.
    """
    def search(q: pa.Table, d: pa.Table) -> pa.Table:
        if not (q.num_rows and d.num_rows):
            return pa.table({"id": pa.array([], pa.string()), "near": pa.array([], pa.list_(pa.struct({"distance": pa.float64(), "id": pa.string()})))})
        d = d.sort_by("id")
        x, y, radius = _matrix(q), _matrix(d), np.asarray(q.column("radius"), float).copy()
        home, leaves = np.asarray(q.column("leaf")), np.asarray(d.column("leaf"))
        # Rows of each leaf, still by id.
        by_leaf = np.argsort(leaves, kind="stable")
        names, starts = np.unique(leaves[by_leaf], return_index=True)
        members = dict(zip(names.tolist(), np.split(by_leaf, starts[1:])))
        found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]

        def look(rows, leaf):
            there = members[leaf]
            step = max(1, PAIRS // len(there))
            for at in range(0, len(rows), step):
                some = rows[at:at + step]
                row, col, distance = _best(x[some], radius[some], y[there], k)
                found.append((some[row], there[col], distance))
                full = np.bincount(row, minlength=len(some)) == k
                last = np.searchsorted(row, np.arange(len(some)), side="right") - 1
                radius[some[full]] = np.minimum(radius[some[full]], distance[last[full]])

        new = np.isinf(radius) & np.isin(home, names)
        for leaf in np.unique(home[new]).tolist():
            look(np.flatnonzero(new & (home == leaf)), leaf)
        row, leaf = tree.leaves_within(x, radius)
        other = np.isin(leaf, names) & ~(new[row] & (leaf == home[row]))
        row, leaf = row[other], leaf[other]
        for one in np.unique(leaf).tolist():
            look(row[leaf == one], one)
        row, col, distance = (np.concatenate(part) for part in zip(*found))
        order = np.lexsort((col, distance, row))
        row, col, distance = row[order], col[order], distance[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        row, col, distance = row[first], col[first], distance[first]
        pairs = pa.StructArray.from_arrays([pa.array(distance, pa.float64()), d.column("id").take(pa.array(col, pa.int64())).combine_chunks()],
                                           ["distance", "id"])
        rows, starts = np.unique(row, return_index=True)
        return pa.table({"id": q.column("id").take(pa.array(rows, pa.int64())),
                         "near": pa.ListArray.from_arrays(pa.array([*starts, len(row)], pa.int32()), pairs)})

    return asked.groupBy("region").cogroup(points.groupBy("region")).applyInArrow(search, FOUND)


def exact_neighbors(vecs: DataFrame, k: int = 10, leaf: int = LEAF) -> DataFrame:
    """Exact k nearest neighbours per id, ties by neighbour id; fewer if fewer exist."""
    ship_by_value()
    vecs = checkpointed(vecs)
    points = _searched(vecs, k)
    tree, = _trees(points.where("copy = 1"), leaf, [np.eye(len(VECTOR))])
    region = F.element_at(F.lit([int(r) for r in tree.region]), F.col("leaf") + 1)
    placed = _placed(points, [tree]).withColumn("region", region).drop("tree")
    asked = placed.where("copy = 1").drop("copy").withColumn("radius", F.lit(float("inf")))
    own = checkpointed(_nearest_in_region(asked, placed.drop("copy"), tree, k + 1))
    # Points whose region holds too few others look everywhere.
    radius = F.when(F.size("near") > k, F.element_at("near", -1)["distance"]).otherwise(float("inf"))

    def reach(batches):
        for batch in batches:
            x, r = _matrix(batch), np.asarray(batch.column("radius"), float)
            row, near = tree.leaves_within(x, r)
            there = np.unique(np.column_stack([row, tree.region[near]]), axis=0)
            there = there[there[:, 1] != np.asarray(batch.column("region"))[there[:, 0]]]
            out = batch.take(pa.array(there[:, 0]))
            yield out.set_column(out.schema.get_field_index("region"), "region", pa.array(there[:, 1], pa.int32()))

    onward = asked.drop("radius").join(own.select("id", radius.alias("radius")), "id")
    onward = onward.mapInArrow(reach, "id string, " + ", ".join(f"{v} double" for v in VECTOR) + ", leaf int, region int, radius double")
    return _for_every_id(vecs, points, _merged(own.unionByName(_nearest_in_region(onward, placed.drop("copy"), tree, k + 1)), k + 1), k)
