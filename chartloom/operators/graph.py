"""Artist collaboration graph: co-credit pairs, communities and centrality.

Nodes are artists credited on charted tracks; two artists are linked when a
charted track credits both. Iterative algorithms run as DataFrame joins and
aggregates per round, with lineage cut through checkpoints in the cluster's
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.operators.catalog_docs import latest_tracks
from chartloom.operators.charts import with_track_id
from chartloom.operators.ordering import global_row_number
from chartloom.operators.trends import current_with_ids
from chartloom.session import checkpointed, stored


def track_artist_sets(catalog_tracks: DataFrame, track_ids: DataFrame | None = None) -> DataFrame:
    """(track_id, artists): sorted distinct usable artist ids of each track's newest document, of all or only the given tracks."""
    tracks = latest_tracks(catalog_tracks, ["artists"])
    if track_ids is not None:
        tracks = tracks.join(track_ids, tracks["id"] == track_ids["track_id"], "left_semi")
    arr = F.sort_array(F.array_distinct(F.filter(F.col("artists.id"), lambda a: a.isNotNull() & (a != ""))))
    return tracks.select(F.col("id").alias("track_id"), arr.alias("artists")).where(F.size("artists") > 0)


def _pairs(arr) -> F.Column:
    """Unordered pairs a < b of a sorted array, as an array of structs."""
    return F.flatten(F.transform(arr, lambda a: F.transform(
        F.filter(arr, lambda b: b > a), lambda b: F.struct(a.alias("artist_a"), b.alias("artist_b")))))


def artist_collab_pairs(chart_entries: DataFrame, catalog_tracks: DataFrame) -> DataFrame:
    """Co-credited artist pairs with their shared charted tracks and those tracks' streams.

    Streams are first summed per track, then each track's credit list (a few
    artists) yields its pairs, so no row-level fan-out happens.
    """
    rows = current_with_ids(chart_entries, "uri", "streams").where(F.col("track_id").isNotNull())
    per_track = rows.groupBy("track_id").agg(F.sum("streams").alias("streams"))
    pairs = (track_artist_sets(catalog_tracks).join(per_track, "track_id")
             .select("track_id", "streams", F.explode(_pairs(F.col("artists"))).alias("p")))
    return pairs.groupBy("p.artist_a", "p.artist_b").agg(
        F.count(F.lit(1)).cast("int").alias("tracks"), F.sum("streams").alias("streams"))


def charted_artist_sets(chart_entries: DataFrame, catalog_tracks: DataFrame) -> DataFrame:
    """Credit sets of every charted track (any landed row), from its newest catalogue document."""
    charted = (with_track_id(chart_entries).select("track_id").where(F.col("track_id").isNotNull())
               .distinct())
    return track_artist_sets(catalog_tracks, charted)


def _checkpoint(df: DataFrame) -> DataFrame:
    return checkpointed(df)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label): the smallest node reachable from each node of the undirected ``edges`` (src, dst).

    Each round hooks every node to its smallest neighbour, halves the paths that
    this makes until every node hangs on the end of its own, and carries the
    edges over to those ends. They are nodes smaller than all their neighbours,
    at most half, so the rounds grow with the logarithm of the node count, and
    the halvings with that of the path length, on long chains as well.
    Nodes with no edge to another node aren't returned.
    """
    pair = lambda a, b: [F.least(a, b).alias("src"), F.greatest(a, b).alias("dst")]
    left = stored(edges.where(F.col("src") != F.col("dst")).select(*pair("src", "dst")).distinct(), "edges")
    labels = None
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        up = stored(both.groupBy(F.col("src").alias("node")).agg(F.least("node", F.min("dst")).alias("up")), "hooks")
        moved = True
        while moved:
            above = up.select(F.col("node").alias("up"), F.col("up").alias("top"))
            up = stored(up.join(above, "up").select("node", F.col("top").alias("up"), (F.col("up") != F.col("top"))
                                                    .alias("moved")), "hooks")
            moved = not up.where("moved").isEmpty()
        if labels is None:
            labels = up.select("node", F.col("up").alias("label"))
        else:
            labels = stored(labels.join(up.select(F.col("node").alias("label"), "up"), "label", "left")
                            .select("node", F.coalesce("up", "label").alias("label")), "labels")
        ends = lambda side: up.select(F.col("node").alias(side), F.col("up").alias(f"{side}_up"))
        left = stored(left.join(ends("src"), "src").join(ends("dst"), "dst").where("src_up != dst_up")
                      .select(*pair("src_up", "dst_up")).distinct(), "edges")
    return labels if labels is not None else left.select(F.col("src").alias("node"), F.col("dst").alias("label"))


def artist_components(chart_entries: DataFrame, catalog_tracks: DataFrame) -> DataFrame:
    """Collaboration communities: component id (smallest artist id) and size per artist.

    Each track links its credits as a star around its smallest artist id,
    which connects the same artists as all pairs while emitting one edge per
    credit.
    """
    sets = charted_artist_sets(chart_entries, catalog_tracks)
    nodes = sets.select(F.explode("artists").alias("node")).distinct()
    edges = sets.select(F.col("artists")[0].alias("src"), F.explode("artists").alias("dst"))
    labels = (nodes.join(connected_components(edges), "node", "left")
              .select("node", F.coalesce("label", "node").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("artist_id"), F.col("label").alias("component_id"), "component_size"))


def weighted_edges(chart_entries: DataFrame, catalog_tracks: DataFrame) -> DataFrame:
    """Symmetric co-credit weights w(a, b) = distinct charted tracks crediting both."""
    sets = charted_artist_sets(chart_entries, catalog_tracks)
    pairs = sets.select(F.explode(_pairs(F.col("artists"))).alias("p")).groupBy("p.artist_a", "p.artist_b") \
                .agg(F.count(F.lit(1)).cast("double").alias("w"))
    return pairs.select(F.col("artist_a").alias("src"), F.col("artist_b").alias("dst"), "w").unionByName(
        pairs.select(F.col("artist_b").alias("src"), F.col("artist_a").alias("dst"), "w"))


def artist_influence_rank(chart_entries: DataFrame, catalog_tracks: DataFrame, damping: float = 0.85,
                          tol: float = 1e-12, max_blocks: int = 60, rounds_per_block: int = 10) -> DataFrame:
    """Weighted PageRank over the collaboration graph, mass of edgeless nodes spread evenly.

    Because edgeless (dangling) mass is spread like the teleport term, the
    scores are the normalised solution y / sum(y) of the sparse linear
    system y = damping * P^T y + (1 - damping) / N (Del Corso, Gulli and
    Romani, 2005). Its iteration needs no global scalar per round, so
    ``rounds_per_block`` rounds (join + aggregate each) run in one plan
    before a checkpoint, where convergence (L1 change < ``tol``) is tested.
    """
    sets = charted_artist_sets(chart_entries, catalog_tracks)
    nodes = _checkpoint(sets.select(F.explode("artists").alias("node")).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("artist_id"), F.lit(0.0).alias("score"),
                            F.lit(0).cast("bigint").alias("rank"))
    edges = weighted_edges(chart_entries, catalog_tracks)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("w_total"))
    trans = _checkpoint(edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("w_total")).alias("p")))
    teleport = (1.0 - damping) / n
    y = _checkpoint(nodes.select("node", F.lit(1.0 / n).alias("y")))
    for _ in range(max_blocks):
        cur = y
        for _ in range(rounds_per_block):
            flow = (trans.join(cur.select(F.col("node").alias("src"), "y"), "src")
                    .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("y") * F.col("p")).alias("inflow")))
            cur = nodes.join(flow, "node", "left").select(
                "node", (F.lit(teleport) + damping * F.coalesce("inflow", F.lit(0.0))).alias("y"))
        cur = _checkpoint(cur)
        delta = (cur.join(y.withColumnRenamed("y", "y_prev"), "node")
                 .agg(F.sum(F.abs(F.col("y") - F.col("y_prev")))).first()[0])
        y = cur
        if delta < tol:
            break
    else:
        raise RuntimeError(f"scores still change by {delta:.3g} after {max_blocks * rounds_per_block} rounds")
    total = y.agg(F.sum("y").alias("_sum"))
    # ``total`` is a one-row aggregate, so broadcasting it is bounded.
    scores = y.join(F.broadcast(total), F.lit(True)).select("node", (F.col("y") / F.col("_sum")).alias("s"))
    out = scores.select(F.col("node").alias("artist_id"), F.col("s").alias("score"))
    ranked = global_row_number(out, [F.col("score").desc(), F.col("artist_id")], "rank")
    return ranked.select("artist_id", "score", F.col("rank").cast("bigint"))
