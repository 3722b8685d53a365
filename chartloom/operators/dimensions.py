"""Slowly changing dimensions built from catalogue documents and lookups.

* Track dimension (type 1): one current row per id, the newest document
  winning. Merging is associative in time order, so applying the same
  inputs again, or in batches, gives the same table.
* Artist follower history (type 2): validity intervals of (popularity,
  followers), consecutive equal observations collapsed. They are derived from
  all observations, so batches may arrive in any order.

Both merges are grouped aggregates / windows keyed by id, so they spread
over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.operators.ingest import union_batches
from chartloom.sources.payloads import ARTIST_DOC_SCHEMA, TRACK_DOC_SCHEMA, successful_docs

DIM_COLUMNS = ("id", "name", "popularity", "duration_ms", "explicit", "album_id", "release_date",
               "isrc", "artist_ids", "updated_at", "source")


def _track_row(doc: str, time_col, source: str, request_key) -> list:
    d = F.col(doc)
    return [d["id"].alias("id"), d["name"].alias("name"), d["popularity"].alias("popularity"),
            d["duration_ms"].alias("duration_ms"), d["explicit"].alias("explicit"),
            d["album"]["id"].alias("album_id"), d["album"]["release_date"].alias("release_date"),
            d["external_ids"]["isrc"].alias("isrc"), d["artists"]["id"].alias("artist_ids"),
            time_col.alias("updated_at"), F.lit(source).alias("source"),
            request_key.alias("request_key")]


def track_updates(catalog_tracks: DataFrame, responses: DataFrame) -> DataFrame:
    """Candidate dimension rows from catalogue fetches and successful track lookups."""
    cat = (catalog_tracks.where(F.col("id").isNotNull() & (F.col("id") != ""))
           .select(F.struct(*[F.col(c) for c in catalog_tracks.columns]).alias("doc"), "fetched_at")
           .select(*_track_row("doc", F.col("fetched_at"), "catalog", F.lit(None).cast("string"))))
    look = successful_docs(responses, "tracks", TRACK_DOC_SCHEMA).select(
        *_track_row("doc", F.col("received_at"), "lookup", F.col("request_key")))
    return union_batches(cat, look)


def newest_tracks(rows: DataFrame) -> DataFrame:
    """Newest row per id: later updated_at, then lookup over catalogue, then greater request_key.

    If rows say with ``is_stored`` whether they were there before, such a row wins over its equal.
    """
    order = F.struct("updated_at", (F.col("source") == "lookup").alias("_l"), "request_key", *_flag(rows))
    cols = [c for c in rows.columns if c != "id"]
    return (rows.groupBy("id").agg(F.max_by(F.struct(*cols), order).alias("r")).select("id", "r.*"))


def _flag(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if c == "is_stored"]


def merge_tracks(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """The newest of the current rows and the updates for each id."""
    return newest_tracks(union_batches(current, updates))


def artist_observations(catalog_artists: DataFrame, responses: DataFrame) -> DataFrame:
    """(artist_id, time, popularity, followers) from catalogue fetches and successful artist lookups."""
    cat = (catalog_artists.where(F.col("id").isNotNull() & (F.col("id") != ""))
           .select(F.col("id").alias("artist_id"), F.col("fetched_at").alias("time"), "popularity",
                   F.col("followers.total").alias("followers")))
    look = successful_docs(responses, "artists", ARTIST_DOC_SCHEMA).select(
        F.col("doc.id").alias("artist_id"), F.col("received_at").alias("time"),
        F.col("doc.popularity").alias("popularity"), F.col("doc.followers.total").alias("followers"))
    return union_batches(cat, look)


def distinct_observations(rows: DataFrame) -> DataFrame:
    """One observation per artist and time: that with most followers, then popularity.

    Times are all kept, as an observation that arrives late may split an
    interval. ``is_stored`` works as in ``newest_tracks``.
    """
    values = ["followers", "popularity", *_flag(rows)]
    best = rows.groupBy("artist_id", "time").agg(F.max(F.struct(*values)).alias("o"))
    return best.select("artist_id", "time", "o.popularity", "o.followers", *[f"o.{c}" for c in values[2:]])


def history_intervals(observations: DataFrame) -> DataFrame:
    """Validity intervals of (popularity, followers) per artist; consecutive equal observations are one interval."""
    w = Window.partitionBy("artist_id").orderBy("time")
    both = F.struct("popularity", "followers")
    changed = (F.row_number().over(w) == 1) | ~F.lag(both).over(w).eqNullSafe(both)
    nxt = F.lead("time").over(w)
    return observations.withColumn("_keep", changed).where("_keep").select(
        "artist_id", F.col("time").alias("valid_from"), nxt.alias("valid_to"), "popularity", "followers", nxt.isNull().alias("is_current"))
