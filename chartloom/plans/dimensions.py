"""Stored dimension jobs: the current track dimension and the artist follower history.

A store is a list of ``version=N`` folders. A run writes only the rows that it
adds or changes, as the next version, and nothing if there are none, so a small
update to a large dimension is a small write. Every ``FULL_EVERY``-th version holds
all rows, so that few have to be read. Folders that are complete never change: a failed
run damages nothing. ``out`` names the store; without it a job starts a new one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators import dimensions
from chartloom.session import checkpointed, complete_versions, scratch_path
from chartloom.sources.tables import read_table

FULL_EVERY = 16


def read_versions(spark: SparkSession, store: str) -> DataFrame | None:
    """All rows stored since the last full version, or None for a new store. A key's newest row is the one that counts."""
    versions = complete_versions(spark, store)
    if not versions:
        return None
    full = max(v for v in versions if v % FULL_EVERY == 1)
    return spark.read.parquet(*[f"{store}/version={v}" for v in versions if v >= full])


def upsert(spark: SparkSession, store: str, updates: DataFrame, newest: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge ``updates`` into a store and return all its rows, one for each key.

    ``newest`` picks the row that counts for each key, a stored one if it is as good (``is_stored``).
    """
    earlier = read_versions(spark, store)
    version = max(complete_versions(spark, store), default=0) + 1
    if earlier is None:
        rows = newest(updates)
    else:
        # Older versions of a key go first, or they would pass for changes.
        current = newest(earlier)
        merged = newest(current.withColumn("is_stored", F.lit(True)).unionByName(updates.withColumn("is_stored", F.lit(False))))
        changed = checkpointed(merged.where("not is_stored").drop("is_stored"))
        if changed.isEmpty():
            return current
        rows = merged.drop("is_stored") if version % FULL_EVERY == 1 else changed
    rows.write.mode("overwrite").parquet(f"{store}/version={version}")
    return newest(read_versions(spark, store))


def upsert_history(spark: SparkSession, store: str, observations: DataFrame) -> DataFrame:
    """Add observations to a store and return the history that all of them give."""
    return dimensions.history_intervals(upsert(spark, store, observations, dimensions.distinct_observations))


def track_dimension_upsert(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Current track dimension from the catalogue and every successful track lookup."""
    updates = dimensions.track_updates(read_table(spark, data_dir, "catalog_tracks"),
                                       read_table(spark, data_dir, "api_responses"))
    store = out or scratch_path(spark, "track_dimension")
    return upsert(spark, store, updates, dimensions.newest_tracks).select(*dimensions.DIM_COLUMNS)


def artist_follower_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Artist popularity and follower history with validity intervals."""
    obs = dimensions.artist_observations(read_table(spark, data_dir, "catalog_artists"),
                                        read_table(spark, data_dir, "api_responses"))
    store = out or scratch_path(spark, "artist_follower_history")
    return upsert_history(spark, store, obs)
