"""Current catalogue documents: one row per id, newest fetch winning.

The catalogue can hold several fetches of one id. The newest is chosen with
``max_by`` inside a grouped aggregate, which Spark evaluates partially on the
map side, so an id fetched very often never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.sources.payloads import FEATURE_NAMES


def _latest(df: DataFrame, order: list, cols: list[str] | None = None) -> DataFrame:
    cols = cols or [c for c in df.columns if c != "id"]
    return (df.where(F.col("id").isNotNull() & (F.col("id") != ""))
              .groupBy("id")
              .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("d"))
              .select("id", "d.*"))


def latest_tracks(catalog_tracks: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Newest catalog_tracks row per non-empty id (ties: greater popularity)."""
    return _latest(catalog_tracks, [F.col("fetched_at"), F.col("popularity")], cols)


def latest_artists(catalog_artists: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Newest catalog_artists row per non-empty id (ties: greater followers.total)."""
    return _latest(catalog_artists, [F.col("fetched_at"), F.col("followers.total")], cols)


def merged_features(audio_features: DataFrame, names=FEATURE_NAMES) -> DataFrame:
    """One feature vector per non-null id: each feature is the max non-null value over its rows."""
    return (audio_features.where(F.col("id").isNotNull())
            .groupBy("id").agg(*[F.max(n).alias(n) for n in names]))
