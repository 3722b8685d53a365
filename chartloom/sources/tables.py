"""Landed tables, one Parquet dataset per name under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "chart_entries", "inbox_files", "catalog_tracks", "catalog_artists",
    "audio_features", "search_requests", "api_responses",
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))
