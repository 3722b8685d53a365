"""Weekly enrichment jobs: chart rows joined with catalogue and lookup data.

Jobs that store their result take ``out``, the folder to keep it in. A rerun
with the same folder updates it; without one, a fresh folder is used.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.dates import chart_date_from_file
from chartloom.operators import artist_names, enrich, responses, weekly
from chartloom.operators.charts import chart_dates
from chartloom.session import scratch_path
from chartloom.operators.ingest import new_complete_files
from chartloom.sources.chart_csv import parse_chart_files
from chartloom.sources.sinks import append_new_by_date, read_back, replace_by_date, replace_files
from chartloom.sources.tables import read_table


def _t(spark, d, name):
    return read_table(spark, d, name)


def _store_by_date(spark: SparkSession, data_dir: str, df: DataFrame, out: str | None, name: str) -> DataFrame:
    """Store a result as JSON Lines per chart date, replacing all dates that charts landed for, and return what is stored."""
    dates = chart_dates(_t(spark, data_dir, "chart_entries")) if out else None
    out = out or scratch_path(spark, name)
    replace_by_date(df, out, dates=dates)
    return read_back(spark, out, df)


def artist_credits(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Credit fan-out over the catalogue, stored as JSON Lines per chart date."""
    df = enrich.artist_credits(_t(spark, data_dir, "chart_entries"),
                               _t(spark, data_dir, "catalog_tracks"),
                               _t(spark, data_dir, "catalog_artists"))
    return _store_by_date(spark, data_dir, df, out, "artist_credits")


def chart_features(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Chart rows with audio features, appended per chart date without repeats."""
    df = enrich.chart_features(_t(spark, data_dir, "chart_entries"),
                               _t(spark, data_dir, "audio_features"))
    dates = chart_dates(_t(spark, data_dir, "chart_entries")) if out else None
    out = out or scratch_path(spark, "chart_features")
    append_new_by_date(df, out, ["source_file", "rank"], dates=dates)
    return read_back(spark, out, df)


def track_info(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Track metadata per chart date from lookup responses, stored per date."""
    df = responses.track_info(_t(spark, data_dir, "chart_entries"),
                              _t(spark, data_dir, "api_responses"))
    return _store_by_date(spark, data_dir, df, out, "track_info")


def lookup_artist_credits(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Credit fan-out from lookup responses, stored per chart date."""
    df = responses.lookup_artist_credits(_t(spark, data_dir, "chart_entries"),
                                         _t(spark, data_dir, "api_responses"))
    return _store_by_date(spark, data_dir, df, out, "lookup_artist_credits")


def response_chart_features(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Chart rows with features from lookup responses; request batches stored beside them."""
    chart = _t(spark, data_dir, "chart_entries")
    df = responses.response_chart_features(chart, _t(spark, data_dir, "api_responses"))
    dates = chart_dates(chart) if out else None
    out = out or scratch_path(spark, "response_chart_features")
    responses.feature_request_batches(chart).write.mode("overwrite").parquet(out + "/batches")
    append_new_by_date(df, out + "/features", ["source_file", "rank"], dates=dates)
    return read_back(spark, out + "/features", df)


def tracks_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tracks to look up per chart date, with best rank and chart count."""
    return enrich.tracks_to_fetch(_t(spark, data_dir, "chart_entries"))


def artists_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist ids credited on charted, catalogued tracks, marking known ones."""
    return enrich.artists_to_fetch(_t(spark, data_dir, "chart_entries"),
                                   _t(spark, data_dir, "catalog_tracks"),
                                   _t(spark, data_dir, "catalog_artists"))


def track_id_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of track-reference forms per distinct uri."""
    return enrich.track_id_forms(_t(spark, data_dir, "chart_entries"))


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every landed API call under its endpoint's retry policy."""
    return responses.request_outcomes(_t(spark, data_dir, "api_responses"))


def resolved_track_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest successful track document per returned id."""
    return responses.resolved_track_docs(_t(spark, data_dir, "api_responses"))


def response_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature record from successful audio-feature lookups."""
    return responses.response_features(_t(spark, data_dir, "api_responses"))


def feature_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chart file, its track ids cut into request batches of five."""
    return responses.feature_request_batches(_t(spark, data_dir, "chart_entries"))


def weekly_chart_run(spark: SparkSession, data_dir: str, out: str | None = None,
                     fallback_date: date | None = None, strict: bool = False) -> DataFrame:
    """The weekly run: new chart files in, chart rows with track, artist and feature data from lookups out.

    Rows are stored by chart date under ``charts`` and malformed lines under
    ``quarantine``. A rerun replaces the rows of the files it reads. A file without a date in
    its name takes ``fallback_date``. With ``strict``, an artist lookup
    that ended in an error stops the run before anything is stored.
    """
    calls = _t(spark, data_dir, "api_responses")
    if strict:
        weekly.stop_at_failed_lookups(calls, "artists")
    files = new_complete_files(_t(spark, data_dir, "inbox_files"), _t(spark, data_dir, "chart_entries"))
    return store_weekly(files, calls, out or scratch_path(spark, "weekly_chart_run"), fallback_date)


def store_weekly(files: DataFrame, calls: DataFrame, out: str, fallback_date: date | None = None) -> DataFrame:
    """Parse, enrich and store chart files (file_name, content), and return all rows stored in ``out``."""
    fallback = F.lit(fallback_date).cast("date")
    rows, malformed = parse_chart_files(files, fallback)
    enriched = weekly.enriched_rows(rows, calls)
    names = files.select(F.col("file_name").alias("source_file"), chart_date_from_file("file_name", fallback).alias("chart_date"))
    replace_files(malformed, out + "/quarantine", names)
    replace_files(enriched, out + "/charts", names)
    return read_back(files.sparkSession, out + "/charts", enriched, "parquet")


def enrichment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charted tracks that lack data, and why their lookups gave none."""
    return responses.enrichment_gaps(*[_t(spark, data_dir, t) for t in (
        "chart_entries", "catalog_tracks", "catalog_artists", "audio_features", "api_responses")])


def artist_name_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists found by name for chart rows whose track the catalogue lacks."""
    return artist_names.artist_name_linking(*[_t(spark, data_dir, t) for t in ("chart_entries", "catalog_tracks", "catalog_artists")])
