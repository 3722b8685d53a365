"""Chart trend jobs: weekly summaries, movers, label and artist shares, runs and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartloom.operators import trends
from chartloom.sources.tables import read_table


def _c(spark, d):
    return read_table(spark, d, "chart_entries")


def debuts_and_reentries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debuts and re-entries per chart-week."""
    return trends.debuts_and_reentries(_c(spark, data_dir))


def chart_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Biggest climbers and fallers per chart-week."""
    return trends.chart_movers(_c(spark, data_dir))


def label_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream share per record label and chart-week."""
    return trends.label_share(_c(spark, data_dir))


def label_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label concentration (HHI, leader share) per chart-week."""
    return trends.label_concentration(_c(spark, data_dir))


def artist_stream_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams and rank per credited artist and chart-week."""
    return trends.artist_stream_totals(_c(spark, data_dir), read_table(spark, data_dir, "catalog_tracks"))


def track_chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart life of every track on every chart."""
    return trends.track_chart_runs(_c(spark, data_dir))


def cross_chart_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each track spread across charts."""
    return trends.cross_chart_spread(_c(spark, data_dir))


def chart_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track-set similarity of chart pairs per week."""
    return trends.chart_overlap(_c(spark, data_dir))


def weekly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks entering and leaving each chart week over week."""
    return trends.weekly_turnover(_c(spark, data_dir))


def year_end_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-end top 100 per chart."""
    return trends.year_end_chart(_c(spark, data_dir))


def number_one_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs at number one per chart."""
    return trends.number_one_runs(_c(spark, data_dir))


def streams_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing four-week stream average per chart row."""
    return trends.streams_moving_average(_c(spark, data_dir))


def release_to_debut_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from release to first chart appearance per track."""
    return trends.release_to_debut_lag(_c(spark, data_dir), read_table(spark, data_dir, "catalog_tracks"))


def feature_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream-weighted audio profile per chart-week."""
    return trends.feature_weekly_profile(_c(spark, data_dir), read_table(spark, data_dir, "audio_features"))


def genre_weekly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream share per genre and chart-week."""
    return trends.genre_weekly_share(_c(spark, data_dir), read_table(spark, data_dir, "catalog_tracks"),
                                     read_table(spark, data_dir, "catalog_artists"))


def chart_week_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard summary per chart-week."""
    return trends.chart_week_summary(_c(spark, data_dir), read_table(spark, data_dir, "catalog_tracks"))


def chart_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilt peak, previous rank and weeks on chart per row, with agreement."""
    return trends.chart_history_rebuild(_c(spark, data_dir))


def chart_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audio features of charted tracks beside their weeks on each chart, and how strongly both go together."""
    return trends.chart_feature_history(_c(spark, data_dir), read_table(spark, data_dir, "audio_features"))


def breakout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks whose streams grow unusually fast for their chart and week."""
    return trends.breakout_scores(_c(spark, data_dir))


def chart_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long new entries stay on each chart."""
    return trends.chart_survival(_c(spark, data_dir))


def market_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which charts list shared tracks first, per pair of charts."""
    return trends.market_lead_lag(_c(spark, data_dir))
