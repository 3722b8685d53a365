"""The weekly run: new chart rows with all that the landed lookups know about their tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.operators.charts import with_track_id
from chartloom.operators.enrich import spread_missing
from chartloom.operators.responses import docs_by_returned_id, request_outcomes, resolved_feature_records
from chartloom.sources.payloads import ARTIST_DOC_SCHEMA, TRACK_DOC_SCHEMA

WEEKLY_FEATURES = ("danceability", "energy", "valence", "tempo")
WEEKLY_COLUMNS = ("source_file", "rank", "chart_date", "track_id", "artist_names", "track_name", "source", "peak_rank",
                  "previous_rank", "weeks_on_chart", "streams", "track_found", "release_date", "isrc", "popularity",
                  "artist_ids", "artists_found", *WEEKLY_FEATURES)


class FailedLookups(RuntimeError):
    """Lookups that ended in an error, where a run was told to stop at them."""


def track_facts(responses: DataFrame, charted: DataFrame) -> DataFrame:
    """What lookups say about the tracks in ``charted`` (track_id): one row per track document.

    Returns id, release_date, isrc, popularity, artist_ids (usable credits in
    order) and artists_found, how many of these have an artist document.
    """
    docs = docs_by_returned_id(responses, "tracks", TRACK_DOC_SCHEMA).join(
        charted.select(F.col("track_id").alias("id")).distinct(), "id", "left_semi")
    tracks = docs.select(
        "id", F.col("album.release_date").alias("release_date"), F.col("external_ids.isrc").alias("isrc"), "popularity",
        F.coalesce(F.filter("artists.id", lambda i: i.isNotNull() & (i != "")), F.array().cast("array<string>")).alias("artist_ids"))
    artists = docs_by_returned_id(responses, "artists", ARTIST_DOC_SCHEMA).select(F.col("id").alias("artist_id"))
    found = (tracks.select("id", F.explode("artist_ids").alias("artist_id")).join(artists, "artist_id", "left_semi")
             .groupBy("id").agg(F.count("*").cast("int").alias("artists_found")))
    return tracks.join(found, "id", "left")


def enriched_rows(rows: DataFrame, responses: DataFrame) -> DataFrame:
    """Chart rows (as parsed from files) beside track, artist and audio-feature data from lookups. Every row stays."""
    rows = with_track_id(rows)
    facts = track_facts(responses, rows).withColumnRenamed("id", "_track")
    features = resolved_feature_records(responses).select(F.col("id").alias("_sound"), *WEEKLY_FEATURES)
    joined = (rows.withColumn("_key", spread_missing("track_id"))
              .join(facts, F.col("_key") == F.col("_track"), "left").join(features, F.col("_key") == F.col("_sound"), "left"))
    return joined.withColumns({
        "track_found": F.col("_track").isNotNull(),
        "artist_ids": F.coalesce("artist_ids", F.array().cast("array<string>")),
        "artists_found": F.coalesce("artists_found", F.lit(0)),
    }).select(*WEEKLY_COLUMNS)


def stop_at_failed_lookups(responses: DataFrame, endpoint: str) -> None:
    """Raise ``FailedLookups`` if a call of ``endpoint`` ended in an error; not found or given up is none."""
    failed = request_outcomes(responses.where(F.col("endpoint") == endpoint)).where("outcome = 'error'")
    some = [f"{r['request_key']} (status {r['status']})" for r in failed.limit(5).collect()]
    if some:
        raise FailedLookups(f"{endpoint} lookups ended in an error: {', '.join(some)}")
