"""Declared schemas and decoders for raw catalogue-API response bodies.

Lookup bodies are decoded with ``from_json`` against declared schemas so the
plan stays typed and codegen-friendly. Search items keep their key presence
(absent vs JSON null matters for defaults), so they are parsed to VARIANT.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRACK_DOC_SCHEMA = (
    "id STRING, uri STRING, name STRING, duration_ms BIGINT, explicit BOOLEAN, "
    "popularity INT, track_number INT, disc_number INT, preview_url STRING, "
    "artists ARRAY<STRUCT<id: STRING, name: STRING>>, "
    "album STRUCT<id: STRING, name: STRING, album_type: STRING, release_date: STRING>, "
    "external_ids STRUCT<isrc: STRING>, external_urls STRUCT<web: STRING>, "
    "available_markets ARRAY<STRING>"
)

ARTIST_DOC_SCHEMA = (
    "id STRING, uri STRING, name STRING, popularity INT, genres ARRAY<STRING>, "
    "followers STRUCT<total: BIGINT>, "
    "images ARRAY<STRUCT<url: STRING, height: INT, width: INT>>, "
    "external_urls STRUCT<web: STRING>"
)

FEATURE_FIELDS = (
    ("danceability", "DOUBLE"), ("energy", "DOUBLE"), ("speechiness", "DOUBLE"),
    ("acousticness", "DOUBLE"), ("instrumentalness", "DOUBLE"), ("liveness", "DOUBLE"),
    ("valence", "DOUBLE"), ("loudness", "DOUBLE"), ("tempo", "DOUBLE"),
    ("key", "INT"), ("mode", "INT"), ("time_signature", "INT"), ("duration_ms", "BIGINT"),
)
FEATURE_NAMES = tuple(n for n, _ in FEATURE_FIELDS)

FEATURE_STRUCT = "STRUCT<id: STRING, " + ", ".join(f"`{n}`: {t}" for n, t in FEATURE_FIELDS) + ">"
FEATURES_BODY_SCHEMA = f"audio_features ARRAY<{FEATURE_STRUCT}>"


def decode(body: Column, schema: str) -> Column:
    """Decode a JSON object body; non-JSON or non-object bodies give null."""
    return F.from_json(body, schema, {"mode": "PERMISSIVE"})


RESPONSE_KEY = ("endpoint", "request_key", "page_no", "attempt", "received_at")


def dedupe_responses(responses: DataFrame) -> DataFrame:
    """Drop responses that landed twice.

    Rows equal in (endpoint, request_key, page_no, attempt, received_at) are
    copies, so keying on them is exact, keeps unused columns (such as large
    bodies) prunable, and collapses copies map-side before the shuffle.
    """
    return responses.dropDuplicates(list(RESPONSE_KEY))


def successful_docs(responses: DataFrame, endpoint: str, schema: str) -> DataFrame:
    """Status-200 responses of one endpoint whose body decodes to a document with a non-empty id."""
    return (responses
            .where((F.col("endpoint") == endpoint) & (F.col("status") == 200))
            .select("request_key", "attempt", "received_at", decode(F.col("body"), schema).alias("doc"))
            .where(F.col("doc.id").isNotNull() & (F.col("doc.id") != "")))
