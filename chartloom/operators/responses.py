"""Operators over landed catalogue-API call attempts.

Every attempt of every call lands as one row (status null for a timeout).
These operators decide call outcomes under each endpoint's retry policy,
resolve documents and unwrap feature batches, all as grouped plans keyed
by request so the work spreads across the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.operators.charts import dated_rows, distinct_rows, with_chart_keys, with_track_id
from chartloom.operators.dimensions import merge_tracks, track_updates
from chartloom.operators.enrich import credit_rows, rows_by_track, track_credits
from chartloom.sources.payloads import (ARTIST_DOC_SCHEMA, FEATURE_NAMES, FEATURES_BODY_SCHEMA,
                                        TRACK_DOC_SCHEMA, decode, dedupe_responses,
                                        successful_docs)

# Retry policy per endpoint: attempts allowed per call, and whether a failure
# other than a rate limit (429) is retried.
RETRY_POLICY = {
    "tracks": (3, "rate_limit_only"),
    "artists": (3, "rate_limit_only"),
    "audio-features": (3, "any_failure"),
    "search": (4, "any_failure"),
}

CALL_KEY = ("endpoint", "request_key", "page_no")


def _policy_limit(endpoint: Column) -> Column:
    expr = None
    for name, (limit, _) in RETRY_POLICY.items():
        expr = (F.when(endpoint == name, F.lit(limit)) if expr is None
                else expr.when(endpoint == name, F.lit(limit)))
    return expr.otherwise(F.lit(1))


def _retries_any(endpoint: Column) -> Column:
    names = [n for n, (_, mode) in RETRY_POLICY.items() if mode == "any_failure"]
    return endpoint.isin(*names)


def calls(responses: DataFrame) -> DataFrame:
    """Group attempts into calls.

    A call of one (endpoint, request_key, page_no) runs from an attempt-1 row
    up to the next attempt-1 row, by received_at. Returns the attempts with
    ``started_at`` (the call's first received_at) and ``seq`` (1-based
    position within the call); attempts before any attempt 1 belong to no call.
    """
    r = dedupe_responses(responses)
    by_key = Window.partitionBy(*CALL_KEY).orderBy("received_at", "attempt")
    r = r.withColumn("_call", F.sum(F.when(F.col("attempt") == 1, 1).otherwise(0)).over(by_key))
    r = r.where(F.col("_call") > 0)
    in_call = Window.partitionBy(*CALL_KEY, "_call").orderBy("received_at", "attempt")
    return (r.withColumn("seq", F.row_number().over(in_call))
             .withColumn("started_at", F.min("received_at").over(
                 Window.partitionBy(*CALL_KEY, "_call"))))


def request_outcomes(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Decide each call: ok, not_found, error, or exhausted after the allowed attempts.

    With ``strict``, a call that ends in an error fails the job instead.
    """
    c = calls(responses)
    limit = _policy_limit(F.col("endpoint"))
    walked = c.where(F.col("seq") <= limit)
    status = F.col("status")
    retried = (F.when(_retries_any(F.col("endpoint")), status.isNull() | (status != 200))
               .otherwise(status.isNotNull() & (status == 429)))
    decides = walked.withColumn("_decides", ~retried)
    agg = (decides.groupBy(*CALL_KEY, "started_at")
           .agg(F.min(F.when(F.col("_decides"), F.col("seq"))).alias("_first"),
                F.count(F.lit(1)).alias("_walked"),
                F.min_by(F.struct("attempt", "status"),
                         F.when(F.col("_decides"), F.col("seq"))).alias("_d")))
    decided = F.col("_first").isNotNull()
    outcome = (F.when(~decided, "exhausted")
               .when(F.col("_d.status") == 200, "ok")
               .when(F.col("_d.status") == 404, "not_found")
               .otherwise(F.raise_error(F.concat_ws(" ", F.lit("failed call:"), *CALL_KEY, F.lit("status"), "_d.status"))
                          if strict else F.lit("error")))
    return agg.select(
        *CALL_KEY, "started_at", outcome.alias("outcome"),
        F.when(decided, F.col("_d.attempt")).alias("deciding_attempt"),
        F.when(decided, F.col("_d.status")).alias("status"),
        F.when(decided, F.col("_first")).otherwise(F.col("_walked")).cast("int").alias("attempts_seen"))


def resolved_track_docs(responses: DataFrame) -> DataFrame:
    """One track document per returned id from successful lookups; newest response wins."""
    docs = successful_docs(responses, "tracks", TRACK_DOC_SCHEMA)
    best = (docs.groupBy(F.col("doc.id").alias("id"))
            .agg(F.max_by(F.struct("request_key", "received_at", "doc"),
                          F.struct("received_at", "request_key")).alias("b")))
    return best.select(
        "id", F.col("b.request_key").alias("request_key"),
        F.col("b.received_at").alias("received_at"),
        F.col("b.doc.name").alias("name"), F.col("b.doc.popularity").alias("popularity"),
        F.col("b.doc.duration_ms").alias("duration_ms"),
        F.col("b.doc.album.id").alias("album_id"),
        F.coalesce(F.col("b.doc.artists.id"), F.array().cast("array<string>")).alias("artist_ids"))


def docs_by_returned_id(responses: DataFrame, endpoint: str, schema: str) -> DataFrame:
    """Newest successful document per returned id (ties: greater request_key), flattened."""
    docs = successful_docs(responses, endpoint, schema)
    return (docs.groupBy(F.col("doc.id").alias("_id"))
            .agg(F.max_by(F.col("doc"), F.struct("received_at", "request_key")).alias("d"))
            .select("d.*"))


def docs_by_request(responses: DataFrame, endpoint: str, schema: str) -> DataFrame:
    """Per request_key, the newest successful document (ties: greater attempt)."""
    docs = successful_docs(responses, endpoint, schema)
    return (docs.groupBy("request_key")
            .agg(F.max_by(F.col("doc"), F.struct("received_at", "attempt")).alias("doc")))


def track_info(chart_entries: DataFrame, responses: DataFrame) -> DataFrame:
    """Per chart date, metadata of each distinct charted track its lookup found.

    The document is the one returned for the requested id, and its own
    ``uri``/``id`` are reported even when they differ from the request.
    """
    requested = (with_track_id(with_chart_keys(chart_entries))
                 .where(F.col("chart_date").isNotNull() & F.col("track_id").isNotNull())
                 .select("chart_date", F.col("track_id").alias("requested_id")).distinct())
    docs = docs_by_request(responses, "tracks", TRACK_DOC_SCHEMA)
    joined = requested.join(docs, requested["requested_id"] == docs["request_key"], "inner")
    return joined.select(
        "chart_date", "requested_id", F.col("doc.uri").alias("uri"),
        F.col("doc.id").alias("track_id"), F.col("doc.duration_ms").alias("duration_ms"),
        F.col("doc.explicit").alias("explicit"), F.col("doc.external_ids.isrc").alias("isrc"),
        F.col("doc.album.album_type").alias("album_type"),
        F.col("doc.album.release_date").alias("album_release_date"),
        F.col("doc.album.name").alias("album_name"),
        F.col("chart_date").alias("fetched_at"))


def lookup_artist_credits(chart_entries: DataFrame, responses: DataFrame) -> DataFrame:
    """The credit fan-out driven by lookup responses: documents count under their own id."""
    tracks = docs_by_returned_id(responses, "tracks", TRACK_DOC_SCHEMA).select("id", "artists")
    artists = docs_by_returned_id(responses, "artists", ARTIST_DOC_SCHEMA).select(
        "id", "name", "popularity", "followers")
    out = credit_rows(rows_by_track(chart_entries, "streams"), track_credits(tracks, artists))
    return out.select("source_file", "rank", "chart_date", "track_id", "credit_pos", "artist_id",
                      "artist_name_from_track", "track_found", "artist_found", "artist_name",
                      "artist_popularity", "artist_followers", "streams")


def response_features(responses: DataFrame) -> DataFrame:
    """Every feature record returned by successful audio-feature lookups, with its array index."""
    # Copies are identical, so filtering before de-duplication is exact and lets
    # both predicates reach the Parquet scan.
    r = dedupe_responses(responses.where(
        (F.col("endpoint") == "audio-features") & (F.col("status") == 200)))
    body = decode(F.col("body"), FEATURES_BODY_SCHEMA)
    return (r.select("request_key", "received_at",
                     F.posexplode(body["audio_features"]).alias("pos", "f"))
             .where(F.col("f").isNotNull() & F.col("f.id").isNotNull() & (F.col("f.id") != ""))
             .select("request_key", "received_at", "pos", "f.id", *[f"f.{n}" for n in FEATURE_NAMES]))


def resolved_feature_records(responses: DataFrame) -> DataFrame:
    """One feature record per id: newest response, then greater request_key, then smaller index."""
    recs = response_features(responses)
    best = (recs.groupBy("id")
            .agg(F.max_by(F.struct(*FEATURE_NAMES),
                          F.struct("received_at", "request_key", (-F.col("pos")).alias("p"))).alias("r")))
    return best.select("id", "r.*")


def response_chart_features(chart_entries: DataFrame, responses: DataFrame) -> DataFrame:
    """Dated chart rows joined to the feature records unwrapped from lookup responses."""
    rows = with_track_id(dated_rows(chart_entries, "uri", "streams")).select(
        "source_file", "rank", "chart_date", "track_id", "streams")
    feats = resolved_feature_records(responses)
    return (rows.join(feats, rows["track_id"] == feats["id"], "inner")
                .select("source_file", "rank", "chart_date", "track_id", "streams", "id",
                        *FEATURE_NAMES))


def feature_request_batches(chart_entries: DataFrame, size: int = 5) -> DataFrame:
    """Cut each file's track ids, in rank order, into consecutive batches of ``size``.

    One window per file (at most a chart's length of rows) numbers the ids;
    batches are then grouped and joined in rank order.
    """
    rows = with_track_id(distinct_rows(chart_entries)).where(F.col("track_id").isNotNull())
    w = Window.partitionBy("source_file").orderBy("rank", "file_modified")
    numbered = rows.withColumn("_n", F.row_number().over(w) - 1)
    grouped = (numbered.withColumn("batch_no", F.floor(F.col("_n") / size).cast("int"))
               .groupBy("source_file", "batch_no")
               .agg(F.sort_array(F.collect_list(F.struct("_n", "track_id"))).alias("_ids")))
    return grouped.select("source_file", "batch_no",
                          F.array_join(F.col("_ids.track_id"), ",").alias("ids"),
                          F.size("_ids").cast("int").alias("n_ids"))


def enrichment_gaps(chart_entries: DataFrame, catalog_tracks: DataFrame, catalog_artists: DataFrame,
                    audio_features: DataFrame, responses: DataFrame) -> DataFrame:
    """Charted tracks with incomplete data: what is missing, and how the last lookup for it ended.

    track_state is known, never_requested, other_id (the answer was about
    another track) or the outcome of the latest call. missing_artists are credited
    artists that neither the catalogue nor a lookup has.
    """
    charted = (with_track_id(with_chart_keys(chart_entries.select("source_file", "uri").distinct()))
               .where(F.col("track_id").isNotNull()).groupBy("track_id").agg(F.max("chart_date").alias("last_charted")))
    known = merge_tracks(None, track_updates(catalog_tracks, responses)).select(F.col("id").alias("track_id"), "artist_ids")
    last_call = (request_outcomes(responses.where(F.col("endpoint") == "tracks"))
                 .groupBy(F.col("request_key").alias("track_id")).agg(F.max_by("outcome", "started_at").alias("outcome")))
    artists = catalog_artists.select("id").union(successful_docs(responses, "artists", ARTIST_DOC_SCHEMA).select("doc.id"))
    missing = (known.join(charted, "track_id", "left_semi").select("track_id", F.explode("artist_ids").alias("id"))
               .where("id != ''").join(artists, "id", "left_anti")
               .groupBy("track_id").agg(F.sort_array(F.collect_set("id")).alias("missing_artists")))
    heard = audio_features.select("id").union(response_features(responses).select("id")).select(
        F.col("id").alias("track_id"), F.lit(True).alias("has_features")).distinct()
    state = (F.when(F.col("_known"), "known").when(F.col("outcome").isNull(), "never_requested")
             .when(F.col("outcome") == "ok", "other_id").otherwise(F.col("outcome")))
    return (charted.join(known.select("track_id", F.lit(True).alias("_known")), "track_id", "left")
            .join(last_call, "track_id", "left").join(missing, "track_id", "left").join(heard, "track_id", "left")
            .select("track_id", "last_charted", state.alias("track_state"),
                    F.coalesce("missing_artists", F.array().cast("array<string>")).alias("missing_artists"),
                    F.coalesce("has_features", F.lit(False)).alias("has_features"))
            .where("track_state != 'known' or size(missing_artists) > 0 or not has_features"))
