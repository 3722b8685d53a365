"""A star schema of chart rows: facts with number keys to tracks, labels and artists.

A member's number is given once and stored, so it means the same in every
later load. New members are numbered after the greatest key there is, over
many tasks. Run one load of a warehouse at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.operators.catalog_docs import latest_tracks
from chartloom.operators.charts import current_rows, with_track_id
from chartloom.operators.ordering import global_row_number
from chartloom.sources.sinks import read_stored, replace_by_date


def keyed_members(members: DataFrame, path: str, member: str, key: str) -> DataFrame:
    """Number the values of ``member`` that ``path`` has no key for yet, and return all keys stored there.

    Null gets no key. Values are stored exactly, one row each.
    """
    spark, wanted = members.sparkSession, members.select(member).where(F.col(member).isNotNull()).distinct()
    schema = f"`{member}` string, `{key}` bigint"
    known = read_stored(spark, path, schema, "parquet")
    last = 0
    if known is not None:
        last = known.agg(F.max(key)).first()[0] or 0
        wanted = wanted.join(known, member, "left_anti")
    new = global_row_number(wanted, [F.col(member)], key)
    new.select(member, (F.col(key) + last).alias(key)).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def load_star(chart_entries: DataFrame, catalog_tracks: DataFrame, out: str) -> None:
    """Load the current chart rows into the star schema stored in ``out``.

    keys/       numbers of tracks, labels and artists; only ever added to
    tracks/     track_key, track_id, title and isrc of the newest catalogue document
    labels/     label_key, label
    artists/    artist_key, artist_id: those credited on charted tracks
    credits/    track_key, artist_key: each pair once
    facts/      chart, rank, track_key, label_key, streams, by chart_date; a date that is loaded
                again is replaced
    """
    rows = with_track_id(current_rows(chart_entries, "uri", "source", "streams"))
    track_keys = keyed_members(rows, f"{out}/keys/tracks", "track_id", "track_key")
    label_keys = keyed_members(rows.withColumnRenamed("source", "label"), f"{out}/keys/labels", "label", "label_key")

    documents = latest_tracks(catalog_tracks, ["name", "external_ids", "artists"]).withColumnRenamed("id", "track_id")
    tracks = track_keys.join(documents, "track_id", "left")
    credits = (tracks.select("track_key", F.explode("artists.id").alias("artist_id")).where("artist_id != ''").distinct())
    artist_keys = keyed_members(credits, f"{out}/keys/artists", "artist_id", "artist_key")

    tables = {
        "tracks": tracks.select("track_key", "track_id", F.col("name").alias("title"), F.col("external_ids.isrc").alias("isrc")),
        "labels": label_keys.select("label_key", "label"),
        "artists": artist_keys.select("artist_key", "artist_id"),
        "credits": credits.join(artist_keys, "artist_id").select("track_key", "artist_key"),
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out}/{name}")
    facts = rows.join(track_keys, "track_id", "left").join(label_keys, rows["source"] == label_keys["label"], "left")
    replace_by_date(facts.select("chart", "chart_date", "rank", "track_key", "label_key", "streams"), f"{out}/facts", fmt="parquet")


def charted_facts(facts: DataFrame, tracks: DataFrame, labels: DataFrame, credits: DataFrame) -> DataFrame:
    """Every fact beside its track and label, and how many artists are credited on it."""
    artists = credits.groupBy("track_key").agg(F.count("*").cast("int").alias("artists"))
    return (facts.join(tracks.join(artists, "track_key", "left"), "track_key", "left").join(labels, "label_key", "left")
            .select("chart", "chart_date", "rank", "track_key", "label_key", "track_id", "label", "title", "isrc",
                    F.coalesce("artists", F.lit(0)).alias("artists"), "streams"))
