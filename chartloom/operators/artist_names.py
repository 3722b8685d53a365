"""Credit artists by name where the catalogue doesn't know the charted track.

Charts join artist names by ``, ``, but a name may hold ``, `` itself. The text
is cut into parts, every short sequence of parts is looked up among the
catalogue's names with one join, and a walk from the left takes the longest
name found at each place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.ids import normalize_track_id, strip_unicode_space

SEPARATOR = ", "


def name_key(name: Column) -> Column:
    """What makes two spellings of a name one: outer white space and case don't count."""
    return F.lower(strip_unicode_space(name))


def catalog_names(catalog_artists: DataFrame) -> DataFrame:
    """Every name of the catalogue once: name_key and the sorted ids of the artists that have it."""
    usable = catalog_artists.where((F.col("id") != "") & F.col("name").isNotNull())
    return usable.groupBy(name_key(F.col("name")).alias("name_key")).agg(F.sort_array(F.collect_set("id")).alias("candidate_ids"))


def split_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Split ``artist_names`` of ``texts`` (distinct) into names, longest known name first from the left.

    ``names`` has name_key and candidate_ids. Returns artist_names, pos (from
    0), name as written but trimmed, and candidate_ids, an empty array for a name that is unknown.
    """
    # No sequence with more parts than the longest name can match. Trimming may take the end off one separator.
    separators = F.regexp_count("name_key", F.lit(SEPARATOR))
    longest = (names.agg(F.max(separators)).first()[0] or 0) + 2
    parts = texts.select("artist_names", F.sha2("artist_names", 256).alias("_text"), F.split("artist_names", SEPARATOR).alias("_parts"))
    spans = (parts.select("_text", "_parts", F.explode(F.sequence(F.lit(0), F.size("_parts") - 1)).alias("start"))
             .select("_text", "start", F.posexplode(F.transform(
                 F.sequence(F.lit(1), F.least(F.lit(longest), F.size("_parts") - F.col("start"))),
                 lambda n: name_key(F.array_join(F.slice("_parts", F.col("start") + 1, n), SEPARATOR)))).alias("more", "name_key")))
    found = (spans.join(names, "name_key").groupBy("_text", "start")
             .agg(F.max_by(F.struct((F.col("more") + 1).alias("n"), "candidate_ids"), "more").alias("best"))
             .groupBy("_text").agg(F.map_from_entries(F.collect_list(F.struct("start", "best"))).alias("_found")))

    unknown = F.struct(F.lit(1).alias("n"), F.array().cast("array<string>").alias("candidate_ids"))
    joined = parts.join(found, "_text", "left").withColumn("_at", F.transform(
        "_parts", lambda _, i: F.coalesce(F.try_element_at("_found", i), unknown)))
    # A name begins where the one before it ends.
    starts = F.aggregate("_at", F.struct(F.lit(0).alias("i"), F.lit(0).alias("next"), F.array().cast("array<int>").alias("starts")),
                         lambda s, a: F.struct(
                             (s["i"] + 1).alias("i"),
                             F.when(s["i"] == s["next"], s["next"] + a["n"]).otherwise(s["next"]).alias("next"),
                             F.when(s["i"] == s["next"], F.concat(s["starts"], F.array(s["i"]))).otherwise(s["starts"]).alias("starts")))
    return (joined.select("artist_names", "_parts", "_at", F.posexplode(starts["starts"]).alias("pos", "_start"))
            .withColumn("_name", F.get("_at", F.col("_start")))
            .select("artist_names", "pos",
                    strip_unicode_space(F.array_join(F.slice("_parts", F.col("_start") + 1, F.col("_name.n")), SEPARATOR)).alias("name"),
                    F.col("_name.candidate_ids").alias("candidate_ids")))


def artist_name_linking(chart_entries: DataFrame, catalog_tracks: DataFrame, catalog_artists: DataFrame) -> DataFrame:
    """Names in the artist texts of chart rows whose track the catalogue lacks, with the artists they may be.

    ``chart_rows`` counts the rows with that text, repeats included.
    """
    rows = chart_entries.where(F.col("artist_names").isNotNull()).groupBy(
        "artist_names", normalize_track_id("uri").alias("id")).agg(F.count("*").alias("n"))
    texts = (rows.join(catalog_tracks.select("id").distinct(), "id", "left_anti")
             .groupBy("artist_names").agg(F.sum("n").alias("chart_rows")))
    return split_names(texts, catalog_names(catalog_artists)).join(texts, "artist_names")
