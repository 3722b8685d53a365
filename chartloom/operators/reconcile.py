"""Prove that ingestion lost or changed nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.ids import normalize_track_id
from chartloom.sources.chart_csv import CHART_CSV_HEADER, data_lines, is_complete_download, parse_chart_lines


def compare_with_stored(files: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare raw chart files (file_name, content) with the chart rows stored from them.

    Rows of both sides go through one grouped pass, in which nulls are equal
    like any other value. Each file gets one row: malformed lines; distinct
    rows in both (matched), only in the file (raw_only) or only stored
    (stored_only); and state, which is not_ingested, complete or different.
    """
    files = files.where(is_complete_download("file_name"))
    names = files.select("file_name").distinct()
    values = [F.col(f"r.{c}").alias(c) if c != "uri" else normalize_track_id("r.uri").alias(c) for c in CHART_CSV_HEADER]
    bad = F.col("reason").isNotNull()
    # A malformed line counts for itself, by its number; it has no values.
    raw = parse_chart_lines(data_lines(files, "\n")).select(
        "file_name", F.when(bad, F.col("line_no")).alias("bad_line"),
        F.when(~bad, F.struct(*values)).alias("row"), F.lit(True).alias("in_file"), F.lit(False).alias("in_store"))
    ours = stored.withColumn("uri", normalize_track_id("uri")).select(
        F.col("source_file").alias("file_name"), F.lit(None).cast("int").alias("bad_line"),
        F.struct(*CHART_CSV_HEADER).alias("row"), F.lit(False).alias("in_file"), F.lit(True).alias("in_store"),
    ).join(F.broadcast(names), "file_name", "left_semi")  # names are few beside stored rows, which then needn't be moved to be picked
    rows = raw.unionByName(ours).groupBy("file_name", "bad_line", "row").agg(
        F.max("in_file").alias("in_file"), F.max("in_store").alias("in_store"))
    both = {"malformed": F.col("bad_line").isNotNull(), "matched": F.col("in_file") & F.col("in_store"),
            "raw_only": F.col("bad_line").isNull() & ~F.col("in_store"), "stored_only": ~F.col("in_file")}
    counts = rows.groupBy("file_name").agg(*[F.count_if(c).cast("int").alias(n) for n, c in both.items()])
    out = names.join(counts, "file_name", "left").fillna(0, list(both))
    state = (F.when(F.col("matched") + F.col("stored_only") == 0, "not_ingested")
             .when(F.col("malformed") + F.col("raw_only") + F.col("stored_only") == 0, "complete").otherwise("different"))
    return out.select("file_name", state.alias("state"), *both)
