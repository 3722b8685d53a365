"""Batch ingestion of newly downloaded chart files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.sources.chart_csv import data_lines, is_complete_download, parse_chart_lines


def union_batches(*batches: DataFrame | None) -> DataFrame:
    """All rows of several batches. A column that a batch lacks is null there; missing batches (None) are skipped."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [b for b in batches if b is not None])


def new_complete_files(inbox_files: DataFrame, chart_entries: DataFrame) -> DataFrame:
    """Complete downloads ('.csv') that no stored chart row names as its source_file."""
    seen = chart_entries.select(F.col("source_file").alias("file_name")).distinct()
    return (inbox_files.where(is_complete_download("file_name"))
            .join(seen, "file_name", "left_anti"))


def line_faults(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(malformed lines, line counts per file) of the complete files of ``files`` (folder, file_name, content).

    Lines end at a line feed here, also inside quotes, so that their numbers
    are those that a text editor shows. Files that repeat count once.
    """
    complete = files.where(is_complete_download("file_name"))
    lines = parse_chart_lines(data_lines(complete, "\n")).select("folder", "file_name", "line_no", "reason", "line")
    bad = F.col("reason").isNotNull()
    counts = lines.groupBy("folder", "file_name").agg(
        F.count_distinct(F.when(~bad, F.col("line_no"))).alias("good"), F.count_distinct(F.when(bad, F.col("line_no"))).alias("malformed"))
    return lines.where(bad).distinct(), (
        complete.select("folder", "file_name").distinct().join(counts, ["folder", "file_name"], "left").fillna(0, ["good", "malformed"]))
