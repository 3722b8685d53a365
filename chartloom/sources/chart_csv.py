"""Parsing landed chart CSV files held as text (one row per file).

A downloaded chart file is UTF-8 with a BOM, a header line, CRLF line ends
and quoted text with doubled quotes. Files arrive as rows of
(file_name, modified, content) -- from the landed ``inbox_files`` table or
from a folder read with Spark's ``binaryFile`` source -- so parsing is a
distributed ``split`` and one pattern per line, with no per-file driver work.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.dates import chart_date_from_file

CHART_CSV_HEADER = ("rank", "uri", "artist_names", "track_name", "source", "peak_rank",
                    "previous_rank", "weeks_on_chart", "streams")
CHART_CSV_TYPES = dict(zip(CHART_CSV_HEADER, ("int", "string", "string", "string", "string", "int", "int", "int", "bigint")))
#: Values that a line may leave empty.
OPTIONAL = ("uri", "artist_names", "streams")
#: A value after the comma before it: quoted, with quotes inside doubled, or free of quotes and commas.
_VALUE = r',("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

INGESTED_COLUMNS = ("chart_date", "source_file", "fetched_at") + CHART_CSV_HEADER


def is_complete_download(file_name) -> "F.Column":
    """Finished downloads end in '.csv' (case matters); '.crdownload' files are partial."""
    return F.col(file_name).endswith(".csv") if isinstance(file_name, str) else file_name.endswith(".csv")


def data_lines(files: DataFrame, line_end: str = "\r\n") -> DataFrame:
    """One row per non-empty line after the header: line_no (from 1, the header) and line, beside the other columns.

    A carriage return that is left at the end of a line isn't part of it.
    """
    line = F.col("line")
    return (files.select(*[c for c in files.columns if c != "content"],
                         F.posexplode(F.split("content", line_end)).alias("pos", "line"))
            .withColumn("line", F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line))
            .where((F.col("pos") > 0) & (F.col("line") != ""))
            .withColumn("line_no", (F.col("pos") + 1).cast("int")).drop("pos"))


def parse_chart_lines(lines: DataFrame) -> DataFrame:
    """Add ``r``, the nine typed values of ``line``, and ``reason``, why it doesn't have them (null if it does).

    The reason is the first of: bad_quotes, field_count, missing_value and
    bad_number. Empty values are null; nothing is trimmed.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(_VALUE), F.lit(1))
    plain = lambda x: F.nullif(F.replace(F.regexp_replace(x, '^"|"$', ""), F.lit('""'), F.lit('"')), F.lit(""))
    value = {c: F.get("_values", i) for i, c in enumerate(CHART_CSV_HEADER)}
    missing = reduce(or_, [value[c].isNull() for c in CHART_CSV_HEADER if c not in OPTIONAL])
    no_number = reduce(or_, [~value[c].rlike(r"^-?[0-9]+\z") | value[c].try_cast(t).isNull()
                             for c, t in CHART_CSV_TYPES.items() if t != "string" and c not in OPTIONAL])
    streams = value["streams"]
    no_number |= streams.isNotNull() & (~streams.rlike(r"^-?[0-9]+\z") | streams.try_cast("bigint").isNull())
    return (lines.withColumn("_raw", raw).withColumn("_values", F.transform("_raw", plain))
            # Parts that don't give the line back leave something between them that is no value.
            .withColumn("reason", F.when(F.array_join("_raw", ",") != F.col("line"), "bad_quotes")
                        .when(F.size("_raw") != len(CHART_CSV_HEADER), "field_count")
                        .when(missing, "missing_value").when(no_number, "bad_number"))
            .withColumn("r", F.struct(*[value[c].try_cast(t).alias(c) for c, t in CHART_CSV_TYPES.items()]))
            .drop("_raw", "_values"))


def _rows_and_quarantine(parsed: DataFrame, fallback_date: Column | None = None) -> tuple[DataFrame, DataFrame]:
    date = chart_date_from_file("file_name", fallback_date)
    rows = parsed.where(F.col("reason").isNull()).select(
        date.alias("chart_date"), F.col("file_name").alias("source_file"), date.alias("fetched_at"), "r.*")
    return rows, parsed.where(F.col("reason").isNotNull()).select(
        date.alias("chart_date"), F.col("file_name").alias("source_file"), "line_no", "line", "reason")


def parse_chart_files(files: DataFrame, fallback_date: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Split files into (rows, quarantine).

    rows: chart_date, source_file, fetched_at and the 9 typed columns.
    quarantine: chart_date, source_file, line_no, line and reason of the lines
    that do not give 9 values of the declared types. A file without a date in
    its name takes ``fallback_date``.
    """
    return _rows_and_quarantine(parse_chart_lines(data_lines(files)), fallback_date)


def read_download_folder(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read a download folder as (file_name, modified, size_bytes, content) rows.

    Uses the ``binaryFile`` source, which yields one row per file with its
    modification time, so the same parsing serves batch and stream.
    """
    reader = spark.readStream if streaming else spark.read
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    df = reader.format("binaryFile").schema(schema).load(path)
    return df.select(F.element_at(F.split("path", "/"), -1).alias("file_name"),
                     F.col("modificationTime").alias("modified"),
                     F.col("length").alias("size_bytes"),
                     F.decode("content", "UTF-8").alias("content"))


def read_chart_csv_folder(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read landed chart CSV files line by line from a folder.

    Suits large files, which are split over tasks, where ``parse_chart_files``
    holds a whole file per row. Partial downloads are skipped. Returns (rows,
    quarantine) like ``parse_chart_files``, but a split file has no line
    numbers, so ``line_no`` is null. Lines that equal the header are skipped.
    """
    lines = (spark.read.option("lineSep", "\r\n").option("pathGlobFilter", "*.csv").text(path)
             .select(F.col("_metadata.file_name").alias("file_name"), F.lit(None).cast("int").alias("line_no"),
                     F.col("value").alias("line"))
             .where((F.col("line") != "") & (F.ltrim("line", F.lit("\ufeff")) != ",".join(CHART_CSV_HEADER))))
    return _rows_and_quarantine(parse_chart_lines(lines))
