"""Chart-row preparation shared by every chart job.

Landed chart rows can repeat (a file ingested twice), a week can land in
several files (a re-download), and some files carry no date in their name.
These helpers give each job the rows it should see:

* ``dated_rows``: rows whose file name holds a chart date, copies once.
* ``current_rows``: per chart and week only the newest landed file.

The newest file of each chart-week is found among the distinct files, a short
list, and joined to the rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.dates import chart_date_from_file, chart_name
from chartloom.functions.ids import normalize_track_id

CHART_COLUMNS = ("rank", "uri", "artist_names", "track_name", "source", "peak_rank",
                 "previous_rank", "weeks_on_chart", "streams")

# Rows equal in these columns are copies of one landed row.
ROW_KEY = ("source_file", "file_modified", "rank")


def with_chart_keys(df: DataFrame) -> DataFrame:
    """Add ``chart`` (name before '-weekly') and ``chart_date`` (first date in the file name)."""
    return (df.withColumn("chart", chart_name("source_file"))
              .withColumn("chart_date", chart_date_from_file("source_file")))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats once.

    Landed rows that agree on (source_file, file_modified, rank) are copies,
    so de-duplicating on that key is exact. Keying on it (rather than on
    every column) lets Catalyst prune the columns a job does not use, and
    the map-side partial aggregate collapses piles of copies before the
    shuffle.
    """
    return df.dropDuplicates(list(ROW_KEY))


def dated_rows(chart_entries: DataFrame, *columns: str) -> DataFrame:
    """Rows whose file name holds a chart date, with chart keys, copies once.

    Only ``columns`` and the row key are read; copies are removed by hashing
    these, where keeping one whole row per key would need a sort.
    """
    rows = chart_entries.select(*dict.fromkeys((*ROW_KEY, *columns))).distinct()
    return with_chart_keys(rows).where(F.col("chart_date").isNotNull())


def chart_dates(chart_entries: DataFrame) -> list[date]:
    """The chart dates of all landed files, one for each week: a short list."""
    files = with_chart_keys(chart_entries.select("source_file").distinct())
    return [r["chart_date"] for r in files.select("chart_date").distinct().where("chart_date is not null").collect()]


def current_rows(chart_entries: DataFrame, *columns: str) -> DataFrame:
    """Rows of the newest file (greatest file_modified, then source_file) per chart-week, copies once.

    With ``columns``, only these, the row key and the chart keys are returned.
    Rows are dealt by file and sorted once, for finding copies and for the
    join with the newest files: a sort can spill, and holds a row once, where
    hashing holds it twice. The number of partitions is given, as Spark would
    merge them until each is large.
    """
    files = with_chart_keys(chart_entries.groupBy("source_file").agg(F.max("file_modified").alias("file_modified")))
    # Files without a date get no name here and so join with nothing; a filter would be tried on every row instead of every file.
    dated = F.when(F.col("chart_date").isNotNull(), F.struct("file_modified", "source_file"))
    newest = files.groupBy("chart", "chart_date").agg(F.max(dated).alias("f")).select("chart", "chart_date", "f.*")
    rows = chart_entries.select(*dict.fromkeys((*ROW_KEY, *columns))) if columns else chart_entries
    copies = Window.partitionBy(*dict.fromkeys((*ROW_KEY, *columns))).orderBy("rank")
    parts = int(chart_entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    once = (rows.repartition(parts, "source_file", "file_modified").withColumn("_copy", F.row_number().over(copies))
            .where("_copy = 1").drop("_copy"))
    return once.join(newest, ["source_file", "file_modified"])


def with_track_id(df: DataFrame, uri_col: str = "uri") -> DataFrame:
    """Add ``track_id``: the bare track id normalised from ``uri_col``."""
    return df.withColumn("track_id", normalize_track_id(uri_col))


def latest_snapshot(chart_entries: DataFrame) -> DataFrame:
    """Per chart, every row of its most recently landed file (by file time, then name).

    Chosen by landing time rather than chart date, so a late-landed older
    week wins when its file is the newest. Files without a date belong to
    their chart too.
    """
    # The newest files are found among the distinct ones, so older rows are never moved.
    files = chart_entries.select("source_file", "file_modified").distinct().withColumn("chart", chart_name("source_file"))
    newest = files.groupBy("chart").agg(F.max(F.struct("file_modified", "source_file")).alias("f")).select("chart", "f.*")
    rows = chart_entries.select(*ROW_KEY, *CHART_COLUMNS[1:]).join(newest, ["source_file", "file_modified"])
    return rows.distinct().select("chart", "source_file", "file_modified", *CHART_COLUMNS)
