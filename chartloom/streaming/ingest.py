"""Chart-file ingestion as a stream: each landed file is parsed exactly once.

The file source remembers which files it has seen in the checkpoint; each
micro-batch replaces only the rows of the files it carries, so replaying a
batch after a failure rewrites the same output instead of adding rows. Late
files join the others of their date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.dates import chart_date_from_file
from chartloom.sources.chart_csv import INGESTED_COLUMNS, is_complete_download, parse_chart_files
from chartloom.sources.sinks import replace_files
from chartloom.streaming.common import run_to_end


def store_files(files: DataFrame, out: str) -> None:
    """Parse landed files (file_name, content) into ``charts`` and ``quarantine`` under ``out``, both by chart date."""
    rows, bad = parse_chart_files(files)
    names = files.select(F.col("file_name").alias("source_file"), chart_date_from_file("file_name").alias("chart_date"))
    replace_files(rows, out + "/charts", names)
    replace_files(bad, out + "/quarantine", names)


def ingest_chart_stream(files: DataFrame, out: str, checkpoint: str) -> None:
    """Run the ingestion over a stream of (file_name, modified, content) rows until drained."""
    run_to_end(files.where(is_complete_download("file_name")).writeStream.foreachBatch(
        lambda batch, _: store_files(batch, out)), checkpoint)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """The stored chart rows of an ingestion output folder."""
    schema = ("rank INT, uri STRING, artist_names STRING, track_name STRING, source STRING, "
              "peak_rank INT, previous_rank INT, weeks_on_chart INT, streams BIGINT, "
              "fetched_at DATE, chart_date DATE, source_file STRING")
    return spark.read.schema(schema).parquet(out + "/charts").select(*INGESTED_COLUMNS)
