"""Weekly chart totals kept current as chart rows stream in.

A streaming aggregate keeps the distinct ranks of every landed file, at most a
chart's length, so repeated rows count once. Files that changed in a
micro-batch are written to a change log under that batch's number, which a
replay overwrites. The current table has the newest file of each chart-week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.dates import chart_date_from_file, chart_name
from chartloom.streaming.common import latest_versions, run_to_end

FILE = ("chart", "chart_date", "source_file", "file_modified")
LOG_SCHEMA = ("chart STRING, chart_date DATE, source_file STRING, file_modified TIMESTAMP, entries INT, "
              "total_streams BIGINT, null_streams INT, version BIGINT")


def weekly_totals_stream(chart_rows: DataFrame, log_path: str, checkpoint: str) -> None:
    """Maintain the change log of file totals from a stream of chart_entries rows."""
    files = (chart_rows.withColumn("chart", chart_name("source_file")).withColumn("chart_date", chart_date_from_file("source_file"))
             .where(F.col("chart_date").isNotNull())
             .groupBy(*FILE).agg(F.collect_set(F.struct("rank", "streams")).alias("rows")))
    total = F.aggregate("rows", F.lit(0).cast("bigint"), lambda sum_, r: sum_ + F.coalesce(r["streams"], F.lit(0)))
    totals = files.select(*FILE, F.size("rows").alias("entries"), total.alias("total_streams"),
                          F.size(F.filter("rows", lambda r: r["streams"].isNull())).alias("null_streams"))
    run_to_end(totals.writeStream.outputMode("update").foreachBatch(
        lambda batch, number: batch.write.mode("overwrite").parquet(f"{log_path}/version={number}")), checkpoint)


def current_totals(spark: SparkSession, log_path: str) -> DataFrame:
    """Totals of the newest file of each chart-week."""
    files = latest_versions(spark.read.schema(LOG_SCHEMA).parquet(log_path), list(FILE))
    newest = files.groupBy("chart", "chart_date").agg(F.max_by(
        F.struct("source_file", "entries", "total_streams", "null_streams"), F.struct("file_modified", "source_file")).alias("f"))
    return newest.select("chart", "chart_date", "f.*")
