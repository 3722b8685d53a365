"""Call outcomes decided continuously as response attempts land.

A streaming aggregate keeps the distinct attempts of every (endpoint,
request_key, page_no), so repeated attempts count once and late ones find
their call. When attempts of a key land, its calls are decided again as in the
batch job. Calls that are new or decided otherwise than before are written to a
change log under the micro-batch's number, which a replay overwrites; the
current outcomes are the newest version of each call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators.responses import CALL_KEY, request_outcomes
from chartloom.streaming.common import latest_versions, run_to_end

LOG_SCHEMA = ("endpoint STRING, request_key STRING, page_no INT, started_at TIMESTAMP, outcome STRING, "
              "deciding_attempt INT, status INT, attempts_seen INT, version BIGINT")
#: Attempts are kept on disk, as they can outgrow an executor's memory.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _write_changes(log_path: str):
    def write(batch: DataFrame, number: int) -> None:
        decided = request_outcomes(batch.select(*CALL_KEY, F.inline("attempts")))
        if number:
            earlier = batch.sparkSession.read.schema(LOG_SCHEMA).parquet(log_path).where(F.col("version") < number)
            decided = decided.subtract(_newest(earlier))
        decided.write.mode("overwrite").parquet(f"{log_path}/version={number}")
    return write


def outcome_stream(responses: DataFrame, log_path: str, checkpoint: str) -> None:
    """Maintain the call-outcome change log from a stream of api_responses rows."""
    keys = responses.groupBy(*CALL_KEY).agg(F.collect_set(F.struct("received_at", "attempt", "status")).alias("attempts"))
    run_to_end(keys.writeStream.outputMode("update").foreachBatch(_write_changes(log_path)), checkpoint, dict([STATE_STORE]))


def _newest(log: DataFrame) -> DataFrame:
    return latest_versions(log, [*CALL_KEY, "started_at"]).drop("version")


def current_outcomes(spark: SparkSession, log_path: str) -> DataFrame:
    """Current call outcomes: the newest version of each call in the change log."""
    return _newest(spark.read.schema(LOG_SCHEMA).parquet(log_path))
