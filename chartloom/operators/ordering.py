"""Row numbers over a global order without funnelling rows into one task.

``row_number()`` over an unpartitioned (or hot-partitioned) window moves
every row of the group into a single task. Here the rows are range-sorted
across many partitions instead (Spark samples the sort key to balance
them), the sorted result is checkpointed so later passes see the same
partitions, and each row's position is its offset within its partition
plus the row count of all earlier partitions, a table with one row per
partition.

Positions rely on ``monotonically_increasing_id`` placing the partition
index in the upper bits and the position within the partition in the lower
33 bits, as documented for that function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.session import checkpointed

_LOW_BITS = 33


def global_row_number(df: DataFrame, order: list, name: str = "row_no") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` over the whole DataFrame."""
    # Persist the input so the sort's sampling pass and the sort itself read it once.
    src = df.persist()
    ordered = checkpointed(src.orderBy(*order)
                           .withColumn("_pid", F.spark_partition_id())
                           .withColumn("_mid", F.monotonically_increasing_id()))
    src.unpersist()
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a running sum over it is tiny.
    offsets = counts.select("_pid", (F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _LOW_BITS)
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + local + 1)
            .drop("_pid", "_mid", "_off"))


def rank_within(df: DataFrame, group: str, order: list, name: str = "rank") -> DataFrame:
    """Add ``name`` = 1-based position within ``group`` when ordered by (group, *order).

    Built from the global numbering minus each group's first number, so a
    very large group is still spread over many tasks.
    """
    numbered = global_row_number(df, [F.col(group)] + list(order), "_g")
    first = numbered.groupBy(group).agg(F.min("_g").alias("_g0"))
    return (numbered.join(first, group)
            .withColumn(name, (F.col("_g") - F.col("_g0") + 1).cast("int"))
            .drop("_g", "_g0"))


def global_running_sum(df: DataFrame, order: list, value: str, name: str) -> DataFrame:
    """Add ``name`` = sum of ``value`` over all rows up to and including this one in ``order``.

    Each sorted partition sums its own rows; earlier partitions contribute
    through a one-row-per-partition offset table.
    """
    src = df.persist()
    ordered = checkpointed(src.orderBy(*order)
                           .withColumn("_pid", F.spark_partition_id())
                           .withColumn("_mid", F.monotonically_increasing_id()))
    src.unpersist()
    totals = ordered.groupBy("_pid").agg(F.sum(value).alias("_t"))
    offsets = totals.select("_pid", F.sum("_t").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_off"))
    within = F.sum(value).over(Window.partitionBy("_pid").orderBy("_mid")
                               .rowsBetween(Window.unboundedPreceding, 0))
    return (ordered.withColumn("_in", within).join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_in"))
            .drop("_pid", "_mid", "_off", "_in"))
