"""Mix sources towards target weights by repeating documents at random.

Each source gets a repetition rate: how often its documents should appear on
average. A document's own count is drawn from the Poisson distribution with
that mean, by looking up a hash of the document in the distribution's
cumulative table. The draw is the same on every run and needs no coordination
between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.llm.common import keeps_columns, small_side
from chartloom.session import stored


def repetition_rates(documents: DataFrame, weights: dict[str | None, float] | None = None, tempering: float = 0.7,
                     epochs: float = 1.0) -> DataFrame:
    """(source, rate): mean repetitions that give each source its target share of the text.

    ``weights`` names target shares by source, which need not sum to 1;
    sources it leaves out are not used. Without it a source's share is its
    size to the power ``tempering``, which lifts small sources. The result has
    ``epochs`` times the characters of the input. Documents without a source
    form one of their own.
    """
    sizes = documents.groupBy("source").agg((F.sum(F.coalesce(F.length("text"), F.lit(0))) + 1).alias("chars"))
    if weights is None:
        target = F.pow(F.col("chars").cast("double"), F.lit(tempering))
    else:
        target = F.coalesce(*[F.when(F.col("source").eqNullSafe(F.lit(k)), F.lit(float(v))) for k, v in weights.items()],
                            F.lit(0.0))
    sizes = stored(sizes.withColumn("target", target), "source-sizes")
    total = sizes.agg(F.sum("chars"), F.sum("target")).first()
    per_target = epochs * total[0] / total[1] if total[1] else 0.0
    return sizes.select("source", (F.col("target") * per_target / F.col("chars")).alias("rate"))


def cumulative_poisson(rates: DataFrame) -> DataFrame:
    """Add ``upto``: the probabilities of at most 0, 1, 2, ... repetitions, as far as doubles tell them from 1."""
    rate = F.col("rate")
    by_source = Window.partitionBy("source").orderBy("k")
    last = F.ceil(rate + 12 * F.sqrt(rate) + 24).cast("int")
    chance = F.exp(F.when(F.col("k") == 0, -rate).otherwise(
        F.col("k") * F.ln(F.when(rate > 0, rate)) - rate - F.sum(F.ln(F.greatest("k", F.lit(1)))).over(by_source)))
    return (rates.select("source", "rate", F.explode(F.sequence(F.lit(0), last)).alias("k"))
            .withColumn("chance", F.coalesce(chance, F.lit(0.0)))
            .withColumn("total", F.sum("chance").over(by_source))
            .groupBy("source", "rate").agg(F.sort_array(F.collect_list("total")).alias("upto")))


@keeps_columns("doc_id", "source", "text")
def replicate(documents: DataFrame, rates: DataFrame, seed: int = 11) -> DataFrame:
    """Repeat documents at their source's rate and shuffle the result over all partitions.

    Adds ``copy``, from 1; documents that draw 0 are left out, as are those
    whose source has no rate. Equal rows draw equal counts. Null ids and texts
    are values like any other. Rows of a partition are in random order, and so
    is their assignment to partitions, so reading the output in order is
    reading the mix at random.
    """
    table = small_side(stored(cumulative_poisson(rates), "poisson-tables").select(
        F.col("source").alias("_source"), F.col("upto").alias("_upto")), 10_000)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(1 << 53))
    count = F.size(F.filter("_upto", lambda p: p <= F.col("_draw")))
    # Numbered as read, so that rows which are equal in id and text part ways as well.
    return (documents.withColumn("_draw", draw).withColumn("_row", F.monotonically_increasing_id())
            .join(table, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_count", count).where("_count > 0")
            .select(*documents.columns, "_row", F.explode(F.sequence(F.lit(1), F.col("_count"))).alias("copy"))
            .withColumn("_at", F.xxhash64(F.lit(seed + 1), "_row", "copy"))
            .repartition("_at").sortWithinPartitions("_at").drop("_at", "_row"))
