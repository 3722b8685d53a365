"""Turn landed documents into packed training sequences, stage by stage.

``STAGES`` lists the stages in order. Each takes (spark, docs, data_dir) and
returns a DataFrame; all but the last return the columns of the documents
table, so a stage can be left out or run alone. ``run`` applies them all and
stores every stage's result, so a failed run can be followed up from the last
stored one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm import jaccard, line_dedup, mixing, packing, quality
from chartloom.session import stored
from chartloom.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the labelled good ones."""
    labels = read_table(spark, data_dir, "labels").where(F.col("quality") == 1)
    model = quality.fit(docs, labels)
    return _applied(docs, lambda d: quality.score(d, model).where("predicted = 1"), "text")


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut groups of lines that an earlier document has; documents left without text go."""
    return _measured(_applied(docs, lambda d: line_dedup.remove_repeated(d).where(
        "n_cut_lines = 0 or trim(text) != ''"), "doc_id", "text"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies, the one with the smallest id.

    Rows that repeat an id and a text become one. Rows without an id stay.
    """
    groups = jaccard.similarity_groups(docs)
    first = stored(groups.where("doc_id is null or doc_id = component_id").select(
        F.col("doc_id").alias("_first")).distinct(), "first-documents")
    return (docs.join(first, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")
            .dropDuplicates(["doc_id", "text"]))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents at random so that small sources weigh more, and shuffle them."""
    rates = mixing.repetition_rates(docs)
    return _applied(docs, lambda d: mixing.replicate(d, rates), "doc_id", "source", "text")


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 8,192 characters."""
    return packing.pack(docs)


def _applied(docs: DataFrame, operator: Callable[[DataFrame], DataFrame], *used: str) -> DataFrame:
    """The columns of ``docs`` after an operator that reads those in ``used``.

    The others go by another name meanwhile, so one called like a column that
    the operator adds keeps its values.
    """
    names = [c if c in used else f"_column_{i}" for i, c in enumerate(docs.columns)]
    return operator(docs.toDF(*names)).select(names).toDF(*docs.columns)


def _measured(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars``, where the table has it, in line with the text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", new_lines),
    ("n-gram jaccard join", distinct_documents),
    ("mixing sources", mixed_sources),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``<data_dir>/documents.parquet`` and return the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
