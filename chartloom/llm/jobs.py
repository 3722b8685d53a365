"""The text operators applied to whole landed tables.

Every job takes (spark, data_dir), the folder holding ``<table>.parquet``, and
returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm import jaccard, language, lattice, line_dedup, mixing, packing, quality, rules, span_dedup, topk
from chartloom.llm.common import fold
from chartloom.sources.tables import read_table


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: a fifth of the ids is held out, the good labels of the others are learnt from."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    train = fold("doc_id", 5) != 0
    model = quality.fit(docs.where(train), labels.where(train & (F.col("quality") == 1)))
    return quality.score(docs.select("doc_id", (~train).alias("held_out"), "text"), model).drop("text")


def text_likelihood(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Log10 probability of every document under word and subword models of six sevenths of them.

    ``vocabulary`` is a SentencePiece model file, by default the 32k one in the folder $TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (fold("doc_id", 7) != 2).alias("train"))
    model = lattice.fit(docs, path)
    return lattice.score(docs, model).select(
        "doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the ids."""
    docs = read_table(spark, data_dir, "documents")
    held = fold("doc_id", 4) == 2
    model = language.fit(docs.where(~held))
    return language.identify(docs.select("doc_id", held.alias("held_out"), "text"), model).drop("text")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether it passes the quality rules.

    The rule that rejected it first is left out, as that depends on measured times.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return rules.apply_rules(docs).drop("text", "rejected_by")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the groups of lines that an earlier one has."""
    return line_dedup.remove_repeated(read_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents repeated at random so that small sources weigh more, in random order."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.replicate(docs, mixing.repetition_rates(docs))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 8,192 characters, no two of one source or text in one."""
    return packing.pack(read_table(spark, data_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of sentences that an earlier one has."""
    return span_dedup.remove_repeated(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best partners, by inner product in steps of 1/1024, of every hundredth embedding among all others."""
    rows = read_table(spark, data_dir, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = rows.where(finite).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(F.lit(1024.0) * x.cast("double")).cast("long")).alias("vector"))
    return topk.top_k(whole, whole.where(F.col("vec_id") % 100 == 0))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to nine tenths."""
    return jaccard.similarity_groups(read_table(spark, data_dir, "documents"), size=3, percent=90, exact=True)
