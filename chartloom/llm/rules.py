"""Quality rules that run as a short-circuit cascade.

A document is rejected by the first rule that it breaks, so the order of the
rules changes the cost but not the verdict. A sample tells what each rule
costs and which documents it rejects. The order then takes, again and again,
the rule that rejects most of the documents still left per unit of cost.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.llm.common import WORD_BREAK, keeps_columns, let, some_rows

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A named condition that rejects a row; ``cost`` is in seconds for the sample once measured."""

    name: str
    rejects: Column
    cost: float = 0.0
    rejected: float = 0.0


def words(text: Column) -> Column:
    """The words of a text: what lies between ASCII white space. Null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def repeated_lines(text: Column) -> Column:
    """How many lines that hold a word equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(found: Column) -> Column:
    """How many of a text's words lie in a three-word window that occurs at least twice in it.

    Windows are compared by 64-bit hashes. Most texts repeat none, which a set
    of hashes tells; only the others are sorted to find where the copies are.
    """
    n = F.size(found)
    windows = F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(
        F.get(found, i), F.get(found, i + 1), F.get(found, i + 2)))

    def covered(hashes):
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        copies = let(ordered, lambda s: F.filter(s, lambda x, j: (
            F.coalesce(F.get(s, j - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False)))))
        return F.size(F.array_distinct(F.flatten(F.transform(
            copies, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    return F.when(n > 3, let(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))).otherwise(0).cast("long")


def text_counts(documents: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each whole ``text``; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return documents.withColumn("_counts", let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")))).select(
        "*", F.col("_counts.n_words").alias("n_words"),
        F.length(F.regexp_replace(text, WORD_BREAK, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        F.col("_counts.n_repeat_words").alias("n_repeat_words")).drop("_counts")


def standard_rules() -> list[Rule]:
    """Rules for web text in scripts with capitals and spaces, over the columns of ``text_counts``.

    Limits follow published filters for web corpora (Rae et al., 2021).
    """
    n = F.col("n_words")
    share = lambda pattern: F.regexp_count("text", F.lit(pattern)) / F.length("text")
    return [
        Rule("symbols", F.col("n_symbols") * 10 > n),
        Rule("word_length", ~(F.col("word_chars") / n).between(2, 14)),
        Rule("repeated_lines", F.col("n_dup_lines") * 2 > F.size(F.split("text", "\n"))),
        Rule("repeated_words", F.col("n_repeat_words") * 10 > 3 * n),
        Rule("capitals", share(r"\p{Lu}") > 0.3),
        # A match runs from a word's first letter to its end, so each word with a letter counts once.
        Rule("few_letters", F.regexp_count("text", F.lit(r"\p{L}[^\x20\x09-\x0D]*+")) * 10 < 8 * n),
        Rule("shouting", F.regexp_count("text", F.lit("[!?]")) * 5 > n),
        Rule("open_end", F.regexp_count("text", F.lit(r"\.\.\.|…")) * 5 > n),
    ]


def order_rules(sample: DataFrame, rules: Sequence[Rule], repeats: int = 2) -> list[Rule]:
    """``rules`` by rejections per cost on ``sample``, each counted over what the rules before it leave.

    The sample is small and held in memory while every rule is timed on it.
    """
    rows = sample.persist()
    rows.count()

    def timed(condition):
        took = []
        for _ in range(repeats):
            began = time.perf_counter()
            rows.agg(F.count_if(condition)).collect()
            took.append(time.perf_counter() - began)
        return min(took)

    idle = timed(F.lit(True))
    costs = [max(timed(r.rejects) - idle, 1e-4) for r in rules]
    broken = F.concat(*[F.when(F.coalesce(r.rejects, F.lit(False)), "1").otherwise("0") for r in rules])
    patterns = {r["p"]: r["count"] for r in rows.groupBy(broken.alias("p")).count().collect()}
    rows.unpersist()
    total, left, out = max(sum(patterns.values()), 1), list(range(len(rules))), []
    while left:
        rejected = {k: sum(n for p, n in patterns.items() if p[k] == "1") for k in left}
        best = max(left, key=lambda k: (rejected[k] / costs[k], -costs[k]))
        out.append(replace(rules[best], cost=costs[best], rejected=rejected[best] / total))
        patterns = {p: n for p, n in patterns.items() if p[best] != "1"}
        left.remove(best)
    return out


def cascade(rules: Sequence[Rule]) -> Column:
    """Name of the first rule that rejects a row, or null. Later rules are not evaluated for it."""
    first, *rest = rules
    out = F.when(first.rejects, F.lit(first.name))
    for rule in rest:
        out = out.when(rule.rejects, F.lit(rule.name))
    return out


@keeps_columns("text")
def apply_rules(documents: DataFrame, rules: Sequence[Rule] | None = None, sample_rows: int = 2000) -> DataFrame:
    """Add the ``text_counts`` columns, ``base_failed``, ``rejected_by`` and ``kept`` to every row of ``documents``.

    ``base_failed`` marks texts of under 50 words and those with more than half
    of their words in repeated windows; the cascade judges only the rest. Null
    and empty texts fail. Existing columns of these names are replaced. About
    ``sample_rows`` random documents set the order of the rules; the verdicts don't depend on it.
    """
    rules = list(rules or standard_rules())
    sample = some_rows(documents.select("text"), sample_rows)
    ordered = order_rules(text_counts(sample).where("n_words >= 50"), rules)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (text_counts(documents).withColumn("base_failed", failed)
            .withColumn("rejected_by", F.when(~F.col("base_failed"), cascade(ordered)))
            .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull()))
