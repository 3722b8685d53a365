"""Language identification with a sparse multinomial logistic regression.

A text becomes the TF-IDF weights of its character n-grams, hashed into a
fixed number of buckets. The model learns online by follow-the-regularised-
leader with elastic-net penalties (McMahan et al., 2013), which keeps most
weights at zero, and one temperature then makes its probabilities honest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm.common import LOWER_ASCII, keeps_columns, python_ready

UNKNOWN = "und"
BUCKETS = 1 << 15
ORDERS = (1, 2, 3)


def has_letter(text: str | None) -> bool:
    """Whether a text holds a letter of any script."""
    return any(map(str.isalpha, text or ""))


def ngram_counts(text: str, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a whole text's character n-grams, ascending, and how often each occurs."""
    chars = np.frombuffer(text.translate(LOWER_ASCII).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    found = []
    for n in ORDERS:
        if len(chars) >= n:
            key = np.full(len(chars) - n + 1, n, np.uint64)
            for i in range(n):
                key = (key << np.uint64(21)) ^ (key >> np.uint64(43)) ^ chars[i:len(chars) - n + 1 + i]
            found.append((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - buckets.bit_length() + 1))
    counts = np.bincount(np.concatenate(found).astype(np.int64), minlength=buckets) if found else np.zeros(buckets, int)
    at = np.flatnonzero(counts)
    return at, counts[at]


def tfidf(at: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit-length TF-IDF weights of the buckets ``at``, with damped counts."""
    x = (1 + np.log(counts)) * idf[at]
    return x / max(np.sqrt(x @ x), 1e-12)


@dataclass
class LanguageModel:
    """Learnt languages, bucket weights (bucket x language), inverse document frequencies and temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    idf: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        at, counts = ngram_counts(text, len(self.idf))
        return tfidf(at, counts, self.idf) @ self.weights[at] + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        z = self.logits(text) / self.temperature
        p = np.exp(z - z.max())
        best = int(np.argmax(p))
        return self.languages[best], float(p[best] / p.sum())


def document_frequencies(documents: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """In how many documents each bucket occurs; the last entry counts the documents.

    Every partition sums its own texts, so at most ``buckets`` + 1 numbers
    leave a partition and reach the driver.
    """
    python_ready(documents.sparkSession)

    def run(batches):
        seen = np.zeros(buckets + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen[ngram_counts(text.as_py() or "", buckets)[0]] += 1
            seen[-1] += batch.num_rows
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["bucket", "n"])

    rows = documents.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).toArrow()
    out = np.zeros(buckets + 1, np.int64)
    out[np.array(rows.column(0))] = np.array(rows.column(1))
    return out


def _learn(rows: list, n_classes: int, buckets: int, alpha: float, l1: float, l2: float,
           epochs: int) -> tuple[np.ndarray, np.ndarray]:
    """Follow-the-regularised-leader, one text at a time: ``rows`` has (buckets, weights, class)."""
    z, n = np.zeros((buckets + 1, n_classes)), np.zeros((buckets + 1, n_classes))

    def weights(at):
        w = -(z[at] - np.sign(z[at]) * l1) / ((1 + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(z[at]) <= l1, 0, w)

    order = np.random.default_rng(3)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x, label = rows[i]
            at, x = np.append(at, buckets), np.append(x, 1.0)
            w = weights(at)
            p = np.exp((s := x @ w) - s.max())
            p /= p.sum()
            p[label] -= 1
            g = x[:, None] * p
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = weights(np.arange(buckets + 1))
    return w[:-1], w[-1]


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss on texts that the weights haven't seen.

    One text more is imagined that has every language alike, so that few
    texts, all recognised, don't call for certainty.
    """
    doubt = 1 / (len(labels) + 1)

    def loss(t):
        z = logits / t
        hit = (1 - doubt) * z[np.arange(len(z)), labels] + doubt * z.mean(axis=1)
        return (np.logaddexp.reduce(z, axis=1) - hit).mean()

    return float(min(np.geomspace(0.02, 10, 60), key=loss))


def fit(documents: DataFrame, per_language: int = 1000, alpha: float = 0.5, l1: float = 0.02, l2: float = 0.1,
        epochs: int = 3) -> LanguageModel:
    """Fit on the ``text`` and ``lang`` of ``documents``; rows without either are left out.

    Document frequencies cover all rows. The weights come from about
    ``per_language`` different whole texts of each language, chosen by a hash of
    the text; a fifth of them sets the temperature instead. Without any labelled
    text the model knows no language and answers ``und``.
    """
    python_ready(documents.sparkSession)
    known = documents.select("text", "lang").where(F.col("lang").isNotNull() & (F.length("text") > 0))
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), np.ones(BUCKETS))
    seen = document_frequencies(known)
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1

    share = F.element_at(F.create_map(*[F.lit(v) for k in languages for v in (k, per_language / max(sizes[k], 1))]), F.col("lang"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def vectors(batches):
        for batch in batches:
            found = [ngram_counts(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([a.astype(np.int32) for a, _ in found], pa.list_(pa.int32())),
                 pa.array([c.astype(np.int32) for _, c in found], pa.list_(pa.int32()))], ["lang", "at", "n"])

    # About per_language texts of each language: bounded, whatever the size of the corpus and the copies in it.
    sample = known.where(draw < share).distinct().mapInArrow(vectors, "lang string, at array<int>, n array<int>").toArrow()
    index = {k: i for i, k in enumerate(languages)}
    rows = sorted(((at := np.array(a.values), tfidf(at, np.array(n.values), idf), index[k.as_py()])
                   for k, a, n in zip(*(sample.column(c) for c in ("lang", "at", "n")), strict=True)),
                  key=lambda r: (len(r[0]), r[1].tobytes()))
    held = rows[::5] if len(rows) >= 20 else []
    train = [r for i, r in enumerate(rows) if i % 5] if held else rows
    w, b = _learn(train, len(languages), BUCKETS, alpha, l1, l2, epochs)
    t = _temperature(np.array([x @ w[at] + b for at, x, _ in held]), np.array([r[2] for r in held])) if held else 1.0
    return LanguageModel(languages, w.astype(np.float32), b, idf, t)


@keeps_columns("text")
def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language, to every row.

    A text that is null or has no letter is ``und`` with score 0. Columns of
    those names are replaced; all others pass through.
    """
    python_ready(documents.sparkSession)
    schema = documents.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def run(batches):
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column("_text")]
            names = [n for n in batch.schema.names if n != "_text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], [*names, "lang_pred", "score"])

    return documents.withColumn("_text", F.col("text")).mapInArrow(run, schema)
