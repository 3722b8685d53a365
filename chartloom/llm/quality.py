"""Quality classifier learnt from trusted good documents and unlabelled web text.

No document needs a "bad" label. A linear model is fitted by minimising the
non-negative unbiased risk (Kiryo et al., 2017): the loss of unlabelled text
taken as bad, less the share that good text contributes to it, kept from
falling below zero. That needs the share of good documents in the unlabelled
text, the class prior, which is estimated from how the scores of both sets
are distributed (Garg et al., 2021).
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm.common import keeps_columns, python_ready

#: Classes of bytes whose neighbourhoods describe how a text is written.
_CLASSES = [b" ", b"\n", b"\t\r\x0b\x0c", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
            b".", b",", b"!?", b"'\"`", b"()[]{}", b"#*$%&", b"|<>", b":;-_/\\@=+~^"]
_OTHER, _HIGH = len(_CLASSES), len(_CLASSES) + 1
_N = len(_CLASSES) + 2
_CLASS_OF = np.full(256, _OTHER, np.uint8)
_CLASS_OF[128:] = _HIGH
for _i, _chars in enumerate(_CLASSES):
    _CLASS_OF[list(_chars)] = _i
N_FEATURES = _N * _N + 9


def features(text: str) -> np.ndarray:
    """Writing-style features of one whole text; empty text has zeros and its own flag."""
    out = np.zeros(N_FEATURES, np.float32)
    data = text.encode("utf-8", "replace")
    if not data:
        out[-1] = 1
        return out
    kinds = _CLASS_OF[np.frombuffer(data, np.uint8)]
    pairs = np.bincount(kinds[:-1].astype(np.int64) * _N + kinds[1:], minlength=_N * _N)
    out[:_N * _N] = np.sqrt(pairs / len(data))
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    packer = zlib.compressobj(1)
    packed = len(packer.compress(data)) + len(packer.flush())
    n = max(len(words), 1)
    grams = set(zip(words, words[1:], words[2:], strict=False))
    out[_N * _N:] = (np.log1p(len(words)) / 10, np.log1p(len(data) / n) / 3, min(packed / len(data), 1),
                     len(set(words)) / n, len(grams) / max(len(words) - 2, 1), len(set(lines)) / max(len(lines), 1),
                     np.log1p(len(words) / max(len(lines), 1)) / 5,
                     sum(map(eq, words, words[1:])) / n, 0)
    return out


@dataclass
class QualityModel:
    """A fitted classifier: standardised features times weights."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -6, 6) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _descend(p: np.ndarray, u: np.ndarray, prior: float, steps: int, ridge: float) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk with logistic loss (Adam, random batches)."""
    rng = np.random.default_rng(7)
    w, m, v = (np.zeros(p.shape[1] + 1) for _ in range(3))
    p, u = (np.hstack([x, np.ones((len(x), 1), x.dtype)]) for x in (p, u))
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for t in range(1, steps + 1):
        a, b = p[rng.integers(len(p), size=1024)], u[rng.integers(len(u), size=1024)]
        za, zb = a @ w, b @ w
        bad = np.logaddexp(0, zb).mean() - prior * np.logaddexp(0, za).mean()
        bad_grad = b.T @ sigmoid(zb) / len(b) - prior * (a.T @ sigmoid(za)) / len(a)
        # Below zero the model has begun to fit the sample's chance: step back on that part alone.
        grad = -bad_grad if bad < 0 else bad_grad - prior * (a.T @ sigmoid(-za)) / len(a)
        grad[:-1] += ridge * w[:-1]
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad * grad
        rate = 0.02 * (1 - t / (steps + 1))
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w[:-1], float(w[-1])


def estimate_prior(p: np.ndarray, u: np.ndarray) -> float:
    """Share of good text in unlabelled text, from classifier scores of both.

    Above a high score nearly all text is good, so the ratio of the two tails
    there is the share. The best cut has the smallest upper bound once the
    chance variation of both tails is added.
    """
    cuts = np.quantile(p, np.linspace(0.01, 0.95, 95))
    tail_p = 1 - np.searchsorted(np.sort(p), cuts) / len(p)
    tail_u = 1 - np.searchsorted(np.sort(u), cuts) / len(u)
    slack = np.sqrt(np.log(40) / 2 / len(u)) + np.sqrt(np.log(40) / 2 / len(p))
    best = np.argmin((tail_u + slack) / np.maximum(tail_p, 1e-9))
    return float(np.clip(tail_u[best] / max(tail_p[best], 1e-9), 0.01, 0.99))


def _feature_rows(batches):
    for batch in batches:
        x = [features(t.as_py() or "") for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("good"), pa.array(x, pa.list_(pa.float32()))],
                                         ["doc_id", "good", "x"])


def fit(documents: DataFrame, positives: DataFrame, max_rows: int = 8000, steps: int = 3000,
        ridge: float = 2e-5) -> QualityModel:
    """Fit on trusted ``positives`` (doc_id) and unlabelled ``documents`` (doc_id, text).

    At most ``max_rows`` documents of either kind are read, those whose ids
    hash lowest, so the features that reach the driver are bounded. Of the rows
    that share an id one counts. Ids that are null or have no document are left out. Half of either set learns a
    first classifier that scores the other half for the class prior.
    """
    spark = documents.sparkSession
    python_ready(spark)
    pick = lambda ids, good: (ids.select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
                              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select("doc_id", F.lit(good).alias("good")))
    chosen = pick(positives.join(documents.select("doc_id"), "doc_id", "left_semi"), True).unionByName(
        pick(documents, False))
    # ``chosen`` has at most 2 * max_rows ids.
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(_feature_rows, f"doc_id {dict(documents.dtypes)['doc_id']}, good boolean, x array<float>")
            .groupBy("doc_id", "good").agg(F.min("x").alias("x")).select("good", "x").toArrow())
    x = np.array(rows.column("x").combine_chunks().flatten(), np.float32).reshape(-1, N_FEATURES)
    good = np.array(rows.column("good"), bool)
    if not good.any() or good.all():
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), 0.0, 0.5)
    order = np.argsort([zlib.crc32(r.tobytes()) for r in x], kind="stable")
    x, good = x[order], good[order]
    mean, scale = x.mean(0), x.std(0) + 1e-3
    z = np.clip((x - mean) / scale, -6, 6).astype(np.float64)
    p, u = z[good], z[~good]
    w, b = _descend(p[::2], u[::2], 0.5, steps // 2, 1e-2)
    prior = estimate_prior(p[1::2] @ w + b, u[1::2] @ w + b) if min(len(p), len(u)) > 1 else 0.5
    w, b = _descend(p, u, prior, steps, ridge)
    return QualityModel(mean, scale, w, b, prior)


@keeps_columns("text")
def score(documents: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` up) to every row.

    Null text scores as empty text. Columns of those names are replaced; all
    others pass through. An empty table gives an empty result.
    """
    python_ready(documents.sparkSession)
    schema = documents.select("*", F.lit(0.0).alias("score"), F.lit(0).alias("predicted")).schema

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            s = model.scores(np.stack([features(t.as_py() or "") for t in batch.column("_text")]))
            cols = [c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n != "_text"]
            names = [n for n in batch.schema.names if n != "_text"]
            yield pa.RecordBatch.from_arrays(
                [*cols, pa.array(s), pa.array((s >= threshold).astype(np.int32))], [*names, "score", "predicted"])

    return documents.withColumn("_text", F.col("text")).mapInArrow(run, schema)
