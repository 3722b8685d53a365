"""Language-model scores from a lattice of subword pieces.

Every way to cut a word into pieces of an existing vocabulary is a path
through a lattice. A path's probability is the product of its pieces'
probabilities, and a word's is the sum over all paths, found by a forward
recursion over log probabilities. Pieces never cross white space, so a text's
log probability is the sum over its words, and each distinct word needs its
lattice only once.

The vocabulary comes from a public tokenizer and is never changed. Scores of a
unigram vocabulary are log probabilities and count as they are. Those of a BPE
vocabulary only rank its pieces, so how likely these are is learnt from all
training words by expectation maximisation.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass, replace
from functools import cached_property
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm.common import LOWER_ASCII, gathered, mix, python_ready
from chartloom.session import stored

START = "▁"
_BASE = np.uint64(0x100000001B3)
#: Words above this many characters take the plain recursion, one at a time.
LONG_WORD = 64
#: Distinct words that a task counts before it passes them on.
FLUSH = 400_000
#: Words whose lattices are worked out together.
WORD_BLOCK = 40_000


def _hash(codes: np.ndarray) -> np.ndarray:
    """Prefix hashes of rows of characters, one column more than ``codes``."""
    out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    scattered = mix(codes.astype(np.uint64) + np.uint64(1))
    for j in range(codes.shape[1]):
        out[:, j + 1] = out[:, j] * _BASE + scattered[:, j]
    return out


def _codes(words: list[str], length: int) -> np.ndarray:
    data = "".join(words).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(data, np.uint32).reshape(len(words), length)


@dataclass
class PieceModel:
    """Pieces with their natural-log probabilities, and those of a character outside the vocabulary and of a text's end.

    ``ranked`` pieces have no true probabilities yet, only an order.
    """

    pieces: list[str]
    logp: np.ndarray
    unknown: float
    end: float = 0.0
    ranked: bool = False

    def __post_init__(self):
        self.longest = max(map(len, self.pieces), default=1)
        keys = np.array([_hash(_codes([p], len(p)))[0, -1] for p in self.pieces], np.uint64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[keys >> np.uint64(42)] = True
        self.cost = np.append(self.logp, self.unknown)
        self.powers = np.cumprod(np.append(np.uint64(1), np.full(self.longest, _BASE, np.uint64)), dtype=np.uint64)

    def _arcs(self, codes: np.ndarray):
        """(from, to, words, pieces) of every stretch of characters that is a piece in some of the words.

        A single character outside the vocabulary counts as one more piece.
        """
        h, length = _hash(codes).T.copy(), codes.shape[1]
        for j in range(1, length + 1):
            for i in range(max(0, j - self.longest), j):
                keys = h[j] - h[i] * self.powers[j - i]
                rows = np.flatnonzero(self.maybe[keys >> np.uint64(42)])
                at = np.minimum(np.searchsorted(self.keys, keys[rows]), len(self.keys) - 1)
                hit = self.keys[at] == keys[rows]
                rows, pieces = rows[hit], self.order[at[hit]]
                if j - i == 1 and len(rows) < len(keys):
                    every = np.full(len(keys), len(self.pieces))
                    every[rows] = pieces
                    rows, pieces = np.arange(len(keys)), every
                if len(rows):
                    yield i, j, rows, pieces

    def _forward(self, codes: np.ndarray, arcs: list) -> np.ndarray:
        alpha = np.full((codes.shape[1] + 1, codes.shape[0]), -np.inf)
        alpha[0] = 0
        for i, j, rows, pieces in arcs:
            alpha[j, rows] = np.logaddexp(alpha[j, rows], alpha[i, rows] + self.cost[pieces])
        return alpha

    def word_logp(self, words: list[str]) -> np.ndarray:
        """Natural-log probability of each word, over all its segmentations."""
        out = np.zeros(len(words))
        for length, at in _by_length(words).items():
            if length > LONG_WORD:
                out[at] = [self._long(START + words[k]) for k in at]
            else:
                codes = _codes([START + words[k] for k in at], length)
                out[at] = self._forward(codes, list(self._arcs(codes)))[-1]
        return out

    @cached_property
    def _known(self) -> dict[str, tuple[int, float]]:
        """Number and log probability of each piece."""
        return {p: (k, c) for k, (p, c) in enumerate(zip(self.pieces, self.logp.tolist(), strict=True))}

    def _ending(self, word: str, j: int) -> list[tuple[int, int, float]]:
        """(from, piece, log probability) of the arcs of one word that end at ``j``."""
        known = self._known
        arcs = [(i, *hit) for i in range(max(0, j - self.longest), j) if (hit := known.get(word[i:j]))]
        return arcs if word[j - 1] in known else [*arcs, (j - 1, len(self.pieces), self.unknown)]

    def _forward_long(self, word: str) -> list[float]:
        alpha = [0.0]
        for j in range(1, len(word) + 1):
            alpha.append(_log_sum([alpha[i] + cost for i, _, cost in self._ending(word, j)]))
        return alpha

    def _long(self, word: str) -> float:
        return self._forward_long(word)[-1]

    def _expected_long(self, word: str, n: float, total: np.ndarray) -> None:
        """Add to ``total`` how often ``n`` copies of one word use each piece."""
        alpha = self._forward_long(word)
        beta = [-np.inf] * len(word) + [0.0]
        for j in range(len(word), 0, -1):
            for i, piece, cost in self._ending(word, j):
                through = cost + beta[j]
                beta[i] = _log_sum([beta[i], through])
                total[piece] += n * exp(alpha[i] + through - alpha[-1])

    def expected(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each piece is used, on average over all segmentations; the last entry is for unknown characters."""
        total = np.zeros(len(self.pieces) + 1)
        for length, at in _by_length(words).items():
            if length > LONG_WORD:
                for k in at:
                    self._expected_long(START + words[k], counts[k], total)
                continue
            codes, n = _codes([START + words[k] for k in at], length), counts[at]
            arcs = list(self._arcs(codes))
            alpha = self._forward(codes, arcs)
            beta = np.full_like(alpha, -np.inf)
            beta[-1] = 0
            for i, j, rows, pieces in reversed(arcs):
                through = self.cost[pieces] + beta[j, rows]
                beta[i, rows] = np.logaddexp(beta[i, rows], through)
                share = np.exp(alpha[i, rows] + through - alpha[-1, rows]) * n[rows]
                total += np.bincount(pieces, share, len(total))
        return total


def _log_sum(terms: list[float]) -> float:
    """Logarithm of the sum of numbers given by their logarithms."""
    top = max(terms)
    return top + log(sum(exp(t - top) for t in terms))


def _by_length(words: list[str]) -> dict[int, list[int]]:
    """Positions of words by their length with the start mark."""
    out = defaultdict(list)
    for k, w in enumerate(words):
        out[len(w) + 1].append(k)
    return out


def load_pieces(path: str) -> PieceModel:
    """The vocabulary of a SentencePiece model file, lower-case pieces only.

    Its scores rank the pieces when the model is a BPE one; Zipf's law turns
    ranks into first probabilities. Scores of a unigram model are log
    probabilities already.
    """
    import sentencepiece
    sp = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
    named = {sp.id_to_piece(i): sp.get_score(i) for i in ids}
    named = {p: s for p, s in named.items() if p == p.translate(LOWER_ASCII) and p.strip(START) + START * (p == START)}
    pieces = list(named)
    score = np.array([named[p] for p in pieces])
    ranked = np.allclose(score, np.round(score))
    p = 1 / (1 + np.argsort(np.argsort(-score, kind="stable"))) if ranked else np.exp(score)
    logp = np.log(p / p.sum())
    return PieceModel(pieces, logp, float(logp.min() - np.log(100)), ranked=bool(ranked))


def count_words(documents: DataFrame) -> DataFrame:
    """(word, n_train, n_all): how often each lower-cased word occurs in rows marked ``train`` and in all.

    Tasks count their own texts first, so a word in every document sends one
    row per task, not one per document.
    """
    python_ready(documents.sparkSession)

    def batch_of(train, rest):
        words = list(train.keys() | rest.keys())
        a = np.array([train[w] for w in words], np.int64)
        b = np.array([rest[w] for w in words], np.int64)
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(a), pa.array(a + b)],
                                          ["word", "n_train", "n_all"])

    def run(batches):
        train, rest = Counter(), Counter()
        for batch in batches:
            for learn, text in zip(batch.column("train"), batch.column("text"), strict=True):
                (train if learn.as_py() else rest).update(words_of(text.as_py()))
                if len(train) + len(rest) > FLUSH:
                    yield batch_of(train, rest)
                    train, rest = Counter(), Counter()
        yield batch_of(train, rest)

    return (documents.select("train", "text").mapInArrow(run, "word string, n_train long, n_all long")
            .groupBy("word").agg(F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all")))


def words_of(text: str | None) -> list[str]:
    """A text's words: ASCII capitals lowered, cut at ASCII white space only."""
    data = (text or "").translate(LOWER_ASCII).encode("utf-8", "surrogatepass").split()
    return [w.decode("utf-8", "surrogatepass") for w in data]


def learn_pieces(words: DataFrame, ends: int, model: PieceModel, rounds: int = 2) -> PieceModel:
    """Piece probabilities fitted to all words of (word, n_train) by expectation maximisation.

    Every task returns one expected count per piece, so what reaches the
    driver is bounded by the vocabulary. ``ends`` is the number of texts.
    """
    train = words.where("n_train > 0").select("word", "n_train")
    for _ in range(rounds):
        def run(batches, model=model):
            total = np.zeros(len(model.pieces) + 1)
            for batch in gathered(batches, WORD_BLOCK):
                total += model.expected(batch.column("word").to_pylist(), np.array(batch.column("n_train"), float))
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["piece", "n"])

        got = train.mapInArrow(run, "piece long, n double").groupBy("piece").agg(F.sum("n")).toArrow()
        n = np.full(len(model.pieces) + 1, 0.1)
        n[np.array(got.column(0))] += np.array(got.column(1))
        total = n.sum() + ends + 0.1
        # An unknown character is any of about 100,000 others.
        model = replace(model, logp=np.log(n[:-1] / total), unknown=float(np.log(n[-1] / total / 1e5)),
                        end=float(np.log((ends + 0.1) / total)))
    return model


@dataclass
class TextModel:
    """A fitted model: pieces, word statistics in a stored table, and totals of the training texts."""

    pieces: PieceModel
    words: DataFrame
    tokens: int
    distinct: int
    ends: int


def fit(documents: DataFrame, model_file: str, rounds: int = 2) -> TextModel:
    """Learn from the rows of ``documents`` (text, train) with ``train`` true; words of the others get scores too."""
    python_ready(documents.sparkSession)
    counted = stored(count_words(documents), "word-counts")
    tokens, distinct = counted.agg(F.sum("n_train"), F.count(F.when(F.col("n_train") > 0, 1))).first()
    ends = documents.where("train").count()
    tokens, distinct = (tokens or 0) + ends, distinct + (ends > 0)
    pieces = load_pieces(model_file)
    if pieces.ranked:
        pieces = learn_pieces(counted, ends, pieces, rounds)
    else:
        pieces = replace(pieces, end=float(np.log((ends + 0.1) / (tokens + 0.1))))

    def run(batches):
        for block in gathered(batches, WORD_BLOCK):
            yield from block.append_column("logp", pa.array(pieces.word_logp(block.column("word").to_pylist()))).to_batches()

    words = stored(counted.mapInArrow(run, "word string, n_train long, n_all long, logp double"), "word-scores")
    return TextModel(pieces, words, tokens, distinct, ends)


def score(documents: DataFrame, model: TextModel, common: int = 150_000) -> DataFrame:
    """Per document: doc_id, n_tokens, n_known, base_score and score, the latter two log10 probabilities.

    ``base_score`` takes words by their add-one frequency, ``score`` sums over all
    segmentations of the text. Every text ends with one token more; null text has that
    alone. Rows that repeat an id and a text are one document, with one result.

    The ``common`` most frequent words, found in nearly every text, are looked
    up inside the tasks. Only the others are joined with the word table.
    """
    spark = documents.sparkSession
    python_ready(spark)
    # At most ``common`` words: bounded.
    top = model.words.orderBy(F.desc("n_all"), "word").limit(common).toArrow()
    shared = spark.sparkContext.broadcast(dict(zip(top.column("word").to_pylist(), zip(
        np.log10(np.array(top.column("n_train")) + 1).tolist(), top.column("logp").to_pylist(),
        (np.array(top.column("n_train")) > 0).tolist(), strict=True), strict=True)))

    def run(batches):
        known = shared.value
        for batch in batches:
            keys, words, times, own = [], [], [], []
            for doc, key, text in zip(*(batch.column(c) for c in ("doc_id", "key", "text")), strict=True):
                key = key.as_py()
                counts = Counter(words_of(text.as_py()))
                base = lattice = 0.0
                seen, rare = 0, 0
                for w, n in counts.items():
                    if hit := known.get(w):
                        base, lattice, seen = base + n * hit[0], lattice + n * hit[1], seen + n * hit[2]
                    else:
                        words.append(w)
                        times.append(n)
                        rare += 1
                # The document's own row: its "word" holds a space, so it spreads out and meets no other.
                words.append(f" {key}")
                times.append(counts.total())
                keys += [key] * (rare + 1)
                own += [None] * rare + [{"id": doc.as_py(), "seen": seen, "base": base, "lattice": lattice}]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(words, pa.string()), pa.array(times, pa.int64()),
                 pa.array(own, pa.struct([("id", batch.column("doc_id").type), ("seen", pa.int64()), ("base", pa.float64()), ("lattice", pa.float64())]))],
                ["key", "word", "n", "own"])

    # One number stands for id and text while sums are gathered.
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    parts = keyed.mapInArrow(run, "key long, word string, n long, own struct<"
                                  f"id: {dict(keyed.dtypes)['doc_id']}, seen: long, base: double, lattice: double>")
    n = F.col("n")
    sums = (parts.join(model.words.select("word", "n_train", "logp"), "word", "left")
            .groupBy("key").agg(
                F.first("own.id", ignorenulls=True).alias("doc_id"), F.count("own").alias("copies"),
                F.sum(F.when(F.col("own").isNotNull(), n)).alias("words"),
                F.sum(F.coalesce("own.seen", F.when(F.col("n_train") > 0, n), F.lit(0))).alias("seen"),
                F.sum(F.coalesce("own.base", n * F.log10(F.col("n_train") + 1), F.lit(0.0))).alias("base"),
                F.sum(F.coalesce("own.lattice", n * F.col("logp"), F.lit(0.0))).alias("lattice")))
    tokens = F.col("words") / F.col("copies") + 1
    share = float(np.log10(model.tokens + model.distinct + 1))
    return sums.select(
        "doc_id", tokens.cast("long").alias("n_tokens"),
        (F.col("seen") / F.col("copies") + int(model.ends > 0)).cast("long").alias("n_known"),
        (F.col("base") / F.col("copies") + float(np.log10(model.ends + 1)) - tokens * share).alias("base_score"),
        ((F.col("lattice") / F.col("copies") + model.pieces.end) / float(np.log(10))).alias("score"))
