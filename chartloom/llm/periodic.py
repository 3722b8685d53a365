"""Find stretches of text that repeat with a fixed period, such as a model's loops or a stuck template.

Every period is looked for at its own scale. At scale t, positions are chosen by
hashes of the t words that follow, so that equal surroundings choose equal
positions (a string synchronising set): at least one in every t words, and the
same ones in each repetition. Two neighbouring chosen positions with the same
context, as long as the period or longer, propose their distance as a period;
comparing words then gives the exact ends. Short periods choose nearly every
position and say nothing at larger scales; they are left out there and found
directly, by comparing each word with the one a few words on.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm.common import keeps_columns, mix, python_ready

#: Fewest words of a run, and how often its period must fit into it.
LEAST_WORDS, LEAST_REPEATS = 24, 3
#: The smallest scale covers periods from 6 words on; shorter ones are compared directly.
FIRST_SCALE, SHORT_PERIODS = 4, range(1, 6)


def _agreeing(words: np.ndarray, at: int, other: int, step: int) -> int:
    """How many words agree from ``at`` and ``other`` on, going right (``step`` 1) or left (-1)."""
    n, size = 0, 32
    while True:
        room = min(size, at + 1, other + 1) if step < 0 else min(size, len(words) - max(at, other))
        if room <= 0:
            return n
        a, b = (words[i - room + 1:i + 1][::-1] if step < 0 else words[i:i + room] for i in (at, other))
        differ = np.flatnonzero(a != b)
        if len(differ):
            return n + int(differ[0])
        n, at, other, size = n + room, at + step * room, other + step * room, size * 4


def _short_runs(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs (start, length, period) with a period of a few words."""
    for q in SHORT_PERIODS:
        if len(words) <= q:
            return
        breaks = np.concatenate(([-1], np.flatnonzero(words[q:] != words[:-q]), [len(words) - q]))
        for k in np.flatnonzero(np.diff(breaks) - 1 + q >= max(LEAST_WORDS, LEAST_REPEATS * q)):
            start, stop = int(breaks[k]) + 1, int(breaks[k + 1]) + q
            two = words[start:start + 2 * q]
            if not any(q % d == 0 and (two[d:] == two[:-d]).all() for d in range(1, q)):
                yield start, stop - start, q


def _proposals(words: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Places and periods proposed at each scale, with the length of the context that repeats.

    ``words`` holds texts one after another, the longest first, and
    ``lengths`` the words of each with the mark at its end; a scale reads only
    the texts that are long enough for its periods.
    """
    ends, scale, hashes = np.cumsum(lengths), FIRST_SCALE, mix(words)
    for half in (1, 2):
        hashes = mix(hashes[:-half] * np.uint64(3) + hashes[half:])
    while True:
        n = int(ends[k - 1]) if (k := int(np.searchsorted(-lengths, -4 * scale, "right"))) else 0
        hashes = hashes[:n]
        if len(hashes) <= 2 * scale:
            return
        # A position is chosen if it or the one a scale further has the least hash of all between them.
        least, width = hashes, 1
        while width < scale:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        least = np.minimum(least[:len(hashes) - scale], hashes[scale:])
        chosen = np.flatnonzero((least == hashes[:-scale]) | (least == hashes[scale:]))
        twice = mix(hashes[:-scale] * np.uint64(3) + hashes[scale:])
        thrice = mix(twice[:-scale] * np.uint64(5) + hashes[2 * scale:])
        # Both contexts together cover all periods from 1.5 to 3 times the scale.
        for context, size, low in ((twice, 2 * scale, 3 * scale // 2), (thrice, 3 * scale, 2 * scale)):
            at = chosen[:np.searchsorted(chosen, len(context))]
            at = at[np.argsort(context[at], kind="stable")]
            period = np.diff(at)
            found = (context[at[1:]] == context[at[:-1]]) & (period >= low) & (period <= size)
            yield at[:-1][found], period[found], size
        hashes, scale = twice, 2 * scale


def find_runs(words: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) in texts laid out as ``_proposals`` takes them, in order."""
    runs = set(_short_runs(words))
    for at, periods, size in _proposals(words, lengths):
        order = np.lexsort((at, periods))
        period, stop = 0, 0
        for a, q in zip(at[order].tolist(), periods[order].tolist()):
            if q == period and a + q + size <= stop:
                continue  # inside the stretch measured last
            start = a - _agreeing(words, a - 1, a - 1 + q, -1)
            period, stop = q, a + q + _agreeing(words, a, a + q, 1)
            if stop - start >= max(LEAST_WORDS, LEAST_REPEATS * q):
                runs.add((start, stop - start, q))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words."""
    numbers = defaultdict(count().__next__)
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    lengths = np.array([len(texts[k]) + 1 for k in order], np.int64)
    starts = np.cumsum(lengths) - lengths
    words = np.empty(int(lengths.sum()), np.int64)
    for i, (k, start) in enumerate(zip(order, starts.tolist())):
        words[start:start + len(texts[k])] = np.fromiter(map(numbers.__getitem__, texts[k]), np.int64, len(texts[k]))
        words[start + len(texts[k])] = -1 - i  # a mark that equals no word and no other mark
    out: list[list] = [[] for _ in texts]
    for start, length, period in find_runs(words, lengths) if len(words) else ():
        i = int(np.searchsorted(starts, start, "right")) - 1
        out[order[i]].append((start - int(starts[i]), length, period))
    return out


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


@keeps_columns("text")
def find_repetition(documents: DataFrame) -> DataFrame:
    """Add the periodic ``runs`` of every text and ``collapsed``, the text with each run cut to its first period.

    A run is a stretch of at least 24 words in which every word equals the
    one ``period`` words before it, the period being the smallest such number and fitting in
    three times or more; it reaches as far as the words allow. ``runs`` is an array of (start,
    length, period) in words, by start and period. ``collapsed`` holds the words
    kept, joined by one space. Null and empty texts have no runs and an empty
    ``collapsed``. Every row stays, repeated ones too, and so do other columns.
    """
    python_ready(documents.sparkSession)
    runs_type = pa.list_(pa.struct([(c, pa.int32()) for c in ("start", "length", "period")]))
    schema = documents.select("*", F.expr("cast(null as array<struct<start int, length int, period int>>)").alias("runs"),
                              F.lit("").alias("collapsed")).schema

    def run(batches):
        for batch in batches:
            # bytes.split() splits at exactly the six ASCII white-space characters.
            texts = [(t.as_py() or b"").split() for t in batch.column("_text").cast(pa.binary())]
            found = runs_of_texts(texts)
            names = [n for n in batch.schema.names if n != "_text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names),
                 pa.array([[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in found], runs_type),
                 pa.array([b" ".join(collapsed(w, rs)) for w, rs in zip(texts, found)], pa.binary()).cast(pa.string())],
                [*names, "runs", "collapsed"])

    return documents.withColumn("_text", F.col("text")).mapInArrow(run, schema)


def repetition_report(documents: DataFrame) -> DataFrame:
    """How every text of ``documents`` (doc_id, text) repeats itself.

    Returns doc_id; n_runs; start, length, period and exponent_milli (1000 times length by
    period, rounded down) of the run with most repetitions, nulls without one;
    runs_sha256 of all runs as ``start,length,period`` lines; collapsed_sha256
    of the text without repetitions.
    """
    found = find_repetition(documents.select("doc_id", "text"))
    # Lengths by periods are compared crosswise, without rounding; of equal ones the first run counts.
    best = F.reduce("runs", F.get("runs", 0), lambda best, r: F.when(
        r["length"].cast("long") * best["period"] > best["length"].cast("long") * r["period"], r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"best.{c}").cast("long").alias(c) for c in ("start", "length", "period")],
        F.expr("1000L * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
