"""Remove passages that repeat across documents, as runs of sentences.

A window of several consecutive sentences slides over every text. Its hash is
joined over the whole corpus, and wherever a run has occurred before, its
sentences are removed. Long sentences count as several: they are split at
places that their own words choose, so copies are split alike.
"""

from __future__ import annotations

import re
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm.common import keeps_columns, python_ready, small_side
from chartloom.session import stored

#: Marks that end a sentence whether or not white space follows: Chinese and Japanese, Indic, Arabic, Armenian, Ethiopic.
_STOPS = "。！？｡।॥؟۔։።"
#: A sentence runs to a full stop, question or exclamation mark before white space, to one of ``_STOPS``, or to the end of its line.
_SENTENCE = re.compile(rf"\S(?:[^.!?\n{_STOPS}]|[.!?](?!\s))*(?:[.!?]|[{_STOPS}]+)?")
#: Scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
_DENSE = "\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_DENSE_CHAR = re.compile(f"[{_DENSE}]")
#: A word, or one character of a script without spaces.
_UNIT = re.compile(rf"[{_DENSE}]|[^\s{_DENSE}]+")
#: A long sentence is split before a word whose hash is the smallest among so many on either side.
_REACH = 4
#: So many consecutive sentences are a passage however short, if each has at least ``REAL_WORDS`` words:
#: list numbers and initials end in a full stop as well.
SEVERAL = 3
REAL_WORDS = 3


def sentences(text: str) -> list[tuple[int, int]]:
    """(start, end) of each sentence, without the white space around it."""
    return [(m.start(), m.start() + len(m.group().rstrip())) for m in _SENTENCE.finditer(text)]


def n_words(text: str) -> int:
    """Words between white space; in scripts without spaces, every two characters count as one more."""
    n = len(text.split())
    return n if text.isascii() else n + len(_DENSE_CHAR.findall(text)) // 2


def split_long(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """(start, end) of the parts of one long sentence, at least two if it has two words."""
    units = [m.span() for m in _UNIT.finditer(text, start, end)]
    h = [xxhash.xxh3_64_intdigest(text[a:b].encode("utf-8", "surrogatepass")) for a, b in units]
    heads = [i for i in range(1, len(h)) if h[i] < min(h[max(1, i - _REACH):i], default=1 << 64)
             and h[i] <= min(h[i + 1:i + 1 + _REACH], default=1 << 64)]
    return [(units[i][0], units[j - 1][1]) for i, j in zip([0, *heads], [*heads, len(units)], strict=True)]


def runs(text: str, least_sentences: int, least_words: int) -> set[tuple[int, int]]:
    """Sliding runs of consecutive sentences, as (start, end) in the text.

    One run begins and one ends at every sentence, each the shortest that has
    either ``least_sentences`` sentences and ``least_words`` words, or
    ``SEVERAL`` sentences of ``REAL_WORDS`` words or more. The lengths depend on
    the sentences alone, so a copied passage has the same runs wherever it
    stands, and they cover it from end to end. Sentences of twice
    ``least_words`` are split and their parts count as sentences. A text of a
    single sentence is a run if it has ``least_words``.
    """
    found, counts = [], []
    for a, b in sentences(text):
        n = n_words(text[a:b])
        parts = split_long(text, a, b) if n >= 2 * least_words else [(a, b)]
        found += parts
        counts += [n_words(text[x:y]) for x, y in parts] if len(parts) > 1 else [n]
    if len(found) == 1 and counts[0] >= least_words:
        return set(found)
    words = list(accumulate(counts, initial=0))
    real = list(accumulate((n >= REAL_WORDS for n in counts), initial=0))
    out, first = set(), 0
    for last in range(1, len(found) + 1):
        begins = first
        while (last - first >= least_sentences and words[last] - words[first] >= least_words
               or real[last] - real[first] >= SEVERAL):
            # The shortest run from ``first``; the last one found here is also the shortest up to ``last``.
            out.add((found[first][0], found[last - 1][1]))
            first += 1
        if first == begins and first:
            out.add((found[first - 1][0], found[last - 1][1]))
    return out


def cut(text: str, spans: list[tuple[int, int]]) -> tuple[str, int]:
    """The text without ``spans`` and the white space that follows them, and how many characters went."""
    out, at = [], 0
    for start, end in sorted(spans):
        if end > at:
            out.append(text[at:max(start, at)])
            at = end
            while at < len(text) and text[at].isspace():
                at += 1
    left = "".join([*out, text[at:]])
    return left, len(text) - len(left)


@keeps_columns("doc_id", "text")
def remove_repeated(documents: DataFrame, least_sentences: int = 2, least_words: int = 20) -> DataFrame:
    """Cut every run of sentences of ``documents`` (doc_id, text) that occurs before, in any document.

    The first occurrence, by doc_id and then place, stays. ``text`` holds what
    is left and ``n_cut_chars`` counts what went; all rows and other columns
    stay. Null text stays null. Rows that repeat an id and a text are one
    document, with one result. Runs are compared by 64-bit hashes.
    """
    spark = documents.sparkSession
    python_ready(spark)
    docs = documents.withColumn("_key", F.xxhash64("doc_id", "text"))

    def spans(batches):
        for batch in batches:
            keys, hashes, starts, ends, ids = [], [], [], [], []
            for row, (key, text) in enumerate(zip(batch.column("_key"), batch.column("text"), strict=True)):
                text = text.as_py()
                for start, end in runs(text, least_sentences, least_words):
                    ids.append(row)
                    keys.append(key.as_py())
                    # Line ends and doubled spaces inside a copy don't matter.
                    words = " ".join(text[start:end].split())
                    hashes.append(xxhash.xxh3_64_intdigest(words.encode("utf-8", "surrogatepass")) - (1 << 63))
                    starts.append(start)
                    ends.append(end)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes, pa.int64()), batch.column("doc_id").take(pa.array(ids, pa.int64())),
                 pa.array(keys, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                ["hash", "doc_id", "_key", "start", "end"])

    found = stored(docs.where(F.col("text").isNotNull()).select("doc_id", "_key", "text").mapInArrow(
        spans, f"hash long, doc_id {dict(docs.dtypes)['doc_id']}, _key long, start int, end int"), "sentence-runs")
    place = F.struct("doc_id", "_key", "start")
    repeated = stored(found.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                      .where("first != last").select("hash", "first"), "repeated-runs")
    cuts = (found.join(small_side(repeated), "hash").where(~place.eqNullSafe(F.col("first")))
            .groupBy("_key").agg(F.collect_set(F.struct("start", "end")).alias("_cuts")))

    out = docs.join(stored(cuts, "run-cuts"), "_key", "left").select(*docs.columns, "_cuts").drop("_key")
    schema = documents.select("*", F.lit(0).alias("n_cut_chars")).schema

    def apply(batches):
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts, gone = batch.column("text").to_pylist(), [0] * batch.num_rows
            for row, spans in enumerate(batch.column("_cuts")):
                if spans.is_valid:
                    texts[row], gone[row] = cut(texts[row], [(s["start"], s["end"]) for s in spans.as_py()])
            kept = batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["_cuts"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(gone, pa.int32())],
                                             [*kept.schema.names, "n_cut_chars"])

    return out.mapInArrow(apply, schema)
