"""Remove groups of lines that repeat across documents.

Line numbers can't say where a repeated group begins: one line more at the top
of a document would shift them all. So documents are cut into chunks where their
content says so: a rolling hash runs over the hashes of three neighbouring lines, and
a chunk begins where it has a certain remainder. A repeated group thus gives the same chunks
wherever it stands. Chunks of several lines with a hash that occurs more than once are
compared in full, and all but the first of equal ones go.

The ends of a group, and groups of a few lines, share a chunk with other text.
Matches are therefore extended line by line: every two neighbouring lines
that aren't inside a chunk already cut are looked up over the whole corpus.
So a copy is found from its first line to its last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.llm.common import keeps_columns, let, small_side
from chartloom.session import stored


#: A chunk begins at one line in so many, on average.
CHUNK_LINES = 6
SOLID = r"[^ \n\t\r]"


def chunks(lines: Column) -> Column:
    """Content-defined chunks of two or more lines: structs of ``start``, ``n`` (lines) and ``hash``."""
    def rolling(h, i):
        """A polynomial over the hashes of three lines up to ``i``; each is cut to 20 bits, so it can't overflow."""
        return sum((F.coalesce(F.get(h, i - k), F.lit(0)).bitwiseAND(0xFFFFF) * 31 ** k for k in range(1, 3)), F.get(h, i).bitwiseAND(0xFFFFF))

    def cut(h):
        starts = F.filter(F.sequence(F.lit(0), F.size(h) - 1), lambda i: (i == 0) | (rolling(h, i) % CHUNK_LINES == 0))
        return let(starts, lambda s: F.filter(
            F.transform(s, lambda start, k: let(F.coalesce(F.get(s, k + 1), F.size(h)) - start, lambda n: F.struct(
                start.alias("start"), n.alias("n"), F.xxhash64(F.slice(h, start + 1, n)).alias("hash")))),
            lambda c: c["n"] > 1))
    return let(F.transform(lines, lambda line: F.xxhash64(line)), cut)


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """Chunks (_key, start, n) of ``docs`` (doc_id, _key, lines) whose text is that of an earlier one."""
    found = stored(docs.select("doc_id", "_key", F.explode(chunks(F.col("lines"))).alias("c")).select("doc_id", "_key", "c.*"), "line-chunks")
    place = F.struct("doc_id", "_key", "start")
    often = stored(found.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                   .where("first != last").select("hash", "first"), "repeated-chunks")
    # Only chunks with a hash that occurs again are read as text.
    again = found.join(small_side(often), "hash").groupBy("_key").agg(F.collect_set(F.struct("start", "n", "hash", "first")).alias("found"))
    texts = docs.join(again, "_key").select("doc_id", "_key", "lines", F.explode("found").alias("c")).select(
        "doc_id", "_key", "c.*", F.array_join(F.slice("lines", F.col("c.start") + 1, F.col("c.n")), "\n").alias("chunk"))
    texts = stored(texts.where(F.col("chunk").rlike(SOLID)), "chunk-texts")
    is_first = place == F.col("first")
    # Stored, so that adaptive execution can split a chunk that a large share of the documents have.
    firsts = stored(texts.where(is_first).select("hash", F.col("chunk").alias("_first")).distinct(), "first-chunks")
    return texts.where(~is_first).join(firsts, "hash").where("chunk = _first").select("_key", "start", "n").distinct()


def windows(lines: Column, cut: Column) -> Column:
    """SHA-256 of every two neighbouring lines of an array of two or more; null where both are blank or lie in a chunk of ``cut``."""
    return F.transform(F.sequence(F.lit(0), F.size(lines) - 2), lambda i: F.when(
        ~F.exists(F.coalesce(cut, F.array()), lambda c: (c["start"] <= i) & (i + 2 <= c["start"] + c["n"])), let(
            F.concat(F.get(lines, i), F.lit("\n"), F.get(lines, i + 1)),
            lambda pair: F.when(pair.rlike(SOLID), F.unhex(F.sha2(pair, 256))))))


def ranges(starts: Column) -> Column:
    """The lines that windows at ``starts`` cover, as ordered structs of ``start`` and ``stop`` that don't overlap."""
    def merged(s):
        first = F.filter(s, lambda x, i: F.coalesce(F.get(s, i - 1) < x - 1, F.lit(True)))
        last = F.filter(s, lambda x, i: F.coalesce(F.get(s, i + 1) > x + 1, F.lit(True)))
        return F.zip_with(first, last, lambda a, b: F.struct(a.alias("start"), (b + 2).alias("stop")))
    return let(F.sort_array(starts), merged)


def without(lines: Column, cuts: Column) -> Column:
    """An array of lines without those in ``cuts``, as made by ``ranges``."""
    def between(k):
        begin = F.coalesce(F.get(cuts, k - 1)["stop"], F.lit(0))
        return F.slice(lines, begin + 1, F.coalesce(F.get(cuts, k)["start"], F.size(lines)) - begin)
    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(cuts)), between))


@keeps_columns("doc_id", "text")
def remove_repeated(documents: DataFrame) -> DataFrame:
    """Cut every group of two or more lines of ``documents`` (doc_id, text) that occurs before, in any document.

    The first occurrence of each two lines, by doc_id and then line, stays,
    unless one of them also belongs to a copy of something earlier; so the
    first copy of every line stays. ``text`` holds what is left and
    ``n_cut_lines`` counts the lines removed; all rows and other columns stay.
    Lines end at ``\\n``. Groups of blank lines only don't count. Null text
    stays null. Rows that repeat an id and a text are one document: they keep
    and lose the same lines.
    """
    docs = documents.withColumn("_key", F.xxhash64("doc_id", "text"))
    lines = F.split("text", "\n")
    several = docs.where(F.col("text").contains("\n")).select("doc_id", "_key", lines.alias("lines"))
    copies = stored(repeated_chunks(several), "chunk-copies")
    inside = copies.groupBy("_key").agg(F.collect_list(F.struct("start", "n")).alias("cut"))
    pairs = stored(several.join(small_side(inside, 500_000, copies), "_key", "left")
                   .select("doc_id", "_key", F.posexplode(windows(F.col("lines"), F.col("cut"))).alias("start", "digest"))
                   .where("digest is not null"), "line-pairs")
    place = F.struct("doc_id", "_key", "start")
    repeated = stored(pairs.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                      .where("first != last").select("digest", "first"), "repeated-pairs")
    # In "a a a" the second pair shares a line with the first, so it is no copy of it.
    again = pairs.join(small_side(repeated), "digest").where("_key != first._key or start >= first.start + 2").select("_key", "start")
    in_chunks = copies.select("_key", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("n") - 2)))
    gone = stored(again.union(in_chunks).distinct(), "line-cuts")
    cuts = gone.groupBy("_key").agg(F.collect_list("start").alias("_starts")).select("_key", ranges(F.col("_starts")).alias("_cuts"))
    kept = let(lines, lambda all_lines: let(without(all_lines, F.col("_cuts")), lambda left: F.struct(
        F.array_join(left, "\n").alias("text"), (F.size(all_lines) - F.size(left)).alias("n"))))
    out = docs.join(small_side(cuts, 500_000, gone), "_key", "left").withColumn("_kept", F.when(F.col("_cuts").isNotNull(), kept))
    return out.withColumn("text", F.coalesce("_kept.text", "text")).withColumn(
        "n_cut_lines", F.coalesce("_kept.n", F.lit(0))).select(*[c for c in docs.columns if c != "_key"], "n_cut_lines")
