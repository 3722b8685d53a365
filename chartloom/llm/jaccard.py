"""Set-similarity join of documents on word shingles.

Two documents link when their shingle sets overlap enough. Finding the links is
a T-occurrence search: among the inverted lists of a document's shingles, which
other documents occur in at least T? DivideSkip (Li, Lu and Lu, 2008) merges
the short lists, and probes the long ones by binary search for the few
documents that the short ones leave.

Such a search needs all lists of its documents in one place. Documents that may
link get there by shared keys, of which there are two kinds:

* Parts (Arasu, Ganti and Kaushik, 2006): a hash deals the shingles of a set to
  more parts than linked sets of that size can have differences, so at least one
  part is the same in both. No link is lost. The number of keys grows with the
  text and with the differences allowed, which suits high similarities.
* Bands of min-hashes (Broder, 1997): a fixed number of keys per document,
  however long, one of which a linked pair shares but for a chance of ``MISSED``.

Texts that only have a passage in common rarely share a key of either kind.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm.common import mix, python_ready, small_side
from chartloom.operators.graph import connected_components
from chartloom.session import Scratch, stored

#: Documents whose lists one task searches together.
BLOCK = 2000
#: Chance that two documents right at the similarity asked for are never compared. It falls fast above.
MISSED = 1e-6
#: Sets whose sizes differ by less than this factor are dealt to the same number of parts.
SIZE_STEP = 1.25
#: One part in so many may be empty in both sets of a pair without hiding a part that they share.
SPARE = 64
#: How often a set with too many empty parts is dealt again before its empty parts count as keys.
DEALS = 8
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IS_WORD = np.array([b not in b" \t\n\x0b\x0c\r" for b in range(256)])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct runs of ``size`` words; all words as one run if there are fewer."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(_LOWER), np.uint8)
    at = np.flatnonzero(_IS_WORD[data])
    if not len(at):
        return np.zeros(0, np.uint64)
    begins = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    place = np.arange(len(at)) - np.repeat(begins, np.diff(begins, append=len(at)))
    letters = mix(data[at].astype(np.uint64) + (place.astype(np.uint64) + np.uint64(1) << np.uint64(8)))
    words = mix(np.add.reduceat(letters, begins))
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = out * _STEP + words[i:len(words) - size + 1 + i]
    return np.unique(mix(out))


def band_shape(percent: int) -> tuple[int, int]:
    """(bands, min-hashes in each) that bring pairs of this similarity together but for a chance of ``MISSED``."""
    alike = min(percent / 100, 0.97)
    rows = max(1, round(-1.3 / np.log(alike)))
    return int(np.ceil(np.log(MISSED) / np.log1p(-alike**rows))), rows


def band_keys(found: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One key per band of a set of shingles. ``factors`` (bands x min-hashes) are odd 32-bit numbers.

    Multiplying by an odd number puts the shingles in another order, whose first one is the min-hash.
    """
    short, flat = (found >> np.uint64(32)).astype(np.uint32)[:, None], factors.ravel()
    least = np.full(len(flat), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 512):
        np.minimum(least, (short[at:at + 512] * flat).min(0), out=least)
    keys = np.arange(len(factors), dtype=np.uint64)
    for column in least.reshape(factors.shape).T:
        keys = mix(keys * _STEP + column)
    return keys


def size_classes(n: int, percent: int) -> list[int]:
    """Largest sizes of the classes of a set of ``n`` shingles and of the larger sets that it may link with."""
    largest, top, out = 100 * n // percent, 1, []
    while not out or out[-1] < largest:
        if top >= n:
            out.append(top)
        top = max(top + 1, int(top * SIZE_STEP))
    return out


def part_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set of shingles, at least one of which it shares with every set that it links with.

    Two linked sets of at most ``top`` shingles differ in at most ``differ`` of
    them, so of ``differ`` + 1 + ``spare`` parts more than ``spare`` are the same
    in both. Empty parts say little and give no key. A set with more than
    ``spare`` of them is dealt anew by another hash, and after ``DEALS`` times
    they do give keys.
    """
    keys = []
    for top in size_classes(len(found), percent):
        differ = 2 * top * (100 - percent) // (100 + percent)
        spare = (differ + 1) // SPARE
        parts = differ + 1 + spare
        for deal in range(DEALS):
            dealt = mix(found ^ np.uint64(deal + 1))
            part = ((dealt >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            begins = np.flatnonzero(np.diff(part[order], prepend=-1))
            full = part[order[begins]]
            content = np.zeros(parts, np.uint64)
            content[full] = np.add.reduceat(mix(dealt[order]), begins)
            names = np.arange(parts, dtype=np.uint64) + (np.uint64(top * DEALS + deal) << np.uint64(32))
            named = mix(content + mix(names))
            keys.append(named if deal == DEALS - 1 else named[full])
            if parts - len(full) <= spare:
                break
    return np.concatenate(keys)


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets which links connect: T-occurrence search with DivideSkip, set by set.

    Pairs that are already connected aren't compared again.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    m = len(order)
    sizes = np.array([len(sets[i]) for i in order])
    every = np.concatenate([sets[i] for i in order]) if m else np.zeros(0, np.uint64)
    ranks = np.unique(every, return_inverse=True)[1]
    owners = np.repeat(np.arange(m), sizes)
    # One sorted array has all inverted lists: list number, then document.
    lists = np.sort(ranks * m + owners)
    members = lists % m if m else lists
    begins = np.searchsorted(lists, np.arange(ranks.max(initial=-1) + 2) * m)
    lengths = np.diff(begins)
    group, out = np.arange(m), []
    offset = np.concatenate([[0], np.cumsum(sizes)])
    for x in range(m):
        own = ranks[offset[x]:offset[x + 1]]
        own = own[lengths[own] > 1]
        need = -(-int(sizes[x]) * percent // 100)
        if len(own) < max(need, 1):
            continue
        own = own[np.argsort(lengths[own], kind="stable")]
        n_long = min(need - 1, int(need / (0.0085 * np.log(lengths[own[-1]]) + 1)))
        short, long = own[:len(own) - n_long], own[len(own) - n_long:]
        seen = np.bincount(np.concatenate([members[begins[r]:begins[r + 1]] for r in short]), minlength=m)
        fit = np.flatnonzero(seen[:x] >= need - n_long)
        fit = fit[(sizes[fit] * 100 >= sizes[x] * percent) & (group[fit] != group[x])]
        fit = fit[np.argsort(-seen[fit], kind="stable")]
        while len(fit):
            now, fit = fit[:32], fit[32:]
            probes = (long[:, None] * m + now).ravel()
            at = np.minimum(np.searchsorted(lists, probes), len(lists) - 1)
            both = seen[now] + (lists[at] == probes).reshape(len(long), len(now)).sum(0)
            for y in now[both * 100 >= percent * (sizes[x] + sizes[now] - both)]:
                if group[y] != group[x]:
                    out.append((order[x], order[y]))
                    group[group == group[y]] = group[x]
            fit = fit[group[fit] != group[x]]
    return out


def similarity_groups(documents: DataFrame, size: int = 5, percent: int = 80, exact: bool = False) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, n_shingles and component_id.

    Two documents link when their sets of ``size``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more. ``component_id`` is the
    smallest doc_id that links lead to, the own one included. Words are what
    lies between ASCII white space, with ASCII capitals lowered. Null, empty
    and blank texts have no shingle and link with nothing. Rows with a null id
    take part; their group is named by its other ids, and is null without any.

    ``exact`` finds every link. It writes about one key for every eight shingles
    at 90 percent and more for less. Without it, 46 keys or so per document find
    a link but for a chance of ``MISSED``.
    """
    spark = documents.sparkSession
    python_ready(spark)
    docs = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    factors = np.random.default_rng(5).integers(0, 1 << 31, band_shape(percent), np.uint32) * np.uint32(2) + np.uint32(1)

    def describe(batches):
        for batch in batches:
            nodes, sizes, keys = [], [], []
            for text in batch.column("text"):
                found = shingles(text.as_py(), size)
                sizes.append(len(found))
                # Equal sets are one node, however many documents have them.
                nodes.append(int(mix(mix(found ^ np.uint64(77)).sum(keepdims=True)).view(np.int64)[0]) if len(found) else None)
                if len(found):
                    keys.append((part_keys(found, percent) if exact else band_keys(found, factors)).view(np.int64))
                else:
                    keys.append([])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "key", "n_shingles", "node", "shared"])

    def sets(batches):
        for batch in batches:
            found = [shingles(t.as_py(), size).view(np.int64) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(found, pa.list_(pa.int64()))], ["node", "items"])

    def search(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_pylist()
        items = [np.asarray(x.values).view(np.uint64) for x in table.column("items")]
        found = linked(items, percent)
        return pa.table({"src": pa.array([nodes[a] for a, _ in found], pa.int64()),
                         "dst": pa.array([nodes[b] for _, b in found], pa.int64())})

    with Scratch(spark) as scratch:
        described = scratch.stored(docs.mapInArrow(
            describe, f"doc_id {dict(docs.dtypes)['doc_id']}, key long, n_shingles long, node long, shared array<long>"),
            "shingle-keys")
        # Documents that share a key may link. Each is tied to the smallest of them, not to all.
        by_key = described.select("node", F.explode("shared").alias("at"))
        hubs = scratch.stored(by_key.groupBy("at").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
                              .where("hub != last").select("at", "hub"), "shared-keys")
        ties = by_key.join(small_side(hubs, 500_000), "at").where("node != hub").select(
            F.col("node").alias("src"), F.col("hub").alias("dst"))
        maybe = connected_components(ties)

        # Small groups share a task. A large one is cut into blocks, and every two blocks meet in a task.
        counts = maybe.groupBy("label").agg(F.count("*").alias("n"))
        tasks = max(1, -(-maybe.count() // BLOCK))
        blocks = F.ceil(F.col("n") / BLOCK).cast("int")
        block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
        places = (maybe.join(scratch.stored(counts, "group-sizes"), "label").withColumn("blocks", blocks)
                  .withColumn("at", F.when(F.col("blocks") > 1, F.col("label")).otherwise(F.pmod("label", F.lit(tasks))))
                  .withColumn("block", block)
                  .select("node", "at", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
                      F.col("blocks").alias("of"), F.least("block", other).alias("one"),
                      F.greatest("block", other).alias("two")))).alias("pair")))
        reader = (described.join(maybe, "node", "left_semi").groupBy("node").agg(F.min("key").alias("key")))
        items = scratch.stored(docs.join(small_side(scratch.stored(reader, "set-readers")), "key").select("node", "text")
                               .mapInArrow(sets, "node long, items array<long>"), "shingle-sets")
        links = (items.join(places, "node").select("at", "pair.*", "node", "items")
                 .groupBy("at", "of", "one", "two").applyInArrow(search, "src long, dst long"))
        labels = connected_components(links)
        described = stored(described.select("doc_id", "n_shingles", "node").join(labels, "node", "left")
                           .select("doc_id", "n_shingles", F.coalesce("label", "node").alias("group")), "similarity-groups")
    # Only groups of several documents need a name from outside the row.
    names = stored(described.where("group is not null").groupBy("group")
                   .agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("group", "first"), "group-names")
    return described.join(small_side(names), "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))
