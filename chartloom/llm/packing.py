"""Pack documents into training sequences of equal capacity.

Each document goes to the fullest open sequence that still has room for it and
holds neither its source nor a copy of its text. Sources and duplicate
clusters are bits of two numbers per sequence, and open sequences are kept in
order of remaining room, so the search starts at the tightest fit and steps to
the next until nothing conflicts.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm.common import python_ready


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """The sequence of each piece. No sequence exceeds ``capacity`` or has a source or cluster twice."""
    source_bit, cluster_bit = ({v: 1 << i for i, v in enumerate(dict.fromkeys(x))} for x in (sources, clusters))
    room: list[tuple[int, int]] = []  # (remaining room, sequence), ascending
    held: list[tuple[int, int]] = []
    out = [0] * len(sizes)
    smallest = min(sizes, default=0)
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        s, c = source_bit[sources[k]], cluster_bit[clusters[k]]
        for at in range(bisect_left(room, (sizes[k], -1)), len(room)):
            have = held[room[at][1]]
            if not (have[0] & s or have[1] & c):
                left, b = room.pop(at)
                held[b] = (have[0] | s, have[1] | c)
                break
        else:
            left, b = capacity, len(held)
            held.append((s, c))
        out[k] = b
        if left - sizes[k] >= smallest:
            insort(room, (left - sizes[k], b))
    return out


def pack(documents: DataFrame, capacity: int = 8192, shard_rows: int = 4000) -> DataFrame:
    """Pack the texts of ``documents`` (doc_id, source, text), one output row per piece.

    Returns bin_id, slot (place in the sequence, from 0), doc_id, source,
    start (offset in the document, from 0), n_chars and text. Sizes are in
    characters. A text beyond ``capacity`` is cut into pieces of that size and
    a rest, so the pieces of a document, in order of start, give it back.
    Null and empty texts have nothing to pack and no row. A null source is a
    source of its own. Equal texts form one duplicate cluster, however many
    they are, since each row is packed for itself.

    Pieces are dealt out evenly at random and packed ``shard_rows`` at a time,
    which bounds memory and search; a shard leaves few sequences part-filled.
    """
    python_ready(documents.sparkSession)
    start = F.explode(F.sequence(F.lit(0), F.length("text") - 1, F.lit(capacity)))
    pieces = (documents.where(F.length("text") > 0)
              .select("doc_id", "source", F.xxhash64("text").alias("cluster"), "text", start.alias("start"))
              .withColumn("text", F.substring("text", F.col("start") + 1, F.lit(capacity)))
              .withColumn("n_chars", F.length("text")))
    kinds = dict(pieces.dtypes)
    names = ["bin_id", "slot", "doc_id", "source", "start", "n_chars", "text"]

    def packed(table: pa.Table, first: int) -> tuple[pa.Table, int]:
        found = best_fit(*(table.column(c).to_pylist() for c in ("n_chars", "source", "cluster")), capacity)
        order = sorted(range(len(found)), key=found.__getitem__)
        slots, last, slot = [], None, 0
        for k in order:
            slot = slot + 1 if found[k] == last else 0
            last = found[k]
            slots.append(slot)
        out = table.take(pa.array(order)).append_column("bin_id", pa.array([first + found[k] for k in order]))
        return out.append_column("slot", pa.array(slots, pa.int32())).select(names), first + max(found) + 1

    def run(batches):
        first = TaskContext.get().partitionId() << 33
        held, rows = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, shard_rows - rows)
                batch = batch.slice(part.num_rows)
                held.append(part)
                rows += part.num_rows
                if rows == shard_rows:
                    out, first = packed(pa.Table.from_batches(held), first)
                    yield from out.to_batches()
                    held, rows = [], 0
        if rows:
            yield from packed(pa.Table.from_batches(held), first)[0].to_batches()

    # Dealt by a random number drawn per row: copies of one document spread like all others.
    return pieces.repartition(F.rand(5)).mapInArrow(
        run, f"bin_id long, slot int, doc_id {kinds['doc_id']}, source {kinds['source']}, start int, n_chars int, text string")
