"""Repair the structure of conversations with the fewest edits.

A sound conversation is an optional system message and then user and assistant
in turns, ending with the assistant. Reading a damaged one row by row, each
row can be kept, given another role or deleted, and missing messages can be put
in between. That makes a lattice of (row, place in the pattern) nodes with a
cost on every edge, and the best repair is its shortest path.

The path is found by auction. Every node has a price, at first 0. A path grows
from its origin to the neighbour with the least cost plus price; where that sum exceeds
the price of the path's last node, the price rises to it and the path steps
back. Once the path reaches a node whose price is final, so is the origin's:
it is the cost of the best way to the end. With all prices final, the edges whose
cost is exactly the drop in price are those of best repairs, and following
them by the first letter chooses among equal ones.
"""

from __future__ import annotations

from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.llm.common import python_ready
from chartloom.llm.ordered import joined_digests

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED = 5  # on top, for a truncated row that stays
#: Places in the pattern, with the role initials that may follow and where they lead. It may end at ENDS.
PATTERN = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
LAST = 10**9  # the cost of ending where the pattern may not

NOT_BLANK = r"[^\x20\x09-\x0D]"
TURN_ORDER = ("turn", "role", "text")


def edges(place: int, initial: str | None, fault: str | None) -> list[tuple[str, int, int, int, str]]:
    """What can be done at a row: (edit, cost, rows used up, next place, role initial), first letters first.

    ``initial`` is null behind the last row, where messages can only be put in.
    """
    new = [(c, to) for c, to in PATTERN[place].items() if c != "s"]
    found = [(INSERT, COST[INSERT], 0, to, c) for c, to in new]
    if initial is not None:
        found.append((DELETE, COST[DELETE], 1, place, ""))
        if fault not in ("blank", "duplicate"):
            more = TRUNCATED if fault == "truncated" else 0
            if initial in PATTERN[place]:
                found.append((KEEP, more, 1, PATTERN[place][initial], initial))
            found += [(REROLE, COST[REROLE] + more, 1, to, c) for c, to in new]
    return sorted(found)


@cache
def prices(initial: str | None, fault: str | None, following: tuple[int, ...]) -> tuple[int, ...]:
    """Final prices of the nodes before a row, from the final ones behind it, by auction."""
    price = [0] * len(PATTERN)
    final: set[int] = set()
    for origin in range(len(PATTERN)):
        path = [origin]
        while path[-1] not in final:
            last = path[-1]
            ways = [(cost + (following[to] if rows else price[to]), rows, to) for _, cost, rows, to, _ in edges(last, initial, fault)]
            if initial is None:  # the end itself, free where the pattern may end
                ways.append((following[last], 1, last))
            best, rows, to = min(ways)
            if price[last] < best:
                price[last] = best
                if len(path) > 1:
                    path.pop()
            elif rows:
                break
            else:
                path.append(to)
        final.add(origin)
    return tuple(price)


def cheapest_edits(rows: list[tuple[str, str | None]]) -> tuple[int, list[tuple[str, int | None, str]]]:
    """Cost and edits (edit, row, role initial) of the best repair of rows given as (role initial, fault).

    Of equally cheap repairs, the one whose edit letters come first.
    """
    end = tuple(0 if place in ENDS else LAST for place in range(len(PATTERN)))
    levels = [(0, prices(None, None, end))]
    for initial, fault in reversed(rows):
        # Prices above the lowest repeat from row to row, so most levels are looked up.
        base, above = levels[-1]
        level = prices(initial, fault, above)
        low = min(level)
        levels.append((base + low, tuple(p - low for p in level)))
    levels.reverse()
    edits, row, place = [], 0, 0
    while row < len(rows) or place not in ENDS:
        base, above = levels[row]
        for edit, cost, used, to, role in edges(place, *(rows[row] if row < len(rows) else (None, None))):
            ahead, then = levels[row + used]
            if base + above[place] == cost + ahead + then[to]:
                break
        edits.append((edit, row if used else None, role))
        row, place = row + used, to
    return levels[0][0] + levels[0][1][0], edits


def mark_faults(turns: DataFrame) -> DataFrame:
    """The rows of ``turns`` (conv_id, turn, role, text) in order, with what is wrong with them.

    row      place in the conversation, from 0: by turn, nulls first, then role and text
    fault    the first that holds: ``blank``, ``duplicate`` (role and text occurred before),
             ``truncated`` (the last visible character is none of . ! ?); else null
    initial  first letter of the role
    illegal  whether the row may not follow the one before it
    new_turn whether the turn number, if not null, is a new one
    """
    def by(*keys):
        return Window.partitionBy("conv_id", *keys)
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = (rows.withColumns({"initial": F.left("role", F.lit(1)), "_digest": F.sha2("text", 256)})
            .withColumn("row", F.row_number().over(by().orderBy(*[F.col(c).asc_nulls_first() for c in TURN_ORDER])) - 1))
    before = by().orderBy("row")
    return rows.withColumns({
        "illegal": ~F.coalesce(F.concat(F.lag("initial").over(before), "initial").isin("su", "ua", "au"), F.lit(True)),
        "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(before)),
        "fault": F.when(~F.col("text").rlike(NOT_BLANK), "blank")
                  .when(F.row_number().over(by("role", "_digest").orderBy("row")) > 1, "duplicate")
                  .when(~F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1)).isin(".", "!", "?"), "truncated"),
    }).drop("_digest")


def plan_repairs(marked: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation in a table made by ``mark_faults``.

    Returns conv_id, cost, audit (the letters of the edits: D, I, K, R) and
    steps, an array of (edit, row, role initial). Only initials and faults of
    rows are read, a few bytes each.
    """
    python_ready(marked.sparkSession)
    key = dict(marked.dtypes)["conv_id"]
    step = pa.struct([("edit", pa.string()), ("row", pa.int32()), ("role", pa.string())])

    def plan(batches):
        current, rows, kind = None, [], None

        def result():
            cost, edits = cheapest_edits(rows)
            return pa.RecordBatch.from_arrays(
                [pa.array([current], kind), pa.array([cost], pa.int64()), pa.array(["".join(e[0] for e in edits)]),
                 pa.array([[dict(zip(("edit", "row", "role"), e)) for e in edits]], pa.list_(step))],
                ["conv_id", "cost", "audit", "steps"])

        for batch in batches:
            kind = batch.column(0).type
            for k, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and k != current:
                    yield result()
                    rows = []
                current = k
                rows.append((initial, fault))
        if rows:
            yield result()

    return (marked.select("conv_id", "row", "initial", "fault").repartition("conv_id").sortWithinPartitions("conv_id", "row")
            .select("conv_id", "initial", "fault")
            .mapInArrow(plan, f"conv_id {key}, cost long, audit string, steps array<struct<edit string, row int, role string>>"))


def repaired_messages(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place (from 0), edit, role and text of every message that is in them.

    A message put in has empty text.
    """
    steps = plans.select(F.col("conv_id").alias("_conv"), 
                         F.posexplode(F.filter("steps", lambda s: s["edit"] != DELETE)).alias("place", "step"))
    old = marked.select("conv_id", "row", F.col("role").alias("_role"), "text")
    joined = steps.join(old, F.col("_conv").eqNullSafe(F.col("conv_id")) & (F.col("step.row") == F.col("row")), "left")
    role = F.when(F.col("step.edit") == KEEP, F.col("_role")).when(F.col("step.role") == "u", "user").otherwise("assistant")
    return joined.select(F.col("_conv").alias("conv_id"), "place", F.col("step.edit").alias("edit"), role.alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with every conversation, what its repair costs, and a digest of the repaired one.

    Returns conv_id; gaps (turn numbers missing between the first and the last);
    rows by fault: blank, duplicate, truncated; illegal (rows that may not
    follow the one before); cost and audit of the cheapest repair;
    repaired_sha256 of the repaired ``role:text`` lines. ``conversations``
    may name more conv_ids, once each: those without a row get zeros and an empty audit.
    """
    marked = mark_faults(turns)
    plans = plan_repairs(marked)
    counts = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")], F.count_if("illegal").alias("illegal"))
    lines = repaired_messages(marked, plans).withColumn(
        "repaired", F.concat(F.when(F.col("place") > F.lit(0), "\n").otherwise(""), "role", F.lit(":"), "text"))
    out = conversations.select("conv_id") if conversations is not None else counts.select("conv_id")
    for part in (counts, plans.drop("steps"), joined_digests(lines, "conv_id", [F.col("place")], ["repaired"]).drop("repaired_chars")):
        part = part.withColumnRenamed("conv_id", "_conv")
        out = out.join(part, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return out.select("conv_id", *[F.coalesce(c, empty.get(c, F.lit(0))).alias(c) for c in out.columns[1:]])
