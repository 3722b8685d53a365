"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.session import ship_by_value

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_BREAK = r"[\x20\x09-\x0D]+"
#: ASCII capitals to small letters; other characters stay.
LOWER_ASCII = {c: c + 32 for c in range(65, 91)}

BATCH_ROWS = 2000
BATCH_BYTES = 16 << 20


def python_ready(spark: SparkSession) -> None:
    """Prepare a session for functions that read whole texts in Python workers.

    Batches are bounded in rows and bytes, so that long texts do not fill a
    worker's memory, and functions travel with their code, so that executors
    need no copy of this package.
    """
    ship_by_value()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def fold(doc_id: str | Column, folds: int) -> Column:
    """The fold, 0 to ``folds`` - 1, that a document id belongs to. A null id counts as empty text."""
    col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(col.cast("string"), F.lit("")).cast("binary")) % folds


def keeps_columns(*used: str):
    """Let all other columns of a table pass an operator untouched, whatever their names.

    The operator sees only the columns it uses and, under names of no meaning,
    the others. A column with the name of one that the operator adds is replaced.
    """
    def wrap(operator):
        @wraps(operator)
        def run(documents: DataFrame, *args, **kwargs) -> DataFrame:
            plain = {c: c if c in used else f"__passed_{i}" for i, c in enumerate(documents.columns)}
            out = operator(documents.toDF(*plain.values()), *args, **kwargs)
            added = [c for c in out.columns if c not in plain.values()]
            new = {c.lower() for c in added}
            return out.select(*[F.col(p).alias(c) for c, p in plain.items() if c.lower() not in new], *added)
        return run
    return wrap


def small_side(df: DataFrame, max_rows: int = 200_000, made_of: DataFrame | None = None) -> DataFrame:
    """Mark a stored table of short rows for broadcast if it has at most ``max_rows`` rows.

    Where rows hold arrays, ``made_of`` is the table of their elements, and its
    rows are the ones that count.

    A longer one stays as it is: both sides of a join are then shuffled and
    adaptive execution splits hot keys. Results are the same either way.
    """
    rows = df if made_of is None else made_of
    return F.broadcast(df) if rows.limit(max_rows + 1).count() <= max_rows else df


def some_rows(df: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` random rows of a table, or all of a smaller one."""
    total = df.count()
    return df if total <= rows else df.sample(rows / total, 17)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to a value that is worked out once per row, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Join small batches until each piece has about ``rows`` rows; for short rows only."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers so that sums of the results make good hashes (the splitmix64 finaliser)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x
