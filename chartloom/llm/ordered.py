"""Digests of texts that are spread over ordered rows, such as the messages of a conversation."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.llm.common import python_ready


def joined_digests(rows: DataFrame, key: str, order: list[Column], texts: list[str]) -> DataFrame:
    """Length and SHA-256 of each text column, its rows joined in order, for every ``key``.

    Returns ``key`` and, for each name in ``texts``, ``<name>_chars`` (long) and
    ``<name>_sha256`` (lowercase hex of the UTF-8 text). Nulls add nothing. Rows
    stream through the digest one after another, so a key may have any number
    of rows; a null key is a key like any other.
    """
    python_ready(rows.sparkSession)
    sums = [pa.field(f"{c}_{what}", kind) for c in texts for what, kind in (("chars", pa.int64()), ("sha256", pa.string()))]

    def digest(batches):
        current, state, schema = None, None, None

        def result():
            values = [v for n, h in state for v in (n, h.hexdigest())]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip([current, *values], schema)], schema=schema)

        for batch in batches:
            schema = schema or pa.schema([batch.schema.field(0), *sums])
            for k, *parts in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or k != current:
                    if state:
                        yield result()
                    current, state = k, [[0, hashlib.sha256()] for _ in texts]
                for one, part in zip(state, parts):
                    if part:
                        one[0] += len(part)
                        one[1].update(part.encode())
        if state:
            yield result()

    sorted_rows = rows.repartition(key).sortWithinPartitions(key, *order).select(key, *texts)
    types = ", ".join(f"`{c}_chars` long, `{c}_sha256` string" for c in texts)
    return sorted_rows.mapInArrow(digest, f"`{key}` {dict(rows.dtypes)[key]}, {types}")
