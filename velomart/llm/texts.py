"""Texts inside Spark tasks: Arrow batches cut into blocks of bounded size, and functions applied per text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def splittable(key: str) -> Column:
    """A join key derived from a number on which one side was just aggregated.

    Spark would join the aggregate where it lies, and then cannot split the other side's hot
    keys.  On a new key it shuffles both sides, and adaptive execution splits what is skewed.
    """
    return F.col(key).bitwiseXOR(F.lit(-1).cast("long")).alias(key)


def raw_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary or string column in one array, and the offset of each value (NULL: empty)."""
    kind = np.int64 if pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if offsets is None or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def blocks(column: pa.Array, limit: int, overlap: int) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """Cut a column into blocks of about ``limit`` bytes: (data, offsets, index of the first value, start within it).

    A value longer than the limit comes in several blocks of its own, which share ``overlap``
    bytes, so that every string of up to ``overlap`` + 1 bytes lies whole in one of them.
    """
    data, at = raw_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        last = min(last, len(column))
        size = at[last] - at[first]
        if size <= limit or last > first + 1:
            yield data[at[first]:at[last]], at[first:last + 1] - at[first], first, 0
        else:
            for start in range(0, max(1, int(size) - overlap), limit):
                piece = data[at[first] + start:min(at[last], at[first] + start + limit + overlap)]
                yield piece, np.array([0, len(piece)]), first, start
        first = last


def map_texts(docs: DataFrame, text_col: str, keep: list[str], results: str, fn: Callable[[str | None], tuple]) -> DataFrame:
    """Apply ``fn`` to every whole text; ``results`` names and types the columns that it returns, after ``keep``."""
    kept = docs.select(*keep)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema] + [results])
    names = [part.split()[0] for part in results.split(",")]

    def run(batches):
        for batch in batches:
            rows = [fn(t) for t in batch.column(len(keep)).to_pylist()]
            new = zip(*rows) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], *(pa.array(list(v), _arrow_type(results, i)) for i, v in enumerate(new))],
                names=[*keep, *names])

    return docs.select(*keep, docs[text_col].alias("_text")).mapInArrow(run, schema)


def _arrow_type(results: str, i: int) -> pa.DataType:
    kind = results.split(",")[i].split()[1].lower()
    return {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
            "boolean": pa.bool_()}[kind]
