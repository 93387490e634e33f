"""Packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITIES = (2048, 4096, 8192)
#: Pieces packed together in one task's memory.
BLOCK = 200_000
#: Bytes of content packed together.
CONTENT_BLOCK = 64_000_000


def sequence_cost(capacity: int) -> float:
    """Relative cost of training on one sequence: a fixed part, one per token, and attention over all pairs."""
    return 64 + capacity + capacity * capacity / 32768


def pack(lengths: np.ndarray, capacities: tuple[int, ...] = CAPACITIES,
         cost: Callable[[int], float] = sequence_cost) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Variable-capacity best fit, longest pieces first: the bin and offset of each piece, and each bin's capacity.

    A piece goes to the open bin that it fills best.  If none has room, a bin opens whose
    capacity costs least per token that it can expect to hold: the piece and those smaller
    pieces that open bins have no room for.  In the end each bin shrinks to the smallest capacity
    that holds its contents.
    """
    sizes = np.array(sorted(capacities))
    order = np.argsort(-lengths, kind="stable")
    ascending = lengths[order[::-1]]
    volume = np.r_[0, np.cumsum(ascending)]
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used: list[int] = []
    spaces: dict[int, list[int]] = {}
    open_spaces: list[int] = []
    free = 0
    for done, i in enumerate(order.tolist()):
        n = int(lengths[i])
        k = bisect_left(open_spaces, n)
        if k < len(open_spaces):
            space = open_spaces[k]
            b = spaces[space].pop()
            if not spaces[space]:
                open_spaces.pop(k)
        else:
            left = len(order) - done - 1
            best = None
            for c in sizes[sizes >= n].tolist():
                smaller = min(left, int(np.searchsorted(ascending, c - n, "right")))
                held = min(c, n + max(0, int(volume[smaller]) - free))
                if best is None or cost(c) / held < best[0]:
                    best = (cost(c) / held, c)
            b, space = len(used), best[1]
            used.append(0)
            free += space
        bins[i], offsets[i] = b, used[b]
        used[b] += n
        free -= n
        if space > n:
            if not spaces.setdefault(space - n, []):
                insort(open_spaces, space - n)
            spaces[space - n].append(b)
    return bins, offsets, sizes[np.searchsorted(sizes, np.array(used, np.int64))]


def pack_documents(docs: DataFrame, length: Column, id_col: str = "doc_id",
                   capacities: tuple[int, ...] = CAPACITIES, content: Column | None = None) -> DataFrame:
    """Place every document in a sequence: (id, start, length, sequence_id, offset, capacity).

    ``length`` is a document's number of tokens.  One longer than the largest capacity is cut into pieces of that capacity and
    a rest; ``start`` is a piece's first token in its document.  NULL or zero lengths need no place and
    give a row without a sequence.  Repeated rows and ids are packed like any other.

    With ``content``, a document's tokens as bytes, each piece has its own part of them in a last column ``content``.

    Tasks pack what they read, in blocks of bounded size, so nothing is shuffled and no
    key can gather rows in one task.
    """
    largest = max(capacities)
    held_content = [] if content is None else [F.coalesce(content.cast("binary"), F.lit(b"")).alias("_content")]
    part = [F.substring("_content", (F.col("_start") + 1).cast("int"), F.lit(largest)).alias("_content")] if held_content else []
    pieces = docs.select(F.col(id_col), F.coalesce(length.cast("long"), F.lit(0).cast("long")).alias("_total"), *held_content) \
        .withColumn("_start", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("_total") - 1, F.lit(0).cast("long")),
                                                   F.lit(largest).cast("long")))) \
        .select(id_col, "_start", F.least(F.col("_total") - F.col("_start"), F.lit(largest)).alias("_length"), *part)

    carries = bool(part)

    def place(batches):
        task, opened, held, rows, size = TaskContext.get().partitionId(), 0, [], 0, 0

        def flush():
            nonlocal opened
            table = pa.Table.from_batches(held).combine_chunks()
            lengths = table.column(2).to_numpy()
            real = np.flatnonzero(lengths > 0)
            bins, offsets, sizes = pack(lengths[real], capacities)
            columns = [np.zeros(len(lengths), np.int64) for _ in range(3)]
            for column, values in zip(columns, ((task << 40) + opened + bins, offsets, sizes[bins])):
                column[real] = values
            opened += len(sizes)
            placed = pa.table([*table.columns[:3], *(pa.array(c, mask=lengths == 0) for c in columns), *table.columns[3:]],
                              names=[id_col, "start", "length", "sequence_id", "offset", "capacity", "content"][:6 + carries])
            return placed.to_batches()

        for batch in batches:
            held.append(batch)
            rows += len(batch)
            size += batch.nbytes if carries else 0
            if rows >= BLOCK or size >= CONTENT_BLOCK:
                yield from flush()
                held, rows, size = [], 0, 0
        if rows:
            yield from flush()

    kind = docs.schema[id_col].dataType.simpleString()
    return pieces.mapInArrow(place, f"`{id_col}` {kind}, start long, length long, sequence_id long, offset long, capacity long"
                              + (", content binary" if part else ""))


def byte_tokens(text_col: str = "text") -> Column:
    """Tokens of a byte-level model: the UTF-8 bytes and an end mark, which NULL and empty texts have as well."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)) + 1


def packed_sequences(spark, root: str) -> DataFrame:
    """Per document piece: the training sequence that holds it, where, and the sequence's length."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), byte_tokens())
