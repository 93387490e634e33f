"""Benchmark passages in documents, found by q-gram filtering and banded alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.llm.texts import blocks, raw_bytes

#: Characters (bytes) of a q-gram, and the share of an item's bytes that may be edited.
Q, EDITS = 8, 0.1
#: Bytes of benchmark text searched for at once, and bytes of documents scanned at once.
ITEM_BLOCK, TEXT_BLOCK = 8_000_000, 1_000_000
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[9:14] = 32
#: White space, punctuation and control characters, of which a run of the same counts as one.
_RUNS = np.ones(256, bool)
_RUNS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False


def simplify(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts as they are compared, with which of their bytes are kept, and the offsets of the texts among these.

    A-Z become lower case, white space becomes spaces, and indentation, rules and dotted lines shrink to one character,
    since such runs are alike everywhere and tell nothing about where a text comes from.
    """
    data, at = raw_bytes(column)
    plain = _PLAIN[data]
    kept = np.ones(len(plain), bool)
    kept[1:] = (plain[1:] != plain[:-1]) | ~_RUNS[plain[1:]]
    kept[at[:-1][at[:-1] < len(plain)]] = True
    new = np.r_[0, np.cumsum(kept)][at]
    texts = pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(new.tobytes()), pa.py_buffer(plain[kept].tobytes())])
    return texts, kept, at


def _grams(data: np.ndarray) -> np.ndarray:
    """The Q bytes from each position on, as one number."""
    value = data.astype(np.uint64)
    for width in (1, 2, 4):
        value = value[:-width] << np.uint64(8 * width) | value[width:]
    return value


def align(item: np.ndarray, text: np.ndarray, band: int, before: int) -> tuple[int, int, int]:
    """Fewest edits that turn the item into a part of the text, with that part's start and end.

    Only the diagonals from ``before`` bytes ahead of the text (for items that lack their start) up to
    ``band`` are filled, a row of cells per byte of the item.  A cell holds its edits and where its
    part starts in one number.
    """
    one, size = 1 << 32, len(text)
    band += before
    lane = np.arange(band + 1, dtype=np.int64)
    text = np.r_[np.full(before, -1, np.int16), text, np.full(len(item) + band + 1, -1, np.int16)]
    cells = lane.copy()
    for i, c in enumerate(item.tolist()):
        best = cells + (text[i:i + band + 1] != c) * one
        best[:-1] = np.minimum(best[:-1], cells[1:] + one)
        cells = np.minimum.accumulate(best - lane * one) + lane * one
    k = int(np.argmin(cells))
    start, end = int(cells[k] & (one - 1)) - before, k + len(item) - before
    return int(cells[k] >> 32), max(0, start), min(end, size)


class ItemIndex:
    """Q-gram postings of a block of benchmark items, and the edits each item may differ by."""

    def __init__(self, ids: list, texts: list[bytes]):
        self.ids = ids
        self.items = [np.frombuffer(t, np.uint8) for t in simplify(pa.array(texts, pa.binary()))[0].to_pylist()]
        size = np.array([len(t) for t in self.items])
        self.size, self.edits = size, np.minimum(size * EDITS, np.maximum(0, (size - Q) // Q)).astype(int)
        self.width = np.maximum(8, self.edits)
        self.least = np.maximum(1, size + 1 - Q - Q * self.edits)
        grams = [_grams(t) if len(t) >= Q else np.zeros(0, np.uint64) for t in self.items]
        gram, owner = np.concatenate(grams), np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        order = np.argsort(gram, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.gram, self.first, self.count = np.unique(gram[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self._slot(self.gram)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)

    def search(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, start, end, edits) of the items within their edit budget in a block of simplified texts.

        An item within e edits shares all but Q*e of its q-grams with the text, on diagonals at
        most e apart; those lie in one of the overlapping bands counted here.  Bands with
        enough shared q-grams are aligned.
        """
        if len(data) < Q or not len(self.gram):
            return
        grams = _grams(data)
        at = np.flatnonzero(self.seen[self._slot(grams)])
        known = np.searchsorted(self.gram, grams[at])
        known[known == len(self.gram)] = 0
        hit = self.gram[known] == grams[at]
        text = np.searchsorted(offsets, at, "right") - 1
        hit &= at + Q <= offsets[text + 1]
        at, known, text = at[hit], known[hit], text[hit]
        n = self.count[known]
        posting = np.repeat(self.first[known] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
        item = self.owner[posting]
        diagonal = np.repeat(at - offsets[text], n) - self.place[posting] + self.size[item]
        key = np.sort(np.repeat(text, n) << 44 | item << 24 | diagonal // self.width[item])
        cuts = np.flatnonzero(np.r_[True, np.diff(key) != 0]) if len(key) else np.zeros(0, int)
        count, key = np.diff(np.r_[cuts, len(key)]), key[cuts]
        count[:-1] += np.where(np.diff(key) == 1, count[1:], 0)                        # a band is two strips of diagonals
        enough = key[count >= self.least[key >> 24 & (1 << 20) - 1]]
        found: dict = {}
        for k in enough.tolist():
            t, i = k >> 44, k >> 24 & (1 << 20) - 1
            edits, width, size = int(self.edits[i]), int(self.width[i]), int(self.size[i])
            low = (k & (1 << 24) - 1) * width - size - edits
            start = int(offsets[t]) + max(0, low)
            band = 2 * width + 2 * edits
            region = data[start:min(int(offsets[t + 1]), int(offsets[t]) + max(0, low + band + size + edits))]
            exact = region.tobytes().find(self.items[i].tobytes())
            if exact >= 0:
                cost, a, b = 0, exact, exact + size
            elif len(region) < Q or np.isin(_grams(self.items[i]), _grams(region)).sum() < self.least[i]:
                continue                                       # one q-gram that the text repeats was counted often
            else:
                cost, a, b = align(self.items[i], region, band, edits)
            if cost <= edits:
                a, b = a + max(0, low), b + max(0, low)
                found.setdefault((t, i), []).append((cost, a, b))
        for (t, i), spans in found.items():
            taken: list = []
            for cost, a, b in sorted(spans):
                if all(b <= c or d <= a for c, d in taken):
                    taken.append((a, b))
                    yield t, i, a, b, cost


def _item_blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[ItemIndex]:
    """The benchmark in blocks of bounded size; items shorter than a q-gram are no evidence and left out."""
    ids, texts, held = [], [], 0
    rows = benchmark.select(item_col, F.col(text_col).cast("binary")).filter(F.octet_length(text_col) >= Q)
    for item, text in rows.toLocalIterator():
        ids.append(item)
        texts.append(bytes(text))
        held += len(text)
        if held >= ITEM_BLOCK:
            yield ItemIndex(ids, texts)
            ids, texts, held = [], [], 0
    if ids:
        yield ItemIndex(ids, texts)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                            item_text_col: str = "text", matches_col: str = "matches") -> DataFrame:
    """All rows and columns of ``docs`` and an array of the benchmark items that their texts contain.

    A match is (item, start, end, edits): a part of the text, in UTF-8 bytes, that a tenth of the item's
    bytes or fewer turn into the item.  A-Z count as lower case, all white space as spaces, and a run of one
    white-space or punctuation character as one.  An existing column ``matches_col`` is replaced.
    The benchmark is searched for in blocks of bounded size, each over all documents.  NULL and empty
    texts match nothing, and neither do items of under eight such bytes.
    """
    kind = benchmark.schema[item_col].dataType.simpleString()
    match = f"array<struct<item:{kind},start:long,end:long,edits:long>>"
    result = docs.withColumn(matches_col, F.array().cast(match))
    for index in _item_blocks(benchmark, item_col, item_text_col):
        result = _add_matches(result, index, text_col, matches_col)
    return result


def _add_matches(docs: DataFrame, index: ItemIndex, text_col: str, matches_col: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)
    text_at, into = docs.columns.index(text_col), docs.columns.index(matches_col)
    overlap = int(index.size.max() + 4 * index.width.max())

    def search(batches):
        for batch in batches:
            found = batch.column(into).to_pylist()
            texts, kept, at = simplify(batch.column(text_at))
            for data, offsets, first, start in blocks(texts, TEXT_BLOCK, overlap):
                for t, i, a, b, cost in shared.value.search(data, offsets):
                    if not start or a > 0:
                        place = np.flatnonzero(kept[at[first + t]:at[first + t + 1]])
                        match = {"item": shared.value.ids[i], "start": int(place[a + start]), "end": int(place[b + start - 1]) + 1, "edits": cost}
                        if match not in found[first + t]:
                            found[first + t].append(match)
            columns = batch.columns
            columns[into] = pa.array(found, batch.schema.field(into).type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(search, docs.schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that contain no benchmark passage, with their columns as they are."""
    return find_benchmark_passages(docs, benchmark, text_col, matches_col="_matches").filter(F.size("_matches") == 0).drop("_matches")


def benchmark_leaks(spark, root: str) -> DataFrame:
    """Benchmark passages in documents: document, item, where, and how many edits apart."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", F.inline("matches")).withColumnRenamed("item", "item_id")
