"""Exact substring deduplication with a sparse suffix array built in range partitions."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.llm.texts import blocks, splittable

#: Bytes of the strings whose smallest hash picks the suffixes that enter the array.
SEED = 64
#: Bytes of text hashed at once, and bytes of suffixes sorted at once.
TEXT_BLOCK, SORT_BLOCK = 2_000_000, 8_000_000
#: Places of one seed up to which its suffixes are sorted in one task; the strings around more frequent ones are counted instead.
FREQUENT = 20_000
#: Marks the runs of frequent seeds; far above any packed run.
_SPREAD = 1 << 60
_LOW = np.uint64((1 << 28) - 1)


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64, and a value for each byte."""
    base = 0x9E3779B97F4A7C15
    up = np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, base, np.uint64)])
    down = np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, pow(base, -1, 1 << 64), np.uint64)])
    values = np.arange(1, 257, dtype=np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
    return up, down, values ^ (values >> np.uint64(31))


def _seed_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the SEED bytes from each position on."""
    up, down, values = _powers(1 << max(21, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=sums[1:])
    h = (sums[SEED:] - sums[:-SEED]) * down[:len(data) - SEED + 1]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(29))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    n = len(values) - width + 1
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    grid = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    behind = np.minimum.accumulate(grid, axis=1).reshape(-1)
    return np.minimum(ahead[:n], behind[width - 1:width - 1 + n])


def _runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of windows of ``length`` bytes that have one anchor: hash, value index, first window, windows, anchor.

    A window's anchor is its seed with the smallest hash (the first of equals), so equal
    windows have equal anchors at the same distance, wherever they stand.
    """
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty, empty, empty, empty, empty
    h = _seed_hashes(data)
    ranked = (h & ~_LOW) | np.arange(len(h), dtype=np.uint64)
    anchor = (_sliding_min(ranked, length - SEED + 1) & _LOW).astype(np.int64)
    whole = np.flatnonzero(np.diff(offsets) >= length)
    edge = np.zeros(len(anchor) + 1, np.int8)
    edge[offsets[whole]] += 1
    np.subtract.at(edge, offsets[whole + 1] - length + 1, 1)
    starts = np.flatnonzero(np.cumsum(edge[:-1]))
    if not len(starts):
        return empty, empty, empty, empty, empty
    anchor = anchor[starts]
    first = np.flatnonzero(np.r_[True, (np.diff(anchor) != 0) | (np.diff(starts) != 1)])
    return (h[anchor[first]].view(np.int64), np.searchsorted(offsets, starts[first], "right") - 1, starts[first],
            np.diff(np.r_[first, len(starts)]), anchor[first])


def multikey_order(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order equally long byte strings, and count the bytes each shares with the one before it.

    Multikey sorting: strings are ordered by one token of eight bytes; only those that tie
    go on to the next token.
    """
    tokens = rows.view(">u8").astype(np.uint64)
    order = np.argsort(tokens[:, 0], kind="stable")
    group = np.cumsum(np.r_[0, np.diff(tokens[order, 0]) != 0])
    tied = np.arange(len(order))
    for k in range(1, tokens.shape[1]):
        same = np.diff(group[tied]) == 0
        tied = tied[np.r_[same, False] | np.r_[False, same]]
        if not len(tied):
            break
        key = tokens[order[tied], k]
        sub = np.lexsort((key, group[tied]))
        order[tied], key = order[tied][sub], key[sub]
        new = np.zeros(len(order), np.int64)
        new[tied[1:]] = (np.diff(key) != 0) & (np.diff(group[tied]) == 0)
        group = group + np.cumsum(new)
    differs = rows[order[1:]] != rows[order[:-1]]
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])
    return order, np.r_[0, shared]


def repeated_windows(pieces: list[bytes], ahead: np.ndarray, windows: np.ndarray, length: int):
    """Which windows of the given runs equal a window of another run: (run, window) index arrays.

    Each piece holds a run of ``windows`` overlapping strings of ``length`` bytes, with the
    anchor ``ahead`` bytes in.  Two strings are equal if their anchors' suffixes share the
    bytes on the right and the reversed prefixes share those on the left; both are read off
    the sorted suffixes.
    """
    reach = length - SEED
    right = b"".join(p[a:a + length].ljust(-(-length // 8) * 8, b"\0") for p, a in zip(pieces, ahead))
    left = b"".join(p[:a][::-1].ljust(-(-(reach + 1) // 8) * 8, b"\0") for p, a in zip(pieces, ahead))
    n = len(pieces)
    right_order, right_shared = multikey_order(np.frombuffer(right, np.uint8).reshape(n, -1))
    left_order, left_shared = multikey_order(np.frombuffer(left, np.uint8).reshape(n, -1))
    code = np.empty(n, np.int64)
    kind = np.empty(n, np.int64)
    runs, at = [], []
    for before in range(reach + 1):
        rows = np.flatnonzero((before <= ahead) & (before > ahead - windows))
        if len(rows) < 2:
            continue
        code[right_order] = np.cumsum(right_shared < length - before)
        kind[left_order] = np.cumsum(left_shared < before)
        key = code[rows] * (n + 1) + kind[rows]
        order = np.argsort(key)
        same = np.diff(key[order]) == 0
        found = rows[order[np.r_[same, False] | np.r_[False, same]]]
        runs.append(found)
        at.append(ahead[found] - before)
    return np.concatenate(runs or [np.zeros(0, int)]), np.concatenate(at or [np.zeros(0, int)])


def remove_repeated_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                               length: int = 200) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts somewhere else.

    Returns the id, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``
    (maximal removed runs), one row per input row.  Texts count as UTF-8 bytes, strings never
    cross texts, and all are judged on the input, so no copy of a repeated string stays.

    The suffix array is sparse: it holds only suffixes that start at content-defined
    anchors, and of those only the ones whose first bytes occur more than once.  Sampled
    splitters deal them by leading token into range partitions, where they are sorted; equal
    leading tokens always meet in one partition, so no match crosses a boundary.  Equal
    texts enter once.  A partition is sorted in blocks that end between tokens.  A token that
    stands in more than FREQUENT places would fill a task, so the strings around it are dealt
    by a 128-bit digest of all their bytes and counted before the shuffle, with equal results.

    NULL and empty texts, and texts shorter than ``length``, lose nothing.  Repeated rows
    are copies of each other like any two documents.  Ids may be NULL or repeat; they are
    only handed through.
    """
    if length < SEED + 8:
        raise ValueError(f"length must be at least {SEED + 8}")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).select(
        "id", "text", F.xxhash64("text").alias("hash"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))

    def count_seeds(batches):
        for batch in batches:
            for data, offsets, _, _ in blocks(batch.column(0), TEXT_BLOCK, length - 1):
                seeds, n = np.unique(_runs(data, offsets, length)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(seeds), pa.array(n)], names=["seed", "n"])

    def place_seeds(batches):
        for batch in batches:
            hashes, sizes = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))
            for data, offsets, first, start in blocks(batch.column(0), TEXT_BLOCK, length - 1):
                seed, value, begin, windows, anchor = _runs(data, offsets, length)
                run = ((begin - offsets[value] + start) << 20) | (windows << 10) | (anchor - begin)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (seed, hashes[value + first], sizes[value + first].astype(np.int32), run)],
                    names=["seed", "hash", "size", "run"])

    repeated = (texts.select("text").mapInArrow(count_seeds, "seed long, n long")
                .groupBy("seed").agg(F.sum("n").alias("n")).filter("n > 1").select(splittable("seed"), (F.col("n") > FREQUENT).alias("frequent")))
    runs = (texts.select("text", "hash", "size").mapInArrow(place_seeds, "seed long, hash long, size int, run long")
            .withColumn("seed", splittable("seed")).join(repeated, "seed")
            .groupBy("hash", "size").agg(F.collect_set(F.col("run") + F.when(F.col("frequent"), _SPREAD).otherwise(0)).alias("runs")))
    copies = texts.groupBy("hash", "size").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first"))
    keyed = texts.withColumn("hash", splittable("hash"))                # a text with very many copies can be split in both joins
    entering = (keyed.join(runs.join(copies, ["hash", "size"]).withColumn("hash", splittable("hash")), ["hash", "size"])
                .select(F.when(F.expr("id <=> first"), F.col("text")).alias("text"), splittable("hash"), "size", "runs"))

    def suffixes(batches):
        for batch in batches:
            for part in range(0, len(batch), 500):
                found: dict = {}
                rows = zip(*(c.to_pylist() for c in batch.slice(part, 500).columns))
                for text, key, size, places in rows:
                    for run in places if text is not None else ():
                        if run >= _SPREAD:
                            continue
                        start, windows, ahead = run >> 20, run >> 10 & 1023, run & 1023
                        piece = text[start:start + windows - 1 + length]
                        found.setdefault((piece, ahead, windows), []).append((key, size, start))
                owners = [list(zip(*o)) for o in found.values()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p[a:a + SEED] for p, a, _ in found], pa.binary()), pa.array([p for p, _, _ in found], pa.binary()),
                     pa.array([a for _, a, _ in found], pa.int32()), pa.array([w for _, _, w in found], pa.int32()),
                     *(pa.array([o[i] for o in owners], pa.list_(t)) for i, t in enumerate((pa.int64(), pa.int32(), pa.int64())))],
                    names=["token", "piece", "ahead", "windows", "hashes", "sizes", "starts"])

    def digests(batches):
        for batch in batches:
            for text, key, size, places in zip(*batch.columns):
                text, runs = text.as_py(), [run - _SPREAD for run in places.as_py() if run >= _SPREAD]
                for part in range(0, len(runs), 500):
                    at = np.array([(run >> 20) + i for run in runs[part:part + 500] for i in range(run >> 10 & 1023)])
                    codes = b"".join(xxhash.xxh3_128_digest(text[i:i + length]) for i in at.tolist())
                    codes = np.frombuffer(codes, np.int64).reshape(-1, 2)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(codes[:, 0]), pa.array(codes[:, 1]), pa.array(np.full(len(at), key.as_py())),
                         pa.array(np.full(len(at), size.as_py(), np.int32)), pa.array(at << 31 | (at + length))],
                        names=["high", "low", "hash", "size", "span"])

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        _, pieces, ahead, windows, hashes, sizes, starts = zip(*rows)
        run, at = repeated_windows(pieces, np.array(ahead), np.array(windows), length)
        several = np.array([len(h) > 1 for h in hashes])
        keep = ~several[run]
        order = np.lexsort((at[keep], run[keep]))
        run, at = run[keep][order], at[keep][order]
        first = np.flatnonzero(np.r_[True, (np.diff(run) != 0) | (np.diff(at) != 1)]) if len(run) else np.zeros(0, int)
        last = np.r_[first[1:], len(run)][:len(first)] - 1
        out = [(hashes[r][0], sizes[r][0], (starts[r][0] + a) << 31 | (starts[r][0] + b + length))
               for r, a, b in zip(run[first].tolist(), at[first].tolist(), at[last].tolist())]
        for r in np.flatnonzero(several).tolist():
            out += [(h, n, s << 31 | (s + windows[r] - 1 + length)) for h, n, s in zip(hashes[r], sizes[r], starts[r])]
        return pa.RecordBatch.from_arrays(
            [pa.array([o[i] for o in out], t) for i, t in enumerate((pa.int64(), pa.int32(), pa.int64()))],
            names=["hash", "size", "span"])

    def sort_suffixes(batches):
        rows, held = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held > SORT_BLOCK and row[0] != rows[-1][0]:
                    yield compare(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[1])
        if rows:
            yield compare(rows)

    around = (entering.filter(F.col("text").isNotNull() & F.exists("runs", lambda run: run >= _SPREAD))
              .mapInArrow(digests, "high long, low long, hash long, size int, span long"))
    shared = around.groupBy("high", "low").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(splittable("high"), "low")
    counted = around.withColumn("high", splittable("high")).join(shared, ["high", "low"], "left_semi").select("hash", "size", "span")
    spans = (entering.mapInArrow(suffixes, "token binary, piece binary, ahead int, windows int, hashes array<long>, "
                                           "sizes array<int>, starts array<long>")
             .repartitionByRange("token").sortWithinPartitions("token")
             .mapInArrow(sort_suffixes, "hash long, size int, span long").unionByName(counted)
             .groupBy("hash", "size").agg(F.collect_set("span").alias("spans")))
    judged = copies.filter("copies > 1").join(spans, ["hash", "size"], "full").select(splittable("hash"), "size", "copies", "spans")

    def cut(batches):
        for batch in batches:
            kept, removed, n_spans = [], [], []
            for text, copied, spans in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                text, parts, end, n = text or b"", [], 0, 0
                whole = (copied or 1) > 1 and len(text) >= length
                for span in [len(text)] if whole else sorted(spans or ()):
                    start, stop = span >> 31, span & (1 << 31) - 1
                    if start > end or not n:
                        parts.append(text[end:start])
                        n += 1
                    end = max(end, stop)
                parts.append(text[end:])
                kept.append(b"".join(parts))
                removed.append(len(text) - len(kept[-1]))
                n_spans.append(n)
            size = [len(k) + r for k, r in zip(kept, removed)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (size, removed, n_spans))],
                names=[id_col, "kept", "n_bytes", "n_removed", "n_spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (keyed.join(judged, ["hash", "size"], "left").select("id", "text", "copies", "spans")
            .mapInArrow(cut, f"`{id_col}` {kind}, kept binary, n_bytes long, n_removed long, n_spans long"))


def repeated_substrings_digest(spark, root: str) -> DataFrame:
    """Per document: bytes, bytes and spans removed as repeats of 200 bytes, and a digest of what stays."""
    cut = remove_repeated_substrings(spark.read.parquet(f"{root}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
