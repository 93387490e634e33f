"""Near-duplicate documents by SimHash fingerprints, found with covering locality-sensitive hashing."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.llm.texts import map_texts
from velomart.operators.identity import linked_components
from velomart.session import enable_checkpoints

BITS = 64
#: Shingles hashed and counted at once.
SHINGLE_BLOCK = 1 << 16
#: Different fingerprints up to which one task compares a bucket; larger buckets are divided by further masks.
LARGE = 20_000


def simhash(text: str | None, shingle: int) -> int:
    """Signed 64-bit fingerprint: each bit is 1 if it is set in over half the hashes of the word shingles.

    Words are runs without ASCII white space, A-Z lower-cased; repeated shingles count each
    time.  A text of fewer words is one shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(words) - shingle + 1)
    spans = list(zip(starts[:n].tolist(), ends[-n:].tolist()))
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for k in range(0, n, SHINGLE_BLOCK):
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans[k:k + SHINGLE_BLOCK]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def covering_masks(radius: int, family: int = 0) -> list[int]:
    """Signed bit masks such that any two values within ``radius`` bits agree under one of them.

    Each bit position gets a vector of ``radius`` + 1 binary digits; the mask of a non-zero
    vector v keeps the positions whose product with v is odd.  For any ``radius`` positions
    some v is orthogonal to all their vectors, and its mask drops them all.  Every mask
    keeps about half the bits.  Each ``family`` deals the vectors to other positions.
    """
    positions = np.random.default_rng(family).permutation(BITS).tolist() if family else range(BITS)
    size = 1 << (radius + 1)
    digits = [i % (size - 1) + 1 for i in positions]
    masks = [sum(1 << i for i, d in enumerate(digits) if (d & v).bit_count() % 2) for v in range(1, size)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _local_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Link different values of one bucket to the first value of their group; as many links as values at most."""
    links, left = [], values
    while len(left):
        root, ring, left = int(left[0]), left[:1], left[1:]
        while len(ring) and len(left):
            near = np.bitwise_count(left ^ ring[0]) <= radius
            links += [(v, root) for v in left[near].view(np.int64).tolist()]
            ring, left = np.r_[ring[1:], left[near]], left[~near]
    return [(v, r - (1 << BITS) if r >> (BITS - 1) else r) for v, r in links]


def _buckets(values: DataFrame, radius: int) -> DataFrame:
    """Buckets (mask, key, value) of at most LARGE values, in one of which every pair within the radius meets.

    A pair that agrees under one mask differs in at most ``radius`` other bits, which a mask of
    the next family drops again.  So the values of a larger bucket are dealt anew by the bits of
    both masks together, until every bucket is small enough.
    """
    def masks(family: int) -> Column:
        return F.explode(F.array(*map(F.lit, covering_masks(radius, family))))

    done, family = [], 0
    dealt = values.select("value", masks(0).alias("mask"))
    while True:
        keyed = dealt.select("mask", F.col("value").bitwiseAND(F.col("mask")).alias("key"), "value")
        large = (keyed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > LARGE)
                 .select("mask", "key", F.lit(True).alias("large")).checkpoint(eager=True))
        if large.isEmpty():
            return reduce(DataFrame.unionByName, done, keyed)
        marked, family = keyed.join(large, ["mask", "key"], "left"), family + 1
        done.append(marked.filter("large IS NULL").drop("large"))
        dealt = (marked.filter("large").select("value", "mask", masks(family).alias("more"))
                 .select("value", F.col("mask").bitwiseOR(F.col("more")).alias("mask")).distinct().checkpoint(eager=True))


def link_fingerprints(fingerprints: DataFrame, radius: int, column: str = "fingerprint") -> DataFrame:
    """Groups of different fingerprints linked by chains of at most ``radius`` differing bits: (node, component).

    Every pair within the radius shares a bucket of some mask, so none is missed.  In a
    bucket each value is linked to its group's first one instead of to all others, and
    buckets that many values share are divided first.
    Fingerprints without a partner are not in the result.
    """
    def link(batches):
        mask = key = None
        held = np.zeros(0, np.uint64)
        for batch in batches:
            masks, keys, values = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            values = values.view(np.uint64)
            if not len(values):
                continue
            cuts = np.flatnonzero(np.r_[True, (np.diff(masks) != 0) | (np.diff(keys) != 0)])
            stops = np.r_[cuts[1:], len(values)]
            links = []
            if mask != masks[0] or key != keys[0]:
                links += _local_links(held, radius)
                held = values[:0]
            held = np.r_[held, values[:stops[0]]]
            if len(cuts) > 1:
                links += _local_links(held, radius)
                for k in np.flatnonzero(stops[1:-1] - cuts[1:-1] > 1) + 1:
                    links += _local_links(values[cuts[k]:stops[k]], radius)
                held = values[cuts[-1]:]
            mask, key = masks[-1], keys[-1]
            yield _pairs(links)
        yield _pairs(_local_links(held, radius))

    enable_checkpoints(fingerprints.sparkSession)
    values = fingerprints.select(F.col(column).alias("value")).distinct().checkpoint(eager=True)
    buckets = _buckets(values, radius).repartition("mask", "key").sortWithinPartitions("mask", "key")
    return linked_components(buckets.mapInArrow(link, "a long, b long"), "a", "b")


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """Fingerprint and group of every document: (id, fingerprint long, component_id).

    ``component_id`` is the smallest id reachable over fingerprints that differ in at most
    ``radius`` bits.  NULL, empty and blank texts have fingerprint zero and are linked like
    any other.  Repeated rows are copies of each other; NULL ids take part but never name a
    group, unless all its ids are NULL.
    """
    enable_checkpoints(docs.sparkSession)
    marked = map_texts(docs, text_col, [id_col], "fingerprint long", lambda t: (simhash(t, shingle),)).checkpoint(eager=True)
    values = marked.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    groups = link_fingerprints(values, radius).withColumnRenamed("node", "fingerprint")
    values = values.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = values.join(values.groupBy("component").agg(F.min("first").alias("component_id")), "component")
    return marked.join(named.select("fingerprint", "component_id"), "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                           radius: int = 3) -> DataFrame:
    """Drop near duplicates: of every group the document with the smallest id stays, and one row of it.

    Among rows with the same id the one with the smallest row hash stays; a group whose ids
    are all NULL keeps one row as well.  Columns and their order do not change.
    """
    tagged = docs.withColumn("_row", F.struct(F.col(id_col).isNull(), id_col, F.xxhash64(*docs.columns)))
    groups = near_duplicates(tagged, "_row", text_col, shingle, radius)
    keep = groups.select(F.col("component_id").alias("_row")).distinct()
    rows = tagged.withColumn("_key", F.xxhash64("_row"))
    return (rows.join(keep.select(F.xxhash64("_row").alias("_key")), "_key", "left_semi")
            .dropDuplicates(["_key"]).select(*docs.columns))


def near_duplicate_groups(spark, root: str) -> DataFrame:
    """Per document: its fingerprint of three-word shingles in hexadecimal, and its near-duplicate group."""
    found = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), shingle=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
