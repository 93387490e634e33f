"""Near-duplicate embeddings by cosine, found with spherical-cap filters."""

from __future__ import annotations

from itertools import groupby
from functools import lru_cache
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.operators.identity import linked_components
from velomart.session import enable_checkpoints

#: Blocks of a product code, independent codes, filters that a vector exceeds per code, vectors per filter.
BLOCKS, CODES, EXCEEDED, PER_FILTER = 2, 12, 3, 64
#: Shorter vectors are padded with zeros, since few dimensions hold few different directions.
LEAST_DIMS = 16
#: Vectors of one filter that one task compares; larger filters are split into pairs of parts.
PART = 2000


def _code(dims: int, words: int, code: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """A random rotation, and for each block of coordinates ``words`` random unit vectors."""
    rng = np.random.default_rng([dims, words, code])
    turn = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
    books = []
    for part in np.array_split(np.arange(dims), BLOCKS):
        book = rng.standard_normal((words, len(part)))
        books.append(book / np.linalg.norm(book, axis=1, keepdims=True))
    return turn, books


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@lru_cache(32)
def cap_height(share: float, dims: int) -> float:
    """Height over which a cap holds this share of the unit sphere."""
    heights = np.linspace(-1, 1, 400_001)
    area = np.cumsum((1 - heights**2) ** ((dims - 3) / 2))
    return float(heights[np.searchsorted(area, (1 - share) * area[-1])])


def exceeded_filters(vectors: np.ndarray, words: int, code: int) -> tuple[np.ndarray, np.ndarray]:
    """List-decode unit vectors: (vector, filter) of every product code word whose direction they exceed.

    A filter is one word per block; its score is the sum of the blocks' products.  Blocks
    are joined one at a time, and partial sums that the best words of the remaining blocks
    cannot lift over the threshold are dropped.
    """
    vectors = np.pad(vectors, ((0, 0), (0, max(0, LEAST_DIMS - vectors.shape[1]))))
    turn, books = _code(vectors.shape[1], words, code)
    level = cap_height(min(0.5, EXCEEDED / float(words) ** len(books)), vectors.shape[1]) * sqrt(len(books))
    turned, at, scores = vectors @ turn, 0, []
    for book in books:
        scores.append(turned[:, at:at + book.shape[1]] @ book.T)
        at += book.shape[1]
    best = np.array([s.max(axis=1) for s in scores])
    who, total, name = np.arange(len(vectors)), np.zeros(len(vectors)), np.zeros(len(vectors), np.int64)
    for k, score in enumerate(scores):
        sums = total[:, None] + score[who]
        row, word = np.nonzero(sums >= (level - best[k + 1:].sum(axis=0))[who][:, None] - 1e-12)
        who, total, name = who[row], sums[row, word], name[row] * words + word
    return who, name


def _links(unit: np.ndarray, others: np.ndarray, part: np.ndarray, weight: np.ndarray, nodes: np.ndarray,
           here: int, threshold: float, cross: bool):
    """Linked vectors of one filter: (node, partners first met here, smallest node of the local group)."""
    n = len(unit)
    label, partners = np.arange(n), np.zeros(n, np.int64)
    earlier = None
    for a in range(0, n, 256):
        near = unit[a:a + 256] @ unit.T >= threshold
        near[np.arange(near.shape[0]), np.arange(a, a + near.shape[0])] = False
        if cross:
            near &= part[a:a + 256, None] != part
        if not near.any():
            continue
        if earlier is None:
            names, place = np.unique(others, return_inverse=True)
            earlier = np.zeros((n, len(names)), np.float32)
            earlier[np.arange(n)[:, None], place.reshape(others.shape)] = 1
            earlier[:, (names >= here) | (names < 0)] = 0
        rows = np.flatnonzero(near.any(axis=1))
        new = near[rows] & (earlier[a + rows] @ earlier.T == 0)
        partners[a + rows] += new @ weight
        for i, linked in zip(a + rows, near[rows]):
            groups = np.unique(np.r_[label[i], label[linked]])
            if len(groups) > 1:
                label[np.isin(label, groups)] = groups[0]
    linked = np.flatnonzero((partners > 0) | (np.bincount(label, minlength=n)[label] > 1))
    first = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(first, label, nodes)
    return nodes[linked], partners[linked], first[label[linked]]


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = 0.95) -> DataFrame:
    """Links between vectors with a cosine of ``threshold`` or more: (id, n_links, component_id, kept).

    One row per input row: other vectors linked directly, the smallest id reachable over
    links, and whether that is the row's own.  Vectors that are NULL, empty, zero or hold NULL
    or non-finite components link with nothing, and neither do vectors of different lengths.
    Equal vectors are compared once and counted each time.  With a NULL id, ``kept`` is true only
    if no row of the group has an id.

    Vectors near each other exceed many of the same random directions; only those are
    compared, in double precision.  The number of directions follows the number of vectors, so
    that each gets about as many unrelated vectors at any size.  A pair is counted at the first
    filter it shares, and a filter with many vectors is compared part by part in many tasks.
    """
    enable_checkpoints(vectors.sparkSession)
    value = F.col(vector_col).cast("array<double>")
    usable = (F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.when(usable, value).alias("v")).withColumn("node", F.xxhash64("v"))
    distinct = (rows.filter("v IS NOT NULL").groupBy("v").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first"))
                .withColumn("node", F.xxhash64("v")).checkpoint(eager=True))
    words = max(2, round((max(1, distinct.count()) * EXCEEDED / PER_FILTER) ** (1 / BLOCKS)))

    def decode(batches):
        for batch in batches:
            for start in range(0, len(batch), 1000):
                node, copies, v = (c for c in batch.slice(start, 1000).columns)
                node, copies, v = node.to_numpy(), copies.to_numpy(), v.to_pylist()
                sizes = np.array([len(x) for x in v])
                for size in np.unique(sizes):
                    which = np.flatnonzero(sizes == size)
                    exact = np.array([v[i] for i in which])
                    unit, single = _unit(exact), exact.astype(np.float32)
                    stored = single if (single == exact).all() else exact
                    found = [exceeded_filters(unit, words, code) for code in range(CODES)]
                    who = np.concatenate([w for w, _ in found])
                    name = np.concatenate([f * CODES + c for c, (_, f) in enumerate(found)])
                    order = np.lexsort((name, who))
                    who, name = who[order], name[order]
                    cuts = np.searchsorted(who, np.arange(len(which) + 1)).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(node[which]), pa.array(copies[which]), pa.array([x.tobytes() for x in stored], pa.binary()),
                         pa.array(np.full(len(which), size, np.int32)), pa.ListArray.from_arrays(pa.array(cuts), pa.array(name))],
                        names=["node", "copies", "vector", "dims", "filters"])

    def compare(batches):
        def every():
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns))

        out = []
        for (dims, name, low, high), group in groupby(every(), key=lambda r: r[:4]):
            group = list(group)
            if len(group) < 2:
                continue
            part, node, copies, stored, filters = zip(*(r[4:] for r in group))
            unit = _unit(np.array([np.frombuffer(x, np.float32 if len(x) == 4 * dims else np.float64) for x in stored], float))
            width = max(map(len, filters))
            others = np.array([f + [-1] * (width - len(f)) for f in filters])
            out.append(_links(unit, others, np.array(part), np.array(copies),
                              np.array(node), name, threshold, low != high))
            if len(out) > 1000:
                yield _found(out)
                out = []
        yield _found(out)

    decoded = distinct.select("node", "copies", "v").mapInArrow(
        decode, "node long, copies long, vector binary, dims int, filters array<long>")
    dealt = decoded.select("*", F.explode("filters").alias("name"))
    large = dealt.groupBy("dims", "name").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > PART) \
        .select("dims", "name", F.ceil(F.col("n") / PART).alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    compared = (dealt.join(large, ["dims", "name"], "left").withColumn("part", F.pmod("node", parts))
                .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
                .select("dims", "name", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                        "part", "node", "copies", "vector", "filters")
                .repartition("dims", "name", "low", "high").sortWithinPartitions("dims", "name", "low", "high")
                .mapInArrow(compare, "node long, partners long, first long")
                .groupBy("node", "first").agg(F.sum("partners").alias("partners")).checkpoint(eager=True))
    groups = linked_components(compared, "node", "first")
    named = (distinct.select("node", "copies", "first").join(compared.groupBy("node").agg(F.sum("partners").alias("partners")), "node", "left")
             .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    named = named.join(named.groupBy("component").agg(F.min("first").alias("component_id")), "component") \
        .select("node", (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"), "component_id")
    result = rows.select("id", F.when(F.col("v").isNotNull(), F.col("node")).alias("node")).join(named, "node", "left")
    component = F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return result.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                         component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def _found(out: list) -> pa.RecordBatch:
    columns = [np.concatenate([o[i] for o in out] or [np.zeros(0, np.int64)]) for i in range(3)]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["node", "partners", "first"])


def near_duplicate_embeddings(spark, root: str) -> DataFrame:
    """Per embedding: links with a cosine of 0.95 or more, its group, and whether it is the one to keep."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
