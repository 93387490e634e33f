"""Importance resampling: draw the documents that resemble a target collection, in an exact global order.

Words of both collections are counted in hash buckets, and every bucket's log ratio of shares becomes a gain.
A document's mean gain plus random noise is its score, and the highest scores are drawn.  The scores are ranked
by parallel sorting by regular sampling: every task sorts its run and reports keys at regular distances, the keys
of all runs give the borders of equal segments, and the rows before a segment are counted to number its own.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velomart.llm.words import word_lists
from velomart.session import work_dir

#: A run reports at least so many of its keys, and less than twice as many (all, if it has fewer).
SAMPLES = 256
#: Different features whose buckets a task remembers.
KNOWN = 1_000_000


class Buckets(dict):
    """Hash bucket of a feature, remembered for frequent ones."""

    def __init__(self, count: int):
        super().__init__()
        self.count = count

    def __missing__(self, feature: bytes) -> int:
        bucket = crc32(feature) % self.count
        if len(self) < KNOWN:
            self[feature] = bucket
        return bucket


def feature_buckets(text: bytes | None, buckets: Buckets, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """(words, buckets of all runs of 1 to ``longest`` words) of a text, piece by piece; a run counts in the piece where it ends."""
    before: list[bytes] = []
    for new in word_lists(text):
        words = before + new
        features = list(new)
        for n in range(2, longest + 1):
            features += [b" ".join(words[i:i + n]) for i in range(max(0, len(before) - n + 1), len(words) - n + 1)]
        yield len(new), np.fromiter(map(buckets.__getitem__, features), np.int64, len(features))
        before = words[len(words) - longest + 1:] if longest > 1 else []


def bucket_counts(texts: DataFrame, text_col: str, count: int, longest: int) -> list[int]:
    """Features of all texts per bucket, summed in every task first; ``count`` numbers reach the driver."""
    def tally(batches):
        buckets, total = Buckets(count), np.zeros(count, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, found in feature_buckets(text.as_py(), buckets, longest):
                    total += np.bincount(found, minlength=count)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counts = [0] * count
    for row in texts.select(F.col(text_col).cast("binary")).mapInArrow(tally, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def target_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Per bucket: 1000 times the log ratio of its smoothed share of the target to that of the corpus, rounded down."""
    of_corpus, of_target = sum(corpus) + len(corpus), sum(target) + len(target)
    return [floor(1000 * log((t + 1) * of_corpus / ((s + 1) * of_target))) for s, t in zip(corpus, target)]


def weigh(docs: DataFrame, id_col: str, text_col: str, gains: list[int], longest: int, seed: int) -> DataFrame:
    """(id, n_words, n_features, weight, score) of every row: its mean gain, and that with Gumbel noise fixed by seed and id."""
    def score(batches):
        buckets, gain = Buckets(len(gains)), np.array(gains, np.int64)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                n_words = n_features = total = 0
                for n, found in feature_buckets(text.as_py(), buckets, longest):
                    n_words, n_features, total = n_words + n, n_features + len(found), total + int(gain[found].sum())
                rows.append((n_words, n_features, total // n_features if n_features else 0))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=["id", "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")) \
        .mapInArrow(score, f"id {kind}, n_words long, n_features long, weight long") \
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))


def _key(score, id_) -> tuple:
    return -score, id_ is None, id_


def rank_highest(rows: DataFrame, percent: int, segments: int) -> DataFrame:
    """Number the ``percent`` of ``rows`` (id, score, ...) with the highest scores 1, 2, 3, ... in ``rank``; the others have NULL.

    Equal scores rank by ascending id, NULL last.  Only segments with drawn rows are shuffled.
    """
    columns = rows.columns
    order = [F.desc("score"), F.asc_nulls_last("id"), F.desc("n_features"), F.desc("weight")]
    runs = rows.sortWithinPartitions(*order)

    def regular(batches):
        keys, step, at = [], 1, 0
        for batch in batches:
            for i in range(-at % step, len(batch), step):
                keys.append((batch.column(0)[i].as_py(), batch.column(1)[i].as_py()))
            at += len(batch)
            while len(keys) >= 2 * SAMPLES:
                keys, step = keys[::2], 2 * step
        ids, scores = zip(*keys) if keys else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(scores, pa.int64()), pa.array([step] * len(keys), pa.int64())],
                                         names=["id", "score", "step"])

    kind = rows.schema["id"].dataType.simpleString()
    id_type = pa.from_numpy_dtype(np.dtype({"int": "i4", "bigint": "i8"}[kind])) if kind in ("int", "bigint") else pa.string()
    sampled = sorted((_key(r.score, r.id), r.step) for r in runs.select("id", "score").mapInArrow(regular, f"id {kind}, score long, step long").collect())
    before = np.cumsum([step for _, step in sampled])
    borders = [sampled[i][0] for i in np.searchsorted(before, before[-1] * np.arange(1, segments) / segments)] if sampled else []

    def deal(batches):
        for batch in batches:
            ids, scores = batch.column("id").to_pylist(), batch.column("score").to_pylist()
            segment = [bisect_right(borders, _key(s, i)) for s, i in zip(scores, ids)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment, pa.int32())], names=[*columns, "segment"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    dealt = rows.mapInArrow(deal, f"{schema}, segment int")
    sizes = np.zeros(segments, np.int64)
    for row in dealt.groupBy("segment").count().collect():
        sizes[row["segment"]] = row["count"]
    drawn = percent * int(sizes.sum()) // 100
    starts = np.cumsum(sizes) - sizes
    last = int(np.searchsorted(starts, drawn, "left")) - 1                  # the segment of the last drawn row
    rank = F.lit(starts.tolist())[F.col("segment")] + F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    placed = dealt.filter(F.col("segment") <= last).withColumn("rank", rank) \
        .withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = dealt.filter(F.col("segment") > last).withColumn("rank", F.lit(None).cast("long"))
    return placed.unionByName(rest).drop("segment")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000, longest: int = 1,
             seed: int = 2024, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """Per document: (id, n_features, weight, score, rank), with a rank for the ``percent`` drawn of those with ``least_words`` or more.

    Features are runs of 1 to ``longest`` words, repeats counted, over whole texts.  NULL, empty and wordless texts have
    no features, weight 0 and no rank.  Every row counts, also when it repeats another; rows with one id share their noise.
    A NULL id has the noise of an empty one and ranks behind equal scores.  An empty target leaves the weights to the
    smoothed shares alone, and an empty table gives an empty result.  Other columns are ignored.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "importance_sampling")
    gains = target_gains(bucket_counts(docs, text_col, buckets, longest), bucket_counts(target, target_col, buckets, longest))
    weigh(docs, id_col, text_col, gains, longest, seed).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    able = F.col("n_words") >= least_words
    segments = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = rank_highest(scored.filter(able), percent, segments)
    short = scored.filter(~able).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(short).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark, root: str) -> DataFrame:
    """Draw the tenth of the documents whose words are most like the benchmark's."""
    return resample(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
