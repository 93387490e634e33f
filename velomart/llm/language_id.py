"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.llm.texts import map_texts
from velomart.session import enable_checkpoints

#: Buckets that hashed n-grams fall into.
BUCKETS = 1 << 13
#: Bytes of a text counted at once.
TEXT_BLOCK = 1 << 20


def ngram_counts(text: str) -> np.ndarray:
    """Hashed counts of the two- and three-byte strings of a whole text, in lower case, other signs than letters as one space."""
    data = text.lower().encode()
    counts = np.zeros(BUCKETS)
    for start in range(0, len(data), TEXT_BLOCK):
        b = np.frombuffer(data, np.uint8, min(len(data) - start, TEXT_BLOCK + 2), start).astype(np.uint32)
        b = np.where((b >= 97) & (b <= 122) | (b >= 128), b, 32)
        b = b[np.r_[True, (b[1:] != 32) | (b[:-1] != 32)]]
        if len(b) > 2:
            two = b[:-1] << 8 | b[1:]
            three = two[:-1] << 8 | b[2:]
            grams = np.r_[two[:-1], three] * np.uint32(2654435761) >> np.uint32(32 - 13)
            counts += np.bincount(grams, minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights, unit centroids and their languages, and the cosine below which a centroid's texts are foreign."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    least: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language of the nearest centroid, the cosine with it, and whether the text is too far from it."""
        if not text or not any(map(str.isalpha, text)) or not self.languages:
            return "und", 0.0, True
        vector = _weighted(ngram_counts(text), self.idf)
        cosines = self.centroids @ vector
        k = int(np.argmax(cosines))
        return self.languages[k], float(min(1.0, max(0.0, cosines[k]))), bool(cosines[k] < self.least[k])


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts) * idf
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)).astype(np.float32)


def _clusters(vectors: np.ndarray, k: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from seeds far apart: unit centroids, and the cluster of each vector."""
    centers = vectors.mean(axis=0, keepdims=True)
    while len(centers) < min(k, len(vectors)):
        centers = np.vstack([centers, vectors[np.argmin((vectors @ centers.T).max(axis=1))]])
    for _ in range(rounds):
        centers /= np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-12)
        nearest = np.argmax(vectors @ centers.T, axis=1)
        used = np.unique(nearest)
        centers = np.array([vectors[nearest == c].mean(axis=0) for c in used])
    centers /= np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-12)
    return centers, np.argmax(vectors @ centers.T, axis=1)


def training_sample(labelled: DataFrame, text_col: str, label_col: str, per_language: int) -> DataFrame:
    """About ``per_language`` different texts of each label, chosen by a hash of the text: (label, text).

    The size follows from the bound alone, however large the corpus is and however often a text is repeated.
    Rows without a label or without a letter are left out.
    """
    usable = (labelled.filter(F.col(label_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
              .select(F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash")))
    least = F.lit(0)
    for label, n in usable.groupBy("label").agg(F.approx_count_distinct("hash")).collect():
        least = F.when(F.col("label") == label, F.lit(int(min(1.0, per_language / max(n, 1)) * (1 << 53)))).otherwise(least)
    return usable.filter(F.shiftrightunsigned("hash", 11) < least).dropDuplicates(["label", "hash"]).select("label", "text")


def learn_languages(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", per_language: int = 300,
                    centroids: int = 3, slack: float = 0.5) -> LanguageModel:
    """Learn centroids from about ``per_language`` different texts of each label.

    Each language's texts are clustered in a task of their own; the driver receives the document frequency of each bucket
    and the centroids, ``centroids`` times 32 KB a language.  A text is rejected if its cosine with the nearest centroid is below
    ``slack`` times the smallest one of that centroid's own texts.  Rows without a label or without a letter teach nothing.
    """
    def present(batches):
        for batch in filter(len, batches):
            n = sum((ngram_counts(t) > 0).astype(np.int64) for t in batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, :BUCKETS]), pa.array(np.r_[len(batch), n])], names=["bucket", "n"])

    def cluster(table):
        rows = sorted(ngram_counts(t).astype(np.float32).tobytes() for t in table.column("text").to_pylist())
        own = _weighted(np.array([np.frombuffer(r, np.float32) for r in rows]), idf)
        centers, nearest = _clusters(own, centroids)
        used = np.unique(nearest)
        return pa.table({
            "label": pa.array([table.column("label")[0].as_py()] * len(used), pa.string()), "part": pa.array(used, pa.int64()),
            "centroid": pa.array([centers[c].astype(np.float32).tobytes() for c in used], pa.binary()),
            "least": pa.array([slack * float((own[nearest == c] @ centers[c]).min()) for c in used], pa.float64())})

    enable_checkpoints(labelled.sparkSession)
    sample = training_sample(labelled, text_col, label_col, per_language).checkpoint()
    seen = dict(map(tuple, sample.mapInArrow(present, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()))
    if not seen:
        return LanguageModel(np.ones(BUCKETS), np.zeros((0, BUCKETS)), (), np.zeros(0))
    idf = (np.log((1 + seen[-1]) / (1 + np.array([seen[b] for b in range(BUCKETS)]))) + 0.1).astype(np.float32)
    found = sample.groupBy("label").applyInArrow(cluster, "label string, part long, centroid binary, least double").collect()
    found.sort(key=lambda r: (r["label"], r["part"]))
    return LanguageModel(idf, np.array([np.frombuffer(r["centroid"], np.float32) for r in found]),
                         tuple(r["label"] for r in found), np.array([r["least"] for r in found]))


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """Columns ``keep`` of every row with ``lang_pred``, ``score`` (0 to 1, the cosine) and ``rejected``.

    A NULL text, or one without a letter, is ``und`` with score 0 and rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, text_col, keep, "lang_pred string, score double, rejected boolean", lambda t: shared.value.predict(t))


def held_out_rows(id_col: str = "doc_id") -> Column:
    """A quarter of all ids, by CRC-32, kept from learning to measure accuracy; NULL ids are not held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark, root: str) -> DataFrame:
    """Per document: its predicted language, the score, and whether it was held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn("held_out", held_out_rows())
    model = learn_languages(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model, ["doc_id", "held_out"])
