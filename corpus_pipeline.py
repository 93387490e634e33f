"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, root) and returns what it keeps; all but the last return the columns
of the documents table.  ``run`` writes every stage's result to the shared folder as Parquet and
reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm.decontaminate import drop_contaminated
from velomart.llm.language_id import identify_languages, learn_languages
from velomart.llm.packing import byte_tokens, pack_documents
from velomart.llm.secret_scan import redact_secrets
from velomart.llm.simhash_dedup import keep_one_of_each_group
from velomart.session import work_dir


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; those too far from all of them go."""
    names = docs.columns
    numbered = docs.toDF(*(f"_{k}" for k in range(len(names))))           # so no name can clash with those of the prediction
    judged = identify_languages(numbered, learn_languages(docs), numbered.columns, f"_{names.index('text')}")
    return judged.filter(~F.col("rejected")).select(*numbered.columns).toDF(*names)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_of_each_group(docs, shingle=3, radius=3)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return redact_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the documents in training sequences, each piece with its bytes of the cleaned text."""
    return pack_documents(docs, byte_tokens(), content=F.col("text"))


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("secret removal", without_secrets),
    ("sequence packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs, folder = spark.read.parquet(f"{root}/documents.parquet"), work_dir(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
