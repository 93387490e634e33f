"""Sinks: versioned publishing, and CSV, JSON and Parquet exports with read-back checks.

Publishing never deletes: each write goes to a new version folder, and a version becomes
current only when its ``_PUBLISHED`` marker exists (written after the data committed and,
if asked, after checks passed).  Readers take the newest published version, so a reader
never sees half a dataset and a failed or interrupted run leaves the previous version
current.  Old versions stay for the operator's retention policy to remove.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MARKER = "_PUBLISHED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _touch(spark: SparkSession, path: str) -> None:
    fs, p, _ = _fs(spark, path)
    fs.create(p, True).close()


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``."""
    fs, p, _ = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def new_version_path(base: str) -> str:
    return f"{base.rstrip('/')}/v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, base: str, fmt: str = "parquet", options: dict | None = None,
                  partition_by=None) -> str:
    """Write ``df`` to a new, not yet published version folder under ``base``; return its path."""
    path = new_version_path(base)
    w = df.write.format(fmt).options(**(options or {}))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


def mark_published(spark: SparkSession, version_path: str) -> None:
    _touch(spark, f"{version_path}/{MARKER}")


def publish_version(df: DataFrame, base: str, fmt: str = "parquet", options: dict | None = None,
                    partition_by=None) -> str:
    """Write a new version and make it current."""
    path = write_version(df, base, fmt, options, partition_by)
    mark_published(df.sparkSession, path)
    return path


def current_version(spark: SparkSession, base: str) -> str | None:
    """Newest published version folder under ``base`` (None when there is none)."""
    fs, p, _ = _fs(spark, base)
    if not fs.exists(p):
        return None
    for name in reversed(folder_names(spark, base)):
        if name.startswith("v-") and _exists(spark, f"{base.rstrip('/')}/{name}/{MARKER}"):
            return f"{base.rstrip('/')}/{name}"
    return None


def published_batches(spark: SparkSession, base: str) -> list[str]:
    """Every published version folder under ``base``, oldest first (for append-style batch tables)."""
    fs, p, _ = _fs(spark, base)
    if not fs.exists(p):
        return []
    return [f"{base.rstrip('/')}/{n}" for n in folder_names(spark, base)
            if n.startswith("v-") and _exists(spark, f"{base.rstrip('/')}/{n}/{MARKER}")]


def read_current(spark: SparkSession, base: str, fmt: str = "parquet", schema: StructType | None = None,
                 options: dict | None = None) -> DataFrame:
    path = current_version(spark, base)
    if path is None:
        raise FileNotFoundError(f"no published version under {base}")
    r = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        r = r.schema(schema)
    return r.load(path)


# CSV as dashboards expect it: header line, UTF-8, comma, quotes where needed,
# NULL as an empty field and empty text as a quoted empty string.
CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "sep": ",", "quote": '"', "escape": '"',
               "nullValue": "", "emptyValue": '""', "lineSep": "\n"}
# Reading back: an unquoted empty field is NULL and a quoted "" is empty text; the NULL
# token is set to a control character that never occurs, so "" is not turned into NULL.
CSV_READ_OPTIONS = {"header": "true", "encoding": "UTF-8", "sep": ",", "quote": '"', "escape": '"',
                    "multiLine": "true", "mode": "FAILFAST", "emptyValue": "", "nullValue": "\u0001",
                    "lineSep": "\n"}


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when both frames hold the same multiset of rows (one grouped pass over both)."""
    from velomart.operators.quality import reconcile
    r = reconcile(a, b.select(*a.columns), "x").first()
    return bool(r["matched"])


def write_tables(tables: dict[str, DataFrame], base: str, partition_by: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Publish several tables under ``base/<name>`` (facts partitioned as given); return their version paths."""
    partition_by = partition_by or {}
    return {name: publish_version(df, f"{base}/{name}", partition_by=partition_by.get(name))
            for name, df in tables.items()}


def export_dataset(df: DataFrame, base: str, formats=("parquet", "csv")) -> list[tuple[str, int]]:
    """Publish one dataset in each format, read each back and compare.

    Returns (format, rows written) pairs.  A version of the dataset is one folder with a sub-folder per format, so
    one marker, written after all of them read back right, makes them current together.  Otherwise it raises, and the
    earlier version stays current in every format.
    """
    spark = df.sparkSession
    data = df.checkpoint(eager=True) if spark.sparkContext.getCheckpointDir() else df.cache()
    results, version = [], new_version_path(base)
    for fmt in formats:
        path = f"{version}/{fmt}"
        data.write.format(fmt).options(**(CSV_OPTIONS if fmt == "csv" else {})).save(path)
        if fmt == "csv":
            back = spark.read.options(**CSV_READ_OPTIONS).schema(data.schema).csv(path)
        elif fmt == "json":
            back = spark.read.schema(data.schema).json(path)
        else:
            back = spark.read.format(fmt).load(path)
        if not same_rows(data, back):
            raise ValueError(f"read-back of {path} differs from the dataset")
        results.append((fmt, back.count()))
    mark_published(spark, version)
    return results
