"""Reseller feed ingestion: accepted records to a table, rejects to a quarantine, each delivery loaded once.

Every run processes only deliveries not yet loaded.  A run writes its accepted records,
its rejects and a manifest of the deliveries it covered into one batch folder, and the
batch counts only once its ``_PUBLISHED`` marker exists.  A run that stops midway leaves
an unpublished folder that readers ignore, and the next run loads those deliveries again;
a published delivery is never loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.operators import sinks
from velomart.session import enable_checkpoints, work_dir
from velomart.sources import RawTables
from velomart.sources import feed as fd

ACCEPTED_SCHEMA = ("file_name string, record_no int, order_ref string, order_date date, account_number string, "
                   "customer_id bigint, product_number string, product_id int, qty int, unit_price decimal(18,2), "
                   "currency string, note string")
REJECTED_SCHEMA = "file_name string, record_no int, raw_record string, reasons array<string>"
MANIFEST_SCHEMA = "file_name string, digest string"


def reference_lookups(t: RawTables) -> tuple[DataFrame, DataFrame]:
    accounts = t.customer_account.groupBy("account_number").agg(F.min("customer_id").alias("customer_id"))
    products = t.product.groupBy("product_number").agg(F.min("product_id").alias("product_id"))
    return accounts, products


def validated_feed(t: RawTables, files: DataFrame | None = None) -> DataFrame:
    accounts, products = reference_lookups(t)
    return fd.validate_records(fd.feed_records(files if files is not None else t.feed_file), accounts, products)


def accepted_feed_records(spark, root: str) -> DataFrame:
    """Accepted, typed records of all distinct deliveries (no files written)."""
    return fd.accepted(validated_feed(RawTables(spark, root)))


def _published(spark: SparkSession, base: str, part: str, schema: str) -> DataFrame:
    paths = sinks.published_batches(spark, base)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{p}/{part}" for p in paths])


def loaded_deliveries(spark: SparkSession, base: str) -> DataFrame:
    return _published(spark, base, "manifest", MANIFEST_SCHEMA)


def ingest_feed(spark: SparkSession, root: str, base: str) -> str | None:
    """Load deliveries not loaded before into a new batch under ``base``; return the batch path.

    Returns None when there was nothing new.
    """
    t = RawTables(spark, root)
    files = t.feed_file.withColumn("digest", F.sha2("content", 256))
    new = files.join(loaded_deliveries(spark, base), ["file_name", "digest"], "left_anti")
    new = new.dropDuplicates(["file_name", "digest"]).checkpoint(eager=True)
    if new.limit(1).count() == 0:
        return None
    validated = validated_feed(t, new.drop("digest")).checkpoint(eager=True)
    batch = sinks.new_version_path(base)
    fd.accepted(validated).write.parquet(f"{batch}/accepted")
    fd.rejected(validated).write.parquet(f"{batch}/rejected")
    new.select("file_name", "digest").write.parquet(f"{batch}/manifest")
    sinks.mark_published(spark, batch)
    return batch


def ingest_reseller_feed(spark, root: str, base: str | None = None) -> DataFrame:
    """Run the feed ingestion and return every accepted record loaded so far."""
    enable_checkpoints(spark)
    base = base or work_dir(spark, "reseller_feed")
    ingest_feed(spark, root, base)
    return _published(spark, base, "accepted", ACCEPTED_SCHEMA)


def reseller_feed_rejects(spark, root: str, base: str | None = None) -> DataFrame:
    """Run the feed ingestion and return the quarantine: every rejected record with its reasons."""
    enable_checkpoints(spark)
    base = base or work_dir(spark, "reseller_feed")
    ingest_feed(spark, root, base)
    return _published(spark, base, "rejected", REJECTED_SCHEMA)
