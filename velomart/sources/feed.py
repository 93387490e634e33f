"""Reseller order feeds: delivered CSV files split into records, validated and typed.

A delivered file is one text value, whose notes hold semicolons and line breaks.  Files are cut into records
by a small Python helper (:mod:`velomart.sources.csv_records`); Spark distributes files over tasks, deduplicates
deliveries, and does all validation, typing and lookups with built-in expressions and joins.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.sources.csv_records import parse_records

# The tokeniser runs in Python workers; ship this module's functions by value so the
# workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DELIMITER = ";"
FIELDS = ["order_ref", "order_date", "account_number", "product_number", "qty", "unit_price", "currency", "note"]
CURRENCIES = ("USD", "EUR", "GBP", "CAD", "AUD", "CHF")
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")
REASONS = ("field_count", "order_ref", "order_date", "qty", "unit_price", "currency", "account", "product")

RECORD_SCHEMA = "file_name string, record_no int, raw_record string, fields array<string>"


def _tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for name, content in zip(pdf["file_name"], pdf["content"]):
            for no, (raw, fields) in enumerate(parse_records(content or "", DELIMITER)):
                if no:                                           # the first record is the header
                    rows.append((name, no, raw, fields))
        yield pd.DataFrame(rows, columns=["file_name", "record_no", "raw_record", "fields"])


def distinct_deliveries(files: DataFrame) -> DataFrame:
    """Deliveries with equal file name and content count once."""
    return (files.withColumn("_digest", F.sha2("content", 256))
            .dropDuplicates(["file_name", "_digest"]).drop("_digest"))


def feed_records(files: DataFrame) -> DataFrame:
    """One row per record of each distinct delivery: file, record number, raw text and fields."""
    return distinct_deliveries(files).select("file_name", "content").mapInPandas(_tokenize, RECORD_SCHEMA)


def validate_records(records: DataFrame, accounts: DataFrame, products: DataFrame) -> DataFrame:
    """Typed values and the sorted list of failed checks for every feed record.

    ``accounts`` maps account_number -> customer_id and ``products`` product_number ->
    product_id; both are reference tables, joined (and broadcast by the planner when small).
    """
    f = F.col("fields")
    ok_count = F.size(f) == len(FIELDS)
    typed = records.select(
        "file_name", "record_no", "raw_record", ok_count.alias("_ok_count"),
        *[F.when(ok_count, f[i]).alias(name) for i, name in enumerate(FIELDS)])
    parsed_date = F.coalesce(*[F.try_to_timestamp(F.col("order_date"), F.lit(fmt)).cast("date") for fmt in DATE_FORMATS])
    qty = F.expr("try_cast(qty AS INT)")
    price = F.expr("try_cast(replace(unit_price, ',', '.') AS DECIMAL(18,2))")
    positive = F.expr("try_cast(replace(unit_price, ',', '.') AS DECIMAL(38,18)) > 0")         # before rounding to cents
    currency = F.upper(F.trim("currency"))
    acc = accounts.select(F.col("account_number").alias("_acc"), "customer_id")
    prod = products.select(F.col("product_number").alias("_prod"), "product_id")
    typed = (typed.withColumns({"_date": parsed_date, "_qty": qty, "_price": price, "_ccy": currency})
             .join(acc, F.col("account_number") == F.col("_acc"), "left")
             .join(prod, F.col("product_number") == F.col("_prod"), "left"))
    checks = [
        ("order_ref", F.coalesce(F.col("order_ref") == "", F.lit(True))),
        ("order_date", F.col("_date").isNull()),
        ("qty", F.col("_qty").isNull() | (F.col("_qty") < 1)),
        ("unit_price", F.col("_price").isNull() | ~F.coalesce(positive, F.lit(False))),
        ("currency", F.col("_ccy").isNull() | ~F.col("_ccy").isin(*CURRENCIES)),
        ("account", F.col("customer_id").isNull()),
        ("product", F.col("product_id").isNull()),
    ]
    reasons = F.when(~F.col("_ok_count"), F.array(F.lit("field_count"))).otherwise(
        F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))))
    return typed.withColumn("reasons", reasons)


def accepted(validated: DataFrame) -> DataFrame:
    """Records that passed every check, typed."""
    return validated.filter(F.size("reasons") == 0).select(
        "file_name", "record_no", "order_ref", F.col("_date").alias("order_date"), "account_number", "customer_id",
        "product_number", "product_id", F.col("_qty").alias("qty"), F.col("_price").alias("unit_price"),
        F.col("_ccy").alias("currency"), F.when(F.col("note") != "", F.col("note")).alias("note"))


def rejected(validated: DataFrame) -> DataFrame:
    """Records that failed parsing or validation, with every reason."""
    return validated.filter(F.size("reasons") > 0).select("file_name", "record_no", "raw_record", "reasons")
