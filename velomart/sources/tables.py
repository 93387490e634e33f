"""Load raw extracts from a folder of Parquet files, checked against their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from velomart.sources.schemas import RAW_TABLES, TableSpec


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it under another type."""


def check_schema(actual: StructType, expected: StructType, table: str) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in expected.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"column {field.name} is {found[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def load_table(spark: SparkSession, root: str, name: str, spec: TableSpec | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` and return its declared columns in declared order.

    The footer schema is checked eagerly (metadata only, no data is read); a missing
    column or a different type raises :class:`SchemaMismatch`.
    """
    spec = spec or RAW_TABLES[name]
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    check_schema(df.schema, spec.schema, name)
    return df.select(*spec.columns)


def load_tables(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    """Load several raw tables by name (all declared tables by default)."""
    return {n: load_table(spark, root, n) for n in (names or RAW_TABLES)}


def dedupe(df: DataFrame, name: str) -> DataFrame:
    """Drop exact repeated rows of a raw table.

    Uses the table's copy key where the source guarantees that rows equal on it are
    copies; otherwise compares whole rows.
    """
    spec = RAW_TABLES.get(name)
    if spec is not None and spec.copy_key:
        return df.dropDuplicates(list(spec.copy_key))
    return df.distinct()


class RawTables:
    """Lazy accessor for the raw tables under one folder: ``RawTables(spark, root).order_header``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.root, name)
        return self._cache[name]

    def distinct(self, name: str) -> DataFrame:
        """The table with exact repeated rows removed."""
        return dedupe(getattr(self, name), name)
