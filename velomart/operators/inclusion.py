"""Columns whose values occur in other columns: candidates for joins that nobody wrote down."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.operators.quality import union_all

#: Columns that can be compared with each other.
KINDS = {"int": "number", "bigint": "number", "string": "text"}


def _told(column: str, kind: str) -> Column:
    """A value as short text that is equal exactly when the values are.  A number's never equals a text's, which has "=" or 64 digits."""
    value = F.col(f"`{column}`").cast("string")
    return value if kind == "number" else F.when(F.octet_length(value) > 64, F.sha2(value, 256)).otherwise(F.concat(F.lit("="), value))


def _row_hash(columns: list[str]) -> Column:
    """A 64-bit hash of a whole row.  Hashing skips NULLs, so where they stand is hashed as well."""
    values = [F.col(f"`{c}`") for c in columns]
    return F.xxhash64(*values, *[v.isNull() for v in values])


def column_inclusions(tables: dict[str, DataFrame], least_share: float = 0.95) -> DataFrame:
    """Ordered pairs of columns where at least ``least_share`` of the child's different values occur in the parent.

    Whole numbers are compared by value and texts exactly; NULLs are ignored.  ``parent_unique`` tells whether different rows always have
    different values there; rows are told apart by a hash, so no whole row is kept or moved.  Every table is read once.  Each value is
    reduced to the set of columns that hold it, and equal sets are counted before any pairs are formed, so the pairs depend on the number
    of columns and not on the rows.  Until then a column is known by its position in ``names``.
    """
    names = [f"{table}.{c}" for table, df in tables.items() for c, kind in df.dtypes if kind in KINDS]
    values = union_all([
        df.select(_row_hash(df.columns).alias("row"), F.array(*[
            F.struct(F.lit(names.index(f"{table}.{c}")).alias("name"), _told(c, KINDS[kind]).alias("value"))
            for c, kind in df.dtypes if kind in KINDS]).alias("values")).select("row", F.explode("values").alias("v")).select("row", "v.*")
        .filter("value IS NOT NULL")
        for table, df in tables.items() if {kind for _, kind in df.dtypes} & KINDS.keys()])
    counted = values.groupBy("name", "value").agg((F.min("row") != F.max("row")).alias("repeats"))
    sets = counted.groupBy("value").agg(F.array_sort(F.collect_list(F.struct("name", "repeats"))).alias("columns")) \
        .groupBy("columns").agg(F.count(F.lit(1)).alias("n"))
    held = sets.select("columns", "n", F.explode("columns").alias("parent")).select("n", "parent", F.explode("columns").alias("child"))
    pairs = held.groupBy(F.col("child.name").alias("child"), F.col("parent.name").alias("parent")).agg(
        F.sum("n").alias("shared_values"), F.max("parent.repeats").alias("repeats"))
    own = pairs.filter("child = parent")
    child = own.select("child", F.col("shared_values").alias("child_values"))
    parent = own.select("parent", F.col("shared_values").alias("parent_values"), (~F.col("repeats")).alias("parent_unique"))
    found = pairs.filter("child != parent").drop("repeats").join(child, "child").join(parent, "parent")
    share = F.col("shared_values") / F.col("child_values")
    named = F.array(*map(F.lit, names))
    sides = [F.substring_index(named[F.col(side)], ".", at).alias(f"{side}_{part}")
             for side in ("child", "parent") for part, at in (("table", 1), ("column", -1))]
    return found.filter(share >= least_share).select(
        *sides, "child_values", "parent_values", "shared_values", share.alias("child_share"),
        (F.col("shared_values") / F.col("parent_values")).alias("parent_share"), "parent_unique")
