"""Parallel reads of a database table in key ranges, NULL and out-of-range keys included.

Spark's own ``column/lowerBound/upperBound`` split puts NULL keys and keys outside the
bounds into the first and last partitions, which skews them.  Here every range is its own
predicate, NULL keys get a partition of their own, and keys below or above the bounds get
one each, so no row is lost and no partition carries the strays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def range_predicates(column: str, lower: int, upper: int, parts: int) -> list[str]:
    """WHERE clauses that together cover every row exactly once.

    ``[lower, upper)`` is cut into ``parts`` ranges of near-equal width; then
    ``column < lower``, ``column >= upper`` and ``column IS NULL`` follow.
    """
    if parts < 1 or upper <= lower:
        raise ValueError("need parts >= 1 and upper > lower")
    width = upper - lower
    bounds = [lower + (width * i) // parts for i in range(parts + 1)]
    preds = [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(bounds, bounds[1:]) if hi > lo]
    return preds + [f"{column} < {lower}", f"{column} >= {upper}", f"{column} IS NULL"]


def load_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                     parts: int, properties: dict | None = None) -> DataFrame:
    """Read ``table`` with one task per key range (plus NULL and out-of-range keys)."""
    return spark.read.jdbc(url, table, predicates=range_predicates(column, lower, upper, parts),
                           properties=properties or {})
