"""Time series: gap-free calendars, trailing means, period comparisons and period-to-date totals.

Calendars are generated by Spark (``range`` or ``sequence`` + ``explode``), so a dense
grid of groups by periods is built without a join.  Trailing means fan each day out to
the days whose window it belongs to and aggregate, which needs no global ordering.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _d(value) -> Column:
    return F.lit(str(value)).cast("date")


def day_spine(spark: SparkSession, start, end, name: str = "day") -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive, spread over partitions."""
    first, last = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    n = (last - first).days + 1
    return spark.range(0, max(n, 0)).select(F.date_add(_d(first), F.col("id").cast("int")).alias(name))


def month_grid(groups: DataFrame, start, end, name: str = "month") -> DataFrame:
    """Every group row crossed with every month start from ``start`` to ``end`` (generated, not joined)."""
    months = F.sequence(_d(start), _d(end), F.expr("INTERVAL 1 MONTH"))
    return groups.withColumn(name, F.explode(months))


def null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "left") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL (a NULL key is a real group)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def trailing_mean(daily: DataFrame, day: str, value: str, days: int, start, end,
                  by=(), out: str | None = None) -> DataFrame:
    """Mean of ``value`` over each day and the ``days - 1`` days before it, inside [start, end].

    ``daily`` must hold one row per day (and group) with no gaps.  Each row is fanned out
    to the ``days`` days whose window contains it; days before ``start`` simply do not exist,
    so the first windows average fewer days.
    """
    out = out or f"{value}_ma{days}"
    fan = (daily.select(*by, F.col(day).alias("_src"), F.col(value).alias("_v"))
           .withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
           .withColumn("_target", F.date_add(F.col("_src"), F.col("_k")))
           .filter(F.col("_target") <= _d(end)))
    means = (fan.groupBy(*by, "_target")
             .agg(F.avg("_v").alias(out))
             .withColumnRenamed("_target", day))
    return null_safe_join(daily, means, [*by, day], "left")


def period_to_date(df: DataFrame, keys, period: str, reset: Column, value: str, out: str) -> DataFrame:
    """Running total of ``value`` per group, restarting whenever ``reset`` changes (e.g. fiscal year)."""
    df = df.withColumn("_reset", reset)
    w = (Window.partitionBy(*keys, "_reset").orderBy(period)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out, F.sum(value).over(w)).drop("_reset")


def target_variance(actual: DataFrame, target: DataFrame, on, actual_col: str = "actual",
                    target_col: str = "target", near: float = 0.9) -> DataFrame:
    """Actual against target per key: gap, attainment and status, keeping rows on either side only.

    attainment = actual / target (NULL when either is NULL or the target is 0); status is
    met (>= 1), near (>= ``near``), missed, or unknown when attainment is NULL.
    """
    both = target.join(actual, list(on), "full_outer")
    attainment = F.try_divide(F.col(actual_col).cast("double"), F.when(F.col(target_col) != 0, F.col(target_col)))
    status = (F.when(attainment.isNull(), "unknown").when(attainment >= 1, "met")
              .when(attainment >= near, "near").otherwise("missed"))
    return both.select(*on, target_col, actual_col, (F.col(actual_col) - F.col(target_col)).alias("gap"),
                       attainment.alias("attainment"), status.alias("status"))
