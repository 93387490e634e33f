"""Exploration operators: inventories, column profiles, statistics, frequencies, shapes and relationships.

Profiles put every column of a table into one aggregation, so each table is scanned
once however many columns it has.  Results are unpivoted to one row per column with
``stack``-style ``inline`` of an array of structs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomart.functions import shape
from velomart.operators.ranking import exact_quantiles


def _rows(pairs: list[Column]) -> Column:
    return F.inline(F.array(*pairs))


def table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each named table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count",
                     F.lit(len(df.columns)).cast("int").alias("column_count"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _distinct_form(c: Column, data_type: str) -> Column:
    """A text form that is equal exactly when two values are equal (for distinct counting).

    -0.0 is folded into 0.0 (Spark compares them equal); text counts by
    its SHA-256, so that long values stay narrow in the shuffle.
    """
    if data_type in ("double", "float"):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    text = c.cast("string")
    if data_type == "string":
        text = F.sha2(c, 256)
    return text


def column_profile(df: DataFrame, table_name: str, exact: bool = True, lg_k: int = 14) -> DataFrame:
    """Per column: type, NULL count, distinct non-NULL count, minimum and maximum as text.

    NULL counts, minimum and maximum come from one typed aggregation over the table.
    Distinct counts stack all columns into narrow (column, value) rows and aggregate
    them once: exactly (distinct, then count per column) or, with ``exact=False``, with
    one HLL sketch of 2^lg_k buckets per column.
    """
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count_if(c.isNull()).alias(f"n{i}"),
                 F.min(c).cast("string").alias(f"lo{i}"), F.max(c).cast("string").alias(f"hi{i}")]
    one = df.agg(*aggs)
    typed = one.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"n{i}").cast("long").alias("null_count"),
                 F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"))
        for i, f in enumerate(fields)])))
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("i"), _distinct_form(F.col(f"`{f.name}`"), f.dataType.simpleString()).alias("v"))
        for i, f in enumerate(fields)]))).filter(F.col("v").isNotNull())
    if exact:
        counts = stacked.distinct().groupBy("i").agg(F.count(F.lit(1)).alias("distinct_count"))
    else:
        counts = stacked.groupBy("i").agg(F.hll_sketch_estimate(F.hll_sketch_agg("v", lg_k)).alias("distinct_count"))
    return (typed.join(counts, "i", "left")
            .select(F.lit(table_name).alias("table_name"), "column_name", "data_type", "null_count",
                    F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
                    "min_value", "max_value"))


def numeric_summary(df: DataFrame, cols, by=(), exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max of each column, per group.

    Exact quartiles interpolate linearly at position p * (n - 1) over a cluster-wide sort
    (:func:`velomart.operators.ranking.exact_quantiles`); approximate ones come from
    ``percentile_approx`` (rank error at most n / accuracy).  NULLs are ignored.
    """
    typed = df.select(*by, *[F.col(c).cast("double").alias(c) for c in cols])
    long = typed.unpivot(list(by), list(cols), "column_name", "value")
    keys = [*by, "column_name"]
    probs = [0.25, 0.5, 0.75]
    aggs = [F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
            F.min("value").alias("min"), F.max("value").alias("max")]
    if exact:
        stats = long.groupBy(*keys).agg(*aggs)
        quart = exact_quantiles(long, "value", keys, probs)
        cond = reduce(lambda a, b: a & b, [stats[k].eqNullSafe(quart[k]) for k in keys])
        agg = (stats.join(quart, cond, "left").select(*[stats[k] for k in keys], "n", "mean", "stddev", "min", "max",
                                                       F.array("q0", "q1", "q2").alias("_q")))
        if not by:                                                       # an empty table has its columns, too
            named = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, cols))).alias("column_name"))
            agg = named.join(agg, "column_name", "left").withColumn("n", F.coalesce("n", F.lit(0).cast("long")))
    else:
        agg = long.groupBy(*keys).agg(*aggs, F.percentile_approx("value", probs, accuracy).alias("_q"))
    return agg.select(*by, "column_name", "n", "mean",
                      F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev"), "min",
                      F.col("_q")[0].cast("double").alias("q1"), F.col("_q")[1].cast("double").alias("median"),
                      F.col("_q")[2].cast("double").alias("q3"), "max")


def value_frequencies(df: DataFrame, cols, k: int = 5) -> DataFrame:
    """The k most common values of each column with count and share; NULL is a value.

    Ties sort by value in the column's own order with NULL last.  Each column is a
    distributed top-k (``orderBy().limit()``), never a whole-column sort in one task.
    """
    n = df.count()
    out = None
    for c in cols:
        order = [F.col("count").desc(), F.col(c).asc_nulls_last()]
        top = df.groupBy(c).count().orderBy(*order).limit(k)
        part = top.select(F.lit(c).alias("column_name"),
                          F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                          F.col(c).cast("string").alias("value"), "count")
        out = part if out is None else out.unionByName(part)
    return out.select("column_name", "rank", "value", "count",
                      (F.col("count") / F.lit(n if n else None).cast("double")).alias("share"))


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width bins between the minimum and maximum; empty bins kept, the maximum in the last bin.

    Bin b covers lo + b*w <= v < lo + (b+1)*w.  The two bounds are one small aggregate
    fetched to the driver; the bins are counted by a distributed group-by.
    """
    spark = df.sparkSession
    vals = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    lo, hi = vals.agg(F.min("v"), F.max("v")).first()
    grid = spark.range(0, bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("count"))
    if lo == hi:
        counts = vals.agg(F.count(F.lit(1)).alias("count")).select(F.lit(0).alias("bin"), "count")
        bounds = grid.select("bin", F.lit(lo).alias("lower"), F.lit(lo).alias("upper"))
    else:
        w = (hi - lo) / bins
        b = F.least(F.floor((F.col("v") - lo) / w), F.lit(bins - 1)).cast("int")
        # nudge values that rounding put one bin off, so the stated bounds hold exactly
        b = F.when(F.col("v") < F.lit(lo) + b * F.lit(w), b - 1).otherwise(b)
        b = F.when((b < bins - 1) & (F.col("v") >= F.lit(lo) + (b + 1) * F.lit(w)), b + 1).otherwise(b)
        counts = vals.select(F.greatest(b, F.lit(0)).alias("bin")).groupBy("bin").count()
        bounds = grid.select("bin", (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lower"),
                             (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("upper"))
    return (bounds.join(counts, "bin", "left").fillna({"count": 0})
            .select("bin", "lower", "upper", F.col("count").cast("long").alias("count")))


def pattern_profile(df: DataFrame, col: str) -> DataFrame:
    """Frequency of value shapes (letters -> A, digits -> 9); NULL values form one NULL pattern."""
    n = df.count()
    return (df.select(shape(col).alias("pattern")).groupBy("pattern").count()
            .select("pattern", "count", (F.col("count") / F.lit(n if n else None).cast("double")).alias("share")))


def date_coverage(df: DataFrame, col: str) -> DataFrame:
    """Per month overlapping the observed range: rows, first and last day, and days without rows."""
    spark: SparkSession = df.sparkSession
    days = df.select(F.to_date(col).alias("d")).filter(F.col("d").isNotNull())
    daily = days.groupBy("d").count()
    lo, hi = daily.agg(F.min("d"), F.max("d")).first()
    if lo is None:
        return spark.createDataFrame([], "month date, row_count bigint, first_date date, last_date date, empty_days int")
    monthly = daily.groupBy(F.trunc("d", "month").alias("month")).agg(
        F.sum("count").alias("row_count"), F.min("d").alias("first_date"), F.max("d").alias("last_date"),
        F.count(F.lit(1)).alias("days_with_rows"))
    months = spark.range(1).select(F.explode(F.sequence(F.trunc(F.lit(lo), "month"), F.trunc(F.lit(hi), "month"),
                                                        F.expr("INTERVAL 1 MONTH"))).alias("month"))
    in_range = (F.datediff(F.least(F.last_day("month"), F.lit(hi)), F.greatest(F.col("month"), F.lit(lo))) + 1)
    return (months.join(monthly, "month", "left")
            .select("month", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
                    "first_date", "last_date",
                    (in_range - F.coalesce("days_with_rows", F.lit(0))).cast("int").alias("empty_days")))


def key_discovery(df: DataFrame, table_name: str, candidates) -> DataFrame:
    """Distinct ratio, NULLs and uniqueness of each candidate column set (NULL counts as a value)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, cols in enumerate(candidates):
        aggs.append(F.count_distinct(F.struct(*cols)).alias(f"d{i}"))
        aggs.append(F.max(F.greatest(*[F.col(c).isNull() for c in cols]) if len(cols) > 1
                          else F.col(cols[0]).isNull()).alias(f"z{i}"))
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(",".join(cols)).alias("columns"), F.col(f"d{i}").cast("long").alias("distinct_count"),
                     F.coalesce(F.col(f"z{i}"), F.lit(False)).alias("has_nulls"))
            for i, cols in enumerate(candidates)]
    out = one.select(F.lit(table_name).alias("table_name"), F.col("rows").alias("row_count"), _rows(rows))
    return out.select("table_name", "columns", "row_count", "distinct_count",
                      F.try_divide(F.col("distinct_count").cast("double"),
                                   F.when(F.col("row_count") > 0, F.col("row_count"))).alias("distinct_ratio"),
                      "has_nulls",
                      ((F.col("distinct_count") == F.col("row_count")) & ~F.col("has_nulls")).alias("is_unique"))


def relationship_profile(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                         name: str) -> DataFrame:
    """Match rate, childless parents, maximum fan-out and cardinality of one foreign key.

    Both sides are reduced to one count per key before they meet, so a hot key costs
    one row in the join.
    """
    c = child.filter(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("k")).agg(
        F.count(F.lit(1)).alias("cn"))
    p = parent.filter(F.col(parent_col).isNotNull()).groupBy(F.col(parent_col).alias("k")).agg(
        F.count(F.lit(1)).alias("pn"))
    j = c.join(p, "k", "full_outer")
    agg = j.agg(
        F.coalesce(F.sum("cn"), F.lit(0)).alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("pn").isNotNull(), F.col("cn"))), F.lit(0)).alias("matched_rows"),
        F.count("pn").alias("parent_keys"),
        F.count_if(F.col("pn").isNotNull() & F.col("cn").isNull()).alias("childless_keys"),
        F.coalesce(F.max("cn"), F.lit(0)).alias("max_fanout"),
        F.coalesce(F.max("pn"), F.lit(0)).alias("max_parent_rows"))
    card = (F.when((F.col("max_fanout") <= 1) & (F.col("max_parent_rows") <= 1), "1:1")
            .when(F.col("max_parent_rows") <= 1, "1:N").otherwise("N:M"))
    return agg.select(F.lit(name).alias("relationship"), F.col("child_rows").cast("long"),
                      F.col("matched_rows").cast("long"),
                      F.try_divide(F.col("matched_rows").cast("double"),
                                   F.when(F.col("child_rows") > 0, F.col("child_rows"))).alias("match_rate"),
                      F.col("parent_keys").cast("long"), F.col("childless_keys").cast("long"),
                      F.col("max_fanout").cast("long"), F.col("max_parent_rows").cast("long"),
                      card.alias("cardinality"))


def correlations(df: DataFrame, cols) -> DataFrame:
    """Pearson coefficient of each unordered column pair over rows where both are present.

    NULL when fewer than two such rows or when either column is constant over them.
    """
    cols = sorted(cols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
        aggs += [F.count_if(both).alias(f"n{i}"), F.covar_samp(x, y).alias(f"c{i}"),
                 F.stddev_samp(x).alias(f"sx{i}"), F.stddev_samp(y).alias(f"sy{i}")]
    one = df.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        den = F.col(f"sx{i}") * F.col(f"sy{i}")
        r = F.when((F.col(f"n{i}") >= 2) & (den > 0), F.col(f"c{i}") / den)
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                             F.col(f"n{i}").cast("long").alias("n"), r.alias("pearson")))
    return one.select(_rows(rows))


def hash_sample(df: DataFrame, key: str, fraction: float) -> DataFrame:
    """Rows whose key hashes below ``fraction``: the first 8 hex digits of MD5 of the key's decimal text.

    The choice depends only on the key, so it does not depend on partitioning, and
    tables sampled on the same key still join.
    """
    bucket = F.conv(F.substring(F.md5(F.col(key).cast("string")), 1, 8), 16, 10).cast("long")
    return df.filter(bucket < F.lit(fraction * 2 ** 32))


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row count and share.

    Counting is a map-side-combined aggregate, so a hot key is pre-reduced in every
    task before the shuffle; the output is exact, which is within any approximation bound.
    """
    n = df.count()
    threshold = min_share * n
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("line_count"))
            .filter(F.col("line_count") >= F.lit(threshold))
            .select(key, "line_count", (F.col("line_count") / F.lit(n if n else None).cast("double")).alias("share")))
