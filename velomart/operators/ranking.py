"""Rankings: global positions and running totals, top n with ties, Pareto classes, quantile scores.

A global order (every row's position among all rows, or a running total over all rows)
cannot be computed by a window without a partition key: that moves every row into one
task.  ``with_global_order`` instead range-partitions the rows on the sort key, numbers
(and, if asked, sums) rows inside each range without a further shuffle, collects one
count and one sum per range to the driver -- as many values as there are partitions --
and adds the cumulative offsets of the preceding ranges.  Exact quantiles reuse the
same global order, so a large group is sorted across many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velomart.session import enable_checkpoints


@dataclass
class GlobalOrder:
    df: DataFrame        # input plus position (1-based) and, if asked, running_sum (row included)
    rows: int            # total row count
    total: float | None  # total of the summed column


def _sort_spec(order_by) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def with_global_order(df: DataFrame, order_by, sum_of: str | None = None,
                      position: str = "position", running_sum: str = "running_sum",
                      num_partitions: int | None = None) -> GlobalOrder:
    """Number rows 1..n in a total order and optionally add a running total of ``sum_of``.

    ``order_by`` must be a total order (end it with a unique column), or positions among
    tied rows are arbitrary.  Positions alone stay in the JVM: after the range shuffle and
    the sort inside each partition, ``monotonically_increasing_id`` counts rows in sorted
    order within each partition.  Running totals need a cumulative sum per partition,
    done in pandas over Arrow batches.
    """
    spark = df.sparkSession
    spec = _sort_spec(order_by)
    enable_checkpoints(spark)
    # Without an explicit count, adaptive execution may merge neighbouring ranges of a
    # small input; merged ranges stay contiguous and in order, so positions hold.
    ranged = (df.repartitionByRange(num_partitions, *spec) if num_partitions
              else df.repartitionByRange(*spec)).sortWithinPartitions(*spec)
    if sum_of is None:
        part = F.spark_partition_id()
        numbered = ranged.withColumns({
            "_part": part,
            "_local_pos": F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33) + 1,
            "_local_sum": F.lit(0.0)})
    else:
        out_schema = T.StructType(list(df.schema.fields) + [T.StructField("_part", T.IntegerType()),
                                                            T.StructField("_local_pos", T.LongType()),
                                                            T.StructField("_local_sum", T.DoubleType())])
        value = sum_of

        def number(batches):
            part_id = TaskContext.get().partitionId()
            count, acc = 0, 0.0
            for pdf in batches:
                n = len(pdf)
                pdf["_part"] = part_id
                pdf["_local_pos"] = pd.Series(range(count + 1, count + n + 1), index=pdf.index, dtype="int64")
                vals = pdf[value].astype("float64").fillna(0.0)
                pdf["_local_sum"] = vals.cumsum() + acc
                acc = float(pdf["_local_sum"].iloc[-1]) if n else acc
                count += n
                yield pdf

        numbered = ranged.mapInPandas(number, out_schema)
    # Materialise once in the shared folder: positions must not change if a task is re-run.
    numbered = numbered.checkpoint(eager=True)
    stats = (numbered.groupBy("_part")
             .agg(F.max("_local_pos").alias("n"), F.max_by("_local_sum", "_local_pos").alias("s"))
             .collect())
    stats = sorted((r["_part"], int(r["n"]), float(r["s"] or 0.0)) for r in stats)
    parts = stats[-1][0] + 1 if stats else 1
    rows_before, sum_before, rows, total = np.zeros(parts, np.int64), np.zeros(parts), 0, 0.0
    for part_id, n, s in stats:
        rows_before[part_id], sum_before[part_id] = rows, total
        rows += n
        total += s
    result = numbered.withColumn(position, F.col("_local_pos") + F.lit(rows_before)[F.col("_part")])
    if sum_of is not None:
        result = result.withColumn(running_sum, F.col("_local_sum") + F.lit(sum_before)[F.col("_part")])
    result = result.drop("_part", "_local_pos", "_local_sum")
    return GlobalOrder(result, rows, total if sum_of is not None else None)


def exact_quantiles(df: DataFrame, value: str, by, probs, prefix: str = "q") -> DataFrame:
    """Exact quantiles per group, interpolated linearly at position p * (n - 1) from 0.

    Equal values are counted first, so a value that most rows share is one row; the different
    values are then sorted once across the cluster with running counts, and the two that
    cover each wanted position are picked.  No task holds a whole group.  Returns one row per group with columns
    ``q0, q1, ...`` (NULL-valued rows are ignored; groups without values are absent).
    """
    by = [by] if isinstance(by, str) else list(by)
    counted = (df.select(*by, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
               .groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c")))
    ordered = with_global_order(counted, [*[F.col(c).asc_nulls_first() for c in by], F.col("_v").asc()],
                                sum_of="_c", position="_pos", running_sum="_end").df
    groups = ordered.groupBy(*by).agg(F.min(F.col("_end") - F.col("_c")).alias("_start"), F.sum("_c").alias("_n")) \
        .withColumnsRenamed({c: f"_g_{c}" for c in by})
    same_group = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in by], F.lit(True))
    placed = ordered.join(groups, same_group)

    def value_at(offset: Column) -> Column:
        at = F.col("_start") + offset
        return F.max(F.when((F.col("_end") - F.col("_c") <= at) & (at < F.col("_end")), F.col("_v")))

    places = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]
    found = placed.groupBy(*by).agg(F.max("_n").alias("_n"), *(value_at(F.floor(x)).alias(f"_lo{i}") for i, x in enumerate(places)),
                                    *(value_at(F.ceil(x)).alias(f"_hi{i}") for i, x in enumerate(places)))
    return found.select(*by, *((F.col(f"_lo{i}") + (x - F.floor(x)) * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"{prefix}{i}")
                               for i, x in enumerate(places)))


def top_n_with_ties(df: DataFrame, by, measure: str, n: int, rank_col: str = "rank",
                    descending: bool = True, others_member: str | None = None) -> DataFrame:
    """Rows ranked within each ``by`` group, keeping every row with rank <= n.

    rank is 1 plus the number of rows with a strictly better measure, so ties at the
    cutoff are all kept.  Spark limits each group before the shuffle (WindowGroupLimit).
    With ``others_member`` (the member column), each group also gets one remainder row:
    member NULL, rank n + 1 and the sum of the measure over the rows below the cutoff.
    """
    order = F.col(measure).desc() if descending else F.col(measure).asc()
    if not by and others_member is None:
        # Ungrouped: a distributed top-k finds the cutoff value; only rows at or above it
        # (n plus ties) are ranked, so no task ever sees the whole input.
        cutoff = df.filter(F.col(measure).isNotNull()).orderBy(order).limit(n).agg(
            (F.min if descending else F.max)(measure)).first()[0]
        if cutoff is None:
            return df.withColumn(rank_col, F.lit(None).cast("int")).limit(0)
        kept = df.filter(F.col(measure) >= cutoff if descending else F.col(measure) <= cutoff)
        return kept.withColumn(rank_col, F.rank().over(Window.orderBy(order)))
    w = Window.partitionBy(*by).orderBy(order) if by else Window.orderBy(order)
    ranked = df.withColumn(rank_col, F.rank().over(w))
    top = ranked.filter(F.col(rank_col) <= n)
    if others_member is None:
        return top
    rest = (ranked.filter(F.col(rank_col) > n).groupBy(*by).agg(F.sum(measure).alias(measure))
            .withColumn(others_member, F.lit(None).cast(df.schema[others_member].dataType))
            .withColumn(rank_col, F.lit(n + 1)))
    return top.unionByName(rest, allowMissingColumns=True)


def pareto_classes(df: DataFrame, member: str, measure: str, cutoffs=(0.8, 0.95),
                   classes=("A", "B", "C")) -> DataFrame:
    """Share of total, cumulative share and ABC class of each member.

    Members are ordered by measure descending, then member ascending.  A member's class
    follows the cumulative share *before* it, so the one that crosses a cutoff keeps the
    higher class.  Share is NULL when the total is 0.
    """
    g = with_global_order(df, [F.col(measure).desc(), F.col(member).asc()], sum_of=measure,
                          running_sum="_cum")
    total = g.total
    out = g.df.drop("position")
    if total is None or total == 0:
        return (out.withColumn("share", F.lit(None).cast("double"))
                .withColumn("cum_share", F.lit(None).cast("double"))
                .withColumn("abc_class", F.lit(None).cast("string")).drop("_cum"))
    before = (F.col("_cum") - F.col(measure)) / F.lit(total)
    cls = F.when(before < cutoffs[0], classes[0]).when(before < cutoffs[1], classes[1]).otherwise(classes[2])
    return (out.withColumn("share", F.col(measure) / F.lit(total))
            .withColumn("cum_share", F.col("_cum") / F.lit(total))
            .withColumn("abc_class", cls).drop("_cum"))


def quantile_score(df: DataFrame, order_by, name: str, buckets: int = 5) -> DataFrame:
    """Score 1..buckets from each row's position p among n rows: 1 + floor(buckets * (p - 1) / n)."""
    g = with_global_order(df, order_by, position="_p")
    n = max(g.rows, 1)
    return g.df.withColumn(name, (F.lit(1) + F.floor(F.lit(buckets) * (F.col("_p") - 1) / F.lit(n))).cast("int"))\
        .drop("_p")
