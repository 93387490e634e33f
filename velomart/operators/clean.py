"""Cleaning operators: text normalisation, value standardisation, imputation, capping, repairs, audits."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.functions import NULL_TOKENS, null_if_blank, squish
from velomart.operators.ranking import exact_quantiles


def normalize_text(df: DataFrame, cols, lower=(), upper=(), null_tokens=NULL_TOKENS) -> DataFrame:
    """Trim and collapse white space of any kind, set case where asked, and make blanks and null tokens NULL.

    Idempotent: applying it twice gives the same result.
    """
    out = {}
    for c in cols:
        v = null_if_blank(squish(c), null_tokens)
        if c in lower:
            v = F.lower(v)
        if c in upper:
            v = F.upper(v)
        out[c] = v
    return df.withColumns(out)


def standardize_values(df: DataFrame, col: str, mapping: DataFrame, key: Column,
                       standard: str = "standard_value") -> DataFrame:
    """Map each value through ``mapping`` (columns ``_key`` and ``standard``) on a derived ``key``.

    Unmapped values keep the stored value and get ``mapped = false``.  ``mapping`` is
    usually a short code list, which the planner broadcasts after its size check.
    """
    m = mapping.select(F.col("_key"), F.col(standard).alias("_std"), F.lit(True).alias("_hit"))
    j = df.withColumn("_key", key).join(m, "_key", "left")
    return (j.withColumn(standard, F.coalesce(F.col("_std"), F.col(col)))
            .withColumn("mapped", F.coalesce(F.col("_hit"), F.lit(False)))
            .drop("_key", "_std", "_hit"))


def group_mode(df: DataFrame, value: str, by) -> DataFrame:
    """Most frequent non-NULL value per group; ties go to the smallest value (binary order = code points).

    Counts are a partial aggregate per (group, value) before the shuffle, so a hot
    group only contributes one row per distinct value.
    """
    by = list(by)
    counts = df.filter(F.col(value).isNotNull()).groupBy(*by, value).count()
    return counts.groupBy(*by).agg(F.min_by(value, F.struct(-F.col("count"), F.col(value))).alias("_mode"))


def impute_mode(df: DataFrame, value: str, by, flag: str = "imputed") -> DataFrame:
    """Fill NULLs with the group mode; a group without values takes the mode over all rows."""
    by = list(by)
    modes = group_mode(df, value, by)
    overall = group_mode(df, value, []).first()
    fallback = overall["_mode"] if overall is not None else None
    j = df.join(modes.withColumnsRenamed({c: f"_g_{c}" for c in by}),
                reduce(lambda a, b: a & b, [df[c].eqNullSafe(F.col(f"_g_{c}")) for c in by]), "left")
    filled = F.coalesce(F.col(value), F.col("_mode"), F.lit(fallback))
    return (j.withColumn(flag, F.col(value).isNull() & filled.isNotNull())
            .withColumn(value, filled)
            .drop("_mode", *[f"_g_{c}" for c in by]))


def cap_to_quantiles(df: DataFrame, value: str, by, lower: float = 0.01, upper: float = 0.99,
                     out: str | None = None, flag: str = "capped") -> DataFrame:
    """Clamp values to their group's exact lower and upper quantiles; NULL stays NULL (not capped).

    The quantiles come from a cluster-wide sort (no group is gathered into one task).
    """
    by = list(by)
    out = out or f"{value}_capped"
    stats = exact_quantiles(df, value, by, [lower, upper])
    stats = stats.select(*[F.col(c).alias(f"_g_{c}") for c in by], F.col("q0").alias("_lo"), F.col("q1").alias("_hi"))
    j = df.join(stats, reduce(lambda a, b: a & b, [df[c].eqNullSafe(stats[f"_g_{c}"]) for c in by]), "left")
    v = F.col(value)
    capped = F.when(v < F.col("_lo"), F.col("_lo")).when(v > F.col("_hi"), F.col("_hi")).otherwise(v)
    return (j.withColumn(out, capped)
            .withColumn(flag, F.coalesce(v != F.col(out), F.lit(False)))
            .drop("_lo", "_hi", *[f"_g_{c}" for c in by]))


@dataclass
class Repair:
    """Replace ``column`` by ``value`` where ``when`` holds; the first matching repair of a column wins."""
    name: str
    column: str
    when: Column
    value: Column


def apply_repairs(df: DataFrame, repairs: list[Repair], fixes: str = "fixes") -> DataFrame:
    """Apply ordered repairs, judged on stored values, and list the applied repair names in rule order."""
    applied = []
    new_values = {}
    by_column: dict[str, list[Repair]] = {}
    for r in repairs:
        by_column.setdefault(r.column, []).append(r)
    for col, rules in by_column.items():
        expr = F.col(col)
        for r in reversed(rules):
            expr = F.when(F.coalesce(r.when, F.lit(False)), r.value).otherwise(expr)
        new_values[col] = expr
    for r in repairs:
        earlier = [x for x in by_column[r.column] if repairs.index(x) < repairs.index(r)]
        first = F.coalesce(r.when, F.lit(False))
        for e in earlier:
            first = first & ~F.coalesce(e.when, F.lit(False))
        applied.append(F.when(first, F.lit(r.name)))
    return df.withColumn(fixes, F.array_compact(F.array(*applied))).withColumns(new_values)


def field_changes(df: DataFrame, key, order: str, cols) -> DataFrame:
    """Old and new value of every field that differs between consecutive versions (NULL equals NULL).

    Version v is compared with version v - 1 of the same key through an equi-join, so each
    pair of versions meets in one task whatever the history length.
    """
    key = [key] if isinstance(key, str) else list(key)
    prev = df.select(*key, (F.col(order) + 1).alias(order), *[F.col(c).alias(f"_old_{c}") for c in cols])
    j = df.join(prev, [*key, order], "inner")
    changes = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_old_{c}").cast("string").alias("old_value"),
                                 F.col(c).cast("string").alias("new_value"),
                                 (~F.col(c).eqNullSafe(F.col(f"_old_{c}"))).alias("_diff"))
                        for c in cols])
    return (j.select(*key, order, F.inline(changes)).filter("_diff").drop("_diff"))


def coerce_types(df: DataFrame, types: dict[str, str], formats: dict[str, list[str]] | None = None,
                 flag_suffix: str = "_invalid") -> DataFrame:
    """Parse text columns into numbers and dates; failures become NULL and are flagged.

    ``types`` maps a column to a Spark type (``int``, ``double``, ``decimal(18,2)``, ``date``,
    ``timestamp_ntz``, ...).  Dates and timestamps try the ``formats`` of that column in
    order; numbers accept a decimal comma.  ``<col>_invalid`` is true when a non-blank
    value did not parse.
    """
    formats = formats or {}
    out = {}
    for col, type_name in types.items():
        text = F.trim(F.col(col).cast("string"))
        if type_name in ("date", "timestamp", "timestamp_ntz"):
            fmts = formats.get(col) or [None]
            tries = [F.try_to_timestamp(text, F.lit(f)) if f else F.try_to_timestamp(text) for f in fmts]
            parsed = F.coalesce(*tries).cast(type_name)
        else:
            parsed = F.expr(f"try_cast(replace(`{col}`, ',', '.') AS {type_name})") if type_name != "string" \
                else text
        out[col] = parsed
        out[f"{col}{flag_suffix}"] = (text.isNotNull() & (text != "") & parsed.isNull())
    flags = {k: v for k, v in out.items() if k.endswith(flag_suffix)}
    values = {k: v for k, v in out.items() if not k.endswith(flag_suffix)}
    return df.withColumns(flags).withColumns(values)


def deduplicate(df: DataFrame, key=None, order_by=None) -> DataFrame:
    """Keep the first row per key under a total order (greatest ``order_by``); without a key, drop exact copies.

    The choice is an aggregate (``max_by``), so a key with many rows is reduced map-side.
    """
    if not key:
        return df.distinct()
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in (order_by or rest)])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def quarantine(df: DataFrame, rules: dict[str, Column], reasons: str = "reasons") -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, rejected); a rejected row lists every rule it broke, in rule order.

    ``rules`` maps a rule name to a predicate that is true on a breaking row (NULL counts
    as not broken).  Every input row lands in exactly one output.
    """
    broken = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                       for name, cond in rules.items()]))
    tagged = df.withColumn(reasons, broken)
    return (tagged.filter(F.size(reasons) == 0).drop(reasons), tagged.filter(F.size(reasons) > 0))


def impute(df: DataFrame, value: str, by=(), strategy: str = "mode", constant=None,
           flag: str = "imputed") -> DataFrame:
    """Fill NULLs with a constant or the group mean, median or mode, flagging filled rows.

    A group without any value takes the value over all rows.  Mode ties go to the
    smallest value; the median is exact (cluster-wide sort, no group in one task).
    """
    if strategy == "mode":
        return impute_mode(df, value, by, flag)
    by = list(by)
    if strategy == "constant":
        fill = F.lit(constant)
        return df.withColumn(flag, F.col(value).isNull()).withColumn(value, F.coalesce(F.col(value), fill))
    if strategy == "mean":
        stats = df.groupBy(*by).agg(F.avg(value).alias("_fill")) if by else None
        overall = df.agg(F.avg(value)).first()[0]
    elif strategy == "median":
        stats = exact_quantiles(df, value, by, [0.5]).withColumnRenamed("q0", "_fill") if by else None
        row = exact_quantiles(df.withColumn("_all", F.lit(1)), value, ["_all"], [0.5]).first()
        overall = row["q0"] if row else None
    else:
        raise ValueError(f"unknown strategy {strategy}")
    if stats is None:
        filled = F.coalesce(F.col(value), F.lit(overall))
        return df.withColumn(flag, F.col(value).isNull()).withColumn(value, filled)
    renamed = stats.withColumnsRenamed({c: f"_g_{c}" for c in by})
    j = df.join(renamed, reduce(lambda a, b: a & b, [df[c].eqNullSafe(F.col(f"_g_{c}")) for c in by]), "left")
    filled = F.coalesce(F.col(value), F.col("_fill"), F.lit(overall)).cast(df.schema[value].dataType)
    return (j.withColumn(flag, F.col(value).isNull() & filled.isNotNull()).withColumn(value, filled)
            .drop("_fill", *[f"_g_{c}" for c in by]))
