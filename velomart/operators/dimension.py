"""Dimension operators: unknown members, calendars, surrogate keys, type 1 and type 2 changes, as-of lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.functions import fiscal_quarter, fiscal_year
from velomart.operators.ranking import with_global_order
from velomart.operators.sequence import with_neighbors


def add_unknown_member(dim: DataFrame, values: dict) -> DataFrame:
    """Append one row holding ``values`` and NULL in every other column (the unknown member)."""
    spark = dim.sparkSession
    row = spark.range(1).select(*[
        (F.lit(values[f.name]) if f.name in values else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in dim.schema.fields])
    return dim.unionByName(row)


def date_dimension(spark: SparkSession, start, end, fiscal_start_month: int = 7) -> DataFrame:
    """One row per day from ``start`` to ``end``: yyyyMMdd key, calendar, ISO week and fiscal attributes."""
    first, last = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    n = (last - first).days + 1
    d = F.col("date")
    days = spark.range(0, max(n, 0)).select(F.date_add(F.lit(first.isoformat()).cast("date"),
                                                       F.col("id").cast("int")).alias("date"))
    weekday = (F.weekday(d) + 1).cast("int")
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        d,
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"), F.date_format(d, "MMMM").alias("month_name"),
        F.extract(F.lit("YEAROFWEEK"), d).cast("int").alias("iso_year"),
        F.weekofyear(d).alias("iso_week"),
        weekday.alias("weekday"), (weekday >= 6).alias("is_weekend"),
        fiscal_year(d, fiscal_start_month).cast("int").alias("fiscal_year"),
        fiscal_quarter(d, fiscal_start_month).alias("fiscal_quarter"))


def assign_surrogate_keys(members: DataFrame, business_key: str, existing: DataFrame | None = None,
                          key: str = "surrogate_key") -> DataFrame:
    """Keep existing keys and number new members after the current maximum, in business-key order.

    ``members`` holds one row per business key; ``existing`` holds (business_key, key) pairs
    from an earlier run.  Numbering uses range partitions plus offsets, never one task.
    """
    if existing is None:
        new = members
        start = 0
        kept = None
    else:
        kept = members.join(existing.select(business_key, key), business_key, "inner")
        new = members.join(existing.select(business_key), business_key, "left_anti")
        start = existing.agg(F.max(key)).first()[0] or 0
    g = with_global_order(new, [F.col(business_key).asc()], position="_pos")
    numbered = (g.df.withColumn(key, (F.col("_pos") + F.lit(start)).cast("long"))
                .withColumn("is_new", F.lit(True)).drop("_pos"))
    if kept is None:
        return numbered
    return kept.withColumn("is_new", F.lit(False)).unionByName(numbered)


def latest_per_key(df: DataFrame, key, order_by) -> DataFrame:
    """The row of each key that is greatest by ``order_by`` (a list of columns, compared in order).

    Uses an aggregate (``max_by`` over a struct), so each key is reduced map-side before the
    shuffle and a hot key never gathers its rows into one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def type1_upsert(current: DataFrame, changes: DataFrame, key: str, order_by, attributes,
                 updated_at: str = "updated_at", change_time: str | None = None) -> DataFrame:
    """Overwrite each member's attributes with its latest change; insert members known only from changes.

    ``current`` has ``key``, ``attributes`` and ``updated_at``; ``changes`` has ``key``,
    ``attributes`` and the ``order_by`` columns.  ``change_time`` (default: the first
    ``order_by`` column) becomes ``updated_at`` of changed members.  Applying the same
    changes again gives the same table.
    """
    change_time = change_time or order_by[0]
    latest = latest_per_key(changes.select(key, *attributes, *dict.fromkeys(order_by)), key, order_by)
    latest = latest.select(key, *[F.col(a).alias(f"_new_{a}") for a in attributes],
                           F.col(change_time).alias("_new_at"), F.lit(True).alias("_changed"))
    merged = current.join(latest, key, "full_outer")
    cols = [F.when(F.col("_changed"), F.col(f"_new_{a}")).otherwise(F.col(a)).alias(a) for a in attributes]
    other = [c for c in current.columns if c not in (key, updated_at, *attributes)]
    return merged.select(key, *other, *cols,
                         F.when(F.col("_changed"), F.col("_new_at")).otherwise(F.col(updated_at)).alias(updated_at))


def type2_history(events: DataFrame, key: str, at: str, tracked, valid_from: str = "valid_from",
                  valid_to: str = "valid_to", current: str = "is_current") -> DataFrame:
    """Type 2 history from state events (key, at, tracked...), one event per key and instant.

    An event equal to the version before it (NULL equal to NULL) starts no version.
    Intervals are [valid_from, valid_to); the last version has valid_to NULL.  Previous
    and next events come from a range-partitioned sort (:func:`with_neighbors`), so a
    member with a very long history is spread over many tasks.
    """
    state = F.struct(*[F.col(c) for c in tracked])
    prev_state = F.struct(*[F.col(f"_prev_{c}").alias(c) for c in tracked])
    stepped = with_neighbors(events.select(key, at, *tracked), key, at, tracked)
    changed = ~F.col("_has_prev") | ~state.eqNullSafe(prev_state)
    versions = stepped.filter(changed).select(key, at, *tracked)
    bounded = with_neighbors(versions, key, at, [at])
    return bounded.select(key, F.col(at).alias(valid_from),
                          F.when(F.col("_has_next"), F.col(f"_next_{at}")).alias(valid_to),
                          *tracked, (~F.col("_has_next")).alias(current))


def spliceable_history(events: DataFrame, key: str, at: str, seq: str, tracked) -> DataFrame:
    """Type 2 history that also keeps the events which start no version (``is_version`` false).

    An event equal to the state before it becomes a version when a late one lands between them, so these events are
    needed to splice in what arrives later.  ``events`` may be an earlier result of this function together with new ones (key, ``at``,
    ``seq``, tracked): of events at one instant the highest ``seq`` counts, and giving events again changes nothing.
    """
    last = latest_per_key(events.select(key, at, seq, *tracked), [key, at], [seq])
    versions = type2_history(last, key, at, tracked, valid_from="_from").select(F.col(key).alias("_key"), "_from", "valid_to", "is_current")
    found = last.join(versions, (F.col(key) == F.col("_key")) & (F.col(at) == F.col("_from")), "left")
    return found.select(key, at, "valid_to", *tracked, F.coalesce("is_current", F.lit(False)).alias("is_current"), seq,
                        F.col("_key").isNotNull().alias("is_version"))


def history_changes(before: DataFrame, after: DataFrame, key: str, at: str) -> DataFrame:
    """Versions that were added, changed or removed between two type 2 histories: (key, at, action, the new values or the removed ones)."""
    rest = [c for c in after.columns if c not in (key, at)]
    old = before.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*rest).alias("_old"))
    new = after.select(key, at, F.struct(*rest).alias("_new"))
    both = new.join(old, (F.col(key) == F.col("_key")) & (F.col(at) == F.col("_at")), "full_outer")
    action = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    shown = F.coalesce("_new", "_old")
    return both.filter(~F.col("_old").eqNullSafe(F.col("_new"))).select(
        F.coalesce(key, "_key").alias(key), F.coalesce(at, "_at").alias(at), action.alias("action"), *[shown[c].alias(c) for c in rest])


def lookup_as_of(facts: DataFrame, history: DataFrame, key: str, at: str,
                 valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Attach to each fact the version of its member valid at ``at`` (valid_to NULL = open-ended).

    A left equi-join on the member key with a range condition: facts without a valid
    version keep NULL attributes.
    """
    h = history.withColumnRenamed(key, "_hkey")
    cond = ((facts[key] == h["_hkey"]) & (h[valid_from] <= facts[at])
            & (h[valid_to].isNull() | (facts[at] < h[valid_to])))
    return facts.join(h, cond, "left").drop("_hkey")


def conform(df: DataFrame, mapping: dict[str, Column | str], types: dict[str, str]) -> DataFrame:
    """Rename and cast columns to a target schema: ``mapping`` gives each target column's source."""
    out = []
    for name, src in mapping.items():
        c = F.col(src) if isinstance(src, str) else src
        out.append(c.cast(types[name]).alias(name))
    return df.select(*out)


def build_dimension(base: DataFrame, lookups, attributes: dict[str, Column], unknown: dict) -> DataFrame:
    """Flatten lookup tables onto a base table and add the unknown member.

    ``lookups`` is a list of (table, join columns) joined left in order; ``attributes``
    maps output columns to expressions over the joined row; ``unknown`` gives the unknown
    member's values (other columns NULL).  Lookups are reference tables, broadcast by the
    planner when they are small.
    """
    joined = base
    for table, on in lookups:
        joined = joined.join(table, on, "left")
    return add_unknown_member(joined.select(*[expr.alias(name) for name, expr in attributes.items()]), unknown)
