"""Data-quality rules and their shared summary shape.

Every rule reports ``(rule, table_name, dimension, checked, failed, pass_rate)`` where
``checked`` counts the rows the rule applies to, ``failed`` those breaking it, and
``pass_rate = 1 - failed / checked`` (NULL when nothing was checked).

Row rules on the same table are evaluated together in one aggregation, so a rule set
costs one scan per table.  A row whose rule evaluates to NULL is checked but never
counted as a failure.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from velomart.functions import is_blank, squish
from velomart.operators.ranking import exact_quantiles

SUMMARY_COLUMNS = ["rule", "table_name", "dimension", "checked", "failed", "pass_rate"]
ROWS_PER_PARTITION = 500_000   # grouping or sorting them by key takes a task 300 to 400 MB


@dataclass
class RowRule:
    """A rule judged row by row: ``fails`` is true on a breaking row; ``applies`` selects checked rows."""
    name: str
    table: str
    dimension: str
    fails: Column
    applies: Column | None = None


def _pass_rate(checked: Column, failed: Column) -> Column:
    return F.when(checked > 0, F.lit(1.0) - failed.cast("double") / checked.cast("double"))


def summary(df: DataFrame) -> DataFrame:
    """Finish a frame of (rule, table_name, dimension, checked, failed) with the pass rate."""
    return df.select("rule", "table_name", "dimension", F.col("checked").cast("long").alias("checked"),
                     F.col("failed").cast("long").alias("failed"),
                     _pass_rate(F.col("checked"), F.col("failed")).alias("pass_rate"))


def union_all(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _rule_counts(rules: list[RowRule]) -> list[Column]:
    counts = []
    for i, r in enumerate(rules):
        applies = r.applies if r.applies is not None else F.lit(True)
        counts += [F.count_if(applies).alias(f"c{i}"), F.count_if(applies & r.fails).alias(f"f{i}")]
    return counts


def _summary_of_counts(one: DataFrame, rules: list[RowRule]) -> DataFrame:
    rows = [F.struct(F.lit(r.name).alias("rule"), F.lit(r.table).alias("table_name"),
                     F.lit(r.dimension).alias("dimension"), F.col(f"c{i}").alias("checked"),
                     F.col(f"f{i}").alias("failed"))
            for i, r in enumerate(rules)]
    return summary(one.select(F.inline(F.array(*rows))))


def evaluate_row_rules(df: DataFrame, rules: list[RowRule]) -> DataFrame:
    """Evaluate several row rules over one table in a single aggregation."""
    return _summary_of_counts(df.agg(*_rule_counts(rules)), rules)


def observe_row_rules(df: DataFrame, rules: list[RowRule]) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """Evaluate row rules while ``df`` is written, without a scan of their own.

    Returns ``df`` to be written, and a function that gives the summary once it was.  Write it without a shuffle in between:
    Spark counts each task of the last stage once, but those of an earlier one again when a lost executor's work is repeated.
    """
    seen = Observation()

    def result() -> DataFrame:
        counts = seen.get
        return _summary_of_counts(df.sparkSession.range(1).select(*[F.lit(n).alias(c) for c, n in counts.items()]), rules)

    return df.observe(seen, *_rule_counts(rules)), result


def failing_rows(df: DataFrame, rule: RowRule) -> DataFrame:
    """The rows a row rule counts as failed."""
    applies = rule.applies if rule.applies is not None else F.lit(True)
    return df.filter(applies & rule.fails)


def _record_key(key) -> Column:
    return F.concat_ws("/", *(F.col(c).cast("string") for c in key)).alias("record_key")


def failing_records(df: DataFrame, key, rules: list[RowRule]) -> DataFrame:
    """Records that break row rules, with their number of failing rows; one scan for all rules of a table."""
    broken = [F.when(r.fails if r.applies is None else r.applies & r.fails,
                     F.struct(F.lit(r.dimension).alias("dimension"), F.lit(r.name).alias("rule"), F.lit(r.table).alias("table_name")))
              for r in rules]
    hits = df.select(_record_key(key), F.explode(F.array_compact(F.array(*broken))).alias("r"))
    return (hits.groupBy("r.dimension", "r.rule", "r.table_name", "record_key").agg(F.count(F.lit(1)).alias("failed_rows")))


def dealt(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """The rows dealt by key into partitions that follow a number of rows, so a task's memory does not grow with the tables."""
    partitions = rows // ROWS_PER_PARTITION
    return df.repartition(partitions, *key) if partitions > 1 else df      # fewer rows are left to adaptive execution


def rows_to_meet(df: DataFrame, other: DataFrame) -> int:
    """The rows of ``df`` by which both sides of a join on the keys of ``other`` are dealt; none if those keys are few."""
    return df.count() if other.count() > ROWS_PER_PARTITION else 0


def repeated_keys(df: DataFrame, name: str, table: str, key) -> DataFrame:
    """Key values that several rows share; all rows but one fail."""
    groups = dealt(df.select(*key), df.count(), *key).groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return groups.select(F.lit("uniqueness").alias("dimension"), F.lit(name).alias("rule"), F.lit(table).alias("table_name"),
                         _record_key(key), (F.col("n") - 1).alias("failed_rows"))


def orphan_records(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, name: str, table: str, key) -> DataFrame:
    """Records whose reference has no parent row, with their number of rows."""
    lost = orphans(child.select(*dict.fromkeys([*key, child_col])), child_col, parent, parent_col)
    return (lost.groupBy(_record_key(key)).agg(F.count(F.lit(1)).alias("failed_rows"))
            .select(F.lit("integrity").alias("dimension"), F.lit(name).alias("rule"), F.lit(table).alias("table_name"),
                    "record_key", "failed_rows"))


def completeness_rule(name: str, table: str, col: str, applies: Column | None = None) -> RowRule:
    """NULL, or text that is empty once every kind of white space is removed."""
    return RowRule(name, table, "completeness", is_blank(col), applies)


def uniqueness(df: DataFrame, name: str, table: str, key) -> DataFrame:
    """Surplus rows per key: a group of n rows adds n - 1 failures (NULL is a key value)."""
    key = [key] if isinstance(key, str) else list(key)
    one = df.agg(F.count(F.lit(1)).alias("checked"), F.count_distinct(F.struct(*key)).alias("_d"))
    return summary(one.select(F.lit(name).alias("rule"), F.lit(table).alias("table_name"),
                              F.lit("uniqueness").alias("dimension"), "checked",
                              (F.col("checked") - F.col("_d")).alias("failed")))


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows with a non-NULL key that no parent row has (left anti join on distinct parent keys)."""
    rows = rows_to_meet(child, parent)
    keys = dealt(parent.select(F.col(parent_col).alias("_pk")).filter(F.col("_pk").isNotNull()), rows, "_pk").distinct()
    return (dealt(child.filter(F.col(child_col).isNotNull()), rows, child_col)
            .join(keys, F.col(child_col) == F.col("_pk"), "left_anti"))


def references(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
               name: str, table: str, dimension: str = "integrity") -> DataFrame:
    """Integrity rule: checked = child rows with a non-NULL key, failed = those without a parent."""
    keys = parent.select(F.col(parent_col).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    marked = (child.select(F.col(child_col).alias("_ck")).filter(F.col("_ck").isNotNull())
              .join(keys.withColumn("_found", F.lit(True)), F.col("_ck") == F.col("_pk"), "left"))
    one = marked.agg(F.count(F.lit(1)).alias("checked"), F.count_if(F.col("_found").isNull()).alias("failed"))
    return summary(one.select(F.lit(name).alias("rule"), F.lit(table).alias("table_name"),
                              F.lit(dimension).alias("dimension"), "checked", "failed"))


def header_detail_totals(header: DataFrame, detail: DataFrame, keys, total: str, amount: str,
                         tolerance: float = 0.01, pick_by=None) -> DataFrame:
    """Compare each header's total with the sum of its detail amounts (no detail rows sums to 0).

    When a header key has several rows, the one greatest by ``pick_by`` counts.
    """
    keys = list(keys)
    if pick_by:
        header = header.groupBy(*keys).agg(
            F.max_by(F.col(total), F.struct(*[F.col(c) for c in pick_by])).alias(total))
    else:
        header = header.select(*keys, total).dropDuplicates(keys)
    sums = detail.groupBy(*keys).agg(F.sum(amount).alias("line_sum"))
    j = header.join(sums, keys, "left").withColumn("line_sum", F.coalesce("line_sum", F.lit(0.0)))
    diff = F.col(total) - F.col("line_sum")
    return j.select(*keys, total, "line_sum", diff.alias("difference"),
                    (F.abs(diff) <= F.lit(tolerance)).alias("ok"))


def functional_dependency(df: DataFrame, lhs: str, rhs: str) -> DataFrame:
    """Left-hand values that map to more than one right-hand value (NULL counts as a value)."""
    agg = df.groupBy(lhs).agg(F.count_distinct(F.struct(rhs)).alias("rhs_count"),
                              F.count(F.lit(1)).alias("rows"))
    return agg.filter(F.col("rhs_count") > 1).select(
        F.lit(f"{lhs}->{rhs}").alias("dependency"), F.col(lhs).cast("string").alias("lhs_value"),
        F.col("rhs_count").cast("long"), F.col("rows").cast("long"))


def iqr_outliers(df: DataFrame, value: str, by, k: float = 1.5) -> DataFrame:
    """Rows more than k interquartile ranges below q1 or above q3 of their group (NULL group is real).

    Quartiles are exact (linear interpolation at p * (n - 1)) from a cluster-wide sort, so
    a large group never sits in one task; the per-group bounds are a small table joined
    back on the group key.
    """
    by = [by] if isinstance(by, str) else list(by)
    stats = exact_quantiles(df, value, by, [0.25, 0.75])
    stats = stats.select(*[F.col(c).alias(f"_g_{c}") for c in by], F.col("q0").alias("q1"), F.col("q1").alias("q3"))
    stats = (stats.withColumn("lower", F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1")))
             .withColumn("upper", F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))))
    cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(stats[f"_g_{c}"]) for c in by])
    j = df.join(stats, cond, "inner").drop(*[f"_g_{c}" for c in by])
    direction = F.when(F.col(value) < F.col("lower"), "low").when(F.col(value) > F.col("upper"), "high")
    return j.withColumn("direction", direction).filter(F.col("direction").isNotNull())


def _piece(text: Column, length: Column, number: Column, pieces: int, shift: Column | int = 0) -> Column:
    """(length, number, part): what ``text`` holds where a text of ``length``, cut into equal parts, has the part ``number``."""
    start, end = (F.floor(length * (number + i) / pieces).cast("int") for i in (0, 1))
    inside = (length >= 0) & (start + shift >= 0) & (end + shift <= F.length(text))
    return F.when(inside, F.struct(length.alias("length"), number.alias("piece"), text.substr(start + shift + 1, end - start).alias("part")))


def _numbers(first: int, last: int) -> Column:
    return F.array(*map(F.lit, range(first, last + 1)))


def _name_pieces(names: DataFrame, distance: int) -> DataFrame:
    """The ``distance`` + 1 pieces of every name (b, n): its length, the piece's number and text."""
    text = F.col("n")
    return names.select("b", "n", F.inline(F.transform(_numbers(0, distance), lambda i: _piece(text, F.length(text), i, distance + 1))))


def _name_probes(names: DataFrame, distance: int) -> DataFrame:
    """For every name, the pieces that a name of equal or up to ``distance`` smaller length can share with it, at places up to ``distance`` away."""
    text = F.col("n")
    probes = F.flatten(F.transform(_numbers(0, distance), lambda shorter: F.flatten(F.transform(
        _numbers(0, distance), lambda i: F.transform(
            _numbers(-distance, distance), lambda shift: _piece(text, F.length(text) - shorter, i, distance + 1, shift))))))
    return names.select("b", "n", F.inline(F.array_distinct(F.array_compact(probes))))


def _names(df: DataFrame, text: str, block: str, *kept: Column) -> DataFrame:
    return df.select(*kept, F.col(block).alias("b"), F.lower(squish(text)).alias("n")).filter(F.col("n").isNotNull())


def near_duplicates(df: DataFrame, key: str, text: str, block: str, max_distance: int = 2) -> DataFrame:
    """Pairs in the same block whose normalised text is within ``max_distance`` edits (distance 0 counts).

    Text is trimmed, white space collapsed and lower-cased before comparing.  Each different name of a block is
    compared once.  Cut into one piece more than there may be edits, a name has a piece that no edit touches, and a near name holds
    it at nearly the same place.  So names are joined on such pieces, a fixed number for each name however long it
    is, verified by their edit distance, and only then expanded to the rows that
    have those names.  A NULL block is one block.  Each pair appears once, key_a < key_b.
    """
    norm = _names(df, text, block, F.col(key).alias("k"), F.col(text).alias("t"))
    names = norm.select("b", "n").distinct()
    a = _name_pieces(names, max_distance).select(F.col("b").alias("block"), F.col("n").alias("na"), "length", "piece", "part")
    b = _name_probes(names, max_distance).select(F.col("b").alias("bb"), F.col("n").alias("nb"), F.col("length").alias("lb"),
                                                 F.col("piece").alias("pb"), F.col("part").alias("tb"))
    met = a.join(b, a.block.eqNullSafe(b.bb) & (a.length == b.lb) & (a.piece == b.pb) & (a.part == b.tb)
                 & ((F.length("na") < F.length("nb")) | (F.col("na") < F.col("nb"))))
    near = met.select("block", "na", "nb").distinct() \
        .withColumn("distance", F.levenshtein("na", "nb", max_distance)).filter(F.col("distance") >= 0)
    same = names.select(F.col("b").alias("block"), F.col("n").alias("na"), F.col("n").alias("nb"), F.lit(0).alias("distance"))
    left = norm.select(F.col("b").alias("ba"), F.col("n").alias("name_a"), F.struct("k", "t").alias("x"))
    right = norm.select(F.col("b").alias("bb"), F.col("n").alias("name_b"), F.struct("k", "t").alias("y"))
    pairs = near.unionByName(same)
    pairs = pairs.join(left, F.col("block").eqNullSafe(F.col("ba")) & (F.col("na") == F.col("name_a")))
    pairs = pairs.join(right, F.col("block").eqNullSafe(F.col("bb")) & (F.col("nb") == F.col("name_b")))
    pairs = pairs.filter((F.col("x.k") < F.col("y.k")) | (F.col("x.k") > F.col("y.k")) & (F.col("na") != F.col("nb")))
    first, second = F.least("x", "y"), F.greatest("x", "y")
    return pairs.select(first["k"].alias(f"{key}_a"), second["k"].alias(f"{key}_b"),
                        first["t"].alias(f"{text}_a"), second["t"].alias(f"{text}_b"), "distance")


def comparisons_per_block(df: DataFrame, text: str, block: str, max_distance: int = 2) -> DataFrame:
    """How many different names each block has, and how many comparisons :func:`near_duplicates` makes among them at most.

    Counted from the frequencies of the names' pieces, without comparing anything.
    """
    names = _names(df, text, block).distinct()
    on = ["b", "length", "piece", "part"]
    held = _name_pieces(names, max_distance).groupBy(*on).agg(F.count(F.lit(1)).alias("held"))
    asked = _name_probes(names, max_distance).groupBy(*on).agg(F.count(F.lit(1)).alias("asked")).withColumnsRenamed({c: f"_{c}" for c in on})
    met = held.join(asked, reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in on]))
    cost = met.groupBy("b").agg(F.sum(F.col("held") * F.col("asked")).alias("comparisons")).withColumnRenamed("b", "_b")
    sizes = names.groupBy("b").agg(F.count(F.lit(1)).alias("names"))
    return sizes.join(cost, F.col("b").eqNullSafe(F.col("_b"))).select(F.col("b").alias(block), "names", "comparisons")


def reconcile(source: DataFrame, target: DataFrame, table_name: str) -> DataFrame:
    """Rows on each side and rows missing or extra, comparing whole rows as multisets (NULL equals NULL).

    Both sides are stacked and grouped on every column, so each distinct row carries
    its count on either side (k and j); missing rows add max(k - j, 0), extra rows
    max(j - k, 0).  One shuffle, no join; texts enter it as one SHA-256 of them all.
    """
    cols = [F.col(f"`{c}`") for c in source.columns]
    both = (source.select(*cols, F.lit(1).alias("_in_source"), F.lit(0).alias("_in_target"))
            .unionByName(target.select(*cols, F.lit(0).alias("_in_source"), F.lit(1).alias("_in_target"))))
    texts = [F.col(f"`{name}`") for name, kind in both.dtypes if kind == "string"]
    keys = [F.col(f"`{name}`") for name, kind in both.dtypes if kind != "string" and name not in ("_in_source", "_in_target")]
    if texts:
        told = [F.coalesce(F.concat(F.length(c), F.lit(":"), c), F.lit("-")) for c in texts]
        keys.append(F.sha2(F.concat(*told), 256).alias("_texts"))
    per_row = both.groupBy(*keys).agg(F.sum("_in_source").alias("_k"), F.sum("_in_target").alias("_j"))
    one = per_row.agg(F.coalesce(F.sum("_k"), F.lit(0)).alias("source_rows"),
                      F.coalesce(F.sum("_j"), F.lit(0)).alias("target_rows"),
                      F.coalesce(F.sum(F.greatest(F.col("_k") - F.col("_j"), F.lit(0))), F.lit(0)).alias("missing_rows"),
                      F.coalesce(F.sum(F.greatest(F.col("_j") - F.col("_k"), F.lit(0))), F.lit(0)).alias("extra_rows"))
    return one.select(F.lit(table_name).alias("table_name"),
                      *[F.col(c).cast("long").alias(c) for c in ("source_rows", "target_rows", "missing_rows",
                                                                 "extra_rows")],
                      ((F.col("missing_rows") == 0) & (F.col("extra_rows") == 0)).alias("matched"))


def zscore_outliers(df: DataFrame, value: str, by, k: float = 3.0) -> DataFrame:
    """Rows more than k sample standard deviations from their group's mean (NULL group is real)."""
    by = [by] if isinstance(by, str) else list(by)
    stats = df.groupBy(*by).agg(F.avg(value).alias("mean"), F.stddev_samp(value).alias("stddev"))
    stats = stats.select(*[F.col(c).alias(f"_g_{c}") for c in by], "mean", "stddev")
    cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(stats[f"_g_{c}"]) for c in by])
    j = df.join(stats, cond, "inner").drop(*[f"_g_{c}" for c in by])
    dev = (F.col(value) - F.col("mean")) / F.col("stddev")
    direction = F.when(dev < -k, "low").when(dev > k, "high")
    return (j.withColumn("direction", F.when(F.col("stddev") > 0, direction))
            .filter(F.col("direction").isNotNull()))


def scorecard(report: DataFrame, thresholds: dict[str, float] | None = None,
              default_threshold: float = 0.95) -> tuple[DataFrame, DataFrame]:
    """Pass or fail per rule against its threshold, and scores per table and dimension.

    ``report`` has the rule summary shape.  A score is the pass rate weighted by rows
    checked, at (table, dimension), (table) and overall levels (a rollup with a level column).
    """
    thresholds = thresholds or {}
    limit = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in thresholds.items() for x in kv]), F.col("rule")),
                       F.lit(default_threshold)) if thresholds else F.lit(default_threshold)
    rules = report.withColumn("threshold", limit.cast("double")).withColumn(
        "status", F.when(F.col("pass_rate").isNull(), "not_checked")
        .when(F.col("pass_rate") >= F.col("threshold"), "pass").otherwise("fail"))
    scores = (report.rollup("table_name", "dimension")
              .agg(F.bit_count(F.grouping_id()).cast("int").alias("level"),
                   F.sum("checked").alias("checked"), F.sum("failed").alias("failed"))
              .withColumn("score", F.when(F.col("checked") > 0, 1 - F.col("failed") / F.col("checked"))))
    return rules, scores
