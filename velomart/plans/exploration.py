"""Exploration report over the raw extracts: inventory, data dictionary, statistics and relationships."""

from __future__ import annotations

from pyspark.sql import DataFrame

from velomart.operators import profile
from velomart.operators.inclusion import column_inclusions
from velomart.operators.quality import union_all
from velomart.sources import RAW_TABLE_NAMES, RawTables

GROWING_TABLES = ("customer_account", "account_update", "order_header", "order_line")
LINE_MEASURES = ("order_qty", "unit_price", "unit_price_discount", "line_total")
HEADER_AMOUNTS = ("subtotal", "freight", "total_due")
HEADER_CODES = ("status", "territory_id", "ship_method", "currency_code", "online_order")


def table_inventory(spark, root: str) -> DataFrame:
    """Row and column count of each raw table."""
    t = RawTables(spark, root)
    return profile.table_inventory({n: getattr(t, n) for n in RAW_TABLE_NAMES})


TABLE_INVENTORY_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count, "
    f"(SELECT count(*) FROM information_schema.columns WHERE table_name = '{n}')::INTEGER AS column_count FROM {n}"
    for n in RAW_TABLE_NAMES)


def column_profile(spark, root: str) -> DataFrame:
    """Exact data dictionary of every column of every raw table."""
    t = RawTables(spark, root)
    return union_all([profile.column_profile(getattr(t, n), n) for n in RAW_TABLE_NAMES])


def column_profile_approx(spark, root: str) -> DataFrame:
    """Data dictionary of the growing tables with HyperLogLog++ distinct counts (exact NULLs, min, max)."""
    t = RawTables(spark, root)
    return union_all([profile.column_profile(getattr(t, n), n, exact=False) for n in GROWING_TABLES])


def numeric_summary(spark, root: str) -> DataFrame:
    """Exact statistics of the order line measures."""
    t = RawTables(spark, root)
    return profile.numeric_summary(t.order_line, LINE_MEASURES)


NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3, "
    f"max({c})::DOUBLE AS max FROM order_line" for c in LINE_MEASURES)


def numeric_summary_approx(spark, root: str) -> DataFrame:
    """Order header amounts per territory with approximate quartiles (percentile_approx)."""
    t = RawTables(spark, root)
    return profile.numeric_summary(t.order_header, HEADER_AMOUNTS, by=["territory_id"], exact=False)


def value_frequencies(spark, root: str) -> DataFrame:
    """The five most common values of each order header code column."""
    t = RawTables(spark, root)
    return profile.value_frequencies(t.order_header, HEADER_CODES, k=5)


VALUE_FREQUENCIES_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT '{c}' AS column_name,
         CAST(row_number() OVER (ORDER BY count(*) DESC, {c} ASC NULLS LAST) AS INTEGER) AS rank,
         lower(CAST({c} AS VARCHAR)) AS value, count(*) AS count,
         count(*) / (SELECT count(*) FROM order_header) AS share
       FROM order_header GROUP BY {c}) WHERE rank <= 5""" if c == "online_order" else
    f"""SELECT * FROM (SELECT '{c}' AS column_name,
         CAST(row_number() OVER (ORDER BY count(*) DESC, {c} ASC NULLS LAST) AS INTEGER) AS rank,
         CAST({c} AS VARCHAR) AS value, count(*) AS count,
         count(*) / (SELECT count(*) FROM order_header) AS share
       FROM order_header GROUP BY {c}) WHERE rank <= 5""" for c in HEADER_CODES)


def histogram(spark, root: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of order amounts due (all stored rows), empty bins kept."""
    t = RawTables(spark, root)
    return profile.histogram(t.order_header, "total_due", bins)


HISTOGRAM_SQL = """
WITH v AS (SELECT total_due AS x FROM order_header WHERE total_due IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20 AS w FROM v),
bins AS (SELECT range::INTEGER AS bin FROM range(0, 20)),
c AS (SELECT LEAST(CAST(floor((x - lo) / w) AS INTEGER), 19) AS bin, count(*) AS n FROM v, b GROUP BY 1)
SELECT bins.bin, lo + bins.bin * w AS lower, lo + (bins.bin + 1) * w AS upper, COALESCE(c.n, 0) AS count
FROM bins CROSS JOIN b LEFT JOIN c ON c.bin = bins.bin
"""


def pattern_profile(spark, root: str) -> DataFrame:
    """Shapes of customer phone numbers with their frequency."""
    t = RawTables(spark, root)
    return profile.pattern_profile(t.customer_account, "phone")


PATTERN_PROFILE_SQL = """
SELECT regexp_replace(regexp_replace(phone, '[A-Za-z]', 'A', 'g'), '[0-9]', '9', 'g') AS pattern,
       count(*) AS count, count(*) / (SELECT count(*) FROM customer_account) AS share
FROM customer_account GROUP BY 1
"""


def date_coverage(spark, root: str) -> DataFrame:
    """Per month of the order extract: rows, first and last order day, and days without orders."""
    t = RawTables(spark, root)
    return profile.date_coverage(t.order_header, "order_date")


DATE_COVERAGE_SQL = """
WITH d AS (SELECT CAST(order_date AS DATE) AS d FROM order_header WHERE order_date IS NOT NULL),
r AS (SELECT min(d) AS lo, max(d) AS hi FROM d),
m AS (SELECT CAST(range AS DATE) AS month FROM r, range(date_trunc('month', lo), date_trunc('month', hi) + INTERVAL 1 DAY, INTERVAL 1 MONTH)),
days AS (SELECT CAST(range AS DATE) AS day FROM r, range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY)),
agg AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS row_count, min(d) AS first_date, max(d) AS last_date FROM d GROUP BY 1),
empty AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n FROM days WHERE day NOT IN (SELECT d FROM d) GROUP BY 1)
SELECT m.month, COALESCE(agg.row_count, 0) AS row_count, agg.first_date, agg.last_date, COALESCE(empty.n, 0)::INTEGER AS empty_days
FROM m LEFT JOIN agg USING (month) LEFT JOIN empty USING (month)
"""

KEY_CANDIDATES = {
    "order_header": [["order_id"], ["order_id", "revision"], ["order_number", "revision"]],
    "order_line": [["line_id"], ["line_id", "revision"], ["order_id", "line_no"], ["order_id", "revision", "line_no"]],
}


def key_discovery(spark, root: str) -> DataFrame:
    """Distinct ratio, NULLs and uniqueness of candidate keys of the order tables."""
    t = RawTables(spark, root)
    return union_all([profile.key_discovery(getattr(t, n), n, c) for n, c in KEY_CANDIDATES.items()])


KEY_DISCOVERY_SQL = " UNION ALL ".join(
    f"""SELECT '{n}' AS table_name, '{",".join(c)}' AS columns, count(*) AS row_count,
        (SELECT count(*) FROM (SELECT DISTINCT {", ".join(c)} FROM {n})) AS distinct_count,
        (SELECT count(*) FROM (SELECT DISTINCT {", ".join(c)} FROM {n})) / NULLIF(count(*), 0) AS distinct_ratio,
        COALESCE(bool_or({" OR ".join(x + " IS NULL" for x in c)}), false) AS has_nulls,
        (SELECT count(*) FROM (SELECT DISTINCT {", ".join(c)} FROM {n})) = count(*)
          AND NOT COALESCE(bool_or({" OR ".join(x + " IS NULL" for x in c)}), false) AS is_unique
      FROM {n}""" for n, cands in KEY_CANDIDATES.items() for c in cands)

RELATIONSHIPS = [
    ("order_line", "order_id", "order_header", "order_id"),
    ("order_header", "customer_id", "customer_account", "customer_id"),
    ("order_line", "product_id", "product", "product_id"),
]


def relationship_profile(spark, root: str) -> DataFrame:
    """Match rate, childless parents, fan-out and cardinality of the main foreign keys."""
    t = RawTables(spark, root)
    return union_all([profile.relationship_profile(getattr(t, c), cc, getattr(t, p), pc, f"{c}.{cc}>{p}.{pc}")
                      for c, cc, p, pc in RELATIONSHIPS])


RELATIONSHIP_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT *, CASE WHEN max_fanout <= 1 AND max_parent_rows <= 1 THEN '1:1' WHEN max_parent_rows <= 1 THEN '1:N' ELSE 'N:M' END AS cardinality
FROM (SELECT '{c}.{cc}>{p}.{pc}' AS relationship,
  (SELECT count(*) FROM {c} WHERE {cc} IS NOT NULL) AS child_rows,
  (SELECT count(*) FROM {c} WHERE {cc} IN (SELECT {pc} FROM {p})) AS matched_rows,
  (SELECT count(*) FROM {c} WHERE {cc} IN (SELECT {pc} FROM {p})) / NULLIF((SELECT count(*) FROM {c} WHERE {cc} IS NOT NULL), 0) AS match_rate,
  (SELECT count(DISTINCT {pc}) FROM {p}) AS parent_keys,
  (SELECT count(DISTINCT {pc}) FROM {p} WHERE {pc} NOT IN (SELECT {cc} FROM {c} WHERE {cc} IS NOT NULL)) AS childless_keys,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM {c} WHERE {cc} IS NOT NULL GROUP BY {cc})) AS max_fanout,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM {p} WHERE {pc} IS NOT NULL GROUP BY {pc})) AS max_parent_rows)
""" for c, cc, p, pc in RELATIONSHIPS)


def correlations(spark, root: str) -> DataFrame:
    """Pearson correlation of each pair of order line measures."""
    t = RawTables(spark, root)
    return profile.correlations(t.order_line, LINE_MEASURES)


CORRELATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
        CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
              AND stddev_samp({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL) > 0
             THEN corr({a}, {b}) END AS pearson FROM order_line"""
    for i, a in enumerate(sorted(LINE_MEASURES)) for b in sorted(LINE_MEASURES)[i + 1:])


def sample_rows(spark, root: str, fraction: float = 0.01) -> DataFrame:
    """Repeatable sample of orders (by MD5 of the order id) with all their stored line rows."""
    t = RawTables(spark, root)
    return profile.hash_sample(t.order_line, "order_id", fraction)


SAMPLE_ROWS_SQL = """
SELECT * FROM order_line
WHERE CAST(('0x' || substr(md5(CAST(order_id AS VARCHAR)), 1, 8)) AS UBIGINT) < 0.01 * 4294967296
"""


def frequent_products_approx(spark, root: str, min_share: float = 0.01) -> DataFrame:
    """Products holding at least one percent of all stored order line rows."""
    t = RawTables(spark, root)
    return profile.heavy_hitters(t.order_line, "product_id", min_share)


#: Tables whose columns are compared with each other.
DATABASE = ("territory", "product_subcategory", "product", "sales_person", "quota_history", "currency_rate", "product_cost", "customer_account",
            "account_update", "order_header", "order_line", "feed_file", "return_export", "refund_payment")


def discover_relationships(spark, root: str) -> DataFrame:
    """Every column of the database whose values nearly all occur in another column, as candidates for joins."""
    return column_inclusions({name: spark.read.parquet(f"{root}/{name}.parquet") for name in DATABASE})
