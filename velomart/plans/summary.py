"""A small monthly summary of the sales fact that answers dashboard questions without reading the fact.

Revenue, units and orders add up over months, territories and channels.  Distinct customers do not, so every row
carries a sketch of its customers, and merged sketches count the customers of a year or region with a standard error of
about 0.8%.  The summary remembers which files of the fact it was made from, so after a refresh of the mart only
the months that changed are summed up again.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField

from velomart.functions import fiscal_year
from velomart.operators import partitions
from velomart.operators.partitions import Snapshot
from velomart.plans.mart import build_mart, published_mart, read_dimension, read_fact
from velomart.plans.sales import NOT_SALES_STATUS, SALES_LINES_SQL
from velomart.session import work_dir
from velomart.sources.schemas import columns_of

SKETCH_SIZE = 14          # 2^14 registers
SUMMARY_SCHEMA = columns_of("territory_id int, online_order boolean, net_revenue double, units bigint, orders bigint, order_month date") \
    .add(StructField("customers", BinaryType()))


def update_summary(spark: SparkSession, base: str, mart: Snapshot | None = None) -> Snapshot:
    """Bring the summary under ``base`` in line with the mart (default: the published one), month by month where it changed."""
    mart, table = mart or published_mart(spark, base), f"{base}/summary"
    before = partitions.published(spark, table) or Snapshot(table)
    stale = [month for month in mart.folders.keys() | before.notes.keys() if mart.folders.get(month, "") != before.notes.get(month, "")]
    if not stale:
        return before
    fact = read_fact(spark, replace(mart, folders={m: mart.folders[m] for m in stale if m in mart.folders}))
    sums = fact.filter(~F.col("status").isin(*NOT_SALES_STATUS)).groupBy("order_month", "territory_id", "online_order").agg(
        F.sum("net_amount").alias("net_revenue"), F.sum("order_qty").alias("units"), F.count_distinct("order_id").alias("orders"),
        F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers"))
    # A summary is a few rows a month, so a month is one file.
    state = partitions.stage(sums.select(*SUMMARY_SCHEMA.names).repartition("order_month"), before, "order_month",
                             [month.partition("=")[2] for month in stale], **{m: mart.folders.get(m, "") for m in stale})
    partitions.publish(spark, state)
    return state


def summary_report(spark: SparkSession, base: str, by: list[str], mart: Snapshot | None = None) -> DataFrame:
    """Net revenue, orders, units and active customers, by ``order_month``, ``year``, ``fiscal_year``, ``online_order`` and territory columns."""
    mart = mart or published_mart(spark, base)
    rows = partitions.read(spark, update_summary(spark, base, mart), SUMMARY_SCHEMA)
    rows = rows.withColumns({"year": F.year("order_month"), "fiscal_year": fiscal_year("order_month").cast("int")})
    places = [c for c in by if c not in rows.columns]
    if places:
        territory = read_dimension(spark, mart, "territory").select(F.col("territory_id").alias("_id"), *places)
        rows = rows.join(territory, F.col("territory_id") == F.col("_id"), "left")
    return rows.groupBy(*by).agg(
        F.sum("net_revenue").alias("net_revenue"), F.sum("orders").alias("orders"), F.sum("units").alias("units"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("active_customers"))


def active_customers_by_region_year(spark, root: str, base: str | None = None) -> DataFrame:
    """Customers who bought, revenue, orders and units per region group and fiscal year, from the summary of the mart under ``base``.

    Without a published mart there, one is built first.
    """
    base = base or work_dir(spark, "sales_summary")
    mart = partitions.published(spark, f"{base}/fact_sales") or build_mart(spark, root, base, require_valid=False)[0]
    return summary_report(spark, base, ["region_group", "fiscal_year"], mart)


#: With exact numbers of customers.
ACTIVE_CUSTOMERS_BY_REGION_YEAR_SQL = SALES_LINES_SQL + """
SELECT t.region_group, sl.fy AS fiscal_year, sum(sl.net) AS net_revenue, count(DISTINCT sl.order_id) AS orders,
       sum(sl.order_qty)::BIGINT AS units, count(DISTINCT sl.customer_id) AS active_customers
FROM sl LEFT JOIN territory t ON t.territory_id = sl.territory_id
GROUP BY ALL
"""


def rolling_activity(spark: SparkSession, base: str, first: str, last: str, months: int = 12, mart: Snapshot | None = None) -> DataFrame:
    """Orders and active customers of the last ``months`` months, for every month from ``first`` to ``last``.

    One row for the company and one for each territory that ever sold, zero where a window has no sales.  Each stored month takes part in
    the windows that it belongs to, and customers who bought in several of its months or territories count once.
    """
    rows = partitions.read(spark, update_summary(spark, base, mart), SUMMARY_SCHEMA)
    company = F.struct(F.lit("company").alias("scope"), F.lit(None).cast("int").alias("territory_id"))
    territory = F.struct(F.lit("territory").alias("scope"), F.col("territory_id").alias("territory_id"))
    ends = F.sequence(F.lit(0), F.lit(months - 1))
    parts = rows.select(F.explode(F.array(company, territory)).alias("place"), "order_month", "orders", "customers") \
        .select("place", "orders", "customers", F.explode(F.transform(ends, lambda k: F.add_months("order_month", k))).alias("month"))
    sums = parts.groupBy("place", "month").agg(F.sum("orders").alias("orders"),
                                               F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("active_customers"))
    span = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    places = spark.range(1).select(company.alias("_place")).unionByName(rows.select(territory.alias("_place")).distinct())
    grid = places.select("_place", F.explode(span).alias("_month"))
    found = grid.join(sums, F.col("_place").eqNullSafe(F.col("place")) & (F.col("_month") == F.col("month")), "left")
    return found.select("_place.scope", "_place.territory_id", F.col("_month").alias("month"),
                        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("orders", "active_customers")))


def rolling_active_customers(spark, root: str, base: str | None = None, first: str = "2022-06-01", last: str = "2025-06-01") -> DataFrame:
    """Customers active in the last twelve months, per month, territory and company, from the summary of the mart under ``base``."""
    base = base or work_dir(spark, "sales_summary")
    mart = partitions.published(spark, f"{base}/fact_sales") or build_mart(spark, root, base, require_valid=False)[0]
    return rolling_activity(spark, base, first, last, mart=mart)


#: With exact numbers of customers.
ROLLING_ACTIVE_CUSTOMERS_SQL = SALES_LINES_SQL + """,
m AS (SELECT CAST(range AS DATE) AS month FROM range(DATE '2022-06-01', DATE '2025-06-02', INTERVAL 1 MONTH)),
p AS (SELECT 'company' AS scope, NULL::INTEGER AS territory_id UNION ALL SELECT DISTINCT 'territory', territory_id FROM sl)
SELECT p.scope, p.territory_id, m.month, count(DISTINCT sl.order_id) AS orders, count(DISTINCT sl.customer_id) AS active_customers
FROM p CROSS JOIN m LEFT JOIN sl ON sl.order_date >= m.month - INTERVAL 11 MONTH AND sl.order_date < m.month + INTERVAL 1 MONTH
     AND (p.scope = 'company' OR p.territory_id IS NOT DISTINCT FROM sl.territory_id)
GROUP BY ALL
"""
