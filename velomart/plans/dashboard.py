"""Dashboard datasets built from the current sales lines.

Each function takes ``(spark, root)`` and returns the table behind one dashboard visual.
Measures: net revenue sums order_qty * unit_price * (1 - unit_price_discount) as stored
(order currency, no conversion); orders count distinct order ids; fiscal years start on
1 July and are named for the year they end in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velomart.functions import (fiscal_quarter, fiscal_year, in_fiscal_year, month_start, quarter_start,
                                safe_ratio, to_day)
from velomart.operators.ranking import pareto_classes, top_n_with_ties
from velomart.operators.series import (day_spine, month_grid, null_safe_join, period_to_date,
                                       target_variance, trailing_mean)
from velomart.plans.products import with_category
from velomart.plans.sales import SALES_LINES_SQL, sales_lines
from velomart.sources import RawTables

# The dashboard covers the order history from fiscal 2022 to fiscal 2025.
HISTORY_START = "2021-07-01"
HISTORY_END = "2025-06-30"
LAST_MONTH = "2025-06-01"


def _lines(spark, root, where=None):
    t = RawTables(spark, root)
    sl = sales_lines(t)
    if where is not None:
        sl = sl.filter(where)
    return t, sl


def revenue_by_territory_fiscal_year(spark, root: str) -> DataFrame:
    """Flagship: net revenue and distinct orders per sales territory and fiscal year."""
    t, sl = _lines(spark, root)
    agg = sl.groupBy("territory_id", "fiscal_year").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("net").alias("net_revenue"))
    names = t.territory.select("territory_id", "territory_name").dropDuplicates(["territory_id"])
    return (agg.join(names, "territory_id", "left")
            .select("territory_id", "territory_name", F.col("fiscal_year").cast("int").alias("fiscal_year"),
                    "orders", "net_revenue"))


REVENUE_BY_TERRITORY_FISCAL_YEAR_SQL = SALES_LINES_SQL + """
SELECT sl.territory_id, t.territory_name, sl.fy AS fiscal_year,
       count(DISTINCT sl.order_id) AS orders, sum(sl.net) AS net_revenue
FROM sl LEFT JOIN territory t ON t.territory_id = sl.territory_id
GROUP BY ALL
"""


def kpi_summary(spark, root: str, year: int = 2025) -> DataFrame:
    """One row of headline figures for a fiscal year (default 2025)."""
    _, sl = _lines(spark, root, in_fiscal_year("order_date", year))
    agg = sl.agg(
        F.coalesce(F.sum("net"), F.lit(0.0)).alias("net_revenue"),
        F.coalesce(F.sum("order_qty"), F.lit(0)).cast("long").alias("units"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("active_customers"),
        F.coalesce(F.sum(F.when(F.col("online_order"), F.col("net"))), F.lit(0.0)).alias("_online"))
    return agg.select(F.lit(year).cast("int").alias("fiscal_year"), "net_revenue", "units", "orders",
                      "active_customers", safe_ratio("net_revenue", "orders").alias("avg_order_value"),
                      safe_ratio("_online", "net_revenue").alias("online_share"))


KPI_SUMMARY_SQL = SALES_LINES_SQL + """, f AS (SELECT * FROM sl WHERE fy = 2025)
SELECT 2025 AS fiscal_year, COALESCE(sum(net), 0) AS net_revenue, COALESCE(sum(order_qty), 0)::BIGINT AS units,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS active_customers,
       COALESCE(sum(net), 0) / NULLIF(count(DISTINCT order_id), 0) AS avg_order_value,
       COALESCE(sum(CASE WHEN online_order THEN net END), 0) / NULLIF(COALESCE(sum(net), 0), 0) AS online_share
FROM f
"""


def drill_down(spark, root: str) -> DataFrame:
    """Net revenue and orders at every level of region group > country > territory (level 0 is finest)."""
    t, sl = _lines(spark, root)
    geo = t.territory.select("territory_id", "region_group", "country_code", "territory_name")
    # one row per order, summed where its lines already lie, before the rollup copies rows per level
    orders = sl.groupBy("order_id", "territory_id").agg(F.sum("net").alias("net"))
    agg = orders.join(geo, "territory_id", "left").rollup("region_group", "country_code", "territory_name").agg(
        F.bit_count(F.grouping_id()).cast("int").alias("level"),
        F.count(F.lit(1)).alias("orders"), F.sum("net").alias("net_revenue"))
    return agg.select("level", "region_group", "country_code", "territory_name", "orders", "net_revenue")


DRILL_DOWN_SQL = SALES_LINES_SQL + """, g AS (
  SELECT sl.*, t.region_group, t.country_code, t.territory_name
  FROM sl LEFT JOIN territory t ON t.territory_id = sl.territory_id)
SELECT 0 AS level, region_group, country_code, territory_name, count(DISTINCT order_id) AS orders, sum(net) AS net_revenue
FROM g GROUP BY region_group, country_code, territory_name
UNION ALL
SELECT 1, region_group, country_code, NULL, count(DISTINCT order_id), sum(net) FROM g GROUP BY region_group, country_code
UNION ALL
SELECT 2, region_group, NULL, NULL, count(DISTINCT order_id), sum(net) FROM g GROUP BY region_group
UNION ALL
SELECT 3, NULL, NULL, NULL, count(DISTINCT order_id), sum(net) FROM g
"""

PIVOT_YEARS = (2022, 2023, 2024, 2025)


def pivot_matrix(spark, root: str, years=PIVOT_YEARS) -> DataFrame:
    """Net revenue by product category (rows) and fiscal year (columns fyYYYY); empty cells NULL."""
    t, sl = _lines(spark, root)
    df = with_category(sl, t)
    piv = df.groupBy("category_name").pivot("fiscal_year", list(years)).agg(F.sum("net"))
    return piv.select("category_name", *[F.col(str(y)).alias(f"fy{y}") for y in years])


PIVOT_MATRIX_SQL = SALES_LINES_SQL + """, c AS (
  SELECT sl.*, COALESCE(upper(substr(trim(s.category_name), 1, 1)) || lower(substr(trim(s.category_name), 2)), 'Unknown') AS category_name
  FROM sl LEFT JOIN product p ON p.product_id = sl.product_id
          LEFT JOIN product_subcategory s ON s.subcategory_id = p.subcategory_id)
SELECT category_name,
       sum(net) FILTER (WHERE fy = 2022) AS fy2022, sum(net) FILTER (WHERE fy = 2023) AS fy2023,
       sum(net) FILTER (WHERE fy = 2024) AS fy2024, sum(net) FILTER (WHERE fy = 2025) AS fy2025
FROM c GROUP BY category_name
"""


def trend(spark, root: str, start: str = HISTORY_START, end: str = HISTORY_END) -> DataFrame:
    """Gap-free daily orders and net revenue with a seven-day trailing mean of net revenue."""
    _, sl = _lines(spark, root)
    daily = sl.groupBy(to_day("order_date").alias("day")).agg(
        F.count_distinct("order_id").alias("orders"), F.sum("net").alias("net_revenue"))
    series = (day_spine(spark, start, end).join(daily, "day", "left")
              .fillna({"orders": 0, "net_revenue": 0.0}))
    return trailing_mean(series, "day", "net_revenue", 7, start, end).select(
        "day", "orders", "net_revenue", "net_revenue_ma7")


TREND_SQL = SALES_LINES_SQL + """, d AS (
  SELECT CAST(range AS DATE) AS day FROM range(DATE '2021-07-01', DATE '2025-07-01', INTERVAL 1 DAY)),
daily AS (SELECT CAST(order_date AS DATE) AS day, count(DISTINCT order_id) AS orders, sum(net) AS net FROM sl GROUP BY 1),
s AS (SELECT d.day, COALESCE(daily.orders, 0) AS orders, COALESCE(daily.net, 0) AS net_revenue FROM d LEFT JOIN daily USING (day))
SELECT day, orders, net_revenue,
       avg(net_revenue) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS net_revenue_ma7
FROM s
"""


def _territory_month_series(spark, root):
    """Net revenue per territory and month without gaps; the lines are read once, months being few per territory."""
    _, sl = _lines(spark, root)
    monthly = sl.groupBy("territory_id", month_start("order_date").alias("month")).agg(
        F.sum("net").alias("net_revenue"))
    series = monthly.groupBy("territory_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "net_revenue"))).alias("_net"))
    return month_grid(series, HISTORY_START, LAST_MONTH).select(
        "territory_id", "month", F.coalesce(F.col("_net")[F.col("month")], F.lit(0.0)).alias("net_revenue"))


def period_comparison(spark, root: str) -> DataFrame:
    """Monthly net revenue per territory against the same month a year earlier."""
    series = _territory_month_series(spark, root)
    cmp = series.withColumn("prior_revenue", F.lag("net_revenue", 12).over(Window.partitionBy("territory_id").orderBy("month")))
    return cmp.select("territory_id", "month", "net_revenue", "prior_revenue",
                      (F.col("net_revenue") - F.col("prior_revenue")).alias("change"),
                      safe_ratio(F.col("net_revenue") - F.col("prior_revenue"), "prior_revenue").alias("change_pct"))


_MONTH_SERIES_SQL = """, terr AS (SELECT DISTINCT territory_id FROM sl),
m AS (SELECT CAST(range AS DATE) AS month FROM range(DATE '2021-07-01', DATE '2025-07-01', INTERVAL 1 MONTH)),
agg AS (SELECT territory_id, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(net) AS net FROM sl GROUP BY ALL),
s AS (SELECT terr.territory_id, m.month, COALESCE(agg.net, 0) AS net_revenue
      FROM terr CROSS JOIN m LEFT JOIN agg ON agg.territory_id IS NOT DISTINCT FROM terr.territory_id AND agg.month = m.month)
"""

PERIOD_COMPARISON_SQL = SALES_LINES_SQL + _MONTH_SERIES_SQL + """
SELECT a.territory_id, a.month, a.net_revenue, b.net_revenue AS prior_revenue,
       a.net_revenue - b.net_revenue AS change,
       (a.net_revenue - b.net_revenue) / NULLIF(b.net_revenue, 0) AS change_pct
FROM s a LEFT JOIN s b ON b.territory_id IS NOT DISTINCT FROM a.territory_id AND b.month = a.month - INTERVAL 12 MONTH
"""


def period_to_date_revenue(spark, root: str) -> DataFrame:
    """Fiscal year-to-date net revenue per territory and month, restarting every July."""
    series = _territory_month_series(spark, root).withColumn("fiscal_year", fiscal_year("month").cast("int"))
    ytd = period_to_date(series, ["territory_id"], "month", F.col("fiscal_year"), "net_revenue", "ytd_revenue")
    return ytd.select("territory_id", "month", "fiscal_year", "net_revenue", "ytd_revenue")


PERIOD_TO_DATE_SQL = SALES_LINES_SQL + _MONTH_SERIES_SQL + """, f AS (
  SELECT *, CAST(year(month) + CASE WHEN month(month) >= 7 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year FROM s)
SELECT territory_id, month, fiscal_year, net_revenue,
       sum(net_revenue) OVER (PARTITION BY territory_id, fiscal_year ORDER BY month) AS ytd_revenue
FROM f
"""


def top_products(spark, root: str, n: int = 10) -> DataFrame:
    """The n best-selling products by net revenue per fiscal year, ties at the cutoff included."""
    t, sl = _lines(spark, root)
    per = sl.groupBy("fiscal_year", "product_id").agg(F.sum("net").alias("net_revenue"))
    top = top_n_with_ties(per, ["fiscal_year"], "net_revenue", n)
    names = t.product.select("product_id", F.col("name").alias("product_name"))
    return (top.join(names, "product_id", "left")
            .select(F.col("fiscal_year").cast("int"), "product_id", F.col("rank").cast("int"),
                    "product_name", "net_revenue"))


TOP_N_SQL = SALES_LINES_SQL + """, p AS (SELECT fy, product_id, sum(net) AS net_revenue FROM sl GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY fy ORDER BY net_revenue DESC) AS rnk FROM p)
SELECT r.fy AS fiscal_year, r.product_id, CAST(r.rnk AS INTEGER) AS rank, pr.name AS product_name, r.net_revenue
FROM r LEFT JOIN product pr ON pr.product_id = r.product_id WHERE r.rnk <= 10
"""


def contribution(spark, root: str) -> DataFrame:
    """Each product's share of net revenue, cumulative share and ABC class (cutoffs 80% and 95%)."""
    _, sl = _lines(spark, root)
    per = sl.groupBy("product_id").agg(F.sum("net").alias("net_revenue"))
    return pareto_classes(per, "product_id", "net_revenue").select(
        "product_id", "net_revenue", "share", "cum_share", "abc_class")


CONTRIBUTION_SQL = SALES_LINES_SQL + """, p AS (SELECT product_id, sum(net) AS net_revenue FROM sl GROUP BY ALL),
c AS (SELECT *, net_revenue / NULLIF(sum(net_revenue) OVER (), 0) AS share FROM p),
r AS (SELECT *, sum(share) OVER (ORDER BY net_revenue DESC, product_id ROWS UNBOUNDED PRECEDING) AS cum_share FROM c)
SELECT product_id, net_revenue, share, cum_share,
       CASE WHEN cum_share - share < 0.8 THEN 'A' WHEN cum_share - share < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM r
"""


def quota_attainment(spark, root: str) -> DataFrame:
    """Sales rep actuals against quarterly quotas, keeping either side when the other is missing."""
    t, sl = _lines(spark, root, F.col("sales_person_id").isNotNull())
    actual = sl.groupBy("sales_person_id", quarter_start("order_date").alias("quarter_start")).agg(
        F.sum("net").alias("actual"))
    q = t.quota_history
    quota = (q.groupBy("sales_person_id", F.to_date("quarter_start").alias("quarter_start"))
             .agg(F.max_by("quota_amount", F.struct("recorded_at", "quota_amount")).alias("quota")))
    out = target_variance(actual, quota, ["sales_person_id", "quarter_start"], "actual", "quota")
    return out.select("sales_person_id", "quarter_start", "quota", "actual", "gap", "attainment", "status")


QUOTA_ATTAINMENT_SQL = SALES_LINES_SQL + """, a AS (
  SELECT sales_person_id, CAST(date_trunc('quarter', order_date) AS DATE) AS quarter_start, sum(net) AS actual
  FROM sl WHERE sales_person_id IS NOT NULL GROUP BY ALL),
q AS (SELECT sales_person_id, CAST(quarter_start AS DATE) AS quarter_start, quota_amount AS quota
      FROM (SELECT DISTINCT * FROM quota_history)
      QUALIFY row_number() OVER (PARTITION BY sales_person_id, quarter_start ORDER BY recorded_at DESC, quota_amount DESC) = 1),
j AS (SELECT COALESCE(q.sales_person_id, a.sales_person_id) AS sales_person_id,
             COALESCE(q.quarter_start, a.quarter_start) AS quarter_start, q.quota, a.actual,
             a.actual - q.quota AS gap, a.actual / NULLIF(q.quota, 0) AS attainment
      FROM q FULL OUTER JOIN a ON a.sales_person_id = q.sales_person_id AND a.quarter_start = q.quarter_start)
SELECT *, CASE WHEN attainment IS NULL THEN 'unknown' WHEN attainment >= 1 THEN 'met'
               WHEN attainment >= 0.9 THEN 'near' ELSE 'missed' END AS status
FROM j
"""


def filter_options(spark, root: str, year: int = 2024, category: str = "Bikes") -> DataFrame:
    """Territories that still have sales in the given fiscal year and product category."""
    t, sl = _lines(spark, root, in_fiscal_year("order_date", year))
    sub = t.product_subcategory.filter(
        F.lower(F.regexp_replace("category_name", r"(?U)^\s+|\s+$", "")) == category.strip().lower())
    prods = t.product.join(sub.select("subcategory_id"), "subcategory_id", "left_semi").select("product_id")
    terr = sl.join(prods, "product_id", "left_semi").select("territory_id").distinct()
    names = t.territory.select("territory_id", "territory_name")
    return terr.join(names, "territory_id", "left")


FILTER_OPTIONS_SQL = SALES_LINES_SQL + """
SELECT DISTINCT sl.territory_id, t.territory_name
FROM sl JOIN product p ON p.product_id = sl.product_id
        JOIN product_subcategory s ON s.subcategory_id = p.subcategory_id
        LEFT JOIN territory t ON t.territory_id = sl.territory_id
WHERE sl.fy = 2024 AND lower(trim(s.category_name)) = 'bikes'
"""


def distinct_customers_approx(spark, root: str, lg_k: int = 14) -> DataFrame:
    """Monthly orders (exact) and active customers (HLL sketch estimate) per territory.

    The sketch (2^lg_k buckets, about 0.8% relative error at lg_k 14) merges map-side, so
    a territory with a third of all orders costs one sketch per task, not its customer list.
    """
    _, sl = _lines(spark, root)
    return sl.groupBy("territory_id", month_start("order_date").alias("month")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("active_customers"))


def aggregate_fact(spark, root: str) -> DataFrame:
    """Sales summaries at four grains in one result, tagged by grain (grouping sets, one scan)."""
    t, sl = _lines(spark, root)
    df = (with_category(sl, t).groupBy("order_id", "territory_id", "category_name", "fiscal_year")
          .agg(F.sum("order_qty").alias("order_qty"), F.sum("net").alias("net")))
    sets = [["territory_id", "fiscal_year"], ["category_name", "fiscal_year"], ["fiscal_year"], []]
    agg = df.groupingSets(sets, "territory_id", "category_name", "fiscal_year").agg(
        F.grouping_id().alias("_gid"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("order_qty").cast("long").alias("units"),
        F.sum("net").alias("net_revenue"))
    # grouping_id bits: territory_id (4), category_name (2), fiscal_year (1); a set bit = rolled up
    grain = (F.when(F.col("_gid") == 2, "territory_year").when(F.col("_gid") == 4, "category_year")
             .when(F.col("_gid") == 6, "year").otherwise("total"))
    return agg.select(grain.alias("grain"), "territory_id", "category_name",
                      F.col("fiscal_year").cast("int").alias("fiscal_year"), "orders", "units", "net_revenue")


AGGREGATE_FACT_SQL = SALES_LINES_SQL + """, c AS (
  SELECT sl.*, COALESCE(upper(substr(trim(s.category_name), 1, 1)) || lower(substr(trim(s.category_name), 2)), 'Unknown') AS category_name
  FROM sl LEFT JOIN product p ON p.product_id = sl.product_id
          LEFT JOIN product_subcategory s ON s.subcategory_id = p.subcategory_id)
SELECT 'territory_year' AS grain, territory_id, NULL AS category_name, fy AS fiscal_year,
       count(DISTINCT order_id) AS orders, sum(order_qty)::BIGINT AS units, sum(net) AS net_revenue FROM c GROUP BY territory_id, fy
UNION ALL SELECT 'category_year', NULL, category_name, fy, count(DISTINCT order_id), sum(order_qty)::BIGINT, sum(net) FROM c GROUP BY category_name, fy
UNION ALL SELECT 'year', NULL, NULL, fy, count(DISTINCT order_id), sum(order_qty)::BIGINT, sum(net) FROM c GROUP BY fy
UNION ALL SELECT 'total', NULL, NULL, NULL, count(DISTINCT order_id), sum(order_qty)::BIGINT, sum(net) FROM c
"""


def drill_through(spark, root: str, territory_id: int = 1, year: int = 2024, category: str = "Bikes",
                  after=("2023-12-31", 0), page_size: int = 50) -> DataFrame:
    """One page of the sales lines behind a dashboard cell, after a (order_date, line_id) keyset."""
    t, sl = _lines(spark, root, in_fiscal_year("order_date", year) & (F.col("territory_id") == territory_id))
    sub = t.product_subcategory.filter(
        F.lower(F.regexp_replace("category_name", r"(?U)^\s+|\s+$", "")) == category.strip().lower())
    prods = t.product.join(sub.select("subcategory_id"), "subcategory_id", "left_semi").select("product_id")
    day = to_day("order_date")
    after_day, after_id = F.lit(after[0]).cast("date"), F.lit(after[1])
    cell = (sl.join(prods, "product_id", "left_semi").withColumn("order_date", day)
            .filter((F.col("order_date") > after_day)
                    | ((F.col("order_date") == after_day) & (F.col("line_id") > after_id))))
    return (cell.orderBy("order_date", "line_id").limit(page_size)
            .select("order_date", "line_id", "order_id", "customer_id", "product_id", "order_qty",
                    "unit_price", "unit_price_discount", F.col("net").alias("net_amount")))


DRILL_THROUGH_SQL = SALES_LINES_SQL + """
SELECT CAST(sl.order_date AS DATE) AS order_date, sl.line_id, sl.order_id, sl.customer_id, sl.product_id,
       sl.order_qty, sl.unit_price, sl.unit_price_discount, sl.net AS net_amount
FROM sl JOIN product p ON p.product_id = sl.product_id
        JOIN product_subcategory s ON s.subcategory_id = p.subcategory_id
WHERE sl.territory_id = 1 AND sl.fy = 2024 AND lower(trim(s.category_name)) = 'bikes'
  AND (CAST(sl.order_date AS DATE), sl.line_id) > (DATE '2023-12-31', 0)
ORDER BY 1, 2 LIMIT 50
"""


def channel_mix(spark, root: str, first_year: int = 2022, last_year: int = 2025) -> DataFrame:
    """Online versus reseller orders and net revenue per fiscal quarter, with each channel's share."""
    _, sl = _lines(spark, root)
    df = sl.select("order_id", "net", F.col("fiscal_year").cast("int").alias("fiscal_year"),
                   fiscal_quarter("order_date").alias("fiscal_quarter"),
                   F.when(F.col("online_order"), "online").otherwise("reseller").alias("channel"))
    agg = df.groupBy("fiscal_year", "fiscal_quarter", "channel").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("net").alias("net_revenue"))
    grid = (spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("fiscal_year"))
            .withColumn("fiscal_quarter", F.explode(F.sequence(F.lit(1), F.lit(4))))
            .withColumn("channel", F.explode(F.array(F.lit("online"), F.lit("reseller")))))
    full = (grid.join(agg, ["fiscal_year", "fiscal_quarter", "channel"], "left")
            .fillna({"orders": 0, "net_revenue": 0.0}))
    total = F.sum("net_revenue").over(Window.partitionBy("fiscal_year", "fiscal_quarter"))
    return full.select("fiscal_year", "fiscal_quarter", "channel", "orders", "net_revenue",
                       safe_ratio(F.col("net_revenue"), total).alias("share"))


CHANNEL_MIX_SQL = SALES_LINES_SQL + """, g AS (
  SELECT y.range::INTEGER AS fiscal_year, q.range::INTEGER AS fiscal_quarter, c.channel
  FROM range(2022, 2026) y, range(1, 5) q, (VALUES ('online'), ('reseller')) c(channel)),
a AS (SELECT fy AS fiscal_year, CAST(((month(order_date) + 5) % 12) // 3 + 1 AS INTEGER) AS fiscal_quarter,
             CASE WHEN online_order THEN 'online' ELSE 'reseller' END AS channel,
             count(DISTINCT order_id) AS orders, sum(net) AS net_revenue FROM sl GROUP BY ALL),
j AS (SELECT g.*, COALESCE(a.orders, 0) AS orders, COALESCE(a.net_revenue, 0) AS net_revenue FROM g LEFT JOIN a USING (fiscal_year, fiscal_quarter, channel))
SELECT *, net_revenue / NULLIF(sum(net_revenue) OVER (PARTITION BY fiscal_year, fiscal_quarter), 0) AS share FROM j
"""


def price_realization(spark, root: str) -> DataFrame:
    """Per product and fiscal year: units, value at list price, net revenue, realization and average discount."""
    t, sl = _lines(spark, root)
    price = t.product.select("product_id", "list_price", F.lit(True).alias("_known"))
    df = sl.join(price, "product_id", "left")
    agg = df.groupBy("product_id", "fiscal_year").agg(
        F.sum("order_qty").cast("long").alias("units"),
        F.sum(F.col("order_qty") * F.col("list_price")).alias("list_value"),
        F.sum("net").alias("net_revenue"),
        F.sum(F.col("order_qty") * F.col("unit_price_discount")).alias("_disc"))
    return agg.select("product_id", F.col("fiscal_year").cast("int"), "units", "list_value", "net_revenue",
                      safe_ratio("net_revenue", "list_value").alias("realization"),
                      safe_ratio("_disc", "units").alias("avg_discount"))


PRICE_REALIZATION_SQL = SALES_LINES_SQL + """
SELECT sl.product_id, sl.fy AS fiscal_year, sum(order_qty)::BIGINT AS units,
       sum(order_qty * p.list_price) AS list_value, sum(net) AS net_revenue,
       sum(net) / NULLIF(sum(order_qty * p.list_price), 0) AS realization,
       sum(order_qty * unit_price_discount) / NULLIF(sum(order_qty), 0) AS avg_discount
FROM sl LEFT JOIN product p ON p.product_id = sl.product_id
GROUP BY ALL
"""


def monthly_category_mix(spark, root: str) -> DataFrame:
    """Each product category's share of net revenue per month, for a stacked-area chart.

    One row per month (first day) and category with sales lines; share is the category's
    net revenue divided by the month's total (NULL when the total is 0).
    """
    t, sl = _lines(spark, root)
    per = (with_category(sl, t).groupBy(month_start("order_date").alias("month"), "category_name")
           .agg(F.sum("net").alias("net_revenue")))
    total = F.sum("net_revenue").over(Window.partitionBy("month"))   # a month holds at most the category count
    return per.select("month", "category_name", "net_revenue", safe_ratio(F.col("net_revenue"), total).alias("share"))


MONTHLY_CATEGORY_MIX_SQL = SALES_LINES_SQL + """, c AS (
  SELECT sl.*, COALESCE(upper(substr(trim(s.category_name), 1, 1)) || lower(substr(trim(s.category_name), 2)), 'Unknown') AS category_name
  FROM sl LEFT JOIN product p ON p.product_id = sl.product_id
          LEFT JOIN product_subcategory s ON s.subcategory_id = p.subcategory_id),
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category_name, sum(net) AS net_revenue FROM c GROUP BY ALL)
SELECT month, category_name, net_revenue, net_revenue / NULLIF(sum(net_revenue) OVER (PARTITION BY month), 0) AS share
FROM m
"""
