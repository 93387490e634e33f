"""Product reports: margin in US dollars, return rates, and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velomart.functions import quarter_start, safe_ratio, to_day
from velomart.plans.operations import REVENUE_IN_USD_SQL_TAIL, priced_lines
from velomart.plans.returns import load_return_export
from velomart.plans.sales import SALES_LINES_SQL, sales_lines
from velomart.session import enable_checkpoints
from velomart.sources import RawTables


def costs_in_force(days: DataFrame, costs: DataFrame) -> DataFrame:
    """Add ``unit_cost`` to rows of (product_id, day, ...): the product's latest cost from that day or earlier.

    Costs and rows are stacked per product and the last cost is carried forward, so ``days``
    should be aggregated first: a product then has few rows per calendar day.
    """
    known = costs.select("product_id", to_day("valid_from").alias("day"), "unit_cost").distinct()
    stacked = (days.withColumn("_asked", F.lit(1))
               .unionByName(known.withColumn("_asked", F.lit(0)), allowMissingColumns=True))
    so_far = (Window.partitionBy("product_id").orderBy("day", "_asked")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (stacked.withColumn("unit_cost", F.last("unit_cost", ignorenulls=True).over(so_far))
            .filter("_asked = 1").drop("_asked"))


def product_margin(spark, root: str) -> DataFrame:
    """Gross margin per product and fiscal quarter in US dollars, at the cost and rate of each order day.

    Lines without a currency, a rate or a cost are counted apart and enter neither side.
    """
    t = RawTables(spark, root)
    daily = (priced_lines(t).groupBy("product_id", "day", "usd_rate")
             .agg(F.sum("net").alias("net"), F.sum("order_qty").alias("units"), F.count(F.lit(1)).alias("lines")))
    costed = costs_in_force(daily, spark.read.parquet(f"{root}/product_cost.parquet"))
    known = F.col("usd_rate").isNotNull() & F.col("unit_cost").isNotNull()
    out = costed.groupBy("product_id", quarter_start("day").alias("quarter_start")).agg(
        F.sum(F.when(known, F.col("net") / F.col("usd_rate")).otherwise(0.0)).alias("revenue_usd"),
        F.sum(F.when(known, F.col("units") * F.col("unit_cost")).otherwise(0.0)).alias("cost_usd"),
        F.sum(F.when(~known, F.col("lines")).otherwise(0)).alias("uncosted_lines"))
    margin = F.col("revenue_usd") - F.col("cost_usd")
    return out.select("product_id", "quarter_start", "revenue_usd", "cost_usd", margin.alias("margin"),
                      safe_ratio(margin, "revenue_usd").alias("margin_pct"), "uncosted_lines")


PRODUCT_MARGIN_SQL = SALES_LINES_SQL + REVENUE_IN_USD_SQL_TAIL.split("SELECT territory_id, CAST(date_trunc('month'")[0] + """,
pc AS (SELECT DISTINCT product_id, valid_from, unit_cost FROM product_cost),
k AS (SELECT j.*, pc.unit_cost FROM j ASOF LEFT JOIN pc ON pc.product_id = j.product_id AND j.order_date >= pc.valid_from),
a AS (SELECT product_id, CAST(date_trunc('quarter', order_date) AS DATE) AS quarter_start,
             COALESCE(sum(net / rate) FILTER (WHERE rate IS NOT NULL AND unit_cost IS NOT NULL), 0) AS revenue_usd,
             COALESCE(sum(order_qty * unit_cost) FILTER (WHERE rate IS NOT NULL AND unit_cost IS NOT NULL), 0) AS cost_usd,
             count(*) FILTER (WHERE rate IS NULL OR unit_cost IS NULL) AS uncosted_lines
      FROM k GROUP BY ALL)
SELECT product_id, quarter_start, revenue_usd, cost_usd, revenue_usd - cost_usd AS margin,
       (revenue_usd - cost_usd) / NULLIF(revenue_usd, 0) AS margin_pct, uncosted_lines
FROM a
"""


def product_return_rate(spark, root: str) -> DataFrame:
    """Share of the units sold that came back, per product and fiscal year of the sale.

    Returns are those of the loaded export, summed per order line first, so a line with
    several returns still sells its quantity once.
    """
    sold = sales_lines(RawTables(spark, root), header_columns=("status", "order_date"),
                       line_columns=("line_id", "product_id", "order_qty"))
    returned = load_return_export(spark, root).groupBy("line_id").agg(F.sum("qty").alias("returned"))
    out = sold.join(returned, "line_id", "left").groupBy("product_id", F.col("fiscal_year").cast("int").alias("fiscal_year")).agg(
        F.sum("order_qty").alias("units_sold"), F.coalesce(F.sum("returned"), F.lit(0)).alias("units_returned"))
    return out.withColumn("return_rate", safe_ratio("units_returned", "units_sold"))


def products_bought_together(spark, root: str) -> DataFrame:
    """Pairs of products that share an order, with support, confidence both ways and lift.

    Equal baskets are counted once with their frequency before pairs are formed, and pairs
    come from the basket itself instead of a join of the lines with themselves.  The counts
    per pair, per product and in total leave one aggregation, whose result is bounded by
    the square of the catalogue.
    """
    lines = sales_lines(RawTables(spark, root), header_columns=("status", "order_date"), line_columns=("line_id", "product_id"))
    baskets = (lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("basket"))
               .groupBy("basket").agg(F.count(F.lit(1)).alias("orders")))
    partners = F.transform("basket", lambda a: F.transform(F.filter("basket", lambda b: b >= a),
                                                           lambda b: F.struct(a.alias("a"), b.alias("b"))))
    nothing = F.array(F.struct(F.lit(None).cast("int").alias("a"), F.lit(None).cast("int").alias("b")))
    enable_checkpoints(spark)
    counts = (baskets.select("orders", F.explode(F.concat(F.flatten(partners), nothing)).alias("p"))
              .groupBy("p.a", "p.b").agg(F.sum("orders").alias("orders")).checkpoint(eager=True))
    total = counts.filter("a IS NULL").first()
    n = F.lit(float(total["orders"] if total else 0))
    single = counts.filter("a = b")
    pairs = (counts.filter("a < b").join(single.select("a", F.col("orders").alias("with_a")), "a")
             .join(single.select("b", F.col("orders").alias("with_b")), "b"))
    return pairs.select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("orders").alias("orders_both"),
        (F.col("orders") / n).alias("support"), (F.col("orders") / F.col("with_a")).alias("confidence_ab"),
        (F.col("orders") / F.col("with_b")).alias("confidence_ba"),
        (F.col("orders") / F.col("with_a") * n / F.col("with_b")).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = SALES_LINES_SQL + """, b AS (SELECT DISTINCT order_id, product_id FROM sl),
n AS (SELECT count(DISTINCT order_id) AS n FROM b), s AS (SELECT product_id, count(*) AS c FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_both
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_both, orders_both / n.n AS support, orders_both / sa.c AS confidence_ab,
       orders_both / sb.c AS confidence_ba, orders_both / sa.c * n.n / sb.c AS lift
FROM p JOIN s sa ON sa.product_id = product_a JOIN s sb ON sb.product_id = product_b CROSS JOIN n
"""


def revenue_change_drivers(spark, root: str) -> DataFrame:
    """Why a territory's yearly net revenue changed: more units, another mix of products, other prices, another range.

    Products sold in both years are compared by units and net per unit; all others make up the range effect.
    The four effects add up to the change.
    """
    lines = sales_lines(RawTables(spark, root), ("territory_id", "order_date", "status"),
                        ("product_id", "order_qty", "unit_price", "unit_price_discount"))
    sold = lines.groupBy("territory_id", "fiscal_year", "product_id").agg(F.sum("order_qty").alias("q"), F.sum("net").alias("r"))
    # Each year's sales count as the later side of that year and as the earlier side of the next, so no join is needed.
    sides = sold.select("territory_id", "product_id", F.inline(F.array(
        F.struct(F.col("fiscal_year").alias("fiscal_year"), F.lit(0).cast("bigint").alias("q0"), F.lit(0.0).alias("r0"),
                 F.col("q").alias("q1"), F.col("r").alias("r1"), F.lit(0).alias("earlier"), F.lit(1).alias("later")),
        F.struct((F.col("fiscal_year") + 1).alias("fiscal_year"), F.col("q").alias("q0"), F.col("r").alias("r0"),
                 F.lit(0).cast("bigint").alias("q1"), F.lit(0.0).alias("r1"), F.lit(1).alias("earlier"), F.lit(0).alias("later")))))
    products = sides.groupBy("territory_id", "fiscal_year", "product_id").agg(*(F.sum(c).alias(c) for c in ("q0", "r0", "q1", "r1", "earlier", "later")))
    both = (F.col("q0") > 0) & (F.col("q1") > 0)

    def continuing(value):
        return F.coalesce(F.sum(F.when(both, value)), F.lit(0.0))

    years = products.groupBy("territory_id", "fiscal_year").agg(
        F.sum("r0").alias("prior_revenue"), F.sum("r1").alias("net_revenue"), F.sum("earlier").alias("earlier"), F.sum("later").alias("later"),
        *(continuing(F.col(c)).alias(f"c{c}") for c in ("q0", "r0", "q1", "r1")),
        continuing(F.col("q1") * F.try_divide("r0", "q0")).alias("at_old_prices"),
        F.coalesce(F.sum(F.when(~both, F.col("r1") - F.col("r0"))), F.lit(0.0)).alias("range_effect"))
    per_unit = F.coalesce(F.try_divide("cr0", "cq0"), F.lit(0.0))
    return years.filter("earlier > 0 AND later > 0").select(
        "territory_id", F.col("fiscal_year").cast("int").alias("fiscal_year"), "prior_revenue", "net_revenue",
        ((F.col("cq1") - F.col("cq0")) * per_unit).alias("volume_effect"), (F.col("at_old_prices") - F.col("cq1") * per_unit).alias("mix_effect"),
        (F.col("cr1") - F.col("at_old_prices")).alias("price_effect"), "range_effect")


REVENUE_CHANGE_DRIVERS_SQL = SALES_LINES_SQL + """,
p AS (SELECT territory_id, fy, product_id, sum(order_qty) AS q, sum(net) AS r FROM sl GROUP BY ALL),
y AS (SELECT territory_id, fy, sum(r) AS r FROM p GROUP BY ALL),
c AS (SELECT b.territory_id, b.fy, sum(a.q) AS q0, sum(a.r) AS r0, sum(b.q) AS q1, sum(b.r) AS r1, sum(b.q * a.r / a.q) AS s
      FROM p a JOIN p b ON b.fy = a.fy + 1 AND b.territory_id IS NOT DISTINCT FROM a.territory_id AND b.product_id = a.product_id
      WHERE a.q > 0 AND b.q > 0 GROUP BY ALL)
SELECT b.territory_id, b.fy AS fiscal_year, a.r AS prior_revenue, b.r AS net_revenue, coalesce((q1 - q0) * r0 / q0, 0) AS volume_effect,
       coalesce(s - q1 * r0 / q0, 0) AS mix_effect, coalesce(r1 - s, 0) AS price_effect,
       (b.r - coalesce(r1, 0)) - (a.r - coalesce(r0, 0)) AS range_effect
FROM y a JOIN y b ON b.fy = a.fy + 1 AND b.territory_id IS NOT DISTINCT FROM a.territory_id
LEFT JOIN c ON c.fy = b.fy AND c.territory_id IS NOT DISTINCT FROM b.territory_id
"""
