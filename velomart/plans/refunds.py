"""What customers get back: refund payments against recorded returns, and revenue after refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.functions import month_start, net_amount
from velomart.operators.dimension import latest_per_key
from velomart.plans.returns import load_return_export
from velomart.plans.sales import SALES_LINES_SQL, sales_lines
from velomart.sources import RawTables


def _payments(spark, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/refund_payment.parquet").distinct()


def refund_reconciliation(spark, root: str) -> DataFrame:
    """Every return and every return that payments name: what it was worth, what was paid, and what is wrong with that.

    ``result`` is unknown_return, overpaid, unapproved (paid, but not marked refunded), unpaid, partly_paid or settled.
    """
    prices = latest_per_key(spark.read.parquet(f"{root}/order_line.parquet").select("line_id", "revision", "unit_price", "unit_price_discount"),
                            "line_id", ["revision"])
    returns = load_return_export(spark, root).select("return_id", "line_id", F.col("qty").alias("order_qty"), "state") \
        .join(prices, "line_id", "left").select("return_id", "state", net_amount().alias("value"), F.lit(True).alias("known"))
    paid = _payments(spark, root).filter(F.col("return_id").isNotNull()).groupBy("return_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid"))
    both = returns.join(paid, "return_id", "full_outer").withColumns({
        "payments": F.coalesce("payments", F.lit(0)), "paid": F.coalesce("paid", F.lit(0.0))})
    refunded = F.coalesce(F.col("state") == "refunded", F.lit(False))
    result = (F.when(F.col("known").isNull(), "unknown_return")
              .when(F.col("paid") - F.col("value") > 0.01, "overpaid")
              .when((F.col("paid") > 0.005) & ~refunded, "unapproved")
              .when(refunded & (F.col("paid") <= 0.005), "unpaid")
              .when(refunded & (F.col("value") - F.col("paid") > 0.01), "partly_paid")
              .otherwise("settled"))
    return both.select("return_id", "state", "value", "payments", "paid", result.alias("result"))


def revenue_net_of_returns(spark, root: str) -> DataFrame:
    """Monthly net revenue per territory, less what was paid back for its orders, whenever that was.

    Refunds are summed per order before they meet the orders, so an order's number of lines does not change them.
    """
    lines = sales_lines(RawTables(spark, root), ("territory_id", "order_date", "status"),
                        ("order_qty", "unit_price", "unit_price_discount"))
    orders = lines.groupBy("order_id").agg(F.sum("net").alias("net"), F.first("territory_id").alias("territory_id"),
                                           F.first(month_start("order_date")).alias("month"))
    for_return = F.col("return_id").isNotNull()
    refunds = _payments(spark, root).groupBy("order_id").agg(
        F.sum(F.when(for_return, F.col("amount"))).alias("refunded"), F.sum(F.when(~for_return, F.col("amount"))).alias("goodwill"))
    months = orders.join(refunds, "order_id", "left").groupBy("territory_id", "month").agg(
        F.sum("net").alias("net_revenue"), *(F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("refunded", "goodwill")))
    back = F.col("refunded") + F.col("goodwill")
    return months.select("*", (F.col("net_revenue") - back).alias("kept_revenue"), F.try_divide(back, "net_revenue").alias("refund_share"))


REVENUE_NET_OF_RETURNS_SQL = SALES_LINES_SQL + """,
o AS (SELECT order_id, any_value(territory_id) AS territory_id, any_value(CAST(date_trunc('month', order_date) AS DATE)) AS month, sum(net) AS net
      FROM sl GROUP BY 1),
p AS (SELECT DISTINCT * FROM refund_payment),
r AS (SELECT order_id, coalesce(sum(amount) FILTER (WHERE return_id IS NOT NULL), 0) AS refunded,
             coalesce(sum(amount) FILTER (WHERE return_id IS NULL), 0) AS goodwill FROM p GROUP BY 1),
m AS (SELECT territory_id, month, sum(net) AS net_revenue, coalesce(sum(refunded), 0) AS refunded, coalesce(sum(goodwill), 0) AS goodwill
      FROM o LEFT JOIN r USING (order_id) GROUP BY 1, 2)
SELECT *, net_revenue - refunded - goodwill AS kept_revenue, (refunded + goodwill) / nullif(net_revenue, 0) AS refund_share FROM m
"""
