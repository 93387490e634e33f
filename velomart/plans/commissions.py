"""Commission statements that stay as they were paid, with later corrections of orders in later statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velomart.functions import net_amount
from velomart.plans.sales import NOT_SALES_STATUS
from velomart.sources import RawTables


def commission_statements(spark, root: str) -> DataFrame:
    """Per sales person and quarter: commission on new orders, and adjustments for earlier orders that were revised.

    A statement knows the order versions extracted by the end of its quarter.  When a newer version of an order becomes
    known in a later quarter, that quarter's statements take back what the old one earned and add what the new one earns.
    """
    t = RawTables(spark, root)
    quarter = F.trunc("extracted_at", "quarter")
    lines = t.distinct("order_line").groupBy("order_id", "revision").agg(F.sum(net_amount()).alias("net"))
    rates = t.distinct("sales_person").select("sales_person_id", "commission_pct")
    versions = t.distinct("order_header").select("order_id", "revision", "sales_person_id", "status", quarter.alias("quarter_start")) \
        .join(lines, ["order_id", "revision"], "left").join(rates, "sales_person_id", "left")
    earned = F.when(F.col("status").isin(*NOT_SALES_STATUS), 0.0).otherwise(F.coalesce(F.col("net") * F.col("commission_pct"), F.lit(0.0)))
    known = versions.groupBy("order_id", "quarter_start").agg(
        F.max(F.struct("revision", "sales_person_id", earned.alias("earned"))).alias("latest"))
    until = Window.partitionBy("order_id").orderBy("quarter_start")                       # the few versions of one order
    known = known.withColumn("latest", F.max("latest").over(until)).withColumn("before", F.lag("latest").over(until))
    zero, first = F.lit(0.0), F.col("before").isNull()
    entries = known.filter(first | (F.col("latest.revision") > F.col("before.revision"))).select("quarter_start", F.inline(F.array(
        F.struct(F.col("latest.sales_person_id").alias("sales_person_id"), F.when(first, F.col("latest.earned")).otherwise(zero).alias("new"),
                 F.when(first, zero).otherwise(F.col("latest.earned")).alias("changed")),
        F.struct(F.col("before.sales_person_id").alias("sales_person_id"), zero.alias("new"),
                 F.coalesce(-F.col("before.earned"), zero).alias("changed")))))
    sums = entries.groupBy("sales_person_id", "quarter_start").agg(F.sum("new").alias("new"), F.sum("changed").alias("changed"))
    span = t.order_header.agg(F.min(quarter).alias("a"), F.max(quarter).alias("b")).filter("a IS NOT NULL")
    grid = rates.select("sales_person_id").join(span, F.lit(True)).select(                # a person has one row, and the span is one row
        "sales_person_id", F.explode(F.sequence("a", "b", F.expr("INTERVAL 3 MONTHS"))).alias("quarter_start"))
    return grid.join(sums, ["sales_person_id", "quarter_start"], "left").select(
        "sales_person_id", "quarter_start", F.coalesce("new", zero).alias("new_commission"), F.coalesce("changed", zero).alias("adjustment"),
        (F.coalesce("new", zero) + F.coalesce("changed", zero)).alias("payable"))


COMMISSION_STATEMENTS_SQL = """
WITH h AS (SELECT DISTINCT * FROM order_header),
q AS (SELECT CAST(range AS DATE) AS q FROM range((SELECT date_trunc('quarter', min(extracted_at)) FROM h),
                                                 (SELECT max(extracted_at) FROM h) + INTERVAL 1 MICROSECOND, INTERVAL 3 MONTH)),
l AS (SELECT order_id, revision, sum(order_qty * unit_price * (1 - unit_price_discount)) AS net FROM (SELECT DISTINCT * FROM order_line) GROUP BY ALL),
p AS (SELECT DISTINCT * FROM sales_person),
known AS (SELECT q, h.order_id, arg_max(h.revision, h.revision) AS revision, min(h.extracted_at) >= q AS is_new
          FROM q JOIN h ON h.extracted_at < q + INTERVAL 3 MONTH GROUP BY q, h.order_id),
worth AS (SELECT k.*, h.sales_person_id, CASE WHEN h.status IN (4, 6) THEN 0 ELSE coalesce(l.net, 0) END * p.commission_pct AS earned
          FROM known k JOIN h USING (order_id, revision) LEFT JOIN l USING (order_id, revision) LEFT JOIN p USING (sales_person_id)),
parts AS (
    SELECT q, sales_person_id, CASE WHEN is_new THEN earned ELSE 0 END AS new, CASE WHEN is_new THEN 0 ELSE earned END AS changed FROM worth
    UNION ALL
    SELECT CAST(q + INTERVAL 3 MONTH AS DATE), sales_person_id, 0, -earned FROM worth)
SELECT p.sales_person_id, q.q AS quarter_start, coalesce(sum(new), 0) AS new_commission, coalesce(sum(changed), 0) AS adjustment,
       coalesce(sum(new), 0) + coalesce(sum(changed), 0) AS payable
FROM p CROSS JOIN q LEFT JOIN parts ON parts.q = q.q AND parts.sales_person_id = p.sales_person_id
GROUP BY ALL
"""
