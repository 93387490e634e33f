"""Current sales lines: the common base of every sales report.

An order is extracted once per revision.  Its current version is the header row with
the highest revision, and its current lines are the line rows of that order and
revision.  Rejected (4) and cancelled (6) orders are not sales.

Shuffle plan: headers are shuffled once on ``order_id`` to pick the latest revision;
lines are shuffled once on ``order_id`` to meet them (reusing the headers' partitioning),
and exact repeated lines are then dropped inside that same partitioning
(``dropDuplicates`` on a superset of the join key needs no further exchange).
The number of partitions follows the number of lines, so a task's memory does not grow with the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velomart.functions import fiscal_year, net_amount

NOT_SALES_STATUS = (4, 6)   # rejected, cancelled
LINES_PER_PARTITION = 200_000   # a line takes up to 1 KB while its partition is sorted, joined and freed of copies

HEADER_COLUMNS = ("order_id", "revision", "customer_id", "sales_person_id", "territory_id",
                  "online_order", "status", "order_date", "currency_code")
LINE_COLUMNS = ("line_id", "order_id", "revision", "line_no", "product_id", "order_qty",
                "unit_price", "unit_price_discount")


def current_headers(header: DataFrame, columns=None) -> DataFrame:
    """One row per order: its header with the highest revision (exact copies collapse)."""
    if columns is not None:
        header = header.select(*dict.fromkeys(["order_id", "revision", *columns]))
    w = Window.partitionBy("order_id").orderBy(F.col("revision").desc())
    return header.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def current_lines(header: DataFrame, line: DataFrame, header_columns=HEADER_COLUMNS,
                  line_columns=LINE_COLUMNS, sales_only: bool = True) -> DataFrame:
    """Lines of each order's current version joined to that header.

    With ``sales_only`` the versions whose status is rejected or cancelled are left out.
    Exact repeated lines count once.  Adds ``net`` (order_qty * unit_price * (1 - discount)).
    """
    lines = line.select(*dict.fromkeys(["order_id", "revision", "line_id", *line_columns]))
    header = header.select(*dict.fromkeys(["order_id", "revision", *header_columns]))
    partitions = line.count() // LINES_PER_PARTITION
    if partitions > 1:      # fewer lines are left to adaptive execution
        header, lines = header.repartition(partitions, "order_id"), lines.repartition(partitions, "order_id")
    cur = current_headers(header)
    if sales_only:
        cur = cur.filter(~F.col("status").isin(*NOT_SALES_STATUS))
    cur = cur.withColumnRenamed("revision", "_current_revision")
    # Shuffle on order_id alone: the headers are already hash-partitioned by order_id (the
    # window above), so only the lines move.  The revision check stays a per-pair
    # condition (written as two bounds so the planner does not make it a second shuffle
    # key); each line meets exactly one header, its order's current one.
    same_revision = ((F.col("revision") >= F.col("_current_revision"))
                     & (F.col("revision") <= F.col("_current_revision")))
    joined = lines.join(cur, "order_id", "inner").filter(same_revision).drop("_current_revision")
    out = joined.dropDuplicates(["order_id", "revision", "line_id"])
    if {"order_qty", "unit_price", "unit_price_discount"} <= set(line_columns):
        out = out.withColumn("net", net_amount())
    return out


def sales_lines(tables, header_columns=HEADER_COLUMNS, line_columns=LINE_COLUMNS) -> DataFrame:
    """Current lines of sales orders, with ``net`` and ``fiscal_year`` of the order date."""
    df = current_lines(tables.order_header, tables.order_line, header_columns, line_columns)
    return df.withColumn("fiscal_year", fiscal_year("order_date"))


# DuckDB statement prefix that states the same base independently, used by the
# reference SQL of the reports below (whole-row DISTINCT, QUALIFY on the revision).
SALES_LINES_SQL = """
WITH h AS (SELECT DISTINCT * FROM order_header),
cur AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1),
l AS (SELECT DISTINCT * FROM order_line),
sl AS (
  SELECT cur.order_id, cur.customer_id, cur.sales_person_id, cur.territory_id, cur.online_order,
         cur.status, cur.order_date, cur.currency_code,
         l.line_id, l.product_id, l.order_qty, l.unit_price, l.unit_price_discount,
         l.order_qty * l.unit_price * (1 - l.unit_price_discount) AS net,
         CAST(year(cur.order_date) + CASE WHEN month(cur.order_date) >= 7 THEN 1 ELSE 0 END AS INTEGER) AS fy
  FROM cur JOIN l ON l.order_id = cur.order_id AND l.revision = cur.revision
  WHERE cur.status NOT IN (4, 6))
"""
