"""Revenue forecast for the coming fiscal year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.functions import fiscal_year_bounds, month_start
from velomart.operators.series import month_grid
from velomart.plans.sales import sales_lines
from velomart.session import enable_checkpoints
from velomart.sources import RawTables


def seasonal_factors(totals: dict[str, float], year: int) -> dict[str, float]:
    """For each month of fiscal ``year``, its expected revenue as a share of the revenue of the year before.

    ``totals`` holds revenue per month start (ISO date) of the earlier years.  A month's share is its
    share of all earlier years' revenue; half of last year's growth (its square root) is
    expected to go on.
    """
    def span(y: int) -> float:
        first, after = fiscal_year_bounds(y)
        return sum(v for m, v in totals.items() if first <= m < after)

    whole, last, before = sum(totals.values()), span(year - 1), span(year - 2)
    growth = (last / before) ** 0.5 if last > 0 and before > 0 else 1.0
    months = [f"{year - (n > 6)}-{n:02d}-01" for n in (7, 8, 9, 10, 11, 12, 1, 2, 3, 4, 5, 6)]
    return {m: growth * max(0.0, sum(v for k, v in totals.items() if k[5:7] == m[5:7])) / whole if whole > 0 else 0.0 for m in months}


def revenue_forecast(spark, root: str, year: int = 2025) -> DataFrame:
    """Expected and actual net revenue per territory and month of fiscal ``year``.

    Only sales before that year enter the forecast: a territory's revenue of the last
    twelve months is spread over the year by the season that all territories share, which is
    steadier than a single territory's months.  Months and territories are few, so the
    monthly totals are kept as a checkpoint and the season is computed from one row per month.
    """
    first, after = fiscal_year_bounds(year)
    enable_checkpoints(spark)
    monthly = (sales_lines(RawTables(spark, root)).groupBy("territory_id", month_start("order_date").alias("month"))
               .agg(F.sum("net").alias("net")).checkpoint(eager=True))
    history = monthly.filter(F.col("month") < F.lit(first).cast("date"))
    totals = {str(r["month"]): r["net"] for r in history.groupBy("month").agg(F.sum("net").alias("net")).collect()}
    factors = F.create_map(*(F.lit(x) for pair in seasonal_factors(totals, year).items() for x in pair))
    in_history, last_year = F.col("month") < F.lit(first).cast("date"), F.col("month") >= F.lit(fiscal_year_bounds(year - 1)[0]).cast("date")
    groups = monthly.groupBy("territory_id").agg(
        F.count_if(in_history).alias("_months"), F.coalesce(F.sum(F.when(in_history & last_year, F.col("net"))), F.lit(0.0)).alias("_level"),
        F.map_from_entries(F.collect_list(F.struct("month", "net"))).alias("_net"))
    grid = month_grid(groups.filter("_months > 0"), first, f"{year}-06-01")
    return grid.select("territory_id", "month",
                       F.greatest(F.lit(0.0), F.col("_level") * factors[F.col("month").cast("string")]).alias("forecast"),
                       F.coalesce(F.col("_net")[F.col("month")], F.lit(0.0)).alias("actual"))


#: First day of the forecast year; the year before teaches how often customers like these came back.
REPURCHASE_FROM = "2024-07-01"
#: A rate counts as if so many more customers had bought as often as all do on average.
PRIOR_CUSTOMERS = 20


def repurchase_forecast(orders: DataFrame, start: str) -> DataFrame:
    """(customer_id, probability, bought): the chance that a customer with orders before ``start`` buys in the year from then on.

    Customers are alike when their last order is as many quarters ago and they have ordered as often.  The probability is the share
    of such customers, a year earlier, who bought again within that year.  ``orders`` has one row per order (customer_id, day).
    """
    def standing(begin, tag: str) -> list:
        day, before = F.col("day"), F.col("day") < begin
        return [F.max(F.when(before, day)).alias(f"last_{tag}"), F.count_if(before).alias(f"n_{tag}"),
                F.coalesce(F.bool_or((day >= begin) & (day < F.add_months(begin, 12))), F.lit(False)).alias(f"bought_{tag}")]

    now = F.lit(start).cast("date")
    earlier = F.add_months(now, -12)
    customers = orders.groupBy("customer_id").agg(*standing(earlier, "then"), *standing(now, "now"))

    def alike(begin, tag: str) -> list:
        return [F.least(F.floor(F.months_between(begin, f"last_{tag}") / 3), F.lit(11)).alias("quarters"),
                F.least(F.col(f"n_{tag}"), F.lit(6)).alias("times")]

    taught = customers.filter("n_then > 0").select(*alike(earlier, "then"), F.col("bought_then").cast("double").alias("b"))
    overall = taught.agg(F.avg("b")).first()[0]
    overall = 0.5 if overall is None else overall
    rates = taught.groupBy("quarters", "times").agg(
        ((F.sum("b") + PRIOR_CUSTOMERS * overall) / (F.count(F.lit(1)) + PRIOR_CUSTOMERS)).alias("rate"))           # at most 72 rows
    return customers.filter("n_now > 0").select("customer_id", "bought_now", *alike(now, "now")).join(rates, ["quarters", "times"], "left") \
        .select("customer_id", F.coalesce("rate", F.lit(overall)).alias("probability"), F.col("bought_now").alias("bought"))


def customer_repurchase_forecast(spark, root: str) -> DataFrame:
    """The chance that each known customer buys again in the coming fiscal year, and whether they did."""
    lines = sales_lines(RawTables(spark, root), ("customer_id", "order_date", "status"), ("order_qty",))
    orders = lines.filter(F.col("customer_id").isNotNull()).groupBy("order_id").agg(
        F.first("customer_id").alias("customer_id"), F.first(F.to_date("order_date")).alias("day"))
    return repurchase_forecast(orders, REPURCHASE_FROM)
