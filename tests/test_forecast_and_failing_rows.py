"""The revenue forecast against its yardstick, failing records against the scorecard, and teams with circles."""

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root
from velomart.operators import quality as checks
from velomart.operators.hierarchy import reachable_ancestors
from velomart.plans import merchandising
from velomart.plans.dashboard import period_comparison
from velomart.plans.forecast import customer_repurchase_forecast, repurchase_forecast, revenue_forecast, seasonal_factors
from velomart.plans.sales import SALES_LINES_SQL


def test_forecast_beats_last_years_months(spark):
    for sf in ("sf0.001", "sf0.01", "sf0.1"):
        root = data_root(sf)
        got = revenue_forecast(spark, root).toPandas()
        assert len(got) == 12 * got.territory_id.nunique(dropna=False)
        assert got.forecast.notna().all() and (got.forecast >= 0).all()
        actual = period_comparison(spark, root).filter(F.col("month") >= F.lit("2024-07-01").cast("date")).toPandas()
        both = got.merge(actual, on=["territory_id", "month"])
        assert len(both) == len(got) and (abs(both.actual - both.net_revenue) < 0.01).all()
        assert abs(both.forecast - both.actual).sum() <= abs(both.prior_revenue - both.actual).sum()


def test_seasonal_factors():
    flat = {f"{y}-{m:02d}-01": 10.0 for y in (2022, 2023) for m in range(1, 13)}
    factors = seasonal_factors({k: v for k, v in flat.items() if "2022-07" <= k < "2023-07"}, 2024)
    assert len(factors) == 12 and all(abs(f - 1 / 12) < 1e-9 for f in factors.values())
    assert set(seasonal_factors({}, 2024).values()) == {0.0}


def test_partitions_of_key_checks_follow_the_number_of_rows(spark, monkeypatch):
    lines = spark.createDataFrame([(k % 90 or None, k % 70 or None) for k in range(200)], "line int, header int")
    headers = spark.createDataFrame([(k,) for k in range(60)] * 2, "id int")

    def found():
        return (checks.repeated_keys(lines, "repeat", "lines", ["line"]),
                checks.orphan_records(lines, "header", headers, "id", "lost", "lines", ["line"]))

    few = [sorted(map(str, df.collect())) for df in found()]
    monkeypatch.setattr(checks, "ROWS_PER_PARTITION", 10)
    repeated, lost = found()
    assert repeated.rdd.getNumPartitions() == 200 // 10
    assert checks.orphans(lines.hint("merge"), "header", headers, "id").rdd.getNumPartitions() == 200 // 10
    assert [sorted(map(str, df.collect())) for df in (repeated, lost)] == few and all(few)


def test_return_rate_counts_each_line_once(spark, root, duck):
    got = merchandising.product_return_rate(spark, root).toPandas()
    sold = duck.sql(SALES_LINES_SQL + "SELECT product_id, fy AS fiscal_year, sum(order_qty)::BIGINT AS units_sold FROM sl GROUP BY ALL").df()
    assert_same_rows(got[["product_id", "fiscal_year", "units_sold"]], sold)
    assert got.units_returned.sum() > 0
    assert (abs(got.return_rate - got.units_returned / got.units_sold) < 1e-9).all()


def test_teams_with_a_circle(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 6)], "id int")
    parents = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (4, 3)], "id int, boss int")
    got = {tuple(r) for r in reachable_ancestors(nodes, parents, "id", "boss").collect()}
    circle = {(a, b) for a in (1, 2, 3) for b in (1, 2, 3)}
    assert got == circle | {(4, 1), (4, 2), (4, 3), (4, 4), (5, 5)}


def test_repurchase_forecast_beats_a_constant_and_ignores_the_future(spark):
    for sf in ("sf0.001", "sf0.01"):
        got = customer_repurchase_forecast(spark, data_root(sf)).toPandas()
        assert not got.customer_id.duplicated().any() and got.probability.between(0, 1).all()
        share = got.bought.mean()
        assert ((got.probability - got.bought) ** 2).mean() <= 0.95 * share * (1 - share)
    orders = spark.createDataFrame([(k % 9, f"202{k % 5}-0{k % 7 + 1}-15") for k in range(60)], "customer_id int, day string") \
        .withColumn("day", F.col("day").cast("date"))
    chances = [{r.customer_id: r.probability for r in repurchase_forecast(df, "2023-07-01").collect()} for df in (orders, orders.filter("day < '2023-07-01'"))]
    assert chances[0] == chances[1] and chances[0]
    assert repurchase_forecast(orders.limit(0), "2023-07-01").collect() == []
