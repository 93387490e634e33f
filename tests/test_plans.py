"""Physical plans: no Python evaluation, no Cartesian products, pruned scans with pushed filters."""

import pytest

from velomart.plans import dashboard, merchandising, sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_scans_only_needed_columns_and_pushes_filters(spark, root):
    df = dashboard.kpi_summary(spark, root)
    scans = [line for line in _plan(df).split("\n") if "FileScan parquet" in line]
    header = [line for line in scans if "order_header" in line]
    assert header, scans
    # the kpi needs 7 of the 19 header columns; the wide text columns are never read
    assert all("comment" not in line and "order_number" not in line for line in header)
    assert any("PushedFilters: [IsNotNull(order_id)" in line for line in header)


@pytest.mark.parametrize("query", [dashboard.period_comparison, dashboard.period_to_date_revenue,
                                   merchandising.product_margin])
def test_order_lines_are_scanned_once(spark, root, query):
    scans = [line for line in _plan(query(spark, root)).split("\n") if "FileScan parquet" in line and "order_line" in line]
    assert len(scans) == 1


def test_partitions_of_current_lines_follow_the_number_of_lines(spark, monkeypatch):
    header = spark.createDataFrame([(k, r, 5, r) for k in range(50) for r in (1, 2)], "order_id long, revision int, status int, customer_id int")
    lines = spark.createDataFrame([(10 * k + n, k, r) for k in range(50) for r in (1, 2) for n in range(3)] * 2,
                                  "line_id long, order_id long, revision int")
    few = sales.current_lines(header, lines, ("status", "customer_id"), ())
    monkeypatch.setattr(sales, "LINES_PER_PARTITION", 20)
    many = sales.current_lines(header, lines, ("status", "customer_id"), ())
    assert many.rdd.getNumPartitions() == 600 // 20
    assert sorted(many.collect()) == sorted(few.collect()) and many.count() == 150
