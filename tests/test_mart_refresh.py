"""Incremental refresh on a tiny made-up extract: moves between months, dropped lines, emptied partitions."""

import datetime as dt
import os
import re

import pytest

from velomart.operators import quality
from velomart.plans import customers, mart
from velomart.sources import RAW_TABLES


def _ts(y, m, d):
    return dt.datetime(y, m, d)


def _write_tables(spark, root, header, line):
    # made-up rows: two orders, one of which moves from January to February in the batch
    rows = {name: [] for name in RAW_TABLES}
    rows["territory"] = [(1, "North", "US", "North America", "USD")]
    rows["product_subcategory"] = [(1, "Road Bikes", 1, "Bikes")]
    rows["product"] = [(771, "BK-1", "Road 1", 1, None, None, None, None, 10.0, 20.0, _ts(2020, 1, 1), None)]
    rows["sales_person"] = [(1, None, "Pat", 1, _ts(2020, 1, 1), 0.01)]
    rows["customer_account"] = [(5, "AC5", "I", "A", "B", None, "a@x.com", None, 1, None, None, "M", 0,
                                 _ts(2020, 1, 1), _ts(2020, 1, 1))]
    rows["order_header"], rows["order_line"] = header, line
    for name, spec in RAW_TABLES.items():
        spark.createDataFrame(rows[name], spec.schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))


def _header(order_id, rev, day, extracted):
    return (order_id, f"SO{order_id}", rev, 5, 1, 1, False, 5, day, day, day, "Ground", "USD",
            10.0, 1.0, 1.0, 12.0, None, extracted)


def _line(line_id, order_id, rev, qty, extracted):
    return (line_id, order_id, rev, line_id, 771, qty, 10.0, 0.0, 10.0 * qty, None, extracted)


def test_refresh_equals_rebuild_and_clears_emptied_month(spark, tmp_path):
    header = [_header(1, 1, _ts(2024, 1, 10), _ts(2024, 1, 11)),
              _header(2, 1, _ts(2024, 3, 5), _ts(2024, 3, 6)),
              _header(1, 2, _ts(2024, 2, 1), _ts(2024, 2, 20))]          # revision 2 moves order 1 to February
    line = [_line(11, 1, 1, 1, _ts(2024, 1, 11)), _line(12, 1, 1, 2, _ts(2024, 1, 11)),
            _line(21, 2, 1, 3, _ts(2024, 3, 6)),
            _line(11, 1, 2, 5, _ts(2024, 2, 20))]                           # line 12 is dropped by revision 2
    root = str(tmp_path / "tables")
    _write_tables(spark, root, header, line)
    base = str(tmp_path / "mart")
    first, second = "2024-01-31 00:00:00", "2024-03-31 00:00:00"
    refreshed = mart.refresh_sales_mart(spark, root, base, first, second)
    rows = sorted(tuple(r) for r in refreshed.collect())
    got = sorted((r.line_id, r.revision, str(r.order_date), r.order_qty) for r in refreshed.collect())
    assert got == [(11, 2, "2024-02-01", 5), (21, 1, "2024-03-05", 3)]
    rebuilt = mart.build_sales_mart(spark, root, str(tmp_path / "rebuilt"))
    assert sorted(tuple(r) for r in rebuilt.collect()) == rows
    replay = mart.read_fact(spark, mart.refresh_fact(spark, root, base, first, second)).select(*mart.FACT_COLUMNS)
    assert sorted(tuple(r) for r in replay.collect()) == rows


def test_empty_fact_gives_a_report(spark, tmp_path):
    root = str(tmp_path / "empty")
    _write_tables(spark, root, [], [])
    assert {r["check_name"]: r["passed"] for r in mart.validate_mart(spark, root).collect()} == dict.fromkeys(
        ["fact_grain", "unknown_customer_share", "unknown_product_share", "unknown_territory_share", "row_count_vs_source",
         "net_vs_source"], True)
    assert mart.date_dimension(spark, root).collect() == []
    assert mart.build_sales_mart(spark, root, str(tmp_path / "mart")).collect() == []


def _largest_exchange(df, column):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return max(map(int, re.findall(rf"hashpartitioning\({column}#\d+L?, (\d+)\)", plan)))


def test_partitions_of_a_validation_follow_the_number_of_lines(spark, tmp_path, monkeypatch):
    day = _ts(2024, 1, 10)
    root = str(tmp_path / "tables")
    _write_tables(spark, root, [_header(k, 1, day, day) for k in range(20)], [_line(k, k // 5, 1, 2, day) for k in range(100)])
    few = mart.validate_mart(spark, root).collect()
    monkeypatch.setattr(quality, "ROWS_PER_PARTITION", 2)
    many = mart.validate_mart(spark, root)
    assert _largest_exchange(many, "line_id") == 100 // 2
    assert many.collect() == few and all(r.passed for r in few)


def test_partitions_of_keyed_lines_follow_their_number(spark, monkeypatch):
    fact = spark.createDataFrame([(k % 12, 1, 1, 1, dt.date(2024, 1, 10)) for k in range(100)],
                                 "customer_id long, product_id int, territory_id int, sales_person_id int, order_date date")
    dims = {name: spark.createDataFrame([(k, k + 100) for k in range(10)], f"{name}_id long, {name}_key long")
            for name in ("customer", "product", "territory", "sales_person")}
    dims["date"] = spark.createDataFrame([(dt.date(2024, 1, 10), 20240110)], "date date, date_key int")
    few = sorted(mart.key_fact(fact, dims, 100).collect())
    monkeypatch.setattr(quality, "ROWS_PER_PARTITION", 2)
    dims["customer"] = dims["customer"].hint("merge")
    many = mart.key_fact(fact, dims, 100)
    assert _largest_exchange(many, "customer_id") == 100 // 2
    assert sorted(many.collect()) == few and sum(r.customer_key == mart.UNKNOWN_KEY for r in few) == 16


def test_partitions_of_cohorts_follow_the_number_of_lines(spark, tmp_path, monkeypatch):
    day = _ts(2024, 1, 10)
    root = str(tmp_path / "tables")
    _write_tables(spark, root, [_header(k, 1, day, day) for k in range(20)], [_line(k, k // 5, 1, 2, day) for k in range(100)])
    few = sorted(customers.cohort_lifetime_value(spark, root).collect())
    monkeypatch.setattr(quality, "ROWS_PER_PARTITION", 2)
    many = customers.cohort_lifetime_value(spark, root)
    assert _largest_exchange(many, "customer_id") == 100 // 2
    assert sorted(many.collect()) == few and few[0].net_revenue == 2000.0
