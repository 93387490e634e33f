"""Column inclusions, refund reconciliation and rolling activity against brute-force versions."""

import re

import pandas as pd
import pytest
from conftest import assert_same_rows, data_root, duck_connection
from pyspark.sql import functions as F

from velomart.operators.inclusion import column_inclusions
from velomart.plans import exploration, refunds, returns, summary


def test_relationships_equal_sets_of_values(spark):
    root = data_root("sf0.001")
    columns = {}
    for table in exploration.DATABASE:
        df = spark.read.parquet(f"{root}/{table}.parquet")
        rows = df.distinct().toPandas()
        for c, kind in df.dtypes:
            if kind in ("int", "bigint", "string"):
                values = [int(v) if kind != "string" else v for v in rows[c].dropna()]
                columns[table, c] = kind == "string", set(values), len(set(values)) == len(values)
    expected = []
    for child, (text, a, _) in columns.items():
        for parent, (same, b, unique) in columns.items():
            if child != parent and text == same and a and len(a & b) / len(a) >= 0.95:
                expected.append((*child, *parent, len(a), len(b), len(a & b), len(a & b) / len(a), len(a & b) / len(b), unique))
    got = exploration.discover_relationships(spark, root).toPandas()
    assert len(expected) > 20
    assert_same_rows(got, pd.DataFrame(expected, columns=got.columns))


def test_relationships_of_tables_without_comparable_values(spark):
    empty = spark.createDataFrame([], "id int, x double")
    assert column_inclusions({"a": empty, "b": empty.select("x")}).collect() == []


def test_relationships_tell_repeated_rows_from_repeated_values(spark):
    rows = [(1, 7, None, "1", 0.0), (1, 7, None, "1", -0.0), (2, None, 8, "=1", 1.0), (3, 8, None, "=1", 1.0), (None, None, None, None, None)]
    a = spark.createDataFrame(rows, "id int, x int, y int, code string, size double")
    b = spark.createDataFrame([(5, None), (None, 5)], "p bigint, q bigint").withColumn("n", F.lit(1))
    found = {(r.child_table, r.child_column, r.parent_table, r.parent_column): (r.child_values, r.parent_values, r.shared_values, r.parent_unique)
             for r in column_inclusions({"a": a, "b": b}).collect()}
    assert found == {("a", "y", "a", "x"): (1, 2, 1, True), ("b", "p", "b", "q"): (1, 1, 1, True), ("b", "q", "b", "p"): (1, 1, 1, True),
                     ("b", "n", "a", "id"): (1, 3, 1, True)}
    # The two rows of b differ only in where their NULL stands, and n has the same value in both.
    c = b.select(F.col("n").alias("m"))
    assert {r.parent_column: r.parent_unique for r in column_inclusions({"b": b, "c": c}).collect() if r.child_table != r.parent_table} == {"n": False, "m": True}


def test_relationships_move_no_whole_rows(spark):
    df = spark.createDataFrame([(1, "made up", 2.0)], "id int, note string, size double")
    plan = column_inclusions({"a": df, "b": df})._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[[^\]]*\bsize#", plan)


def test_every_refund_is_explained(spark, root):
    rows = {r.return_id: r for r in refunds.refund_reconciliation(spark, root).collect()}
    known = {r.return_id: r for r in returns.load_return_export(spark, root).collect()}
    paid = spark.read.parquet(f"{root}/refund_payment.parquet").distinct().toPandas().dropna(subset="return_id").groupby("return_id").amount.agg(["count", "sum"])
    lines = spark.read.parquet(f"{root}/order_line.parquet").toPandas().sort_values("revision").drop_duplicates("line_id", keep="last").set_index("line_id")
    assert rows.keys() == known.keys() | set(paid.index)
    for i, r in rows.items():
        count, total = paid.loc[i] if i in paid.index else (0, 0.0)
        assert (r.payments, r.paid) == (count, pytest.approx(total))
        if i not in known:
            assert r.result == "unknown_return" and r.value is None
            continue
        line, refunded = lines.loc[known[i].line_id], known[i].state == "refunded"
        value = known[i].qty * line.unit_price * (1 - line.unit_price_discount)
        assert r.value == pytest.approx(value) and r.state == known[i].state
        assert r.result == ("overpaid" if total - value > 0.01 else "unapproved" if total > 0.005 and not refunded else
                            "unpaid" if refunded and total <= 0.005 else "partly_paid" if refunded and value - total > 0.01 else "settled")


def test_rolling_activity_is_near_exact_counts(spark):
    root = data_root("sf0.001")
    exact = {(r.scope, None if pd.isna(r.territory_id) else int(r.territory_id), r.month.date()): r
             for r in duck_connection(root).sql(summary.ROLLING_ACTIVE_CUSTOMERS_SQL).df().itertuples()}
    got = {(r.scope, r.territory_id, r.month): r for r in summary.rolling_active_customers(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(r.orders == exact[k].orders and abs(r.active_customers - exact[k].active_customers) <= 0.05 * exact[k].active_customers
               for k, r in got.items())
