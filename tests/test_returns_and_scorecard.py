"""Return export and quality scorecard; the return records are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from velomart.operators import profile, sinks
from velomart.operators.ranking import exact_quantiles
from velomart.plans.returns import load_return_export

GOOD = '{"return_id": 1, "line_id": 5, "qty": "2", "returned_on": "03/02/2024", "reason": "a \\"b\\"", "updated_at": "%s"}'


def test_returns_keep_the_latest_state_and_reject_bad_records(spark, tmp_path):
    records = [GOOD % "2024-02-03T10:00:00", GOOD.replace('"2"', "3") % "2024-02-04T10:00:00", GOOD % "2024-02-30T10:00:00",
               GOOD.replace("03/02", "31/02") % "2024-02-09T10:00:00", GOOD.replace(": 5", ": 6") % "2024-02-09T10:00:00",
               GOOD.replace('"2"', "0") % "2024-02-09T10:00:00", GOOD[:60], "[]", None, '{"return_id": "2"}']
    at = dt.datetime(2024, 3, 1)
    spark.createDataFrame([("f", k, at, r) for k, r in enumerate(records)],
                          "file_name string, line_no int, received_at timestamp_ntz, record string").write.parquet(f"{tmp_path}/return_export.parquet")
    spark.createDataFrame([(5,), (5,)], "line_id long").write.parquet(f"{tmp_path}/order_line.parquet")
    for _ in range(2):
        rows = load_return_export(spark, str(tmp_path), f"{tmp_path}/out").collect()
        assert [(r["return_id"], r["qty"], r["returned_on"], r["reason"], r["note"], r["line_no"]) for r in rows] == [
            (1, 3, dt.date(2024, 2, 3), 'a "b"', None, 1)]
        rejected = {r["line_no"]: r["reasons"] for r in sinks.read_current(spark, f"{tmp_path}/out/rejected").collect()}
        assert rejected == {2: ["updated_at"], 3: ["returned_on"], 4: ["line_id"], 5: ["qty"], 6: ["json"], 7: ["json"], 8: ["json"],
                            9: ["return_id", "line_id", "returned_on", "qty", "updated_at"]}


def test_quantiles_of_a_column_that_is_mostly_one_value(spark):
    df = spark.range(1000).select(F.lit("a").alias("g"), F.when(F.col("id") < 900, 0.0).otherwise(F.col("id").cast("double")).alias("v"))
    row = exact_quantiles(df, "v", ["g"], [0.25, 0.9, 0.95]).first()
    assert (row["q0"], round(row["q1"], 6), round(row["q2"], 6)) == (0.0, 90.0, 949.05)


def test_numeric_summary_of_an_empty_table(spark):
    rows = profile.numeric_summary(spark.createDataFrame([], "a int, b double"), ["a", "b"]).collect()
    assert sorted((r["column_name"], r["n"], r["median"]) for r in rows) == [("a", 0, None), ("b", 0, None)]
