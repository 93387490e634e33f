"""Column expressions on small hand-built rows, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from velomart.functions import (email_key, fiscal_quarter, fiscal_year, is_blank, null_if_blank, phone_key, shape,
                                squish, tidy_case)

NBSP = "\u00a0"


def test_text_hygiene(spark):
    rows = [("  Ana  María ",), (f"{NBSP}x{NBSP}{NBSP}y\t",), ("",), (" \t\n",), (None,), ("N/a",), ("-",), ("ok",)]
    df = spark.createDataFrame(rows, "v string")
    out = df.select(squish("v").alias("s"), is_blank("v").alias("b"),
                    null_if_blank(squish("v"), ("N/A", "NULL", "-")).alias("n")).collect()
    assert [r.s for r in out] == ["Ana María", "x y", "", "", None, "N/a", "-", "ok"]
    assert [r.b for r in out] == [False, False, True, True, True, False, False, False]
    assert [r.n for r in out] == ["Ana María", "x y", None, None, None, None, None, "ok"]


def test_shape_and_keys(spark):
    rows = [("(555) 010-1234",), ("+1 555 010 1234",), ("555.010.1234 x9",), ("Δ1",), (None,)]
    df = spark.createDataFrame(rows, "v string")
    out = df.select(shape("v").alias("p"), phone_key("v").alias("k")).collect()
    assert [r.p for r in out] == ["(999) 999-9999", "+9 999 999 9999", "999.999.9999 A9", "A9", None]
    assert [r.k for r in out] == ["5550101234", "5550101234", None, None, None]


def test_email_key_and_tidy_case(spark):
    df = spark.createDataFrame([("  A.B@X.COM ",), ("  ",), (None,)], "v string")
    assert [r.k for r in df.select(email_key("v").alias("k")).collect()] == ["a.b@x.com", None, None]
    df = spark.createDataFrame([(" bikes ",), ("BIKES",), ("Bikes",), (None,)], "v string")
    assert [r.t for r in df.select(tidy_case("v").alias("t")).collect()] == ["Bikes", "Bikes", "Bikes", None]


def test_fiscal_calendar(spark):
    days = [dt.date(2024, 6, 30), dt.date(2024, 7, 1), dt.date(2024, 9, 30), dt.date(2024, 10, 1),
            dt.date(2025, 1, 1), dt.date(2025, 4, 1), dt.date(2024, 2, 29)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    out = df.select(fiscal_year("d").alias("y"), fiscal_quarter("d").alias("q")).collect()
    assert [(r.y, r.q) for r in out] == [(2024, 4), (2025, 1), (2025, 1), (2025, 2), (2025, 3), (2025, 4), (2024, 3)]
    assert df.select(F.lit(1)).count() == len(days)
