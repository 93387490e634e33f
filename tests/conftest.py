"""Shared fixtures: one local Spark session, DuckDB views over the Parquet tables, result comparison."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from velomart.session import build_session

DATA_DIR = os.environ.get("TEST_DATA_DIR")


def data_root(sf: str = "sf0.01") -> str:
    if not DATA_DIR:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(DATA_DIR, sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="velomart-test-")
    session = build_session("velomart-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "shared"),
        "spark.driver.memory": "4g",
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


def duck_connection(root_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(root_dir):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{os.path.join(root_dir, name)}')")
    return con


@pytest.fixture(scope="session")
def duck(root):
    return duck_connection(root)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    return v


def _close(a, b, rel=1e-6, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[list(columns)].itertuples(index=False, name=None)]


def _sort_key(row):
    def one(v):
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (False, round(float(v), 2), "")
        return (v is None, 0.0, str(v))
    return tuple(one(v) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns=None, rel=1e-6, abs_tol=1e-6):
    """Order-insensitive comparison of two results, with float tolerance."""
    columns = list(columns or expected.columns)
    assert list(actual.columns) == list(expected.columns) or set(columns) <= set(actual.columns), \
        f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    a = sorted(rows_of(actual, columns), key=_sort_key)
    e = sorted(rows_of(expected, columns), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert all(_close(x, y, rel, abs_tol) for x, y in zip(ra, re_)), f"row differs:\n {ra}\n {re_}"


def compare_with_sql(spark_df, duck_con, sql: str, **kw):
    actual = spark_df.toPandas()
    expected = duck_con.sql(sql).df()
    assert_same_rows(actual, expected, **kw)
    return actual
