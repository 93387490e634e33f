"""Sources: schema checks on load, JDBC range predicates."""

import pytest

from velomart.sources import RAW_TABLES, SchemaMismatch, load_table
from velomart.sources.jdbc import range_predicates
from velomart.sources.tables import check_schema


def test_load_checks_declared_schema(spark, root):
    df = load_table(spark, root, "order_header")
    assert df.columns == RAW_TABLES["order_header"].columns


def test_schema_mismatch_is_reported(spark):
    bad = spark.createDataFrame([(1, "x")], "territory_id string, territory_name string")
    with pytest.raises(SchemaMismatch) as err:
        check_schema(bad.schema, RAW_TABLES["territory"].schema, "territory")
    assert "territory_id is string" in str(err.value) and "missing column country_code" in str(err.value)


def test_range_predicates_cover_every_key_once(spark):
    preds = range_predicates("k", 0, 10, 3)
    # keys inside, at and outside the bounds, plus a NULL key (made-up rows for the test)
    rows = [(k,) for k in [-5, 0, 3, 4, 9, 10, 42]] + [(None,)]
    df = spark.createDataFrame(rows, "k int")
    hits = [df.filter(p).count() for p in preds]
    assert sum(hits) == len(rows)
    assert preds[-1] == "k IS NULL" and hits[-1] == 1
    with pytest.raises(ValueError):
        range_predicates("k", 5, 5, 2)
