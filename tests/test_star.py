"""Star queries over a built mart agree with the same figures computed from the sales lines."""

from pyspark.sql import functions as F

from velomart.functions import fiscal_year
from velomart.plans import mart, star
from velomart.plans.sales import sales_lines
from velomart.sources import RawTables


def test_star_query_joins_only_what_it_needs(spark, root, tmp_path):
    base = str(tmp_path / "mart")
    mart.build_mart(spark, root, base)
    got = star.star_query(spark, base, ["net_revenue", "orders", "units"], ["date.fiscal_year"],
                          {"territory.region_group": ["Europe", "Pacific"], "product.category_name": "Bikes"})
    files = got.inputFiles()              # only the dimensions asked for are read
    assert not any("/dims/customer/" in f for f in files) and any("/dims/territory/" in f for f in files)
    t = RawTables(spark, root)
    sl = sales_lines(t)
    terr = t.territory.filter(F.col("region_group").isin("Europe", "Pacific")).select("territory_id")
    sub = t.product_subcategory.filter(F.lower(F.trim("category_name")) == "bikes").select("subcategory_id")
    prods = t.product.join(sub, "subcategory_id", "left_semi").select("product_id")
    exp = (sl.join(terr, "territory_id", "left_semi").join(prods, "product_id", "left_semi")
           .groupBy(fiscal_year("order_date").alias("fiscal_year"))
           .agg(F.sum("net").alias("net_revenue"), F.count_distinct("order_id").alias("orders"),
                F.sum("order_qty").alias("units")))
    expected = {r.fiscal_year: (r.net_revenue, r.orders, r.units) for r in exp.collect()}
    actual = {r.fiscal_year: (r.net_revenue, r.orders, r.units) for r in got.collect()}
    assert actual.keys() == expected.keys()
    for y, (net, orders, units) in actual.items():
        assert abs(net - expected[y][0]) <= 1e-6 * abs(expected[y][0]) and (orders, units) == expected[y][1:]
