"""Star queries over the published sales mart: measures by any dimension attributes under filters.

Only the dimensions that the requested attributes and filters mention are joined, on
their surrogate keys.  Small dimensions (territory, product, sales person, date) are
broadcast by the planner after its size check; the customer dimension, which grows with
the business, joins by shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.operators.partitions import Snapshot
from velomart.plans.mart import build_mart, published_mart, read_dimension, read_fact
from velomart.plans.sales import NOT_SALES_STATUS, SALES_LINES_SQL
from velomart.session import work_dir

MEASURES: dict[str, Callable[[], Column]] = {
    "net_revenue": lambda: F.sum("net_amount"),
    "orders": lambda: F.count_distinct("order_id"),
    "units": lambda: F.sum("order_qty").cast("long"),
    "lines": lambda: F.count(F.lit(1)),
}

# attribute prefix -> surrogate key shared by the fact and that dimension
DIMENSION_KEYS = {"customer": "customer_key", "product": "product_key", "territory": "territory_key",
                  "sales_person": "sales_person_key", "date": "date_key"}


def _split(attribute: str) -> tuple[str, str]:
    dim, _, col = attribute.partition(".")
    if dim not in DIMENSION_KEYS or not col:
        raise ValueError(f"attributes are written dimension.column, got {attribute!r}")
    return dim, col


def star_query(spark: SparkSession, base: str, measures, by, filters: dict | None = None,
               sales_only: bool = True, state: Snapshot | None = None) -> DataFrame:
    """Measures (names from ``MEASURES``) grouped by ``by`` attributes such as ``territory.region_group``.

    ``filters`` maps an attribute to a value or a list of values.  Rejected and cancelled
    orders are left out unless ``sales_only`` is false.  ``state`` picks a state of the mart
    (default: the published one), whose fact and dimensions belong together.
    """
    filters = filters or {}
    state = state or published_mart(spark, base)
    fact = read_fact(spark, state)
    if sales_only:
        fact = fact.filter(~F.col("status").isin(*NOT_SALES_STATUS))
    wanted: dict[str, set[str]] = {}
    for attribute in [*by, *filters]:
        dim, col = _split(attribute)
        wanted.setdefault(dim, set()).add(col)
    for dim, cols in wanted.items():
        key = DIMENSION_KEYS[dim]
        d = read_dimension(spark, state, dim).select(
            F.col(key).alias(f"_{key}"), *[F.col(c).alias(f"{dim}__{c}") for c in sorted(cols)])
        fact = fact.join(d, fact[key] == d[f"_{key}"], "left").drop(f"_{key}")
    for attribute, value in filters.items():
        dim, col = _split(attribute)
        c = F.col(f"{dim}__{col}")
        fact = fact.filter(c.isin(*value) if isinstance(value, (list, tuple, set)) else c == value)
    groups = [F.col(f"{d}__{c}").alias(c) for d, c in map(_split, by)]
    return fact.groupBy(*groups).agg(*[MEASURES[m]().alias(m) for m in measures])


def mart_revenue_by_region_year(spark, root: str, base: str | None = None) -> DataFrame:
    """Build the mart from the raw extracts, then ask it for net revenue and orders by region group and fiscal year.

    The question goes to what was just built (published only if its checks pass).
    """
    base = base or work_dir(spark, "sales_mart_star")
    state, _ = build_mart(spark, root, base, require_valid=False)
    return star_query(spark, base, ["net_revenue", "orders"], ["territory.region_group", "date.fiscal_year"],
                      state=state)


MART_REVENUE_BY_REGION_YEAR_SQL = SALES_LINES_SQL + """
SELECT t.region_group, sl.fy AS fiscal_year, sum(sl.net) AS net_revenue, count(DISTINCT sl.order_id) AS orders
FROM sl LEFT JOIN territory t ON t.territory_id = sl.territory_id
GROUP BY ALL
"""
