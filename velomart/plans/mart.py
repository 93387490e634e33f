"""The sales mart: dimensions with unknown members, the order-line fact, validation, refresh and publishing.

Layout under a mart folder ``base``::

    base/dims/<dimension>/v-*/     dimension tables
    base/fact_sales/               the fact, partitioned by order month (velomart.operators.partitions)

A build replaces every order month, a refresh those that its batch touches.  Both stage their rows, validate
them against the source, and publish them only when every check passes, together with the dimensions they
refer to and the extraction watermark.  Until then readers see the mart as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velomart.functions import month_start, net_amount, to_day
from velomart.operators import dimension as dim
from velomart.operators import partitions, sinks
from velomart.operators import quality as q
from velomart.operators.partitions import Snapshot
from velomart.plans import dashboard
from velomart.plans.customers import customer_upsert_frame
from velomart.plans.feed import accepted_feed_records
from velomart.plans.products import product_dimension
from velomart.plans.sales import HEADER_COLUMNS, LINE_COLUMNS, current_headers, current_lines
from velomart.session import enable_checkpoints, work_dir
from velomart.sources import RawTables
from velomart.sources.schemas import columns_of

FACT_SCHEMA = columns_of(
    "line_id bigint, order_id bigint, revision int, line_no int, order_date date, customer_id bigint, product_id int, "
    "territory_id int, sales_person_id int, online_order boolean, status int, order_qty int, unit_price double, "
    "unit_price_discount double, net_amount double, currency_code string")
FACT_COLUMNS = FACT_SCHEMA.names
STORED_SCHEMA = StructType(FACT_SCHEMA.fields + columns_of(
    "customer_key bigint, product_key bigint, territory_key bigint, sales_person_key bigint, date_key int, order_month date").fields)
DIMENSIONS = ("customer", "product", "territory", "sales_person", "date")
UNKNOWN_KEY = -1
MAX_UNKNOWN_SHARE = 0.01
NET_TOLERANCE = 0.01


def fact_lines(header: DataFrame, line: DataFrame) -> DataFrame:
    """One row per current line of every order (all statuses), with its current header's columns."""
    lines = current_lines(header, line,
                          header_columns=("customer_id", "sales_person_id", "territory_id", "online_order", "status",
                                          "order_date", "currency_code"),
                          line_columns=("line_id", "line_no", "product_id", "order_qty", "unit_price",
                                        "unit_price_discount"),
                          sales_only=False)
    return lines.select(*[F.col(c) for c in FACT_COLUMNS if c not in ("order_date", "net_amount")],
                        to_day("order_date").alias("order_date"), net_amount().alias("net_amount")).select(*FACT_COLUMNS)


def sales_fact(spark, root: str) -> DataFrame:
    """The order-line fact over all extracted rows (business keys only)."""
    t = RawTables(spark, root)
    return fact_lines(t.order_header, t.order_line)


def _order_date_range(header: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last day of the fiscal years with orders; without orders the range is empty."""
    lo, hi = header.agg(F.min("order_date"), F.max("order_date")).first()
    if lo is None:
        return dt.date(1970, 7, 1), dt.date(1970, 6, 30)
    lo, hi = lo.date(), hi.date()
    start = dt.date(lo.year if lo.month >= 7 else lo.year - 1, 7, 1)
    end = dt.date(hi.year + 1 if hi.month >= 7 else hi.year, 6, 30)
    return start, end


def date_dimension(spark, root: str) -> DataFrame:
    """Calendar from the 1 July on or before the first order to the 30 June on or after the last."""
    start, end = _order_date_range(RawTables(spark, root).order_header)
    return dim.date_dimension(spark, start, end)


DATE_DIMENSION_SQL = """
WITH r AS (SELECT CAST(min(order_date) AS DATE) AS lo, CAST(max(order_date) AS DATE) AS hi FROM order_header),
b AS (SELECT make_date(CASE WHEN month(lo) >= 7 THEN year(lo) ELSE year(lo) - 1 END, 7, 1) AS s,
             make_date(CASE WHEN month(hi) >= 7 THEN year(hi) + 1 ELSE year(hi) END, 6, 30) AS e FROM r),
d AS (SELECT CAST(range AS DATE) AS date FROM b, range(b.s, b.e + INTERVAL 1 DAY, INTERVAL 1 DAY))
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date, year(date)::INTEGER AS year,
       quarter(date)::INTEGER AS quarter, month(date)::INTEGER AS month, day(date)::INTEGER AS day,
       strftime(date, '%B') AS month_name, isoyear(date)::INTEGER AS iso_year, week(date)::INTEGER AS iso_week,
       isodow(date)::INTEGER AS weekday, isodow(date) >= 6 AS is_weekend,
       (year(date) + CASE WHEN month(date) >= 7 THEN 1 ELSE 0 END)::INTEGER AS fiscal_year,
       (((month(date) + 5) % 12) // 3 + 1)::INTEGER AS fiscal_quarter
FROM d
"""


def build_dimensions(t: RawTables, header: DataFrame, existing: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Customer, product, territory, sales person and date dimensions, each with key -1 as unknown member.

    Members of the ``existing`` dimensions keep their surrogate keys.
    """
    spark = t.spark

    def keyed(df: DataFrame, business_key: str, key: str, unknown: dict) -> DataFrame:
        known = existing[key.removesuffix("_key")].filter(F.col(key) != UNKNOWN_KEY) if existing else None
        with_keys = dim.assign_surrogate_keys(df, business_key, known, key=key).drop("is_new")
        return dim.add_unknown_member(with_keys, {key: UNKNOWN_KEY, **unknown})

    customers = customer_upsert_frame(t)
    if existing:        # known and new members are taken from it separately
        customers = customers.checkpoint(eager=True)
    products = product_dimension(spark, t.root).filter(F.col("product_id") != -1)
    start, end = _order_date_range(header)
    dates = dim.date_dimension(spark, start, end)
    return {
        "customer": keyed(customers, "customer_id", "customer_key", {}),
        "product": keyed(products, "product_id", "product_key",
                         {"name": "Unknown", "subcategory_name": "Unknown", "category_name": "Unknown",
                          "is_sold": False}),
        "territory": keyed(t.territory, "territory_id", "territory_key", {"territory_name": "Unknown"}),
        "sales_person": keyed(t.sales_person, "sales_person_id", "sales_person_key", {"full_name": "Unknown"}),
        "date": dim.add_unknown_member(dates, {"date_key": UNKNOWN_KEY}),
    }


def _to_meet(keys: DataFrame, rows: int, key: str) -> DataFrame:
    """Keys to join ``rows`` rows with: many are dealt into partitions that follow those rows, few are left to a broadcast."""
    return q.dealt(keys, rows if keys.count() > q.ROWS_PER_PARTITION else 0, key)


def key_fact(fact: DataFrame, dims: dict[str, DataFrame], rows: int = 0) -> DataFrame:
    """Attach surrogate keys; a business key without a dimension member gets the unknown key, rows are kept.

    ``rows`` says about how many rows the fact has, so that a large one is joined in more partitions.
    """
    out = fact
    for name, business, key in [("customer", "customer_id", "customer_key"), ("product", "product_id", "product_key"),
                                ("territory", "territory_id", "territory_key"),
                                ("sales_person", "sales_person_id", "sales_person_key")]:
        d = dims[name].filter(F.col(key) != UNKNOWN_KEY).select(F.col(business).alias(f"_{business}"), key)
        d = _to_meet(d, rows, f"_{business}")
        out = (out.join(d, out[business] == d[f"_{business}"], "left").drop(f"_{business}")
               .withColumn(key, F.coalesce(F.col(key), F.lit(UNKNOWN_KEY)).cast("long")))
    dates = dims["date"].filter(F.col("date_key") != UNKNOWN_KEY).select(F.col("date").alias("_d"), "date_key")
    out = (out.join(dates, out["order_date"] == dates["_d"], "left").drop("_d")
           .withColumn("date_key", F.coalesce(F.col("date_key"), F.lit(UNKNOWN_KEY)).cast("int")))
    return out.withColumn("order_month", month_start("order_date"))


def current_source_lines(t: RawTables) -> DataFrame:
    """Distinct order lines of each order's highest header revision (all statuses), with net."""
    return current_lines(t.order_header, t.order_line, header_columns=("status",),
                         line_columns=("line_id", "order_qty", "unit_price", "unit_price_discount"),
                         sales_only=False)


def validate_fact(fact: DataFrame, t: RawTables, of_orders: DataFrame | None = None, rows: int | None = None) -> DataFrame:
    """Grain, unknown-member shares and totals of a fact against the source.

    With ``of_orders``, the source holds these orders only, and the totals compared are theirs.
    The fact is read once.  Totals are sums of decimals, which do not depend on the order of the rows.
    Lines are counted in partitions that follow their number; ``rows`` is about that of the fact and of the source, each counted if not given.
    """
    source_rows = t.order_line.count() if rows is None else rows
    rows = fact.count() if rows is None else rows

    def total(column):
        return F.coalesce(F.sum(F.round(column, 4).cast("decimal(38,4)")), F.lit(0))

    matched, names = fact.select("line_id", "order_id", "net_amount", "customer_id", "product_id", "territory_id"), []
    if of_orders is None:
        matched = matched.withColumn("compared", F.lit(True))
    else:
        matched = matched.join(of_orders.withColumn("compared", F.lit(True)), "order_id", "left")
    for name, parent in (("customer", t.customer_account), ("product", t.product), ("territory", t.territory)):
        keys = _to_meet(parent.select(f"{name}_id"), rows, f"{name}_id").distinct().withColumn(f"has_{name}", F.lit(True))
        matched = matched.join(keys, f"{name}_id", "left")
        names.append(name)
    stored = q.dealt(matched, rows, "line_id").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("line_id").alias("lines"), F.count_if("compared").alias("compared"),
                         total(F.when(F.col("compared"), F.col("net_amount"))).alias("net"), *(F.count_if(F.col(f"has_{n}").isNull()).alias(n) for n in names))
    source = q.dealt(current_source_lines(t).select("line_id", "net"), source_rows, "line_id").agg(F.count_distinct("line_id").alias("source_lines"), total("net").alias("source_net"))
    both = stored.join(source, F.lit(True))                                       # one row each

    def check(name: str, value, most: float = 0.0):
        value = value.cast("double")
        return F.struct(F.lit(name).alias("check_name"), value.alias("value"), (F.abs(value) <= most).alias("passed"))

    return both.select(F.inline(F.array(
        check("fact_grain", F.col("rows") - F.col("lines")),
        *(check(f"unknown_{n}_share", F.coalesce(F.try_divide(n, "rows"), F.lit(0.0)), MAX_UNKNOWN_SHARE) for n in names),
        check("row_count_vs_source", F.col("compared") - F.col("source_lines")),
        check("net_vs_source", F.col("net") - F.col("source_net"), NET_TOLERANCE))))


def validate_mart(spark, root: str) -> DataFrame:
    """Validation report of the mart built from the raw extracts."""
    t = RawTables(spark, root)
    return validate_fact(fact_lines(t.order_header, t.order_line), t, rows=t.order_line.count())


class MartValidationError(RuntimeError):
    """A built mart failed a check and was not published."""


def published_mart(spark: SparkSession, base: str) -> Snapshot:
    """The state of the mart under ``base`` that its readers see."""
    state = partitions.published(spark, f"{base}/fact_sales")
    if state is None:
        raise FileNotFoundError(f"no published mart under {base}")
    return state


def read_fact(spark: SparkSession, state: Snapshot) -> DataFrame:
    """The fact of a published or staged state."""
    return partitions.read(spark, state, STORED_SCHEMA)


def read_dimension(spark: SparkSession, state: Snapshot, name: str) -> DataFrame:
    """A dimension as the fact of that state refers to it."""
    return spark.read.parquet(state.notes[name])


def _stage(spark, base: str, before: Snapshot, fact: DataFrame, dims: dict[str, DataFrame], months, watermark: str | None, rows: int) -> Snapshot:
    """Write dimensions and the fact's rows of ``months`` (None: all) beside the published ones."""
    paths = {name: sinks.write_version(d, f"{base}/dims/{name}") for name, d in dims.items()}
    keyed = key_fact(fact, {name: spark.read.parquet(path) for name, path in paths.items()}, rows)
    # Large months are split and small ones share tasks, so the number of files follows the size of the data.
    balanced = spark.sql("SELECT /*+ REBALANCE(order_month) */ * FROM {keyed}", keyed=keyed)
    return partitions.stage(balanced.select(*STORED_SCHEMA.names), before, "order_month", months, watermark=watermark, **paths)


def _publish_if_valid(spark, state: Snapshot, report: DataFrame, require_valid: bool) -> None:
    if report.filter(~F.col("passed")).isEmpty():
        partitions.publish(spark, state)
    elif require_valid:
        failed = ", ".join(r.check_name for r in report.filter(~F.col("passed")).collect())
        raise MartValidationError(f"the mart under {state.table} keeps its content, because new rows failed: {failed}")


def build_mart(spark: SparkSession, root: str, base: str, header: DataFrame | None = None, line: DataFrame | None = None,
               require_valid: bool = True, watermark: str | None = None) -> tuple[Snapshot, DataFrame]:
    """Build dimensions and fact, validate, and publish; returns (the state built, validation report).

    ``header`` and ``line`` default to the raw tables (pass filtered frames to build as of
    an extraction ``watermark``).  Surrogate keys of the published mart are kept.  When a check fails the build
    stays unpublished, so published answers do not change, and with ``require_valid``, :class:`MartValidationError` is raised.
    """
    enable_checkpoints(spark)
    t = RawTables(spark, root)
    header = header if header is not None else t.order_header
    line = line if line is not None else t.order_line
    before = partitions.published(spark, f"{base}/fact_sales")
    existing = {name: read_dimension(spark, before, name) for name in DIMENSIONS} if before else None
    rows = line.count()
    state = _stage(spark, base, before or Snapshot(f"{base}/fact_sales"), fact_lines(header, line),
                   build_dimensions(t, header, existing), None, watermark, rows)
    report = validate_fact(read_fact(spark, state), _SourceView(t, header, line), rows=rows).checkpoint(eager=True)
    _publish_if_valid(spark, state, report, require_valid)
    return state, report


class _SourceView:
    """RawTables look-alike whose order tables are replaced (for builds as of a watermark)."""

    def __init__(self, t: RawTables, header: DataFrame, line: DataFrame):
        self._t, self.order_header, self.order_line = t, header, line

    def __getattr__(self, name):
        return getattr(self._t, name)


def build_sales_mart(spark, root: str, base: str | None = None) -> DataFrame:
    """Build the mart from the raw extracts and return the fact's rows (business keys, as stored)."""
    base = base or work_dir(spark, "sales_mart")
    state, _ = build_mart(spark, root, base, require_valid=False)
    return read_fact(spark, state).select(*FACT_COLUMNS)


BUILD_SALES_MART_SQL = """
WITH h AS (SELECT DISTINCT * FROM order_header),
cur AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1),
l AS (SELECT DISTINCT * FROM order_line)
SELECT l.line_id, l.order_id, l.revision, l.line_no, CAST(cur.order_date AS DATE) AS order_date, cur.customer_id,
       l.product_id, cur.territory_id, cur.sales_person_id, cur.online_order, cur.status, l.order_qty, l.unit_price,
       l.unit_price_discount, l.order_qty * l.unit_price * (1 - l.unit_price_discount) AS net_amount, cur.currency_code
FROM cur JOIN l ON l.order_id = cur.order_id AND l.revision = cur.revision
"""


def _ts(value: str):
    return F.lit(value).cast("timestamp_ntz")


def refresh_fact(spark: SparkSession, root: str, base: str, after: str | None, until: str, before: Snapshot | None = None,
                 require_valid: bool = True) -> Snapshot:
    """Merge order versions extracted in (after, until] into the mart (or into ``before``, a state not yet published).

    ``after`` defaults to the stored watermark, and a later one, which would skip rows, is refused.
    Orders touched by the batch are recomputed from every extracted row up to ``until``
    (so late lines, higher revisions and dropped lines all land as a full rebuild would), and
    the months that they occupied before or occupy now are staged anew; only those are read
    and written.  New customers, dates and other members join the dimensions.

    The staged months are validated: their grain and unknown members, and the batch's orders against the source.
    Only a batch that passes is published, all at once, so a refused one or a stop at any point changes no
    answer, and a batch can be replayed.  With ``require_valid`` a refused batch raises :class:`MartValidationError`.
    """
    enable_checkpoints(spark)
    t = RawTables(spark, root)
    before = before or published_mart(spark, base)
    stored_until = before.notes.get("watermark")
    after = after or stored_until
    if after is None or stored_until is not None and after > stored_until:
        raise ValueError(f"the mart holds rows up to {stored_until}; a batch after {after} would skip some")
    lo, hi = _ts(after), _ts(until)
    upto = F.col("extracted_at") <= hi
    rows = t.order_line.count()
    batch_orders = q.dealt(t.order_header.filter((F.col("extracted_at") > lo) & upto).select("order_id")
                           .unionByName(t.order_line.filter((F.col("extracted_at") > lo) & upto).select("order_id")),
                           rows, "order_id").distinct().checkpoint(eager=True)
    header = (t.order_header.filter(upto).select(*HEADER_COLUMNS, "extracted_at")
              .join(batch_orders, "order_id", "left_semi").checkpoint(eager=True))
    line = t.order_line.filter(upto).select(*LINE_COLUMNS).join(batch_orders, "order_id", "left_semi").checkpoint(eager=True)
    recomputed = fact_lines(header, line).checkpoint(eager=True)
    # Months the affected orders occupied at the last watermark (from their headers, not by
    # scanning the fact) and the months they occupy now: the only partitions to rewrite.
    earlier = current_headers(header.filter(F.col("extracted_at") <= lo), ["order_date"])
    months = [r[0] for r in earlier.select(month_start("order_date").alias("order_month"))
              .unionByName(recomputed.select(month_start("order_date").alias("order_month"))).distinct().collect()]
    touched = F.array_contains(F.array(*[F.lit(m).cast("date") for m in months]).cast("array<date>"), F.col("order_month")) \
        | (F.col("order_month").isNull() if None in months else F.lit(False))
    kept = (read_fact(spark, before).filter(touched)
            .join(batch_orders, "order_id", "left_anti").select(*FACT_COLUMNS))
    existing = {name: read_dimension(spark, before, name) for name in DIMENSIONS}
    state = _stage(spark, base, before, kept.unionByName(recomputed), build_dimensions(t, t.order_header.filter(upto), existing),
                   months, max(until, stored_until or until), rows)
    staged = read_fact(spark, state).filter(touched)
    report = validate_fact(staged, _SourceView(t, header, line), of_orders=batch_orders).checkpoint(eager=True)
    _publish_if_valid(spark, state, report, require_valid)
    return state


REFRESH_FIRST_CUTOFF = "2024-12-31 00:00:00"
REFRESH_SECOND_CUTOFF = "2025-03-31 00:00:00"


def refresh_sales_mart(spark, root: str, base: str | None = None, first: str = REFRESH_FIRST_CUTOFF,
                       second: str = REFRESH_SECOND_CUTOFF) -> DataFrame:
    """Build the mart as of the first watermark, then refresh it with rows extracted up to the second.

    The refresh works on what the build wrote, published or not, and the result is published only if its own checks pass.
    """
    base = base or work_dir(spark, "sales_mart_refresh")
    t = RawTables(spark, root)
    upto = F.col("extracted_at") <= _ts(first)
    built, _ = build_mart(spark, root, base, t.order_header.filter(upto), t.order_line.filter(upto),
                          require_valid=False, watermark=first)
    return read_fact(spark, refresh_fact(spark, root, base, first, second, built, require_valid=False)).select(*FACT_COLUMNS)


REFRESH_SALES_MART_SQL = BUILD_SALES_MART_SQL.replace(
    "WITH h AS (SELECT DISTINCT * FROM order_header),",
    "WITH h AS (SELECT DISTINCT * FROM order_header WHERE extracted_at <= TIMESTAMP '2025-03-31 00:00:00'),").replace(
    "l AS (SELECT DISTINCT * FROM order_line)",
    "l AS (SELECT DISTINCT * FROM order_line WHERE extracted_at <= TIMESTAMP '2025-03-31 00:00:00')")


def conform_order_sources(spark, root: str) -> DataFrame:
    """Order lines of the order system and accepted reseller feed records in one schema with a source tag."""
    t = RawTables(spark, root)
    erp = current_lines(t.order_header, t.order_line,
                        header_columns=("order_number", "customer_id", "order_date", "currency_code", "status"),
                        line_columns=("line_id", "product_id", "order_qty", "unit_price", "unit_price_discount"),
                        sales_only=False)
    types = {"source": "string", "order_ref": "string", "line_ref": "string", "order_date": "date",
             "customer_id": "bigint", "product_id": "int", "qty": "int", "unit_price": "double",
             "discount": "double", "currency": "string"}
    erp = dim.conform(erp, {"source": F.lit("erp"), "order_ref": "order_number",
                            "line_ref": F.col("line_id").cast("string"), "order_date": to_day("order_date"),
                            "customer_id": "customer_id", "product_id": "product_id", "qty": "order_qty",
                            "unit_price": "unit_price", "discount": "unit_price_discount",
                            "currency": "currency_code"}, types)
    fd = accepted_feed_records(spark, root)
    feed = dim.conform(fd, {"source": F.lit("feed"), "order_ref": "order_ref",
                            "line_ref": F.concat("file_name", F.lit("#"), F.col("record_no").cast("string")),
                            "order_date": "order_date", "customer_id": "customer_id", "product_id": "product_id",
                            "qty": "qty", "unit_price": "unit_price", "discount": F.lit(0.0),
                            "currency": "currency"}, types)
    return erp.unionByName(feed)


def publish_dashboard_datasets(spark, root: str, base: str | None = None) -> DataFrame:
    """Publish the flagship, KPI and trend datasets as Parquet and CSV, verified by reading them back."""
    enable_checkpoints(spark)
    base = base or work_dir(spark, "dashboard_datasets")
    datasets = {"revenue_by_territory_fiscal_year": dashboard.revenue_by_territory_fiscal_year(spark, root),
                "kpi_summary": dashboard.kpi_summary(spark, root),
                "trend": dashboard.trend(spark, root)}
    rows = []
    for name, df in datasets.items():
        for fmt, n in sinks.export_dataset(df, f"{base}/{name}"):
            rows.append((name, fmt, n))
    return spark.createDataFrame(rows, "dataset string, format string, row_count bigint")



def _publish_count_sql(name: str, sql: str) -> str:
    return (f"SELECT '{name}' AS dataset, f.format, (SELECT count(*) FROM ({sql})) AS row_count "
            "FROM (VALUES ('parquet'), ('csv')) f(format)")


# The publish report: each dataset's row count, once per format.
PUBLISH_DASHBOARD_DATASETS_SQL = " UNION ALL ".join([
    _publish_count_sql("revenue_by_territory_fiscal_year", dashboard.REVENUE_BY_TERRITORY_FISCAL_YEAR_SQL),
    _publish_count_sql("kpi_summary", dashboard.KPI_SUMMARY_SQL),
    _publish_count_sql("trend", dashboard.TREND_SQL)])
