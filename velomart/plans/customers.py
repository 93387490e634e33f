"""Customer dimension jobs: change history, current state, keys, identity resolution and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velomart.functions import email_key, month_start, phone_key
from velomart.operators import dimension as dim
from velomart.operators import partitions
from velomart.operators import quality as q
from velomart.operators.identity import connected_components, golden_records
from velomart.operators.ranking import quantile_score
from velomart.operators.sinks import publish_version, read_current
from velomart.operators.upserts import read_state, upsert_buckets
from velomart.plans.sales import current_headers, current_lines
from velomart.session import enable_checkpoints, work_dir
from velomart.sources import RawTables
from velomart.sources.tables import dedupe
from velomart.sources.schemas import columns_of

TRACKED = ["territory_id", "email", "yearly_income"]
AS_OF_DAY = "2025-06-30"          # recency is measured up to the end of the order history
NEW_MEMBERS_FROM = "2024-07-01"   # accounts created from this day are new to the key assignment
LAST_COHORT_MONTH = "2025-06-01"


def _snapshot(t: RawTables) -> DataFrame:
    return t.distinct("customer_account")


def _changes_after_creation(t: RawTables, upd: DataFrame | None = None) -> DataFrame:
    """Feed rows (default: all, exact repeats once) of known customers dated after the account was created."""
    created = _snapshot(t).select("customer_id", "created_at")
    upd = t.distinct("account_update") if upd is None else upd
    return (upd.join(created, "customer_id", "inner")
            .filter(F.col("changed_at") > F.col("created_at")).drop("created_at"))


def customer_history_frame(t: RawTables) -> DataFrame:
    """Type 2 history of territory, email and income band from the snapshot and the change feed."""
    snap = _snapshot(t).select("customer_id", F.col("created_at").alias("at"), *TRACKED)
    changes = _changes_after_creation(t)
    # among changes at the same instant only the highest seq counts
    last_at_instant = dim.latest_per_key(changes.select("customer_id", "changed_at", "seq", *TRACKED),
                                         ["customer_id", "changed_at"], ["seq"])
    events = snap.unionByName(last_at_instant.select("customer_id", F.col("changed_at").alias("at"), *TRACKED))
    return dim.type2_history(events, "customer_id", "at", TRACKED)


def customer_history(spark, root: str, target: str | None = None) -> DataFrame:
    """Build the customer history, publish it as a new table version and return the stored rows.

    Rebuilt from the snapshot and the whole feed, so a rerun with the same feed publishes
    the same rows; readers switch to a version only once it is complete.
    """
    hist = customer_history_frame(RawTables(spark, root))
    target = target or work_dir(spark, "customer_history")
    publish_version(hist, target)
    return read_current(spark, target)


CUSTOMER_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT * FROM customer_account),
u AS (SELECT DISTINCT * FROM account_update),
ch AS (SELECT u.customer_id, u.changed_at AS vf, u.territory_id, u.email, u.yearly_income
       FROM u JOIN s ON s.customer_id = u.customer_id WHERE u.changed_at > s.created_at
       QUALIFY row_number() OVER (PARTITION BY u.customer_id, u.changed_at ORDER BY u.seq DESC) = 1),
ev AS (SELECT customer_id, created_at AS vf, territory_id, email, yearly_income FROM s UNION ALL SELECT * FROM ch),
lagged AS (SELECT *, lag(territory_id) OVER w AS pt, lag(email) OVER w AS pe, lag(yearly_income) OVER w AS pi,
                  row_number() OVER w AS rn FROM ev WINDOW w AS (PARTITION BY customer_id ORDER BY vf)),
v AS (SELECT * FROM lagged WHERE rn = 1 OR territory_id IS DISTINCT FROM pt OR email IS DISTINCT FROM pe
                                 OR yearly_income IS DISTINCT FROM pi)
SELECT customer_id, vf AS valid_from, lead(vf) OVER (PARTITION BY customer_id ORDER BY vf) AS valid_to,
       territory_id, email, yearly_income,
       lead(vf) OVER (PARTITION BY customer_id ORDER BY vf) IS NULL AS is_current
FROM v
"""


CUSTOMER_HISTORY_AS_OF_SQL = CUSTOMER_HISTORY_SQL.replace(
    "SELECT DISTINCT * FROM account_update", "SELECT DISTINCT * FROM account_update WHERE received_at <= TIMESTAMP '{}'")

HISTORY_SCHEMA = columns_of("customer_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, territory_id int, email string, "
                            "yearly_income string, is_current boolean, seq bigint, is_version boolean")
HISTORY_FIRST_CUTOFF = "2024-12-31 00:00:00"
HISTORY_SECOND_CUTOFF = "2025-03-31 00:00:00"


def splice_customer_history(spark, root: str, target: str, until: str, width: int = 1_000_000) -> None:
    """Bring the stored customer history under ``target`` up to the changes received until ``until``.

    Only changes received since the stored watermark are read from the feed, and only the ranges of ``width`` customer ids that they
    touch are written; late changes land in their place.  The first run builds the history of all customers.
    The new rows and the watermark are published together, so a stop at any point loses nothing, and a repeated run changes nothing.
    """
    t, state = RawTables(spark, root), partitions.published(spark, target)
    received = F.col("received_at") <= F.lit(until).cast("timestamp_ntz")
    if state:
        received &= F.col("received_at") > F.lit(state.notes["until"]).cast("timestamp_ntz")
    events = _changes_after_creation(t, t.account_update.filter(received)).select("customer_id", F.col("changed_at").alias("valid_from"), "seq", *TRACKED)
    if state is None:
        events = events.unionByName(_snapshot(t).select(
            "customer_id", F.col("created_at").alias("valid_from"), F.lit(-1).cast("bigint").alias("seq"), *TRACKED))
    elif until <= state.notes["until"]:
        return
    absent = [F.lit(None).cast(f.dataType).alias(f.name) for f in HISTORY_SCHEMA if f.name not in events.columns]
    upsert_buckets(events.select("*", *absent).select(*HISTORY_SCHEMA.names), target, "customer_id",
                   lambda rows: dim.spliceable_history(rows, "customer_id", "valid_from", "seq", TRACKED), width, until=until)


def customer_history_changes(spark, target: str, since: str) -> DataFrame:
    """Versions that the stored history gained, changed or lost since it reached the watermark ``since``."""
    states = partitions.changed(partitions.published_with(spark, target, until=since), partitions.published(spark, target))
    before, after = (read_state(spark, s, HISTORY_SCHEMA).filter("is_version").drop("seq", "is_version") for s in states)
    return dim.history_changes(before, after, "customer_id", "valid_from")


def refresh_customer_history(spark, root: str, target: str | None = None, first: str = HISTORY_FIRST_CUTOFF,
                             second: str = HISTORY_SECOND_CUTOFF) -> DataFrame:
    """Store the history as of the first cutoff, splice in what arrived up to the second, and report the versions that differ."""
    enable_checkpoints(spark)
    target = target or work_dir(spark, "customer_history_refresh")
    splice_customer_history(spark, root, target, first)
    splice_customer_history(spark, root, target, second)
    return customer_history_changes(spark, target, first)


REFRESH_CUSTOMER_HISTORY_SQL = """
WITH old AS (FROM (""" + CUSTOMER_HISTORY_AS_OF_SQL.format(HISTORY_FIRST_CUTOFF) + """)),
new AS (FROM (""" + CUSTOMER_HISTORY_AS_OF_SQL.format(HISTORY_SECOND_CUTOFF) + """))
SELECT customer_id, valid_from, CASE WHEN o.is_current IS NULL THEN 'added' WHEN n.is_current IS NULL THEN 'removed' ELSE 'changed' END AS action,
       CASE WHEN n.is_current IS NULL THEN o.valid_to ELSE n.valid_to END AS valid_to,
       CASE WHEN n.is_current IS NULL THEN o.territory_id ELSE n.territory_id END AS territory_id,
       CASE WHEN n.is_current IS NULL THEN o.email ELSE n.email END AS email,
       CASE WHEN n.is_current IS NULL THEN o.yearly_income ELSE n.yearly_income END AS yearly_income,
       coalesce(n.is_current, o.is_current) AS is_current
FROM old o FULL JOIN new n USING (customer_id, valid_from)
WHERE (o.is_current, o.valid_to, o.territory_id, o.email, o.yearly_income)
      IS DISTINCT FROM (n.is_current, n.valid_to, n.territory_id, n.email, n.yearly_income)
"""


def customer_upsert_frame(t: RawTables) -> DataFrame:
    """Type 1 customer dimension: snapshot overwritten by each customer's latest change.

    Both tables are dealt into partitions that follow the rows of the two, so a task's memory does not grow with them.
    """
    rows = t.customer_account.count() + t.account_update.count()
    accounts = dedupe(q.dealt(t.customer_account, rows, "customer_id"), "customer_account")
    snap = accounts.select("customer_id", "account_number", "customer_type", *TRACKED, F.col("modified_at").alias("updated_at"))
    created = accounts.select("customer_id", "created_at")
    upd = dedupe(q.dealt(t.account_update, rows, "update_id"), "account_update").join(created, "customer_id", "left")
    relevant = upd.filter(F.col("created_at").isNull() | (F.col("changed_at") > F.col("created_at")))
    return dim.type1_upsert(snap, relevant, "customer_id", ["changed_at", "seq"], TRACKED, "updated_at")


def customer_upsert(spark, root: str, target: str | None = None) -> DataFrame:
    """Rewrite the type 1 customer dimension table and return its rows.

    The new version is written beside the old one and becomes current only once
    complete (see :func:`velomart.operators.sinks.publish_version`).
    """
    target = target or work_dir(spark, "customer_dim")
    df = customer_upsert_frame(RawTables(spark, root))
    publish_version(df, target)
    return read_current(spark, target)


CUSTOMER_UPSERT_SQL = """
WITH s AS (SELECT DISTINCT * FROM customer_account),
u AS (SELECT DISTINCT u.* FROM account_update u LEFT JOIN s ON s.customer_id = u.customer_id
      WHERE s.customer_id IS NULL OR u.changed_at > s.created_at),
l AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, seq DESC) = 1)
SELECT COALESCE(s.customer_id, l.customer_id) AS customer_id, s.account_number, s.customer_type,
       CASE WHEN l.customer_id IS NOT NULL THEN l.territory_id ELSE s.territory_id END AS territory_id,
       CASE WHEN l.customer_id IS NOT NULL THEN l.email ELSE s.email END AS email,
       CASE WHEN l.customer_id IS NOT NULL THEN l.yearly_income ELSE s.yearly_income END AS yearly_income,
       CASE WHEN l.customer_id IS NOT NULL THEN l.changed_at ELSE s.modified_at END AS updated_at
FROM s FULL OUTER JOIN l ON l.customer_id = s.customer_id
"""


def orders_with_customer_version(spark, root: str) -> DataFrame:
    """Each order (current version) with the customer version valid at its order date."""
    t = RawTables(spark, root)
    orders = current_headers(t.order_header, ["customer_id", "order_date"]).select("order_id", "customer_id", "order_date")
    hist = customer_history_frame(t).select("customer_id", "valid_from", "valid_to",
                                            F.col("territory_id").alias("territory_at_order"),
                                            F.col("yearly_income").alias("income_at_order"))
    j = dim.lookup_as_of(orders, hist, "customer_id", "order_date")
    return j.select("order_id", "customer_id", "order_date", F.col("valid_from").alias("version_from"),
                    "territory_at_order", "income_at_order", F.col("valid_from").isNotNull().alias("matched"))


LOOKUP_AS_OF_SQL = "WITH hist AS (" + CUSTOMER_HISTORY_SQL.replace("\n", "\n  ") + """),
o AS (SELECT order_id, customer_id, order_date FROM (SELECT DISTINCT * FROM order_header)
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1)
SELECT o.order_id, o.customer_id, o.order_date, h.valid_from AS version_from, h.territory_id AS territory_at_order,
       h.yearly_income AS income_at_order, h.valid_from IS NOT NULL AS matched
FROM o LEFT JOIN hist h ON h.customer_id = o.customer_id AND h.valid_from <= o.order_date
                       AND (h.valid_to IS NULL OR o.order_date < h.valid_to)
"""


def customer_surrogate_keys(spark, root: str, new_from: str = NEW_MEMBERS_FROM) -> DataFrame:
    """Surrogate keys: members created before ``new_from`` hold keys from an earlier assignment, new ones follow."""
    t = RawTables(spark, root)
    members = _snapshot(t).select("customer_id", "created_at")
    cut = F.lit(new_from).cast("timestamp_ntz")
    earlier = dim.assign_surrogate_keys(members.filter(F.col("created_at") < cut).select("customer_id"),
                                        "customer_id", key="customer_key")
    current = dim.assign_surrogate_keys(members.select("customer_id"), "customer_id",
                                        existing=earlier.select("customer_id", "customer_key"), key="customer_key")
    return current.select("customer_id", "customer_key", "is_new")


SURROGATE_KEYS_SQL = """
WITH c AS (SELECT customer_id, min(created_at) AS created_at FROM customer_account GROUP BY 1),
o AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS k FROM c WHERE created_at < TIMESTAMP '2024-07-01'),
n AS (SELECT customer_id, (SELECT count(*) FROM o) + row_number() OVER (ORDER BY customer_id) AS k FROM c WHERE created_at >= TIMESTAMP '2024-07-01')
SELECT customer_id, k AS customer_key, false AS is_new FROM o UNION ALL SELECT customer_id, k, true FROM n
"""


def account_match_keys(t: RawTables) -> tuple[DataFrame, DataFrame]:
    """Accounts (one row per customer_id) and their match keys: normalised email and ten-digit phone."""
    acc = _snapshot(t)
    edges = acc.select("customer_id", F.explode(F.array(
        F.concat(F.lit("e:"), email_key("email")), F.concat(F.lit("p:"), phone_key("phone")))).alias("key"))
    return acc, edges


def customer_clusters(t: RawTables) -> DataFrame:
    acc, edges = account_match_keys(t)
    return connected_components(acc.select("customer_id"), edges, "customer_id", "key")


def customer_identity_resolution(spark, root: str) -> DataFrame:
    """Accounts grouped transitively through shared emails or phones; cluster id is the smallest member id."""
    clusters = customer_clusters(RawTables(spark, root))
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")


def customer_golden_record(spark, root: str) -> DataFrame:
    """One surviving record per customer cluster, filled from the cluster's other accounts."""
    t = RawTables(spark, root)
    clusters = customer_clusters(t)
    acc = _snapshot(t).join(clusters, "customer_id")
    order = F.struct(F.col("modified_at"), -F.col("customer_id"))
    attrs = ["first_name", "last_name", "email", "phone", "territory_id", "birth_date", "yearly_income"]
    return golden_records(acc, "cluster_id", order, "customer_id", attrs).select(
        "cluster_id", "survivor_id", "account_count", *attrs)


def customer_rfm_segments(spark, root: str, as_of: str = AS_OF_DAY) -> DataFrame:
    """Recency, frequency and monetary value per buying customer with quintile scores."""
    t = RawTables(spark, root)
    sl = current_lines(t.order_header, t.order_line)
    per = sl.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of).cast("date"), F.max(F.to_date("order_date"))).alias("recency_days"),
        F.count_distinct("order_id").alias("frequency"), F.sum("net").alias("monetary"))
    per = quantile_score(per, [F.col("recency_days").desc(), F.col("customer_id").asc()], "r_score")
    per = quantile_score(per, [F.col("frequency").asc(), F.col("customer_id").asc()], "f_score")
    per = quantile_score(per, [F.col("monetary").asc(), F.col("customer_id").asc()], "m_score")
    return per.select("customer_id", F.col("recency_days").cast("int"), "frequency", "monetary",
                      "r_score", "f_score", "m_score")


CUSTOMER_RFM_SEGMENTS_SQL_TAIL = """, c AS (
  SELECT customer_id, CAST(DATE '2025-06-30' - max(CAST(order_date AS DATE)) AS INTEGER) AS recency_days,
         count(DISTINCT order_id) AS frequency, sum(net) AS monetary FROM sl GROUP BY 1),
n AS (SELECT count(*) AS n FROM c)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1) / n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1) / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary, customer_id) - 1) / n) AS INTEGER) AS m_score
FROM c, n
"""


def customer_cohort_retention(spark, root: str, last_month: str = LAST_COHORT_MONTH) -> DataFrame:
    """Of the customers who first bought in a month, how many buy again in each later month."""
    t = RawTables(spark, root)
    sl = current_lines(t.order_header, t.order_line, header_columns=("customer_id", "status", "order_date"),
                       line_columns=("line_id",))
    active = sl.select("customer_id", month_start("order_date").alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (active.join(first, "customer_id")
              .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset"))
              .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers")))
    last = F.lit(last_month).cast("date")
    grid = sizes.withColumn("month_offset", F.explode(F.sequence(
        F.lit(0), F.greatest(F.lit(0), F.months_between(last, "cohort_month").cast("int")))))
    return (grid.join(counts, ["cohort_month", "month_offset"], "left")
            .fillna({"active_customers": 0})
            .select("cohort_month", "month_offset", "cohort_size", F.col("active_customers").cast("long"),
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


CUSTOMER_COHORT_RETENTION_SQL_TAIL = """, a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM sl),
f AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1),
g AS (SELECT s.*, o.range::INTEGER AS month_offset FROM s, range(0, datediff('month', s.cohort_month, DATE '2025-06-01') + 1) o),
c AS (SELECT f.cohort_month, datediff('month', f.cohort_month, a.month) AS month_offset, count(*) AS n
      FROM a JOIN f USING (customer_id) GROUP BY ALL)
SELECT g.cohort_month, g.month_offset, g.cohort_size, COALESCE(c.n, 0) AS active_customers,
       COALESCE(c.n, 0) / g.cohort_size AS retention
FROM g LEFT JOIN c USING (cohort_month, month_offset)
"""


def cohort_lifetime_value(spark, root: str, last_month: str = LAST_COHORT_MONTH) -> DataFrame:
    """Cumulative net revenue per cohort customer by month offset, next to cohort retention.

    Cohorts are as in :func:`customer_cohort_retention` (month of a customer's first sale).
    One row per cohort and month offset up to ``last_month``, every offset present:
    net_revenue is the cohort's net in that month (0 when none), cumulative_per_customer
    the running total from offset 0 divided by the cohort size.
    """
    t = RawTables(spark, root)
    sl = current_lines(t.order_header, t.order_line)
    month = month_start("order_date")
    per_customer = sl.groupBy("customer_id", month.alias("month")).agg(F.sum("net").alias("net"))
    months = q.dealt(per_customer.select("customer_id", "month"), t.order_line.count(), "customer_id")
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    by_offset = (per_customer.join(first, "customer_id")
                 .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset"),
                         "net")
                 .groupBy("cohort_month", "month_offset").agg(F.sum("net").alias("net_revenue")))
    last = F.lit(last_month).cast("date")
    grid = sizes.withColumn("month_offset", F.explode(F.sequence(
        F.lit(0), F.greatest(F.lit(0), F.months_between(last, "cohort_month").cast("int")))))
    full = grid.join(by_offset, ["cohort_month", "month_offset"], "left").fillna({"net_revenue": 0.0})
    running = Window.partitionBy("cohort_month").orderBy("month_offset").rowsBetween(Window.unboundedPreceding, 0)
    return full.select("cohort_month", "month_offset", "cohort_size", "net_revenue",
                       (F.sum("net_revenue").over(running) / F.col("cohort_size")).alias("cumulative_per_customer"))


COHORT_LIFETIME_VALUE_SQL_TAIL = """, a AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(net) AS net FROM sl GROUP BY ALL),
f AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1),
g AS (SELECT s.*, o.range::INTEGER AS month_offset FROM s, range(0, datediff('month', s.cohort_month, DATE '2025-06-01') + 1) o),
c AS (SELECT f.cohort_month, datediff('month', f.cohort_month, a.month) AS month_offset, sum(a.net) AS net
      FROM a JOIN f USING (customer_id) GROUP BY ALL),
j AS (SELECT g.cohort_month, g.month_offset, g.cohort_size, COALESCE(c.net, 0) AS net_revenue
      FROM g LEFT JOIN c USING (cohort_month, month_offset))
SELECT *, sum(net_revenue) OVER (PARTITION BY cohort_month ORDER BY month_offset) / cohort_size AS cumulative_per_customer
FROM j
"""
