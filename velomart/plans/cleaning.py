"""Cleaning jobs for customers and orders, and the before/after quality comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.functions import digits, is_blank, squish
from velomart.operators import clean, sinks
from velomart.operators.clean import Repair
from velomart.session import work_dir
from velomart.sources import RawTables

# Ship method spellings (trimmed, lower-cased) and their standard value.
SHIP_METHOD_MAP = {
    "ground": "Ground",
    "express air": "Express Air",
    "freight": "Freight",
    "frieght": "Freight",
    "pickup": "Pickup",
    "overnight": "Overnight",
}

LAST_VALID_BIRTH = "2025-06-30"
FIRST_VALID_BIRTH = "1910-01-01"
PLACEHOLDER_BIRTH = "1900-01-01"


def _trim(c):
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"(?U)^\s+|\s+$", "")


def normalize_customer_text(spark, root: str) -> DataFrame:
    """Customer names, store, email and gender trimmed, collapsed, cased and with null tokens made NULL."""
    t = RawTables(spark, root)
    cols = ["first_name", "last_name", "store_name", "email", "gender"]
    df = t.customer_account.select("customer_id", *cols)
    return clean.normalize_text(df, cols, lower=["email"], upper=["gender"])


_SQUISH = "regexp_replace(regexp_replace({c}, '^[\\s\\x{{a0}}]+|[\\s\\x{{a0}}]+$', '', 'g'), '[\\s\\x{{a0}}]+', ' ', 'g')"
NORMALIZE_TEXT_SQL = "SELECT customer_id, " + ", ".join(
    f"CASE WHEN {_SQUISH.format(c=c)} = '' OR upper({_SQUISH.format(c=c)}) IN ('N/A', 'NULL', '-') THEN NULL "
    f"ELSE {'lower' if c == 'email' else 'upper' if c == 'gender' else ''}({_SQUISH.format(c=c)}) END AS {c}"
    for c in ["first_name", "last_name", "store_name", "email", "gender"]) + " FROM customer_account"


def ship_method_mapping(spark) -> DataFrame:
    return spark.createDataFrame(sorted(SHIP_METHOD_MAP.items()), "_key string, standard_value string")


def standardize_ship_methods(spark, root: str) -> DataFrame:
    """Each distinct stored ship method, its standard value, whether it mapped, and its row count."""
    t = RawTables(spark, root)
    counts = t.order_header.groupBy(F.col("ship_method").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
    out = clean.standardize_values(counts, "raw_value", ship_method_mapping(spark), F.lower(_trim("raw_value")))
    return out.select("raw_value", "standard_value", "mapped", "rows")


STANDARDIZE_VALUES_SQL = """
WITH m(k, v) AS (VALUES ('ground', 'Ground'), ('express air', 'Express Air'), ('freight', 'Freight'),
                        ('frieght', 'Freight'), ('pickup', 'Pickup'), ('overnight', 'Overnight')),
c AS (SELECT ship_method AS raw_value, count(*) AS rows FROM order_header GROUP BY 1)
SELECT c.raw_value, COALESCE(m.v, c.raw_value) AS standard_value, m.v IS NOT NULL AS mapped, c.rows
FROM c LEFT JOIN m ON m.k = lower(trim(c.raw_value))
"""


def impute_income(spark, root: str) -> DataFrame:
    """Missing income bands of individual customers filled with their territory's most common band."""
    t = RawTables(spark, root)
    df = (t.distinct("customer_account").filter(F.col("customer_type") == "I")
          .select("customer_id", "territory_id", "yearly_income"))
    return clean.impute_mode(df, "yearly_income", ["territory_id"]).select(
        "customer_id", "territory_id", "yearly_income", "imputed")


IMPUTE_MISSING_SQL = """
WITH c AS (SELECT DISTINCT customer_id, territory_id, yearly_income FROM (SELECT DISTINCT * FROM customer_account) WHERE customer_type = 'I'),
g AS (SELECT territory_id, yearly_income AS mode FROM (SELECT territory_id, yearly_income, count(*) AS n FROM c WHERE yearly_income IS NOT NULL GROUP BY ALL)
      QUALIFY row_number() OVER (PARTITION BY territory_id ORDER BY n DESC, yearly_income) = 1),
o AS (SELECT yearly_income AS mode FROM c WHERE yearly_income IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT c.customer_id, c.territory_id, COALESCE(c.yearly_income, g.mode, (SELECT mode FROM o)) AS yearly_income,
       c.yearly_income IS NULL AS imputed
FROM c LEFT JOIN g ON g.territory_id IS NOT DISTINCT FROM c.territory_id
"""


def cap_amounts_due(spark, root: str) -> DataFrame:
    """Order amounts due clamped to their territory's 1st and 99th percentiles."""
    t = RawTables(spark, root)
    df = t.distinct("order_header").select("order_id", "revision", "territory_id", "total_due")
    out = clean.cap_to_quantiles(df, "total_due", ["territory_id"], 0.01, 0.99)
    return out.select("order_id", "revision", "territory_id", "total_due", "total_due_capped", "capped")


CAP_OUTLIERS_SQL = """
WITH h AS (SELECT DISTINCT order_id, revision, territory_id, total_due FROM (SELECT DISTINCT * FROM order_header)),
q AS (SELECT territory_id, quantile_cont(total_due, 0.01) AS lo, quantile_cont(total_due, 0.99) AS hi FROM h GROUP BY 1)
SELECT h.order_id, h.revision, h.territory_id, h.total_due,
       CASE WHEN h.total_due < q.lo THEN q.lo WHEN h.total_due > q.hi THEN q.hi ELSE h.total_due END AS total_due_capped,
       COALESCE(h.total_due < q.lo OR h.total_due > q.hi, false) AS capped
FROM h LEFT JOIN q ON q.territory_id IS NOT DISTINCT FROM h.territory_id
"""


def customer_repairs(territory_ids: DataFrame) -> tuple[list[Repair], DataFrame]:
    """The ordered customer repair rules; the frame must carry ``_known_territory``."""
    g = F.upper(_trim("gender"))
    day = F.to_date("birth_date")
    null_ts = F.lit(None).cast("timestamp_ntz")
    rules = [
        Repair("placeholder_birth", "birth_date", day == F.lit(PLACEHOLDER_BIRTH).cast("date"), null_ts),
        Repair("future_birth", "birth_date", day > F.lit(LAST_VALID_BIRTH).cast("date"), null_ts),
        Repair("unknown_territory", "territory_id",
               F.col("territory_id").isNotNull() & F.col("_known_territory").isNull(), F.lit(None).cast("int")),
        Repair("gender_case", "gender", g.isin("M", "F") & (g != F.col("gender")), g),
        Repair("gender_unknown", "gender", g == "U", F.lit(None).cast("string")),
    ]
    return rules, territory_ids


def repair_customers(spark, root: str) -> DataFrame:
    """Customer rows after the ordered repair rules, with the list of applied rules."""
    t = RawTables(spark, root)
    known = t.territory.select(F.col("territory_id").alias("_tid"), F.lit(True).alias("_known_territory"))
    df = (t.distinct("customer_account").select("customer_id", "birth_date", "territory_id", "gender")
          .join(known, F.col("territory_id") == F.col("_tid"), "left"))
    rules, _ = customer_repairs(known)
    return clean.apply_repairs(df, rules).select("customer_id", "birth_date", "territory_id", "gender", "fixes")


def clean_customers(t: RawTables) -> DataFrame:
    """Customer accounts after cleaning: repeats removed, text tidied, codes and references repaired."""
    ca = t.distinct("customer_account")
    text_cols = [f.name for f in ca.schema.fields if f.dataType.simpleString() == "string"]
    tidy = {c: F.when(squish(c) != "", squish(c)) for c in text_cols}
    ca = ca.withColumns(tidy)
    g = F.upper(F.col("gender"))
    known = t.territory.select(F.col("territory_id").alias("_tid"))
    lo, hi = F.lit(FIRST_VALID_BIRTH).cast("date"), F.lit(LAST_VALID_BIRTH).cast("date")
    ca = ca.join(known, F.col("territory_id") == F.col("_tid"), "left")
    return ca.withColumns({
        "gender": F.when(g != "U", g),
        "territory_id": F.when(F.col("_tid").isNotNull(), F.col("territory_id")),
        "birth_date": F.when(F.to_date("birth_date").between(lo, hi), F.col("birth_date")),
    }).drop("_tid")


def customer_rule_counts(ca: DataFrame, territory: DataFrame) -> DataFrame:
    """checked and failed of the customer rules on one version of the customer table."""
    known = territory.select(F.col("territory_id").alias("_tid"), F.lit(True).alias("_ok"))
    df = ca.join(known, F.col("territory_id") == F.col("_tid"), "left")
    one = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("ids"),
        F.count_if(F.col("customer_id").isNull()).alias("null_ids"),
        F.count_if(is_blank("email")).alias("email_missing"),
        F.count_if(F.col("territory_id").isNull()).alias("territory_missing"),
        F.count(F.col("gender")).alias("gender_checked"),
        F.count_if(~F.col("gender").isin("M", "F")).alias("gender_failed"),
        F.count(F.col("territory_id")).alias("ref_checked"),
        F.count_if(F.col("territory_id").isNotNull() & F.col("_ok").isNull()).alias("ref_failed"))
    surplus = F.col("rows") - F.col("ids") - F.when(F.col("null_ids") > 0, 1).otherwise(0)
    rows = [("customer_repeat", F.col("rows"), surplus),
            ("email_missing", F.col("rows"), F.col("email_missing")),
            ("territory_missing", F.col("rows"), F.col("territory_missing")),
            ("gender_code", F.col("gender_checked"), F.col("gender_failed")),
            ("territory_ref", F.col("ref_checked"), F.col("ref_failed"))]
    return one.select(F.inline(F.array(*[F.struct(F.lit(n).alias("rule"), c.cast("long").alias("checked"),
                                                  f.cast("long").alias("failed")) for n, c, f in rows])))


def _rate(checked: str, failed: str):
    return F.when(F.col(checked) > 0, 1 - F.col(failed) / F.col(checked))


def quality_delta(spark, root: str) -> DataFrame:
    """Customer rule failures before and after cleaning, per rule."""
    t = RawTables(spark, root)
    before = customer_rule_counts(t.customer_account, t.territory)
    after = customer_rule_counts(clean_customers(t), t.territory)
    b = before.select("rule", F.col("checked").alias("checked_before"), F.col("failed").alias("failed_before"))
    a = after.select("rule", F.col("checked").alias("checked_after"), F.col("failed").alias("failed_after"))
    return b.join(a, "rule", "full_outer").select(
        "rule", "checked_before", "failed_before", _rate("checked_before", "failed_before").alias("pass_rate_before"),
        "checked_after", "failed_after", _rate("checked_after", "failed_after").alias("pass_rate_after"),
        (F.col("failed_after") - F.col("failed_before")).alias("change"))


def audit_order_changes(spark, root: str) -> DataFrame:
    """Every header field that changed between consecutive revisions of an order, old and new value as text."""
    t = RawTables(spark, root)
    cols = ["customer_id", "sales_person_id", "territory_id", "online_order", "status", "order_date", "due_date",
            "ship_date", "ship_method", "currency_code", "subtotal", "tax_amt", "freight", "total_due", "comment"]
    df = t.distinct("order_header").select("order_id", "revision", *cols)
    return clean.field_changes(df, ["order_id"], "revision", cols)


_TIDY = "NULLIF(regexp_replace(regexp_replace({c}, '^[\\s\\x{{a0}}]+|[\\s\\x{{a0}}]+$', '', 'g'), '[\\s\\x{{a0}}]+', ' ', 'g'), '')"
QUALITY_DELTA_SQL = """
WITH b AS (SELECT * FROM customer_account),
d AS (SELECT DISTINCT * FROM customer_account),
a AS (SELECT customer_id, """ + _TIDY.format(c="email") + """ AS email,
             CASE WHEN upper(""" + _TIDY.format(c="gender") + """) = 'U' THEN NULL ELSE upper(""" + _TIDY.format(c="gender") + """) END AS gender,
             CASE WHEN territory_id IN (SELECT territory_id FROM territory) THEN territory_id END AS territory_id
      FROM d),
r(v, rule, checked, failed) AS (
  SELECT 'before', 'customer_repeat', count(*), count(*) - count(DISTINCT customer_id) FROM b
  UNION ALL SELECT 'before', 'email_missing', count(*), count(*) FILTER (WHERE email IS NULL OR regexp_replace(email, '[\\s\\x{a0}]', '', 'g') = '') FROM b
  UNION ALL SELECT 'before', 'territory_missing', count(*), count(*) FILTER (WHERE territory_id IS NULL) FROM b
  UNION ALL SELECT 'before', 'gender_code', count(gender), count(*) FILTER (WHERE gender NOT IN ('M', 'F')) FROM b
  UNION ALL SELECT 'before', 'territory_ref', count(territory_id), count(*) FILTER (WHERE territory_id NOT IN (SELECT territory_id FROM territory)) FROM b
  UNION ALL SELECT 'after', 'customer_repeat', count(*), count(*) - count(DISTINCT customer_id) FROM a
  UNION ALL SELECT 'after', 'email_missing', count(*), count(*) FILTER (WHERE email IS NULL OR regexp_replace(email, '[\\s\\x{a0}]', '', 'g') = '') FROM a
  UNION ALL SELECT 'after', 'territory_missing', count(*), count(*) FILTER (WHERE territory_id IS NULL) FROM a
  UNION ALL SELECT 'after', 'gender_code', count(gender), count(*) FILTER (WHERE gender NOT IN ('M', 'F')) FROM a
  UNION ALL SELECT 'after', 'territory_ref', count(territory_id), count(*) FILTER (WHERE territory_id NOT IN (SELECT territory_id FROM territory)) FROM a)
SELECT x.rule, x.checked AS checked_before, x.failed AS failed_before,
       1 - x.failed::DOUBLE / NULLIF(x.checked, 0) AS pass_rate_before,
       y.checked AS checked_after, y.failed AS failed_after, 1 - y.failed::DOUBLE / NULLIF(y.checked, 0) AS pass_rate_after,
       y.failed - x.failed AS change
FROM r x JOIN r y ON x.rule = y.rule AND x.v = 'before' AND y.v = 'after'
"""


REPAIR_VALUES_SQL = """
WITH c AS (SELECT DISTINCT * FROM customer_account),
k AS (SELECT c.*, t.territory_id IS NOT NULL AS known, upper(trim(c.gender)) AS g FROM c LEFT JOIN territory t USING (territory_id)),
f AS (SELECT *,
        CASE WHEN CAST(birth_date AS DATE) = DATE '1900-01-01' THEN 'placeholder_birth'
             WHEN CAST(birth_date AS DATE) > DATE '2025-06-30' THEN 'future_birth' END AS fb,
        CASE WHEN territory_id IS NOT NULL AND NOT known THEN 'unknown_territory' END AS ft,
        CASE WHEN g IN ('M', 'F') AND g <> gender THEN 'gender_case' WHEN g = 'U' THEN 'gender_unknown' END AS fg
      FROM k)
SELECT customer_id, CASE WHEN fb IS NULL THEN birth_date END AS birth_date,
       CASE WHEN ft IS NULL THEN territory_id END AS territory_id,
       CASE WHEN fg = 'gender_case' THEN g WHEN fg = 'gender_unknown' THEN NULL ELSE gender END AS gender,
       list_filter([fb, ft, fg], lambda x: x IS NOT NULL) AS fixes
FROM f
"""


def cleaned_customer_table(spark, root: str, base: str | None = None) -> DataFrame:
    """The customer table after all cleaning steps, one row per customer, published under ``base`` and read back.

    Names, email and gender are normalised, impossible birth dates and unknown territories
    removed, phones reduced to digits, and missing income bands of individuals filled from
    the territory as stored.
    """
    t = RawTables(spark, root)
    stored = t.distinct("customer_account")
    individual = F.col("customer_type") == "I"
    filled = clean.impute_mode(stored.filter(individual), "yearly_income", ["territory_id"], "income_imputed").unionByName(
        stored.filter(~individual).withColumn("income_imputed", F.lit(False)))
    tidy = clean.normalize_text(filled, ["first_name", "last_name", "store_name", "email", "gender"], lower=["email"], upper=["gender"])
    known = t.territory.select(F.col("territory_id").alias("_tid"), F.lit(True).alias("_known_territory"))
    rules, _ = customer_repairs(known)
    repaired = clean.apply_repairs(tidy.join(known, F.col("territory_id") == F.col("_tid"), "left"), rules)
    phone = digits("phone")
    phone = F.when((F.length(phone) == 11) & phone.startswith("1"), F.substring(phone, 2, 10)).otherwise(phone)
    out = repaired.withColumn("phone", F.when(phone != "", phone)).select(
        "customer_id", "account_number", "customer_type", "first_name", "last_name", "store_name", "email", "phone",
        "territory_id", "birth_date", "gender", "yearly_income", "income_imputed")
    base = base or work_dir(spark, "customers")
    sinks.publish_version(out, base)
    return sinks.read_current(spark, base)


CLEANED_CUSTOMER_TABLE_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, account_number, customer_type, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM customer_account),
n AS (SELECT DISTINCT * FROM ({NORMALIZE_TEXT_SQL})), i AS ({IMPUTE_MISSING_SQL}), r AS ({REPAIR_VALUES_SQL}),
s AS (SELECT DISTINCT customer_id, yearly_income FROM customer_account WHERE customer_type <> 'I')
SELECT a.customer_id, a.account_number, a.customer_type, n.first_name, n.last_name, n.store_name, n.email,
       NULLIF(CASE WHEN length(a.d) = 11 AND a.d LIKE '1%' THEN substr(a.d, 2) ELSE a.d END, '') AS phone,
       r.territory_id, r.birth_date, CASE WHEN n.gender <> 'U' THEN n.gender END AS gender,
       COALESCE(i.yearly_income, s.yearly_income) AS yearly_income, COALESCE(i.imputed, false) AS income_imputed
FROM a JOIN n USING (customer_id) JOIN r USING (customer_id) LEFT JOIN i USING (customer_id) LEFT JOIN s USING (customer_id)
"""
