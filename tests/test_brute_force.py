"""Queries without a SQL statement, checked against plain-Python brute force or stated bounds."""

import math
import re

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from velomart.plans import cleaning, customers, dashboard, exploration, feed, mart
from velomart.sources import feed as fd


def _table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pandas()


def _distinct(df):
    return df.astype(object).where(df.notna(), None).drop_duplicates()


# -- identity resolution and golden records ---------------------------------------------------

def _email_key(v):
    if v is None:
        return None
    k = v.strip().lower()
    return k or None


def _phone_key(v):
    if v is None:
        return None
    d = re.sub(r"[^0-9]", "", v)
    if len(d) == 11 and d.startswith("1"):
        d = d[1:]
    return d if len(d) == 10 else None


def _clusters(acc):
    parent = {c: c for c in acc["customer_id"]}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for cid, email, phone in zip(acc["customer_id"], acc["email"], acc["phone"]):
        for key in (("e", _email_key(email)), ("p", _phone_key(phone))):
            if key[1] is None:
                continue
            if key in owner:
                a, b = find(owner[key]), find(cid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[key] = cid
    members = {}
    for c in parent:
        members.setdefault(find(c), []).append(c)
    return {c: (min(m), len(m)) for m in members.values() for c in m}


def test_identity_resolution_matches_union_find(spark, root):
    acc = _distinct(_table(root, "customer_account")).drop_duplicates("customer_id")
    expected = _clusters(acc)
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in customers.customer_identity_resolution(spark, root).collect()}
    assert got == expected


def test_golden_record_matches_brute_force(spark, root):
    acc = _distinct(_table(root, "customer_account")).drop_duplicates("customer_id")
    clusters = _clusters(acc)
    acc["cluster_id"] = [clusters[c][0] for c in acc["customer_id"]]
    acc = acc.sort_values(["modified_at", "customer_id"], ascending=[False, True])
    expected = {}
    for cid, g in acc.groupby("cluster_id"):
        rec = {"survivor_id": g["customer_id"].iloc[0], "account_count": len(g)}
        for col in ["first_name", "last_name", "email", "phone", "territory_id", "birth_date", "yearly_income"]:
            vals = [v for v in g[col] if v is not None and not (isinstance(v, float) and math.isnan(v))
                    and not (isinstance(v, str) and "".join(v.split()) == "")]
            rec[col] = vals[0] if vals else None
        expected[cid] = rec
    got = customers.customer_golden_record(spark, root).toPandas()
    assert len(got) == len(expected)
    for r in got.itertuples():
        e = expected[r.cluster_id]
        assert r.survivor_id == e["survivor_id"] and r.account_count == e["account_count"]
        for col in ["first_name", "last_name", "email", "phone", "yearly_income"]:
            assert getattr(r, col) == e[col], (r.cluster_id, col)


# -- reseller feed ------------------------------------------------------------------------------

def _parse_feed(root):
    import csv
    files = _table(root, "feed_file").drop_duplicates(["file_name", "content"])
    acc = set(_table(root, "customer_account")["account_number"])
    prod = set(_table(root, "product")["product_number"])
    accepted, rejected = {}, {}
    for name, content in zip(files["file_name"], files["content"]):
        text = content[1:] if content.startswith("\ufeff") else content
        records = []
        buf, quoted = "", False
        for ch in text:
            if ch == '"':
                quoted = not quoted
            if ch == "\n" and not quoted:
                records.append(buf[:-1] if buf.endswith("\r") else buf)
                buf = ""
            else:
                buf += ch
        if buf:
            records.append(buf[:-1] if buf.endswith("\r") else buf)
        records = [r for r in records if r != ""][1:]
        for no, raw in enumerate(records, start=1):
            fields = next(csv.reader([raw], delimiter=";", quotechar='"'))
            if len(fields) != 8:
                rejected[(name, no)] = ["field_count"]
                continue
            ref, date, account, product, qty, price, ccy, _note = fields
            bad = []
            if ref.strip() == "":
                bad.append("order_ref")
            ok_date = re.fullmatch(r"\d{4}-\d{2}-\d{2}", date) or re.fullmatch(r"\d{2}/\d{2}/\d{4}", date)
            if not ok_date:
                bad.append("order_date")
            try:
                q = int(qty.strip())
                if q < 1:
                    bad.append("qty")
            except ValueError:
                bad.append("qty")
            try:
                p = float(price.replace(",", "."))
                if not p > 0:
                    bad.append("unit_price")
            except ValueError:
                bad.append("unit_price")
            if ccy.strip().upper() not in fd.CURRENCIES:
                bad.append("currency")
            if account not in acc:
                bad.append("account")
            if product not in prod:
                bad.append("product")
            if bad:
                rejected[(name, no)] = sorted(bad)
            else:
                accepted[(name, no)] = ref
    return accepted, rejected


def test_feed_accepts_and_rejects_like_brute_force(spark, root):
    exp_acc, exp_rej = _parse_feed(root)
    got_acc = {(r.file_name, r.record_no): r.order_ref for r in feed.ingest_reseller_feed(spark, root).collect()}
    got_rej = {(r.file_name, r.record_no): list(r.reasons) for r in feed.reseller_feed_rejects(spark, root).collect()}
    assert got_acc == exp_acc
    assert got_rej == exp_rej


def test_feed_ingestion_loads_each_delivery_once(spark, root, tmp_path):
    base = str(tmp_path / "feed")
    first = feed.ingest_reseller_feed(spark, root, base).count()
    assert feed.ingest_feed(spark, root, base) is None          # a rerun finds nothing new
    assert feed.ingest_reseller_feed(spark, root, base).count() == first


# -- cleaning jobs ------------------------------------------------------------------------------

def test_repair_values_brute_force(spark, root):
    acc = _distinct(_table(root, "customer_account")).drop_duplicates("customer_id")
    territories = set(_table(root, "territory")["territory_id"])
    got = {r.customer_id: r for r in cleaning.repair_customers(spark, root).collect()}
    assert len(got) == len(acc)
    for row in acc.itertuples():
        fixes = []
        bd = row.birth_date
        if bd is not None and not pd.isna(bd) and bd.date().isoformat() == "1900-01-01":
            fixes.append("placeholder_birth")
        elif bd is not None and not pd.isna(bd) and bd.date().isoformat() > "2025-06-30":
            fixes.append("future_birth")
        tid = row.territory_id
        if tid is not None and not pd.isna(tid) and int(tid) not in territories:
            fixes.append("unknown_territory")
        g = row.gender
        if g is not None:
            gu = g.strip().upper()
            if gu in ("M", "F") and gu != g:
                fixes.append("gender_case")
            elif gu == "U":
                fixes.append("gender_unknown")
        assert list(got[row.customer_id].fixes) == fixes, row.customer_id


def test_change_audit_brute_force(spark, root):
    h = _distinct(_table(root, "order_header")).drop_duplicates(["order_id", "revision"])
    cols = ["customer_id", "sales_person_id", "territory_id", "online_order", "status", "order_date", "due_date",
            "ship_date", "ship_method", "currency_code", "subtotal", "tax_amt", "freight", "total_due", "comment"]
    by = {(r["order_id"], r["revision"]): r for r in h.to_dict("records")}
    expected = set()
    for (oid, rev), r in by.items():
        prev = by.get((oid, rev - 1))
        if prev is None:
            continue
        for c in cols:
            a, b = prev[c], r[c]
            same = (a is None and b is None) or (a is not None and b is not None and a == b)
            if not same:
                expected.add((oid, rev, c))
    got = {(r.order_id, r.revision, r.column_name) for r in cleaning.audit_order_changes(spark, root).collect()}
    assert got == expected


def test_quality_delta_removes_failures(spark, root):
    out = {r.rule: r for r in cleaning.quality_delta(spark, root).collect()}
    assert set(out) == {"customer_repeat", "email_missing", "territory_missing", "gender_code", "territory_ref"}
    assert out["customer_repeat"].failed_after == 0 and out["territory_ref"].failed_after == 0
    assert out["gender_code"].failed_after == 0
    acc = _table(root, "customer_account")
    assert out["customer_repeat"].checked_before == len(acc)
    assert out["customer_repeat"].failed_before == len(acc) - acc["customer_id"].nunique()
    for r in out.values():
        assert r.change == r.failed_after - r.failed_before


# -- approximate queries stay inside their stated bounds ------------------------------------------

def test_distinct_customers_within_five_percent(spark, root):
    from velomart.functions import month_start
    from velomart.plans.sales import sales_lines
    from velomart.sources import RawTables
    approx = dashboard.distinct_customers_approx(spark, root).toPandas()
    ex = (sales_lines(RawTables(spark, root)).groupBy("territory_id", month_start("order_date").alias("month"))
          .agg(F.count_distinct("customer_id").alias("exact")).toPandas())
    m = approx.merge(ex, on=["territory_id", "month"], how="outer")
    assert len(m) == len(approx) == len(ex)
    assert ((m["active_customers"] - m["exact"]).abs() <= 0.05 * m["exact"]).all()


def test_frequent_products_bounds(spark, root):
    lines = _table(root, "order_line")
    n = len(lines)
    counts = lines["product_id"].value_counts()
    got = {r.product_id: r.line_count for r in exploration.frequent_products_approx(spark, root).collect()}
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(c - counts[p]) <= 0.001 * n for p, c in got.items())


def test_column_profile_approx_against_exact(spark, root):
    exact = {(r.table_name, r.column_name): r for r in exploration.column_profile(spark, root).collect()}
    for r in exploration.column_profile_approx(spark, root).collect():
        e = exact[(r.table_name, r.column_name)]
        assert r.null_count == e.null_count and r.min_value == e.min_value and r.max_value == e.max_value
        assert abs(r.distinct_count - e.distinct_count) <= 0.05 * e.distinct_count


def test_column_profile_counts_match_pandas(spark, root):
    got = {(r.table_name, r.column_name): r for r in exploration.column_profile(spark, root).collect()}
    oh = _table(root, "order_header")
    for col in ["order_id", "ship_method", "currency_code", "territory_id", "comment"]:
        r = got[("order_header", col)]
        assert r.null_count == int(oh[col].isna().sum())
        assert r.distinct_count == int(oh[col].dropna().nunique())


def test_numeric_summary_approx_rank_bounds(spark, root):
    got = exploration.numeric_summary_approx(spark, root).toPandas()
    oh = _table(root, "order_header")
    for r in got.itertuples():
        grp = oh[(oh["territory_id"] == r.territory_id) | (oh["territory_id"].isna() & pd.isna(r.territory_id))]
        vals = sorted(grp[r.column_name].dropna())
        assert r.n == len(vals)
        assert math.isclose(r.mean, sum(vals) / len(vals), rel_tol=1e-9)
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - p * len(vals)) for k in ranks) <= 0.01 * len(vals) + 1


# -- mart -------------------------------------------------------------------------------------------

def test_validate_mart_passes_on_clean_build(spark, root):
    checks = {r.check_name: r for r in mart.validate_mart(spark, root).collect()}
    assert checks["fact_grain"].value == 0 and checks["row_count_vs_source"].value == 0
    assert abs(checks["net_vs_source"].value) <= 0.01


def test_refresh_replay_changes_nothing(spark, root, tmp_path):
    base = str(tmp_path / "mart")
    first = mart.refresh_sales_mart(spark, root, base)
    rows = {tuple(r) for r in first.collect()}
    again = mart.refresh_fact(spark, root, base, mart.REFRESH_FIRST_CUTOFF, mart.REFRESH_SECOND_CUTOFF)
    assert {tuple(r) for r in mart.read_fact(spark, again).select(*mart.FACT_COLUMNS).collect()} == rows


def test_published_datasets_read_back(spark, root, tmp_path):
    out = {(r.dataset, r.format): r.row_count for r in
           mart.publish_dashboard_datasets(spark, root, str(tmp_path / "pub")).collect()}
    n = dashboard.revenue_by_territory_fiscal_year(spark, root).count()
    assert out[("revenue_by_territory_fiscal_year", "csv")] == n
    assert out[("revenue_by_territory_fiscal_year", "parquet")] == n
    assert out[("trend", "csv")] == out[("trend", "parquet")] == 1461
    assert out[("kpi_summary", "csv")] == 1


def test_conformed_sources_keep_counts(spark, root):
    out = mart.conform_order_sources(spark, root)
    counts = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    assert counts["erp"] == mart.sales_fact(spark, root).count()
    assert counts["feed"] == feed.accepted_feed_records(spark, root).count()


def test_surrogate_keys_are_gap_free_and_stable(spark, root):
    keys = customers.customer_surrogate_keys(spark, root).toPandas()
    assert sorted(keys["customer_key"]) == list(range(1, len(keys) + 1))
    old = keys[~keys["is_new"]].sort_values("customer_id")
    assert list(old["customer_key"]) == list(range(1, len(old) + 1))
