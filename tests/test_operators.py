"""Generic operators on small frames built here, compared with brute force."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from velomart.operators import clean, quality
from velomart.operators.dimension import assign_surrogate_keys, latest_per_key, type2_history
from velomart.operators.hierarchy import ancestor_closure
from velomart.operators.identity import connected_components
from velomart.operators.ranking import exact_quantiles, pareto_classes, with_global_order


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("parts", [None, 1, 3, 8])
def test_global_order_does_not_depend_on_partitioning(spark, parts):
    rng = random.Random(7)
    rows = [(i, rng.choice([1.5, 2.0, None, -3.0])) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, v double").repartition(5)
    g = with_global_order(df, [F.col("k").desc()], sum_of="v", num_partitions=parts)
    got = sorted((r.k, r.position, r.running_sum) for r in g.df.collect())
    ordered = sorted(rows, key=lambda r: -r[0])
    run, expected = 0.0, []
    for pos, (k, v) in enumerate(ordered, 1):
        run += v or 0.0
        expected.append((k, pos, run))
    assert got == sorted(expected) and g.rows == 200


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(3)
    # one large group next to small ones, a NULL group, a single-value group and NULL values
    rows = [("big", rng.random() * 100) for _ in range(500)] + [("small", float(x)) for x in (5, 1, 3)]
    rows += [(None, 2.0), (None, 4.0), ("one", 9.0), ("small", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.99, 1.0]
    got = {r.g: [r[f"q{i}"] for i in range(len(probs))] for r in exact_quantiles(df, "v", ["g"], probs).collect()}
    for g in ("big", "small", None, "one"):
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g] == pytest.approx(list(np.quantile(vals, probs)), rel=1e-12)


def test_pareto_classes_keep_crossing_member_in_higher_class(spark):
    df = spark.createDataFrame([(1, 50.0), (2, 30.0), (3, 15.0), (4, 5.0), (5, 0.0)], "m int, v double")
    out = {r.m: (r.share, r.cum_share, r.abc_class) for r in pareto_classes(df, "m", "v").collect()}
    assert out[1] == (0.5, 0.5, "A") and out[2][2] == "A" and out[3][2] == "B" and out[4][2] == "C"
    assert out[3][1] == pytest.approx(0.95)


def test_near_duplicates_equal_brute_force(spark):
    names = ["Road Bike 44", "road  bike 44", "Road Bike 48", "Rood Bike 44x", "Mountain 500", "Mountan 500",
             "Ámbar", "Ambar", "A", "", "B", None, "Road-Bike 44", "Touring 1000", "Touring 3000"]
    rows = [(i, n, i % 2 if i < 12 else None) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "id int, name string, block int")
    got = {(r.id_a, r.id_b): r.distance for r in quality.near_duplicates(df, "id", "name", "block").collect()}
    norm = {i: " ".join(n.split()).lower() for i, n, _ in rows if n is not None}
    expected = {}
    for (i, a, ba), (j, b, bb) in itertools.combinations(rows, 2):
        if a is None or b is None or ba != bb:
            continue
        d = _levenshtein(norm[i], norm[j])
        if d <= 2:
            expected[(min(i, j), max(i, j))] = d
    assert got == expected


def test_near_duplicates_of_short_random_and_long_names(spark):
    rng = random.Random(2)
    names = ["".join(rng.choices("abc", k=rng.randint(0, 7))) for _ in range(120)]
    long = "".join(rng.choices("abcdefgh", k=500))
    names += [long, long[:100] + long[101:], long[1:] + "x", "xyz" + long[:499], long[::-1]]
    df = spark.createDataFrame([(i, n, 1) for i, n in enumerate(names)], "id int, name string, block int")
    for most in (1, 2):
        got = {(r.id_a, r.id_b): r.distance for r in quality.near_duplicates(df, "id", "name", "block", most).collect()}
        near = {(i, j): _levenshtein(a, b) for (i, a), (j, b) in itertools.combinations(enumerate(names), 2) if abs(len(a) - len(b)) <= most}
        assert got == {pair: d for pair, d in near.items() if d <= most}


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 501).selectExpr("id AS node", "id AS key").unionByName(
        spark.range(2, 501).selectExpr("id AS node", "id - 1 AS key"))
    rows = connected_components(spark.range(1, 502).toDF("node"), links).collect()
    assert {r["node"]: r["cluster_id"] for r in rows} == {**{n: 1 for n in range(1, 501)}, 501: 501}


def test_ancestors_of_a_deep_tree_and_of_a_cycle(spark):
    tree = spark.range(0, 1101).selectExpr("id", "IF(id = 0, NULL, id - 1) AS parent")
    closure = ancestor_closure(tree, "id", "parent")
    assert closure.count() == 1100 * 1101 // 2
    assert closure.filter("node = 1100 AND ancestor = 0").first()["distance"] == 1100
    with pytest.raises(ValueError, match="cycle"):
        ancestor_closure(spark.createDataFrame([(1, 3), (2, 1), (3, 2)], "id int, parent int"), "id", "parent")


def test_connected_components_chain_and_hub(spark):
    # a chain 1-2-3-4 through alternating keys, and a hub key shared by 10..19
    edges = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "c")] + [(n, "hub") for n in range(10, 20)]
    nodes = spark.createDataFrame([(n,) for n in [1, 2, 3, 4, 5] + list(range(10, 20))], "node long")
    out = {r.node: r.cluster_id for r in
           connected_components(nodes, spark.createDataFrame(edges, "node long, key string")).collect()}
    assert out == {**{n: 1 for n in (1, 2, 3, 4)}, 5: 5, **{n: 10 for n in range(10, 20)}}


def test_ancestor_closure(spark):
    parents = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 2), (5, None)], "n int, p int")
    got = {(r.node, r.ancestor, r.distance) for r in ancestor_closure(parents, "n", "p").collect()}
    assert got == {(2, 1, 1), (3, 2, 1), (4, 2, 1), (3, 1, 2), (4, 1, 2)}


def test_type2_history_merges_unchanged_versions(spark):
    import datetime as dt
    t = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    events = [(1, t[0], "a", None), (1, t[1], "a", None), (1, t[2], "b", None), (1, t[3], "b", "x"), (2, t[4], None, None)]
    df = spark.createDataFrame(events, "k int, at timestamp_ntz, x string, y string")
    got = [(r.k, r.valid_from, r.valid_to, r.x, r.y, r.is_current)
           for r in type2_history(df, "k", "at", ["x", "y"]).orderBy("k", "valid_from").collect()]
    assert got == [(1, t[0], t[2], "a", None, False), (1, t[2], t[3], "b", None, False), (1, t[3], None, "b", "x", True),
                   (2, t[4], None, None, None, True)]


def test_latest_per_key_and_surrogate_keys(spark):
    df = spark.createDataFrame([(1, 5, 1, "old"), (1, 5, 2, "new"), (2, 1, 1, "only")], "k int, at int, seq int, v string")
    assert {r.k: r.v for r in latest_per_key(df, "k", ["at", "seq"]).collect()} == {1: "new", 2: "only"}
    members = spark.createDataFrame([(i,) for i in [30, 10, 20, 40]], "id int")
    first = assign_surrogate_keys(members.filter("id < 35"), "id", key="sk")
    again = assign_surrogate_keys(members, "id", existing=first.select("id", "sk"), key="sk")
    assert {r.id: (r.sk, r.is_new) for r in again.collect()} == {10: (1, False), 20: (2, False), 30: (3, False),
                                                               40: (4, True)}


def test_impute_and_cap(spark):
    # overall counts tie (a: 2, b: 2), so the all-NULL group 2 takes the smaller value a
    rows = [(1, "a"), (1, "b"), (1, "b"), (1, None), (2, None), (None, "a"), (None, None)]
    df = spark.createDataFrame(rows, "g int, v string")
    out = [(r.g, r.v, r.imputed) for r in clean.impute_mode(df, "v", ["g"]).collect()]
    assert sorted(out, key=str) == sorted([(1, "a", False), (1, "b", False), (1, "b", False), (1, "b", True),
                                           (2, "a", True), (None, "a", False), (None, "a", True)], key=str)
    nums = spark.createDataFrame([(1, float(x)) for x in range(101)] + [(1, None)], "g int, v double")
    capped = {(r.v, r.v_capped, r.capped) for r in clean.cap_to_quantiles(nums, "v", ["g"], 0.1, 0.9).collect()}
    assert (0.0, 10.0, True) in capped and (100.0, 90.0, True) in capped and (50.0, 50.0, False) in capped
    assert (None, None, False) in capped


def test_reconcile_counts_multisets(spark):
    src = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k int, v string")
    tgt = spark.createDataFrame([(1, "a"), (2, None), (4, "d")], "k int, v string")
    r = quality.reconcile(src, tgt, "t").first()
    assert (r.source_rows, r.target_rows, r.missing_rows, r.extra_rows, r.matched) == (4, 3, 2, 1, False)


@pytest.mark.parametrize("parts", [None, 1, 4])
def test_neighbors_across_partitions_match_pandas(spark, parts):
    from velomart.operators.sequence import with_neighbors
    rng = random.Random(11)
    # one hot key holding most rows, a NULL key, and small keys; values include NULLs
    rows = [(0, i, rng.choice(["x", "y", None])) for i in range(300)]
    rows += [(k, i, rng.choice(["x", None])) for k in (1, 2, None) for i in range(3)]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    got = {(r.k, r.t): (r._prev_v, r._next_v, r._has_prev, r._has_next)
           for r in with_neighbors(df, "k", "t", ["v"], num_partitions=parts).collect()}
    expected = {}
    by_key = {}
    for k, t, v in rows:
        by_key.setdefault(k, []).append((t, v))
    for k, items in by_key.items():
        items.sort()
        for i, (t, v) in enumerate(items):
            prev = items[i - 1][1] if i > 0 else None
            nxt = items[i + 1][1] if i + 1 < len(items) else None
            expected[(k, t)] = (prev, nxt, i > 0, i + 1 < len(items))
    assert got == expected


def test_load_extract_separates_malformed_records(spark, tmp_path):
    from pyspark.sql import types as T

    from velomart.sources.extracts import load_extract
    # made-up export with a quoted delimiter, a quoted line break and two malformed records
    path = tmp_path / "orders.csv"
    path.write_text('id,amount,note\n1,10.5,"a,b"\n2,not a number,x\n3,7,"two\nlines"\nfour,1,y\n')
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("amount", T.DoubleType()),
                           T.StructField("note", T.StringType())])
    good, bad = load_extract(spark, str(path), "csv", schema, {"header": "true", "multiLine": "true"})
    assert sorted(tuple(r) for r in good.collect()) == [(1, 10.5, "a,b"), (3, 7.0, "two\nlines")]
    assert sorted(r.raw_record for r in bad.collect()) == ["2,not a number,x", "four,1,y"]
    jpath = tmp_path / "rows.json"
    jpath.write_text('{"id": 1, "amount": 2.5, "note": "ok"}\n{"id": "x"\n')
    good, bad = load_extract(spark, str(jpath), "json", schema)
    assert [tuple(r) for r in good.collect()] == [(1, 2.5, "ok")] and bad.count() == 1


def test_coerce_types_tries_formats_in_order(spark):
    import datetime as dt
    rows = [("2024-02-29", "1,5"), ("31/12/2023", "7"), ("not a date", "x"), ("", None), (None, " 2.25 ")]
    df = spark.createDataFrame(rows, "d string, p string")
    out = clean.coerce_types(df, {"d": "date", "p": "decimal(18,2)"}, {"d": ["yyyy-MM-dd", "dd/MM/yyyy"]})
    got = [(r.d, None if r.p is None else float(r.p), r.d_invalid, r.p_invalid) for r in out.collect()]
    assert got == [(dt.date(2024, 2, 29), 1.5, False, False), (dt.date(2023, 12, 31), 7.0, False, False),
                   (None, None, True, True), (None, None, False, False), (None, 2.25, False, False)]


def test_deduplicate_and_quarantine(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (2, 1, "c")], "k int, v int, s string")
    assert sorted(tuple(r) for r in clean.deduplicate(df, "k", ["v"]).collect()) == [(1, 2, "b"), (2, 1, "c")]
    assert clean.deduplicate(df).count() == 3
    ok, rejected = clean.quarantine(df, {"small": F.col("v") < 2, "is_c": F.col("s") == "c", "never": F.lit(None)})
    assert ok.count() == 1 and rejected.count() == 3
    assert sorted(list(r.reasons) for r in rejected.collect()) == [["small"], ["small", "is_c"], ["small", "is_c"]]


def test_impute_strategies(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 3.0), (1, 8.0), (1, None), (2, None)], "g int, v double")
    mean = {(r.g, r.v, r.imputed) for r in clean.impute(df, "v", ["g"], "mean").collect()}
    assert (1, 4.0, True) in mean and (2, 4.0, True) in mean
    median = {(r.g, r.v, r.imputed) for r in clean.impute(df, "v", ["g"], "median").collect()}
    assert (1, 3.0, True) in median and (2, 3.0, True) in median
    const = {(r.g, r.v, r.imputed) for r in clean.impute(df, "v", [], "constant", 0.0).collect()}
    assert (2, 0.0, True) in const and (1, 8.0, False) in const


def test_zscore_outliers_and_scorecard(spark):
    rows = [(1, float(v)) for v in [10, 11, 9, 10, 10, 11, 9, 10, 10, 100]] + [(2, 5.0), (2, 5.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    out = [(r.g, r.v, r.direction) for r in quality.zscore_outliers(df, "v", ["g"], 2.5).collect()]
    assert out == [(1, 100.0, "high")]
    report = spark.createDataFrame([("r1", "t", "validity", 100, 1), ("r2", "t", "uniqueness", 50, 10),
                                    ("r3", "u", "validity", 0, 0)],
                                   "rule string, table_name string, dimension string, checked long, failed long")
    report = quality.summary(report)
    rules, scores = quality.scorecard(report, {"r2": 0.8})
    assert {r.rule: r.status for r in rules.collect()} == {"r1": "pass", "r2": "pass", "r3": "not_checked"}
    by_level = {(r.level, r.table_name, r.dimension): r.score for r in scores.collect()}
    assert by_level[(2, None, None)] == pytest.approx(1 - 11 / 150) and by_level[(1, "u", None)] is None


def test_export_dataset_round_trips_csv_json_parquet(spark, tmp_path):
    from velomart.operators import sinks
    # made-up rows: NULL next to empty text, quotes, commas and a line break inside text
    df = spark.createDataFrame([(1, None, 0.1 + 0.2), (2, "", 1e-12), (3, 'say "hi", then\nleave', -0.0)],
                               "id int, note string, x double")
    out = dict(sinks.export_dataset(df, str(tmp_path / "ds"), formats=("parquet", "csv", "json")))
    assert out == {"parquet": 3, "csv": 3, "json": 3}
    csv_back = spark.read.options(**sinks.CSV_READ_OPTIONS).schema(df.schema).csv(
        sinks.current_version(spark, str(tmp_path / "ds")) + "/csv")
    got = {r.id: (r.note, r.x) for r in csv_back.collect()}
    assert got[1][0] is None and got[2][0] == "" and got[3][0] == 'say "hi", then\nleave'
    assert got[1][1] == 0.1 + 0.2


def test_export_stopped_between_formats_leaves_both_as_they_were(spark, tmp_path, monkeypatch):
    from velomart.operators import sinks
    base, checks = str(tmp_path / "ds"), iter([True, False])
    sinks.export_dataset(spark.range(2), base)
    before = sinks.current_version(spark, base)
    monkeypatch.setattr(sinks, "same_rows", lambda a, b: next(checks))
    with pytest.raises(ValueError):
        sinks.export_dataset(spark.range(5), base)
    assert sinks.current_version(spark, base) == before and spark.read.parquet(f"{before}/parquet").count() == 2


def test_top_n_keeps_ties_and_adds_remainder(spark):
    from velomart.operators.ranking import top_n_with_ties
    rows = [("y1", "a", 5.0), ("y1", "b", 3.0), ("y1", "c", 3.0), ("y1", "d", 1.0), ("y1", "e", 0.5), ("y2", "a", 1.0)]
    df = spark.createDataFrame(rows, "g string, m string, v double")
    top = {(r.g, r.m, r.rank) for r in top_n_with_ties(df, ["g"], "v", 2).collect()}
    assert top == {("y1", "a", 1), ("y1", "b", 2), ("y1", "c", 2), ("y2", "a", 1)}
    withrest = {(r.g, r.m, r.rank, r.v) for r in top_n_with_ties(df, ["g"], "v", 2, others_member="m").collect()}
    assert ("y1", None, 3, 1.5) in withrest and not any(g == "y2" and m is None for g, m, _, _ in withrest)


def test_top_n_without_groups_keeps_ties(spark):
    from velomart.operators.ranking import top_n_with_ties
    df = spark.createDataFrame([("a", 5.0), ("b", 3.0), ("c", 3.0), ("d", 1.0), ("e", None)], "m string, v double")
    assert {(r.m, r.rank) for r in top_n_with_ties(df, [], "v", 2).collect()} == {("a", 1), ("b", 2), ("c", 2)}
