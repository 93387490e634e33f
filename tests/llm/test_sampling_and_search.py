"""Ranked search, source mixing and importance resampling against brute-force versions; texts are made up for the test."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from conftest import compare_with_sql, data_root, duck_connection

from velomart.llm import lexical_search, words
from velomart.llm.importance_sampling import rank_highest, resample
from velomart.llm.lexical_search import DOCUMENTS_FOR_BENCHMARK_SQL, ItemTree, Ranking, documents_for_benchmark, search_documents
from velomart.llm.source_mix import cycling_weights, mixed_documents, source_mix

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_up_texts(n, seed=1, vocabulary=60):
    rng = random.Random(seed)
    odd = [None, "", " \n", "...", "É É é", "Wort wort WORT x1", "a" * 50]
    texts = [" ".join(f"w{int(rng.paretovariate(0.7)) % vocabulary}" for _ in range(rng.randint(1, 60))) for _ in range(n - len(odd) - n // 4)]
    return odd + texts + texts[:n // 4]


def test_words_do_not_depend_on_the_size_of_pieces():
    text = " ".join(made_up_texts(80)[4:]).encode()
    assert [w for part in words.word_lists(text, 7) for w in part] == [w.encode() for w in words_of(text.decode())]
    assert list(words.word_lists(None)) == list(words.word_lists(b"")) == []


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_ranked_search_equals_its_sql(spark, sf):
    root = data_root(sf)
    compare_with_sql(documents_for_benchmark(spark, root), duck_connection(root), DOCUMENTS_FOR_BENCHMARK_SQL)


def brute_force_search(docs, items, k):
    held = [(i, Counter(words_of(t)), len(words_of(t))) for i, t in docs]
    documents, length = sum(n > 0 for *_, n in held), sum(n for *_, n in held)
    holders = Counter(w for _, c, _ in held for w in c)
    found = []
    for item, text in items:
        scores = []
        for i, c, n in held:
            m = 75 + 25 * n * documents // length
            s = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
                    for w in words_of(text) if w in c)
            scores += [(-s, i)] if s > 0 else []
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


def test_ranked_search_in_blocks_equals_brute_force(spark, monkeypatch):
    docs = [(f"d{k:03}", t, 1, "x") for k, t in enumerate(made_up_texts(300))]
    items = [(k, t) for k, t in enumerate(made_up_texts(40, seed=2))] + [(3, None), (7, "w1 w2 w1")]
    monkeypatch.setattr(lexical_search, "ITEMS", 15)
    found = search_documents(spark.createDataFrame(docs, "doc_id string, text string, score int, rank string"),
                             spark.createDataFrame(items + items[:5], "item_id int, text string"), k=5)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == brute_force_search([d[:2] for d in docs], items, 5)
    none = spark.createDataFrame([], "doc_id string, text string")
    assert search_documents(none, spark.createDataFrame(items, "item_id int, text string")).collect() == []
    assert search_documents(none, spark.createDataFrame([], "item_id int, text string")).collect() == []


def test_bounds_leave_whole_batches_out():
    import numpy as np

    ranking = Ranking(ItemTree([{k: 5} for k in range(16)]), [0] * 16, 2)
    vectors = np.zeros((512, 16))
    vectors[np.arange(512), np.arange(512) // 32] = 3
    ranking.search(list(range(512)), vectors)
    assert sorted(ranking.found[3]) == [(-15, False, 16 * 2 * ranking.tree.order[3]), (-15, False, 16 * 2 * ranking.tree.order[3] + 1)]
    assert ranking.compared < 512 * 16 / 4


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(5)
    sources = ["b"] * 1500 + ["a"] * 300 + [None] * 60 + ["é"] * 20 + ["empty"] * 3
    docs = [(k, None if s == "empty" else " ".join(["w"] * rng.randint(0, 80)) + "\t", s, "kept") for k, s in enumerate(sources)]
    df = spark.createDataFrame(docs, "doc_id int, text string, source string, copy string")
    rows = source_mix(df, cycling_weights(1, 2, 3)).collect()
    assert len(rows) == len(docs) and {r.doc_id: r["size"] for r in rows} == {d[0]: len((d[1] or "").split()) for d in docs}
    size, target, taken = Counter(), {}, Counter()
    for r in rows:
        s = sources[r.doc_id]
        size[s] += r["size"]
        taken[s] += r.taken
        target[s] = r.target
        assert r.taken % max(1, r["size"]) == 0 and r.taken <= 3 * r["size"]
    # a, b, empty, é, NULL weigh 1, 2, 3, 1, 2; what the full ones leave goes to a and b.
    rest = sum(size.values()) - 3 * (size["é"] + size[None])
    assert target == pytest.approx({"a": rest / 3, "é": 3 * size["é"], None: 3 * size[None], "empty": 0, "b": rest * 2 / 3})
    assert all(abs(taken[s] - target[s]) <= 40 for s in target)
    assert sorted(rows) == sorted(source_mix(df.repartition(7), cycling_weights(1, 2, 3)).collect())
    mixed = mixed_documents(df, cycling_weights(1, 2, 3))
    assert mixed.columns == df.columns
    assert Counter(r.doc_id for r in mixed.collect() if r.text and r.text.strip()) == Counter({r.doc_id: r.taken // r["size"] for r in rows if r.taken})
    assert source_mix(df.limit(0), cycling_weights(1, 2, 3)).collect() == []


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_brute_force(spark, monkeypatch, longest):
    monkeypatch.setattr(words, "PIECE", 30)
    docs = [(k % 290 or None, t, "x") for k, t in enumerate(made_up_texts(300))]
    target = made_up_texts(30, seed=9, vocabulary=20)

    def buckets(text):
        w = words_of(text)
        return len(w), [crc32(" ".join(w[i:i + n]).encode()) % 100 for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    s, t = (Counter(b for text in texts for b in buckets(text)[1]) for texts in ([d[1] for d in docs], target))
    gain = [math.floor(1000 * math.log((t[k] + 1) * (sum(s.values()) + 100) / ((s[k] + 1) * (sum(t.values()) + 100)))) for k in range(100)]
    rows = []
    for i, text, _ in docs:
        n, found = buckets(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((n, (i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))))
    able = sorted((r for n, r in rows if n >= 9), key=lambda r: (-r[3], r[0] is None, r[0], -r[1], -r[2]))
    drawn = len(able) * 30 // 100
    expected = [r + (k + 1 if k < drawn else None,) for k, r in enumerate(able)] + [r + (None,) for n, r in rows if n < 9]
    got = resample(spark.createDataFrame(docs, "doc_id int, text string, weight string").repartition(5),
                   spark.createDataFrame([(x,) for x in target], "text string"), 30, 9, 100, longest, 7)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_resampling_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id int, text string")
    assert resample(none, none).collect() == []
    assert [r.rank for r in resample(spark.createDataFrame([(1, "a " * 20)], none.schema), none, percent=100).collect()] == [1]


def test_ranking_of_one_score_that_all_rows_share(spark):
    rows = spark.range(5000).selectExpr("id", "5L AS n_words", "5L AS n_features", "1L AS weight", "7L AS score")
    ranks = {r.id: r["rank"] for r in rank_highest(rows, 50, 16).collect()}
    assert ranks == {i: i + 1 if i < 2500 else None for i in range(5000)}
