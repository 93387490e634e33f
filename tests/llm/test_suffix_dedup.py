"""Repeated substrings against a brute-force count of all windows; the texts are made up for the test."""

import random
from collections import Counter

import numpy as np
import pytest

from velomart.llm import suffix_dedup
from velomart.llm.suffix_dedup import multikey_order, remove_repeated_substrings


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
    result = []
    for t in data:
        cut = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                cut[i:i + length] = True
        spans = int(np.diff(np.r_[0, cut.astype(int)]).clip(0).sum())
        result.append((bytes(np.frombuffer(t, np.uint8)[~cut]), len(t), int(cut.sum()), spans))
    return result


def made_up_texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randint(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, page = prose(80), prose(200)
    edited = page[:300] + "#" + page[301:700] + "##" + page[700:]
    texts = [prose(n) for n in (5, 60, 300)]
    texts += [prose(30) + passage + prose(20), prose(10) + passage[:250], passage[-210:] + prose(40), prose(5) + passage * 2]
    texts += [page, page, edited, page[:199], page[:200], None, "", "x" * 1000, "ab" * 300, "x" * 450, "\0" * 250]
    return texts + [prose(15) + passage[20:240 + k] + prose(15) for k in range(8)]


@pytest.mark.parametrize("block, frequent", [(2_000_000, 20_000), (700, 20_000), (2_000_000, 3), (700, 1)])
def test_matches_brute_force(spark, monkeypatch, block, frequent):
    monkeypatch.setattr(suffix_dedup, "FREQUENT", frequent)
    monkeypatch.setattr(suffix_dedup, "TEXT_BLOCK", block)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"])
            for r in remove_repeated_substrings(docs).collect()}
    for k, expected in enumerate(brute_force(texts, 200)):
        assert rows[k] == expected, k


def test_empty_table_repeated_ids_and_clashing_columns(spark):
    docs = spark.createDataFrame([(None, "a" * 50, "x"), (1, "b" * 300, "y"), (1, "c" * 20, "z")], "doc_id int, text string, hash string")
    assert remove_repeated_substrings(docs.limit(0)).collect() == []
    rows = sorted((r["doc_id"] or 0, r["n_removed"]) for r in remove_repeated_substrings(docs).collect())
    assert rows == [(0, 0), (1, 0), (1, 300)]


def test_multikey_order_is_lexicographic():
    rng = np.random.default_rng(3)
    rows = rng.integers(0, 2, (500, 24)).astype(np.uint8)
    rows[::3] = rows[0]
    order, shared = multikey_order(rows)
    ordered = [bytes(r) for r in rows[order]]
    assert ordered == sorted(map(bytes, rows))
    assert shared[1:].tolist() == [next((i for i in range(24) if a[i] != b[i]), 24) for a, b in zip(ordered, ordered[1:])]
