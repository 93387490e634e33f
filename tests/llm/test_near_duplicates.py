"""SimHash and embedding groups against comparisons of all pairs; all texts and vectors are made up for the test."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from velomart.llm.embedding_dedup import near_duplicate_vectors
from velomart.llm.simhash_dedup import covering_masks, keep_one_of_each_group, link_fingerprints, near_duplicates, simhash


def components(n, linked):
    label = list(range(n))
    for a, b in linked:
        if label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return label


def slow_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in words).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition():
    for text in (None, "", " \n", "one", "Two Words", "a b c d\te\nf a b c", "É x\xa0y \x1f z É", "long " * 70_000 + "end"):
        assert simhash(text, 3) % 2**64 == slow_simhash(text)


@pytest.mark.parametrize("family", [0, 1, 2])
def test_every_triple_of_bits_is_dropped_by_a_mask(family):
    masks = [m % 2**64 for m in covering_masks(3, family)]
    for bits in itertools.combinations(range(64), 3):
        changed = sum(1 << b for b in bits)
        assert any(m & changed == 0 for m in masks)
    assert min(m.bit_count() for m in masks) >= 28


@pytest.mark.parametrize("large", [20_000, 12])
def test_links_match_all_pairs(spark, monkeypatch, large):
    monkeypatch.setattr("velomart.llm.simhash_dedup.LARGE", large)
    rng = random.Random(4)
    values = [rng.getrandbits(64) for _ in range(60)] + [0, 2**64 - 1]
    for v in values[:40]:
        for _ in range(6):
            for b in rng.sample(range(64), rng.randint(1, 5)):
                v ^= 1 << b
            values.append(v)
    values = sorted({v - 2**64 if v >> 63 else v for v in values})
    near = [(i, j) for i, j in itertools.combinations(range(len(values)), 2)
            if ((values[i] ^ values[j]) % 2**64).bit_count() <= 3]
    expected = components(len(values), near)
    rows = link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long").repartition(5), 3).collect()
    found = {r["node"]: r["component"] for r in rows}
    assert [found.get(v, v) for v in values] == [values[k] for k in expected]


def test_one_document_of_each_group_stays(spark):
    text = "some words that stand here for a test of copies"
    rows = [(3, text, 1), (2, text, 2), (2, text, 2), (None, text, 5), (9, None, 1), (8, "", 1), (7, "alone in its group here", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    assert sorted(map(tuple, keep_one_of_each_group(docs).collect())) == [(2, text, 2), (7, rows[-1][1], 3), (8, "", 1)]
    found = {(r["doc_id"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert found == {(3, 2), (2, 2), (None, 2), (9, 8), (8, 8), (7, 7)}
    assert keep_one_of_each_group(docs.limit(0)).collect() == []


def test_embedding_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("velomart.llm.embedding_dedup.PART", 50)
    rng = np.random.default_rng(2)
    base = rng.standard_normal((150, 32))
    crowd = rng.standard_normal(32) + 0.14 * rng.standard_normal((180, 32))
    near = base[:60] + 0.2 * rng.standard_normal((60, 32))
    vectors = [v.tolist() for v in np.vstack([base, near, crowd, near[:5] * 3, near[:5]])]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] + [1.0] * 31, [1.0, 2.0], [2.0, 4.0]]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = np.argwhere(np.triu(unit @ unit.T >= 0.95, 1)).tolist() + [[len(vectors) + 6, len(vectors) + 7]]
    vectors += odd
    rows = near_duplicate_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in rows}
    links = np.bincount(np.array(linked).ravel(), minlength=len(vectors))
    groups = components(len(vectors), linked)
    assert found == {k: (int(links[k]), g, g == k) for k, g in enumerate(groups)}
