"""Benchmark passages, shared passages and packing; all texts are made up for the test."""

import random
import time
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from velomart.llm.decontaminate import align, drop_contaminated, find_benchmark_passages
from velomart.llm.packing import CAPACITIES, byte_tokens, pack, pack_documents
from velomart.llm.texts import blocks


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnoprstuü") for _ in range(rng.randint(2, 9))) for _ in range(n))


def edits_in(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        last, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (c != d)))
    return min(row)


def test_alignment_counts_the_fewest_edits():
    rng = random.Random(2)
    for _ in range(40):
        item = bytes(rng.choice(b"abc") for _ in range(rng.randint(8, 30)))
        text = bytes(rng.choice(b"abc") for _ in range(40))
        cost, start, end = align(np.frombuffer(item, np.uint8), np.frombuffer(text, np.uint8), 60, len(item))
        assert cost == edits_in(item, text)
        assert edits_in(item, text[start:end]) == cost


def test_benchmark_passages(spark):
    rng = random.Random(3)
    items = [prose(rng, 30), prose(rng, 12), "tiny", None]
    changed = items[0][:50] + "XY" + items[0][53:120].upper() + items[0][125:]
    texts = [prose(rng, 40), prose(rng, 20) + "\n" + items[0] + "\n" + prose(rng, 9), prose(rng, 5) + " " + changed, items[1].replace(" ", "\n"),
             items[0][:len(items[0]) // 2], None, "", "tiny", items[1] + prose(rng, 60) + items[1]]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id int, text string, item_id string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    rows = find_benchmark_passages(docs, benchmark).select("doc_id", F.inline("matches")).collect()
    assert sorted((r["doc_id"], r["item"], r["edits"] > 0) for r in rows) == [
        (1, 0, False), (2, 0, True), (3, 1, False), (8, 1, False), (8, 1, False)]
    exact = next(r for r in rows if r["doc_id"] == 1)
    assert texts[1].encode()[exact["start"]:exact["end"]].decode() == items[0]
    kept = drop_contaminated(docs, benchmark)
    assert kept.schema == docs.schema and sorted(r["doc_id"] for r in kept.collect()) == [0, 4, 5, 6, 7]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0


def test_a_text_shorter_than_the_overlap_of_blocks_is_searched():
    found = list(blocks(pa.array([b"x" * 150]), 100, 200))
    assert [(len(data), start) for data, _, _, start in found] == [(150, 0)]


def test_packing_places_every_token_once(spark):
    rng = np.random.default_rng(1)
    lengths = np.r_[rng.integers(1, 3000, 400), rng.integers(1, 8193, 40)]
    bins, offsets, sizes = pack(lengths)
    ends = np.zeros(len(sizes), int)
    for b, offset, n in sorted(zip(bins.tolist(), offsets.tolist(), lengths.tolist())):
        assert offset == ends[b]
        ends[b] += n
    assert (ends <= sizes).all() and ends.sum() == lengths.sum() and ends.sum() / sizes.sum() > 0.95
    assert all(s == min(c for c in CAPACITIES if c >= e) for s, e in zip(sizes, ends))


def test_packed_documents(spark):
    rows = [(1, "x" * 20_000), (None, None), (2, ""), (3, "é" * 10), (3, "é" * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    packed = pack_documents(docs, byte_tokens()).collect()
    total = defaultdict(int)
    for r in packed:
        assert r["offset"] + r["length"] <= r["capacity"]
        total[r["doc_id"]] += r["length"]
    assert total == {1: 20_001, None: 1, 2: 1, 3: 42}
    assert sorted(r["start"] for r in packed if r["doc_id"] == 1) == [0, 8192, 16384]
    carried = pack_documents(docs, byte_tokens(), content=F.col("text")).filter("doc_id = 1").orderBy("start").collect()
    assert b"".join(r["content"] for r in carried) == b"x" * 20_000
    unplaced = pack_documents(docs, F.lit(None), capacities=(16,)).collect()
    assert {(r["length"], r["sequence_id"]) for r in unplaced} == {(0, None)}


def test_benchmark_code_in_indented_text_is_found_quickly(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(3, 8)))

    def code(lines, gap="    "):
        return "\n".join(f"{gap * rng.randint(1, 4)}{word()} = self.{word()}({word()}, {word()})" for _ in range(lines))

    items = [code(12) for _ in range(100)]
    docs = [code(300) + "\n" + "-" * 300 + "." * 200 for _ in range(60)]
    docs[7] += "\n" + items[3].replace("    ", "\t\t") + "\n" + code(5)
    docs[9] = "\u00e9  \n" + items[4].replace("self", "this", 2)
    began = time.monotonic()
    found = find_benchmark_passages(spark.createDataFrame(list(enumerate(docs)), "doc_id int, text string"),
                                    spark.createDataFrame(list(enumerate(items)), "item_id int, text string")).filter("size(matches) > 0")
    rows = {r.doc_id: r.matches for r in found.collect()}
    assert time.monotonic() - began < 40
    assert {d: [m["item"] for m in ms] for d, ms in rows.items()} == {7: [3], 9: [4]}
    at = rows[7][0]
    assert docs[7].encode()[at.start:at.end].decode().split() == items[3].split() and at.edits == 0
    assert rows[9][0].edits in range(1, 9) and docs[9].encode()[:rows[9][0].end].decode().split()[1:] == items[4].replace("self", "this", 2).split()
