"""Ranked search: the best documents for each of a set of texts, by weighted common terms.

Items and documents are vectors with one coordinate per term, and a score is their inner product.
Both sides are held in hierarchies whose nodes keep the largest value of every coordinate, so
the product of two nodes bounds all scores between them.  Where that bound is below the weakest
score that still ranks for any item of the node, the whole pair is left out, which changes no result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from velomart.llm.words import word_lists
from velomart.session import work_dir

#: Items and bytes of their text that are searched in one pass over the documents.
ITEMS, ITEM_BYTES = 4096, 2_000_000
#: Numbers in the dense block of document vectors that a task holds.
DENSE = 3_000_000
#: Documents under one node of the level above.
FAN = 8
#: One document in so many is searched first, for scores that the others have to reach.
FIRST = 128


class ItemTree:
    """Item vectors in a binary hierarchy: node ``k`` covers the items ``first[k]`` to ``last[k]``, children are ``below[k]``.

    ``order`` lists the items in tree order; similar ones (by their weightiest terms) are neighbours.
    """

    def __init__(self, vectors: list[dict[int, int]]):
        strongest = [sorted(v, key=lambda t: (-v[t], t))[:3] for v in vectors]
        self.order = sorted((k for k, v in enumerate(vectors) if v), key=lambda k: strongest[k])
        self.first, self.last, self.below, self.terms, self.top = [], [], [], [], []
        if self.order:
            self._add([vectors[k] for k in self.order], 0)

    def _add(self, vectors: list[dict[int, int]], at: int) -> tuple[int, dict[int, int]]:
        node = len(self.first)
        for column, value in ((self.first, at), (self.last, at + len(vectors)), (self.below, ()), (self.terms, None), (self.top, None)):
            column.append(value)
        most = vectors[0]
        if len(vectors) > 1:
            half = len(vectors) // 2
            left, most = self._add(vectors[:half], at)
            right, other = self._add(vectors[half:], at + half)
            self.below[node] = (left, right)
            most = {t: max(most.get(t, 0), other.get(t, 0)) for t in most.keys() | other.keys()}
        self.terms[node] = np.fromiter(sorted(most), np.int64, len(most))
        self.top[node] = np.array([most[t] for t in sorted(most)], np.float64)
        return node, most


class Ranking:
    """The best ``k`` documents of every item so far, and the weakest score that still ranks."""

    def __init__(self, tree: ItemTree, least: list[int], k: int):
        self.tree, self.k = tree, k
        self.least = np.array([max(1, least[i]) for i in tree.order], np.float64)
        self.found: list[list[tuple]] = [[] for _ in tree.order]
        self.compared = 0

    def search(self, ids: list, vectors: np.ndarray) -> None:
        """Compare a block of documents, one row of coordinates each, with all items."""
        levels = [vectors]
        while len(below := levels[-1]) > 1:
            full = len(below) // FAN * FAN
            above = below[:full].reshape(-1, FAN, below.shape[1]).max(1)
            levels.append(above if full == len(below) else np.vstack([above, below[full:].max(0)]))
        if self.tree.order:
            self._visit(0, levels, len(levels) - 1, np.array([0]), ids)

    def _visit(self, node: int, levels: list[np.ndarray], level: int, rows: np.ndarray, ids: list) -> None:
        tree = self.tree
        first, last = tree.first[node], tree.last[node]
        bounds = levels[level][np.ix_(rows, tree.terms[node])] @ tree.top[node]
        self.compared += len(rows)
        near = bounds >= self.least[first:last].min()
        rows = rows[near]
        if not len(rows):
            return
        if tree.below[node]:                                     # items are told apart first, while few document nodes are compared
            for child in tree.below[node]:
                self._visit(child, levels, level, rows, ids)
        elif level == 0:                                         # one item and single documents: the bounds are their scores
            self._rank(first, rows, bounds[near], ids)
        else:
            rows = (rows[:, None] * FAN + np.arange(FAN)).ravel()
            self._visit(node, levels, level - 1, rows[rows < len(levels[level - 1])], ids)

    def _rank(self, item: int, rows: np.ndarray, scores: np.ndarray, ids: list) -> None:
        new = [(-int(s), ids[r] is None, ids[r]) for r, s in zip(rows.tolist(), scores.tolist())]
        best = sorted(self.found[item] + new)[:self.k]
        self.found[item] = best
        if len(best) == self.k:
            self.least[item] = max(self.least[item], -best[-1][0])


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[Row]]:
    """Different items (id, text), in blocks that fit the driver and a task."""
    held, size = [], 0
    for row in items.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).distinct().toLocalIterator():
        held.append(row)
        size += len(row.text or b"")
        if len(held) >= ITEMS or size >= ITEM_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def term_index(docs: DataFrame, id_col: str, text_col: str, numbers: dict[bytes, int]) -> DataFrame:
    """Per document: its number of terms ``n``, and which of the terms in ``numbers`` it holds how often (``terms``, ``times``)."""
    def read(batches):
        for batch in batches:
            sizes, terms, times, ends = [], [], [], [0]
            for text in batch.column(1):
                n, held = 0, Counter()
                for words in word_lists(text.as_py()):
                    n += len(words)
                    held.update(filter(numbers.__contains__, words))
                sizes.append(n)
                terms.extend(map(numbers.__getitem__, held))
                times.extend(held.values())
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, kind)) for v, kind in ((terms, pa.int32()), (times, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], names=["id", "n", "terms", "times"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")) \
        .mapInArrow(read, f"id {kind}, n long, terms array<int>, times array<long>")


def _statistics(index: DataFrame, terms: int) -> tuple[int, int, list[int]]:
    """Documents with terms, all their terms, and for each indexed term the documents that hold it."""
    def count(batches):
        total = np.zeros(terms + 2, np.int64)
        for batch in batches:
            n = batch.column(0).to_numpy()
            total[-2:] += np.count_nonzero(n), n.sum()
            total[:-2] += np.bincount(batch.column(1).flatten().to_numpy(), minlength=terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "n"])

    counts = [0] * (terms + 2)
    for row in index.select("n", "terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        counts[row.term] = row.n
    return counts[-2], counts[-1], counts[:-2]


def _best(index: DataFrame, vectors: list[dict[int, int]], least: list[int], k: int, documents: int, length: int,
          weights: np.ndarray) -> DataFrame:
    """(item, id, score) of the ``k`` best documents of every item that reach ``least``, found in every task and then ranked."""
    def search(batches):
        ranking = Ranking(ItemTree(vectors), least, k)
        block = max(1, DENSE // max(1, len(weights)))
        for batch in batches:
            ids, ends = batch.column(0).to_pylist(), np.r_[0, np.cumsum(batch.column(2).value_lengths().to_numpy())]
            terms, times = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy()
            norm = np.array([75 + 25 * n * documents // max(1, length) for n in batch.column(1).to_pylist()], np.int64)
            of = np.repeat(np.arange(len(ids)), np.diff(ends))
            impact = 1_000_000_000 * times // (1000 * times + 12 * norm[of])
            # Documents with the same weightiest term are neighbours, and so share nodes.
            held, weight = np.flatnonzero(np.diff(ends)), impact * weights[terms]
            most = np.zeros(len(ids), np.int64)
            most[held] = np.maximum.reduceat(weight, ends[held]) if len(held) else 0
            top = np.flatnonzero(weight == most[of])
            strongest = np.zeros(len(ids), np.int64)
            strongest[of[top]] = terms[top]
            order = held[np.argsort(strongest[held], kind="stable")]
            for start in range(0, len(order), block):
                chosen = order[start:start + block]
                dense = np.zeros((len(chosen), len(weights)))
                for row, d in enumerate(chosen.tolist()):
                    dense[row, terms[ends[d]:ends[d + 1]]] = impact[ends[d]:ends[d + 1]]
                ranking.search([ids[d] for d in chosen.tolist()], dense)
        rows = [(item, found[2], -found[0]) for item, best in zip(ranking.tree.order, ranking.found) for found in best]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), (pa.int32(), id_type, pa.int64()))],
                                             names=["item", "id", "score"])

    id_type = pa.string() if index.schema["id"].dataType.simpleString() == "string" else None
    found = index.select("id", "n", "terms", "times").mapInArrow(search, f"item int, id {index.schema['id'].dataType.simpleString()}, score long")
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for every item: (item id, rank, document id, score), equal scores by ascending id.

    Terms are runs of letters, digits and characters beyond ASCII.  Rare terms weigh more, and a term counts less
    with each repetition and in longer documents.  Only documents that share a term with an item rank for it, so
    items or documents that are NULL or without terms, and empty tables, give no rows.  Every row of ``docs`` is a
    document, also when it repeats another.  An item that repeats exactly counts once; different texts
    under one id are ranked each by itself.  Other columns are ignored.
    """
    spark, results = docs.sparkSession, []
    folder = work_dir(spark, "lexical_search")
    for part, block in enumerate(_blocks(items, item_col, item_text_col)):
        counts = [Counter(w for words in word_lists(row.text) for w in words) for row in block]
        numbers = {term: k for k, term in enumerate(sorted(set().union(*counts)))}
        term_index(docs, id_col, text_col, numbers).write.parquet(f"{folder}/index-{part}")
        index = spark.read.parquet(f"{folder}/index-{part}")
        documents, length, holders = _statistics(index, len(numbers))
        weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in holders], np.int64)
        vectors = [{numbers[t]: n * int(weights[numbers[t]]) for t, n in c.items() if weights[numbers[t]]} for c in counts]
        least = [0] * len(block)
        some = index.filter(F.pmod(F.xxhash64("id"), F.lit(FIRST)) == 0)
        for row in _best(some, vectors, least, k, documents, length, weights).filter(F.col("rank") == k).collect():
            least[row["item"]] = row.score
        ids = spark.createDataFrame([(i, row.id) for i, row in enumerate(block)], f"item int, _of {items.schema[item_col].dataType.simpleString()}")
        _best(index, vectors, least, k, documents, length, weights).join(ids, "item") \
            .select(F.col("_of").alias(item_col), "rank", F.col("id").alias("_id"), "score").write.parquet(f"{folder}/found-{part}")
        results.append(f"{folder}/found-{part}")
    if not results:
        kinds = items.schema[item_col].dataType.simpleString(), docs.schema[id_col].dataType.simpleString()
        return spark.createDataFrame([], f"`{item_col}` {kinds[0]}, rank int, `{id_col}` {kinds[1]}, score long")
    return spark.read.parquet(*results).withColumnRenamed("_id", id_col)


def documents_for_benchmark(spark, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))


DOCUMENTS_FOR_BENCHMARK_SQL = r"""
WITH terms AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents),
sizes AS (SELECT doc_id, len(words) AS n FROM terms WHERE len(words) > 0),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS length FROM sizes),
held AS (SELECT doc_id, word, count(*) AS tf FROM (SELECT doc_id, unnest(words) AS word FROM terms) GROUP BY ALL),
weights AS (SELECT word, floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w FROM held, totals GROUP BY word, docs),
asked AS (SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word FROM benchmark),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // length))))::BIGINT AS score
    FROM asked JOIN held USING (word) JOIN weights USING (word) JOIN sizes USING (doc_id), totals GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
