"""Searches for texts and vectors against plain versions that compare everything with everything.

All texts and vectors here are made up for the tests.
"""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerstar.llm import nearest_vectors, vector_tiles
from ledgerstar.llm.hard_negatives import mine_hard_negatives
from ledgerstar.llm.lexical_search import index_documents, search
from ledgerstar.llm.nearest_vectors import nearest
from ledgerstar.llm.vector_tiles import quantised
from ledgerstar.llm.word_blocks import pack_numbers, unpack_numbers

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def best_documents(docs, queries, k):
    """Score every document for every query."""
    counts = [(i, Counter(terms(text))) for i, text in docs if i is not None and terms(text)]
    total = sum(sum(c.values()) for _, c in counts)
    found = Counter(term for _, c in counts for term in c)
    asked, results = defaultdict(set), []
    for query, text in queries:
        asked[query].update(terms(text))
    for query, own in asked.items():
        weight = {t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * found[t] + 1))) for t in own}
        scored = []
        for i, c in counts:
            size = 50 + 50 * sum(c.values()) * len(counts) // total
            scored.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * size)) for t in own if t in c), i))
        results += [(query, place, i, -score) for place, (score, i) in enumerate(sorted(scored)[:k], 1) if score < 0]
    return results


@pytest.mark.parametrize("shard_bytes", [1 << 20, 2000])
def test_search_equals_scoring_every_document(spark, shard_bytes):
    pick = np.random.default_rng(5)
    words = [f"w{i}" for i in range(300)]
    docs = [(i, " ".join(words[int(x)] for x in 300 * pick.random(pick.integers(1, 60))**3)) for i in range(900)]
    docs += [(i, "W1 w2, w299. É") for i in range(900, 960)]                    # many equal scores
    docs += [(2000, None), (2001, ""), (2002, "  ...  "), (2003, "w5 " * 30_000), (2004, docs[0][1]), (2004, docs[0][1])]
    queries = [(1, "w1 w2 w3 w299"), (2, "w250, W250 unknown"), (3, None), (4, "--"), (5, "é"), (6, " ".join(words)), (6, "w1"), (7, docs[7][1])]
    table = spark.createDataFrame([(*row, "clash", 1) for row in docs], "doc_id long, text string, query string, score int").repartition(3)
    index = index_documents(table, shard_bytes=shard_bytes)
    got = search(index, spark.createDataFrame(queries, "item_id long, text string"), 20).collect()
    assert sorted(map(tuple, got)) == sorted(best_documents(docs, queries, 20))


def test_search_without_documents_or_queries(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a b"), (None, "a")], "item_id long, text string")
    assert search(index_documents(docs.limit(0)), queries, 5).collect() == []
    assert search(index_documents(docs), queries.limit(0), 5).collect() == []
    assert [tuple(r)[:3] for r in search(index_documents(docs), queries, 5).collect()] == [(1, 1, 1)]


def test_numbers_survive_packing():
    numbers = np.array([0, 1, 127, 128, 16_383, 16_384, 2**40, 0])
    packed, starts = pack_numbers(numbers)
    assert unpack_numbers(packed).tolist() == numbers.tolist() and starts.tolist() == [0, 1, 2, 3, 5, 7, 10, 16]


SCHEMA = "vec_id long, embedding array<float>, label int, id string, score string"


def vectors(n=700, groups=9, spread=0.05):
    """Unit vectors around some centres, with repeated, short, null and broken ones."""
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(groups, 12))
    points = centres[np.arange(n) % groups] + spread * pick.normal(size=(n, 12))
    points /= np.linalg.norm(points, axis=1)[:, None]
    rows = [(i, [float(np.float32(x)) for x in p], i % 4, "clash", "clash") for i, p in enumerate(points)]
    rows += [(n + i, rows[0][1], i % 4, None, None) for i in range(60)]          # a large group of equal vectors
    rows += [(n + 100, [1.0, 0.5], 1, None, None), (n + 101, None, 1, None, None), (n + 102, [1.0, None], 1, None, None),
             (n + 103, [float("nan")] * 12, 1, None, None), (n + 104, [float("inf")] * 12, 1, None, None), (None, rows[0][1], 1, None, None),
             (n + 105, [], 1, None, None), (n + 106, rows[3][1], None, None, None)]
    return rows


def plain_vectors(rows):
    kept = [(i, v, label) for i, v, label, *_ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    matrix = np.zeros((len(kept), 12), np.int64)
    for place, (_, v, _) in enumerate(kept):
        matrix[place, :len(v)] = np.floor(256 * np.array(v, float))
    return np.array([i for i, _, _ in kept]), matrix, np.array([-1 if label is None else label for *_, label in kept])


def test_nearest_equals_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "QUERIES_PER_TILE", 40)
    monkeypatch.setattr(vector_tiles, "LEAST_ROWS", 50)
    rows = vectors()
    ids, matrix, _ = plain_vectors(rows)
    want = []
    for i in np.flatnonzero(ids % 5 == 0):
        scores = matrix @ matrix[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:4]
        want += [(ids[i], place, ids[j], scores[j]) for place, j in enumerate(best, 1)]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("embedding", quantised("embedding", 256))
    got = nearest(table, F.col("vec_id") % 5 == 0, 4, vector="embedding").collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert nearest(table.limit(0), F.lit(True), 4, vector="embedding").collect() == []
    assert nearest(table, F.lit(False), 4, vector="embedding").collect() == []


def test_rows_go_only_to_queries_they_can_serve(spark):
    rows = spark.createDataFrame(vectors(), SCHEMA).where("vec_id < 700").select(
        F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"), (F.col("vec_id") % 5 == 0).alias("asks"))
    pivots = np.array([row.vector for row in rows.where("id < 9").orderBy("id").collect()])
    summary = nearest_vectors.cell_summary(rows, pivots, 3)
    blocks = nearest_vectors.deal_cells(summary, pivots, 16)
    reach = np.array([summary[i]["reach"] for i in range(9)])
    sent = nearest_vectors.sent_rows(rows, pivots, reach, nearest_vectors.sure_scores(summary, pivots, 3), blocks)
    assert blocks.max() >= 8 and sent.count() < 700 * 3


def test_hard_negatives_equal_searching_every_window(spark, monkeypatch):
    monkeypatch.setattr(vector_tiles, "LEAST_ROWS", 50)
    rows = vectors(spread=0.3)
    ids, matrix, labels = plain_vectors([r for r in rows if r[2] is not None])
    want = []
    for i in np.flatnonzero(ids % 10 == 0):
        scores = matrix @ matrix[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if j != i and labels[j] == labels[i]][:5]:
            window = [j for j in order if labels[j] != labels[i] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]][:5]
            want += [(ids[i], ids[p], place, ids[j], scores[p], scores[j]) for place, j in enumerate(window, 1)]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("embedding", quantised("embedding", 256))
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, vector="embedding").collect()
    assert len(want) > 500 and sorted(map(tuple, got)) == sorted(want)
    assert mine_hard_negatives(table.limit(0), F.lit(True), vector="embedding").collect() == []
