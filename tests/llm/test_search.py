"""Nearest neighbours and ranked search against brute force."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import neighbours, ranked_search


def nearest(vectors, query, k):
    """(id, score) of the k best for one query, from {id: vector}."""
    scores = sorted((-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items() if i != query)
    return [(i, -s) for s, i in scores[:k]]


def test_neighbours_with_copies_odd_vectors_and_different_lengths_of_vectors(spark):
    draw = np.random.default_rng(4)
    vectors = {i: (draw.normal(size=6) * draw.uniform(0.5, 2)).tolist() for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 360)}  # a large group of copies, queries among them
    odd = [(400, None), (401, [0.0] * 6), (402, [1.0] * 5 + [None]), (403, [1.0] * 5 + [float("nan")]),
           (404, [1.0] * 5 + [float("inf")]), (405, [1.0, 2.0]), (None, [1.0] * 6), (406, [])]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<double>")
    got = {}
    asked = (F.col("vec_id") % 20 == 0) | (F.col("vec_id") > 399)
    for r in neighbours.nearest_neighbours(frame.withColumn("id", F.lit("x")), asked, k=5).collect():
        got.setdefault(r["query"], {})[r["rank"]] = (r["id"], r["score"])
    assert set(got) == {i for i in vectors if i % 20 == 0}
    for query, found in got.items():
        expected = nearest(vectors, query, 5)
        assert [found[i + 1][0] for i in range(5)] == [i for i, _ in expected]
        assert all(math.isclose(found[i + 1][1], s, rel_tol=1e-12) for i, (_, s) in enumerate(expected))


def test_recall_when_the_graph_is_searched(spark, monkeypatch):
    """Small cells and beams, so that most neighbours are found through the graph."""
    for name, value in {"CELL": 50, "BLOCK": 300, "BEAM": 60, "STEP": 20}.items():
        monkeypatch.setattr(neighbours, name, value)
    draw = np.random.default_rng(5)
    vectors = {i: v.tolist() for i, v in enumerate(draw.normal(size=(1500, 12)))}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id bigint, embedding array<double>")
    got = {}
    for r in neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, k=10).collect():
        got.setdefault(r["query"], set()).add(r["id"])
    hits = sum(len(got[q] & {i for i, _ in nearest(vectors, q, 10)}) for q in got)
    assert len(got) == 75 and hits >= 0.9 * 750


@pytest.mark.parametrize("rows", [[], [(20, [1.0, 0.0])]])
def test_no_neighbours(spark, rows):
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0).count() == 0


def rank(docs, items, k):
    """Every document scored for every item, in whole numbers."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
    held = {i: Counter(terms(t)) for i, t in docs}
    length = {i: sum(c.values()) for i, c in held.items()}
    n_docs, n_terms = sum(n > 0 for n in length.values()), sum(length.values())
    found = set()
    for item, text in items:
        scores = []
        for i, c in held.items():
            m = 10 + 90 * length[i] * n_docs // n_terms
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in o for o in held.values()) + 1)))
                                * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c), i))
        found |= {(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k]) if s}
    return found


def test_ranking_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "TREE_ENTRIES", 700)
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 200)
    draw = np.random.default_rng(6)
    vocabulary = ["Alpha", "beta", "É", "é", "漢字", "x1", "7", *(f"w{i}" for i in range(60))]
    text = lambda n: draw.choice([" ", "-", "\x7f", "\n"]).join(draw.choice(vocabulary, n) if n else [])
    docs = [(i, text(int(draw.integers(0, 40)))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "beta " * 50000), *((i, docs[3][1]) for i in range(403, 430))]
    items = [(i, text(int(draw.integers(0, 12)))) for i in range(30)] + [(30, None), (31, "unheardof"), (32, vocabulary[0])]
    got = ranked_search.rank_documents(
        spark.createDataFrame([*docs, (None, "beta")], "doc_id bigint, text string").withColumn("item", F.lit(1)),
        spark.createDataFrame([*items, (None, "beta")], "item_id bigint, text string"), k=7)
    assert {tuple(r) for r in got.collect()} == rank(docs, items, 7)


def test_tree_search_equals_scoring_everything(monkeypatch):
    monkeypatch.setattr(ranked_search, "LEAF_DOCUMENTS", 8)
    draw = np.random.default_rng(7)
    matrix = draw.integers(1, 10**9, (2000, 40)) * (draw.random((2000, 40)) < 0.1) * draw.choice([1, 100, 10**5], (2000, 1))
    matrix[500:800] = matrix[500]  # copies
    row, term = np.nonzero(matrix)
    tree = ranked_search.BallTree(list(range(2000)), row, term, matrix[row, term], 40)
    assert sum(leaf is not None for leaf in tree.leaves) > 100
    for _ in range(60):
        terms = np.sort(draw.choice(40, draw.integers(1, 15), replace=False))
        scores = matrix[:, terms].sum(axis=1)
        expected = sorted((-int(s), i) for i, s in enumerate(scores) if s)[:10]
        assert tree.search(terms, [], 10) == expected
        better = [(-10**15, -1)]
        assert tree.search(terms, better, 10) == sorted(better + expected)[:10]


def test_ranking_without_documents(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "beta")], "item_id bigint, text string")
    assert ranked_search.rank_documents(empty, items).count() == 0
    assert ranked_search.rank_documents(empty.union(items), items.limit(0)).count() == 0
