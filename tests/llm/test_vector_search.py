"""Graph search against a comparison with every vector."""

from __future__ import annotations

import numpy as np

from article_mart.llm import vector_search
from article_mart.llm.vector_search import nearest_vectors


def test_most_true_neighbours_are_found_with_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 600)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 40)
    rnd = np.random.default_rng(5)
    x = rnd.normal(size=(1500, 16)) * rnd.uniform(0.5, 2, size=(1500, 1))
    x[600:900] = x[600]  # a third of the rest are copies
    vectors = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, score int")
    got = {}
    for r in nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    hits = 0
    for query in range(0, 1500, 20):
        found = sorted(got[query])
        assert [rank for rank, _, _ in found] == list(range(1, 21))
        assert np.allclose([s for _, _, s in found], [x[query] @ x[i] for _, i, _ in found], rtol=1e-12)
        assert [(-s, i) for _, i, s in found] == sorted((-s, i) for _, i, s in found)
        scores = x @ x[query]
        scores[query] = -np.inf
        best = sorted(range(1500), key=lambda i: (-round(scores[i], 9), i))[:20]
        hits += len(set(best) & {i for _, i, _ in found})
    assert hits / (75 * 20) >= 0.95


def test_very_long_vectors_do_not_hide_neighbours_of_others(spark):
    x = np.random.default_rng(8).normal(size=(1500, 16))
    x[7] *= 10_000
    x[8] *= 1e200
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for query in range(0, 1500, 20):
        scores = x @ x[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20].tolist()) & got[query])
        assert len(got[query]) == 20
    assert hits / (75 * 20) >= 0.95


def test_few_and_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [3.0, 4.0]), (2, [3.0, 4.0]), (2, [3.0, 4.0]), (3, None), (4, [0.0, 0.0]), (5, [float("inf"), 1.0]), (6, [None, 1.0]), (7, [1.0]), (None, [9.0, 9.0]), (8, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in nearest_vectors(vectors, vectors.where("vec_id in (0, 3, 7)")).collect())
    assert got == [(0, 1, 1, 3.0), (0, 2, 2, 3.0)]
    assert nearest_vectors(vectors.limit(0), vectors).count() == 0
    assert nearest_vectors(vectors, vectors.limit(0)).count() == 0
