"""Linked vectors against the cosine of every pair."""

from __future__ import annotations

import numpy as np
import pytest

from article_mart.llm import vector_duplicates
from article_mart.llm.vector_duplicates import duplicate_vectors
from tests.llm.brute import components


def expected(rows, least=0.95):
    usable = {
        i: np.array(v, float)
        for i, v in rows
        if v is not None and None not in v and np.isfinite(v).all() and np.any(v)
    }

    def linked(a, b):
        if a not in usable or b not in usable or len(usable[a]) != len(usable[b]):
            return False
        x, y = usable[a], usable[b]
        return x @ y / np.sqrt((x @ x) * (y @ y)) >= least

    ids = sorted(i for i, _ in rows)
    groups = components(ids, linked)
    return {i: (sum(linked(i, j) for j in ids if j != i), groups[i], groups[i] == i) for i in ids}


@pytest.mark.parametrize("kind", ["float", "double"])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, kind):
    monkeypatch.setattr(vector_duplicates, "LIST_VECTORS", 40)
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", 25)
    rnd = np.random.default_rng(2)
    centres = rnd.normal(size=(25, 12))
    rows = []
    for i in range(420):
        v = centres[rnd.integers(25)] * rnd.uniform(0.1, 50) if i % 3 else rnd.normal(size=12)
        v = v + rnd.normal(size=12) * np.abs(v).mean() * rnd.choice([0, 0.05, 0.2, 0.4])
        rows.append((i, [float(np.float32(x)) for x in v]))
    rows += [(1000 + i, rows[7][1]) for i in range(30)]
    rows += [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (2003, [None, *[1.0] * 11]), (2004, []), (2005, [1.0, 2.0]), (2006, [2.0, 4.0])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], f"vec_id long, embedding array<{kind}>, first int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in duplicate_vectors(vectors).collect()}
    assert got == expected(rows)


def test_odd_ids_and_empty_tables(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.1]), (2, [0.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in duplicate_vectors(vectors).collect() if r.vec_id)
    assert got == [(1, 2, 1, True), (1, 2, 1, True), (2, 0, 2, True)]
    assert duplicate_vectors(vectors.limit(0)).count() == 0
