"""Hard negatives against a comparison of all rows."""

from __future__ import annotations

import math
import random

import pytest

from article_mart.llm import hard_negatives as module
from article_mart.llm.hard_negatives import hard_negatives


def expected(rows, anchors) -> set[tuple]:
    """Positives and negatives of every anchor by sorting all rows."""
    finite = lambda v: v and all(x is not None and math.isfinite(x) for x in v)
    known = {i: (l, [math.floor(256 * x) for x in v]) for i, l, v in rows if i is not None and l is not None and finite(v)}
    out = set()
    for a in anchors & known.keys():
        label, v = known[a]
        scores = [(-sum(x * y for x, y in zip(v, w)), i) for i, (_, w) in known.items() if i != a and len(w) == len(v)]
        for p, positive in [x for x in sorted(scores) if known[x[1]][0] == label][:5]:
            window = [(s, i) for s, i in sorted(scores) if known[i][0] != label and 30 * -p <= 100 * -s <= 90 * -p]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(window[:10], 1)}
    return out


@pytest.mark.parametrize("block, anchors", [(module.BLOCK_NUMBERS, module.ANCHOR_ROWS), (300, 7)])
def test_negatives_are_those_of_a_full_comparison(spark, spread, monkeypatch, block, anchors):
    monkeypatch.setattr(module, "BLOCK_NUMBERS", block)
    monkeypatch.setattr(module, "ANCHOR_ROWS", anchors)
    rnd = random.Random(6)
    near = lambda v: [x + rnd.gauss(0, 0.3) for x in v]
    centres = [[rnd.gauss(0, 0.5) for _ in range(10)] for _ in range(4)]
    rows = [(i, rnd.randrange(3), near(rnd.choice(centres))) for i in range(300)]
    rows += [(300 + i, i % 3, list(centres[0])) for i in range(60)]  # copies, so that scores tie
    rows += [(400, 1, None), (401, None, centres[0]), (402, 1, [math.nan] * 10), (403, 1, [None, *centres[0][1:]])]
    rows += [(404, 1, [math.inf] * 10), (405, 1, [0.0] * 10), (406, 9, [1.0] * 10), (407, 1, [1.0, 2.0]), (408, 2, [1.0, 1.0])]
    rows += [(409, 1, []), (410, 1, [2.0, 2.0]), (-3, 0, near(centres[1])), (None, 1, centres[2])]
    vectors = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "vec_id long, label int, embedding array<double>, part int")
    found = hard_negatives(vectors, vectors.where("vec_id % 5 = 0"))
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) > 500
    assert set(got) == expected(rows, {i for i, _, _ in rows if i is not None and i % 5 == 0})
    assert hard_negatives(vectors.limit(0), vectors).collect() == []


def test_a_repeated_row_counts_once_and_huge_components_take_no_part(spark):
    rows = [(1, 0, [1.0]), (2, 0, [1.0]), (2, 0, [1.0]), (3, 1, [0.5]), (3, 1, [0.5]), (4, 0, [1e300])]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = [tuple(r) for r in hard_negatives(vectors, vectors.where("vec_id = 1")).collect()]
    assert got == [(1, 2, 1, 3, 65536, 32768)]
