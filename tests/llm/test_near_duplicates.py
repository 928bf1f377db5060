"""Near-duplicate groups against a comparison of every pair."""

from __future__ import annotations

import random

import numpy as np

from article_mart.llm import near_duplicates
from article_mart.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.brute import components, shingles

SCHEMA = "doc_id long, text string, component_id string"  # the last clashes with a result column


def made_up_documents() -> list[tuple]:
    rnd = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["ÉTÉ", "été", "x y"]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "One two"), (4, "one  TWO"), (5, "one two three four five")]
    for base in range(6):
        words = [rnd.choice(vocabulary) for _ in range(150)]
        for copy in range(14):
            changed = list(words)
            for _ in range(copy % 7):
                changed[rnd.randrange(150)] = rnd.choice(vocabulary)
            rows.append((10 + base * 20 + copy, (" " if copy % 2 else "\n").join(changed).upper() if copy == 3 else " ".join(changed)))
    rows.append((200, " ".join(rnd.choice(vocabulary) for _ in range(30_000))))
    rnd.shuffle(rows)
    return rows


def expected_groups(rows, similar):
    sets = {i: shingles(t) for i, t in rows}
    linked = lambda a, b: bool(sets[a] and sets[b]) and 100 * len(sets[a] & sets[b]) >= similar * len(sets[a] | sets[b])
    return {i: (len(sets[i]), c, i == c) for i, c in components(sorted(sets), linked).items()}


def test_groups_equal_those_of_all_pairs(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()}
    assert got == expected_groups(rows, 85)


def test_members_unlike_the_smallest_id_are_still_linked(spark, monkeypatch):
    # Each text differs from the one before in a few places, so the ends of the chain are unlike.
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 3)
    rnd = random.Random(8)
    words = [f"v{rnd.randrange(10_000)}" for _ in range(400)]
    rows = []
    order = list(range(12))
    rnd.shuffle(order)
    for i in order:
        rows.append((i, " ".join(words)))
        for _ in range(4):
            words[rnd.randrange(400)] = f"n{rnd.randrange(10_000)}"
    docs = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()}
    assert got == expected_groups(rows, 85)


def test_odd_rows_and_empty_tables(spark):
    rows = [(1, "a b c", None), (1, "a b c", None), (None, "a b c", None), (2, "a b c", None), (3, "z", None), (3, "y", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(near_duplicate_groups(docs).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in got if r.doc_id] == [(1, 1, True)] * 2 + [(2, 1, False)] + [(3, 3, True)] * 2
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]
    assert drop_near_duplicates(docs).count() == 5
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_estimates_follow_the_similarity():
    rnd = np.random.default_rng(1)
    for share in (0.5, 0.85, 0.95):
        errors = []
        for _ in range(30):
            pool = rnd.integers(0, 2**63, 2000, dtype=np.uint64)
            common = int(1000 * 2 * share / (1 + share))
            a, b = pool[:1000], np.concatenate([pool[:common], pool[1000 : 2000 - common]])
            sketches = [near_duplicates._sketch(np.zeros(1000, np.int64), x, 1) for x in (a, b)]
            errors.append(near_duplicates._estimates(*sketches)[0] - common / (2000 - common))
        assert abs(np.mean(errors)) < 0.03
