"""Connected components and near-duplicate bodies against brute force."""

from __future__ import annotations

import random

import pytest

from article_mart.operators import near_duplicates
from article_mart.operators.graph import connected_components
from article_mart.operators.near_duplicates import near_duplicate_pairs, with_shingles
from article_mart.operators.stories import story_clusters
from article_mart.schemas import ARTICLES


def union_find(items, links):
    parent = {i: i for i in items}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: find(i) for i in items}


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    # A long chain, a hot group holding a third of the items, and singletons.
    memberships = [(i, f"chain{i // 2}") for i in range(40)] + [(i + 1, f"chain{i // 2}") for i in range(0, 40, 2)]
    memberships += [(100 + i, "hot") for i in range(60)]
    memberships += [(rnd.randint(200, 260), f"r{rnd.randint(0, 20)}") for _ in range(60)]
    df = spark.createDataFrame(memberships, "item long, group string")
    got = {r.item: r.component for r in connected_components(df).collect()}
    by_group = {}
    for item, group in memberships:
        by_group.setdefault(group, []).append(item)
    links = [(members[0], m) for members in by_group.values() for m in members]
    expected = union_find({i for i, _ in memberships}, links)
    assert got == expected


def test_long_chain_is_one_component(spark):
    # 400 items in one chain: item i and i + 1 share group i.
    memberships = [(i, f"g{i}") for i in range(400)] + [(i + 1, f"g{i}") for i in range(400)]
    memberships += [(1000, "alone")]
    df = spark.createDataFrame(memberships, "item long, group string")
    got = {r.item: r.component for r in connected_components(df).collect()}
    assert got == {**{i: 0 for i in range(401)}, 1000: 1000}


def _articles(spark, rows):
    """Articles made up for the test from (id, url, title, body)."""
    full = [(i, None, None, None, title, None, url, None, None, body, None, None) for i, url, title, body in rows]
    return spark.createDataFrame(full, ARTICLES)


def test_story_clusters_link_by_url_or_title(spark):
    rows = [
        (1, "u1", "Same  Story", None),
        (2, "u2", "same story", None),
        (3, "u2", "Other", None),
        (4, None, None, None),
        (5, "u3", "other", None),
        (6, None, "Lonely", None),
    ]
    got = {r.id: (r.cluster_id, r.cluster_size) for r in story_clusters(_articles(spark, rows)).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 5: (1, 4), 4: (4, 1), 6: (6, 1)}


def test_near_duplicates_cover_every_similar_pair(spark):
    rnd = random.Random(9)
    vocab = [f"w{i}" for i in range(400)]
    base = [" ".join(rnd.choice(vocab) for _ in range(120)) for _ in range(6)]
    rows = []
    for i in range(60):
        words = base[i % 6].split()
        if i >= 6:
            words[rnd.randrange(len(words))] = "edit"  # a small rewrite of the base body
        rows.append((i + 1, None, None, " ".join(words)))
    rows.append((100, None, None, " ".join(rnd.choice(vocab) for _ in range(120))))
    df = _articles(spark, rows)
    pairs = near_duplicate_pairs(df, 0.8).collect()
    shingles = {r.id: set(r.shingles) for r in with_shingles(df).collect()}
    for p in pairs:
        a, b = shingles[p.article_id], shingles[p.duplicate_of]
        assert abs(p.similarity - len(a & b) / len(a | b)) < 1e-12 and p.similarity >= 0.8
    linked = union_find(shingles, [(p.article_id, p.duplicate_of) for p in pairs])
    ids = sorted(shingles)
    for x in ids:
        for y in ids:
            if x < y and len(shingles[x] & shingles[y]) / len(shingles[x] | shingles[y]) >= 0.95:
                assert linked[x] == linked[y]
    assert all(100 not in (p.article_id, p.duplicate_of) for p in pairs)


def test_halved_rewritten_and_identical_bodies_are_found(spark):
    rnd = random.Random(4)
    words = [f"w{rnd.randrange(500)}" for _ in range(200)]
    rewritten = words[:90] + ["another", "phrase"] + words[92:]
    other = [f"v{rnd.randrange(500)}" for _ in range(200)]
    bodies = [words, words, words[:100], rewritten, other, words[:5]]
    df = _articles(spark, [(i + 1, None, None, " ".join(b)) for i, b in enumerate(bodies)])
    found = {(p.article_id, p.duplicate_of): p for p in near_duplicate_pairs(df).collect()}
    assert set(found) == {(2, 1), (3, 1), (4, 1)}
    assert found[2, 1].similarity == 1 and found[3, 1].similarity < 0.6 and found[3, 1].containment == 1


@pytest.mark.parametrize("block_rows", [1000, 2])
def test_cut_bodies_are_found_behind_others_with_the_same_opening(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block_rows)
    rnd = random.Random(6)
    byline = [f"agency{i}" for i in range(8)]
    whole = [byline + [f"{i}w{rnd.randrange(500)}" for _ in range(300)] for i in range(8)]
    # The smallest id resembles no other body; five of the rest come back cut to a tenth.
    bodies = whole + [words[:38] for words in whole[3:]]
    df = _articles(spark, [(i + 1, None, None, " ".join(b)) for i, b in enumerate(bodies)])
    found = {(p.article_id, p.duplicate_of): p for p in near_duplicate_pairs(df).collect()}
    assert set(found) == {(i + 6, i + 1) for i in range(3, 8)}
    assert all(p.containment == 1 and p.similarity < 0.2 for p in found.values())
