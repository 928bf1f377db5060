"""Large lexicons, authors and trending words against plain versions."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from article_mart.functions import lexicons
from article_mart.jobs import exports, reports
from article_mart.operators import authors
from article_mart.plans.articles import classify, lexicon_word_candidates, trending_words
from article_mart.schemas import ARTICLES
from article_mart.sources.tables import read_articles


def articles_of(spark, rows: list[dict]):
    return spark.createDataFrame([tuple({"id": i, **row}.get(c) for c in ARTICLES.names) for i, row in enumerate(rows)], ARTICLES)


@pytest.mark.parametrize("most", [lexicons.MOST_WORDS, 3_000])
def test_ten_thousand_words_count_as_by_plain_search(spark, monkeypatch, most):
    monkeypatch.setattr(lexicons, "MOST_WORDS", most)
    rnd = random.Random(1)
    some = lambda n: "".join(rnd.choice("abcé ") for _ in range(n))
    words = {(some(rnd.randrange(1, 8)), rnd.choice(["positive", "negative"])) for _ in range(30_000)}
    assert len(words) > 10_000
    rows = [{"title": some(rnd.randrange(60)).upper(), "content": some(rnd.randrange(200))} for _ in range(40)] + [{}]
    lexicon = spark.createDataFrame([*words, ("", "positive"), (None, "negative")], "word string, polarity string")
    got = {r.article_id: (r.positive_hits, r.negative_hits) for r in lexicons.relabelled(articles_of(spark, rows), lexicon).collect()}
    for i, row in enumerate(rows):
        text = f"{row.get('title', '')}  {row.get('content', '')}".lower()
        assert got[i] == tuple(sum(w in text for w, p in words if p == polarity) for polarity in ("positive", "negative"))


def test_a_lexicon_that_no_word_widens_changes_no_label(spark, sf0001):
    articles = read_articles(spark, sf0001)
    same = lexicons.relabelled(articles, lexicons.widened_lexicon(lexicon_word_candidates(articles), articles=10**9))
    assert same.where("old_sentiment != new_sentiment").isEmpty() and same.count() == articles.count()
    wider = reports.relabel_with_wider_lexicon(spark, sf0001)
    old = {tuple(r) for r in wider.select("article_id", "old_sentiment").collect()}
    assert old == {(r.article_id, r.sentiment) for r in classify(articles).collect()}


def test_bylines_become_persons(spark):
    spaces = "  "
    bylines = ["by Ann  Lee, bob ,, ANN LEE", f"{spaces}BY\tBob{spaces}", "Byron Bay", "By", " , ", None, "By By Ann", "İpek,i̇pek"]
    rows = articles_of(spark, [{"author": a} for a in bylines])
    links = {(r.article_id, r.position): (r.author_key, r.authors) for r in authors.article_authors(rows).collect()}
    assert links == {
        (0, 1): ("ann lee", 2), (0, 2): ("bob", 2), (1, 1): ("bob", 1), (2, 1): ("byron bay", 1),
        (3, 1): ("by", 1), (6, 1): ("by ann", 1), (7, 1): ("i̇pek", 1),
    }
    names = {r.author_key: r.author_name for r in authors.dim_author(rows).collect()}
    assert names == {"ann lee": "ANN LEE", "bob": "Bob", "byron bay": "Byron Bay", "by": "By", "by ann": "By Ann", "i̇pek": "i̇pek"}


def test_trending_words_by_exact_fractions(spark):
    rnd = random.Random(8)
    months = [dt.datetime(2023, m, 5) for m in (10, 11, 12)] + [dt.datetime(2024, m, 5) for m in (1, 3, 4)] + [None]
    rows = [{"content": " ".join(rnd.choice("Tea tea CAFÉ rain-snow 7x z y".split()) for _ in range(4)), "published_at": rnd.choice(months)} for _ in range(90)]
    uses: dict[int, Counter] = defaultdict(Counter)
    totals: Counter = Counter()
    for row in rows:
        if row["published_at"]:
            month = row["published_at"].year * 12 + row["published_at"].month - 1
            totals[month] += 1
            uses[month].update(set(re.findall(r"[^\W\d_]+", row["content"].lower())))
    expected = set()
    for month in totals:
        if month - 1 in totals:
            rises = {w: Fraction(n, totals[month]) - Fraction(uses[month - 1][w], totals[month - 1]) for w, n in uses[month].items()}
            best = sorted((-rise, word) for word, rise in rises.items() if rise > 0)[:3]
            expected |= {(month // 12, month % 12 + 1, i, word, uses[month][word]) for i, (_, word) in enumerate(best, 1)}
    assert {tuple(r)[:5] for r in trending_words(articles_of(spark, rows), 3).collect()} == expected


def test_loaders_together_add_what_one_adds(spark, sf0001):
    alone, together = (exports.concurrent_export_loads(spark, sf0001, loaders=n) for n in (1, 3))
    plain = lambda df: sorted(map(str, df.drop("id").collect()))
    assert plain(alone) == plain(together)
    first = max(r.id for r in read_articles(spark, sf0001).select("id").collect()) + 1
    assert sorted(r.id for r in together.select("id").collect()) == list(range(first, first + alone.count()))
