"""Syndication between outlets and words outside the lexicon, on rows made up for the tests."""

from __future__ import annotations

import datetime

from article_mart.functions.sentiment import NEGATIVE_WORDS, POSITIVE_WORDS
from article_mart.operators.stories import syndication_flow
from article_mart.plans.articles import lexicon_word_candidates
from article_mart.schemas import ARTICLES


def _articles(spark, rows):
    """Articles from (source_id, title, url, hour of publication)."""
    day = datetime.datetime(2024, 1, 1)
    at = lambda hour: None if hour is None else day + datetime.timedelta(hours=hour)
    full = []
    for i, (source, title, url, hour) in enumerate(rows, 1):
        known = {"id": i, "source_id": source, "title": title, "url": url, "published_at": at(hour)}
        full.append(tuple(known.get(c) for c in ARTICLES.names))
    return spark.createDataFrame(full, ARTICLES)


def test_followers_count_once_a_story_with_their_earliest_article(spark):
    good, bad = POSITIVE_WORDS[0], NEGATIVE_WORDS[0]
    rows = [
        ("a", good, "u1", 0), ("b", bad, "u1", 2), ("b", good, "u1", 5), ("a", good, "u1", 9),
        ("b", good, "u2", 3), ("a", good, "u2", 3), ("c", good, "u2", 4),
        ("a", good, None, 0), (None, good, "u1", 0), ("c", good, "u1", None), ("c", good, "u3", 1),
    ]
    got = {tuple(r) for r in syndication_flow(_articles(spark, rows)).collect()}
    assert got == {("a", "b", 2, 1.0, 1), ("a", "c", 1, 1.0, 0)}


def test_words_outside_the_lexicon(spark):
    good, bad = POSITIVE_WORDS[0], NEGATIVE_WORDS[0]
    rows = [
        (None, f"Tea tea {good} re{good}ed", None, None),
        (None, f"tea-CAFE\u0301 {bad} 7x", None, None),
        (None, "TEA", None, None),
        (None, None, None, None),
    ]
    got = {r.word: tuple(r)[1:] for r in lexicon_word_candidates(_articles(spark, rows)).collect()}
    assert got == {"tea": (3, 1, 1, 1, 0.0), "cafe\u0301": (1, 0, 1, 0, -1.0), "x": (1, 0, 1, 0, -1.0)}
