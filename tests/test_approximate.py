"""Sketch-based queries within their error bounds, and reproducible sampling."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from article_mart.functions.sentiment import with_sentiment
from article_mart.jobs import reports
from article_mart.operators.sketches import title_words
from article_mart.operators.star import source_key
from article_mart.sources.tables import read_articles, read_feeds


def within(approx, exact):
    return abs(approx - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_distinct_authors(spark, sf001):
    got = {r.source_id: r for r in reports.approx_distinct_authors_by_source(spark, sf001).collect()}
    exact = read_articles(spark, sf001).groupBy(source_key().alias("s")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("author").alias("d")
    )
    for r in exact.collect():
        assert got[r.s].articles == r.n
        assert within(got[r.s].approx_authors, r.d)


def test_daily_distinct_urls(spark, sf001):
    from article_mart.functions.text import clean_text
    from article_mart.operators.sketches import delivery_date

    got = {r.delivery_date: r for r in reports.approx_daily_distinct_urls(spark, sf001).collect()}
    feed, legacy = read_feeds(spark, sf001)
    lines = feed.select("export_file", "url").unionByName(legacy.select("export_file", "url"))
    exact = lines.groupBy(delivery_date().alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct(clean_text("url")).alias("u")
    )
    for r in exact.collect():
        assert got[r.d].rows == r.n and within(got[r.d].approx_urls, r.u)


def test_length_quantiles_rank_error(spark, sf001):
    got = {r.sentiment: r for r in reports.approx_content_length_quantiles(spark, sf001).collect()}
    labelled = with_sentiment(read_articles(spark, sf001)).where(F.col("content").isNotNull())
    for lab, row in got.items():
        values = sorted(r[0] for r in labelled.where(F.col("sentiment") == lab).select(F.octet_length("content")).collect())
        n = len(values)
        assert row.articles == n
        for p, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.99, row.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_top_title_words(spark, sf001):
    got = {r.word: r.approx_count for r in reports.approx_top_title_words(spark, sf001).collect()}
    words = title_words(read_articles(spark, sf001))
    total = words.count()
    exact = {r.word: r.n for r in words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert len(got) <= 50
    for w, n in exact.items():
        if n > 0.01 * total:
            assert w in got
    for w, c in got.items():
        assert abs(c - exact[w]) <= 0.001 * total
        assert exact[w] >= 0.005 * total - 0.001 * total


def test_stratified_sample(spark, sf001):
    first = reports.stratified_sample_by_sentiment(spark, sf001)
    rows = first.collect()
    again = reports.stratified_sample_by_sentiment(spark, sf001).collect()
    assert sorted(rows) == sorted(again)
    labelled = {r.id: (r.sentiment, r.title) for r in with_sentiment(read_articles(spark, sf001)).collect()}
    for r in rows:
        assert labelled[r.id] == (r.sentiment, r.title)
    per_label = {}
    for sentiment, _ in labelled.values():
        per_label[sentiment] = per_label.get(sentiment, 0) + 1
    for lab, n in per_label.items():
        kept = sum(1 for r in rows if r.sentiment == lab)
        assert abs(kept - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
