"""Jobs without reference SQL still run, and keep their laws, on tables with
NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from article_mart.jobs import reports, star
from article_mart.sources.tables import read_articles


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


def test_sketches_on_odd_rows(spark, odd):
    total = read_articles(spark, odd).count()
    assert reports.approx_distinct_authors_by_source(spark, odd).agg(F.sum("articles")).first()[0] == total
    quantiles = reports.approx_content_length_quantiles(spark, odd).collect()
    assert all(r.p25 <= r.p50 <= r.p75 <= r.p99 for r in quantiles)
    assert len(reports.approx_top_title_words(spark, odd).collect()) <= 50


def test_sample_and_near_duplicates_on_odd_rows(spark, odd):
    sample = reports.stratified_sample_by_sentiment(spark, odd)
    assert sample.count() == sample.select("id").distinct().count()
    pairs = reports.near_duplicate_bodies(spark, odd)
    assert pairs.where((F.col("similarity") < 0.8) | (F.col("article_id") == F.col("duplicate_of"))).count() == 0


def test_analyst_sql_on_odd_rows(spark, odd):
    result = star.adhoc_sql_over_star(spark, odd)
    assert result.agg(F.sum("articles")).first()[0] == read_articles(spark, odd).count()
