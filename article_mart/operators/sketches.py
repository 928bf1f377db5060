"""Approximate distinct counts, quantiles and frequent words with bounded memory.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles the
Greenwald-Khanna summary behind ``percentile_approx``: both merge per-task
sketches, so a group holding a third of all rows costs one small sketch per
task rather than a gathered list of its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from article_mart.functions.sentiment import with_sentiment
from article_mart.functions.text import clean_text, whitespace_class
from article_mart.operators.star import source_key

# Relative standard deviation of the distinct-count sketches (about 1%).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.25, 0.5, 0.75, 0.99)


def distinct_authors_by_source(articles: DataFrame) -> DataFrame:
    """Articles and estimated distinct authors per slug (NULL slug as 'unknown')."""
    return articles.groupBy(source_key().alias("source_id")).agg(
        F.count(F.lit(1)).alias("articles"),
        F.approx_count_distinct("author", DISTINCT_RSD).alias("approx_authors"),
    )


def content_length_quantiles(articles: DataFrame) -> DataFrame:
    """Quartiles and 99th percentile of body length in UTF-8 bytes, per label."""
    labelled = with_sentiment(articles).where(F.col("content").isNotNull())
    length = F.octet_length("content").cast("long")
    q = F.percentile_approx(length, list(QUANTILES), QUANTILE_ACCURACY)
    out = labelled.groupBy("sentiment").agg(F.count(F.lit(1)).alias("articles"), q.alias("_q"))
    return out.select(
        "sentiment",
        "articles",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p99"))],
    )


def delivery_date(export_file="export_file"):
    """The yyyy-MM-dd delivery folder of a landed export path."""
    c = F.col(export_file) if isinstance(export_file, str) else export_file
    return F.to_date(F.regexp_extract(c, r"landing/[^/]+/(\d{4}-\d{2}-\d{2})/", 1))


def daily_distinct_urls(lines: DataFrame) -> DataFrame:
    """Landed rows and estimated distinct cleaned urls per delivery date."""
    return lines.groupBy(delivery_date().alias("delivery_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(clean_text("url"), DISTINCT_RSD).alias("approx_urls"),
    )


# Words rarer than this share of all headline words are not listed.
LEAST_SHARE = 0.005


def title_words(articles: DataFrame) -> DataFrame:
    """Lowercased headline tokens split on Unicode whitespace, one row each."""
    tokens = F.split(F.lower("title"), whitespace_class() + "+")
    return (
        articles.where(F.col("title").isNotNull())
        .select(F.explode(tokens).alias("word"))
        .where(F.col("word") != "")
    )


def top_title_words(articles: DataFrame, k: int = 50) -> DataFrame:
    """The k most frequent headline words, of those that make up at least ``LEAST_SHARE`` of all.

    Counting is exact with map-side combining, which is already within any
    approximate-counting tolerance; only the per-word totals are shuffled.
    """
    counts = title_words(articles).groupBy("word").agg(F.count(F.lit(1)).alias("approx_count"))
    total = counts.agg(F.sum("approx_count").alias("_total"))
    frequent = counts.join(F.broadcast(total)).where(F.col("approx_count") >= LEAST_SHARE * F.col("_total"))
    top = frequent.orderBy(F.col("approx_count").desc(), F.col("word")).limit(k)
    return top.select("word", "approx_count")
