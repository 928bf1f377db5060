"""Sentiment summary jobs over the relational article table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from article_mart.plans import summaries
from article_mart.session import use_utc
from article_mart.sources.tables import read_articles


def _articles(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_articles(spark, folder)


def sentiment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Overall count and share of each label."""
    return summaries.distribution(_articles(spark, folder))


def sentiment_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts per publication date; undated articles form one group."""
    return summaries.by_day(_articles(spark, folder))


def sentiment_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts per publication year and month; undated articles form one group."""
    return summaries.by_month(_articles(spark, folder))


def sentiment_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts per publication year; undated articles form one group."""
    return summaries.by_year(_articles(spark, folder))


def sentiment_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts per UTC hour of publication."""
    return summaries.by_hour(_articles(spark, folder))


def sentiment_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts per ISO weekday of publication."""
    return summaries.by_weekday(_articles(spark, folder))


def sentiment_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts per slug with one display name each."""
    return summaries.by_source(_articles(spark, folder))


def sentiment_by_source_name(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts per outlet name as stored."""
    return summaries.by_source_name(_articles(spark, folder))


def sentiment_by_source_month(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts per slug and publication month."""
    return summaries.by_source_month(_articles(spark, folder))


def top_sources_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    """The ten slugs with the most articles."""
    return summaries.top_sources(_articles(spark, folder), 10)


def source_positive_share_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every slug ranked by its positive share."""
    return summaries.positive_share_rank(_articles(spark, folder))


def sentiment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts at four levels in one result."""
    return summaries.rollup(_articles(spark, folder))


def monthly_sentiment_change(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month change of each label's count."""
    return summaries.monthly_change(_articles(spark, folder))


def rolling_7day_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day counts and positive share."""
    return summaries.rolling_7day(_articles(spark, folder))


def daily_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Publication days whose article count is three deviations off the trailing 28 days."""
    return summaries.volume_anomalies(_articles(spark, folder))
