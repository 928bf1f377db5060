"""Enrichment and the star schema: a date dimension, a source dimension and the fact.

All three tables come from one enriched projection of the article table.  The
date dimension holds only dates that occur; the source dimension holds every
distinct (slug, name) pair with placeholders for missing values, so one slug may
carry several names.  ``source_one_per_id`` reduces it to one display name per
slug with a single aggregation, so joins to the fact never multiply rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from article_mart.functions.sentiment import article_text, with_sentiment
from article_mart.functions.timestamps import run_stamp_text
from article_mart.schemas import FACT_COLUMNS

UNKNOWN_ID = "unknown"
UNKNOWN_NAME = "Unknown"


def source_key(c="source_id") -> Column:
    """The slug with NULL mapped to 'unknown'."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(UNKNOWN_ID))


def source_label(c="source_name") -> Column:
    """The outlet name with NULL mapped to 'Unknown'."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(UNKNOWN_NAME))


def with_date_parts(df: DataFrame, ts: str = "published_at") -> DataFrame:
    """Add calendar date, year, month and day of month (NULL when undated)."""
    return df.withColumns(
        {
            "published_date": F.to_date(F.col(ts)),
            "published_year": F.year(F.col(ts)),
            "published_month": F.month(F.col(ts)),
            "published_day": F.dayofmonth(F.col(ts)),
        }
    )


def labelled(articles: DataFrame) -> DataFrame:
    """Articles with their lexicon ``sentiment``."""
    return with_sentiment(articles)


def enrich(articles: DataFrame, run_stamp: datetime) -> DataFrame:
    """Add key, date parts, combined text, sentiment label and the run stamp."""
    out = articles.withColumn("article_id", F.col("id").cast("long"))
    out = with_date_parts(out)
    out = out.withColumn("article_text", article_text())
    out = with_sentiment(out)
    return out.withColumn("etl_loaded_at", F.lit(run_stamp_text(run_stamp)))


ENRICHED_COLUMNS = (
    "article_id",
    "source_id",
    "source_name",
    "published_date",
    "published_year",
    "published_month",
    "published_day",
    "article_text",
    "sentiment",
    "etl_loaded_at",
)


def dim_date(enriched: DataFrame) -> DataFrame:
    """One row per calendar date that occurs; parts are derived after the distinct."""
    dates = (
        enriched.select(F.col("published_date").alias("date_key"))
        .where(F.col("date_key").isNotNull())
        .distinct()
    )
    return dates.select(
        "date_key",
        F.year("date_key").alias("published_year"),
        F.month("date_key").alias("published_month"),
        F.dayofmonth("date_key").alias("published_day"),
    )


def dim_source(articles: DataFrame) -> DataFrame:
    """Distinct (slug, name) pairs after the placeholders, compared exactly."""
    return articles.select(
        source_key().alias("source_id"), source_label().alias("source_name")
    ).distinct()


def fact(enriched: DataFrame) -> DataFrame:
    """The article fact: one row per article, undated ones included."""
    return enriched.select(
        "article_id",
        F.col("published_date").alias("date_key"),
        source_key().alias("source_id"),
        "author",
        "title",
        "url",
        "sentiment",
        "published_year",
        "published_month",
        "etl_loaded_at",
    ).select(*FACT_COLUMNS)


def display_name(names_min: Column, source_id: Column) -> Column:
    """'Unknown' for the slug 'unknown', else the smallest real name or 'Unknown'."""
    return F.when(source_id == UNKNOWN_ID, F.lit(UNKNOWN_NAME)).otherwise(
        F.coalesce(names_min, F.lit(UNKNOWN_NAME))
    )


def smallest_real_name(name: Column) -> Column:
    """Aggregate: the smallest name in binary order other than 'Unknown'."""
    return F.min(F.when(name != UNKNOWN_NAME, name))


def source_one_per_id(articles: DataFrame) -> DataFrame:
    """One display name per slug, with how many distinct names the slug carries."""
    pairs = dim_source(articles)
    return pairs.groupBy("source_id").agg(
        display_name(smallest_real_name(F.col("source_name")), F.col("source_id")).alias(
            "source_name"
        ),
        F.count(F.lit(1)).alias("name_count"),
    )


def fact_with_dimensions(articles: DataFrame) -> DataFrame:
    """Each article's fact keys with its day of month and one source display name.

    The one-name-per-slug table is joined on the slug; it has one row per slug,
    so the join cannot multiply rows.  Spark's adaptive execution turns the join
    into a broadcast join at run time when that table proves small.
    """
    base = with_sentiment(with_date_parts(articles)).select(
        F.col("id").cast("long").alias("article_id"),
        F.col("published_date").alias("date_key"),
        "published_day",
        source_key().alias("source_id"),
        "sentiment",
    )
    names = source_one_per_id(articles).select("source_id", "source_name")
    return base.join(names, "source_id", "left").select(
        "article_id", "date_key", "published_day", "source_id", "source_name", "sentiment"
    )


# Reference SQL (DuckDB) of the dimensions and the star join, over db_articles.
BUILD_DIM_DATE_SQL = (
    "SELECT DISTINCT CAST(published_at AS DATE) AS date_key, "
    "CAST(year(published_at) AS INTEGER) AS published_year, "
    "CAST(month(published_at) AS INTEGER) AS published_month, "
    "CAST(day(published_at) AS INTEGER) AS published_day "
    "FROM db_articles WHERE published_at IS NOT NULL"
)
BUILD_DIM_SOURCE_SQL = (
    "SELECT DISTINCT coalesce(source_id, 'unknown') AS source_id, "
    "coalesce(source_name, 'Unknown') AS source_name FROM db_articles"
)
SOURCE_DIMENSION_ONE_PER_ID_SQL = (
    "SELECT source_id, CASE WHEN source_id = 'unknown' THEN 'Unknown' ELSE "
    "coalesce(min(source_name COLLATE \"binary\") FILTER (WHERE source_name <> 'Unknown'), "
    "'Unknown') END AS source_name, count(*) AS name_count FROM (" + BUILD_DIM_SOURCE_SQL + ") "
    "GROUP BY source_id"
)


def _fact_with_dimensions_sql() -> str:
    from article_mart.functions.sentiment import LABELLED_ARTICLES_SQL

    return (
        "WITH labelled AS (" + LABELLED_ARTICLES_SQL + "), names AS ("
        + SOURCE_DIMENSION_ONE_PER_ID_SQL
        + ") SELECT l.id AS article_id, CAST(l.published_at AS DATE) AS date_key, "
        "CAST(day(l.published_at) AS INTEGER) AS published_day, "
        "coalesce(l.source_id, 'unknown') AS source_id, n.source_name, l.sentiment "
        "FROM labelled l LEFT JOIN names n ON coalesce(l.source_id, 'unknown') = n.source_id"
    )


FACT_WITH_DIMENSIONS_SQL = _fact_with_dimensions_sql()
