"""Repeated and duplicate articles: by url, by every value column, by slug name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from article_mart.operators.star import source_key, source_label
from article_mart.schemas import ARTICLE_VALUE_COLUMNS
from article_mart.session import stored


def duplicate_urls(articles: DataFrame) -> DataFrame:
    """Urls stored on two or more rows, with how many rows and slugs share each.

    The repeated urls are found first, so only their rows are counted by distinct values.
    """
    stored_urls = articles.where(F.col("url").isNotNull()).select("id", "url", source_key().alias("_source"))
    repeated = stored_urls.groupBy("url").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") >= 2)
    return (
        stored_urls.join(stored(repeated.select("url"), "repeated-urls"), "url")
        .groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("id").alias("distinct_ids"),
            F.countDistinct("_source").alias("sources"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )


def dedupe_by_url(articles: DataFrame) -> DataFrame:
    """One row per url (the smallest id) plus every row without a url.

    The smallest id per url comes from a partial aggregation.  The few later ids
    are stored and taken out with an anti-join, so the articles themselves stay
    where they are as long as those ids are small enough to broadcast.
    """
    shared = (
        articles.where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(F.min("id").alias("_first"), F.max("id").alias("_last"))
        .where(F.col("_first") != F.col("_last"))
    )
    later = articles.select("id", "url").join(shared, "url").where(F.col("id") != F.col("_first"))
    return articles.join(stored(later.select("id"), "repeated-urls"), "id", "left_anti")


def row_digest(columns=ARTICLE_VALUE_COLUMNS) -> Column:
    """SHA-256 of the named columns; rows that are equal in them (NULL equal to NULL) share it."""
    return F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in columns])), 256)


def repeated_articles(articles: DataFrame) -> DataFrame:
    """Groups of rows equal in every value column (NULL equal to NULL).

    Rows are compared by their digests, so no text is shuffled.
    """
    return (
        articles.select("id", "created_at", row_digest().alias("_digest"))
        .groupBy("_digest")
        .agg(
            F.min("id").alias("first_id"),
            F.count(F.lit(1)).alias("copies"),
            F.sort_array(F.collect_list("id")).alias("ids"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
        .where(F.col("copies") >= 2)
        .drop("_digest")
    )


def repeats_to_remove(articles: DataFrame) -> DataFrame:
    """Every article that repeats an earlier one in all value columns: id, kept_id, created_at.

    Only digests and ids are shuffled.  Of each group the smallest id stays.
    """
    digests = stored(articles.select("id", "created_at", row_digest().alias("_digest")), "digests")
    kept = digests.groupBy("_digest").agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("_copies"))
    repeated = stored(kept.where(F.col("_copies") > 1).drop("_copies"), "repeated")
    return digests.join(repeated, "_digest").where(F.col("id") != F.col("kept_id")).select("id", "kept_id", "created_at")


def source_name_conflicts(articles: DataFrame) -> DataFrame:
    """Slugs carried with two or more names, and the fan-out of a plain join."""
    pairs = articles.select(source_key().alias("source_id"), source_label().alias("name"))
    per_id = pairs.groupBy("source_id").agg(
        F.sort_array(F.collect_set("name")).alias("names"),
        F.count(F.lit(1)).alias("articles"),
    )
    return (
        per_id.where(F.size("names") >= 2)
        .withColumn("fanout", F.col("articles") * F.size("names"))
        .select("source_id", "names", "articles", "fanout")
    )


# Reference SQL (DuckDB) of the reports above, over the table db_articles.
DUPLICATE_URLS_SQL = (
    "SELECT url, count(*) AS rows, count(DISTINCT id) AS distinct_ids, "
    "count(DISTINCT coalesce(source_id, 'unknown')) AS sources, min(id) AS first_id, "
    "max(id) AS last_id FROM db_articles WHERE url IS NOT NULL GROUP BY url HAVING count(*) >= 2"
)
DEDUPE_ARTICLES_BY_URL_SQL = (
    "SELECT * FROM db_articles WHERE url IS NULL OR id IN "
    "(SELECT min(id) FROM db_articles WHERE url IS NOT NULL GROUP BY url)"
)
REPEATED_ARTICLE_REPORT_SQL = (
    "SELECT min(id) AS first_id, count(*) AS copies, list_sort(list(id)) AS ids, "
    "min(created_at) AS first_created_at, max(created_at) AS last_created_at FROM db_articles "
    "GROUP BY " + ", ".join(ARTICLE_VALUE_COLUMNS) + " HAVING count(*) >= 2"
)
SOURCE_NAME_CONFLICTS_SQL = (
    "SELECT source_id, list_sort(list(DISTINCT name)) AS names, count(*) AS articles, "
    "count(*) * count(DISTINCT name) AS fanout FROM (SELECT coalesce(source_id, 'unknown') "
    "AS source_id, coalesce(source_name, 'Unknown') AS name FROM db_articles) "
    "GROUP BY source_id HAVING count(DISTINCT name) >= 2"
)
