"""Declared schemas of the article table, the export shapes and the star tables."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

ARTICLE_VALUE_COLUMNS = (
    "source_id",
    "source_name",
    "author",
    "title",
    "description",
    "url",
    "url_to_image",
    "published_at",
    "content",
    "raw_published_at",
)
ARTICLE_COLUMNS = ("id",) + ARTICLE_VALUE_COLUMNS + ("created_at",)
TEXT_VALUE_COLUMNS = tuple(c for c in ARTICLE_VALUE_COLUMNS if c != "published_at")

ARTICLES = T.StructType(
    [T.StructField("id", T.LongType())]
    + [
        T.StructField(c, T.TimestampNTZType() if c == "published_at" else S)
        for c in ARTICLE_VALUE_COLUMNS
    ]
    + [T.StructField("created_at", T.TimestampType())]
)

ARTICLES_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ARTICLES.fields)

# Current export header and the older header without slug, name and image link.
FEED_COLUMNS = (
    "source",
    "source_id",
    "source_name",
    "author",
    "title",
    "description",
    "url",
    "urlToImage",
    "publishedAt",
    "content",
)
LEGACY_FEED_COLUMNS = ("source", "author", "title", "description", "url", "publishedAt", "content")

# The ten loader columns an export is conformed to, before cleaning.
CONFORMED_COLUMNS = (
    "source_id",
    "source_name",
    "author",
    "title",
    "description",
    "url",
    "url_to_image",
    "raw_published_at",
    "content",
)

DIM_DATE = T.StructType(
    [
        T.StructField("date_key", T.DateType()),
        T.StructField("published_year", T.IntegerType()),
        T.StructField("published_month", T.IntegerType()),
        T.StructField("published_day", T.IntegerType()),
    ]
)
DIM_SOURCE = T.StructType([T.StructField("source_id", S), T.StructField("source_name", S)])

FACT_COLUMNS = (
    "article_id",
    "date_key",
    "source_id",
    "author",
    "title",
    "url",
    "sentiment",
    "published_year",
    "published_month",
    "etl_loaded_at",
)
FACT_PARTITION_COLUMNS = ("published_year", "published_month")
FACT = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("date_key", T.DateType()),
        T.StructField("source_id", S),
        T.StructField("author", S),
        T.StructField("title", S),
        T.StructField("url", S),
        T.StructField("sentiment", S),
        T.StructField("published_year", T.IntegerType()),
        T.StructField("published_month", T.IntegerType()),
        T.StructField("etl_loaded_at", S),
    ]
)
# Column order of the fact as stored in its folder: partition columns last.
FACT_STORED = T.StructType(
    [f for f in FACT.fields if f.name not in FACT_PARTITION_COLUMNS]
    + [f for f in FACT.fields if f.name in FACT_PARTITION_COLUMNS]
)

# Label counts kept beside the fact, partitioned as it is.
SOURCE_MONTH_COUNTS = T.StructType(
    [T.StructField("source_id", S)]
    + [T.StructField(c, T.LongType()) for c in ("positive", "negative", "neutral", "articles")]
    + [T.StructField(c, T.IntegerType()) for c in FACT_PARTITION_COLUMNS]
)

STAR_SCHEMAS = {"dim_date": DIM_DATE, "dim_source": DIM_SOURCE, "fact_articles": FACT_STORED}
STAR_PARTITIONS = {"dim_date": (), "dim_source": (), "fact_articles": FACT_PARTITION_COLUMNS}

# Everything that is published and catalogued: the star and what is kept beside it.
PUBLISHED_SCHEMAS = STAR_SCHEMAS | {"source_month_counts": SOURCE_MONTH_COUNTS}
PUBLISHED_PARTITIONS = STAR_PARTITIONS | {"source_month_counts": FACT_PARTITION_COLUMNS}
