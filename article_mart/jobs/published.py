"""Jobs that change the published star while others read it."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from article_mart.functions.sentiment import LABELS
from article_mart.jobs.star import OVERWRITE_CHANGED_MONTHS_SQL, REBUILD_STAR_SCHEMA_SQL, RUN_STAMP, UPSERT_FACT_SNAPSHOT_SQL
from article_mart.operators import authors, publish, stored_counts
from article_mart.operators.outlets import with_source_ids
from article_mart.operators.star import SOURCE_DIMENSION_ONE_PER_ID_SQL, UNKNOWN_NAME, display_name, smallest_real_name
from article_mart.plans import catalog
from article_mart.schemas import DIM_DATE, FACT_COLUMNS, FACT_PARTITION_COLUMNS
from article_mart.session import run_dir, stored, use_utc
from article_mart.sources import releases
from article_mart.sources.lake import table_location, write_parquet
from article_mart.sources.tables import read_articles, read_table


def _write_snapshot(spark: SparkSession, folder: str, root: str) -> None:
    """Write the star of an earlier rebuild: its fact as stored, with dimensions of the fact's own dates and sources."""
    facts = read_table(spark, folder, "fact_snapshot").select(*FACT_COLUMNS)
    dates = facts.where("date_key IS NOT NULL").select("date_key").distinct()
    parts = [F.year("date_key"), F.month("date_key"), F.dayofmonth("date_key")]
    dates = dates.select("date_key", *[part.alias(name) for part, name in zip(parts, DIM_DATE.fieldNames()[1:])])
    sources = facts.select("source_id", F.lit(UNKNOWN_NAME).alias("source_name")).distinct()
    write_parquet(dates, table_location(root, "dim_date"))
    write_parquet(sources, table_location(root, "dim_source"))
    write_parquet(facts, table_location(root, "fact_articles"), FACT_PARTITION_COLUMNS)


def _published_star(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Publish and register the star of the earlier rebuild; returns its root and its database."""
    root = run_dir(spark, "star")
    _write_snapshot(spark, folder, root)
    database = f"star_{root.rsplit('-', 1)[-1]}"
    catalog.register_star(spark, root, database)
    return root, database


def refresh_published_star(spark: SparkSession, folder: str) -> DataFrame:
    """Republish changed months and both dimensions, refresh the catalog, and read the star joined through it."""
    use_utc(spark)
    root, database = _published_star(spark, folder)
    publish.overwrite_changed_months(spark, f"{database}.fact_articles", read_articles(spark, folder), RUN_STAMP)
    for _ in range(2):  # refreshing again must change nothing
        catalog.refresh_star(spark, root, database)
    facts, dates, sources = (spark.table(f"{database}.{t}") for t in ("fact_articles", "dim_date", "dim_source"))
    name = display_name(smallest_real_name(F.col("source_name")), F.col("source_id"))
    names = sources.groupBy("source_id").agg(name.alias("source_name"))
    return (
        facts.join(dates.select("date_key", "published_day"), "date_key", "left")
        .join(names, "source_id", "left")
        .select(
            "article_id",
            "date_key",
            "published_day",
            "source_id",
            "source_name",
            "sentiment",
            *FACT_PARTITION_COLUMNS,
            "etl_loaded_at",
        )
    )


def publish_star_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a rebuild as a new release, make it current, take it back, and count both releases by month."""
    use_utc(spark)
    root = run_dir(spark, "releases")
    first = releases.publish_release(spark, root, lambda to: _write_snapshot(spark, folder, to), RUN_STAMP)
    releases.make_current(spark, root, first, RUN_STAMP)
    articles = read_articles(spark, folder)
    second = releases.publish_release(spark, root, lambda to: publish.rebuild_star(articles, to, RUN_STAMP), RUN_STAMP)
    releases.make_current(spark, root, second, RUN_STAMP + timedelta(hours=1))
    releases.take_back(spark, root, RUN_STAMP + timedelta(hours=2))
    releases.retire_releases(spark, root, RUN_STAMP + timedelta(hours=2))
    current = releases.current_release(spark, root)
    labels = [F.count_if(F.col("sentiment") == label).alias(label) for label in LABELS]

    def counted(release: int) -> DataFrame:
        facts = releases.read_release(spark, root, release)["fact_articles"]
        counts = facts.groupBy(*FACT_PARTITION_COLUMNS).agg(*labels, F.count(F.lit(1)).alias("articles"))
        return counts.select(F.lit(release).alias("release"), F.lit(release == current).alias("current"), "*")

    return reduce(DataFrame.unionByName, map(counted, (first, second)))


def update_stored_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Store label counts beside the fact, merge the current articles into it, and tell which counts changed."""
    use_utc(spark)
    _, database = _published_star(spark, folder)
    fact = f"{database}.fact_articles"
    counts = stored_counts.store_counts(spark, fact)
    before = stored(spark.table(counts), "earlier-counts")
    publish.upsert_fact(spark, fact, read_articles(spark, folder), RUN_STAMP)
    return stored_counts.with_changes(before, spark.table(counts))


def build_dim_author(spark: SparkSession, folder: str) -> DataFrame:
    """Add the author dimension and the links between articles and authors to the star; returns the links with names."""
    articles = read_articles(spark, folder)
    root = run_dir(spark, "star")
    write_parquet(authors.dim_author(articles), table_location(root, "dim_author"))
    write_parquet(authors.article_authors(articles), table_location(root, "article_authors"))
    links, names = (spark.read.parquet(table_location(root, table)) for table in ("article_authors", "dim_author"))
    return links.join(names, "author_key").select("article_id", "author_key", "author_name", "position", "authors")


def recover_source_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star with a slug for every article of a named outlet; returns each article's slug and its basis."""
    use_utc(spark)
    recovered = stored(with_source_ids(read_articles(spark, folder)), "articles-with-slugs")
    publish.rebuild_star(recovered.drop("basis"), run_dir(spark, "star"), RUN_STAMP)
    return recovered.select(F.col("id").alias("article_id"), "source_id", "basis")


# Reference SQL (DuckDB) of the jobs above.
REFRESH_PUBLISHED_STAR_SQL = (
    "SELECT f.article_id, f.date_key, CAST(day(f.date_key) AS INTEGER) AS published_day, f.source_id, n.source_name, "
    "f.sentiment, f.published_year, f.published_month, f.etl_loaded_at FROM (" + OVERWRITE_CHANGED_MONTHS_SQL + ") f "
    "LEFT JOIN (" + SOURCE_DIMENSION_ONE_PER_ID_SQL + ") n USING (source_id)"
)
_COUNTS = (
    "count(*) FILTER (WHERE sentiment = 'positive') AS positive, count(*) FILTER (WHERE sentiment = 'negative') AS negative, "
    "count(*) FILTER (WHERE sentiment = 'neutral') AS neutral, count(*) AS articles"
)
PUBLISH_STAR_RELEASES_SQL = (
    "SELECT CAST(1 AS INTEGER) AS release, true AS current, published_year, published_month, " + _COUNTS + " FROM fact_snapshot "
    "GROUP BY published_year, published_month UNION ALL SELECT 2, false, published_year, published_month, " + _COUNTS + " FROM ("
    + REBUILD_STAR_SCHEMA_SQL + ") GROUP BY published_year, published_month"
)
UPDATE_STORED_SUMMARIES_SQL = (
    "WITH old AS (SELECT source_id, published_year, published_month, " + _COUNTS + " FROM fact_snapshot GROUP BY 1, 2, 3), "
    "now AS (SELECT source_id, published_year, published_month, " + _COUNTS + " FROM (" + UPSERT_FACT_SNAPSHOT_SQL + ") GROUP BY 1, 2, 3) "
    "SELECT n.*, o.articles IS NULL OR (o.positive, o.negative, o.neutral, o.articles) <> (n.positive, n.negative, n.neutral, n.articles) "
    "AS changed FROM now n LEFT JOIN old o ON n.source_id IS NOT DISTINCT FROM o.source_id AND n.published_year IS NOT DISTINCT FROM "
    "o.published_year AND n.published_month IS NOT DISTINCT FROM o.published_month"
)
RECOVER_SOURCE_IDS_SQL = r"""
WITH named AS (SELECT *, lower(replace(source_name, 'İ', 'i̇')) AS name FROM db_articles),
usual AS (
  SELECT name, source_id AS usual FROM named WHERE source_id IS NOT NULL AND name IS NOT NULL GROUP BY name, source_id
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, source_id COLLATE "binary") = 1
), made AS (
  SELECT *, nullif(trim(regexp_replace(name, '[^\p{L}\p{M}\p{Nd}]+', '-', 'g'), '-'), '') AS made FROM named LEFT JOIN usual USING (name)
)
SELECT id AS article_id, coalesce(source_id, usual, made, 'unknown') AS source_id,
  CASE WHEN source_id IS NOT NULL THEN 'stored' WHEN usual IS NOT NULL THEN 'name' WHEN made IS NOT NULL THEN 'made' ELSE 'none' END AS basis
FROM made
"""
