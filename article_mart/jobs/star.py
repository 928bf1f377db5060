"""Jobs that build, publish, register and check the star schema."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from article_mart.jobs.exports import LOAD_TIME, new_article_table
from article_mart.operators import publish, star
from article_mart.operators.ingest import ingest
from article_mart.plans import articles as article_plans
from article_mart.plans import catalog, integrity
from article_mart.schemas import ARTICLE_COLUMNS, ARTICLES, FACT_COLUMNS, FACT_PARTITION_COLUMNS
from article_mart.session import run_dir, use_utc
from article_mart.sources import csv_files
from article_mart.sources.lake import read_star_table, table_location, write_parquet
from article_mart.sources.tables import read_articles, read_feeds, read_table

# Clock of the registered jobs: a fixed run stamp makes reruns reproducible.
RUN_STAMP = datetime(2025, 1, 15, 6, 0, 0)


def _articles(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_articles(spark, folder)


def classify_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """The lexicon label of every article."""
    return article_plans.classify(_articles(spark, folder))


def lexicon_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct positive and negative lexicon words per article."""
    return article_plans.lexicon_hit_counts(_articles(spark, folder))


def enrich_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The derived columns the star is built from."""
    enriched = star.enrich(_articles(spark, folder), RUN_STAMP)
    return enriched.select(*star.ENRICHED_COLUMNS)


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """One row per calendar date with at least one article."""
    return star.dim_date(star.with_date_parts(_articles(spark, folder)))


def build_dim_source(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (slug, name) pair with placeholders."""
    return star.dim_source(_articles(spark, folder))


def source_dimension_one_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """One display name per slug."""
    return star.source_one_per_id(_articles(spark, folder))


def fact_with_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys with date parts and one source name, without fan-out."""
    return star.fact_with_dimensions(_articles(spark, folder))


def fact_partition_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Year-month folders of the fact with row counts and date range."""
    return article_plans.fact_partition_inventory(_articles(spark, folder))


def rebuild_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Full rebuild into a fresh lake root; returns the fact as read back."""
    root = run_dir(spark, "star")
    publish.rebuild_star(_articles(spark, folder), root, RUN_STAMP)
    return publish.read_fact(spark, root)


def _published_snapshot(spark: SparkSession, folder: str) -> str:
    """Publish the earlier rebuild's fact under a fresh lake root, as that rebuild left it."""
    root = run_dir(spark, "star")
    snapshot = read_table(spark, folder, "fact_snapshot").select(*FACT_COLUMNS)
    write_parquet(snapshot, table_location(root, "fact_articles"), FACT_PARTITION_COLUMNS)
    return root


def _catalogued_snapshot(spark: SparkSession, folder: str) -> str:
    """Publish the earlier rebuild's fact and register it; returns its name in the catalog."""
    root = _published_snapshot(spark, folder)
    database = _database()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    catalog.register_table(spark, database, "fact_articles", table_location(root, "fact_articles"))
    return f"`{database}`.fact_articles"


def overwrite_changed_months(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite only changed months of the published fact; returns the fact after."""
    articles = _articles(spark, folder)
    table = _catalogued_snapshot(spark, folder)
    publish.overwrite_changed_months(spark, table, articles, RUN_STAMP)
    return publish.published_fact(spark, table)


def upsert_fact_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the current articles into the published fact; returns the fact after."""
    articles = _articles(spark, folder)
    table = _catalogued_snapshot(spark, folder)
    publish.upsert_fact(spark, table, articles, RUN_STAMP)
    return publish.published_fact(spark, table)


def sentiment_relabel_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Articles whose published label would change on republish."""
    articles = _articles(spark, folder)
    return publish.relabel_diff(read_table(spark, folder, "fact_snapshot"), articles)


def _database() -> str:
    return f"article_mart_{uuid.uuid4().hex[:12]}"


def register_star_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild, register the three tables (twice: idempotent), list their columns."""
    root = run_dir(spark, "star")
    publish.rebuild_star(_articles(spark, folder), root, RUN_STAMP)
    database = _database()
    catalog.register_star(spark, root, database)
    catalog.register_star(spark, root, database)
    return catalog.catalog_columns(spark, database)


def refresh_catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Register the published snapshot, rebuild over it, refresh, report partitions."""
    articles = _articles(spark, folder)
    root = _published_snapshot(spark, folder)
    database = _database()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    location = table_location(root, "fact_articles")
    catalog.register_table(spark, database, "fact_articles", location)
    old_counts = integrity.partition_counts(read_table(spark, folder, "fact_snapshot"), "old_rows")
    old_counts = old_counts.checkpoint(eager=True)
    publish.rebuild_star(articles, root, RUN_STAMP)
    catalog.refresh_table(spark, database, "fact_articles", location)
    new_counts = integrity.partition_counts(publish.read_fact(spark, root), "new_rows")
    return integrity.partition_changes(old_counts, new_counts)


def star_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild, then count violations of the star's invariants."""
    articles = _articles(spark, folder)
    root = run_dir(spark, "star")
    publish.rebuild_star(articles, root, RUN_STAMP)
    return integrity.star_checks(
        articles,
        read_star_table(spark, root, "dim_date"),
        read_star_table(spark, root, "dim_source"),
        publish.read_fact(spark, root),
    )


def row_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exports, rebuild the star, and report the rows read, inserted, extracted and written."""
    use_utc(spark)
    root = run_dir(spark, "star")
    load = ingest(read_feeds(spark, folder), new_article_table(spark), LOAD_TIME)
    rebuild = publish.rebuild_star(_articles(spark, folder), root, RUN_STAMP)
    return integrity.row_counts(load, rebuild, publish.read_fact(spark, root))


def create_articles_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the article table at a location that has one and at an empty one."""
    from article_mart.sources.article_table import create_articles_table as create

    existing = run_dir(spark, "articles")
    _articles(spark, folder).select(*ARTICLE_COLUMNS).write.parquet(existing)
    empty = run_dir(spark, "articles")
    for location in (existing, empty, existing, empty):
        create(spark, location)
    return spark.read.schema(ARTICLES).parquet(existing).unionByName(
        spark.read.schema(ARTICLES).parquet(empty)
    )


def export_results_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Store the published fact as CSV under a results folder and read it back."""
    results = run_dir(spark, "results")
    snapshot = read_table(spark, folder, "fact_snapshot").select(*FACT_COLUMNS)
    csv_files.write_results_csv(snapshot, results)
    return csv_files.read_results_csv(spark, results, FACT_COLUMNS)


# An analyst query over the catalogued star: monthly labels per source display
# name, joining the fact to both dimensions through the one-name-per-slug view.
ANALYST_SQL = """
WITH source_names AS (
  SELECT source_id,
         CASE WHEN source_id = 'unknown' THEN 'Unknown'
              ELSE coalesce(min(CASE WHEN source_name <> 'Unknown' THEN source_name END), 'Unknown')
         END AS source_name
  FROM dim_source GROUP BY source_id
)
SELECT d.published_year, d.published_month, n.source_name, f.sentiment, count(*) AS articles
FROM fact_articles f
LEFT JOIN dim_date d ON f.date_key = d.date_key
LEFT JOIN source_names n ON f.source_id = n.source_id
GROUP BY d.published_year, d.published_month, n.source_name, f.sentiment
"""


def adhoc_sql_over_star(spark: SparkSession, folder: str, sql: str = ANALYST_SQL) -> DataFrame:
    """Rebuild, register, then run analyst SQL with the star database as current."""
    root = run_dir(spark, "star")
    publish.rebuild_star(_articles(spark, folder), root, RUN_STAMP)
    database = _database()
    catalog.register_star(spark, root, database)
    return catalog.run_sql(spark, database, sql)


# Reference SQL (DuckDB) of the jobs above, over db_articles and fact_snapshot,
# with the same fixed run stamp.
def _star_sql():
    from article_mart.functions.sentiment import LABELLED_ARTICLES_SQL
    from article_mart.functions.timestamps import run_stamp_text

    stamp = run_stamp_text(RUN_STAMP)
    labelled = "labelled AS (" + LABELLED_ARTICLES_SQL + ")"
    fact_select = (
        "SELECT id AS article_id, CAST(published_at AS DATE) AS date_key, "
        "coalesce(source_id, 'unknown') AS source_id, author, title, url, sentiment, "
        "CAST(year(published_at) AS INTEGER) AS published_year, "
        "CAST(month(published_at) AS INTEGER) AS published_month, "
        f"'{stamp}' AS etl_loaded_at FROM labelled"
    )
    new_fact = "WITH " + labelled + ", new_fact AS (" + fact_select + ")\n"
    enrich = (
        "WITH " + labelled + " SELECT id AS article_id, source_id, source_name, "
        "CAST(published_at AS DATE) AS published_date, "
        "CAST(year(published_at) AS INTEGER) AS published_year, "
        "CAST(month(published_at) AS INTEGER) AS published_month, "
        "CAST(day(published_at) AS INTEGER) AS published_day, "
        "concat_ws(' ', coalesce(title, ''), coalesce(description, ''), coalesce(content, '')) "
        f"AS article_text, sentiment, '{stamp}' AS etl_loaded_at FROM labelled"
    )
    same_part = (
        "d.published_year IS NOT DISTINCT FROM {t}.published_year AND "
        "d.published_month IS NOT DISTINCT FROM {t}.published_month"
    )
    compared = "published_year, published_month, article_id, date_key, source_id, author, title, url, sentiment"
    overwrite = (
        new_fact
        + f", diff AS (SELECT DISTINCT published_year, published_month FROM ("
        f"(SELECT {compared} FROM fact_snapshot EXCEPT SELECT {compared} FROM new_fact) UNION ALL "
        f"(SELECT {compared} FROM new_fact EXCEPT SELECT {compared} FROM fact_snapshot))) "
        "SELECT n.* FROM new_fact n WHERE EXISTS (SELECT 1 FROM diff d WHERE "
        + same_part.format(t="n")
        + ") UNION ALL SELECT o.article_id, o.date_key, o.source_id, o.author, o.title, o.url, "
        "o.sentiment, o.published_year, o.published_month, o.etl_loaded_at FROM fact_snapshot o "
        "WHERE NOT EXISTS (SELECT 1 FROM diff d WHERE " + same_part.format(t="o") + ")"
    )
    upsert = (
        new_fact + "SELECT * FROM new_fact UNION ALL SELECT article_id, date_key, source_id, "
        "author, title, url, sentiment, published_year, published_month, etl_loaded_at "
        "FROM fact_snapshot WHERE article_id NOT IN (SELECT id FROM db_articles)"
    )
    relabel = (
        "WITH " + labelled + " SELECT f.article_id, f.sentiment AS old_sentiment, "
        "l.sentiment AS new_sentiment FROM fact_snapshot f JOIN labelled l ON f.article_id = l.id "
        "WHERE f.sentiment <> l.sentiment"
    )
    refresh = (
        new_fact + ", o AS (SELECT published_year AS y, published_month AS m, count(*) AS old_rows "
        "FROM fact_snapshot GROUP BY 1, 2), n AS (SELECT published_year AS y, published_month AS m, "
        "count(*) AS new_rows FROM new_fact GROUP BY 1, 2) "
        "SELECT coalesce(o.y, n.y) AS published_year, coalesce(o.m, n.m) AS published_month, "
        "CASE WHEN o.old_rows IS NULL THEN 'added' WHEN n.new_rows IS NULL THEN 'vanished' "
        "ELSE 'present' END AS change, coalesce(o.old_rows, 0) AS old_rows, "
        "coalesce(n.new_rows, 0) AS new_rows FROM o FULL OUTER JOIN n "
        "ON o.y IS NOT DISTINCT FROM n.y AND o.m IS NOT DISTINCT FROM n.m"
    )
    dim_source_rows = (
        "(SELECT count(*) FROM (SELECT DISTINCT coalesce(source_id, 'unknown'), "
        "coalesce(source_name, 'Unknown') FROM db_articles))"
    )
    integrity = (
        "SELECT * FROM (VALUES ('fact_rows_equal_articles', 0), ('fact_ids_unique', 0), "
        "('date_keys_in_dim_date', 0), ('source_ids_in_dim_source', 0), "
        "('dim_date_keys_unique', 0), ('summary_totals_match', 0)) t(check_name, violations) "
        "UNION ALL SELECT 'dim_source_ids_unique', " + dim_source_rows + " - "
        "(SELECT count(DISTINCT coalesce(source_id, 'unknown')) FROM db_articles)"
    )
    integrity = (
        "SELECT check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed "
        "FROM (" + integrity + ")"
    )
    row_counts = (
        "WITH landed AS (SELECT (SELECT count(*) FROM feed_rows) + "
        "(SELECT count(*) FROM legacy_feed_rows) AS n) "
        "SELECT * FROM (VALUES ('rows_read', (SELECT n FROM landed)), "
        "('rows_inserted', (SELECT n FROM landed)), "
        "('rows_extracted', (SELECT count(*) FROM db_articles)), "
        "('fact_rows', (SELECT count(*) FROM db_articles)), "
        "('dim_date_rows', (SELECT count(DISTINCT CAST(published_at AS DATE)) FROM db_articles)), "
        "('dim_source_rows', " + dim_source_rows + "), "
        "('undated_rows', (SELECT count(*) FROM db_articles WHERE published_at IS NULL))) "
        "t(stage, rows)"
    )
    export_csv = (
        "SELECT CAST(article_id AS VARCHAR) AS article_id, strftime(date_key, '%Y-%m-%d') AS date_key, "
        "source_id, author, title, url, sentiment, CAST(published_year AS VARCHAR) AS published_year, "
        "CAST(published_month AS VARCHAR) AS published_month, etl_loaded_at FROM fact_snapshot"
    )
    catalog_rows = []
    for table, cols in (
        ("dim_date", [("date_key", "date"), ("published_year", "int"), ("published_month", "int"), ("published_day", "int")]),
        ("dim_source", [("source_id", "string"), ("source_name", "string")]),
        (
            "fact_articles",
            [("article_id", "bigint"), ("date_key", "date"), ("source_id", "string"), ("author", "string"),
             ("title", "string"), ("url", "string"), ("sentiment", "string"), ("etl_loaded_at", "string"),
             ("published_year", "int"), ("published_month", "int")],
        ),
    ):
        for i, (name, typ) in enumerate(cols, start=1):
            part = "true" if table == "fact_articles" and name.startswith("published_") else "false"
            catalog_rows.append(f"('{table}', '{name}', '{typ}', {i}, {part})")
    register = (
        "SELECT table_name, column_name, data_type, CAST(ordinal AS INTEGER) AS ordinal, is_partition "
        "FROM (VALUES " + ", ".join(catalog_rows) + ") t(table_name, column_name, data_type, ordinal, is_partition)"
    )
    return {
        "enrich_articles": enrich,
        "rebuild_star_schema": new_fact + "SELECT * FROM new_fact",
        "overwrite_changed_months": overwrite,
        "upsert_fact_snapshot": upsert,
        "sentiment_relabel_diff": relabel,
        "refresh_catalog_changes": refresh,
        "star_integrity_check": integrity,
        "row_count_report": row_counts,
        "create_articles_table": "SELECT * FROM db_articles",
        "export_results_csv": export_csv,
        "register_star_catalog": register,
    }


_STAR_SQL = _star_sql()
ENRICH_ARTICLES_SQL = _STAR_SQL["enrich_articles"]
REBUILD_STAR_SCHEMA_SQL = _STAR_SQL["rebuild_star_schema"]
OVERWRITE_CHANGED_MONTHS_SQL = _STAR_SQL["overwrite_changed_months"]
UPSERT_FACT_SNAPSHOT_SQL = _STAR_SQL["upsert_fact_snapshot"]
SENTIMENT_RELABEL_DIFF_SQL = _STAR_SQL["sentiment_relabel_diff"]
REFRESH_CATALOG_CHANGES_SQL = _STAR_SQL["refresh_catalog_changes"]
STAR_INTEGRITY_CHECK_SQL = _STAR_SQL["star_integrity_check"]
ROW_COUNT_REPORT_SQL = _STAR_SQL["row_count_report"]
CREATE_ARTICLES_TABLE_SQL = _STAR_SQL["create_articles_table"]
EXPORT_RESULTS_CSV_SQL = _STAR_SQL["export_results_csv"]
REGISTER_STAR_CATALOG_SQL = _STAR_SQL["register_star_catalog"]
