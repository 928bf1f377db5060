"""Jobs that keep the published mart up to date and mend what earlier loads left in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from article_mart.functions.text import clean_text, duckdb_clean_sql
from article_mart.functions.timestamps import duckdb_published_at_sql, parse_published_at
from article_mart.jobs.exports import resume_pending
from article_mart.jobs.star import REBUILD_STAR_SCHEMA_SQL, RUN_STAMP
from article_mart.operators import publish
from article_mart.operators.duplicates import repeats_to_remove
from article_mart.plans import catalog
from article_mart.schemas import ARTICLE_COLUMNS, ARTICLE_VALUE_COLUMNS, FACT_COLUMNS, FACT_PARTITION_COLUMNS
from article_mart.session import run_dir, stored, use_utc
from article_mart.sources.article_table import create_load_table, publish_load, read_loads
from article_mart.sources.csv_files import write_results_csv
from article_mart.sources.exports import PREPARED_LINES_WITH, conform_all
from article_mart.sources.lake import table_location, write_parquet
from article_mart.sources.tables import read_articles, read_feeds, read_table

# Number of the load that holds the articles from before the run log; runs count up from there.
EARLIER_ARTICLES = -1


def _registered(spark: SparkSession, root: str) -> str:
    """Register the star under ``root`` in a database of its own; returns the fact's name."""
    database = f"star_{root.rsplit('-', 1)[-1]}"
    catalog.register_star(spark, root, database)
    return f"{database}.fact_articles"


def daily_article_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load exports without a committed run, publish the star from all articles and register it."""
    use_utc(spark)
    location, log_location, root = (run_dir(spark, part) for part in ("articles", "load_log", "star"))
    table = f"articles_{location.rsplit('-', 1)[-1]}"
    create_load_table(spark, table, location)
    publish_load(read_articles(spark, folder), table, EARLIER_ARTICLES)
    read_table(spark, folder, "load_log").write.parquet(log_location)
    resume_pending(spark, conform_all(*read_feeds(spark, folder)), log_location, table)
    publish.rebuild_star(read_loads(spark, table), root, RUN_STAMP)
    return publish.published_fact(spark, _registered(spark, root))


def label_reports(fact: DataFrame) -> dict[str, DataFrame]:
    """Label counts of a published fact by report name: overall, by month and by source."""
    facts = F.lit(fact.count())
    labels = [F.count_if(F.col("sentiment") == label).alias(label) for label in ("positive", "negative", "neutral")]
    kinds = {"published_year": "int", "published_month": "int", "source_id": "string"}

    def report(name: str, keys) -> DataFrame:
        groups = [F.col(c) if c in keys else F.lit(None).cast(kind).alias(c) for c, kind in kinds.items()]
        counts = fact.groupBy(*keys).agg(*labels, F.count(F.lit(1)).alias("articles"))
        share = F.try_divide(F.col("articles"), facts).alias("share")
        return counts.select(F.lit(name).alias("report"), *groups, "positive", "negative", "neutral", "articles", share)

    by = {"overall": (), "month": FACT_PARTITION_COLUMNS, "source": ("source_id",)}
    return {name: report(name, keys) for name, keys in by.items()}


def published_star_report(spark: SparkSession, folder: str) -> DataFrame:
    """Labels overall, over time and by source from the published fact, also stored as result files."""
    root, results = run_dir(spark, "star"), run_dir(spark, "results")
    database = f"star_{root.rsplit('-', 1)[-1]}"
    location = table_location(root, "fact_articles")
    write_parquet(read_table(spark, folder, "fact_snapshot").select(*FACT_COLUMNS), location, FACT_PARTITION_COLUMNS)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    catalog.register_table(spark, database, "fact_articles", location)
    reports = label_reports(publish.published_fact(spark, f"{database}.fact_articles"))
    for name, report in reports.items():
        write_results_csv(report, f"{results}/{name}")
    return reports["overall"].unionByName(reports["month"]).unionByName(reports["source"])


def remove_repeated_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Take articles inserted again unchanged out of the table and the fact; returns what was removed.

    The removed rows stay in a side table with all their columns.
    """
    use_utc(spark)
    articles = read_articles(spark, folder).select(*ARTICLE_COLUMNS)
    removed = stored(repeats_to_remove(articles), "removed-ids")
    articles.join(removed.select("id"), "id", "left_semi").write.parquet(run_dir(spark, "removed-articles"))
    remaining = stored(articles.join(removed.select("id"), "id", "left_anti"), "articles")
    root = run_dir(spark, "star")
    publish.rebuild_star(remaining, root, RUN_STAMP)
    _registered(spark, root)
    return removed


def with_correct_times(articles: DataFrame) -> DataFrame:
    """Add ``new_published_at``: the kept raw text parsed again, or the stored time where there is no text."""
    parsed = articles.withColumn("_raw", clean_text("raw_published_at")).withColumn("_time", parse_published_at("_raw"))
    time = F.when(F.col("raw_published_at").isNull(), F.col("published_at")).otherwise(F.col("_time"))
    return parsed.withColumn("new_published_at", time).drop("_raw", "_time")


def backfill_published_times(spark: SparkSession, folder: str) -> DataFrame:
    """Correct stored publication times by the kept raw texts and republish the months affected."""
    use_utc(spark)
    articles = read_articles(spark, folder).select(*ARTICLE_COLUMNS)
    checked = with_correct_times(articles)
    root = run_dir(spark, "star")
    publish.rebuild_star(articles, root, RUN_STAMP)
    corrected = checked.withColumn("published_at", F.col("new_published_at")).select(*ARTICLE_COLUMNS)
    publish.overwrite_changed_months(spark, _registered(spark, root), stored(corrected, "articles"), RUN_STAMP)
    return checked.where(~F.col("published_at").eqNullSafe(F.col("new_published_at"))).select(
        "id", "raw_published_at", F.col("published_at").alias("old_published_at"), "new_published_at"
    )


# Reference SQL (DuckDB) of the jobs above.
DAILY_ARTICLE_REFRESH_SQL = (
    PREPARED_LINES_WITH
    + ", all_articles AS (SELECT id, "
    + ", ".join(ARTICLE_VALUE_COLUMNS)
    + " FROM db_articles UNION ALL SELECT (SELECT max(id) FROM db_articles) + row_number() OVER "
    "(ORDER BY export_file, line_no), "
    + ", ".join(ARTICLE_VALUE_COLUMNS)
    + " FROM prepared WHERE export_file NOT IN (SELECT export_file FROM load_log WHERE status = 'committed'))\n"
    "SELECT * FROM (" + REBUILD_STAR_SCHEMA_SQL.replace("db_articles", "all_articles") + ")"
)
PUBLISHED_STAR_REPORT_SQL = """
SELECT CASE grouping(published_year, source_id) WHEN 3 THEN 'overall' WHEN 1 THEN 'month' ELSE 'source' END AS report,
  published_year, published_month, source_id,
  count(*) FILTER (WHERE sentiment = 'positive') AS positive,
  count(*) FILTER (WHERE sentiment = 'negative') AS negative,
  count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
  count(*) AS articles, count(*) / (SELECT count(*) FROM fact_snapshot) AS share
FROM fact_snapshot GROUP BY GROUPING SETS ((), (published_year, published_month), (source_id))
"""
REMOVE_REPEATED_ARTICLES_SQL = (
    "SELECT id, kept_id, created_at FROM (SELECT id, created_at, min(id) OVER (PARTITION BY "
    + ", ".join(ARTICLE_VALUE_COLUMNS)
    + ") AS kept_id FROM db_articles) WHERE id <> kept_id"
)
BACKFILL_PUBLISHED_TIMES_SQL = (
    f"WITH cleaned AS (SELECT id, published_at, raw_published_at AS kept, {duckdb_clean_sql('raw_published_at')} "
    f"AS raw FROM db_articles), parsed AS (SELECT *, {duckdb_published_at_sql('raw')} AS parsed FROM cleaned) "
    "SELECT id, kept AS raw_published_at, published_at AS old_published_at, parsed AS new_published_at FROM parsed "
    "WHERE kept IS NOT NULL AND published_at IS DISTINCT FROM parsed"
)
