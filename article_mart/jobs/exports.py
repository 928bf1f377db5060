"""Jobs over the landed export lines and the loader's run log."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from article_mart.operators import ingest
from article_mart.plans import exports as export_plans
from article_mart.schemas import FEED_COLUMNS
from article_mart.session import run_dir, stored, use_utc
from article_mart.sources import exports
from article_mart.sources.article_table import create_load_table, publish_load, publish_loads, read_loads
from article_mart.sources.tables import read_articles, read_feeds, read_table

log = logging.getLogger(__name__)

# Clock of the registered load jobs: a fixed load time makes reruns reproducible.
LOAD_TIME = datetime(2025, 1, 20, 0, 0, 0)
LOADER_HOST = "article-mart"


def _feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_feeds(spark, folder)


def _tables(spark: SparkSession, folder: str) -> dict:
    feed, legacy = _feeds(spark, folder)
    return {"feed_rows": feed, "legacy_feed_rows": legacy}


def conform_export_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Both header shapes mapped onto the loader columns, values untouched."""
    return exports.conform_all(*_feeds(spark, folder))


def clean_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Current export lines with NA tokens NULL and whitespace stripped."""
    feed, _ = _feeds(spark, folder)
    return feed.select(
        "export_file", "line_no", *[exports.clean_text(c).alias(c) for c in FEED_COLUMNS]
    )


def parse_published_at(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned raw publication text and its parsed UTC time, per landed line."""
    prepared = exports.prepared_rows(*_feeds(spark, folder))
    return prepared.select("export_file", "line_no", "raw_published_at", "published_at")


def new_article_table(spark: SparkSession) -> str:
    """A new, empty article table; returns its name in the catalog."""
    location = run_dir(spark, "articles")
    table = f"articles_{location.rsplit('-', 1)[-1]}"
    create_load_table(spark, table, location)
    return table


def ingest_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed line into a new article table; returns the table."""
    feeds = _feeds(spark, folder)
    table = new_article_table(spark)
    ingest.ingest(feeds, table, LOAD_TIME)
    return read_loads(spark, table)


def concurrent_export_loads(spark: SparkSession, folder: str, loaders: int = 3) -> DataFrame:
    """Several loaders add their share of the export files to one table at the same time; returns what they added."""
    lines = exports.conform_all(*_feeds(spark, folder))
    table = new_article_table(spark)
    publish_load(read_articles(spark, folder), table)
    loader = F.pmod(F.xxhash64("export_file"), F.lit(loaders))
    shares = [lines.where(loader == k) for k in range(loaders)]
    load = inheritable_thread_target(spark)(lambda share: ingest.ingest_lines(share, table, LOAD_TIME))
    with ThreadPoolExecutor(loaders) as pool:
        reports = list(pool.map(load, shares))
    for report in reports:
        log.info("Rows read: %d, inserted: %d, ids from %s", report.rows_read, report.rows_inserted, report.first_id)
    origins = [ingest.line_ids(share, report) for share, report in zip(shares, reports)]
    added = reduce(DataFrame.unionByName, origins).join(read_loads(spark, table), "id")
    return added.select("id", "export_file", "line_no", *exports.ARTICLE_ORDER, "created_at")


def replay_load_log(spark: SparkSession, folder: str) -> DataFrame:
    """The article table rebuilt by replaying the committed runs of the log."""
    lines = exports.conform_all(*_feeds(spark, folder))
    table = new_article_table(spark)
    publish_loads(ingest.replay(lines, read_table(spark, folder, "load_log")), table)
    return read_loads(spark, table)


def lines_taken_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines each logged run takes under its row limit."""
    conformed = exports.conform_all(*_feeds(spark, folder))
    return ingest.lines_taken(conformed, read_table(spark, folder, "load_log"))


def load_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: status, lines, rows added and whether it repeated a committed load."""
    conformed = exports.conform_all(*_feeds(spark, folder))
    return ingest.run_summary(conformed, read_table(spark, folder, "load_log"))


def resume_pending(spark: SparkSession, lines: DataFrame, log_location: str, table: str) -> DataFrame:
    """Load the files with no committed run and record a committed run for each.

    The runs are logged as running, then all rows appear in the table at once, then
    the runs are logged as committed.  After a stop between the last two steps the
    next call only completes the log, so no file is lost or loaded twice.  One loader
    works on a table at a time.
    """
    ingest.settle_runs(spark, log_location, table)
    entries = spark.read.parquet(log_location)
    files = stored(ingest.pending_files(lines, entries), "pending-files")
    pending = lines.join(files, "export_file", "left_semi")
    loaded = ingest.finished(pending).select("export_file", "line_no", *exports.ARTICLE_ORDER)
    if files.isEmpty():
        return loaded
    runs = stored(ingest.new_runs(files, entries, LOAD_TIME, LOADER_HOST), "runs")
    ingest.log_runs(runs, ingest.RUNNING, log_location)
    rows = ingest.article_rows(ingest.assign_ids(pending, ingest.largest_id(spark, table)), LOAD_TIME)
    inserted = publish_load(rows, table, runs.agg(F.min("run_id")).first()[0])
    log.info("Rows read: %d, inserted: %d", pending.count(), inserted)
    ingest.log_runs(runs, ingest.COMMITTED, log_location)
    return loaded


def resume_pending_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Resume after a stop: load only files without a committed run."""
    lines = exports.conform_all(*_feeds(spark, folder))
    log_location = run_dir(spark, "load_log")
    read_table(spark, folder, "load_log").write.parquet(log_location)
    return resume_pending(spark, lines, log_location, new_article_table(spark))


def _cleaned_widths(spark: SparkSession, folder: str) -> DataFrame:
    return export_plans.cleaned_widths(exports.conform_all(*_feeds(spark, folder)))


def validate_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: whether its load would pass the width limits; loads passing files."""
    feeds = _feeds(spark, folder)
    verdicts = stored(export_plans.validate_files(_cleaned_widths(spark, folder)), "verdicts")
    passing = verdicts.where(F.col("verdict") == "pass").select("export_file")
    prepared = exports.conform_all(*feeds).join(passing, "export_file", "left_semi")
    table = new_article_table(spark)
    publish_load(ingest.article_rows(ingest.assign_ids(prepared), LOAD_TIME), table)
    return verdicts


def oversize_field_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed field over its width limit, written to a quarantine folder."""
    quarantine = run_dir(spark, "quarantine")
    export_plans.oversize_fields(_cleaned_widths(spark, folder)).write.parquet(quarantine)
    return spark.read.parquet(quarantine)


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per text column of the current exports: NULL, NA, blank, padded, distinct."""
    feed, _ = _feeds(spark, folder)
    return export_plans.column_null_profile(feed)


def na_token_census(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each NA token per table and column."""
    return export_plans.na_token_census(_tables(spark, folder))


def unparsed_timestamp_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publication texts the parser could not read."""
    prepared = exports.prepared_rows(*_feeds(spark, folder))
    return export_plans.unparsed_timestamps(prepared)


def export_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: header shape, lines, repeats and outlets."""
    return export_plans.export_file_profile(_tables(spark, folder))


def outlet_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Outlet names that differ only in case."""
    return export_plans.outlet_name_variants(_tables(spark, folder))


def late_article_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines published more than two days before delivery."""
    prepared = exports.prepared_rows(*_feeds(spark, folder))
    return export_plans.late_articles(prepared)


# Reference SQL (DuckDB) of the load job with its fixed load time.
INGEST_EXPORT_FILES_SQL = ingest.INGEST_EXPORT_FILES_SQL_TEMPLATE.replace(
    "{load_time}", LOAD_TIME.isoformat(sep=" ")
)


def load_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files never loaded, and logged runs whose file is not landed."""
    feed, legacy = _feeds(spark, folder)
    landed = feed.select("export_file").unionByName(legacy.select("export_file"))
    return ingest.load_gaps(landed, read_table(spark, folder, "load_log"))
