"""Every job with reference SQL returns what that SQL returns over the same tables."""

from __future__ import annotations

import os

import pytest

from article_mart.jobs import exports, published, reports, star, summaries, upkeep
from article_mart.operators import duplicates, ingest, stories
from article_mart.operators import star as dimensions
from article_mart.plans import articles, summaries as summary_sql
from article_mart.plans import exports as profiles
from article_mart.sources import exports as export_sql

from .oracle import assert_same

PAIRS = [
    (summaries.sentiment_distribution, summary_sql.SENTIMENT_DISTRIBUTION_SQL),
    (summaries.sentiment_by_day, summary_sql.SENTIMENT_BY_DAY_SQL),
    (summaries.sentiment_by_month, summary_sql.SENTIMENT_BY_MONTH_SQL),
    (summaries.sentiment_by_year, summary_sql.SENTIMENT_BY_YEAR_SQL),
    (summaries.sentiment_by_hour, summary_sql.SENTIMENT_BY_HOUR_SQL),
    (summaries.sentiment_by_weekday, summary_sql.SENTIMENT_BY_WEEKDAY_SQL),
    (summaries.sentiment_by_source, summary_sql.SENTIMENT_BY_SOURCE_SQL),
    (summaries.sentiment_by_source_name, summary_sql.SENTIMENT_BY_SOURCE_NAME_SQL),
    (summaries.sentiment_by_source_month, summary_sql.SENTIMENT_BY_SOURCE_MONTH_SQL),
    (summaries.top_sources_by_volume, summary_sql.TOP_SOURCES_BY_VOLUME_SQL),
    (summaries.source_positive_share_rank, summary_sql.SOURCE_POSITIVE_SHARE_RANK_SQL),
    (summaries.sentiment_rollup, summary_sql.SENTIMENT_ROLLUP_SQL),
    (summaries.monthly_sentiment_change, summary_sql.MONTHLY_SENTIMENT_CHANGE_SQL),
    (summaries.rolling_7day_sentiment, summary_sql.ROLLING_7DAY_SENTIMENT_SQL),
    (summaries.daily_volume_anomalies, summary_sql.DAILY_VOLUME_ANOMALIES_SQL),
    (star.classify_sentiment, articles.CLASSIFY_SENTIMENT_SQL),
    (star.lexicon_hit_counts, articles.LEXICON_HIT_COUNTS_SQL),
    (star.enrich_articles, star.ENRICH_ARTICLES_SQL),
    (star.build_dim_date, dimensions.BUILD_DIM_DATE_SQL),
    (star.build_dim_source, dimensions.BUILD_DIM_SOURCE_SQL),
    (star.source_dimension_one_per_id, dimensions.SOURCE_DIMENSION_ONE_PER_ID_SQL),
    (star.fact_with_dimensions, dimensions.FACT_WITH_DIMENSIONS_SQL),
    (star.fact_partition_inventory, articles.FACT_PARTITION_INVENTORY_SQL),
    (star.rebuild_star_schema, star.REBUILD_STAR_SCHEMA_SQL),
    (star.overwrite_changed_months, star.OVERWRITE_CHANGED_MONTHS_SQL),
    (star.upsert_fact_snapshot, star.UPSERT_FACT_SNAPSHOT_SQL),
    (star.sentiment_relabel_diff, star.SENTIMENT_RELABEL_DIFF_SQL),
    (star.register_star_catalog, star.REGISTER_STAR_CATALOG_SQL),
    (star.refresh_catalog_changes, star.REFRESH_CATALOG_CHANGES_SQL),
    (star.star_integrity_check, star.STAR_INTEGRITY_CHECK_SQL),
    (star.row_count_report, star.ROW_COUNT_REPORT_SQL),
    (star.create_articles_table, star.CREATE_ARTICLES_TABLE_SQL),
    (star.export_results_csv, star.EXPORT_RESULTS_CSV_SQL),
    (reports.author_activity, articles.AUTHOR_ACTIVITY_SQL),
    (reports.top_authors_per_source, articles.TOP_AUTHORS_PER_SOURCE_SQL),
    (reports.author_tone_vs_outlet, articles.AUTHOR_TONE_VS_OUTLET_SQL),
    (reports.lexicon_word_frequency, articles.LEXICON_WORD_FREQUENCY_SQL),
    (reports.source_lexicon_drift, articles.SOURCE_LEXICON_DRIFT_SQL),
    (reports.neutral_label_breakdown, articles.NEUTRAL_LABEL_BREAKDOWN_SQL),
    (reports.headline_label_agreement, articles.HEADLINE_LABEL_AGREEMENT_SQL),
    (reports.publish_to_load_lag, articles.PUBLISH_TO_LOAD_LAG_SQL),
    (reports.title_length_by_sentiment, articles.TITLE_LENGTH_BY_SENTIMENT_SQL),
    (reports.duplicate_urls, duplicates.DUPLICATE_URLS_SQL),
    (reports.dedupe_articles_by_url, duplicates.DEDUPE_ARTICLES_BY_URL_SQL),
    (reports.repeated_article_report, duplicates.REPEATED_ARTICLE_REPORT_SQL),
    (reports.source_name_conflicts, duplicates.SOURCE_NAME_CONFLICTS_SQL),
    (reports.story_clusters, stories.STORY_CLUSTERS_SQL),
    (reports.syndication_flow, stories.SYNDICATION_FLOW_SQL),
    (reports.source_similarity_graph, stories.SOURCE_SIMILARITY_GRAPH_SQL),
    (exports.conform_export_columns, export_sql.CONFORM_EXPORT_COLUMNS_SQL),
    (exports.clean_text_fields, profiles.CLEAN_TEXT_FIELDS_SQL),
    (exports.parse_published_at, export_sql.PARSE_PUBLISHED_AT_SQL),
    (exports.ingest_export_files, exports.INGEST_EXPORT_FILES_SQL),
    (exports.replay_load_log, ingest.REPLAY_LOAD_LOG_SQL),
    (exports.resume_pending_loads, ingest.RESUME_PENDING_LOADS_SQL),
    (exports.lines_taken_per_run, ingest.LINES_TAKEN_PER_RUN_SQL),
    (exports.load_run_summary, ingest.LOAD_RUN_SUMMARY_SQL),
    (exports.validate_export_files, profiles.VALIDATE_EXPORT_FILES_SQL),
    (exports.oversize_field_report, profiles.OVERSIZE_FIELD_REPORT_SQL),
    (exports.column_null_profile, profiles.COLUMN_NULL_PROFILE_SQL),
    (exports.na_token_census, profiles.NA_TOKEN_CENSUS_SQL),
    (exports.unparsed_timestamp_report, profiles.UNPARSED_TIMESTAMP_REPORT_SQL),
    (exports.export_file_profile, profiles.EXPORT_FILE_PROFILE_SQL),
    (exports.outlet_name_variants, profiles.OUTLET_NAME_VARIANTS_SQL),
    (exports.late_article_report, profiles.LATE_ARTICLE_REPORT_SQL),
    (reports.author_name_variants, articles.AUTHOR_NAME_VARIANTS_SQL),
    (exports.load_gap_report, ingest.LOAD_GAP_REPORT_SQL),
    (upkeep.daily_article_refresh, upkeep.DAILY_ARTICLE_REFRESH_SQL),
    (upkeep.published_star_report, upkeep.PUBLISHED_STAR_REPORT_SQL),
    (upkeep.remove_repeated_articles, upkeep.REMOVE_REPEATED_ARTICLES_SQL),
    (upkeep.backfill_published_times, upkeep.BACKFILL_PUBLISHED_TIMES_SQL),
    (published.refresh_published_star, published.REFRESH_PUBLISHED_STAR_SQL),
    (published.publish_star_releases, published.PUBLISH_STAR_RELEASES_SQL),
    (published.update_stored_summaries, published.UPDATE_STORED_SUMMARIES_SQL),
    (published.recover_source_ids, published.RECOVER_SOURCE_IDS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


# Ingest and replay number rows in (file, line) order; odd rows may repeat a
# file and line, so their ids are checked by law in test_ids_on_odd_rows.
ODD_PAIRS = [
    (job, sql)
    for job, sql in PAIRS
    if job not in (exports.ingest_export_files, exports.replay_load_log, upkeep.daily_article_refresh)
]


@pytest.mark.parametrize("job,sql", ODD_PAIRS, ids=[job.__name__ for job, _ in ODD_PAIRS])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    assert_same(job(spark, folder), folder, sql)


@pytest.mark.parametrize(
    "job,sql",
    [(exports.ingest_export_files, exports.INGEST_EXPORT_FILES_SQL), (exports.replay_load_log, ingest.REPLAY_LOAD_LOG_SQL)],
    ids=["ingest", "replay"],
)
def test_ids_on_odd_rows(spark, data_root, job, sql):
    """Distinct odd rows may share a file and line number; ids among them are open.

    Checked instead: the rows without ids equal the reference SQL's, and ids are
    1..n without gaps.
    """
    from .oracle import duckdb_rows, spark_rows

    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    cols, got = spark_rows(job(spark, folder))
    exp_cols, exp = duckdb_rows(folder, sql)
    assert cols == exp_cols
    assert sorted(r[0] for r in got) == list(range(1, len(exp) + 1))
    strip = lambda rows: sorted((r[1:] for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))
    assert strip(got) == strip(exp)


def test_analyst_sql_over_the_star_totals_the_articles(spark, sf001):
    from pyspark.sql import functions as F

    from article_mart.sources.tables import read_articles

    result = star.adhoc_sql_over_star(spark, sf001)
    assert result.agg(F.sum("articles")).first()[0] == read_articles(spark, sf001).count()
    assert spark.catalog.currentDatabase() == "default"
