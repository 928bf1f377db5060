"""The star schema: worked example, invariants, degenerate inputs and rebuilds."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from article_mart.operators import publish, star
from article_mart.plans import catalog
from article_mart.schemas import ARTICLES, FACT_STORED
from article_mart.sources.lake import read_star_table, table_location, write_parquet

STAMP = dt.datetime(2025, 1, 15, 6, 0, 0, 123456)


def articles(spark, rows):
    full = [
        (i, sid, sname, None, title, None, None, None, ts, None, None, dt.datetime(2025, 1, 1))
        for i, sid, sname, title, ts in rows
    ]
    return spark.createDataFrame(full, ARTICLES)


# Articles made up for the test.
EXAMPLE = [
    (1, "a", "Alpha", "good", dt.datetime(2024, 1, 31, 0, 0, 0)),
    (2, "a", "Alpha", "bad", dt.datetime(2024, 1, 31, 23, 59, 59)),
    (3, None, "Beta", None, dt.datetime(2024, 2, 1, 0, 0, 0)),
    (4, None, None, "win", None),
]


def test_worked_example(spark, scratch):
    df = articles(spark, EXAMPLE)
    report = publish.rebuild_star(df, scratch, STAMP)
    assert report.rows_extracted == 4
    dates = read_star_table(spark, scratch, "dim_date")
    sources = read_star_table(spark, scratch, "dim_source")
    facts = publish.read_fact(spark, scratch)
    assert dates.count() == 2
    assert sorted(tuple(r) for r in sources.collect()) == [
        ("a", "Alpha"),
        ("unknown", "Beta"),
        ("unknown", "Unknown"),
    ]
    labels = {r.article_id: r.sentiment for r in facts.collect()}
    assert labels == {1: "positive", 2: "negative", 3: "neutral", 4: "positive"}
    assert facts.select("published_year", "published_month").distinct().count() == 3
    assert facts.join(sources, "source_id").count() == 6
    assert facts.join(dates, "date_key").count() == 3
    assert {r.etl_loaded_at for r in facts.collect()} == {"2025-01-15T06:00:00.123456"}


def test_summaries_total_the_fact_count(spark):
    from article_mart.plans import summaries

    df = articles(spark, EXAMPLE)
    for summary in (summaries.by_month, summaries.by_day, summaries.by_year, summaries.by_source,
                    summaries.by_source_name, summaries.by_source_month):
        assert summary(df).agg(F.sum("articles")).first()[0] == 4


def test_one_name_per_id_never_multiplies_rows(spark):
    df = articles(spark, EXAMPLE + [(5, "a", "ALPHA", "x", None), (6, "unknown", "Gamma", "y", None)])
    joined = star.fact_with_dimensions(df)
    assert joined.count() == 6
    names = {r.source_id: r.source_name for r in star.source_one_per_id(df).collect()}
    assert names == {"a": "ALPHA", "unknown": "Unknown"}


def test_empty_and_all_undated_inputs_read_back_typed(spark, scratch):
    for i, rows in enumerate(([], [(1, "a", "A", "t", None), (2, None, None, None, None)])):
        root = f"{scratch}/{i}"
        publish.rebuild_star(articles(spark, rows), root, STAMP)
        facts = read_star_table(spark, root, "fact_articles")
        assert facts.schema == FACT_STORED
        assert facts.count() == len(rows)
        assert read_star_table(spark, root, "dim_date").count() == 0


def test_rebuild_replaces_stale_months(spark, scratch):
    publish.rebuild_star(articles(spark, EXAMPLE), scratch, STAMP)
    publish.rebuild_star(articles(spark, EXAMPLE[:2]), scratch, STAMP)
    months = {tuple(r) for r in publish.read_fact(spark, scratch).select("published_year", "published_month").distinct().collect()}
    assert months == {(2024, 1)}


def test_rebuild_is_idempotent(spark, scratch):
    publish.rebuild_star(articles(spark, EXAMPLE), scratch, STAMP)
    first = sorted(tuple(r) for r in publish.read_fact(spark, scratch).collect())
    publish.rebuild_star(articles(spark, EXAMPLE), scratch, STAMP)
    assert sorted(tuple(r) for r in publish.read_fact(spark, scratch).collect()) == first


def test_fact_partitions_are_pruned_on_year_and_month(spark, scratch):
    publish.rebuild_star(articles(spark, EXAMPLE), scratch, STAMP)
    facts = publish.read_fact(spark, scratch).where("published_year = 2024 AND published_month = 2")
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "published_month" in plan
    assert facts.count() == 1


def registered(spark, root):
    """Name of the fact under ``root`` in a database of its own."""
    database = "star_" + os.path.basename(root).replace("-", "_")
    spark.sql(f"CREATE DATABASE {database}")
    catalog.register_table(spark, database, "fact_articles", table_location(root, "fact_articles"))
    return f"{database}.fact_articles"


def test_changed_months_only_are_rewritten(spark, scratch):
    old = articles(spark, EXAMPLE)
    write_parquet(star.fact(star.enrich(old, dt.datetime(2024, 10, 1))), table_location(scratch, "fact_articles"), ("published_year", "published_month"))
    changed = articles(spark, EXAMPLE[:1] + [(2, "a", "Alpha", "bad", dt.datetime(2024, 2, 2))] + EXAMPLE[2:])
    table = registered(spark, scratch)
    parts = publish.overwrite_changed_months(spark, table, changed, STAMP)
    assert {tuple(r) for r in parts.collect()} == {(2024, 1), (2024, 2)}
    facts = {r.article_id: r for r in publish.published_fact(spark, table).collect()}
    assert facts[4].etl_loaded_at == "2024-10-01T00:00:00"
    assert facts[2].published_month == 2 and facts[2].etl_loaded_at == "2025-01-15T06:00:00.123456"
    assert len(facts) == 4


def test_star_summaries_equal_the_article_summaries(spark, sf0001, scratch):
    from article_mart.plans import summaries
    from article_mart.sources.tables import read_articles

    source = read_articles(spark, sf0001)
    publish.rebuild_star(source, scratch, STAMP)
    fact = publish.read_fact(spark, scratch)
    dates = read_star_table(spark, scratch, "dim_date")
    names = read_star_table(spark, scratch, "dim_source")
    key = lambda rows: sorted((tuple(r) for r in rows), key=str)
    by_month = summaries.star_sentiment_over_time(fact, dates, "month").collect()
    assert key(by_month) == key(summaries.by_month(source).collect())
    by_source = summaries.star_sentiment_by_source(fact, names).collect()
    assert key(by_source) == key(summaries.by_source(source).collect())


def test_months_without_rows_leave_the_published_fact(spark, scratch):
    publish.rebuild_star(articles(spark, EXAMPLE), scratch, STAMP)
    table = registered(spark, scratch)
    reader = publish.published_fact(spark, table)
    months = publish.overwrite_changed_months(spark, table, articles(spark, EXAMPLE[:2]), STAMP)
    assert {tuple(r) for r in months.collect()} == {(2024, 2), (None, None)}
    assert catalog.listed_partitions(spark, table) == {(2024, 1)}
    assert {r.article_id for r in publish.published_fact(spark, table).collect()} == {1, 2}
    assert reader.inputFiles(), "a reader that started earlier still has its files"


def test_upsert_moves_changed_articles_and_keeps_deleted_ones(spark, scratch):
    publish.rebuild_star(articles(spark, EXAMPLE), scratch, dt.datetime(2024, 10, 1))
    table = registered(spark, scratch)
    # Article 1 moves to March, article 3 is unchanged, 2 and 4 are deleted at the source, 5 is new.
    now = [(1, "a", "Alpha", "bad", dt.datetime(2024, 3, 1)), EXAMPLE[2], (5, "b", "Beta", "win", None)]
    months = publish.upsert_fact(spark, table, articles(spark, now), STAMP)
    assert {tuple(r) for r in months.collect()} == {(2024, 1), (2024, 2), (2024, 3), (None, None)}
    got = {r.article_id: (r.published_month, r.sentiment, r.etl_loaded_at[:4]) for r in publish.published_fact(spark, table).collect()}
    assert got == {
        1: (3, "negative", "2025"),
        2: (1, "negative", "2024"),
        3: (2, "neutral", "2025"),
        4: (None, "positive", "2024"),
        5: (None, "positive", "2025"),
    }
    assert publish.published_fact(spark, table).count() == 5
