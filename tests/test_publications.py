"""Republished months stay as published, however often the catalog is registered and refreshed."""

from __future__ import annotations

import datetime as dt

import pytest

from article_mart.operators import publish, stored_counts
from article_mart.plans import catalog, integrity
from article_mart.sources import publications
from article_mart.sources.lake import read_star_table, table_location, write_parquet
from tests.test_star import EXAMPLE, STAMP, articles


@pytest.fixture()
def star(spark, scratch):
    """A published and registered star of the example articles: its root and its database."""
    publish.rebuild_star(articles(spark, EXAMPLE), scratch, dt.datetime(2024, 10, 1))
    database = "published_" + scratch.rsplit("/", 1)[-1].replace("-", "_")
    catalog.register_star(spark, scratch, database)
    return scratch, database


def check(spark, database, expected):
    """The catalogued star holds the ``expected`` articles, and its dimensions fit."""
    facts, dates, sources = (spark.table(f"{database}.{t}") for t in ("fact_articles", "dim_date", "dim_source"))
    checks = {r.check_name: r.violations for r in integrity.star_checks(expected, dates, sources, facts).collect()}
    checks.pop("dim_source_ids_unique")  # one slug may carry several names
    assert set(checks.values()) == {0}, checks
    assert {r.article_id for r in facts.collect()} == {r.id for r in expected.collect()}


def refreshed(spark, root, database):
    """Register and refresh twice; returns the last report on the fact."""
    for _ in range(2):
        catalog.register_star(spark, root, database)
        report = catalog.refresh_star(spark, root, database)["fact_articles"]
    return report


def test_republished_removed_and_added_months(spark, star):
    root, database = star
    table = f"{database}.fact_articles"
    # Every article moves to another month; one outlet is new, one is gone.
    moved = articles(spark, [(i, "new", "New", "good", dt.datetime(2025, i, 3)) for i in (1, 2, 3, 4)])
    publish.overwrite_changed_months(spark, table, moved, STAMP)
    check(spark, database, moved)
    report = refreshed(spark, root, database)
    assert report.vanished_partitions == [] and report.added_partitions == []
    check(spark, database, moved)
    assert {tuple(r) for r in spark.table(f"{database}.dim_source").collect()} == {("new", "New")}
    assert spark.table(f"{database}.dim_date").count() == 4

    # A month that had been removed comes back with other rows.
    back = articles(spark, [(7, "a", "Alpha", "bad", dt.datetime(2024, 1, 9)), (8, None, None, "x", None)])
    publish.overwrite_changed_months(spark, table, back, STAMP)
    refreshed(spark, root, database)
    check(spark, database, back)

    # A new catalog over the same folder finds the same rows.
    catalog.register_star(spark, root, f"{database}_again")
    check(spark, f"{database}_again", back)

    # A full rebuild makes the table's own folder valid again.
    publish.rebuild_star(articles(spark, EXAMPLE), root, STAMP)
    report = refreshed(spark, root, database)
    check(spark, database, articles(spark, EXAMPLE))
    catalog.register_star(spark, root, f"{database}_anew")
    check(spark, f"{database}_anew", articles(spark, EXAMPLE))


def test_a_second_run_on_unchanged_articles_changes_nothing(spark, star):
    root, database = star
    rows = sorted(map(str, spark.table(f"{database}.fact_articles").collect()))
    assert publish.overwrite_changed_months(spark, f"{database}.fact_articles", articles(spark, EXAMPLE), STAMP).isEmpty()
    refreshed(spark, root, database)
    assert sorted(map(str, spark.table(f"{database}.fact_articles").collect())) == rows


def test_upserted_articles_have_their_dimension_rows(spark, star):
    root, database = star
    now = [(1, "c", "Gamma", "bad", dt.datetime(2026, 3, 1)), (5, "d", None, "win", dt.datetime(2026, 3, 2))]
    publish.upsert_fact(spark, f"{database}.fact_articles", articles(spark, now), STAMP)
    refreshed(spark, root, database)
    check(spark, database, articles(spark, [*now, *EXAMPLE[1:]]))


def test_stored_counts_follow_every_way_to_publish(spark, star):
    root, database = star
    table = f"{database}.fact_articles"
    counts = stored_counts.store_counts(spark, table)

    def recounted():
        stored, fresh = (sorted(map(str, df.collect())) for df in (spark.table(counts), stored_counts.count_labels(spark.table(table))))
        return stored == fresh

    january = spark.table(counts).where("published_month = 1").inputFiles()
    upserted = [(3, "b", "Beta", "bad", dt.datetime(2024, 2, 9)), (5, "d", None, "win", dt.datetime(2026, 3, 2))]
    publish.upsert_fact(spark, table, articles(spark, upserted), STAMP)
    assert recounted() and spark.table(counts).where("published_month = 1").inputFiles() == january
    publish.overwrite_changed_months(spark, table, articles(spark, upserted[:1]), STAMP)
    assert recounted() and spark.table(counts).count() == 1
    publish.rebuild_star(articles(spark, EXAMPLE), root, STAMP)
    refreshed(spark, root, database)
    catalog.refresh_table(spark, database, stored_counts.COUNTS, table_location(root, stored_counts.COUNTS))
    assert recounted()


def test_a_stop_before_the_catalog_changes_is_made_up_for(spark, star, monkeypatch):
    root, database = star
    moved = articles(spark, [(1, "a", "Alpha", "good", dt.datetime(2025, 5, 5))])

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr("article_mart.sources.lake.set_partitions", stopped)
        with pytest.raises(RuntimeError):
            publish.overwrite_changed_months(spark, f"{database}.fact_articles", moved, STAMP)
    refreshed(spark, root, database)
    assert [r.article_id for r in spark.table(f"{database}.fact_articles").collect()] == [1]


def test_files_that_vanish_otherwise_are_reported(spark, star):
    root, database = star
    january = publish.read_fact(spark, root).where("published_month = 1")
    kept = spark.createDataFrame(january.collect(), january.schema)
    write_parquet(kept, table_location(root, "fact_articles"), ("published_year", "published_month"))
    report = refreshed(spark, root, database)
    assert set(report.vanished_partitions) == {(2024, 2), (None, None)}
    assert publications.published(spark, table_location(root, "fact_articles")).last == 0
    assert read_star_table(spark, root, "fact_articles").count() == spark.table(f"{database}.fact_articles").count()


def test_a_value_that_does_not_fit_its_new_type_changes_nothing(spark, scratch):
    from pyspark.sql import functions as F

    from article_mart.plans.retyping import retype_table

    publish.rebuild_star(articles(spark, EXAMPLE), scratch, STAMP)
    facts = publish.read_fact(spark, scratch)
    older = facts.withColumn("article_id", F.when(F.col("article_id") == 2, "two").otherwise(F.col("article_id").cast("string")))
    database = "retyped_" + scratch.rsplit("/", 1)[-1].replace("-", "_")
    spark.sql(f"CREATE DATABASE {database}")
    older.write.partitionBy("published_year", "published_month").parquet(f"{scratch}/older")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in older.schema)
    spark.sql(f"CREATE TABLE {database}.fact_articles ({kinds}) USING parquet PARTITIONED BY (published_year, published_month) LOCATION '{scratch}/older'")
    catalog.register_table(spark, database, "fact_articles", f"{scratch}/older")
    before = sorted(map(str, spark.table(f"{database}.fact_articles").collect()))
    with pytest.raises(Exception, match="article_id does not fit bigint: two"):
        retype_table(spark, database, "fact_articles")
    assert sorted(map(str, spark.table(f"{database}.fact_articles").collect())) == before and len(before) == 4

    good = older.withColumn("article_id", F.replace("article_id", F.lit("two"), F.lit("2")))
    good.write.mode("append").partitionBy("published_year", "published_month").parquet(f"{scratch}/good")
    spark.sql(f"CREATE TABLE {database}.fact_copy ({kinds}) USING parquet PARTITIONED BY (published_year, published_month) LOCATION '{scratch}/good'")
    spark.sql(f"DROP TABLE {database}.fact_articles")
    spark.sql(f"ALTER TABLE {database}.fact_copy RENAME TO {database}.fact_articles")
    catalog.register_table(spark, database, "fact_articles", f"{scratch}/good")
    assert [tuple(r) for r in retype_table(spark, database, "fact_articles").collect()] == [("article_id", "string", "bigint")]
    assert retype_table(spark, database, "fact_articles").isEmpty()
    catalog.refresh_table(spark, database, "fact_articles", f"{scratch}/good")
    rows = publish.published_fact(spark, f"{database}.fact_articles")
    assert rows.exceptAll(facts).isEmpty() and rows.count() == 4
