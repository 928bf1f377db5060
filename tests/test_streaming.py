"""Streams over small landed files, stopped and restarted on their checkpoints."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from article_mart.sources.exports import prepared_rows
from article_mart.streaming import aggregates, facts, ingest
from article_mart.streaming.common import (
    FEED_SCHEMA,
    LEGACY_FEED_SCHEMA,
    checkpoint_key,
    claim_output,
    run_until_drained,
)


def _feed(spark, rows):
    full = []
    for file, line, url, title, published in rows:
        values = dict(source=None, source_id=None, source_name="Outlet", author=None, title=title,
                      description=None, url=url, urlToImage=None, publishedAt=published, content=None)
        full.append((file, line, *[values[c] for c in FEED_SCHEMA.fieldNames()[2:]]))
    return spark.createDataFrame(full, FEED_SCHEMA)


# Export lines made up for the test, landed in two waves; line f1:2 is an exact repeat.
WAVE_1 = [
    ("f1", 1, "u1", "good news", "2024-03-01T10:15:00Z"),
    ("f1", 2, "u2", "bad news", "2024-03-01T10:45:00Z"),
    ("f1", 2, "u2", "bad news", "2024-03-01T10:45:00Z"),
    ("f1", 3, None, "plain", "junk"),
]
WAVE_2 = [
    ("f2", 1, "u1", "great", "2024-03-01T11:05:00Z"),
    ("f2", 2, None, "crisis", "2023-12-01T00:00:00Z"),
    ("f2", 3, " u3 ", "x" * 10, "2024-03-01 10:59:59.700"),
]


def _run_twice(spark, scratch, start):
    feed, legacy = f"{scratch}/feed", f"{scratch}/legacy"
    spark.createDataFrame([], LEGACY_FEED_SCHEMA).write.parquet(legacy)
    for wave in (WAVE_1, WAVE_2):
        _feed(spark, wave).write.mode("append").parquet(feed)
        run_until_drained(start(feed, legacy))


def test_ingest_restart_neither_drops_nor_repeats(spark, scratch):
    table, checkpoint = f"{scratch}/t", f"{scratch}/c"
    _run_twice(spark, scratch, lambda f, l: ingest.start_ingest(ingest.export_lines(spark, f, l, 1), table, checkpoint))
    got = sorted((r.export_file, r.line_no, r.published_at) for r in spark.read.parquet(table).collect())
    expected = sorted(
        (r.export_file, r.line_no, r.published_at)
        for r in prepared_rows(_feed(spark, WAVE_1 + WAVE_2)).collect()
    )
    assert got == expected and len(got) == 7


def test_hourly_counts_keep_late_rows(spark, scratch):
    result, checkpoint = f"{scratch}/r", f"{scratch}/c"
    _run_twice(spark, scratch, lambda f, l: aggregates.start_hourly_sentiment(ingest.export_lines(spark, f, l, 1), result, checkpoint))
    got = {r.window_start: (r.positive, r.negative, r.neutral, r.articles) for r in aggregates.read_hourly(spark, result).collect()}
    assert got == {
        dt.datetime(2024, 3, 1, 10): (1, 2, 0, 3),
        dt.datetime(2024, 3, 1, 11): (1, 0, 1, 2),
        dt.datetime(2023, 12, 1, 0): (0, 1, 0, 1),
    }


def test_late_rows_are_those_that_spark_drops(spark, scratch):
    audit, checkpoint, queries = f"{scratch}/a", f"{scratch}/c", []

    def start(feed, legacy):
        queries.append(aggregates.start_late_row_audit(ingest.export_lines(spark, feed, legacy, 1), audit, checkpoint))
        return queries[-1]

    _run_twice(spark, scratch, start)
    dropped = sum(s.numRowsDroppedByWatermark for q in queries for p in q.recentProgress for s in p.stateOperators)
    rows = aggregates.late_rows(prepared_rows(_feed(spark, WAVE_1 + WAVE_2)), audit).collect()
    # Of the second wave only the line of December comes too late.
    assert [tuple(r) for r in rows] == [("Outlet", 6, 1, 1, dt.datetime(2023, 12, 1))]
    assert dropped == 1


def test_url_dedupe_never_readmits_after_restart(spark, scratch):
    table, checkpoint = f"{scratch}/t", f"{scratch}/c"
    _run_twice(spark, scratch, lambda f, l: ingest.start_url_dedupe(spark, f, l, table, checkpoint))
    rows = spark.read.parquet(table).collect()
    urls = [r.url for r in rows if r.url is not None]
    assert sorted(urls) == ["u1", "u2", "u3"]
    assert [r for r in rows if r.url == "u1"][0].export_file == "f1"
    assert sum(1 for r in rows if r.url is None) == 2


def test_quarantine_routes_unparsed_rows(spark, scratch):
    good, bad, checkpoint = f"{scratch}/g", f"{scratch}/b", f"{scratch}/c"
    _run_twice(spark, scratch, lambda f, l: ingest.start_quarantine(ingest.export_lines(spark, f, l, 1), good, bad, checkpoint))
    quarantined = spark.read.option("basePath", bad).parquet(f"{bad}/batch=*").collect()
    assert [(r.export_file, r.line_no, r.reason) for r in quarantined] == [("f1", 3, "unparsed_time")]
    assert spark.read.option("basePath", good).parquet(f"{good}/batch=*").count() == 6


def test_fact_stream_appends_each_article_once(spark, scratch):
    from article_mart.schemas import ARTICLES

    landing, folder, checkpoint = f"{scratch}/l", f"{scratch}/fact", f"{scratch}/c"
    rows = [(i, "s", "S", None, "good", None, None, None, dt.datetime(2024, 1 + i % 3, 1), None, None, dt.datetime(2025, 1, 1)) for i in range(1, 13)]
    stamp = dt.datetime(2025, 1, 15)
    for part in (rows[:6], rows[6:]):
        spark.createDataFrame(part, ARTICLES).write.mode("append").parquet(landing)
        run_until_drained(facts.start_fact_append(spark, landing, folder, checkpoint, stamp, "stream_test_db", 1))
    table = spark.table("stream_test_db.fact_articles")
    assert sorted(r.article_id for r in table.collect()) == list(range(1, 13))
    assert table.select("published_month").distinct().count() == 3
    assert table.where(F.col("sentiment") != "positive").count() == 0


def test_fact_batch_replayed_after_a_partial_append_stores_each_article_once(spark, scratch):
    from article_mart.operators.star import enrich, fact
    from article_mart.schemas import ARTICLES, FACT_PARTITION_COLUMNS, FACT_STORED

    folder = f"{scratch}/fact"
    when = [dt.datetime(2024, 1 + i % 3, 2) if i % 4 else None for i in range(1, 13)]
    rows = [
        (i, "s", "S", None, "good", None, None, None, when[i - 1], None, None, dt.datetime(2025, 1, 1))
        for i in range(1, 13)
    ]
    batch = fact(enrich(spark.createDataFrame(rows, ARTICLES), dt.datetime(2025, 1, 15))).select(
        *FACT_STORED.fieldNames()
    )
    # An attempt that recorded its start and appended half its rows, then failed.
    facts._mark(spark, f"{folder}/{facts.STARTED}/default", 0)
    batch.where(F.col("article_id") <= 6).write.mode("append").partitionBy(*FACT_PARTITION_COLUMNS).parquet(folder)

    facts.append_batch(batch, 0, folder)
    facts.append_batch(batch, 0, folder)
    stored = spark.read.schema(FACT_STORED).parquet(folder)
    assert sorted(r.article_id for r in stored.collect()) == list(range(1, 13))
    assert stored.where(F.col("published_year").isNull()).count() == 3

    later = batch.withColumn("article_id", F.col("article_id") + 100)
    facts.append_batch(later, 1, folder)
    assert spark.read.schema(FACT_STORED).parquet(folder).count() == 24


def test_a_new_stream_into_an_existing_fact_keeps_its_own_batches(spark, scratch):
    from article_mart.operators.star import enrich, fact
    from article_mart.schemas import ARTICLES, FACT_STORED

    folder = f"{scratch}/fact"
    rows = [
        (i, "s", "S", None, "good", None, None, None, dt.datetime(2024, 1, 2), None, None, dt.datetime(2025, 1, 1))
        for i in range(1, 5)
    ]
    batch = fact(enrich(spark.createDataFrame(rows, ARTICLES), dt.datetime(2025, 1, 15))).select(
        *FACT_STORED.fieldNames()
    )
    first, second = checkpoint_key(f"{scratch}/c1"), checkpoint_key(f"{scratch}/c2")
    assert first != second
    facts.append_batch(batch, 0, folder, first)
    facts.append_batch(batch.withColumn("article_id", F.col("article_id") + 10), 0, folder, second)
    assert spark.read.schema(FACT_STORED).parquet(folder).count() == 8


def test_an_output_folder_refuses_a_stream_with_another_checkpoint(spark, scratch):
    import pytest

    claim_output(spark, f"{scratch}/out", f"{scratch}/c1")
    claim_output(spark, f"{scratch}/out", f"{scratch}/c1")
    with pytest.raises(ValueError):
        claim_output(spark, f"{scratch}/out", f"{scratch}/c2")
