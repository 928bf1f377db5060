"""CSV fidelity, the article table, and catalog registration and refresh."""

from __future__ import annotations

import datetime as dt

import pytest

from article_mart.operators import publish
from article_mart.plans import catalog
from article_mart.schemas import ARTICLES
from article_mart.sources import csv_files
from article_mart.sources.article_table import create_articles_table

# Values made up for the test: quotes, commas, newlines, padding and Unicode.
TRICKY = [
    ("a,b", " lead", "trail\t"),
    ('q"uote', "back\\slash\\", "line\nbreak\r\nx"),
    (None, "", "  "),
    ("#hash", '\\"', "İ ünï 中文 🎉"),
    ("\\N", "\\\\N", "\\N\n"),
]


def test_results_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(TRICKY, "a string, b string, c string")
    csv_files.write_results_csv(df, f"{scratch}/r")
    csv_files.write_results_csv(df, f"{scratch}/r")
    back = csv_files.read_results_csv(spark, f"{scratch}/r", ["a", "b", "c"])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(TRICKY, key=str)


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_export_csv_reading(spark, scratch):
    # Export files made up for the test: BOM, quoted comma, blank line, quoted newline, short row.
    _write(f"{scratch}/a.csv", '\ufefftitle,url\n"x, y","u1"\n\n"multi\nline",u2\nshort\n')
    _write(f"{scratch}/b.csv", "source,title\nAlpha,t\\\nBeta,\"ends \\\"\n")
    lines = csv_files.read_export_lines(spark, [f"{scratch}/a.csv", f"{scratch}/b.csv"])
    rows = {(r.export_file[-5:], r.line_no): (r.source_name, r.title, r.url) for r in lines.collect()}
    assert rows == {
        ("a.csv", 1): (None, "x, y", "u1"),
        ("a.csv", 2): (None, "multi\nline", "u2"),
        ("a.csv", 3): (None, "short", None),
        ("b.csv", 1): ("Alpha", "t\\", None),
        ("b.csv", 2): ("Beta", "ends \\", None),
    }


@pytest.mark.parametrize("record", ["x,y,z", "a,b,,c", "a,b,", '"a","b",""', '"a\n,",b,"', ",,"])
def test_over_long_export_row_fails(spark, scratch, record):
    # Deliberately malformed rows, made up for the test: more fields than the header.
    _write(f"{scratch}/c.csv", f"title,url\nfine,1\n{record}\n")
    with pytest.raises(Exception, match="OverlongRowError"):
        csv_files.read_export_lines(spark, [f"{scratch}/c.csv"]).collect()


def test_fields_of_a_record():
    expected = {
        "a,b": ["a", "b"],
        ",": ["", ""],
        ",x,": ["", "x", ""],
        '"a ""q"", b",c': ['a "q", b', "c"],
        'x "y, z" w,"",\n': ['x "y', ' z" w', "", "\n"],
        'a,"open, end\n': ["a", "open, end\n"],
        '"in"side,2': ["inside", "2"],
        "": [""],
        "a,\"" + "b,\"\"" * 100_000 + "\"": ["a", "b,\"" * 100_000],
    }
    assert {record: csv_files.split_record(record) for record in expected} == expected


def test_create_articles_table_never_alters(spark, scratch):
    row = (1, "s", "S", None, "t", None, None, None, dt.datetime(2024, 1, 1), None, None, dt.datetime(2025, 1, 1))
    spark.createDataFrame([row], ARTICLES).write.parquet(f"{scratch}/full")
    assert create_articles_table(spark, f"{scratch}/full") is False
    assert create_articles_table(spark, f"{scratch}/empty") is True
    assert create_articles_table(spark, f"{scratch}/empty") is False
    assert spark.read.schema(ARTICLES).parquet(f"{scratch}/full").count() == 1
    assert spark.read.parquet(f"{scratch}/empty").schema == ARTICLES


def test_register_and_refresh(spark, scratch):
    from tests.test_star import EXAMPLE, STAMP, articles

    publish.rebuild_star(articles(spark, EXAMPLE), scratch, STAMP)
    catalog.register_star(spark, scratch, "mart_test")
    catalog.register_star(spark, scratch, "mart_test")
    assert spark.table("mart_test.fact_articles").count() == 4
    columns = catalog.catalog_columns(spark, "mart_test").collect()
    fact_cols = [(c.column_name, c.is_partition) for c in columns if c.table_name == "fact_articles"]
    assert fact_cols[-2:] == [("published_year", True), ("published_month", True)]
    publish.rebuild_star(articles(spark, EXAMPLE[:1] + [(9, "a", "A", "x", dt.datetime(2024, 5, 5))]), scratch, STAMP)
    report = catalog.refresh_table(spark, "mart_test", "fact_articles", f"{scratch}/fact_articles")
    assert report.added_partitions == [(2024, 5)]
    assert sorted(report.vanished_partitions, key=str) == sorted([(2024, 2), (None, None)], key=str)
    listed = catalog.listed_partitions(spark, "mart_test.fact_articles")
    assert (2024, 2) in listed and (2024, 5) in listed


def test_merging_small_files_keeps_rows_and_ends(spark, scratch):
    from pyspark.sql import functions as F

    from tests.test_star import EXAMPLE, STAMP, articles

    publish.rebuild_star(articles(spark, EXAMPLE), scratch, STAMP)
    more = publish.read_fact(spark, scratch).where("published_month = 1 OR published_month IS NULL")
    for k in (1, 2, 3):
        later = more.withColumn("article_id", F.col("article_id") + 100 * k)
        later.write.mode("append").partitionBy("published_year", "published_month").parquet(f"{scratch}/fact_articles")
    catalog.register_star(spark, scratch, "mart_files")
    table = "mart_files.fact_articles"
    rows = sorted(map(str, spark.table(table).collect()))
    untouched = spark.table(table).where("published_month = 2").select("_metadata.file_path").distinct().collect()

    report = {r.published_month: r for r in publish.merge_small_files(spark, table).collect()}
    assert {m: (r.files_before, r.files_after) for m, r in report.items()} == {2: (1, 1), 1: (4, 1), None: (4, 1)}
    assert sum(r.rows for r in report.values()) == len(rows)
    assert sorted(map(str, spark.table(table).collect())) == rows
    assert spark.table(table).where("published_month = 2").select("_metadata.file_path").distinct().collect() == untouched

    again = publish.merge_small_files(spark, table).collect()
    assert all(r.files_before == r.files_after for r in again)
    # A size that no file fits: there are never more files than before.
    assert all(r.files_before == r.files_after for r in publish.merge_small_files(spark, table, 10).collect())


def test_refresh_adds_new_columns(spark, scratch):
    from pyspark.sql import functions as F

    from tests.test_star import EXAMPLE, STAMP, articles

    publish.rebuild_star(articles(spark, EXAMPLE), scratch, STAMP)
    catalog.register_star(spark, scratch, "mart_columns")
    extra = publish.read_fact(spark, scratch).limit(1).withColumn("region", F.lit("north"))
    extra.write.mode("append").partitionBy("published_year", "published_month").parquet(f"{scratch}/fact_articles")
    report = catalog.refresh_table(spark, "mart_columns", "fact_articles", f"{scratch}/fact_articles")
    assert report.added_columns == ["region"]
    assert "region" in spark.table("mart_columns.fact_articles").columns


def test_exports_to_sql_end_to_end(spark, scratch):
    """CSV exports -> article table -> star -> catalog -> analyst SQL."""
    from article_mart.operators import ingest
    from article_mart.sources.article_table import read_loads
    from tests.test_ingest import new_table

    # Two export files made up for the test.
    with open(f"{scratch}/e1.csv", "w", encoding="utf-8") as f:
        f.write("source_id,source_name,title,publishedAt\na,Alpha,great win,2024-03-01T10:00:00Z\nb,Beta,bad loss,03/02/2024\n")
    with open(f"{scratch}/e2.csv", "w", encoding="utf-8") as f:
        f.write("source,title,publishedAt\nGamma,plain,junk\n")
    table = new_table(spark, scratch)
    ingest.ingest_csv_files(spark, [f"{scratch}/e1.csv", f"{scratch}/e2.csv"], table, dt.datetime(2025, 1, 20))
    root = f"{scratch}/lake"
    publish.rebuild_star(read_loads(spark, table), root, dt.datetime(2025, 1, 21))
    catalog.register_star(spark, root, "mart_e2e")
    before = spark.catalog.currentDatabase()
    rows = catalog.run_sql(
        spark,
        "mart_e2e",
        "SELECT f.sentiment, d.published_month, count(*) AS n FROM fact_articles f "
        "LEFT JOIN dim_date d ON f.date_key = d.date_key GROUP BY 1, 2",
    ).collect()
    assert spark.catalog.currentDatabase() == before
    assert sorted((r.sentiment, r.published_month, r.n) for r in rows) == sorted(
        [("positive", 3, 1), ("negative", 3, 1), ("neutral", None, 1)]
    )
