"""Text cleaning, publication-time parsing and header conforming."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from article_mart.functions.text import NA_TOKENS, WHITESPACE, clean_text
from article_mart.functions.timestamps import parse_published_at
from article_mart.sources.exports import conform


def cleaned(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(clean_text("v")).collect()]


def test_cleaning_cases(spark):
    values = [None, "", " \t\n", "\t a  b \n", " NA "]
    assert cleaned(spark, values) == [None, None, None, "a  b", "NA"]


def test_every_na_token_is_null(spark):
    assert cleaned(spark, list(NA_TOKENS)) == [None] * len(NA_TOKENS)


def test_unicode_whitespace_is_stripped_but_zero_width_space_kept(spark):
    values = ["\u001cx\u0085", " y　", "​z​"]
    assert cleaned(spark, values) == ["x", "y", "​z​"]


def test_column_expression_and_name_agree(spark):
    values = ["  a  ", "NA", " N/A", "b"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    by_name = [r[0] for r in df.select(clean_text("v")).collect()]
    by_column = [r[0] for r in df.select(clean_text(F.col("v"))).collect()]
    assert by_name == by_column


text = st.text(alphabet=st.sampled_from(list(WHITESPACE[:8]) + list("abNA/ ​")), max_size=8)


@settings(max_examples=30, deadline=None)
@given(st.lists(text, min_size=1, max_size=6))
def test_cleaning_twice_equals_once_unless_result_is_a_token(spark, values):
    once = cleaned(spark, values)
    twice = cleaned(spark, once)
    for a, b in zip(once, twice):
        assert b == (None if a in NA_TOKENS else a)


TIME_CASES = [
    ("2024-03-01T10:00:00Z", dt.datetime(2024, 3, 1, 10)),
    ("2024-03-01T10:00Z", dt.datetime(2024, 3, 1, 10)),
    ("2024-01-01T01:00:00+05:30", dt.datetime(2023, 12, 31, 19, 30)),
    ("2024-03-01 10:00:00", dt.datetime(2024, 3, 1, 10)),
    ("2024-02-29", dt.datetime(2024, 2, 29)),
    ("2023-02-29", None),
    ("03/04/2024", dt.datetime(2024, 3, 4)),
    ("13/04/2024", dt.datetime(2024, 4, 13)),
    ("2024/03/05", dt.datetime(2024, 3, 5)),
    ("20240305", dt.datetime(2024, 3, 5)),
    ("March 5, 2024", dt.datetime(2024, 3, 5)),
    ("Mar 5, 2024", dt.datetime(2024, 3, 5)),
    ("Tue, 05 Mar 2024 10:00:00 GMT", dt.datetime(2024, 3, 5, 10)),
    ("Tue, 05 Mar 2024 10:00:00 +0200", dt.datetime(2024, 3, 5, 8)),
    ("2024-12-31T23:59:59.600Z", dt.datetime(2025, 1, 1)),
    ("junk", None),
    ("10:30", None),
    ("123456", None),
    ("2024-13-01", None),
    ("2024", None),
    (None, None),
]


def test_publication_time_cases(spark):
    df = spark.createDataFrame([(v,) for v, _ in TIME_CASES], "v string")
    got = [r[0] for r in df.select(parse_published_at("v")).collect()]
    assert got == [expected for _, expected in TIME_CASES]
    assert df.select(parse_published_at("v")).schema[0].dataType.simpleString() == "timestamp_ntz"


def test_parse_by_column_matches_parse_by_name(spark):
    df = spark.createDataFrame([(v,) for v, _ in TIME_CASES], "v string")
    a = [r[0] for r in df.select(parse_published_at("v")).collect()]
    b = [r[0] for r in df.select(parse_published_at(F.col("v"))).collect()]
    assert a == b


def test_source_columns_depend_on_the_header(spark):
    def one(header, row):
        schema = ", ".join(f"`{h}` string" for h in header)
        df = spark.createDataFrame([row], schema)
        r = conform(df).first()
        return r.source_id, r.source_name

    assert one(["source"], ("Alpha",)) == (None, "Alpha")
    assert one(["source_id", "source"], ("a", "Alpha")) == ("a", "Alpha")
    assert one(["source", "source_name"], ("Alpha", "Beta")) == (None, "Beta")
    assert one(["source", "source_name"], ("Alpha", None)) == (None, None)
    assert one(["Source"], ("Alpha",)) == (None, None)


def test_header_without_known_columns_gives_all_null_rows(spark):
    df = spark.createDataFrame([("x",), ("y",)], "other string")
    rows = conform(df).collect()
    assert len(rows) == 2 and all(v is None for r in rows for v in r)


def test_mail_times_need_a_real_weekday_and_gmt_or_an_offset(spark):
    from article_mart.functions.timestamps import parse_instant, parse_published_at

    cases = {
        "Tue, 05 Mar 2024 10:00:00 GMT": "2024-03-05 10:00:00",
        "5 Mar 2024 10:00:00 +0200": "2024-03-05 08:00:00",
        "Tue, 05 Mar 2024 10:00:00 EST": None,
        "Tue, 05 Mar 2024 10:00:00 America/New_York": None,
        "Junkday, 05 Mar 2024 10:00:00 GMT": None,
    }
    rows = spark.createDataFrame([(c,) for c in cases], "t string")
    got = rows.select("t", parse_published_at("t").cast("string").alias("a"), parse_instant("t").cast("string").alias("b")).collect()
    assert {r.t: r.a for r in got} == cases and {r.t: r.b for r in got} == cases
