"""The lexicon label: worked cases, laws and the absence of Python evaluation."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from article_mart.functions.sentiment import NEGATIVE_WORDS, POSITIVE_WORDS, sentiment_of, with_sentiment

CASES = [
    (None, "neutral"),
    ("  ", "neutral"),
    ("Strong GROWTH", "positive"),
    ("good good good bad poor", "negative"),
    ("great risk", "neutral"),
    ("not good", "positive"),
    ("showing", "positive"),
    ("glossy badge", "negative"),
    ("growing crisis", "neutral"),
    ("improving", "neutral"),
    ("go od", "neutral"),
    ("WİN", "neutral"),
]


def labels(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(sentiment_of("t")).collect()]


def test_worked_cases(spark):
    got = labels(spark, [t for t, _ in CASES])
    assert got == [expected for _, expected in CASES]


def test_article_text_joins_parts_with_nulls_as_empty(spark):
    df = spark.createDataFrame(
        [("win", None, None), (None, None, None), ("go", "od", None), (None, "bad", "poor")],
        "title string, description string, content string",
    )
    got = [r.sentiment for r in with_sentiment(df).collect()]
    assert got == ["positive", "neutral", "neutral", "negative"]


def test_plan_has_no_python_evaluation(spark):
    df = spark.createDataFrame([("a", "b", "c")], "title string, description string, content string")
    plan = with_sentiment(df)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


word = st.sampled_from(list(POSITIVE_WORDS + NEGATIVE_WORDS) + ["plain", "report", "market", "the"])


@settings(max_examples=25, deadline=None)
@given(st.lists(word, min_size=0, max_size=8), st.randoms())
def test_repeating_or_reordering_words_never_changes_label(spark_session_for_properties, words, rnd):
    spark = spark_session_for_properties
    shuffled = list(words)
    rnd.shuffle(shuffled)
    repeated = words + words
    got = labels(spark, [" ".join(words), " ".join(shuffled), " ".join(repeated), " ".join(words).upper()])
    assert len(set(got)) == 1


@pytest.fixture(scope="module")
def spark_session_for_properties(spark):
    return spark


def test_counts_cap_at_ten_each(spark):
    text = " ".join(POSITIVE_WORDS + NEGATIVE_WORDS + POSITIVE_WORDS)
    df = spark.createDataFrame([(text,)], "content string").withColumn("title", F.lit(None).cast("string"))
    df = df.withColumn("description", F.lit(None).cast("string"))
    from article_mart.functions.sentiment import with_lexicon_hits

    row = with_lexicon_hits(df).first()
    assert (row.positive_hits, row.negative_hits) == (10, 10)


def test_label_from_word_mask_equals_label_from_text(spark):
    from article_mart.functions.sentiment import mask_label, with_word_mask

    texts = [t for t, _ in CASES] + [
        " ".join(POSITIVE_WORDS),
        " ".join(NEGATIVE_WORDS),
        " ".join(POSITIVE_WORDS[:3] + NEGATIVE_WORDS[:4]),
        "strongly weakening benefits",
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, title string").select(
        "id", "title", F.lit(None).cast("string").alias("description"), F.lit(None).cast("string").alias("content")
    )
    both = with_sentiment(with_word_mask(df)).select("sentiment", mask_label("word_mask").alias("from_mask"))
    rows = both.collect()
    assert len(rows) == len(texts)
    assert all(r.sentiment == r.from_mask for r in rows)
