"""The learned classifier beats the majority label on held-out articles; topics cover all."""

from __future__ import annotations

import random

import pytest
from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import functions as F

from article_mart.operators import models
from article_mart.sources.tables import read_articles


def test_classifier_held_out_accuracy(spark, sf001):
    rows = models.training_rows(read_articles(spark, sf001)).checkpoint(eager=True)
    model = models.fit_classifier(rows.where(~F.col("held_out")))
    held_out = rows.where(F.col("held_out"))
    result = models.held_out_accuracy(model, held_out).first()
    majority = held_out.groupBy("label_text").count().agg(F.max("count")).first()[0] / result.articles
    assert result.articles > 100
    assert result.accuracy > majority + 0.2
    right = F.avg((F.col("predicted_sentiment") == F.col("label_text")).cast("double"))
    found = dict(models.predicted_labels(model, held_out).groupBy("label_text").agg(right).collect())
    assert found["positive"] > 0.75 and found["negative"] > 0.75 and found["neutral"] > 0.3


def test_topics_cover_every_article(spark, sf001):
    articles = read_articles(spark, sf001)
    report = models.topic_report(models.fit_topics(articles, 4), articles).collect()
    assert sum(r.articles for r in report) == articles.count()
    assert all(r.positive + r.negative + r.neutral == r.articles for r in report)
    assert max(r.articles for r in report) <= articles.count() / 2
    assert len({tuple(r.top_terms) for r in report}) == len(report)


def test_report_reads_every_text_once(spark, sf0001):
    seen = spark.sparkContext.accumulator(0)

    def counted(text):
        seen.add(1)
        return text

    class Counted(Transformer):
        def _transform(self, dataset):
            return dataset.withColumn("text", F.udf(counted)("text"))

    articles = read_articles(spark, sf0001)
    model = models.fit_topics(articles, 4)
    report = models.topic_report(PipelineModel([Counted(), *model.stages]), articles).collect()
    assert sum(r.articles for r in report) == articles.count() == seen.value


def test_topics_do_not_depend_on_how_rows_are_dealt(spark, sf001):
    articles = read_articles(spark, sf001)
    sizes = [
        sorted(r.articles for r in models.topic_report(models.fit_topics(articles.repartition(n)), articles).collect())
        for n in (5, 9)
    ]
    assert sizes[0] == sizes[1]


@pytest.mark.parametrize("seed", [3, 4, 5])
def test_long_articles_are_told_apart_by_their_topic(spark, seed):
    rnd = random.Random(seed)
    shared = [f"s{i}" for i in range(3000)]
    own = [[f"t{topic}x{i}" for i in range(400)] for topic in range(6)]
    texts = [" ".join(rnd.choice(own[i % 6] if rnd.random() < 0.3 else shared) for _ in range(900)) for i in range(300)]
    articles = spark.createDataFrame([(i, "", "", t) for i, t in enumerate(texts)], "id long, title string, description string, content string")
    rows = articles.select("id", F.col("content").alias("text"))
    found = models.fit_topics(articles, 6).transform(rows).select("id", "prediction").collect()
    assert len({(r.id % 6, r.prediction) for r in found}) == len({r.prediction for r in found}) == 6
