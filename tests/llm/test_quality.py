"""The quality score on held-out documents, and on odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from article_mart.llm.jobs import document_quality
from article_mart.llm.quality import fit_quality, with_quality
from article_mart.sources.tables import read_table


def test_held_out_labels_are_met(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = document_quality(spark, folder)
    rows = scored.join(read_table(spark, folder, "labels"), "doc_id").where("held_out").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == r.quality for r in rows) / len(rows) >= 0.96
    bad = [r for r in rows if r.quality == 0]
    assert sum(r.predicted == 0 for r in bad) / len(bad) >= 0.8


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "good text " * 50, 0.5), (2, "!! ## " * 80, 0.5), (3, None, 0.5), (4, "", None)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (2, 0), (9, 1), (3, None)], "doc_id long, quality int")
    for known in (labels, labels.limit(0), labels.where("quality = 1")):
        model = fit_quality(docs, known)
        got = {r.doc_id: r.score for r in with_quality(docs, model).collect()}
        assert len(got) == 4 and all(0 <= s <= 1 for s in got.values()) and got[3] == got[4]
    assert with_quality(docs.limit(0), model).where(F.col("score") > 0).count() == 0
