"""Text models with Spark ML: a learned sentiment classifier and topic clusters.

Both fit distributed Spark ML estimators on features built from the article
text (tokens split on Unicode whitespace, hashed into a fixed feature space).
The classifier learns the lexicon labels from the words that tell them apart best,
so it can label articles whose wording the twenty-word list does not cover; topic clusters group articles
by their wording with k-means and report the label mix of each topic.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF,
    PCA,
    HashingTF,
    IndexToString,
    Normalizer,
    RegexTokenizer,
    StandardScaler,
    StopWordsRemover,
    StringIndexer,
    UnivariateFeatureSelector,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from article_mart.functions.sentiment import LABELS, article_text, with_sentiment
from article_mart.functions.text import whitespace_class
from article_mart.operators.sampling import keep_with_probability
from article_mart.session import stored

FEATURES = 1 << 16
LABEL_WORDS = 64
HOLDOUT = 0.2
SEED = 11


def _tokenizer() -> RegexTokenizer:
    return RegexTokenizer(inputCol="text", outputCol="tokens", pattern=whitespace_class() + "+", gaps=True)


def training_rows(articles: DataFrame) -> DataFrame:
    """Article text with its lexicon label and a reproducible train/held-out split."""
    labelled = with_sentiment(articles).select(
        "id", article_text().alias("text"), F.col("sentiment").alias("label_text")
    )
    return labelled.withColumn("held_out", keep_with_probability("id", HOLDOUT, SEED))


def fit_classifier(train: DataFrame) -> PipelineModel:
    """Hashed word presence -> the most telling words -> logistic regression.

    A chi-squared test over all articles picks the words whose presence depends most
    on the label.  The regression then passes over short rows of those words alone,
    and weighs them against each other, as an article with words of both kinds is
    neutral.  Rare labels count more (by the inverse root of their frequency), or
    few articles would ever be called neutral.
    """
    selector = UnivariateFeatureSelector(featuresCol="presence", labelCol="label", outputCol="features")
    stages = [
        StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{M}\p{N}]+", gaps=True),
        HashingTF(inputCol="tokens", outputCol="presence", numFeatures=FEATURES, binary=True),
        selector.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(LABEL_WORDS),
    ]
    words = Pipeline(stages=stages).fit(train)
    weights = train.groupBy("label_text").agg((1 / F.sqrt(F.count(F.lit(1)))).alias("weight"))
    rows = words.transform(train).join(F.broadcast(weights), "label_text").select("label", "weight", "features")
    regression = LogisticRegression(weightCol="weight", regParam=0.003, maxIter=50)
    return PipelineModel([*words.stages, regression.fit(stored(rows, "label-words"))])


def predicted_labels(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_sentiment`` and ``confidence`` (probability of that label)."""
    labels = model.stages[0].labels
    scored = model.transform(rows)
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_sentiment", labels=labels)
    out = to_text.transform(scored)
    probability = vector_to_array("probability")
    return out.withColumn("confidence", F.element_at(probability, F.col("prediction").cast("int") + 1))


def held_out_accuracy(model: PipelineModel, held_out: DataFrame) -> DataFrame:
    """Share of held-out articles whose predicted label equals the lexicon label."""
    scored = predicted_labels(model, held_out)
    return scored.agg(
        F.count(F.lit(1)).alias("articles"),
        F.avg((F.col("predicted_sentiment") == F.col("label_text")).cast("double")).alias("accuracy"),
    )


def score_lines(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """Lexicon and learned labels of landed lines, with the model's confidence."""
    rows = with_sentiment(lines).select(
        "export_file", "line_no", article_text().alias("text"), F.col("sentiment").alias("label_text")
    )
    scored = predicted_labels(model, rows)
    return scored.select(
        "export_file",
        "line_no",
        F.col("label_text").alias("lexicon_sentiment"),
        "predicted_sentiment",
        "confidence",
    )


TOPICS = 8
DIRECTIONS = 256
FIT_ROWS = 100_000
STARTS = 5
TOP_TERMS = 8


@lru_cache(1)
def _signs() -> np.ndarray:
    """A random sign for every word feature and direction, the same on every machine."""
    return np.random.default_rng(SEED).choice(np.array([-1, 1], np.int8), size=(FEATURES, DIRECTIONS))


def _projected(weights):
    return DenseVector(weights.values @ _signs()[weights.indices] / DIRECTIONS**0.5)


class SignedProjection(Transformer):
    """Sparse word weights ``unit`` -> ``projected``, their sums under random signs.

    Distances between articles stay about the same in far fewer dimensions.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("projected", F.udf(_projected, VectorUDT())("unit"))


def fit_topics(articles: DataFrame, k: int = TOPICS) -> PipelineModel:
    """Tokens without stop words -> hashed counts -> IDF -> projection -> PCA -> k-means.

    Every word counts, however rare, and by its own frequency, also in long articles.
    ``k`` groups differ along fewer than ``k`` directions, so the main ones tell them
    apart; in the others each article is on its own, and most would end up in one topic.
    K-means may settle on groups that merge two topics, so the cheapest result of several
    starts counts.  Its rows are dealt and ordered by id first, as it starts from what it
    finds in each partition.  Only the few main directions are shuffled for that.
    """
    stages = [
        _tokenizer(),
        StopWordsRemover(inputCol="tokens", outputCol="words"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=FEATURES),
        IDF(inputCol="tf", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="unit", p=2.0),
        SignedProjection(),
    ]
    rows = articles.select("id", F.lower(article_text()).alias("text"))
    projection = Pipeline(stages=stages).fit(rows)
    projected = stored(projection.transform(rows).select("id", "projected"), "projected-articles")
    stages = [
        PCA(inputCol="projected", outputCol="main", k=max(16, 2 * k)),
        StandardScaler(inputCol="main", outputCol="centred", withMean=True, withStd=False),
        Normalizer(inputCol="centred", outputCol="features", p=2.0),
    ]
    directions = Pipeline(stages=stages).fit(projected)
    features = stored(directions.transform(projected).select("id", "features"), "article-features")
    features = _dealt(features).select("features").persist()
    fits = [KMeans(k=k, seed=SEED + i, maxIter=30).fit(features) for i in range(STARTS)]
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    features.unpersist()
    return PipelineModel([*projection.stages, *directions.stages, best])


def _dealt(rows: DataFrame) -> DataFrame:
    """The rows dealt and ordered by id, in a way that depends on their number only."""
    return rows.repartition(rows.count() // FIT_ROWS + 8, "id").sortWithinPartitions("id")


def topic_report(model: PipelineModel, articles: DataFrame) -> DataFrame:
    """Per topic: articles, label counts and the terms most typical of it.

    A term is typical if it is in a larger share of the topic's articles than of all.
    """
    rows = with_sentiment(articles).select("id", F.lower(article_text()).alias("text"), "sentiment")
    # Each article also counts once under no term, so one pass over the texts gives all counts.
    terms = F.concat(F.array_distinct("words"), F.array(F.lit(None).cast("string")))
    assigned = model.transform(rows).select(F.col("prediction").alias("topic"), "sentiment", F.explode(terms).alias("term"))
    found = assigned.groupBy("topic", "term").agg(
        F.count(F.lit(1)).alias("uses"),
        *[F.count_if(F.col("sentiment") == lab).alias(lab) for lab in LABELS],
    )
    found = stored(found, "topic-terms")
    counts = found.where(F.col("term").isNull()).select("topic", F.col("uses").alias("articles"), *LABELS)
    total = counts.agg(F.sum("articles").alias("all_articles"))
    uses = found.where(F.col("term") != "").select("topic", "term", "uses")
    everywhere = uses.groupBy("term").agg(F.sum("uses").alias("all_uses"))
    excess = F.col("uses") / F.col("articles") - F.col("all_uses") / F.col("all_articles")
    typical = (
        uses.join(everywhere, "term")
        .join(F.broadcast(counts.join(total).select("topic", "articles", "all_articles")), "topic")
        .select("topic", "term", excess.alias("excess"))
        .where(F.col("excess") > 0)
        .withColumn("_rank", F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("excess"), "term")))
        .where(F.col("_rank") <= TOP_TERMS)
        .groupBy("topic")
        .agg(F.array_sort(F.collect_list(F.struct("_rank", "term"))).alias("_terms"))
    )
    return counts.join(typical, "topic", "left").select(
        "topic", "articles", *LABELS, F.col("_terms.term").alias("top_terms")
    )
