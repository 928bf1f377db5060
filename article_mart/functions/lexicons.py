"""Sentiment lexicons of any size: one automaton finds all words in one pass over a text.

With one search per word the cost of a text grows with the lexicon; an automaton of all
words reads each character once, also where words overlap or contain one another.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from article_mart.functions.sentiment import ARTICLE_TEXT_SQL, NEGATIVE_WORDS, POSITIVE_WORDS, label, with_sentiment
from article_mart.session import stored

POSITIVE, NEGATIVE = "positive", "negative"

# Words that one automaton holds; more take further passes.
MOST_WORDS = 500_000


def widened_lexicon(candidates: DataFrame, articles: int = 10, lean: float = 0.25) -> DataFrame:
    """The twenty words and every candidate that enough articles use and that leans clearly one way: (word, polarity).

    ``candidates`` has ``word``, ``articles`` and ``tone``, from -1 to 1.
    """
    leaning = candidates.where((F.col("articles") >= articles) & (F.abs("tone") >= lean))
    polarity = F.when(F.col("tone") > 0, POSITIVE).otherwise(NEGATIVE).alias("polarity")
    base = [(word, POSITIVE) for word in POSITIVE_WORDS] + [(word, NEGATIVE) for word in NEGATIVE_WORDS]
    words = candidates.sparkSession.createDataFrame(base, "word string, polarity string")
    return words.unionByName(leaning.select("word", polarity))


def relabelled(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Label articles by the twenty words and by ``lexicon`` (word, polarity).

    A word counts once for an article, wherever it occurs in the lowercased text, also
    inside other words.  Empty and NULL words never count; a word listed twice with one
    polarity counts once.  Returns ``article_id``, ``old_sentiment``, ``positive_hits``,
    ``negative_hits`` and ``new_sentiment``.
    """
    lexicon = stored(lexicon.where("word != ''").select("word", "polarity").distinct(), "lexicon")
    rows = with_sentiment(articles, name="old_sentiment").select(
        F.col("id").alias("article_id"),
        "old_sentiment",
        F.expr(f"lower({ARTICLE_TEXT_SQL})").alias("text"),
        F.lit(0).cast("long").alias("positive_hits"),
        F.lit(0).cast("long").alias("negative_hits"),
    )
    passes = lexicon.count() // MOST_WORDS + 1
    for k in range(passes):
        words = lexicon.where(F.pmod(F.xxhash64("word"), F.lit(passes)) == k).collect()
        if words:
            rows = rows.mapInArrow(_counter([tuple(word) for word in words]), rows.schema)
    hits = ["positive_hits", "negative_hits"]
    return rows.select("article_id", "old_sentiment", *hits, label(*hits).alias("new_sentiment"))


def _counter(words: list[tuple[str, str]]):
    """Adds the hits of ``words`` to those that a batch of texts has so far."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for number, (word, polarity) in enumerate(words):
            # A word may be listed with both polarities.
            automaton.add_word(word, (*automaton.get(word, ()), (number, polarity)))
        automaton.make_automaton()
        for batch in batches:
            hits = {POSITIVE: [], NEGATIVE: []}
            for text in batch.column("text").to_pylist():
                found = {entry for _, entries in automaton.iter(text) for entry in entries}
                for polarity, counts in hits.items():
                    counts.append(sum(p == polarity for _, p in found))
            columns = {name: batch.column(name) for name in batch.schema.names}
            for polarity, counts in hits.items():
                name = f"{polarity}_hits"
                columns[name] = pa.array([a + b for a, b in zip(columns[name].to_pylist(), counts)], pa.int64())
            yield pa.record_batch(list(columns.values()), list(columns))

    return counted
