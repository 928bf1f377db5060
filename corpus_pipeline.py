"""From raw documents to training sequences, one stage after another.

Each stage takes all that the one before kept.  ``run`` writes what a stage returns
as Parquet and gives it to the next one, so no stage repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from article_mart.llm.jobs import GOOD_FROM, held_out
from article_mart.llm.near_duplicates import drop_near_duplicates
from article_mart.llm.packing import pack_documents
from article_mart.llm.quality import fit_quality, with_quality
from article_mart.llm.repeated_passages import remove_repeated_passages
from article_mart.llm.secrets import redact_secrets
from article_mart.session import stored
from article_mart.sources.tables import read_table


def good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not rejected as bad text."""
    labels = read_table(spark, folder, "labels").where(~held_out())
    scored = with_quality(docs, fit_quality(docs, labels), score="_score")
    return scored.where(F.col("_score") >= GOOD_FROM).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs).select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that they share with others or repeat."""
    return _counted(remove_repeated_passages(docs))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a mark in place of each secret."""
    return _counted(redact_secrets(docs))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of power-of-two length."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_text),
    ("MinHash near-dedup", without_near_duplicates),
    ("substring dedup", without_repeats),
    ("secret scans", without_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs


def _counted(docs: DataFrame) -> DataFrame:
    """Bring the number of characters in line with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
