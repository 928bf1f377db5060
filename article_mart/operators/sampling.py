"""Reproducible stratified sampling by sentiment label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from article_mart.functions.sentiment import with_sentiment

_SCALE = 1_000_000


def keep_with_probability(key, fraction: float, seed: int):
    """True for about ``fraction`` of keys, decided by a seeded hash of the key.

    The decision depends only on the key and the seed, not on partitioning or
    task order, so a rerun or a recomputed task keeps exactly the same rows.
    """
    bucket = F.pmod(F.xxhash64(F.col(key) if isinstance(key, str) else key, F.lit(seed)), _SCALE)
    return bucket < F.lit(int(round(fraction * _SCALE)))


def stratified_sample(articles: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each article independently with probability ``fraction`` within its label."""
    labelled = with_sentiment(articles)
    kept = labelled.where(keep_with_probability(F.concat_ws("/", "sentiment", F.col("id").cast("string")), fraction, seed))
    return kept.select(F.col("id").cast("long").alias("id"), "sentiment", "title")
