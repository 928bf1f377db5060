"""Outlet slugs for articles that were exported without one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from article_mart.operators.star import UNKNOWN_ID

STORED, NAME, MADE, NONE = "stored", "name", "made", "none"


def with_source_ids(articles: DataFrame) -> DataFrame:
    """Give every article of a named outlet a ``source_id``; ``basis`` says where it comes from.

    A stored id stays (``stored``).  Otherwise the article takes the id that most articles of
    the same outlet name carry, of several the smallest (``name``), or one made from the
    name (``made``).  Without a usable name it is ``unknown`` (``none``).  Letter case does not
    tell names apart.
    """
    name = F.lower("source_name")
    carried = articles.where("source_id IS NOT NULL AND source_name IS NOT NULL").groupBy(name.alias("_name"), "source_id").count()
    # One row for each id that an outlet carries.
    first = F.row_number().over(Window.partitionBy("_name").orderBy(F.desc("count"), "source_id"))
    usual = carried.withColumn("_rank", first).where("_rank = 1").select("_name", F.col("source_id").alias("_usual"))
    made = F.regexp_replace(name, r"[^\p{L}\p{M}\p{Nd}]+", "-")
    made = F.nullif(F.btrim(made, F.lit("-")), F.lit(""))
    basis = (
        F.when(F.col("source_id").isNotNull(), STORED)
        .when(F.col("_usual").isNotNull(), NAME)
        .when(made.isNotNull(), MADE)
        .otherwise(NONE)
    )
    source_id = F.coalesce("source_id", "_usual", made, F.lit(UNKNOWN_ID))
    joined = articles.withColumn("_name", name).join(usual, "_name", "left").withColumn("basis", basis)
    return joined.withColumn("source_id", source_id).select(*articles.columns, "basis")
