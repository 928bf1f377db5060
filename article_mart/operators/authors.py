"""Authors as a dimension of the star: bylines split into persons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from article_mart.functions.text import strip_whitespace, whitespace_class


def bylines(articles: DataFrame) -> DataFrame:
    """Every name in every byline as written: (article_id, names), names in order and with single spaces."""
    space = whitespace_class()
    byline = F.regexp_replace(strip_whitespace("author"), f"^[Bb][Yy]{space}+", "")
    names = F.transform(F.split(byline, ","), lambda name: F.regexp_replace(strip_whitespace(name), f"{space}+", " "))
    return articles.select(F.col("id").alias("article_id"), F.filter(names, lambda name: name != "").alias("names"))


def dim_author(articles: DataFrame) -> DataFrame:
    """One row per person: ``author_key``, the name in lowercase, and ``author_name``, its smallest spelling."""
    spelled = bylines(articles).select(F.explode("names").alias("name"))
    return spelled.groupBy(F.lower("name").alias("author_key")).agg(F.min("name").alias("author_name"))


def article_authors(articles: DataFrame) -> DataFrame:
    """One row per article and person: ``article_id``, ``author_key``, ``position`` by first mention, ``authors`` in all.

    Articles without a name have no rows.
    """
    persons = bylines(articles).select("article_id", F.array_distinct(F.transform("names", F.lower)).alias("keys"))
    placed = persons.select("article_id", F.posexplode("keys").alias("position", "author_key"), F.size("keys").alias("authors"))
    return placed.select("article_id", "author_key", (F.col("position") + 1).alias("position"), "authors")
