"""Invariant checks and row-count reports of the ingest and the star."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from article_mart.operators.ingest import LoadReport
from article_mart.operators.publish import RebuildReport
from article_mart.schemas import FACT_PARTITION_COLUMNS

KEYS = list(FACT_PARTITION_COLUMNS)


def _count(df: DataFrame, alias: str = "v") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def star_checks(articles, dim_date_df, dim_source_df, fact_df) -> DataFrame:
    """One row per invariant with its number of violations."""
    rows = [
        (
            "fact_rows_equal_articles",
            fact_df.agg(F.count(F.lit(1)).alias("f")).unionByName(
                articles.agg((-F.count(F.lit(1))).alias("f"))
            ).agg(F.abs(F.sum("f")).alias("v")),
        ),
        (
            "fact_ids_unique",
            fact_df.agg((F.count(F.lit(1)) - F.countDistinct("article_id")).alias("v")),
        ),
        (
            "date_keys_in_dim_date",
            _count(
                fact_df.where(F.col("date_key").isNotNull()).join(
                    dim_date_df.select("date_key"), "date_key", "left_anti"
                )
            ),
        ),
        (
            "source_ids_in_dim_source",
            _count(fact_df.join(dim_source_df.select("source_id"), "source_id", "left_anti")),
        ),
        (
            "dim_date_keys_unique",
            dim_date_df.agg((F.count(F.lit(1)) - F.countDistinct("date_key")).alias("v")),
        ),
        (
            "dim_source_ids_unique",
            dim_source_df.agg((F.count(F.lit(1)) - F.countDistinct("source_id")).alias("v")),
        ),
        (
            "summary_totals_match",
            fact_df.groupBy(*KEYS)
            .agg(
                (
                    F.count_if(F.col("sentiment") == "positive")
                    + F.count_if(F.col("sentiment") == "negative")
                    + F.count_if(F.col("sentiment") == "neutral")
                ).alias("labelled"),
                F.count(F.lit(1)).alias("rows"),
            )
            .agg(F.abs(F.sum("labelled") - F.sum("rows")).alias("v")),
        ),
    ]
    frames = [
        value.select(F.lit(name).alias("check_name"), F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations"))
        for name, value in rows
    ]
    out = reduce(DataFrame.unionByName, frames)
    return out.withColumn("passed", F.col("violations") == 0)


def row_counts(load: LoadReport, rebuild: RebuildReport, fact_df: DataFrame) -> DataFrame:
    """What a load and a rebuild counted, one row per stage, so that a loss between stages shows."""
    stages = [
        ("rows_read", load.rows_read),
        ("rows_inserted", load.rows_inserted),
        ("rows_extracted", rebuild.rows_extracted),
        ("fact_rows", rebuild.rows_written["fact_articles"]),
        ("dim_date_rows", rebuild.rows_written["dim_date"]),
        ("dim_source_rows", rebuild.rows_written["dim_source"]),
        ("undated_rows", fact_df.where(F.col("date_key").isNull()).count()),
    ]
    return fact_df.sparkSession.createDataFrame(stages, "stage string, rows bigint")


def partition_counts(fact_df: DataFrame, name: str) -> DataFrame:
    """Fact rows per (year, month) partition, as column ``name``."""
    return fact_df.groupBy(*KEYS).agg(F.count(F.lit(1)).alias(name))


def partition_changes(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Per partition in either state: added, vanished or present, with row counts."""
    joined = old_counts.join(
        new_counts, [old_counts[c].eqNullSafe(new_counts[c]) for c in KEYS], "full_outer"
    )
    year = F.coalesce(old_counts["published_year"], new_counts["published_year"])
    month = F.coalesce(old_counts["published_month"], new_counts["published_month"])
    old_rows = F.coalesce(F.col("old_rows"), F.lit(0)).cast("long")
    new_rows = F.coalesce(F.col("new_rows"), F.lit(0)).cast("long")
    change = (
        F.when(F.col("old_rows").isNull(), "added")
        .when(F.col("new_rows").isNull(), "vanished")
        .otherwise("present")
    )
    return joined.select(
        year.alias("published_year"),
        month.alias("published_month"),
        change.alias("change"),
        old_rows.alias("old_rows"),
        new_rows.alias("new_rows"),
    )

