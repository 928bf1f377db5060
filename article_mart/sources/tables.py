"""Reading the landed and relational tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The relational article table as stored: 12 columns, ``id`` unique."""
    return read_table(spark, folder, "db_articles")


def read_feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The current and the legacy export lines, as landed."""
    return read_table(spark, folder, "feed_rows"), read_table(spark, folder, "legacy_feed_rows")
