"""The article table: created if absent, and appended to in loads that appear all at once.

A table of loads is catalogued and has one partition for each load.  The rows of a
load are written to a folder of their own, which readers do not see until one catalog
statement adds it as a partition.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from article_mart.schemas import ARTICLE_COLUMNS, ARTICLES, ARTICLES_DDL
from article_mart.sources.lake import table_exists, table_folder

LOAD = "load_run"


def create_articles_table(spark: SparkSession, location: str) -> bool:
    """Create the empty 12-column table at ``location`` if none is there.

    An existing table is never altered or emptied: the only write is an append
    of zero rows with the declared schema, and only when nothing is there.
    Returns True when the table was created.
    """
    if table_exists(spark, location):
        return False
    spark.createDataFrame([], ARTICLES).write.mode("append").parquet(location)
    return True


def create_load_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the catalogued article table ``table`` if it is absent, with a partition for each load."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({ARTICLES_DDL}, {LOAD} bigint) "
        f"USING parquet PARTITIONED BY ({LOAD}) LOCATION '{location}'"
    )


def read_loads(spark: SparkSession, table: str) -> DataFrame:
    """The articles of all published loads."""
    return spark.table(table).select(*ARTICLE_COLUMNS)


def published_loads(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the published loads, smallest first (one short row for each)."""
    return sorted(int(row[0].split("=")[1]) for row in spark.sql(f"SHOW PARTITIONS {table}").collect())


def publish_load(rows: DataFrame, table: str, load: int | None = None) -> int:
    """Append ``rows`` to ``table`` all at once, as load number ``load`` (by default the next one).

    A failure before the catalog statement leaves the table as it was; files written
    until then belong to no partition.  A number that is already published is an
    error.  Returns the number of rows, counted in the files written.
    """
    spark = rows.sparkSession
    if load is None:
        load = max(published_loads(spark, table), default=0) + 1
    folder = f"{table_folder(spark, table)}/{uuid.uuid4().hex}"
    rows.select(*ARTICLE_COLUMNS).write.parquet(folder)
    spark.sql(f"ALTER TABLE {table} ADD PARTITION ({LOAD} = {load}) LOCATION '{folder}'")
    return spark.read.schema(ARTICLES).parquet(folder).count()


def table_end(spark: SparkSession, table: str) -> tuple[int, int]:
    """Number of the last published load and the largest id; 0 for both if there is none."""
    last = max(published_loads(spark, table), default=0)
    return last, int(read_loads(spark, table).agg(F.max("id")).first()[0] or 0)


def append_load(rows: DataFrame, table: str, end: tuple[int, int]) -> tuple[int, int]:
    """Append ``rows`` all at once as the next load, while others may do the same.

    ``end`` is what ``table_end`` said before the rows got ids that follow its largest one.
    The catalog takes every load number once.  A loader that comes too late for its number
    moves its ids behind those of the loads before it and tries the next number, so ids
    stay unique and without gaps.  Returns the number of rows and the id before the first.
    """
    spark = rows.sparkSession
    (last, start), home = end, table_folder(spark, table)
    rows = rows.select(*ARTICLE_COLUMNS)
    while True:
        folder = f"{home}/{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        try:
            spark.sql(f"ALTER TABLE {table} ADD PARTITION ({LOAD} = {last + 1}) LOCATION '{folder}'")
        except AnalysisException as error:
            if error.getCondition() != "PARTITIONS_ALREADY_EXIST":
                raise
            last, now = table_end(spark, table)
            rows = spark.read.schema(ARTICLES).parquet(folder).withColumn("id", F.col("id") + F.lit(now - start))
            start = now
            continue
        return spark.read.schema(ARTICLES).parquet(folder).count(), start


def publish_loads(rows: DataFrame, table: str) -> None:
    """Append many loads, told apart by the column ``load_run``, each of them all at once."""
    spark = rows.sparkSession
    folder = f"{table_folder(spark, table)}/{uuid.uuid4().hex}"
    rows.select(*ARTICLE_COLUMNS, LOAD).write.partitionBy(LOAD).parquet(folder)
    written = spark.read.schema(f"{ARTICLES_DDL}, {LOAD} bigint").parquet(folder).select(LOAD).distinct()
    parts = [f"PARTITION ({LOAD} = {row[0]}) LOCATION '{folder}/{LOAD}={row[0]}'" for row in written.sort(LOAD).collect()]
    if parts:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(parts)}")
