"""Carrying a published, partitioned table through a change of column types.

Adding columns needs no new files, as older ones read NULL for them.  A changed type
does: Parquet files keep the type they were written with.  So the partitions whose
files have an older type are written anew, and then the catalog gets a table of the
new types over all partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from article_mart.plans.catalog import create_table, set_synced
from article_mart.schemas import FACT_PARTITION_COLUMNS, PUBLISHED_SCHEMAS
from article_mart.sources import publications
from article_mart.sources.lake import (
    home_folder,
    listed_partitions,
    partition_path,
    set_partitions,
    table_exists,
    version_folder,
    write_parquet,
)


def retype_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Bring a catalogued table to its declared columns and types, in the catalog and in its files.

    Values are converted; one that does not fit its new type fails the run and leaves the
    table as it was.  Columns that are no longer declared are dropped from the catalog.
    Returns each added or changed column: ``column_name``, ``old_type`` (NULL if it is new)
    and ``new_type``.  A second run finds nothing to change.
    """
    qualified = f"`{database}`.`{table}`"
    wanted = PUBLISHED_SCHEMAS[table]
    old = {f.name: f.dataType.simpleString() for f in spark.table(qualified).schema}
    new = {f.name: f.dataType.simpleString() for f in wanted}
    changes = [(name, old.get(name), kind) for name, kind in new.items() if old.get(name) != kind]
    report = spark.createDataFrame(changes, "column_name string, old_type string, new_type string")

    home = home_folder(spark, qualified)
    record = publications.published(spark, home)
    folders = {m: record.folders.get(m) or partition_path(home, m) for m in listed_partitions(spark, qualified)}
    folders = {month: folder for month, folder in folders.items() if table_exists(spark, folder)}
    outdated = {month: _rows(spark, folder, month, wanted) for month, folder in folders.items()}
    outdated = {month: rows for month, rows in outdated.items() if rows is not None}
    if outdated:
        folder = version_folder(spark, qualified)
        for month, rows in outdated.items():
            write_parquet(rows, partition_path(folder, month))
        moved = {month: partition_path(folder, month) for month in outdated}
        publications.record(spark, home, moved)
        folders |= moved
    if changes or outdated:
        _replace_entry(spark, database, table, home, folders)
    return report


def _rows(spark: SparkSession, folder: str, month: tuple, wanted: T.StructType) -> DataFrame | None:
    """A partition's rows in the wanted types, or None if its files have them already."""
    rows = spark.read.option("mergeSchema", "true").parquet(folder)
    kinds = {f.name: f.dataType for f in rows.schema}
    fields = [f for f in wanted if f.name in kinds and f.name not in FACT_PARTITION_COLUMNS]
    if all(kinds[f.name] == f.dataType for f in fields):
        return None
    return rows.select([_converted(f) if kinds[f.name] != f.dataType else F.col(f.name) for f in fields])


def _converted(field: T.StructField):
    """A column in its new type; a value that does not fit is an error, whatever the session's settings."""
    value = F.col(field.name)
    fits = value.try_cast(field.dataType)
    problem = F.concat(F.lit(f"{field.name} does not fit {field.dataType.simpleString()}: "), value.cast("string"))
    return F.when(value.isNotNull() & fits.isNull(), F.raise_error(problem).cast(field.dataType)).otherwise(fits).alias(field.name)


def _replace_entry(spark: SparkSession, database: str, table: str, home: str, folders: dict[tuple, str]) -> None:
    """Put a complete table of the declared types in the place of the old entry."""
    spare = f"{table}_{uuid.uuid4().hex[:12]}"
    create_table(spark, database, table, home, name=spare)
    set_partitions(spark, f"`{database}`.`{spare}`", folders)
    set_synced(spark, f"`{database}`.`{spare}`", publications.published(spark, home).last)
    spark.sql(f"DROP TABLE `{database}`.`{table}`")  # an external table: its files stay
    spark.sql(f"ALTER TABLE `{database}`.`{spare}` RENAME TO `{database}`.`{table}`")
