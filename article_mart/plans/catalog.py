"""Registering the published star in the Spark catalog and refreshing it.

Tables are external: the catalog points at the folders under the lake root and
uses the declared schemas, so types hold even for an empty or all-undated
fact.  Partitions of the fact come from its folder and, for months that were
republished since, from the record of publications.  A refresh adds new partitions
and new columns, and reports partitions whose folders vanished without removing
their entries.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from article_mart.schemas import PUBLISHED_PARTITIONS, PUBLISHED_SCHEMAS
from article_mart.sources import publications
from article_mart.sources.lake import (
    HOME,
    listed_partitions,
    months_in,
    partition_path,
    set_partitions,
    table_exists,
    table_folder,
    table_location,
)

log = logging.getLogger(__name__)

# Table property that keeps the number of the last publication the catalog follows.
SYNCED = "article_mart.synced"

STAR_TABLES = ("dim_date", "dim_source", "fact_articles")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table(spark: SparkSession, database: str, table: str, location: str, name: str | None = None) -> None:
    """Create the external table ``table``, under another ``name`` if one is given, with its declared columns if absent."""
    parts = PUBLISHED_PARTITIONS[table]
    partitioned = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`{name or table}` ({_ddl(PUBLISHED_SCHEMAS[table])}) "
        f"USING parquet{partitioned} LOCATION '{location}' TBLPROPERTIES ('{HOME}' = '{location}')"
    )


def register_table(spark: SparkSession, database: str, table: str, location: str) -> None:
    """Create the external table if absent and let it show what was published last."""
    location = location.rstrip("/")
    create_table(spark, database, table, location)
    _sync(spark, table, f"`{database}`.`{table}`", location)


def add_months(spark: SparkSession, database: str, location: str, months: set[tuple]) -> None:
    """Show months that were just appended to the folder of the fact, which is registered if it is not yet."""
    if not spark.catalog.tableExists(f"{database}.fact_articles"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        register_table(spark, database, "fact_articles", location)
        return
    table = f"`{database}`.`fact_articles`"
    new = months - listed_partitions(spark, table)
    set_partitions(spark, table, {month: partition_path(location.rstrip("/"), month) for month in new})
    spark.catalog.refreshTable(table)


def register_star(spark: SparkSession, root: str, database: str) -> None:
    """Create the database if absent and register the three star tables."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for table in STAR_TABLES:
        register_table(spark, database, table, table_location(root, table))


def catalog_columns(spark: SparkSession, database: str, tables=STAR_TABLES) -> DataFrame:
    """One row per registered column: name, SQL type, 1-based ordinal, partition flag."""
    rows = []
    for table in tables:
        for i, col in enumerate(spark.catalog.listColumns(f"`{database}`.`{table}`"), start=1):
            rows.append((table, col.name, col.dataType, i, bool(col.isPartition)))
    schema = "table_name string, column_name string, data_type string, ordinal int, is_partition boolean"
    return spark.createDataFrame(rows, schema)


@dataclass
class RefreshReport:
    added_partitions: list = field(default_factory=list)
    vanished_partitions: list = field(default_factory=list)
    added_columns: list = field(default_factory=list)


def _sync_partitions(spark: SparkSession, qualified: str, location: str) -> tuple[set, set]:
    """Let the catalog list the published months and no others; returns added months and those without files.

    A month that was replaced comes from the record of publications, any other from the
    table's own folder.
    """
    record = publications.published(spark, location)
    through = _synced(spark, qualified)
    listed = listed_partitions(spark, qualified)
    own = months_in(spark, location)
    folders = {month: partition_path(location, month) for month in own if month not in listed}
    if record.rebuilt > through:
        folders |= {month: partition_path(location, month) for month in record.returned & (own | listed)}
    for month, folder in record.folders.items():
        folders.pop(month, None)
        if month not in listed or record.since[month] > through:
            folders[month] = folder
    set_partitions(spark, qualified, folders)
    set_synced(spark, qualified, record.last)
    removed = {month for month, folder in record.folders.items() if folder is None}
    return {m for m, folder in folders.items() if folder} - listed, listed - own - record.folders.keys() - removed


def _synced(spark: SparkSession, qualified: str) -> int:
    """The last publication that the catalog follows."""
    found = spark.sql(f"SHOW TBLPROPERTIES {qualified}").where(F.col("key") == SYNCED).first()
    return int(found["value"]) if found else 0


def set_synced(spark: SparkSession, qualified: str, publication: int) -> None:
    """Note that the catalog follows all publications up to this one."""
    if publication != _synced(spark, qualified):
        spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ('{SYNCED}' = '{publication}')")


def _sync(spark: SparkSession, table: str, qualified: str, location: str) -> tuple[set, set]:
    """Let a table point to what was published last."""
    if PUBLISHED_PARTITIONS[table]:
        return _sync_partitions(spark, qualified, location)
    folder = publications.published(spark, location).folders.get((None, None)) or location
    if table_folder(spark, qualified) != folder:
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{folder}'")
    return set(), set()


def refresh_table(spark: SparkSession, database: str, table: str, location: str) -> RefreshReport:
    """Sync one table's catalog entry with what was published.

    New columns found in the files are added with ``ALTER TABLE ADD COLUMNS``.  New
    months are added, and months that a republish replaced or removed stay so.  Months
    whose files vanished otherwise are logged, reported and kept, never dropped.
    """
    qualified = f"`{database}`.`{table}`"
    location = location.rstrip("/")
    report = RefreshReport()
    known = {f.name for f in spark.table(qualified).schema.fields}
    new_cols = {}
    record, through = publications.published(spark, location), _synced(spark, qualified)
    written = {folder for month, folder in record.folders.items() if folder and record.since[month] > through}
    for folder in (location, *sorted(written)):
        if table_exists(spark, folder):
            fields = spark.read.option("mergeSchema", "true").parquet(folder).schema.fields
            new_cols |= {f.name: f.dataType.simpleString() for f in fields if f.name not in known}
    if new_cols:
        spark.sql(f"ALTER TABLE {qualified} ADD COLUMNS ({', '.join(f'`{name}` {kind}' for name, kind in new_cols.items())})")
        report.added_columns = list(new_cols)
    added, vanished = _sync(spark, table, qualified, location)
    report.added_partitions, report.vanished_partitions = sorted(added, key=str), sorted(vanished, key=str)
    for month in report.vanished_partitions:
        log.warning("%s: partition %s has no files any more; its entry is kept", qualified, month)
    spark.catalog.refreshTable(qualified)
    return report


def refresh_star(spark: SparkSession, root: str, database: str) -> dict[str, RefreshReport]:
    """Refresh the three tables and what is registered beside them; returns what changed in each."""
    tables = [table for table in PUBLISHED_SCHEMAS if spark.catalog.tableExists(f"{database}.{table}")]
    return {table: refresh_table(spark, database, table, table_location(root, table)) for table in tables}


def run_sql(spark: SparkSession, database: str, sql: str) -> DataFrame:
    """Run analyst SQL with ``database`` as the current database.

    Table names are resolved when the query is analysed, inside this call, so
    the session's previous current database is restored before returning.
    """
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(sql)
    finally:
        spark.catalog.setCurrentDatabase(previous)
