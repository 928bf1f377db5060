"""The Parquet lake: publishing tables and reading them back with declared types.

Tables live at ``<root>/<table>/``.  Dimensions are unpartitioned; the fact is
partitioned by ``published_year`` and ``published_month``, undated rows going
to the NULL partition.  Reads always use the declared schema, so a table that
is empty or entirely undated still reads back with its types.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from article_mart.schemas import FACT_PARTITION_COLUMNS, STAR_PARTITIONS, STAR_SCHEMAS
from article_mart.sources import publications

# Table property that keeps the folder a table was registered with.
HOME = "article_mart.home"


def table_location(root: str, table: str) -> str:
    """Folder of one star table under the lake root."""
    return f"{root.rstrip('/')}/{table}"


def write_parquet(df: DataFrame, path: str, partition_cols=()) -> None:
    """Replace everything at ``path`` with ``df``.

    The ``rebalance`` hint lets adaptive execution size output files: rows are
    hashed on the partition columns and large partitions (a busy month, or
    the NULL partition of undated rows) are split into several files.
    Static overwrite mode removes months that are no longer present.
    """
    cols = list(partition_cols)
    shaped = df.hint("rebalance", *cols) if cols else df.hint("rebalance")
    writer = shaped.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path.rstrip("/"))


def table_exists(spark: SparkSession, location: str) -> bool:
    """True when the location already holds a Parquet table.

    Only a missing path or a folder without data files means that there is none;
    a table that cannot be read is an error, not an absent table.
    """
    try:
        spark.read.parquet(location).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def table_folder(spark: SparkSession, table: str) -> str:
    """Folder of a catalogued table."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    return details.first()["data_type"].rstrip("/")


def replace_partitions(rows: DataFrame, table: str, partitions: DataFrame) -> None:
    """Put ``rows`` in place of the listed (year, month) partitions of the catalogued ``table``.

    The new files go to a fresh folder next to the table's.  Then one catalog
    statement for each partition points it to them, or drops it if no rows are left,
    so readers find either the old rows or the new ones.  Files of other partitions
    are not touched; replaced files stay for readers that still use them.
    """
    folder = version_folder(rows.sparkSession, table)
    write_parquet(rows, folder, FACT_PARTITION_COLUMNS)
    point_partitions(rows.sparkSession, table, folder, partitions)


def replace_table(rows: DataFrame, table: str) -> None:
    """Put ``rows`` in place of all rows of the catalogued, unpartitioned ``table`` in one catalog statement."""
    spark = rows.sparkSession
    folder = version_folder(spark, table)
    write_parquet(rows, folder)
    publications.record(spark, home_folder(spark, table), {(None, None): folder})
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")


def home_folder(spark: SparkSession, table: str) -> str:
    """Folder that a full rebuild of a catalogued table writes to, wherever the table points now."""
    found = spark.sql(f"SHOW TBLPROPERTIES {table}").where(F.col("key") == HOME).first()
    return found["value"] if found else table_folder(spark, table)


def version_folder(spark: SparkSession, table: str) -> str:
    """A fresh folder next to a catalogued table's own, for new files of it."""
    return f"{home_folder(spark, table)}_versions/{uuid.uuid4().hex}"


def partition_path(folder: str, month: tuple) -> str:
    """Folder of one (year, month) partition below ``folder``."""
    names = zip(FACT_PARTITION_COLUMNS, month)
    return "/".join([folder, *(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in names)])


def listed_partitions(spark: SparkSession, table: str) -> set[tuple]:
    """Partitions the catalog lists for a table (metadata, one row per month)."""
    specs = (part[0].split("/") for part in spark.sql(f"SHOW PARTITIONS {table}").collect())
    values = ([part.split("=", 1)[1] for part in spec] for spec in specs)
    return {tuple(None if v == "__HIVE_DEFAULT_PARTITION__" else int(v) for v in spec) for spec in values}


def months_in(spark: SparkSession, folder: str) -> set[tuple]:
    """(year, month) partitions that have files in ``folder``."""
    schema = ", ".join(f"{c} int" for c in FACT_PARTITION_COLUMNS)
    try:
        found = spark.read.schema(schema).option("basePath", folder).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return set()
        raise
    return {tuple(row) for row in found.distinct().collect()}


def point_partitions(spark: SparkSession, table: str, folder: str, partitions: DataFrame) -> None:
    """Let the listed partitions of ``table``, and all in ``folder``, consist of the files there.

    This is recorded first, so that a later refresh of the catalog completes what a stop
    leaves undone and never brings a replaced month back.
    """
    filled = months_in(spark, folder)
    # One short row for each month.
    replaced = {tuple(row) for row in partitions.select(*FACT_PARTITION_COLUMNS).collect()} | filled
    folders = {month: partition_path(folder, month) if month in filled else None for month in replaced}
    publications.record(spark, home_folder(spark, table), folders)
    set_partitions(spark, table, folders)


def set_partitions(spark: SparkSession, table: str, folders: dict[tuple, str | None]) -> None:
    """Point partitions to their folders in the catalog, and drop those without one."""
    listed = listed_partitions(spark, table)
    spec = lambda month: ", ".join(f"{c} = {'NULL' if v is None else v}" for c, v in zip(FACT_PARTITION_COLUMNS, month))
    added = [f"PARTITION ({spec(m)}) LOCATION '{f}'" for m, f in folders.items() if f and m not in listed]
    if added:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(added)}")
    for month in listed & folders.keys():
        if folders[month]:
            spark.sql(f"ALTER TABLE {table} PARTITION ({spec(month)}) SET LOCATION '{folders[month]}'")
        else:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({spec(month)})")


def partition_files(spark: SparkSession, table: str) -> DataFrame:
    """Rows, data files and their bytes for each partition of the catalogued fact ``table``.

    Only the footers of the files are read.
    """
    cols = list(FACT_PARTITION_COLUMNS)
    files = (
        spark.table(table)
        .select(*cols, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
        .groupBy(*cols, "file", "size")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return files.groupBy(*cols).agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes")
    )


def read_star_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read a published star table with its declared schema."""
    reader = spark.read.schema(STAR_SCHEMAS[table])
    if STAR_PARTITIONS[table]:
        reader = reader.option("basePath", table_location(root, table))
    return reader.parquet(table_location(root, table))
