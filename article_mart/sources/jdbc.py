"""The relational article table over JDBC: a parallel typed extract and an
all-or-nothing append.

Extract: the id range is read first (one small aggregate query), then Spark
reads the table in ``partitions`` id strides in parallel.  Spark's JDBC
partitioning covers every row exactly once, with or without gaps or skew: the
first stride also takes ids below the range and NULL ids, the last takes ids
above it.  ``preferTimestampNTZ`` keeps the zoneless publication time as
``timestamp_ntz`` with the same wall-clock value.

Append: the rows are written to a staging table first; only when that write
has finished are they published with one ``INSERT ... SELECT`` in a single
transaction, so a failure anywhere leaves the target as it was.  Ids and insert
times are left to the target's defaults.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from article_mart.functions.widths import WIDTH_LIMITS, reject_over_limit
from article_mart.schemas import ARTICLE_VALUE_COLUMNS, ARTICLES

# Column types of the article table, for targets that Spark creates.
ARTICLE_COLUMN_TYPES = (
    "source_id VARCHAR(255), source_name VARCHAR(255), author TEXT, title TEXT, "
    "description TEXT, url TEXT, url_to_image TEXT, published_at DATETIME, content TEXT, "
    "raw_published_at VARCHAR(255)"
)
WRITE_BATCH_SIZE = 5000


def id_bounds(lo: int | None, hi: int | None, partitions: int) -> dict:
    """Reader options splitting [lo, hi] into at most ``partitions`` strides."""
    if lo is None or hi is None:
        return {}
    n = max(1, min(partitions, hi - lo + 1))
    return {"partitionColumn": "id", "lowerBound": str(lo), "upperBound": str(hi + 1), "numPartitions": str(n)}


def read_articles_jdbc(
    spark: SparkSession, url: str, table: str, properties: dict, partitions: int = 64
) -> DataFrame:
    """Every row of the relational article table once, typed as the lake's table."""
    options = {"url": url, **properties, "preferTimestampNTZ": "true"}
    bounds = (
        spark.read.format("jdbc")
        .options(**options)
        .option("query", f"SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}")
        .load()
        .first()
    )
    lo = None if bounds is None or bounds[0] is None else int(bounds[0])
    hi = None if bounds is None or bounds[1] is None else int(bounds[1])
    df = (
        spark.read.format("jdbc")
        .options(**options)
        .option("dbtable", table)
        .options(**id_bounds(lo, hi, partitions))
        .load()
    )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ARTICLES.fields])


def _execute(spark: SparkSession, url: str, properties: dict, statements) -> None:
    """Run statements in one transaction on a driver-side JDBC connection."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k not in ("driver",):
            props.setProperty(k, str(v))
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        for sql in statements:
            statement.execute(sql)
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()


def append_articles_jdbc(
    rows: DataFrame, url: str, table: str, properties: dict, check_widths: bool = True
) -> None:
    """Append the ten value columns of ``rows`` to ``table`` all or nothing.

    With ``check_widths`` a value over its column width fails the staging
    write (it is never truncated), before the target is touched.
    """
    spark = rows.sparkSession
    values = rows.select(*ARTICLE_VALUE_COLUMNS)
    if check_widths:
        values = values.select(
            *[reject_over_limit(c).alias(c) if c in WIDTH_LIMITS else F.col(c) for c in ARTICLE_VALUE_COLUMNS]
        )
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    cols = ", ".join(ARTICLE_VALUE_COLUMNS)
    create = (
        f"CREATE TABLE IF NOT EXISTS {table} (id BIGINT AUTO_INCREMENT PRIMARY KEY, "
        f"{ARTICLE_COLUMN_TYPES}, created_at TIMESTAMP DEFAULT CURRENT_TIMESTAMP)"
    )
    try:
        (
            values.write.format("jdbc")
            .options(url=url, dbtable=staging, batchsize=str(WRITE_BATCH_SIZE), **properties)
            .mode("errorifexists")
            .save()
        )
        _execute(spark, url, properties, [create, f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}"])
    finally:
        # The staging table has a fresh name, so it can only be the one this call made.
        _execute(spark, url, properties, [f"DROP TABLE IF EXISTS {staging}"])
