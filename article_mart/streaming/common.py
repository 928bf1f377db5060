"""Stream sources, exactly-once batch sinks and run helpers."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from article_mart.schemas import FEED_COLUMNS, LEGACY_FEED_COLUMNS
from article_mart.sources.article_table import table_exists

FEED_SCHEMA = T.StructType(
    [T.StructField("export_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in FEED_COLUMNS]
)
LEGACY_FEED_SCHEMA = T.StructType(
    [T.StructField("export_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in LEGACY_FEED_COLUMNS]
)
LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("export_file", T.StringType()),
        T.StructField("row_limit", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("loader_host", T.StringType()),
    ]
)


def landing_stream(
    spark: SparkSession, folder: str, schema: T.StructType, files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``folder``, read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


OWNER = "_stream_owner"


def checkpoint_key(checkpoint: str) -> str:
    """A short, stable name for the stream writing from ``checkpoint``.

    Batch ids restart at 0 with a new checkpoint, so anything a stream keeps
    per batch id belongs to one checkpoint.
    """
    return hashlib.sha256(checkpoint.rstrip("/").encode("utf-8")).hexdigest()[:16]


def claim_output(spark: SparkSession, root: str, checkpoint: str) -> None:
    """Tie the output folder ``root`` to the stream writing from ``checkpoint``.

    Outputs written per batch id (and Spark's file sink, whose log is keyed by
    batch id too) would silently overwrite or skip an earlier stream's batches
    if a new checkpoint wrote into the same folder.  The first stream records
    its key in the folder; a stream with another checkpoint is refused.
    """
    owner = f"{root.rstrip('/')}/{OWNER}"
    key = checkpoint_key(checkpoint)
    if table_exists(spark, owner):
        found = spark.read.parquet(owner).first()[0]
        if found != key:
            raise ValueError(
                f"{root} holds the output of a stream with another checkpoint; "
                "restart that stream's checkpoint or write to a new folder"
            )
        return
    spark.createDataFrame([(key,)], "stream string").write.mode("overwrite").parquet(owner)


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything and stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def batch_folder(root: str, batch_id: int) -> str:
    """Folder of one micro-batch under ``root``."""
    return f"{root.rstrip('/')}/batch={batch_id}"


def write_batch_once(df: DataFrame, root: str, batch_id: int, partition_cols=()) -> None:
    """Write one micro-batch into its own folder, replacing any partial earlier try.

    A batch replayed after a failure overwrites the same folder, so every
    batch is present exactly once whatever happens between the write and the
    checkpoint commit.
    """
    writer = df.write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(batch_folder(root, batch_id))
