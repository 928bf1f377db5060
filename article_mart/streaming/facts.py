"""Streaming the article table into the partitioned fact."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from article_mart.operators.star import enrich, fact
from article_mart.plans import catalog
from article_mart.schemas import ARTICLES, FACT_PARTITION_COLUMNS, FACT_STORED
from article_mart.sources import publications
from article_mart.sources.article_table import table_exists
from article_mart.streaming.common import checkpoint_key, landing_stream

MARKERS = "_committed_batches"
STARTED = "_started_batches"


def _marked(spark: SparkSession, folder: str, batch_id: int) -> bool:
    return table_exists(spark, f"{folder}/batch={batch_id}")


def _mark(spark: SparkSession, folder: str, batch_id: int) -> None:
    spark.createDataFrame([(batch_id,)], "batch long").write.mode("overwrite").parquet(
        f"{folder}/batch={batch_id}"
    )


def _not_yet_stored(batch: DataFrame, fact_folder: str) -> DataFrame:
    """Rows of ``batch`` whose article the fact does not hold yet.

    Only the months the batch touches are read, and only their article ids.
    """
    spark = batch.sparkSession
    if not table_exists(spark, fact_folder):
        return batch
    stored = spark.read.schema(FACT_STORED).parquet(fact_folder)
    months = batch.select(*FACT_PARTITION_COLUMNS).distinct()
    held = stored.join(
        months, [stored[c].eqNullSafe(months[c]) for c in FACT_PARTITION_COLUMNS], "left_semi"
    ).select("article_id")
    return batch.join(held, "article_id", "left_anti")


def append_batch(batch: DataFrame, batch_id: int, fact_folder: str, stream: str = "default") -> None:
    """Append one micro-batch of fact rows exactly once.

    A batch first records that it started, then appends, then records that it
    committed, under markers of its ``stream``.  A committed batch replayed
    after a restart is skipped.  A batch that started but never committed may
    have appended some or all of its rows before it failed; as the fact holds
    each article once, its replay appends only the articles not stored yet.
    That check reads the touched months and runs only on such a replay.
    """
    spark = batch.sparkSession
    root = fact_folder.rstrip("/")
    if publications.published(spark, root).folders:
        raise ValueError("Months of this fact were republished elsewhere; rebuild it before a stream appends to it")
    # Markers are kept per stream: batch ids restart at 0 with a new checkpoint.
    committed, started = f"{root}/{MARKERS}/{stream}", f"{root}/{STARTED}/{stream}"
    if _marked(spark, committed, batch_id):
        return
    if _marked(spark, started, batch_id):
        batch = _not_yet_stored(batch, root)
    else:
        _mark(spark, started, batch_id)
    batch.write.mode("append").partitionBy(*FACT_PARTITION_COLUMNS).parquet(root)
    _mark(spark, committed, batch_id)


def start_fact_append(
    spark: SparkSession,
    landing: str,
    fact_folder: str,
    checkpoint: str,
    run_stamp: datetime,
    database: str,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append fact rows of newly landed articles, partitioned by year and month.

    Every micro-batch is appended exactly once (``append_batch``), also when it
    is replayed after a failure.  After every batch the table
    ``<database>.fact_articles`` over the folder is created if needed and its
    new partitions are registered in the catalog.
    """
    articles = landing_stream(spark, landing, ARTICLES, files_per_trigger)
    rows = fact(enrich(articles, run_stamp)).select(*FACT_STORED.fieldNames())

    stream = checkpoint_key(checkpoint)

    def append(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, batch_id, fact_folder, stream)
        months = batch.select(*FACT_PARTITION_COLUMNS).distinct().collect()  # one short row for each month
        catalog.add_months(spark, database, fact_folder, {tuple(month) for month in months})

    return (
        rows.writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
