"""Session helpers: time zone, shared folders and run-scoped output locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Publication times are stored as UTC wall-clock values without a zone, and the
    lenient parser takes zoneless text as UTC.  Spark resolves the zone of time
    expressions when a plan is analysed, so every job calls this before it
    builds its plan.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    The folder must be visible to every executor; it holds checkpoints that cut
    lineage and scratch tables of a run.  A folder already set on the context is
    accepted as well.  There is deliberately no fallback to a machine-local
    temporary folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/article_mart/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the shared one and read it back.

    The rows are computed once, later steps no longer depend on how they were
    made, and Spark knows their size in bytes: it broadcasts them where that size
    is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles them otherwise.
    The folder stays, as the returned DataFrame reads it; give the shared folder
    an expiry.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
