"""Streaming aggregations: hourly labels, running outlet totals, load state, late rows.

The aggregations run in complete mode: their state holds one row per hour,
outlet or export file, which grows with the calendar and the outlet list, not
with the number of articles.  Each trigger replaces the result folder with the
full, current result, so a replayed batch rewrites the same content and no
late row is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from article_mart.functions.sentiment import with_sentiment
from article_mart.operators.star import source_label
from article_mart.plans.summaries import label_counts
from article_mart.streaming.common import batch_folder, claim_output


def _replace_result(result: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    return write


def _start_complete(df: DataFrame, result: str, checkpoint: str) -> StreamingQuery:
    return (
        df.writeStream.outputMode("complete")
        .foreachBatch(_replace_result(result))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def hourly_sentiment(lines: DataFrame) -> DataFrame:
    """Label counts per one-hour tumbling window of publication time (UTC)."""
    dated = with_sentiment(lines.where(F.col("published_at").isNotNull()))
    return dated.groupBy(F.window("published_at", "1 hour").alias("w")).agg(*label_counts())


def start_hourly_sentiment(lines: DataFrame, result: str, checkpoint: str) -> StreamingQuery:
    """Start the hourly label counts, replacing ``result`` on every trigger."""
    return _start_complete(hourly_sentiment(lines), result, checkpoint)


def read_hourly(spark, result: str) -> DataFrame:
    """The hourly counts as window_start, window_end and label columns."""
    return spark.read.parquet(result).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "positive",
        "negative",
        "neutral",
        "articles",
    )


def running_source_totals(lines: DataFrame) -> DataFrame:
    """Article and label totals per cleaned outlet name (NULL as 'Unknown')."""
    return with_sentiment(lines).groupBy(source_label().alias("source_name")).agg(*label_counts())


def start_running_source_totals(lines: DataFrame, result: str, checkpoint: str) -> StreamingQuery:
    """Start the per-outlet totals, replacing ``result`` on every trigger."""
    return _start_complete(running_source_totals(lines), result, checkpoint)


def load_state(runs: DataFrame) -> DataFrame:
    """Per export file: latest run (by start, then run id), its status, run counts."""
    latest = F.max(F.struct("started_at", "run_id", "status"))
    return runs.groupBy("export_file").agg(
        latest.alias("_latest"),
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "committed").alias("committed_runs"),
    )


def start_load_state(runs: DataFrame, result: str, checkpoint: str) -> StreamingQuery:
    """Start the per-file load state, replacing ``result`` on every trigger."""
    return _start_complete(load_state(runs), result, checkpoint)


def read_load_state(spark, result: str) -> DataFrame:
    """The load state with the latest run's id, status and start flattened."""
    return spark.read.parquet(result).select(
        "export_file",
        F.col("_latest.run_id").alias("last_run_id"),
        F.col("_latest.status").alias("last_status"),
        F.col("_latest.started_at").alias("last_started_at"),
        "runs",
        "committed_runs",
    )


def _hourly_by_source(lines: DataFrame, name: str) -> DataFrame:
    # Grouped by the whole window: its start alone would no longer be bound to the watermark.
    counts = lines.groupBy(F.window("published_at", "1 hour"), "source_name").agg(F.count(F.lit(1)).alias(name))
    return counts.select(F.col("window.start").alias("hour"), "source_name", name)


def _dated(lines: DataFrame) -> DataFrame:
    """Outlet and publication time, as an event time, of every dated line."""
    return lines.where(F.col("published_at").isNotNull()).select(
        source_label().alias("source_name"), F.col("published_at").cast("timestamp").alias("published_at")
    )


def start_late_row_audit(
    lines: DataFrame, audit: str, checkpoint: str, delay_hours: int = 1
) -> StreamingQuery:
    """Count lines per hour and outlet under a watermark of ``delay_hours``.

    Spark itself drops what comes too late; ``late_rows`` compares the counts that
    this stream leaves in ``audit`` with all lines that landed.
    """
    claim_output(lines.sparkSession, audit, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(audit, batch_id))

    timely = _dated(lines).withWatermark("published_at", f"{delay_hours} hours")
    return (
        _hourly_by_source(timely, "kept")
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def late_rows(landed: DataFrame, audit: str) -> DataFrame:
    """Per outlet: dated rows, rows that the watermark dropped, hours that lost some and the oldest of them.

    ``landed`` holds all lines that the audited stream was given.
    """
    updates = landed.sparkSession.read.parquet(f"{audit.rstrip('/')}/batch=*")
    # Counts of an hour only rise, so the largest is the last one.
    kept = updates.groupBy("hour", "source_name").agg(F.max("kept").alias("kept"))
    hours = _hourly_by_source(_dated(landed), "rows").join(kept, ["hour", "source_name"], "left")
    late = F.col("rows") - F.coalesce("kept", F.lit(0))
    return (
        hours.withColumn("late", late)
        .groupBy("source_name")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("late").alias("late_rows"),
            F.count_if(F.col("late") > 0).alias("late_hours"),
            F.min(F.when(F.col("late") > 0, F.col("hour"))).alias("oldest_late_hour"),
        )
    )
