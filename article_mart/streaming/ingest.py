"""Streaming ingest of export lines: cleaning, quarantine of bad rows, url dedupe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from article_mart.functions.widths import any_over_limit
from article_mart.sources.exports import prepared_rows
from article_mart.streaming.common import (
    FEED_SCHEMA,
    LEGACY_FEED_SCHEMA,
    claim_output,
    landing_stream,
    write_batch_once,
)


def export_lines(
    spark: SparkSession, feed_landing: str, legacy_landing: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Both export shapes as one stream of conformed, cleaned and parsed lines."""
    feed = landing_stream(spark, feed_landing, FEED_SCHEMA, files_per_trigger)
    legacy = landing_stream(spark, legacy_landing, LEGACY_FEED_SCHEMA, files_per_trigger)
    return prepared_rows(feed, legacy)


def start_ingest(lines: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Append every prepared line to the article folder with the file sink.

    The file sink's commit log and the checkpoint make each batch land exactly
    once across stops and restarts.  The folder is claimed for this checkpoint
    (``claim_output``), as the sink's log would skip the batch ids of an
    earlier stream's output.
    """
    claim_output(lines.sparkSession, table, checkpoint)
    return (
        lines.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def with_routing(lines: DataFrame) -> DataFrame:
    """Add destination ('articles' or 'quarantine') and reason.

    A line is bad when a width limit is broken ('oversize') or when it has a
    publication text that did not parse ('unparsed_time').
    """
    oversize = any_over_limit()
    unparsed = F.col("published_at").isNull() & F.col("raw_published_at").isNotNull()
    reason = F.when(oversize, F.lit("oversize")).when(unparsed, F.lit("unparsed_time"))
    return lines.withColumn("reason", reason).withColumn(
        "destination", F.when(F.col("reason").isNull(), "articles").otherwise("quarantine")
    )


def start_quarantine(lines: DataFrame, articles: str, quarantine: str, checkpoint: str) -> StreamingQuery:
    """Route good lines to the article folder and bad lines, with reasons, to quarantine."""
    for root in (articles, quarantine):
        claim_output(lines.sparkSession, root, checkpoint)
    routed = with_routing(lines)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch_once(batch.where(F.col("destination") == "articles").drop("destination", "reason"), articles, batch_id)
        write_batch_once(batch.where(F.col("destination") == "quarantine"), quarantine, batch_id)
        batch.unpersist()

    return (
        routed.writeStream.foreachBatch(route)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_url_dedupe(
    spark: SparkSession, feed_landing: str, legacy_landing: str, table: str, checkpoint: str
) -> StreamingQuery:
    """Keep the first arrival of every cleaned url; lines without a url all pass.

    Seen urls live in the streaming deduplication state of the checkpoint, so
    a restarted job never admits a url again.  Lines without a url bypass the
    state through a second branch of the same query.
    """
    claim_output(spark, table, checkpoint)
    lines = export_lines(spark, feed_landing, legacy_landing).select("url", "export_file", "line_no")
    keyed = lines.where(F.col("url").isNotNull()).dropDuplicates(["url"])
    again = export_lines(spark, feed_landing, legacy_landing).select("url", "export_file", "line_no")
    unkeyed = again.where(F.col("url").isNull())
    return (
        keyed.unionByName(unkeyed)
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
