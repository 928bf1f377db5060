"""Publishing the star: full rebuild, incremental month rewrite and upsert."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from article_mart.operators.star import dim_date, dim_source, enrich, fact
from article_mart.operators.stored_counts import COUNTS, count_labels, renew_counts
from article_mart.schemas import FACT_COLUMNS, FACT_PARTITION_COLUMNS, PUBLISHED_SCHEMAS, STAR_SCHEMAS
from article_mart.session import stored
from article_mart.sources import publications
from article_mart.sources.lake import (
    partition_files,
    point_partitions,
    read_star_table,
    replace_partitions,
    replace_table,
    table_exists,
    table_location,
    version_folder,
    write_parquet,
)

log = logging.getLogger(__name__)

COMPARED_COLUMNS = ("article_id", "date_key", "source_id", "author", "title", "url", "sentiment")
PARTITION_KEYS = list(FACT_PARTITION_COLUMNS)


@dataclass
class RebuildReport:
    """Row counts a rebuild reports."""

    rows_extracted: int = 0
    rows_written: dict = field(default_factory=dict)


def rebuild_star(articles: DataFrame, root: str, run_stamp: datetime) -> RebuildReport:
    """Replace the whole star under ``root`` from the article table.

    Writes the date dimension, the source dimension, then the fact partitioned by
    year and month, and label counts where they are stored beside it.  The articles are read and labelled once; the three tables come
    from a stored copy without descriptions and bodies.  Counts are taken from the
    files of each table.
    """
    spark = articles.sparkSession
    extracted = _extracted(articles, run_stamp)
    write_parquet(dim_date(extracted), table_location(root, "dim_date"))
    write_parquet(dim_source(extracted), table_location(root, "dim_source"))
    write_parquet(fact(extracted), table_location(root, "fact_articles"), FACT_PARTITION_COLUMNS)
    if table_exists(spark, table_location(root, COUNTS)):
        counts = count_labels(read_star_table(spark, root, "fact_articles"))
        write_parquet(counts, table_location(root, COUNTS), FACT_PARTITION_COLUMNS)
    for table in PUBLISHED_SCHEMAS:
        publications.record_rebuild(spark, table_location(root, table))
    report = RebuildReport(
        rows_extracted=extracted.count(),
        rows_written={table: read_star_table(spark, root, table).count() for table in STAR_SCHEMAS},
    )
    log.info("Rows extracted: %d, written: %s", report.rows_extracted, report.rows_written)
    return report


def _extracted(articles: DataFrame, run_stamp: datetime) -> DataFrame:
    """The labelled articles, stored without descriptions and bodies."""
    return stored(enrich(articles, run_stamp).drop("article_text", "content", "description"), "enriched")


def read_fact(spark, root: str) -> DataFrame:
    """The published fact in its declared column order."""
    return read_star_table(spark, root, "fact_articles").select(*FACT_COLUMNS)


def _null_safe_keys(left: DataFrame, right: DataFrame):
    return [left[c].eqNullSafe(right[c]) for c in PARTITION_KEYS]


def changed_partitions(old: DataFrame, new: DataFrame) -> DataFrame:
    """(year, month) partitions whose set of compared rows differs."""
    cols = PARTITION_KEYS + list(COMPARED_COLUMNS)
    both = old.select(*cols, F.lit(0).alias("_state")).unionByName(new.select(*cols, F.lit(1).alias("_state")))
    states = both.groupBy(*cols).agg(F.min("_state").alias("_first"), F.max("_state").alias("_last"))
    return states.where(F.col("_first") == F.col("_last")).select(*PARTITION_KEYS).distinct()


def published_fact(spark, table: str) -> DataFrame:
    """The catalogued fact in its declared column order."""
    return spark.table(table).select(*FACT_COLUMNS)


def overwrite_changed_months(spark, table: str, articles: DataFrame, run_stamp: datetime) -> DataFrame:
    """Republish only the months of the catalogued fact whose rows changed since the last rebuild.

    Unchanged months keep their files (and their old run stamp); changed and
    new months are written from the current articles; months with no rows
    left are removed.  The dimensions in the same database become what a full rebuild
    would make of them.  Returns the changed partitions.
    """
    extracted = _extracted(articles, run_stamp)
    new = fact(extracted)
    changed = stored(changed_partitions(published_fact(spark, table), new), "changed-months")
    dimensions = {"dim_date": dim_date(extracted), "dim_source": dim_source(extracted)}
    extend_dimensions(spark, table, dimensions)
    replace_partitions(new.join(changed, _null_safe_keys(new, changed), "left_semi"), table, changed)
    renew_counts(spark, table, changed)
    replace_dimensions(spark, table, dimensions)
    return changed


def _dimension(spark, fact_table: str, name: str) -> str | None:
    """A dimension in the database of the catalogued fact, if it is registered there."""
    table = ".".join([*fact_table.split(".")[:-1], name])
    return table if spark.catalog.tableExists(table.replace("`", "")) else None


def extend_dimensions(spark, fact_table: str, rows: dict[str, DataFrame]) -> None:
    """Add rows to the dimensions beside a fact before it starts to use them."""
    for name, wanted in rows.items():
        table = _dimension(spark, fact_table, name)
        if table:
            old = spark.table(table)
            replace_dimensions(spark, fact_table, {name: old.unionByName(wanted).distinct()})


def replace_dimensions(spark, fact_table: str, rows: dict[str, DataFrame]) -> None:
    """Let the dimensions beside a fact consist of ``rows``; those that do already keep their files."""
    for name, wanted in rows.items():
        table = _dimension(spark, fact_table, name)
        if table:
            wanted, old = stored(wanted, name), spark.table(table)
            if not (wanted.exceptAll(old).isEmpty() and old.exceptAll(wanted).isEmpty()):
                replace_table(wanted, table)


def upsert_fact(spark, table: str, articles: DataFrame, run_stamp: datetime) -> DataFrame:
    """Merge the current articles into the catalogued fact by ``article_id``.

    Every article gives a fresh fact row that replaces the published row with its
    id or is added; published rows of deleted articles stay.  Only partitions
    that gain, lose or change rows are rewritten.  The dimensions in the same database
    gain what is new and lose what no fact uses any more.  Returns those partitions.
    """
    old = published_fact(spark, table)
    extracted = _extracted(articles, run_stamp)
    new = fact(extracted)
    replaced = old.join(new.select("article_id"), "article_id", "left_semi")
    months = new.select(*PARTITION_KEYS).unionByName(replaced.select(*PARTITION_KEYS)).distinct()
    affected = stored(months, "affected-months")
    merged = new.unionByName(old.join(new.select("article_id"), "article_id", "left_anti"))
    extend_dimensions(spark, table, {"dim_date": dim_date(extracted), "dim_source": dim_source(extracted)})
    replace_partitions(merged.join(affected, _null_safe_keys(merged, affected), "left_semi"), table, affected)
    renew_counts(spark, table, affected)
    for name, key in (("dim_date", "date_key"), ("dim_source", "source_id")):
        dimension = _dimension(spark, table, name)
        if dimension:
            used = spark.table(table).select(key)
            replace_dimensions(spark, table, {name: spark.table(dimension).join(used, key, "left_semi")})
    return affected


def merge_small_files(spark, table: str, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Merge the files of each partition of the catalogued fact into as few as ``target_bytes`` allows.

    Partitions with nothing to merge keep their files.  Readers find each row of the
    others once at any time: in the old files, or in the new ones after the partition
    points to them.  Merged files may be smaller together than before, so the sizes
    are looked at again until nothing is left to merge.  Returns for each partition its
    rows, ``files_before`` and ``files_after``.
    """
    before = after = stored(partition_files(spark, table), "partition-files")
    wanted = F.ceil(F.col("bytes") / target_bytes)
    while True:
        # One row for each month.
        earlier = Window.orderBy(*PARTITION_KEYS).rowsBetween(Window.unboundedPreceding, -1)
        merged = stored(
            after.where(F.col("files") > wanted)
            .select(*PARTITION_KEYS, wanted.alias("_files"))
            .withColumn("_first", F.coalesce(F.sum("_files").over(earlier), F.lit(0))),
            "months-to-merge",
        )
        files = merged.agg(F.sum("_files")).first()[0]
        if not files:
            break
        rows = spark.table(table)
        number = F.col("_first") + F.pmod(F.xxhash64("article_id"), F.col("_files"))
        dealt = (
            rows.join(merged, _null_safe_keys(rows, merged))
            .select(*[rows[c] for c in rows.columns], number.cast("int").alias("_file"))
            .repartitionById(files, "_file")
            .drop("_file")
        )
        folder = version_folder(spark, table)
        dealt.write.partitionBy(*PARTITION_KEYS).parquet(folder)
        point_partitions(spark, table, folder, merged)
        after = stored(partition_files(spark, table), "partition-files")
    last = after.select(*[F.col(c).alias(f"_{c}") for c in PARTITION_KEYS], "rows", F.col("files").alias("files_after"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PARTITION_KEYS]
    first = before.select(*PARTITION_KEYS, F.col("files").alias("files_before"))
    return first.join(last, same).select(*PARTITION_KEYS, "rows", "files_before", "files_after")


def relabel_diff(published: DataFrame, articles: DataFrame) -> DataFrame:
    """Articles whose published label differs from the current rule."""
    from article_mart.plans.articles import classify

    current = classify(articles).withColumnRenamed("sentiment", "new_sentiment")
    old = published.select("article_id", F.col("sentiment").alias("old_sentiment"))
    return (
        old.join(current, "article_id")
        .where(F.col("old_sentiment") != F.col("new_sentiment"))
        .select("article_id", "old_sentiment", "new_sentiment")
    )
