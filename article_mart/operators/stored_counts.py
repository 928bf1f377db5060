"""Label counts by source and month, stored beside the published fact.

Reports read these counts instead of every article.  They are partitioned like the
fact, so a job that republishes some months of the fact renews the counts of just those
months, and the others keep their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from article_mart.functions.sentiment import LABELS
from article_mart.plans.catalog import register_table
from article_mart.schemas import FACT_PARTITION_COLUMNS, SOURCE_MONTH_COUNTS
from article_mart.sources.lake import home_folder, replace_partitions, table_location, write_parquet

COUNTS = "source_month_counts"
GROUP = ("source_id", *FACT_PARTITION_COLUMNS)


def count_labels(fact: DataFrame) -> DataFrame:
    """Articles and their labels for each source id and month; NULL is a value of its own."""
    labels = [F.count_if(F.col("sentiment") == label).alias(label) for label in LABELS]
    counts = fact.groupBy(*GROUP).agg(*labels, F.count(F.lit(1)).alias("articles"))
    return counts.select(*SOURCE_MONTH_COUNTS.fieldNames())


def counts_table(fact_table: str) -> str:
    """Name of the stored counts of a catalogued fact."""
    return ".".join([*fact_table.split(".")[:-1], COUNTS])


def store_counts(spark: SparkSession, fact_table: str) -> str:
    """Count the whole catalogued fact and register the counts beside it; returns their name.

    From then on every job that republishes months of the fact renews their counts.
    """
    root, _, _ = home_folder(spark, fact_table).rpartition("/")
    write_parquet(count_labels(spark.table(fact_table)), table_location(root, COUNTS), FACT_PARTITION_COLUMNS)
    database = fact_table.split(".")[0].replace("`", "")
    register_table(spark, database, COUNTS, table_location(root, COUNTS))
    return counts_table(fact_table)


def renew_counts(spark: SparkSession, fact_table: str, months: DataFrame) -> None:
    """Count the given months of the fact anew, if its counts are stored."""
    table = counts_table(fact_table)
    if spark.catalog.tableExists(table.replace("`", "")):
        facts = spark.table(fact_table)
        changed = facts.join(months, [facts[c].eqNullSafe(months[c]) for c in FACT_PARTITION_COLUMNS], "left_semi")
        replace_partitions(count_labels(changed), table, months)


def with_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The counts ``after`` with ``changed``: whether a group is new or counts differently than ``before``."""
    values = [c for c in after.columns if c not in GROUP]
    old = before.select(*[F.col(c).alias(f"_{c}") for c in GROUP], F.struct(*values).alias("_old"))
    same = [after[c].eqNullSafe(old[f"_{c}"]) for c in GROUP]
    changed = F.coalesce(F.struct(*[after[c] for c in values]) != F.col("_old"), F.lit(True))
    return after.join(old, same, "left").select(*GROUP, *[after[c] for c in values], changed.alias("changed"))
