"""The record of what was published in place of a table's own files.

A partial republish writes new files beside a table's folder and leaves the replaced ones
there, so the folder alone no longer tells which rows count.  This record does: one entry
for each month that was replaced or removed, and one when a full rebuild has made the
table's own folder valid again.  Each publication is one file, so it counts as a whole
or not at all.  One publishing job works on a table at a time.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

ENTRIES = "publication long, published_year int, published_month int, folder string, rebuilt boolean"


@dataclass
class Published:
    """Where the months are that do not follow from a table's own folder."""

    last: int = 0
    # Folder of each month replaced since the last full rebuild, or None if it was removed.
    folders: dict = field(default_factory=dict)
    # Publication that each of them comes from.
    since: dict = field(default_factory=dict)
    # Months that were replaced before the last full rebuild only, and when that was.
    returned: set = field(default_factory=set)
    rebuilt: int = 0


def _location(home: str) -> str:
    return f"{home}_versions/record"


def _entries(spark: SparkSession, home: str) -> DataFrame | None:
    try:
        return spark.read.schema(ENTRIES).parquet(_location(home))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _append(spark: SparkSession, home: str, rows: list[tuple]) -> None:
    entries = _entries(spark, home)
    last = entries.agg(F.max("publication")).first()[0] if entries is not None else 0
    numbered = [((last or 0) + 1, *row) for row in rows]
    spark.createDataFrame(numbered, ENTRIES).coalesce(1).write.mode("append").parquet(_location(home))


def record(spark: SparkSession, home: str, folders: dict[tuple, str | None]) -> None:
    """Record the new folder of each (year, month), or None for a month without rows, of the table at ``home``."""
    if folders:
        _append(spark, home, [(*month, folder, False) for month, folder in folders.items()])


def record_rebuild(spark: SparkSession, home: str) -> None:
    """Record that the table's own folder holds all its rows again."""
    if _entries(spark, home) is not None:
        _append(spark, home, [(None, None, None, True)])


def published(spark: SparkSession, home: str) -> Published:
    """What the record says now (one short row for each month ever replaced)."""
    entries = _entries(spark, home)
    found = Published()
    if entries is None:
        return found
    latest = entries.groupBy("rebuilt", "published_year", "published_month").agg(
        F.max(F.struct("publication", "folder")).alias("latest")
    )
    rows = latest.collect()
    found.last = max(row.latest.publication for row in rows)
    found.rebuilt = max((row.latest.publication for row in rows if row.rebuilt), default=0)
    for row in rows:
        month = (row.published_year, row.published_month)
        if not row.rebuilt and row.latest.publication > found.rebuilt:
            found.folders[month], found.since[month] = row.latest.folder, row.latest.publication
        elif not row.rebuilt:
            found.returned.add(month)
    return found
