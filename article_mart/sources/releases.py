"""Numbered releases of the star, of which readers see one at a time.

A release has a folder of its own with all three tables.  A small record says which
release is current; it grows by one file for every change, so readers change from all
old tables to all new ones in one step.  A publish that fails leaves a folder that no
record names.  One publisher works on a star at a time; readers need not wait for it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from article_mart.schemas import STAR_SCHEMAS
from article_mart.sources.lake import read_star_table

ENTRIES = "entry long, release int, folder string, state string, at timestamp"
READY, CURRENT, RETIRED = "ready", "current", "retired"


class NoSuchRelease(LookupError):
    """The record has no readable release of that number, or none is current."""


def _history(spark: SparkSession, root: str) -> list:
    """All entries in order: a few short rows for each release."""
    try:
        return spark.read.schema(ENTRIES).parquet(f"{root}/record").sort("entry").collect()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def _enter(spark: SparkSession, root: str, history: list, changes: list[tuple], at: datetime) -> None:
    first = history[-1].entry + 1 if history else 1
    rows = [(first + i, *change, at) for i, change in enumerate(changes)]
    spark.createDataFrame(rows, ENTRIES).coalesce(1).write.mode("append").parquet(f"{root}/record")


def publish_release(spark: SparkSession, root: str, write: Callable[[str], object], at: datetime) -> int:
    """Let ``write`` fill a new folder with the three tables; returns the number of the release.

    Readers can open it by its number from then on, but it does not become current yet.
    """
    folder = f"{root}/releases/{uuid.uuid4().hex}"
    write(folder)
    for table in STAR_SCHEMAS:  # fails if one is missing
        spark.read.parquet(f"{folder}/{table}").schema
    history = _history(spark, root)
    release = max((entry.release for entry in history), default=0) + 1
    _enter(spark, root, history, [(release, folder, READY)], at)
    return release


def _readable(history: list) -> dict[int, str]:
    """Folder of every release that is not retired."""
    retired = {entry.release for entry in history if entry.state == RETIRED}
    return {entry.release: entry.folder for entry in history if entry.release not in retired}


def _current(history: list) -> int | None:
    return next((entry.release for entry in reversed(history) if entry.state == CURRENT), None)


def make_current(spark: SparkSession, root: str, release: int, at: datetime) -> None:
    """Let readers change to a release, in one step."""
    history = _history(spark, root)
    folders = _readable(history)
    if release not in folders:
        raise NoSuchRelease(f"There is no release {release} to make current")
    _enter(spark, root, history, [(release, folders[release], CURRENT)], at)


def take_back(spark: SparkSession, root: str, at: datetime) -> int:
    """Make the release current that was so before the current one; returns its number."""
    history = _history(spark, root)
    folders, current = _readable(history), _current(history)
    earlier: list[int] = []
    for entry in history:
        if entry.state == CURRENT:
            # Going back to a release undoes all that came after it.
            earlier = earlier[: earlier.index(entry.release)] if entry.release in earlier else earlier
            earlier.append(entry.release)
    earlier = [release for release in earlier if release in folders and release != current]
    if not earlier:
        raise NoSuchRelease("No earlier release can be read")
    make_current(spark, root, earlier[-1], at)
    return earlier[-1]


def current_release(spark: SparkSession, root: str) -> int | None:
    """Number of the current release, if there is one."""
    return _current(_history(spark, root))


def read_release(spark: SparkSession, root: str, release: int | None = None) -> dict[str, DataFrame]:
    """The three tables of one release, by default the current one.

    The record is read once, so the tables never come from different releases, and a
    change of release does not reach a reader that has opened its tables.
    """
    history = _history(spark, root)
    release = release if release is not None else _current(history)
    folders = _readable(history)
    if release not in folders:
        raise NoSuchRelease(f"Release {release} can't be read" if release else "No release is current")
    return {table: read_star_table(spark, folders[release], table) for table in STAR_SCHEMAS}


def use_release(spark: SparkSession, root: str, release: int | None = None) -> None:
    """Let SQL of this session see the tables of one release under their plain names."""
    for table, rows in read_release(spark, root, release).items():
        rows.createOrReplaceTempView(table)


def retire_releases(spark: SparkSession, root: str, now: datetime, days: int = 30) -> list[str]:
    """Remove releases that have not been current for ``days`` from the record; returns their folders.

    No reader can open them any more.  The files stay for the storage's own expiry, so
    a reader that has one open is not cut off.
    """
    history = _history(spark, root)
    folders, current = _readable(history), _current(history)
    last_used: dict[int, datetime] = {}
    before = None
    for entry in history:
        last_used[entry.release] = max(entry.at, last_used.get(entry.release, entry.at))
        if entry.state == CURRENT:
            if before is not None:  # in use until this moment
                last_used[before] = entry.at
            before = entry.release
    old = [r for r in folders if r != current and now - last_used[r] > timedelta(days=days)]
    if old:
        _enter(spark, root, history, [(release, folders[release], RETIRED) for release in old], now)
    return [folders[release] for release in old]
