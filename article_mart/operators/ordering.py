"""Exact global row positions without a single-task sort.

A global ``row_number()`` sends every row through one task.  ``with_positions``
instead range-partitions the rows on the order key, sorts within each
partition, numbers rows inside each partition with
``monotonically_increasing_id`` (whose low 33 bits count rows in the partition),
and materialises that tag with a reliable checkpoint so a recomputation cannot
renumber it.  A table with one row per partition (its size bounded by the
partition count, not by the data) gives each partition's starting offset, and
the position is offset + row-in-partition + 1.

Rows tied on the whole order key keep their relative order only within one
materialisation; callers order by a key that ties only identical rows when the
result must not depend on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from article_mart.session import shared_dir, stored

_PID = "_pos_partition"
_TAG = "_pos_tag"


def _order_columns(order) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _tagged(df: DataFrame, order, partitions: int | None) -> DataFrame:
    """Range-partition on ``order``, sort each partition, tag, checkpoint.

    Without an explicit partition count, adaptive execution may coalesce
    neighbouring range partitions; they stay contiguous key ranges, so the
    partition index still follows the global order.
    """
    shared_dir(df.sparkSession)
    keys = _order_columns(order)
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return (
        ranged.sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_TAG, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )


def with_positions(
    df: DataFrame,
    order,
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the global order."""
    tagged = _tagged(df, order, partitions)
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PID, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    # ``offsets`` holds one row per partition of ``tagged``: bounded by the
    # partition count, not by the data.
    joined = tagged.join(F.broadcast(offsets), _PID)
    in_partition = F.col(_TAG) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return joined.withColumn(name, F.col("_offset") + in_partition + 1).drop(
        _PID, _TAG, "_offset"
    )


def with_group_positions(
    df: DataFrame, group, order, name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Add the 1-based position of each row within its group, by ``order``.

    Groups are contiguous in the global order (group, order), so a group's
    position is its global position minus the group's first position.  The
    first position per group comes from a partial aggregation and a join on
    the group key, so a group holding a third of all rows is never sorted in
    one task.
    """
    group_cols = [group] if isinstance(group, str) else list(group)
    ranked = with_positions(df, group_cols + list(order), "_global", partitions)
    starts = ranked.groupBy(*group_cols).agg(F.min("_global").alias("_start"))
    return (
        ranked.join(stored(starts, "join-side"), group_cols)
        .withColumn(name, F.col("_global") - F.col("_start") + 1)
        .drop("_global", "_start")
    )


def lower_median(df: DataFrame, group, value: str, name: str) -> DataFrame:
    """Exact lower median of ``value`` per group: the value at position ceil(n/2).

    Computed from global positions: the target position of each group is
    ``first + ceil(n/2) - 1`` and the median row is found by an equi-join on the
    position, a unique key, so no group is gathered into one task.
    """
    group_cols = [group] if isinstance(group, str) else list(group)
    ranked = with_positions(df.select(*group_cols, value), group_cols + [value], "_global")
    stats = ranked.groupBy(*group_cols).agg(
        F.min("_global").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    targets = stats.select(
        *group_cols, (F.col("_first") + F.ceil(F.col("_n") / 2) - 1).alias("_global")
    )
    picked = ranked.select("_global", F.col(value).alias(name))
    # One target per group: read back from storage, so that Spark broadcasts
    # them if their size in bytes allows and the ranked rows
    # are probed in place instead of being shuffled.
    return picked.join(stored(targets, "join-side"), "_global").select(*group_cols, name)


def with_running_total(
    df: DataFrame, order, weight: str, name: str, partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows before this one in ``order``.

    The exclusive prefix sum is computed like ``with_positions``: each range
    partition sums its own rows in order (one task per partition), and a table
    of one total per partition supplies the offsets.
    """
    tagged = _tagged(df, order, partitions)
    totals = tagged.groupBy(_PID).agg(F.sum(weight).alias("_total"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PID, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(_PID).orderBy(_TAG).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_local", F.coalesce(F.sum(weight).over(within), F.lit(0)))
    # One row per range partition: bounded by the partition count.
    joined = local.join(F.broadcast(offsets), _PID)
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        _PID, _TAG, "_offset", "_local"
    )
