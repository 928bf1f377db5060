"""Joins of rows with what is known of their group, without bringing a large group together.

Hashing the key alone sends a group that holds a third of all rows to one task.
Here the rows of a group are dealt over slices by their item; the group's own row
is repeated for the slices that occur, and both sides meet by key and slice:

    rows = in_slices(rows, "item")
    groups = rows.groupBy("key").agg(..., slices_held())
    rows.join(for_each_slice(groups), ["key", "slice"])

The slices are noted as bits while the group is counted, so this takes no further
pass, and a group never gives more rows than it has members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# As many as a long has bits.
SLICES = 64


def in_slices(rows: DataFrame, item: str, slices: Column | int = SLICES) -> DataFrame:
    """Add ``slice``, by a hash of ``item``: one of ``slices``, of which 64 at most are used."""
    number = F.least(F.lit(SLICES), slices if isinstance(slices, Column) else F.lit(slices))
    return rows.withColumn("slice", F.pmod(F.xxhash64(item), number).cast("int"))


def slices_held() -> Column:
    """Aggregate ``slices``: which slices a group has rows in, as bits."""
    return F.expr("bit_or(shiftleft(1L, slice))").alias("slices")


def for_each_slice(groups: DataFrame) -> DataFrame:
    """Each group once for every slice that it has rows in: ``slice`` in place of ``slices``."""
    held = F.expr(f"filter(sequence(0, {SLICES - 1}), s -> getbit(slices, s) = 1)")
    return groups.withColumn("slice", F.explode(held)).drop("slices")
