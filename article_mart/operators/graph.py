"""Connected components by contraction, with DataFrames only.

Every item points at its smallest neighbour, the pointers are followed to their
ends, and each group of items found that way shrinks to its smallest item.  The
links between the shrunken items form a smaller graph of the same shape, so the
steps repeat until no link is left.  Two passes at least halve the items that
still have links; nothing bounds the number of passes but the data.

Tables between passes are written to the shared folder and read back.  That
cuts the lineage, survives lost executors, and lets Spark choose each join from
the real size of its sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from article_mart.session import stored


def component_labels(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Component of every item that has a link to another item: (item, component).

    ``links`` has one row per link, in any direction and with any repeats; links
    of an item to itself or to NULL count for nothing.  ``component`` is the
    smallest item that links lead to.
    """
    pairs = _distinct_pairs(links.select(F.col(a).alias("small"), F.col(b).alias("large")))
    labels = None
    while not pairs.isEmpty():
        pointers = _followed(pairs.groupBy("large").agg(F.min("small").alias("target")))
        if labels is None:
            labels = pointers.select(F.col("large").alias("item"), F.col("target").alias("component"))
        else:
            onward = pointers.select(F.col("large").alias("component"), "target")
            labels = stored(
                labels.join(onward, "component", "left")
                .select("item", F.coalesce("target", "component").alias("component"))
                .unionByName(
                    pointers.select(F.col("large").alias("item"), F.col("target").alias("component"))
                ),
                "component-labels",
            )
        pairs = _distinct_pairs(_moved(_moved(pairs, pointers, "small"), pointers, "large"))
    if labels is None:
        return pairs.select(F.col("small").alias("item"), F.col("large").alias("component"))
    roots = labels.select(F.col("component").alias("item"), "component").distinct()
    return labels.unionByName(roots)


def connected_components(memberships: DataFrame, item: str = "item", group: str = "group") -> DataFrame:
    """Component of every item that has a membership: (item, component).

    ``memberships`` has one row per (item, group); items that share a group are
    linked.  Each group is replaced by links to its smallest item, so a group
    that holds a third of all rows gives a star and not all of its pairs.
    """
    rows = memberships.select(F.col(item).alias("item"), F.col(group).alias("group")).where(
        F.col("item").isNotNull() & F.col("group").isNotNull()
    )
    centres = rows.groupBy("group").agg(F.min("item").alias("centre"), F.max("item").alias("_last"))
    shared = centres.where(F.col("centre") != F.col("_last")).drop("_last")
    linked = component_labels(rows.join(shared, "group").select("item", "centre"), "item", "centre")
    return (
        rows.select("item")
        .distinct()
        .join(linked, "item", "left")
        .select(F.col("item").alias(item), F.coalesce("component", "item").alias("component"))
    )


def with_component_sizes(components: DataFrame, component: str = "component", name: str = "size") -> DataFrame:
    """Add the number of items in each component (a partial aggregation and a join)."""
    sizes = components.groupBy(component).agg(F.count(F.lit(1)).alias(name))
    return components.join(sizes, component)


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Each link once, smaller item first, without links of an item to itself."""
    return stored(
        pairs.select(F.least("small", "large").alias("small"), F.greatest("small", "large").alias("large"))
        .where(F.col("small") < F.col("large"))
        .distinct(),
        "component-links",
    )


def _followed(pointers: DataFrame) -> DataFrame:
    """Let every pointer (large, target) lead to the end of its chain, in doubling steps."""
    pointers = stored(pointers, "component-pointers")
    while True:
        onward = pointers.select(F.col("large").alias("target"), F.col("target").alias("next"))
        if pointers.join(onward, "target", "left_semi").isEmpty():
            return pointers
        pointers = stored(
            pointers.join(onward, "target", "left").select(
                "large", F.coalesce("next", "target").alias("target")
            ),
            "component-pointers",
        )


def _moved(pairs: DataFrame, pointers: DataFrame, end: str) -> DataFrame:
    """Replace one end of every link by the item it points at."""
    other = "large" if end == "small" else "small"
    onward = pointers.select(F.col("large").alias(end), F.col("target").alias("_target"))
    return pairs.join(onward, end, "left").select(F.coalesce("_target", end).alias(end), other)
