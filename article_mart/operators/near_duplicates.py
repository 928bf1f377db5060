"""Near-duplicate article bodies by MinHash over word shingles.

Bodies are lowercased, split on Unicode whitespace and cut into overlapping
three-word shingles, each hashed to 64 bits.  ``BANDS * ROWS`` MinHash values
summarise each body; two bodies share a band bucket with probability
``1 - (1 - J**ROWS)**BANDS`` for Jaccard similarity J, which misses one pair in
38,000 at 0.8.  Inside a bucket every member is first compared with the bucket's
smallest id only, so a heavily syndicated body gives a star of links, never all
pairs.  Buckets whose members these links leave in several components are then
compared member by member, in blocks of bounded size.  Every link is verified on
the two full shingle sets.  No join brings a whole bucket, or all copies of a body,
to one task.

Bodies with equal shingles are collapsed first and stand for each other after
that.  A body that was cut short has few shingles of the whole one but begins
like it, so bodies with the same first words are compared as well, by the share
of the smaller set that the other one contains.

All but the comparison of blocks is built-in SQL (array functions, hashes and
aggregations).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from article_mart.functions.text import whitespace_class
from article_mart.operators.graph import component_labels
from article_mart.operators.hot_keys import for_each_slice, in_slices, slices_held
from article_mart.session import stored

SHINGLE_WORDS = 3
BANDS = 20
ROWS = 4
THRESHOLD = 0.8

# Words that a cut body must share with the whole one at the start.
OPENING_WORDS = 8

# Members of a bucket that are compared with each other in one task.
BLOCK_ROWS = 1000

# Members of a bucket that meet their smallest id in one task, as long as slices last.
SLICE_ROWS = 100


def with_shingles(articles: DataFrame, text: str = "content") -> DataFrame:
    """Add ``shingles``, distinct 64-bit hashes of the body's word 3-grams, and ``opening``.

    ``opening`` is a hash of the first words; it is NULL for bodies that are shorter.
    """
    words = F.filter(F.split(F.lower(text), whitespace_class() + "+"), lambda w: w != "")
    out = articles.withColumn("_words", words)
    opening = F.when(F.size("_words") >= OPENING_WORDS, F.xxhash64(F.slice("_words", 1, OPENING_WORDS)))
    k = SHINGLE_WORDS
    grams = F.expr(
        f"CASE WHEN size(_words) <= {k} THEN array(concat_ws(' ', _words)) ELSE "
        f"transform(sequence(1, size(_words) - {k - 1}), i -> concat_ws(' ', slice(_words, i, {k}))) END"
    )
    shingles = F.array_distinct(F.transform(grams, lambda g: F.xxhash64(g)))
    return out.withColumns({"shingles": shingles, "opening": opening}).drop("_words")


def with_bands(shingled: DataFrame) -> DataFrame:
    """Explode each body into its ``BANDS`` band buckets (band, bucket).

    The ``BANDS * ROWS`` MinHash values are minima of seeded hashes over the
    body's shingles, computed as one aggregation over the exploded shingles:
    the rows of a body sit in one partition, so the partial aggregation leaves
    one row per body before any shuffle, and a very long body is just more
    rows rather than one large array held per hash function.
    """
    exploded = shingled.select("id", F.explode("shingles").alias("_h"))
    signature = exploded.groupBy("id").agg(
        *[F.min(F.xxhash64("_h", F.lit(i))).alias(f"_m{i}") for i in range(BANDS * ROWS)]
    )
    buckets = ", ".join(
        f"named_struct('band', {b}, 'bucket', xxhash64({b}, "
        + ", ".join(f"_m{b * ROWS + r}" for r in range(ROWS))
        + "))"
        for b in range(BANDS)
    )
    return signature.select("id", F.expr(f"inline(array({buckets}))"))


def near_duplicate_pairs(articles: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs (article_id, duplicate_of, similarity, containment) of bodies that are near copies.

    ``similarity`` is the Jaccard similarity of the shingle sets, ``containment`` the
    share of the smaller set that is in the other one; a pair is listed if either
    reaches ``threshold``.  ``duplicate_of`` is the smaller id of the two.  Not every
    pair of a group of near copies is listed, but chains of links connect all of it.
    """
    bodies = articles.where(F.col("content").isNotNull()).select("id", "content")
    ordered = F.array_sort("shingles")
    digests = {"_set": F.xxhash64(ordered), "_set2": F.xxhash64(F.lit(1), ordered)}
    shingled = in_slices(stored(with_shingles(bodies).withColumns(digests).drop("content"), "shingles"), "id")
    sets = stored(
        shingled.groupBy(*digests).agg(
            F.min("id").alias("id"),
            F.any_value("shingles").alias("shingles"),
            F.min("opening").alias("opening"),
            slices_held(),
        ),
        "shingle-sets",
    )
    copies = (
        shingled.select("id", "slice", *digests)
        .join(for_each_slice(sets.select(*digests, F.col("id").alias("rep"), "slices")), [*digests, "slice"])
        .where(F.col("id") != F.col("rep"))
        .select("id", "rep", F.lit(1.0).alias("similarity"), F.lit(1.0).alias("containment"))
    )
    openings = sets.where(F.col("opening").isNotNull())
    buckets = with_bands(sets).unionByName(openings.select("id", F.lit(-1).alias("band"), F.col("opening").alias("bucket")))
    buckets = in_slices(buckets, "id")
    shared = (
        buckets.groupBy("band", "bucket")
        .agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("members"), slices_held())
        .where(F.col("members") > 1)
    )
    groups = stored(buckets.join(for_each_slice(shared), ["band", "bucket", "slice"]), "shingle-buckets")
    links = groups.where(F.col("id") != F.col("rep")).groupBy("id", "rep").agg(F.max("members").alias("members"))
    links = stored(in_slices(links, "id", F.ceil(F.col("members") / SLICE_ROWS)), "bucket-links")
    left = sets.select("id", F.col("shingles").alias("_a"))
    right = for_each_slice(links.groupBy("rep").agg(slices_held())).join(
        sets.select(F.col("id").alias("rep"), F.col("shingles").alias("_b")), "rep"
    )
    sized = links.join(left, "id").join(right, ["rep", "slice"]).select(
        "id", "rep", F.size(F.array_intersect("_a", "_b")).alias("_common"), F.size("_a").alias("_m"), F.size("_b").alias("_n")
    )
    near = stored(
        sized.select(
            "id",
            "rep",
            (F.col("_common") / (F.col("_m") + F.col("_n") - F.col("_common"))).alias("similarity"),
            (F.col("_common") / F.least("_m", "_n")).alias("containment"),
        ).where(F.greatest("similarity", "containment") >= threshold),
        "near-bodies",
    )
    rest = _links_in_open_buckets(groups, near, sets, threshold)
    return near.unionByName(rest).unionByName(copies).withColumnsRenamed({"id": "article_id", "rep": "duplicate_of"})


def _links_in_open_buckets(groups: DataFrame, near: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Further links, from buckets that ``near`` has not made one component."""
    components = component_labels(near, "id", "rep").withColumnRenamed("item", "id")
    labelled = (
        groups.where(F.col("members") > 2)
        .join(components, "id", "left")
        .select("band", "bucket", "slice", "id", "members", F.coalesce("component", "id").alias("component"))
    )
    still_open = (
        labelled.groupBy("band", "bucket")
        .agg(F.min("component").alias("_low"), F.max("component").alias("_high"), slices_held())
        .where(F.col("_low") != F.col("_high"))
        .select("band", "bucket", "slices")
    )
    blocks = F.ceil(F.col("members") / BLOCK_ROWS).cast("int")
    rows = (
        labelled.join(for_each_slice(still_open), ["band", "bucket", "slice"])
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"i": F.least("block", "_other"), "j": F.greatest("block", "_other")})
        .join(sets.select("id", "shingles"), "id")
        .select("band", "bucket", "i", "j", "block", "id", "component", "shingles")
    )
    kind = "id long, rep long, similarity double, containment double"
    return rows.groupBy("band", "bucket", "i", "j").applyInArrow(_joining_links(threshold), kind).distinct()


def _joining_links(threshold: float):
    """Links that join components within one block of a bucket, or between two blocks.

    Every pair of members in different components is looked at; of the links found,
    those that join nothing new are left out, so there are fewer than members.
    """

    def links(key: tuple, rows: pa.Table) -> pa.Table:
        i, j = key[2].as_py(), key[3].as_py()
        rows = rows.sort_by("id")
        block, ids, component = (rows.column(c).to_numpy().copy() for c in ("block", "id", "component"))
        sets = [x.values.to_numpy() for x in rows.column("shingles")]
        sizes = np.array([len(x) for x in sets])
        right = np.flatnonzero(block == j)
        # Who has each shingle: shingles in order, and beside each its owner.
        shingles, owners = np.concatenate([sets[y] for y in right] or [[]]), np.repeat(right, sizes[right])
        order = np.argsort(shingles, kind="stable")
        shingles, owners = shingles[order], owners[order]
        found = []
        for x in np.flatnonzero(block == i):
            first, end = np.searchsorted(shingles, sets[x]), np.searchsorted(shingles, sets[x], "right")
            count = end - first
            at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            common = np.bincount(owners[at], minlength=len(ids))
            containment = common / np.minimum(sizes, sizes[x])
            similarity = common / (sizes + sizes[x] - common)
            near = np.flatnonzero((np.maximum(similarity, containment) >= threshold) & (component != component[x]))
            joined, where = np.unique(component[near], return_index=True)
            for y in near[where]:
                found.append((max(ids[x], ids[y]), min(ids[x], ids[y]), similarity[y], containment[y]))
            component[np.isin(component, joined)] = component[x]
        columns = list(zip(*found)) or [[]] * 4
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], ["id", "rep", "similarity", "containment"])

    return links
