"""Near-duplicate vectors by product quantisation.

Vectors are brought to length 1, where a cosine of at least c is a distance of at
most r = sqrt(2 - 2c).  A coarse centroid names the list that a vector lies in; what
is left of the vector is coded in a few bytes, one per subspace.

* A vector looks into every list that can hold one within r of it.  The border
  between two lists is half-way between their centroids, so the distance to that
  border decides, and no link is lost.
* In a list, distances are first read from tables: the vector itself against the
  coded ones.  The coded place of a vector is off by a known distance, so adding that
  to r keeps every link here too.
* What is left is measured exactly, as a cosine in double precision.

Centroids and codes are learned from a sample of bounded size; every vector is indexed.
Equal vectors are searched once, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from article_mart.operators.graph import component_labels
from article_mart.session import stored

SAMPLE_VECTORS = 20_000
LIST_VECTORS = 2000
MOST_LISTS = 1024
SUBSPACES = 8
CODES = 64

# Vectors of a list that meet in one task with as many others.
BLOCK_ROWS = 2000


class Quantiser(NamedTuple):
    """Coarse centroids, and for each subspace the codes of what is left."""

    centroids: np.ndarray
    codes: list[np.ndarray]


def usable(vector: str):
    """Whether a vector can be compared: not NULL, not zero, and without NULL or non-finite components."""
    v = F.col(vector)
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return v.isNotNull() & ~F.coalesce(F.exists(v, bad), F.lit(True)) & F.exists(v, lambda x: x != 0)


def duplicate_vectors(
    vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", least: float = 0.95
) -> DataFrame:
    """Link vectors whose cosine is at least ``least`` and group those that links connect.

    Returns one row per row of ``vectors``: ``id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id that links lead to, itself included) and
    ``kept`` (whether it is that row).  Vectors that cannot be compared (see
    ``usable``) link with nothing, nor do vectors of different length.  Rows that
    repeat an id are separate vectors for the counts and one item for the groups.  A
    row without an id is its own component, NULL, and is kept.
    """
    rows = vectors.select(
        F.col(id).cast("long").alias("vec"),
        F.when(usable(vector), F.col(vector)).alias("v"),
    ).withColumn("same", F.sha2(F.to_json("v"), 256))
    rows = stored(rows, "vectors")
    found = rows.where("v IS NOT NULL")
    distinct = stored(
        found.groupBy("same").agg(
            F.min("vec").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("v").alias("v")
        ).withColumn("key", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    parts = [
        _linked(distinct.where(F.size("v") == n), least) for (n,) in distinct.select(F.size("v")).distinct().collect()
    ]
    result = "key long, links long, a long, b long"
    linked = rows.sparkSession.createDataFrame([], result)
    for part in parts:
        linked = linked.unionByName(part)
    linked = stored(linked, "vector-links")
    counts = linked.where("key IS NOT NULL").groupBy("key").agg(F.sum("links").alias("links"))
    names = distinct.select("key", "first")
    edges = (
        linked.where("a IS NOT NULL")
        .join(names.toDF("a", "item"), "a")
        .join(names.toDF("b", "other"), "b")
        .select("item", "other")
    )
    copies = found.join(distinct.where("copies > 1").select("same", "first"), "same").select(
        F.col("vec").alias("item"), F.col("first").alias("other")
    )
    components = component_labels(edges.unionByName(copies), "item", "other")
    totals = distinct.join(counts, "key", "left").select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return (
        rows.drop("v")
        .join(totals, "same", "left")
        .join(components.withColumnRenamed("item", "vec"), "vec", "left")
        .select(
            F.col("vec").alias(id),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "vec").alias("component_id"),
            F.coalesce(F.col("component") == F.col("vec"), F.lit(True)).alias("kept"),
        )
    )


def fit_quantiser(vectors: np.ndarray, lists: int) -> Quantiser:
    """Learn lists and codes from a sample of vectors of length 1."""
    centroids = _means(vectors, lists)
    # At length 1, as the vectors are, centroids lie further apart and fewer lists are within reach.
    length = np.sqrt((centroids * centroids).sum(axis=1, keepdims=True))
    centroids = np.where(length > 1e-6, centroids / np.maximum(length, 1e-6), centroids)
    rest = vectors - centroids[_nearest(vectors, centroids)]
    return Quantiser(centroids, [_means(part, CODES) for part in np.array_split(rest, min(SUBSPACES, rest.shape[1]), axis=1)])


def _linked(distinct: DataFrame, least: float) -> DataFrame:
    """Per vector and task, how many it is linked with (copies counted), and links that join all of them."""
    sample = distinct.select("v").orderBy(F.xxhash64("v")).limit(SAMPLE_VECTORS).toPandas()
    lists = min(distinct.count() // LIST_VECTORS + 1, MOST_LISTS)
    quantiser = fit_quantiser(_unit(np.stack(sample["v"].to_numpy()).astype(float)), lists)
    kind = distinct.schema["v"].dataType.simpleString()
    placed = stored(
        distinct.select("key", "copies", "v").mapInArrow(
            _placed(quantiser, least),
            f"key long, copies long, list int, home boolean, v {kind}, code binary, error double",
        ),
        "vector-lists",
    )
    sizes = placed.groupBy("list").agg(
        F.count_if("home").alias("members"), F.count_if(~F.col("home")).alias("visitors")
    )
    blocks = lambda n: F.greatest(F.lit(1), F.ceil(F.col(n) / BLOCK_ROWS)).cast("int")
    # Members meet members and visitors: each pair of blocks in one task.
    numbered = placed.join(F.broadcast(sizes), "list").withColumns(
        {"row_blocks": blocks("members"), "visitor_blocks": blocks("visitors")}
    )
    own = F.pmod(F.xxhash64("key"), F.when(F.col("home"), F.col("row_blocks")).otherwise(F.col("visitor_blocks")))
    numbered = numbered.withColumn("own", own.cast("int"))
    columns = ["list", "i", "j", "key", "copies", "v", "code", "error", "home", "own"]
    # i: block of coded members; j: block of members (from 0) or of visitors (from -1 down) compared with them.
    coded = numbered.where("home").select(
        "*",
        F.col("own").alias("i"),
        F.explode(F.expr("concat(sequence(own, row_blocks - 1), sequence(-visitor_blocks, -1))")).alias("j"),
    ).select(*columns, F.lit(True).alias("coded"))
    asking = numbered.select(
        "*",
        F.explode(F.expr("sequence(0, IF(home, own, row_blocks - 1))")).alias("i"),
        F.when(F.col("home"), F.col("own")).otherwise(-F.col("own") - 1).alias("j"),
    ).select(*columns, F.lit(False).alias("coded"))
    return coded.unionByName(asking).groupBy("list", "i", "j").applyInArrow(
        _compared(quantiser, least), "key long, links long, a long, b long"
    )


def _placed(quantiser: Quantiser, least: float):
    """Each vector in its own list, with its code, and as a visitor in every other list within reach."""
    reach = np.sqrt(2 - 2 * least) + 1e-9
    centroids = quantiser.centroids
    between = np.sqrt(_squares(centroids, centroids)) + 1e-12

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                rows = batch.slice(first, 1000)
                unit = _unit(_matrix(rows.column("v")))
                squares = _squares(unit, centroids)
                home = squares.argmin(axis=1)
                border = (squares - squares[np.arange(len(unit)), home][:, None]) / (2 * between[home])
                border[np.arange(len(unit)), home] = 0
                # A pair is compared once: in the list with the smaller number of the two.
                row, place = np.nonzero((border <= reach) & (np.arange(len(centroids)) <= home[:, None]))
                code, error = _coded(quantiser, unit, home)
                at_home = place == home[row]
                names = ["key", "copies", "list", "home", "v", "code", "error"]
                take = pa.array(row)
                yield pa.record_batch(
                    [
                        rows.column("key").take(take),
                        rows.column("copies").take(take),
                        pa.array(place.astype(np.int32)),
                        pa.array(at_home),
                        rows.column("v").take(take),
                        pa.array([code[r].tobytes() for r in row], pa.binary()),
                        pa.array(error[row]),
                    ],
                    names,
                )

    return placed


def _compared(quantiser: Quantiser, least: float):
    """Links between a block of a list's coded members and a block that looks into the list."""
    reach = np.sqrt(2 - 2 * least) + 1e-9

    def compared(key: tuple, rows: pa.Table) -> pa.Table:
        place, i, j = (k.as_py() for k in key)
        coded = rows.column("coded").to_numpy()
        members, asking = rows.filter(pa.array(coded)), rows.filter(pa.array(~coded))
        if not members.num_rows or not asking.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("key", "links", "a", "b")})
        x, y = (_matrix(t.column("v").combine_chunks()) for t in (asking, members))
        x_key, y_key = (t.column("key").to_numpy() for t in (asking, members))
        x_copies, y_copies = (t.column("copies").to_numpy() for t in (asking, members))
        codes = np.frombuffer(b"".join(members.column("code").to_pylist()), np.uint8).reshape(len(y), -1)
        near = _table_distances(quantiser, _unit(x) - quantiser.centroids[place], codes)
        most = (reach + members.column("error").to_numpy()) ** 2 + 1e-5
        near = near <= most[:, None].astype(np.float32)
        if i == j:
            near &= x_key[None, :] < y_key[:, None]
        b, a = np.nonzero(near)
        linked = np.zeros(len(a), bool)
        for at in range(0, len(a), 100_000):
            p, q = x[a[at : at + 100_000]], y[b[at : at + 100_000]]
            cosine = np.einsum("ij,ij->i", p, q) / np.sqrt(np.einsum("ij,ij->i", p, p) * np.einsum("ij,ij->i", q, q))
            linked[at : at + 100_000] = cosine >= least
        a, b = a[linked], b[linked]
        links = np.concatenate(
            [np.bincount(a, y_copies[b], len(x)), np.bincount(b, x_copies[a], len(y))]
        ).astype(np.int64)
        keys = np.concatenate([x_key, y_key])
        c, d = _joining(a, b + len(x), len(keys))
        some = links > 0
        none = [None] * int(some.sum())
        return pa.table(
            {
                "key": pa.array([*keys[some], *[None] * len(c)], pa.int64()),
                "links": pa.array([*links[some], *[None] * len(c)], pa.int64()),
                "a": pa.array([*none, *keys[c]], pa.int64()),
                "b": pa.array([*none, *keys[d]], pa.int64()),
            }
        )

    return compared


def _joining(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each linked item with the smallest one of its component: fewer links, the same groups."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            item = np.flatnonzero(label != np.arange(n))
            return item, label[item]
        label = new


def _coded(quantiser: Quantiser, unit: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code of each vector and how far its coded place is from the true one."""
    rest = np.array_split(unit - quantiser.centroids[home], len(quantiser.codes), axis=1)
    code = np.stack([_nearest(part, codes) for part, codes in zip(rest, quantiser.codes)], axis=1).astype(np.uint8)
    off = sum(((part - codes[c]) ** 2).sum(axis=1) for part, codes, c in zip(rest, quantiser.codes, code.T))
    return code, np.sqrt(off)


def _table_distances(quantiser: Quantiser, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Squared distance of every coded place (rows) to every vector, summed from one table per subspace."""
    total = np.zeros((len(codes), len(rest)), np.float32)
    for part, known, code in zip(np.array_split(rest, len(quantiser.codes), axis=1), quantiser.codes, codes.T):
        total += _squares(known, part).astype(np.float32)[code]
    return total


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # very large and very small vectors stay finite
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1)[None, :] - 2 * x @ y.T, 0)


def _nearest(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return _squares(x, y).argmin(axis=1)


def _means(x: np.ndarray, k: int, steps: int = 8) -> np.ndarray:
    """k-means from a fixed start; a mean that no row is nearest to stays where it was."""
    means = x[np.random.default_rng(0).permutation(len(x))[:k]].copy()
    for _ in range(steps):
        nearest = _nearest(x, means)
        count = np.bincount(nearest, minlength=len(means))
        sums = np.zeros_like(means)
        np.add.at(sums, nearest, x)
        means[count > 0] = sums[count > 0] / count[count > 0][:, None]
    return means
