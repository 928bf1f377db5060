"""Nearest neighbours by inner product, over a robust-pruned graph in each shard.

The vectors are dealt into shards.  In each, a directed graph is grown: a greedy
search from a fixed start proposes neighbours for every new vector, and of those an
edge stays only if no kept neighbour is much nearer to its end than the new vector
is, which leaves short and long edges in all directions.  A query runs a beam search
in every shard, and the best of all shards are its answer.

Searches go by distance.  An inner product becomes one by an added component that
brings all vectors of a shard to the length of its longest: the largest product is then
the smallest distance.  Beside a far longer vector the others would all look alike, so
a shard holds vectors of similar length only.  Equal vectors are one node, so copies neither crowd the graph nor
the beam.  Results carry the exact inner product of the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from article_mart.llm.vector_duplicates import usable
from article_mart.session import stored

SHARD_VECTORS = 5000
DEGREE = 32
BUILD_BEAM = 48
SEARCH_BEAM = 64

# An edge to b goes if a kept neighbour is this much nearer to b than the node itself (squared distances).
RELAXED = 1.44

# Queries that run side by side against a shard in one task.
QUERY_ROWS = 2000


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """For each of ``queries``, the ``k`` rows of ``vectors`` with the largest inner product.

    Rows with the query's own id are left out.  Returns ``query_id``, ``rank`` (from
    1), ``id`` and ``score`` (the inner product, in double precision), nearest first
    and ties by smaller id; a query gets all candidates if there are fewer than ``k``.
    Vectors that cannot be compared (see ``usable``) and rows without an id take no
    part, and vectors meet only those of their own length.  A repeated row is a
    candidate once, and a repeated query is answered once.
    """
    known = _distinct(vectors, id, vector)
    asked = _distinct(queries, id, vector)
    # Of equal vectors only the first k + 1 ids can be in an answer, one of them being the query's own.
    copies = Window.partitionBy("same").orderBy("vec")
    known = known.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    nodes = stored(
        known.groupBy("same").agg(F.sort_array(F.collect_list("vec")).alias("ids"), F.first("v").alias("v")),
        "graph-nodes",
    )
    nodes = nodes.withColumn("scale", _scale("v"))
    places, shards = [], 0
    for scale, count in nodes.groupBy("scale").count().orderBy("scale").collect():
        places.append((scale, shards, count // SHARD_VECTORS + 1))
        shards += places[-1][2]
    if not places:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {id} long, score double")
    places = vectors.sparkSession.createDataFrame(places, "scale long, first int, shards int")
    parts = asked.count() // QUERY_ROWS + 1
    placed = nodes.join(F.broadcast(places), "scale").select(
        (F.col("first") + F.pmod(F.xxhash64("same"), "shards")).cast("int").alias("shard"),
        F.size("v").alias("width"),
        "ids",
        "v",
    )
    placed = placed.repartition(shards, "shard", "width")  # a shard is small to read but long to work on
    graphs = stored(placed.groupBy("shard", "width").applyInArrow(_graph, _graph_kind(placed)), "graph")
    # Every part of the queries meets every shard; neither side of a task grows with the tables.
    everywhere = asked.select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.size("v").alias("width"),
        F.pmod(F.xxhash64("vec"), F.lit(parts)).cast("int").alias("part"),
        "vec",
        "v",
    )
    graphs = graphs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    keys = ["shard", "width", "part"]
    found = (
        graphs.groupBy(*keys)
        .cogroup(everywhere.groupBy(*keys))
        .applyInArrow(_searched(k), "query_id long, vec long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("vec").alias(id), "score")
    )


def _distinct(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    rows = vectors.where(usable(vector) & F.col(id).isNotNull())
    rows = rows.select(F.col(id).cast("long").alias("vec"), F.col(vector).alias("v"))
    return rows.withColumn("same", F.sha2(F.to_json(F.struct("v")), 256)).dropDuplicates(["vec", "same"])


def _scale(vector: str):
    """The same number for vectors whose lengths differ by less than a factor of four; 0 from 1/2 to 2."""
    length = F.aggregate(vector, F.lit(0.0), lambda s, x: F.hypot(s, x.cast("double")))
    return F.floor(F.log2(length) / 2 + 0.5)


def _graph_kind(placed: DataFrame) -> str:
    v = placed.schema["v"].dataType.simpleString()
    return f"shard int, width int, node int, ids array<bigint>, v {v}, edges array<int>"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _levelled(x: np.ndarray) -> np.ndarray:
    """Vectors of a shard with the added component, scaled to length 1."""
    x = x / np.abs(x).max()
    squares = (x * x).sum(axis=1)
    longest = squares.max()
    return (np.column_stack([x, np.sqrt(longest - squares)]) / np.sqrt(longest)).astype(np.float32)


def _graph(nodes: pa.Table) -> pa.Table:
    """Neighbours of every node of one shard."""
    edges = build_graph(_levelled(_matrix(nodes.column("v"))))
    kept = [row[row >= 0] for row in edges]
    return pa.table(
        {
            "shard": nodes.column("shard"),
            "width": nodes.column("width"),
            "node": pa.array(np.arange(len(edges), dtype=np.int32)),
            "ids": nodes.column("ids"),
            "v": nodes.column("v"),
            "edges": pa.array(kept, pa.list_(pa.int32())),
        }
    )


def build_graph(points: np.ndarray) -> np.ndarray:
    """Edges of each point, filled up with -1: points join in growing batches that search the graph so far."""
    n = len(points)
    edges = np.full((n, DEGREE), -1, np.int32)
    order = np.random.default_rng(0).permutation(n)
    done = 1
    while done < n:
        new = order[done : min(n, 2 * done, done + 500)]
        near, distance = beam_search(points, edges, order[:1], points[new], BUILD_BEAM)
        edges[new] = pruned(points, new, near, distance)
        # The way back: each neighbour takes the new point in and is pruned anew.
        source = np.repeat(new, DEGREE)
        target = edges[new].reshape(-1)
        source, target = source[target >= 0], target[target >= 0]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        ends, start, count = np.unique(target, return_index=True, return_counts=True)
        offers = np.full((len(ends), count.max()), -1, np.int32)
        offers[np.repeat(np.arange(len(ends)), count), np.arange(len(target)) - np.repeat(start, count)] = source
        offers = np.column_stack([edges[ends], offers])
        edges[ends] = pruned(points, ends, offers, _distances(points, points[ends], offers))
        done += len(new)
    return edges


def pruned(points: np.ndarray, at: np.ndarray, near: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """At most DEGREE of the points ``near`` each point ``at``, none of them much nearer to a closer one."""
    near = np.where(near == at[:, None], -1, near)
    distance = np.where(near < 0, np.inf, distance).astype(np.float32)
    kept = np.full((len(at), DEGREE), -1, np.int32)
    rows = np.arange(len(at))
    for slot in range(DEGREE):
        best = distance.argmin(axis=1)
        open_rows = np.isfinite(distance[rows, best])
        if not open_rows.any():
            break
        chosen = near[rows, best]
        kept[open_rows, slot] = chosen[open_rows]
        between = _distances(points, points[chosen], near)
        distance[(RELAXED * between <= distance) | (near == chosen[:, None])] = np.inf
    return kept


def beam_search(
    points: np.ndarray, edges: np.ndarray, start: np.ndarray, queries: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest points that a greedy walk finds for each query, nearest first, -1 where there are fewer."""
    q = len(queries)
    near = np.full((q, beam), -1, np.int32)
    near[:, 0] = start[0]
    distance = np.full((q, beam), np.inf, np.float32)
    distance[:, 0] = _distances(points, queries, near[:, :1])[:, 0]
    opened = np.zeros((q, beam), bool)
    seen = np.zeros((q, len(points)), bool)
    seen[:, start[0]] = True
    active = np.arange(q)
    while len(active):
        waiting = np.where(opened[active] | (near[active] < 0), np.inf, distance[active])
        best = waiting.argmin(axis=1)
        more = np.isfinite(waiting[np.arange(len(active)), best])
        active, best = active[more], best[more]
        if not len(active):
            break
        opened[active, best] = True
        next_ = edges[near[active, best]]
        next_ = np.where((next_ < 0) | seen[active[:, None], next_], -1, next_)
        row, column = np.nonzero(next_ >= 0)
        seen[active[row], next_[row, column]] = True
        all_near = np.column_stack([near[active], next_])
        all_distance = np.column_stack([distance[active], _distances(points, queries[active], next_)])
        all_opened = np.column_stack([opened[active], np.zeros(next_.shape, bool)])
        order = np.argpartition(all_distance, beam - 1, axis=1)[:, :beam]
        near[active] = np.take_along_axis(all_near, order, 1)
        distance[active] = np.take_along_axis(all_distance, order, 1)
        opened[active] = np.take_along_axis(all_opened, order, 1)
    order = np.argsort(distance, axis=1)
    return np.take_along_axis(near, order, 1), np.take_along_axis(distance, order, 1)


def _distances(points: np.ndarray, x: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``x`` to its points ``near``; all have length 1."""
    found = 2 - 2 * np.matmul(points[near], x[:, :, None])[:, :, 0]
    return np.where(near < 0, np.inf, np.maximum(found, 0)).astype(np.float32)


def _searched(k: int):
    """The best of one shard for every query."""

    def searched(graph: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if graph.num_rows and queries.num_rows:
            node = graph.column("node").to_numpy()
            graph = graph.take(pa.array(np.argsort(node)))
            vectors = _matrix(graph.column("v"))
            ids = graph.column("ids").to_pylist()
            edges = np.full((len(ids), DEGREE), -1, np.int32)
            for i, row in enumerate(graph.column("edges").to_pylist()):
                edges[i, : len(row)] = row
            points = _levelled(vectors)
            start = np.random.default_rng(0).permutation(len(ids))[:1]
            beam = max(SEARCH_BEAM, 2 * k)
            asked, asking = queries.column("vec").to_numpy(), _matrix(queries.column("v"))
            for first in range(0, len(asked), 500):
                some = asking[first : first + 500]
                unit = some / np.abs(some).max(axis=1, keepdims=True)  # else squares may overflow
                unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
                unit = np.column_stack([unit, np.zeros(len(some))]).astype(np.float32)
                if len(points) <= beam:  # few enough to look at all
                    near = np.tile(np.arange(len(points)), (len(some), 1))
                else:
                    near, _ = beam_search(points, edges, start, unit, beam)
                for query, x, row in zip(asked[first : first + 500], some, near):
                    row = row[row >= 0]
                    scores = vectors[row] @ x
                    best = sorted((-s, i) for s, r in zip(scores, row) for i in ids[r] if i != query)[:k]
                    out += [(query, i, -s) for s, i in best]
        columns = list(zip(*out)) or [[], [], []]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], ["query_id", "vec", "score"])

    return searched
