"""Hard negatives: rows of another label that are near an anchor, but not as near as its positives.

Vectors are kept by column, one array for each dimension, in blocks that one task holds.
An anchor reads the columns in the order of its own largest components, as they
decide most of an inner product.  After each few columns, the smallest and largest
value that each unread column has in the block bound what is still to come.  A row whose
bounds leave every place that is still open drops out of the scan, so the later
columns are read for few rows.  What is left in the end has exact scores.

The scan runs twice: for the nearest rows of the anchor's label, whose scores set the
windows, and for the best rows of other labels in each window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Numbers in a block of vectors, and anchors that meet a block in one task.
BLOCK_NUMBERS = 1_000_000
ANCHOR_ROWS = 500

# Columns read between two looks at the bounds.
STEP = 4


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    from_percent: int = 30,
    to_percent: int = 90,
    scale: int = 256,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels in between.

    Components are rounded down to multiples of ``1 / scale`` and scores are whole-number
    inner products, so they are exact.  An anchor's positives are the ``positives``
    rows of its label with the highest scores.  A negative has another label and a
    score from ``from_percent`` to ``to_percent`` of the positive's.  Higher scores come
    first, then smaller ids.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a NULL id or label or a vector
    that is NULL or has a NULL or non-finite component take no part, nor do components so
    large that a score could pass 64 bits.  Vectors meet those of their own length only.
    Of rows that share an id, the one with the smallest label and vector counts.
    """
    known = _rounded(vectors, id, vector, label, scale)
    asked = _rounded(anchors, id, vector, label, scale)
    size = known.agg(F.sum(F.size("v"))).first()[0] or 0
    blocks = size // BLOCK_NUMBERS + 1
    parts = asked.count() // ANCHOR_ROWS + 1
    # Every part of the anchors meets every block; neither side of a task grows with the tables.
    placed = known.select(
        F.pmod(F.xxhash64("vec"), F.lit(blocks)).cast("int").alias("block"),  # of the same type on both sides
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
        F.size("v").alias("width"),
        "vec",
        "label",
        "v",
    ).groupBy("block", "part", "width")

    def met(rows: DataFrame):
        return rows.select(
            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
            F.pmod(F.xxhash64("vec"), F.lit(parts)).cast("int").alias("part"),
            F.size("v").alias("width"),
            *rows.columns,
        ).groupBy("block", "part", "width")

    near = placed.cogroup(met(asked)).applyInArrow(
        lambda block, asked: _nearest_of_label(block, asked, positives), "anchor_id long, positive_id long, score long"
    )
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    near = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    windows = near.groupBy(F.col("anchor_id").alias("vec")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "positive_id", "score"))).alias("positives")
    )
    found = placed.cogroup(met(asked.join(windows, "vec"))).applyInArrow(
        lambda block, asked: _nearest_in_windows(block, asked, negatives, from_percent, to_percent),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )


def _rounded(rows: DataFrame, id: str, vector: str, label: str, scale: int) -> DataFrame:
    """One row for each id that takes part, with its vector in whole numbers."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    rows = rows.where(_finite(vector) & F.col(id).isNotNull() & F.col(label).isNotNull())
    # The largest component decides whether a sum of products can pass 64 bits.
    largest = F.array_max(F.transform(vector, lambda x: F.abs(x.cast("double") * scale) + 1))
    rows = rows.where(largest * largest * F.size(vector) < 2.0**62)
    row = F.struct(F.col(label).alias("label"), whole.alias("v"))
    return rows.groupBy(F.col(id).cast("long").alias("vec")).agg(F.min(row).alias("row")).select("vec", "row.*")


def _finite(vector: str):
    """Whether a vector has components, all of them finite numbers."""
    wrong = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, wrong)


def _columns(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and the vectors, one row for each dimension."""
    v = rows.column("v").combine_chunks()
    v = pa.concat_arrays(v.chunks) if isinstance(v, pa.ChunkedArray) else v
    matrix = v.flatten().to_numpy().reshape(rows.num_rows, -1)
    return rows.column("vec").to_numpy(), rows.column("label").to_numpy(), np.ascontiguousarray(matrix.T)


class Scan:
    """Inner products of one anchor with the rows of a block, read column by column."""

    def __init__(self, columns: np.ndarray, low: np.ndarray, high: np.ndarray, anchor: np.ndarray, rows: np.ndarray):
        self.columns, self.anchor, self.rows = columns, anchor, rows
        self.order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * low, anchor * high])[:, self.order]
        # What the columns from each one on can add, at least and at most.
        self.least = np.append(np.cumsum(ends.min(axis=0)[::-1])[::-1], 0)
        self.most = np.append(np.cumsum(ends.max(axis=0)[::-1])[::-1], 0)
        self.score = np.zeros(len(rows), np.int64)

    def run(self, possible) -> tuple[np.ndarray, np.ndarray]:
        """Rows left after all columns and their scores; ``possible`` says from the bounds of each row whether it stays."""
        for read in range(0, len(self.order), STEP):
            for d in self.order[read : read + STEP]:
                column = self.columns[d]
                self.score += self.anchor[d] * (column if len(self.rows) == len(column) else column[self.rows])
            done = min(read + STEP, len(self.order))
            stays = possible(self.score + self.least[done], self.score + self.most[done])
            if not stays.all():
                self.rows, self.score = self.rows[stays], self.score[stays]
        return self.rows, self.score


def _nth_largest(values: np.ndarray, n: int) -> int | float:
    """The n-th largest value, or less than any if there are fewer."""
    return np.partition(values, len(values) - n)[len(values) - n] if len(values) >= n else -np.inf


def _best(score: np.ndarray, id: np.ndarray, n: int) -> np.ndarray:
    """Places of the n highest scores, ties by smaller id."""
    return np.lexsort((id, -score))[:n]


def _scans(block: pa.Table, asked: pa.Table, same_label: bool):
    """For each anchor its place in ``asked``, the ids of the block, and a scan of the rows with its label or another."""
    if not block.num_rows or not asked.num_rows:
        return
    ids, labels, columns = _columns(block)
    low, high = columns.min(axis=1), columns.max(axis=1)
    asked_ids, asked_labels, anchors = _columns(asked)
    for i, anchor in enumerate(anchors.T):
        rows = np.flatnonzero(((labels == asked_labels[i]) == same_label) & (ids != asked_ids[i]))
        yield i, ids, Scan(columns, low, high, anchor, rows)


def _nearest_of_label(block: pa.Table, asked: pa.Table, n: int) -> pa.Table:
    """The best rows of a block that have the anchor's label."""
    out = [np.zeros((3, 0), np.int64)]
    for i, ids, scan in _scans(block, asked, True):
        rows, score = scan.run(lambda least, most: most >= _nth_largest(least, n))
        best = _best(score, ids[rows], n)
        anchor = np.full(len(best), asked.column("vec")[i].as_py())
        out.append(np.stack([anchor, ids[rows[best]], score[best]]))
    return pa.table(list(np.concatenate(out, axis=1)), ["anchor_id", "positive_id", "score"])


def _nearest_in_windows(block: pa.Table, asked: pa.Table, n: int, from_percent: int, to_percent: int) -> pa.Table:
    """The best rows of a block with another label in the window that each positive sets."""
    out = [np.zeros((5, 0), np.int64)]
    for i, ids, scan in _scans(block, asked, False):
        positives = asked.column("positives")[i].as_py()
        # Whole scores from the first number to the second are in the window.
        windows = {p["score"]: (-(-from_percent * p["score"] // 100), to_percent * p["score"] // 100) for p in positives}
        open_windows = [w for w in windows.values() if w[0] <= w[1]]

        def possible(least, most):
            stays = np.zeros(len(least), bool)
            for first, last in open_windows:
                sure = least[(least >= first) & (most <= last)]
                stays |= (most >= max(first, _nth_largest(sure, n))) & (least <= last)
            return stays

        if not open_windows:
            continue
        rows, score = scan.run(possible)
        for p in positives:
            first, last = windows[p["score"]]
            inside = np.flatnonzero((score >= first) & (score <= last))
            best = inside[_best(score[inside], ids[rows[inside]], n)]
            same = [np.full(len(best), x) for x in (asked.column("vec")[i].as_py(), p["positive_id"], p["score"])]
            out.append(np.stack([*same, ids[rows[best]], score[best]]))
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    return pa.table(list(np.concatenate(out, axis=1)), names)
