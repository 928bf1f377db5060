"""Dealing documents into parts of a few megabytes, and sorted arrays of hashes to look keys up in.

A part is what one task holds in memory at once.  Parts exchange packed arrays of
hashes by bucket, so that what is common to many documents travels once a part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def dealt_documents(docs: DataFrame, text: str, part_bytes: int) -> tuple[DataFrame, int]:
    """Rows of ``docs`` as a struct ``document`` with the number of their ``part``, and how many parts there are.

    Copies of a text that differ in any whole-number column go to different parts, so
    no part grows with the number of copies.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = size // part_bytes + 1
    numbers = [F.col(f"`{f.name}`") for f in docs.schema if isinstance(f.dataType, (T.LongType, T.IntegerType))]
    part = F.pmod(F.xxhash64(F.col(f"`{text}`"), *numbers), F.lit(parts))
    return docs.select(F.struct("*").alias("document"), part.alias("part")), parts


def documents_of(rows: pa.Table) -> pa.StructArray:
    """The documents of a part."""
    documents = rows.column("document").combine_chunks()
    return pa.concat_arrays(documents.chunks) if isinstance(documents, pa.ChunkedArray) else documents


def looked_up(index: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key would stand in the sorted ``index``, and whether it is there."""
    if not len(index):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(index, keys), len(index) - 1)
    return at, index[at] == keys


def unpacked(column: pa.ChunkedArray, kind) -> list[np.ndarray]:
    """The arrays of numbers that a binary column holds."""
    return [np.frombuffer(packed, kind) for packed in column.to_pylist()]


def joined(arrays, kind) -> np.ndarray:
    """One array of all, of type ``kind`` even if there are none."""
    return np.concatenate([np.zeros(0, kind), *arrays])


def spread(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``first`` and have ``length`` members, one range after another."""
    before = np.cumsum(length) - length
    return np.repeat(first - before, length) + np.arange(int(length.sum()))
