"""Removing passages that occur more than once in the corpus, by fixed-block anchors.

A window of 35 words that starts in two places holds, in either place, a whole
block of 18 words whose number of words before it in its document is a multiple
of 18.  So the blocks at those fixed places are indexed, every run of 18 words of
every document probes them, and only windows around a hit can be repeated.  Those
are then compared as a whole; windows that are confirmed and overlap make up the
maximal repeated passages.

Documents are dealt into parts of a few megabytes.  Of each part, only hashes
travel: each distinct one once, packed in arrays by the bucket it belongs to.  A
passage that a third of all documents share is therefore one entry a part, not one
a document.  The text itself is shuffled once and read by all three steps.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from article_mart.llm.words import Words, small_slices

WINDOW_WORDS = 35
BLOCK_WORDS = (WINDOW_WORDS + 1) // 2
PART_BYTES = 8_000_000

# Anchor hashes travel in five bytes beside their bucket; a false hit only costs a comparison.
KEY_BITS = 40
MOST_BUCKETS = 2 ** (64 - KEY_BITS)
SECOND_BASE = 0xA0761D6478BD642F


def without_repeated_passages(docs: DataFrame, text: str = "text") -> DataFrame:
    """Find the words of each document that a repeated window covers, and the text without them.

    A window is 35 consecutive words of one document, compared exactly as written
    (letter case included, white space between the words not).  It is repeated if
    the same words also start anywhere else, in the same document too.  All its
    occurrences go, the first as well; windows are judged on the input, not on
    what is left.  A NULL text has no words, and repeated rows repeat each other.

    Returns one row per row of ``docs``: ``document`` (a struct of all its
    columns), ``n_words``, ``n_removed`` and ``kept_text`` (the other words, joined
    by one space).
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = size // PART_BYTES + 1
    buckets = min(parts, MOST_BUCKETS)
    dealt = docs.select(F.struct("*").alias("document"), F.pmod(F.xxhash64(text, *_keys(docs)), F.lit(parts)).alias("part"))
    by_part = dealt.groupBy("part")

    anchors = by_part.applyInArrow(
        lambda rows: _anchors(rows, text, buckets), "bucket long, part long, probes binary, blocks binary"
    )
    hits = anchors.groupBy("bucket").applyInArrow(_anchor_hits, "part long, bucket long, often binary, once binary")
    windows = by_part.cogroup(hits.groupBy("part")).applyInArrow(
        lambda rows, hits: _windows_at_hits(rows, hits, text, buckets), "bucket long, part long, single binary, several binary"
    )
    repeated = windows.groupBy("bucket").applyInArrow(_repeated_windows, "part long, repeated binary")
    result = T.StructType(
        [
            T.StructField("document", dealt.schema["document"].dataType),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            T.StructField("kept_text", T.StringType()),
        ]
    )
    return by_part.cogroup(repeated.groupBy("part")).applyInArrow(
        lambda rows, repeated: _cleaned(rows, repeated, text), result
    )


def remove_repeated_passages(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``.

    Texts without one stay exactly as they are; from others, the kept words are
    joined by one space.  A document of which nothing is left goes.
    """
    found = without_repeated_passages(docs, text)
    columns = [F.col("document")[c].alias(c) for c in docs.columns if c != text]
    cleaned = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("document")[text])
    return (
        found.where("n_removed = 0 OR n_removed < n_words")
        .select(*columns, cleaned.alias(text))
        .select(*docs.columns)
    )


def _keys(docs: DataFrame) -> list[str]:
    """Integer columns, which tell rows of the same text apart when they are dealt."""
    return [f.name for f in docs.schema if isinstance(f.dataType, (T.LongType, T.IntegerType))]


def _slices(rows: pa.Table, text: str):
    """Word arrays of a part's documents, a small slice at a time, with the texts."""
    documents = rows.column("document").combine_chunks()
    if isinstance(documents, pa.ChunkedArray):
        documents = pa.concat_arrays(documents.chunks)
    texts = documents.field(text)
    batch = pa.record_batch([texts.cast(pa.large_string()), documents], ["text", "document"])
    for some in small_slices(batch, "text"):
        yield some, Words(some.column("text"))


def _anchor_keys(words: Words, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every run of 18 words: its first word, whether it is a fixed block, its bucket and hash in one key."""
    first, hashed = words.windows(BLOCK_WORDS)
    fixed = (first - words.first_word[words.text[first]]) % BLOCK_WORDS == 0
    bucket = (hashed & np.uint64(MOST_BUCKETS - 1)) % np.uint64(buckets)
    return first, fixed, (bucket << np.uint64(KEY_BITS)) | (hashed >> np.uint64(64 - KEY_BITS))


def _anchors(rows: pa.Table, text: str, buckets: int) -> pa.Table:
    """A part's distinct runs of 18 words and its fixed blocks, by bucket."""
    part = rows.column("part")[0].as_py()
    probes, blocks = [], []
    for _, words in _slices(rows, text):
        _, fixed, keys = _anchor_keys(words, buckets)
        probes.append(keys[~fixed])
        blocks.append(keys[fixed])
    probes, blocks = np.unique(np.concatenate(probes)), np.sort(np.concatenate(blocks))
    used = np.union1d(probes >> np.uint64(KEY_BITS), blocks >> np.uint64(KEY_BITS))
    return pa.table(
        {
            "bucket": used.astype(np.int64),
            "part": np.full(len(used), part),
            "probes": pa.array(_packed_by_bucket(probes, used), pa.binary()),
            "blocks": pa.array(_packed_by_bucket(blocks, used), pa.binary()),
        }
    )


def _packed_by_bucket(keys: np.ndarray, used: np.ndarray) -> list[bytes]:
    low = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : KEY_BITS // 8]
    starts = np.searchsorted(keys, used << np.uint64(KEY_BITS))
    return [low[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(keys)])]


def _unpacked(packed: bytes) -> np.ndarray:
    low = np.frombuffer(packed, np.uint8).reshape(-1, KEY_BITS // 8)
    keys = np.zeros((len(low), 8), np.uint8)
    keys[:, : KEY_BITS // 8] = low
    return keys.view("<u8").reshape(-1)


def _packed(keys: np.ndarray) -> bytes:
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : KEY_BITS // 8].tobytes()


def _anchor_hits(rows: pa.Table) -> pa.Table:
    """For each part, which of its runs equal a fixed block: one that occurs often, or just once."""
    blocks = [_unpacked(x) for x in rows.column("blocks").to_pylist()]
    index, count = np.unique(np.concatenate(blocks), return_counts=True)
    often, once = [], []
    for probes, own in zip(rows.column("probes").to_pylist(), blocks):
        probes = np.concatenate([_unpacked(probes), own])
        at, found = _lookup(index, probes)
        several = found & (count[at] > 1) if len(index) else found
        often.append(_packed(np.unique(probes[several])))
        lone = found & ~several
        lone[len(probes) - len(own) :] = False  # a block does not repeat itself
        once.append(_packed(probes[lone]))
    return pa.table(
        {
            "part": rows.column("part"),
            "bucket": rows.column("bucket"),
            "often": pa.array(often, pa.binary()),
            "once": pa.array(once, pa.binary()),
        }
    )


def _lookup(index: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key would stand in the sorted ``index``, and whether it is there."""
    if not len(index):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(index, keys), len(index) - 1)
    return at, index[at] == keys


def _hit_keys(hits: pa.Table, column: str) -> np.ndarray:
    """A part's hits of all buckets as one sorted array of whole keys."""
    keys = [
        (np.uint64(bucket) << np.uint64(KEY_BITS)) | _unpacked(packed)
        for bucket, packed in zip(hits.column("bucket").to_pylist(), hits.column(column).to_pylist())
    ]
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *keys]))


def _windows_at_hits(rows: pa.Table, hits: pa.Table, text: str, buckets: int) -> pa.Table:
    """Hashes of a part's windows of 35 words around anchor hits, by bucket."""
    found: list[np.ndarray] = []
    if rows.num_rows:
        often, once = _hit_keys(hits, "often"), _hit_keys(hits, "once")
        for _, words in _slices(rows, text):
            first, fixed, keys = _anchor_keys(words, buckets)
            hit = _lookup(often, keys)[1] | (~fixed & _lookup(once, keys)[1])
            before = np.zeros(len(words) + 1, np.int64)
            before[first[hit] + 1] = 1
            before = np.cumsum(before)
            start, hashed = words.windows(WINDOW_WORDS)
            near = before[start + BLOCK_WORDS] > before[start]
            bucket = words.run_hash(start[near], WINDOW_WORDS, SECOND_BASE) % np.uint64(buckets)
            found.append(np.stack([bucket, hashed[near]]))
    bucket, hashed = np.concatenate([np.zeros((2, 0), np.uint64), *found], axis=1)
    order = np.lexsort((hashed, bucket))
    bucket, hashed = bucket[order], hashed[order]
    new = np.ones(len(hashed), bool)
    new[1:] = (hashed[1:] != hashed[:-1]) | (bucket[1:] != bucket[:-1])
    start = np.flatnonzero(new)
    several = np.diff(np.append(start, len(hashed))) > 1
    bucket, hashed = bucket[start], hashed[start]
    used, begins = np.unique(bucket, return_index=True)
    spans = list(zip(begins, [*begins[1:], len(hashed)]))
    return pa.table(
        {
            "bucket": used.astype(np.int64),
            "part": np.full(len(used), rows.column("part")[0].as_py() if rows.num_rows else 0),
            "single": pa.array([hashed[a:b][~several[a:b]].tobytes() for a, b in spans], pa.binary()),
            "several": pa.array([hashed[a:b][several[a:b]].tobytes() for a, b in spans], pa.binary()),
        }
    )


def _repeated_windows(rows: pa.Table) -> pa.Table:
    """For each part, which of its windows start in more than one place."""
    single, several = (
        [np.frombuffer(x, np.uint64) for x in rows.column(c).to_pylist()] for c in ("single", "several")
    )
    index, count = np.unique(np.concatenate([*single, *several, *several]), return_counts=True)
    index = index[count > 1]
    repeated = [np.concatenate([s[_lookup(index, s)[1]], m]).tobytes() for s, m in zip(single, several)]
    return pa.table({"part": rows.column("part"), "repeated": pa.array(repeated, pa.binary())})


def _cleaned(rows: pa.Table, repeated: pa.Table, text: str) -> pa.Table:
    """A part's documents without the words that a repeated window covers."""
    windows = [np.frombuffer(x, np.uint64) for x in repeated.column("repeated").to_pylist()]
    windows = np.sort(np.concatenate([np.zeros(0, np.uint64), *windows]))
    out = []
    for some, words in _slices(rows, text) if rows.num_rows else ():
        start, hashed = words.windows(WINDOW_WORDS)
        start = start[_lookup(windows, hashed)[1]]
        change = np.zeros(len(words) + 1, np.int64)
        change[start] += 1
        np.subtract.at(change, start + WINDOW_WORDS, 1)
        keep = np.cumsum(change)[:-1] == 0
        kept_before = np.concatenate([[0], np.cumsum(keep)])
        n_kept = np.diff(kept_before[words.first_word])
        kept = [
            b" ".join(compress((x or "").encode().split(), keep[a:b])).decode()
            for x, a, b in zip(some.column("text").to_pylist(), words.first_word, words.first_word[1:])
        ]
        out.append(
            pa.record_batch(
                [some.column("document"), pa.array(words.counts), pa.array(words.counts - n_kept), pa.array(kept, pa.string())],
                ["document", "n_words", "n_removed", "kept_text"],
            )
        )
    if not out:
        kind = rows.schema.field("document").type
        return pa.table([pa.array([], t) for t in (kind, pa.int64(), pa.int64(), pa.string())], ["document", "n_words", "n_removed", "kept_text"])
    return pa.Table.from_batches(out)
