"""Removing text that an earlier document already holds, byte for byte, by a suffix array.

Suffixes are sorted to a depth of 50 bytes only.  They first fall into buckets by
their first eight bytes.  A bucket with several members is then refined by sorting
them on the buckets of the suffixes that begin a few bytes later, which are known
already: that takes the depth from 8 to 16, 32 and 50 without reading text again, and
each refinement uses the buckets that the one before has updated.  Suffixes that
share a bucket in the end begin with the same 50 bytes.

To spread this over tasks, every string of 50 bytes belongs to the smallest hash
among its runs of 20 bytes.  Neighbouring strings mostly have the same one, so they
travel together as one stretch of text, and equal strings meet in one task wherever
they stand.  Only hashes that several documents have make their stretches travel,
and of equal stretches in one part of the corpus, one travels for all.  A phrase that
stands in very many different surroundings would still bring them all to one task, so
stretches around a very common hash are cut into single strings of 50 bytes, each of
which is dealt by its own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from article_mart.llm.parts import dealt_documents, documents_of, joined, looked_up, spread, unpacked
from article_mart.llm.words import mixed, text_bytes

COPY_BYTES = 50
GRAM_BYTES = 20
PART_BYTES = 8_000_000
FIRST_DEPTH = 8

# Stretches around one hash that may meet in a task: about as much text as a part has.
COMMON_STRETCHES = 100_000

# Bytes of text hashed at once; hashes take eight times as much.
SLICE = 1 << 17

# A document without an id comes after all others.
LAST = np.iinfo(np.int64).max

_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def without_copied_text(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Find the bytes of each document that repeat text of a document with a smaller id.

    A byte goes if a string of 50 bytes of its own document covers it that also starts
    in a document with a smaller ``id``.  Strings are compared as UTF-8 bytes, never
    reach over the end of a document and are judged on the input, not on what is left.
    The document with the smallest id keeps what it shares, and repetitions within one
    document stay.  A NULL text has no bytes; a NULL id counts as larger than all
    others; documents that share an id do not take text from each other.

    Returns one row per row of ``docs``: ``document`` (a struct of all its columns),
    ``n_bytes``, ``n_removed``, ``removed`` (the longest removed runs, as byte offsets
    with exclusive ends) and ``kept`` (the other bytes; a character may be cut).
    """
    dealt, buckets = dealt_documents(docs, text, PART_BYTES)
    by_part = dealt.groupBy("part")
    seen = by_part.applyInArrow(
        lambda rows: _hashes(rows, text, id, buckets),
        "bucket long, part long, single binary, several binary, stretches binary",
    )
    most = COMMON_STRETCHES
    shared = seen.groupBy("bucket").applyInArrow(
        lambda rows: _shared_hashes(rows, most), "part long, bucket long, keys binary, common binary"
    )
    stretches = by_part.cogroup(shared.groupBy("part")).applyInArrow(
        lambda rows, shared: _stretches(rows, shared, text, id, buckets),
        "bucket long, part long, lengths binary, ids binary, text binary",
    )
    copied = stretches.groupBy("bucket").applyInArrow(_copied_strings, "part long, bucket long, copied binary")
    # Both replies go to the part in one table, as the second one refers to the first.
    replies = shared.unionByName(copied, allowMissingColumns=True)
    result = T.StructType(
        [
            T.StructField("document", dealt.schema["document"].dataType),
            T.StructField("n_bytes", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            T.StructField("removed", _SPANS),
            T.StructField("kept", T.BinaryType()),
        ]
    )
    return by_part.cogroup(replies.groupBy("part")).applyInArrow(
        lambda rows, replies: _cleaned(rows, replies, text, id, buckets), result
    )


def _eights(data: np.ndarray, kind: str = "<u8") -> np.ndarray:
    """A view of the eight bytes from every place on as one number."""
    return np.ndarray((max(0, len(data) - 7),), kind, np.ascontiguousarray(data), 0, (1,))


def _loaded(data: np.ndarray, kind: str = "<u8") -> np.ndarray:
    """The eight bytes from every place on as one number."""
    return _eights(data, kind).astype(np.uint64)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 20 bytes from every place on."""
    eight = _loaded(data)
    n = len(data) - GRAM_BYTES + 1
    hashed = eight[:n] * np.uint64(0x9E3779B97F4A7C15)
    hashed ^= eight[8 : 8 + n] * np.uint64(0xC2B2AE3D27D4EB4F)
    hashed = (hashed ^ (hashed >> np.uint64(29))) + eight[12 : 12 + n] * np.uint64(0x165667B19E3779F9)
    return mixed(hashed)


def _string_hashes(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of the 50 bytes from each of the places ``first`` on."""
    eight, hashed = _eights(data), np.zeros(len(first), np.uint64)
    for place in [*range(0, COPY_BYTES - 8, 8), COPY_BYTES - 8]:
        hashed = mixed((hashed ^ eight[first + place]) + np.uint64(0x9E3779B97F4A7C15))
    return hashed


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each run of ``width`` values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


class _Part:
    """Text of a part's documents, cut into runs of neighbouring strings of 50 bytes with the same smallest hash.

    Stretches are told apart by their order, and a part's rows arrive in another order
    each time it is read, so documents are put in order by id and text.
    """

    def __init__(self, rows: pa.Table, text: str, id: str, buckets: int):
        documents = documents_of(rows)
        keys = pa.table({"id": documents.field(id), "text": documents.field(text)})
        self.documents = documents.take(pc.sort_indices(keys, [("id", "ascending"), ("text", "ascending")]))
        self.data, self.starts = text_bytes(self.documents.field(text))
        ids = self.documents.field(id).cast(pa.int64())
        self.ids = np.array(ids.fill_null(LAST), np.int64)
        found = list(self._runs()) or [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        self.first, self.strings, hashed = (np.concatenate(column) for column in zip(*found))
        self.document = np.searchsorted(self.starts, self.first, "right") - 1
        self.buckets = buckets
        self.key = self._keys(hashed)

    def _keys(self, hashed: np.ndarray) -> np.ndarray:
        """Bucket and half of each hash, which tells keys of a bucket apart; a false match only costs a comparison."""
        bucket = (hashed & np.uint64(0xFFFFFFFF)) % np.uint64(self.buckets)
        return (bucket << np.uint64(32)) | (hashed >> np.uint64(32))

    def _runs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """First string of each run, the number of its strings, and their smallest hash."""
        ends = self.starts[1:]
        # Runs end with their document; the last 49 places of one begin no string.
        edges = np.sort(np.concatenate([self.starts, ends - COPY_BYTES + 1]))
        for begin in range(0, len(self.data) - COPY_BYTES + 1, SLICE):
            data = self.data[begin : begin + SLICE + COPY_BYTES - 1]
            smallest = _smallest(_gram_hashes(data), COPY_BYTES - GRAM_BYTES + 1)
            new = np.ones(len(smallest) + 1, bool)
            new[1:-1] = smallest[1:] != smallest[:-1]
            a, b = np.searchsorted(edges, [begin, begin + len(smallest)])
            new[edges[a:b] - begin] = True
            first = np.flatnonzero(new)
            first, strings = first[:-1], np.diff(first)
            place = first + begin
            document = np.searchsorted(self.starts, place, "right") - 1
            whole = place + COPY_BYTES <= ends[document]
            yield place[whole], strings[whole], smallest[first[whole]]

    def shared(self, replies: pa.Table) -> np.ndarray:
        """Runs whose hash several documents have, those of a bucket together; common ones are cut into single strings."""
        found = np.flatnonzero(looked_up(_keys_of(replies, "keys"), self.key)[1])
        common = looked_up(_keys_of(replies, "common"), self.key[found])[1]
        if common.any():
            found, cut = found[~common], found[common]
            strings = self.strings[cut]
            first = spread(self.first[cut], strings)
            found = np.concatenate([found, len(self.first) + np.arange(len(first))])
            self.first = np.concatenate([self.first, first])
            self.strings = np.concatenate([self.strings, np.ones(len(first), np.int64)])
            self.document = np.concatenate([self.document, np.repeat(self.document[cut], strings)])
            self.key = np.concatenate([self.key, self._keys(_string_hashes(self.data, first))])
        return found[np.argsort(self.key[found] >> np.uint64(32), kind="stable")]

    def stretches(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number the distinct texts of runs: the number of each run, a run of each text, and its smallest id."""
        length = self.strings[runs] + COPY_BYTES - 1
        number, _ = _distinct(length, self.data[spread(self.first[runs], length)])
        ids = self.ids[self.document[runs]]
        order = np.lexsort((ids, number))
        one = order[np.flatnonzero(np.diff(number[order], prepend=-1))]
        return number, runs[one], ids[one]


def _distinct(length: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Number texts given as one array by first appearance; returns the numbers and the distinct texts."""
    offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int64)
    texts = pa.Array.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    coded = texts.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def _keys_of(replies: pa.Table, column: str) -> np.ndarray:
    """The hashes that a column holds for all buckets as one sorted array of whole keys."""
    columns = zip(replies.column("bucket").to_pylist(), replies.column(column).to_pylist())
    keys = [(np.uint64(b) << np.uint64(32)) | np.frombuffer(k, np.uint32) for b, k in columns if k is not None]
    return np.sort(joined(keys, np.uint64))


def _hashes(rows: pa.Table, text: str, id: str, buckets: int) -> pa.Table:
    """Hashes that one document of the part has, and those that several have and how often, by bucket."""
    part = _Part(rows, text, id, buckets)
    order = np.argsort(part.key)
    key, document = part.key[order], part.document[order]
    first = np.flatnonzero(np.diff(key, prepend=~key[:1]))
    several = np.zeros(0, bool)
    if len(first):
        several = np.minimum.reduceat(document, first) != np.maximum.reduceat(document, first)
    times = np.diff(np.append(first, len(key))).astype(np.uint32)
    key = key[first]
    used, begin = np.unique(key >> np.uint64(32), return_index=True)
    low, end = key.astype(np.uint32), [*begin[1:], len(key)]
    return pa.table(
        {
            "bucket": used.astype(np.int64),
            "part": np.full(len(used), rows.column("part")[0].as_py()),
            "single": pa.array([low[a:b][~several[a:b]].tobytes() for a, b in zip(begin, end)], pa.binary()),
            "several": pa.array([low[a:b][several[a:b]].tobytes() for a, b in zip(begin, end)], pa.binary()),
            "stretches": pa.array([times[a:b][several[a:b]].tobytes() for a, b in zip(begin, end)], pa.binary()),
        }
    )


def _shared_hashes(rows: pa.Table, most: int) -> pa.Table:
    """For each part, which of its hashes more than one document has, and which have more than ``most`` stretches."""
    single, several = unpacked(rows.column("single"), np.uint32), unpacked(rows.column("several"), np.uint32)
    index, count = np.unique(np.concatenate([*single, *several, *several]), return_counts=True)
    index, count = index[count > 1], count[count > 1]
    # Hashes that several documents of a part have were counted as two stretches.
    stretches = np.concatenate(unpacked(rows.column("stretches"), np.uint32)).astype(np.int64)
    np.add.at(count, np.searchsorted(index, np.concatenate(several)), stretches - 2)
    keys = [np.concatenate([s[looked_up(index, s)[1]], m]) for s, m in zip(single, several)]
    common = [own[looked_up(index[count > most], own)[1]] for own in keys]
    return pa.table(
        {
            "part": rows.column("part"),
            "bucket": rows.column("bucket"),
            "keys": pa.array([k.tobytes() for k in keys], pa.binary()),
            "common": pa.array([k.tobytes() for k in common], pa.binary()),
        }
    )


def _stretches(rows: pa.Table, shared: pa.Table, text: str, id: str, buckets: int) -> pa.Table:
    """Distinct stretches of the part around shared hashes, each with the smallest id that has it, by bucket."""
    out: dict[str, list] = {name: [] for name in ("bucket", "part", "lengths", "ids", "text")}
    if rows.num_rows and shared.num_rows:
        part = _Part(rows, text, id, buckets)
        _, one, ids = part.stretches(part.shared(shared))
        bucket = part.key[one] >> np.uint64(32)
        begin = np.flatnonzero(np.diff(bucket.astype(np.int64), prepend=-1))
        for a, b in zip(begin, [*begin[1:], len(one)]):
            length = part.strings[one[a:b]] + COPY_BYTES - 1
            out["bucket"].append(int(bucket[a]))
            out["part"].append(rows.column("part")[0].as_py())
            out["lengths"].append(length.astype(np.uint32).tobytes())
            out["ids"].append(ids[a:b].tobytes())
            out["text"].append(part.data[spread(part.first[one[a:b]], length)].tobytes())
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
    return pa.table([pa.array(column, kind) for column, kind in zip(out.values(), kinds)], list(out))


def equal_beginnings(data: np.ndarray, ends: np.ndarray, depth: int = COPY_BYTES) -> np.ndarray:
    """Number the suffixes of texts so that equal numbers mean the same first ``depth`` bytes.

    ``ends`` gives for every byte of ``data`` where its text ends.  Numbers of suffixes
    that are shorter than ``depth`` mean nothing.
    """
    bucket = np.zeros(len(data), np.int64)
    at = np.flatnonzero(np.arange(len(data)) + FIRST_DEPTH <= ends)
    key = _loaded(data, ">u8")[at]
    order = np.argsort(key)
    at, key = at[order], key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else at
    # A bucket's number is the place of its first member in the sorted order of all suffixes.
    size = np.diff(np.append(first, len(at)))
    bucket[at] = np.repeat(first, size)
    at = at[np.repeat(size > 1, size)]
    known = FIRST_DEPTH
    while known < depth:
        later = min(known, depth - known)
        known += later
        at = at[at + known <= ends[at]]
        if not len(at):
            break
        key = (bucket[at].astype(np.uint64) << np.uint64(32)) | bucket[at + later].astype(np.uint64)
        order = np.argsort(key)
        at, key = at[order], key[order]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        old = key >> np.uint64(32)
        first = np.flatnonzero(new)
        whole = np.flatnonzero(np.concatenate([[True], old[1:] != old[:-1]]))
        within = first - whole[np.searchsorted(whole, first, "right") - 1]
        size = np.diff(np.append(first, len(at)))
        bucket[at] = np.repeat(old[first].astype(np.int64) + within, size)
        at = at[np.repeat(size > 1, size)]
    return bucket


def _copied_strings(rows: pa.Table) -> pa.Table:
    """For each part, which strings of its stretches a document with a smaller id has too, as bits."""
    lengths, ids = unpacked(rows.column("lengths"), np.uint32), unpacked(rows.column("ids"), np.int64)
    data = np.concatenate(unpacked(rows.column("text"), np.uint8))
    length = np.concatenate(lengths).astype(np.int64)
    number, texts = _distinct(length, data)
    del data
    smallest = np.full(len(texts), LAST)
    np.minimum.at(smallest, number, np.concatenate(ids))
    _, starts, data = texts.buffers()
    starts, data = np.frombuffer(starts, np.int64)[: len(texts) + 1], np.frombuffer(data, np.uint8)
    size = np.diff(starts)
    bucket = equal_beginnings(data, np.repeat(starts[1:], size))
    strings = size - COPY_BYTES + 1
    bucket = bucket[spread(starts[:-1], strings)]
    first_id = np.full(len(data), LAST)
    np.minimum.at(first_id, bucket, np.repeat(smallest, strings))
    first_id = first_id[bucket]
    begin = np.cumsum(strings) - strings
    copied, done = [], 0
    for own in ids:
        mine = number[done : done + len(own)]
        done += len(own)
        earlier = first_id[spread(begin[mine], strings[mine])] < np.repeat(own, strings[mine])
        copied.append(np.packbits(earlier).tobytes())
    return pa.table({"part": rows.column("part"), "bucket": rows.column("bucket"), "copied": pa.array(copied, pa.binary())})


def _cleaned(rows: pa.Table, replies: pa.Table, text: str, id: str, buckets: int) -> pa.Table:
    """A part's documents without the bytes that a copied string covers."""
    names = ["document", "n_bytes", "n_removed", "removed", "kept"]
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    if not rows.num_rows:
        kinds = (rows.schema.field("document").type, pa.int64(), pa.int64(), pa.list_(span), pa.binary())
        return pa.table([pa.array([], kind) for kind in kinds], names)
    part = _Part(rows, text, id, buckets)
    change = np.zeros(len(part.data) + 1, np.int32)
    runs = part.shared(replies)
    if len(runs):
        number, one, ids = part.stretches(runs)
        # Documents that have a stretch, but not as the first of the part, lose it whole.
        other = part.ids[part.document[runs]] > ids[number]
        first, strings = part.first[runs], part.strings[runs]
        change[first[other]] += 1
        change[first[other] + strings[other] + COPY_BYTES - 1] -= 1
        bits = zip(replies.column("bucket").to_pylist(), replies.column("copied").to_pylist())
        bits = {bucket: copied for bucket, copied in bits if copied is not None}
        bucket = (part.key[one] >> np.uint64(32)).astype(np.int64)
        edges = np.flatnonzero(np.diff(bucket, prepend=-1))
        count = part.strings[one]
        copied = np.concatenate(
            [
                np.unpackbits(np.frombuffer(bits[int(bucket[a])], np.uint8), count=int(count[a:b].sum()))
                for a, b in zip(edges, [*edges[1:], len(one)])
            ]
        ).astype(bool)
        begin = (np.cumsum(count) - count)[number[~other]]
        gone = spread(first[~other], strings[~other])[copied[spread(begin, strings[~other])]]
        change[gone] += 1
        change[gone + COPY_BYTES] -= 1
    keep = np.cumsum(change[:-1]) == 0
    before = np.concatenate([[0], np.cumsum(keep)])[part.starts]
    kept = pa.Array.from_buffers(
        pa.large_binary(), len(before) - 1, [None, pa.py_buffer(before.astype(np.int64)), pa.py_buffer(part.data[keep])]
    )
    size = np.diff(part.starts)
    # Removed runs begin where a removed byte follows a kept one or the start of its document.
    edge = np.zeros(len(keep) + 1, bool)
    edge[part.starts] = True
    gone = np.concatenate([[False], ~keep, [False]])
    begin = np.flatnonzero(gone[1:-1] & (~gone[:-2] | edge[:-1]))
    end = np.flatnonzero(gone[1:-1] & (~gone[2:] | edge[1:])) + 1
    document = np.searchsorted(part.starts, begin, "right") - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(begin - part.starts[document]), pa.array(end - part.starts[document])], fields=list(span)
    )
    offsets = pa.array(np.searchsorted(document, np.arange(len(size) + 1)), pa.int32())
    columns = [
        part.documents,
        pa.array(size),
        pa.array(size - np.diff(before)),
        pa.ListArray.from_arrays(offsets, spans),
        kept.cast(pa.binary()),
    ]
    return pa.table(columns, names)
