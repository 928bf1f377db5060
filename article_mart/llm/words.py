"""Words and runs of words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a longest run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.  The hashes are polynomials modulo 2**64 over
running sums, so a batch of texts costs a few passes over its bytes however the
words lie, and the hash of any run of words comes from two entries of a sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Arrays of eight bytes per byte of text are needed while words are found.
SLICE_BYTES = 200_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
_POWERS: dict[int, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins (one more entry ends the last)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, starts, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    starts = np.frombuffer(starts, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def small_slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text, or one row where that has more."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(first, last - first)
        first = last


class Words:
    """The words of several texts: ``start`` and ``end`` in ``data``, ``text`` (which text), ``hash``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, lower: bool = False):
        data, starts = text_bytes(texts)
        self.data, self.text_starts = data, starts
        outside = np.ones(len(data) + 2, bool)
        outside[1:-1] = _SPACE[data]
        first = np.zeros(len(data) + 1, bool)
        first[starts] = True
        inside = ~outside
        self.start = np.flatnonzero(inside[1:-1] & (outside[:-2] | first[:-1]))
        self.end = np.flatnonzero(inside[1:-1] & (outside[2:] | first[1:])) + 1
        self.text = np.searchsorted(starts, self.start, "right") - 1
        self.first_word = np.searchsorted(self.start, starts)
        letters = (_LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1)
        sums = _sums(letters, _BYTE_BASE)
        self.hash = mixed((sums[self.end] - sums[self.start]) * _powers(_inverse(_BYTE_BASE), len(data) + 1)[self.start])
        self._sums = {}

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first_word)

    def run_hash(self, first: np.ndarray, length, base: int = WORD_BASE) -> np.ndarray:
        """Hash of the word sequence of ``length`` words from each word ``first``.

        Another odd ``base`` gives a hash that is independent of the first.
        """
        if base not in self._sums:
            self._sums[base] = _sums(self.hash, base)
        sums = self._sums[base][first + length] - self._sums[base][first]
        return mixed(sums * _powers(_inverse(base), len(self) + 1)[first])

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``length`` consecutive words of one text."""
        first = np.arange(max(0, len(self) - length + 1))
        first = first[self.text[first] == self.text[first + length - 1]] if len(first) else first
        return first, self.run_hash(first, length)


def _inverse(base: int) -> int:
    return pow(base, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(1 << max(16, (n - 1).bit_length()), base, np.uint64)
        known[0] = 1
        _POWERS[base] = known = np.cumprod(known)
    return known[:n]


def _sums(values: np.ndarray, base: int) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=sums[1:])
    return sums
