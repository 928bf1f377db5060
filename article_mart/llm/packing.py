"""Training sequences without padding: every document in pieces of power-of-two length.

The tokens of a document, with an end token after them, are cut by the binary form of
their number, longest pieces first: 1,300 tokens make pieces of 1024, 256, 16 and 4.
Each piece is a sequence of its own, so none crosses from one document into another,
and sequences of one length are batched together.  Nothing is padded, and no row
needs to meet another one, so the work is one pass however long the table is.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MOST_TOKENS = 1024
RANKS = "byte_bpe_50k.tiktoken"
VOCABULARY = "byte_bpe_50k.json"

# Tokens of the vocabulary that stand for a whole mark in the text; the ranks do not list them.
SPECIAL = {"<|endoftext|>": 50256}

# How the vocabulary splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PIECES = "start bigint, length bigint, token_ids binary, doc_tokens bigint"


def pack_documents(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    most: int = MOST_TOKENS,
    end_token: int = 0,
    tokenizers: str | None = None,
) -> DataFrame:
    """Cut every document into sequences of 2**k tokens, ``most`` (a power of two) at the longest.

    ``tokenizers`` is the folder that holds the vocabulary, by default that named by
    ``TOKENIZER_DIR``; its files are read where this is called and sent along.
    A NULL or empty text is the end token alone; ``<|endoftext|>`` in a text is the one
    token that the vocabulary has for it.  Returns one row per piece: ``id``,
    ``start`` (its document's tokens before it), ``length``, ``token_ids`` (unsigned
    32-bit integers in little-endian bytes), ``doc_tokens`` (the end token included),
    ``sequence_id`` (unique) and ``offset`` in the sequence, which is always 0.
    """
    if most < 1 or most & (most - 1):
        raise ValueError(f"the longest sequence must be a power of two, not {most}")
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANKS), "rb") as ranks, open(os.path.join(folder, VOCABULARY), "rb") as whole:
        ranks, whole = ranks.read(), whole.read()
    rows = docs.select(F.col(id).alias("doc"), F.col(text).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(_token_ids, ranks, whole)
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                yield _pieces(batch.slice(first, 200), encode, most, end_token)

    return rows.mapInArrow(packed, f"doc {kind}, {_PIECES}").select(
        F.col("doc").alias(id),
        "start",
        "length",
        "token_ids",
        "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write sequences in one folder per length, from which batches of equal length are read."""
    pieces.write.partitionBy("length").parquet(path)


def piece_lengths(tokens: int, most: int = MOST_TOKENS) -> list[int]:
    """Powers of two, longest first, that add up to ``tokens``."""
    rest = tokens % most
    return [most] * (tokens // most) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


@lru_cache(1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    known = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=known, special_tokens=SPECIAL)


@lru_cache(1)
def _tokenizer(whole: bytes) -> Tokenizer:
    return Tokenizer.from_buffer(whole)


def _token_ids(ranks: bytes, whole: bytes, text: str) -> list[int]:
    """Token ids of a text; the slower library takes the rare ones with more white space in a row than the other can match."""
    try:
        return _encoding(ranks).encode(text, allowed_special="all")
    except ValueError:
        return _tokenizer(whole).encode(text, add_special_tokens=False).ids


def _pieces(batch: pa.RecordBatch, encode, most: int, end_token: int) -> pa.RecordBatch:
    row, start, length, ids, total = [], [], [], [], []
    for i, text in enumerate(batch.column("text").to_pylist()):
        tokens = encode(text or "")
        tokens.append(end_token)
        data, at = np.array(tokens, "<u4").tobytes(), 0
        for n in piece_lengths(len(tokens), most):
            row.append(i)
            start.append(at)
            length.append(n)
            ids.append(data[4 * at : 4 * (at + n)])
            total.append(len(tokens))
            at += n
    return pa.record_batch(
        [
            batch.column("doc").take(pa.array(row, pa.int64())),
            pa.array(start, pa.int64()),
            pa.array(length, pa.int64()),
            pa.array(ids, pa.binary()),
            pa.array(total, pa.int64()),
        ],
        ["doc", "start", "length", "token_ids", "doc_tokens"],
    )
