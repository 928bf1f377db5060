"""Sequences against the tokens of the other tokenizer library."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from article_mart.llm.packing import pack_documents, piece_lengths, write_buckets

TEXTS = ["Hello, world!  It's 42.", "", "<|endoftext|> is a token", "a <|endoftext|> b<|endoftext|><|endoftext|>\n <|endoftext| >", "été 日本 🙂\n\n\t x", "word " * 3000, " " * 5000, "a" + " " * 1_300_000 + "b"]


def test_pieces_hold_every_token_once(spark, scratch):
    docs = spark.createDataFrame([*((i, t, 5) for i, t in enumerate(TEXTS)), (99, None, 5)], "doc_id long, text string, length int")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack_documents(docs)
    rows = sorted(pieces.collect(), key=lambda r: (r.doc_id, r.start))
    for i, text in [*enumerate(TEXTS), (99, "")]:
        own = [r for r in rows if r.doc_id == i]
        tokens = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert [x for r in own for x in np.frombuffer(r.token_ids, "<u4").tolist()] == tokens
        assert [r.length for r in own] == piece_lengths(len(tokens))
        assert [r.start for r in own] == [sum(piece_lengths(len(tokens))[:k]) for k in range(len(own))]
        assert {r.doc_tokens for r in own} == {len(tokens)}
    assert len({r.sequence_id for r in rows}) == len(rows) and {r.offset for r in rows} == {0}
    write_buckets(pieces, f"{scratch}/buckets")
    assert spark.read.parquet(f"{scratch}/buckets").where("length(token_ids) != 4 * length").count() == 0
    assert pack_documents(docs.limit(0)).count() == 0


def test_lengths_are_powers_of_two():
    assert piece_lengths(1300) == [1024, 256, 16, 4]
    assert piece_lengths(2048) == [1024, 1024]
    assert piece_lengths(1) == [1]
