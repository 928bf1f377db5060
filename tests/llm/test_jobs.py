"""Every column of the jobs over whole tables, and every stage of the pipeline, against plain versions."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from article_mart.llm import jobs
from article_mart.sources.tables import read_table
from tests.llm.brute import shingles

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, sf0001) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in read_table(spark, sf0001, "documents").collect()}


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def without_repeats(texts: dict[int, str], size: int = 35) -> dict[int, tuple[int, list[str]]]:
    """Number of words, and those that no window covers which starts elsewhere too."""
    words = {i: WORDS.findall(t) for i, t in texts.items()}
    windows = {i: [hash(tuple(w[k : k + size])) for k in range(len(w) - size + 1)] for i, w in words.items()}
    seen = Counter(h for own in windows.values() for h in own)
    kept = {}
    for i, own in windows.items():
        gone = {k + j for k, h in enumerate(own) if seen[h] > 1 for j in range(size)}
        kept[i] = (len(words[i]), [w for k, w in enumerate(words[i]) if k not in gone])
    return kept


def test_packed_sequences(spark, sf0001, texts, encode):
    pieces = {}
    for r in jobs.packed_sequences(spark, sf0001).collect():
        pieces.setdefault(r.doc_id, []).append(r)
    assert pieces.keys() == texts.keys()
    for i, text in texts.items():
        ids, at = encode(text), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.offset, r.doc_tokens) == (at, 0, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)


def test_repeated_passage_removal(spark, sf0001, texts):
    expected = {i: (n, n - len(kept), sha256(" ".join(kept).encode())) for i, (n, kept) in without_repeats(texts).items()}
    rows = jobs.repeated_passage_removal(spark, sf0001).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == expected


def test_copied_text_removal(spark, sf0001, texts):
    seen, expected = set(), {}
    for i in sorted(texts):
        data = texts[i].encode()
        strings = [hash(data[k : k + 50]) for k in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, np.int64)
        for k, string in enumerate(strings):
            if string in seen:
                gone[k : k + 50] = 1
        seen.update(strings)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[i] = (len(data), len(data) - len(kept), int((np.diff(gone, prepend=0) == 1).sum()), sha256(kept))
    rows = jobs.copied_text_removal(spark, sf0001).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == expected
