"""Copied text against a comparison of every string of 50 bytes."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from article_mart.llm import copied_text
from article_mart.llm.copied_text import equal_beginnings, without_copied_text


def expected(documents: list[tuple[int | None, str | None]], size: int = 50) -> list[tuple[int, list[tuple[int, int]], bytes]]:
    """For each document its bytes, removed runs and kept bytes, by looking every string up."""
    order = lambda id: float("inf") if id is None else id
    first: dict[bytes, float] = {}
    texts = [(order(id), (text or "").encode()) for id, text in documents]
    for id, text in texts:
        for i in range(len(text) - size + 1):
            first[text[i : i + size]] = min(id, first.get(text[i : i + size], id))
    out = []
    for id, text in texts:
        gone = set()
        for i in range(len(text) - size + 1):
            if first[text[i : i + size]] < id:
                gone.update(range(i, i + size))
        edges = sorted(i for i in gone if i - 1 not in gone), sorted(i + 1 for i in gone if i + 1 not in gone)
        out.append((len(text), list(zip(*edges)), bytes(x for i, x in enumerate(text) if i not in gone)))
    return out


def made_up_documents() -> list[tuple[int | None, str | None]]:
    """Texts that share passages just under, at and over 50 bytes, with runs of one letter and long characters."""
    rnd = random.Random(5)
    some = lambda n: "".join(rnd.choice(["a", "b", " ", "é", "漢", "the ", "\n"]) for _ in range(n))
    letters = lambda n: "".join(rnd.choice("abcdefgh") for _ in range(n))
    passages = [letters(49), letters(50), letters(51), letters(70), some(60), "z" * 120, "ab" * 60, letters(400)]
    texts: list[str | None] = [None, "", "x", "z" * 49, "z" * 50, "z" * 700, "ab" * 100]
    for _ in range(60):
        text = some(rnd.randrange(40))
        for passage in rnd.sample(passages, rnd.randrange(4)):
            text += passage[rnd.randrange(3) :] + letters(rnd.randrange(90))
        texts.append(text)
    texts += [texts[9], texts[9], letters(300_000) + passages[3] + "z" * 3000]
    ids: list[int | None] = rnd.sample(range(-500, 500), len(texts))
    ids[12] = ids[13] = None
    ids[14] = ids[15]
    return list(zip(ids, texts))


@pytest.mark.parametrize("part_bytes, common", [(copied_text.PART_BYTES, copied_text.COMMON_STRETCHES), (3_000, 100_000), (3_000, 12)])
def test_text_of_earlier_documents_goes(spark, spread, monkeypatch, part_bytes, common):
    monkeypatch.setattr(copied_text, "PART_BYTES", part_bytes)
    monkeypatch.setattr(copied_text, "COMMON_STRETCHES", common)
    documents = made_up_documents()
    if part_bytes == 3_000:
        documents = documents[:-1]
    rows = [(id, text, i) for i, (id, text) in enumerate(documents)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_bytes int")  # a clashing name
    found = without_copied_text(docs).collect()
    got = {r.document.n_bytes: (r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in found}
    assert got == dict(enumerate(expected(documents)))
    assert all(r.n_removed == r.n_bytes - len(r.kept) for r in found)
    assert without_copied_text(docs.limit(0)).collect() == []


def test_rows_of_a_part_may_arrive_in_any_order():
    documents = made_up_documents()[:-1]
    texts = [{"doc_id": id, "text": text, "row": i} for i, (id, text) in enumerate(documents)]
    kind = pa.struct([("doc_id", pa.int64()), ("text", pa.string()), ("row", pa.int64())])
    rnd = random.Random(2)

    def rows() -> pa.Table:
        return pa.table({"document": pa.array(rnd.sample(texts, len(texts)), kind), "part": pa.array([0] * len(texts), pa.int64())})

    def by_bucket(found: pa.Table, step) -> pa.Table:
        return pa.concat_tables(step(found.slice(i, 1)) for i in range(found.num_rows))

    shared = by_bucket(copied_text._hashes(rows(), "text", "doc_id", 4), lambda hashes: copied_text._shared_hashes(hashes, 100_000))
    copied = by_bucket(copied_text._stretches(rows(), shared, "text", "doc_id", 4), copied_text._copied_strings)
    replies = pa.concat_tables([shared, copied], promote_options="default")
    found = copied_text._cleaned(rows(), replies, "text", "doc_id", 4).to_pylist()
    got = {r["document"]["row"]: (r["n_bytes"], [(s["start"], s["end"]) for s in r["removed"]], r["kept"]) for r in found}
    assert got == dict(enumerate(expected(documents)))


def test_surroundings_of_a_common_phrase_are_dealt_over_tasks():
    rnd = random.Random(8)
    letters = lambda n: "".join(rnd.choice("abcdefgh") for _ in range(n))
    texts = [letters(45) + " one phrase that all of these texts hold " + letters(45) for _ in range(300)]
    texts = pa.array([{"doc_id": i, "text": text} for i, text in enumerate(texts)])
    rows = pa.table({"document": texts, "part": pa.array([0] * len(texts), pa.int64())})

    def largest(most: int) -> int:
        hashes = copied_text._hashes(rows, "text", "doc_id", 64).to_pylist()
        shared = [copied_text._shared_hashes(pa.Table.from_pylist([row]), most) for row in hashes]
        stretches = copied_text._stretches(rows, pa.concat_tables(shared), "text", "doc_id", 64)
        return max(len(text) for text in stretches.column("text").to_pylist())

    assert largest(100) < largest(1_000) / 2


def test_suffixes_with_the_same_beginning_share_a_bucket():
    rnd = random.Random(1)
    texts = [bytes(rnd.choice(b"ab") for _ in range(rnd.randrange(200))) for _ in range(40)] + [b"a" * 300]
    ends = np.repeat(np.cumsum([len(t) for t in texts]), [len(t) for t in texts])
    data = b"".join(texts)
    for depth in (8, 9, 16, 17, 50, 64):
        bucket = equal_beginnings(np.frombuffer(data, np.uint8), ends, depth)
        whole = [i for i in range(len(data)) if i + depth <= ends[i]]
        pairs = {(data[i : i + depth], int(bucket[i])) for i in whole}
        assert len(pairs) == len({text for text, _ in pairs}) == len({number for _, number in pairs})
