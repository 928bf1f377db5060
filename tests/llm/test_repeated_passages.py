"""Repeated passages against a comparison of every window."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from article_mart.llm import repeated_passages
from article_mart.llm.repeated_passages import remove_repeated_passages, without_repeated_passages


def expected(texts: list[str | None], size: int = 35) -> list[tuple[int, int, str]]:
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for w in words:
        covered = set()
        for i in range(len(w) - size + 1):
            if seen[tuple(w[i : i + size])] > 1:
                covered.update(range(i, i + size))
        out.append((len(w), len(covered), " ".join(x for i, x in enumerate(w) if i not in covered)))
    return out


def made_up_texts() -> list[str | None]:
    rnd = random.Random(4)
    words = lambda n: [rnd.choice("ab cd É x.y \x85 Ab".split(" ")) + str(rnd.randrange(3000)) for _ in range(n)]
    passages = [words(n) for n in (34, 35, 36, 52, 70, 200)]
    texts: list[str | None] = [None, "", " \n", "one", " ".join(["same"] * 90), " ".join(["same"] * 34)]
    for i in range(60):
        parts = words(rnd.randrange(80))
        for passage in rnd.sample(passages, rnd.randrange(4)):
            parts += passage + words(rnd.randrange(60))
        texts.append((" ", "\n", "  \t")[i % 3].join(parts))
    texts += [texts[10], " ".join(words(20_000) + passages[1])]
    return texts


@pytest.mark.parametrize("part_bytes", [repeated_passages.PART_BYTES, 5_000])
def test_every_repeated_window_goes(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(repeated_passages, "PART_BYTES", part_bytes)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "n_words long, text string")  # a clashing name
    got = {r.document.n_words: (r.n_words, r.n_removed, r.kept_text) for r in without_repeated_passages(docs).collect()}
    assert got == dict(enumerate(expected(texts)))


def test_texts_without_repeats_stay_as_they_are(spark):
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [(1, f"intro  {passage}\nend", "x"), (2, passage, None), (3, "two  spaces\n", "z"), (4, None, "n"), (None, passage + " tail", "q")]
    docs = spark.createDataFrame(rows, "part long, text string, document string")
    got = {tuple(r) for r in remove_repeated_passages(docs).collect()}
    assert got == {(1, "intro end", "x"), (3, "two  spaces\n", "z"), (4, None, "n"), (None, "tail", "q")}
    assert remove_repeated_passages(docs.limit(0)).collect() == []
