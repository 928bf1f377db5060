"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from article_mart.llm import phrases
from article_mart.llm.phrases import collocations


def expected(documents, least: int, first: int) -> set[tuple]:
    f: dict[str, Counter] = defaultdict(Counter)
    n: Counter = Counter()
    for text, lang in documents:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for i in range(len(words)):
                f[lang or "und"].update(tuple(words[i:j]) for j in range(i + 1, min(i + 5, len(words)) + 1))
    out = set()
    for lang, count in f.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in candidates.items():
            inside = lambda q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
            if any(b >= a and inside(q) for q, b in candidates.items()):
                continue
            cuts = [(1000 * a * n[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            rows.append((-score, -a, " ".join(p).encode(), a, count[p[:k]], count[p[k:]], score))
        for rank, (_, _, p, a, l, r, score) in enumerate(sorted(rows)[:first], 1):
            out.add((lang, rank, p.decode(), a, l, r, n[lang], score))
    return out


def made_up_documents() -> list[tuple[str | None, str | None]]:
    rnd = random.Random(2)
    vocabulary = ["the", "The", "of", "É", "ab\x85c", "x-y", "new", "york", "rare1", "rare2", "in", "a"]
    fixed = ["once upon a time there", "New York Times", "of the", "the of the of the of", "in new york"]
    texts: list[tuple[str | None, str | None]] = [(None, "en"), ("", None), (" \t\n.;", "en"), ("one", "xx")]
    for i in range(150):
        words = []
        for _ in range(rnd.randrange(60)):
            words.append(rnd.choice(fixed) if rnd.random() < 0.3 else rnd.choice(vocabulary))
            words.append(rnd.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "!?"]))
        texts.append(("".join(words), (None, "en", "fr", "und")[i % 4]))
    return texts + [texts[9]] * 3 + [(" ".join(rnd.choice(vocabulary) for _ in range(9000)), "fr")]


@pytest.mark.parametrize("part_bytes, group", [(phrases.PART_BYTES, phrases.GROUP_SUFFIXES), (4_000, 150), (9_000, 9)])
def test_phrases_are_those_of_a_plain_count(spark, spread, monkeypatch, part_bytes, group):
    monkeypatch.setattr(phrases, "PART_BYTES", part_bytes)
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", group)
    documents = made_up_documents()
    docs = spark.createDataFrame([(i, t, x) for i, (t, x) in enumerate(documents)], "n int, text string, lang string")
    got = {tuple(r) for r in collocations(docs, 8, 40).collect()}
    assert got == expected(documents, 8, 40)


def test_no_documents_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
