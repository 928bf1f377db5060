"""Which conversations stay, and how they are rendered; all chats are made up for the test."""

from __future__ import annotations

import random

import pytest

from article_mart.llm import chats
from article_mart.llm.chats import render_chats


@pytest.mark.parametrize("block", [1000, 2])
def test_only_conversations_that_none_continues_stay(spark, monkeypatch, block):
    monkeypatch.setattr(chats, "BLOCK_TURNS", block)
    rnd = random.Random(7)
    talks = [[(rnd.choice(["user", "assistant"]), rnd.choice("abc")) for _ in range(rnd.randrange(1, 7))] for _ in range(150)]
    rows = [(c, t, role, text, c) for c, talk in enumerate(talks) for t, (role, text) in enumerate(talk)]
    rnd.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, size int")
    expected = {}
    for c, talk in enumerate(talks):
        longer = any(len(o) > len(talk) and o[: len(talk)] == talk for o in talks)
        if not longer and talks.index(talk) == c:
            expected[c] = "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in talk)
    got = {}
    for r in sorted(render_chats(turns).collect(), key=lambda r: (r.conv_id, r.part)):
        got[r.conv_id] = got.get(r.conv_id, "") + r.text
    assert got == expected


def test_a_missing_role_is_not_a_missing_text(spark):
    rows = [(1, 0, None, "user"), (2, 0, "user", None), (3, 0, "user", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r.text for r in render_chats(turns).collect()}
    assert got == {1: "<|im_start|>\nuser<|im_end|>\n", 2: "<|im_start|>user\n<|im_end|>\n"}


def test_odd_rows(spark):
    rows = [(1, 0, "user", None), (1, 0, "user", None), (1, None, None, "x<|im_end|>"), (None, 0, "user", "gone"), (2, 0, "b", "2"), (2, 0, "a", "1")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {(r.conv_id, r.part): (r.turns, r.text) for r in render_chats(turns).collect()}
    assert got == {
        (1, 0): (1, "<|im_start|>\nx<im_end><|im_end|>\n"),
        (1, 1): (1, "<|im_start|>user\n<|im_end|>\n"),
        (2, 0): (2, "<|im_start|>a\n1<|im_end|>\n<|im_start|>b\n2<|im_end|>\n"),
    }
    assert render_chats(turns.limit(0)).count() == 0
