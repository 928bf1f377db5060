"""Next-best cuts against all cuts, and texts there and back."""

from __future__ import annotations

import numpy as np

from article_mart.llm.pieces import Pieces, _model, decode_documents, encode_documents

TEXTS = ["the cat", " two  spaces ", "a\n\tb", "▁ stays", "日本語 🙂", "x" * 5000, "", "un deux trois", "ß" * 9, "\x00", "a" + " " * 3000 + "b"]


def all_cuts(pieces: Pieces, stretch: str) -> list[float]:
    if not stretch:
        return [0.0]
    found = []
    for end in range(1, len(stretch) + 1):
        piece = pieces.piece.get(stretch[:end])
        if piece:
            found += [piece[1] + s for s in all_cuts(pieces, stretch[end:])]
        elif end == 1:
            found += [pieces.spelled * len(stretch[0].encode()) + s for s in all_cuts(pieces, stretch[1:])]
    return found


def test_cuts_come_in_the_order_of_all_cuts():
    pieces = Pieces(_model(None), 6)
    for text in ("the cat", "hello", "a b c", "tic tac", "日é"):
        expected = [0.0]
        for word in text.split(" "):
            expected = [a + b for a in expected for b in all_cuts(pieces, " " + word)]
        pieces.learn([text])
        ids, score, others = pieces.encode(text)
        assert np.allclose([score, *(o["score"] for o in others)], sorted(expected, reverse=True)[:6])
        cuts = {ids}
        for other in others:
            changed = np.frombuffer(ids, "<u4").tolist()
            for c in reversed(other["changes"]):
                changed[c["at"] : c["at"] + c["removed"]] = c["ids"]
            cuts.add(np.array(changed, "<u4").tobytes())
            assert pieces.decode(np.array(changed, "<u4").tobytes()) == text
        assert len(cuts) == len(others) + 1


def test_side_by_side_equals_the_search():
    pieces = Pieces(_model(None), 4)
    words = "the cat's naïve straßen 2024-03-05 ,, aninghation überall x 日本 thinstble (see)".split()
    pieces.learn([" ".join(words)])
    for word in words:
        ids, score, loss = pieces.seen[" " + word]
        best, *others = pieces.cuts(" " + word, 2)
        assert np.isclose(score, best[0]) and np.isclose(loss, best[0] - others[0][0] if others else np.inf)
        assert pieces.decode(ids) == word


def test_every_text_comes_back(spark):
    docs = spark.createDataFrame([*((i, t, 1.0) for i, t in enumerate(TEXTS)), (99, None, 0.0)], "doc_id long, text string, score double")
    got = {r.doc_id: r.text for r in decode_documents(encode_documents(docs)).collect()}
    assert got == {**dict(enumerate(TEXTS)), 99: ""}
    assert encode_documents(docs.limit(0)).count() == 0
