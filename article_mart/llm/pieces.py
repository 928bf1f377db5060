"""Subword pieces of texts with their next-best segmentations, and back to text.

All ways to cut a text into pieces of the vocabulary form a lattice.  A forward pass
finds the best score of every beginning.  That score is an exact forecast for an
A-star search that walks back from the end, so complete cuts come out in the order of
their scores and no cut is looked at that is not needed.

Pieces hold spaces only at their front.  A text is thus a row of stretches that are
cut independently.  For each distinct stretch, forward and backward scores give the best
cut and how much the second-best loses.  Only the few stretches of a text that lose
least can change in its next-best cuts, so only they are searched.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from math import inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MODEL = "piece_bpe_32k.model"
REMEMBERED = 150_000

# Texts whose new stretches are cut at once, a multiple of 500.
LEARNED_TOGETHER = 2_500

# Stretches of up to so many characters are cut side by side, longer ones singly.
SIDE_BY_SIDE = 32
# Added to a character that has no piece, to tell it from the number of a piece.
SPELLED = 2**31
MIX = np.uint64(0x9E3779B97F4A7C15)

_OTHERS = "array<struct<score:double,changes:array<struct<at:bigint,removed:bigint,ids:array<int>>>>>"


class Pieces:
    """The pieces of a model with their log probabilities.

    The scores of a vocabulary of merges are ranks, not probabilities; piece
    number n is taken to be as likely as Zipf's law has it, in proportion to 1/n.
    A character without a piece is spelled out in bytes.
    """

    def __init__(self, model: bytes, best: int):
        known = SentencePieceProcessor(model_proto=model)
        self.best = best
        self.text: list[bytes | None] = []
        self.byte: dict[int, int] = {}
        self.piece: dict[str, tuple[int, float]] = {}
        for i in range(known.get_piece_size()):
            piece = known.id_to_piece(i).replace("▁", " ")
            if known.is_byte(i):
                self.byte[int(piece[3:5], 16)] = i
                self.text.append(bytes([int(piece[3:5], 16)]))
            elif known.is_control(i) or known.is_unknown(i) or known.is_unused(i):
                self.text.append(None)
            else:
                self.text.append(piece.encode())
                if " " not in piece.lstrip(" "):
                    self.piece[piece] = (i, -log(i + 1))
        self.spelled = -log(len(self.text))
        self.longest = max(map(len, self.piece))
        self.seen: dict[str, tuple[bytes, float, float]] = {}
        self.changes: dict[str, list[tuple[float, list[int]]]] = {}
        keyed = sorted((_key(piece), i, score) for piece, (i, score) in self.piece.items())
        self.keys, self.ids, self.scores = (np.array(c, t) for c, t in zip(zip(*keyed), ("u8", "<u4", "f8")))
        if len(np.unique(self.keys)) < len(keyed):
            raise ValueError("Two pieces share a key")

    def cuts(self, stretch: str, best: int) -> list[tuple[float, list[int]]]:
        """The ``best`` likeliest ways to cut a stretch, best first: (score, piece ids)."""
        n, known, longest = len(stretch), self.piece, self.longest
        forward = [0.0] + [-inf] * n
        arriving: list[list] = [[] for _ in range(n + 1)]
        for start in range(n):
            so_far = forward[start]
            for end in range(start + 1, min(n, start + longest) + 1):
                found = known.get(stretch[start:end])
                if found:
                    arriving[end].append((start, found[1], found[0]))
                    if so_far + found[1] > forward[end]:
                        forward[end] = so_far + found[1]
                elif end == start + 1:
                    spelled = [self.byte[b] for b in stretch[start].encode()]
                    arriving[end].append((start, self.spelled * len(spelled), spelled))
                    forward[end] = max(forward[end], so_far + self.spelled * len(spelled))
        found, order = [], 0
        # Of equal forecasts the one nearest to the start goes first, or ties would all be followed side by side.
        waiting = [(0, n, 0, 0.0, None)]
        while waiting and len(found) < best:
            _, at, _, score, path = heapq.heappop(waiting)
            if not at:
                ids = []
                while path:
                    ids.extend(path[0]) if isinstance(path[0], list) else ids.append(path[0])
                    path = path[1]
                found.append((score, ids))
                continue
            for start, more, piece in arriving[at]:
                order += 1
                loss = round(forward[n] - score - more - forward[start], 7)
                heapq.heappush(waiting, (loss, start, order, score + more, (piece, path)))
        return found

    def learn(self, texts: list[str]) -> None:
        """Find the best cut of every stretch of the texts that is not remembered."""
        wanted = {stretch for text in texts for stretch in _stretches(text)}
        new = wanted - self.seen.keys()
        if len(self.seen) + len(new) > REMEMBERED:
            self.seen.clear()
            self.changes.clear()
            new = wanted
        lengths: dict[int, list[str]] = {}
        for stretch in new:
            lengths.setdefault(len(stretch), []).append(stretch)
        for length, stretches in lengths.items():
            if length > SIDE_BY_SIDE:
                self.seen.update((s, self._searched(s)) for s in stretches)
                continue
            for first in range(0, len(stretches), 4_096):
                self._learn_side_by_side(stretches[first : first + 4_096], length)

    def _searched(self, stretch: str) -> tuple[bytes, float, float]:
        (score, ids), *others = self.cuts(stretch, 2)
        return np.array(ids, "<u4").tobytes(), score, score - others[0][0] if others else inf

    def _learn_side_by_side(self, stretches: list[str], length: int) -> None:
        """Best cuts of stretches of one length, and how much the second-best cut of each loses.

        The second-best cut uses a piece that the best one does not.  The best cut with
        a given piece scores what the best beginning before it, the piece and the best
        rest after it do together.
        """
        letters = np.frombuffer("".join(stretches).encode("utf-32-le", "surrogatepass"), "<u4").reshape(-1, length).T.astype("u8")
        n = len(stretches)
        forward = np.full((length + 1, n), -inf)
        forward[0] = 0
        came_from = np.zeros((length + 1, n), "i4")
        came_by = np.zeros((length + 1, n), "<u4")
        pieces = []
        spelled = np.zeros(n, bool)
        for start in range(length):
            key = np.zeros(n, "u8")
            for end in range(start + 1, min(length, start + self.longest) + 1):
                key = (key + letters[end - 1] + np.uint64(1)) * MIX
                place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                found = self.keys[place] == key
                more = np.where(found, self.scores[place], -inf)
                piece = self.ids[place]
                if end == start + 1 and not found.all():
                    letter = letters[start]
                    n_bytes = 1 + (letter >= 0x80) + (letter >= 0x800) + (letter >= 0x10000)
                    more = np.where(found, more, self.spelled * n_bytes)
                    piece = np.where(found, piece, letter + SPELLED).astype("<u4")
                    spelled |= ~found
                elif not found.any():
                    continue
                pieces.append((start, end, more))
                score = forward[start] + more
                better = score > forward[end]
                forward[end][better] = score[better]
                came_from[end][better] = start
                came_by[end][better] = piece[better]
        used = np.zeros((length + 1, n), bool)
        used[length] = True
        for end in range(length, 0, -1):
            on = np.flatnonzero(used[end])
            used[came_from[end][on], on] = True
        backward = np.full((length + 1, n), -inf)
        backward[length] = 0
        second = np.full(n, -inf)
        for start, end, more in reversed(pieces):
            rest = more + backward[end]
            np.maximum(backward[start], rest, out=backward[start])
            other = ~(used[end] & (came_from[end] == start))
            np.maximum(second, forward[start] + rest, out=second, where=other)
        ids = came_by[1:].T[used[1:].T].tobytes()
        ends = (4 * used[1:].sum(0).cumsum()).tolist()
        losses = np.maximum(forward[length] - second, 0).tolist()
        for stretch, begin, end, score, loss, odd in zip(
            stretches, [0, *ends], ends, forward[length].tolist(), losses, spelled.tolist()
        ):
            cut = ids[begin:end]
            self.seen[stretch] = self._in_bytes(cut) if odd else cut, score, loss

    def _in_bytes(self, cut: bytes) -> bytes:
        """Spell out the characters without a piece."""
        ids = []
        for i in np.frombuffer(cut, "<u4").tolist():
            ids.extend([i] if i < SPELLED else [self.byte[b] for b in chr(i - SPELLED).encode()])
        return np.array(ids, "<u4").tobytes()

    def other_cuts(self, stretch: str) -> list[tuple[float, list[int]]]:
        """What the next-best cuts of a stretch lose, and their ids."""
        if stretch not in self.changes:
            best, score, _ = self.seen[stretch]
            best = np.frombuffer(best, "<u4").tolist()
            others = [(max(score - s, 0.0), ids) for s, ids in self.cuts(stretch, self.best) if ids != best]
            self.changes[stretch] = others[: self.best - 1]
        return self.changes[stretch]

    def encode(self, text: str) -> tuple[bytes, float, list[dict]]:
        """Ids of the best cut of a learned text in bytes, its score, and the next-best cuts as changes to it."""
        if not text:
            return b"", 0.0, []
        stretches = _stretches(text)
        ids, scores, losses = zip(*map(self.seen.__getitem__, stretches))
        # A cut among the best changes only stretches that lose least: any other has as many better ones.
        changed = np.argsort(losses, kind="stable")[: self.best - 1].tolist()
        cuts = [(0.0, ())]
        for i in sorted(changed):
            options = [(loss, made) for loss, made in cuts]
            others = self.other_cuts(stretches[i])
            options += [(loss + more, (*made, (i, other))) for loss, made in cuts for more, other in others]
            cuts = heapq.nsmallest(self.best, options, key=lambda o: o[0])
        score = sum(scores)
        # Where nothing is lost, the unchanged cut need not come first.
        cuts = [cut for cut in cuts if cut[1]][: self.best - 1]
        places = {i: sum(map(len, ids[:i])) // 4 for _, made in cuts for i, _ in made}
        return b"".join(ids), score, [
            {
                "score": score - loss,
                "changes": [{"at": places[i], "removed": len(ids[i]) // 4, "ids": other} for i, other in made],
            }
            for loss, made in cuts
        ]

    def decode(self, ids: bytes) -> str:
        """The text that the ids stand for, without the space that encoding puts in front."""
        text = b"".join([self.text[i] or b"" for i in np.frombuffer(ids, "<u4").tolist()])
        return text.removeprefix(b" ").decode(errors="replace")


def encode_documents(
    docs: DataFrame, id: str = "doc_id", text: str = "text", best: int = 4, tokenizers: str | None = None
) -> DataFrame:
    """Cut every whole text into pieces in the ``best`` likeliest ways.

    ``tokenizers`` is the folder that holds the model, by default that named by
    ``TOKENIZER_DIR``.  Returns ``id``, ``piece_ids`` of the likeliest cut (unsigned
    32-bit integers in little-endian bytes), its ``score`` (a log probability) and
    ``others``, next-best first: their ``score`` and ``changes``, each of which puts
    ``ids`` in place of the ``removed`` ids from ``at`` on.  A text has fewer others
    if it has fewer cuts; a NULL or empty text has no ids and none.
    """
    model = _model(tokenizers)
    rows = docs.select(F.col(id).alias("doc"), F.col(text).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model, best)
        change = pa.struct([("at", pa.int64()), ("removed", pa.int64()), ("ids", pa.list_(pa.int32()))])
        others = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(change))]))
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                if first % LEARNED_TOGETHER == 0:
                    pieces.learn([t or "" for t in batch.column("text").slice(first, LEARNED_TOGETHER).to_pylist()])
                some = batch.slice(first, 500)
                texts = [t or "" for t in some.column("text").to_pylist()]
                found = [pieces.encode(t) for t in texts]
                columns = [pa.array([f[k] for f in found], t) for k, t in enumerate((pa.binary(), pa.float64(), others))]
                yield pa.record_batch([some.column("doc"), *columns], ["doc", "piece_ids", "score", "others"])

    return rows.mapInArrow(encoded, f"doc {kind}, piece_ids binary, score double, others {_OTHERS}").withColumnRenamed("doc", id)


def decode_documents(encoded: DataFrame, ids: str = "piece_ids", text: str = "text", tokenizers: str | None = None) -> DataFrame:
    """Replace the column ``ids`` by the ``text`` that it stands for; NULL gives NULL."""
    model = _model(tokenizers)
    others = [c for c in encoded.columns if c not in (ids, text)]
    rows = encoded.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), F.col(ids).alias("ids"))
    kind = rows.schema["row"].dataType.simpleString()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model, 1)
        for batch in batches:
            texts = [None if x is None else pieces.decode(x) for x in batch.column("ids").to_pylist()]
            yield pa.record_batch([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    return rows.mapInArrow(decoded, f"row {kind}, text string").select(
        *[F.col("row")[c].alias(c) for c in others], F.col("text").alias(text)
    )


def _stretches(text: str) -> list[str]:
    """The parts of a text, with a space put in front, that no piece crosses."""
    if not text:
        return []
    if text[0] == " " or text[-1] == " " or "  " in text:
        return re.findall(" +[^ ]*|[^ ]+", " " + text)
    return [" " + word for word in text.split(" ")]


def _key(piece: str) -> int:
    """A number for a piece, made character by character."""
    key = 0
    for letter in piece:
        key = (key + ord(letter) + 1) * int(MIX) % 2**64
    return key


def _model(tokenizers: str | None) -> bytes:
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


@lru_cache(2)
def _pieces(model: bytes, best: int) -> Pieces:
    return Pieces(model, best)
