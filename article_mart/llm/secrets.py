"""Secrets in documents, told apart from examples by who else has them.

Three kinds of span count as they stand: a value assigned to a name like
``password`` or ``api_key``, an access key that begins with ``AKIA``, and a long run
of hexadecimal digits.  A fourth kind, ``bare``, is a long token of mixed letters and
digits without such a name beside it.  Alone it may be anything, so the whole corpus
decides: for every candidate's hash, the distinct repositories and owners that hold
it are counted.  What many owners hold is a widely copied example; what one or two
hold looks like a live credential.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from article_mart.session import stored

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = ("assign", "access", "hex", "bare")

# A value that so many owners hold is a copied example.
COPIED_OWNERS = 3

_ASSIGN = re.compile(ASSIGN, re.IGNORECASE | re.ASCII)
# Text without any of these, in lower case, assigns nothing.
_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")
_BARE = re.compile("[A-Za-z0-9_-]{20,}")
_MIXED = re.compile("(?=[^0-9]*[0-9])(?=[^A-Z]*[A-Z])(?=[^a-z]*[a-z])")

_SPANS = "array<struct<kind:string,start:bigint,end:bigint,value:bigint>>"


def find_secrets(
    docs: DataFrame, id: str = "doc_id", text: str = "text", repository: str = "doc_id", owner: str = "source"
) -> DataFrame:
    """Find the secrets of every whole text, with how widely each value is held.

    Returns one row per distinct row of ``docs`` (by ``id`` and text) and as often
    as that row is repeated: ``id`` and ``secrets``, an array of (start, rank, end,
    kind, repositories, owners, live) by start and then by kind as in ``KINDS``.
    Positions count characters, ``end`` is the first one after the span.  ``live`` is
    true below ``COPIED_OWNERS`` owners.  Of the kind ``bare`` only live ones are
    listed.  A NULL or empty text has none.  A NULL owner counts as one owner.
    """
    found = _secrets_by_row(docs, id, text, repository, owner)
    return found.select(F.col("doc").alias(id), "secrets")


def _row_key(id: str, text: str):
    """Tells rows apart by id and text."""
    return F.xxhash64(id, text, F.isnull(id), F.isnull(text))


def _secrets_by_row(docs: DataFrame, id: str, text: str, repository: str, owner: str) -> DataFrame:
    """As ``find_secrets``, with the key of each row: (doc, row, secrets)."""
    rows = docs.select(
        F.col(id).alias("doc"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        _row_key(id, text).alias("row"),
        F.xxhash64(owner).alias("owner"),
        F.xxhash64(repository).alias("repository"),
    )
    kind = rows.schema["doc"].dataType.simpleString()
    found = stored(
        rows.mapInArrow(_scanned, f"doc {kind}, row bigint, owner bigint, repository bigint, spans {_SPANS}"),
        "secret-spans",
    )
    spans = found.select("row", "owner", "repository", F.explode("spans").alias("span"))
    # Distinct holders first: a value in a third of all documents is then one row an owner and task.
    held = (
        spans.select(F.col("span.value").alias("value"), "owner", "repository")
        .distinct()
        .groupBy("value", "owner")
        .agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("value")
        .agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners"))
    )
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("span.kind"))
    judged = (
        spans.select("row", "span", F.col("span.value").alias("value"))
        .join(held, "value")
        .withColumn("live", F.col("owners") < COPIED_OWNERS)
        .where("live OR span.kind != 'bare'")
        .groupBy("row")
        .agg(
            F.array_sort(
                F.collect_set(
                    F.struct(
                        "span.start", rank.alias("rank"), "span.end", "span.kind", "repositories", "owners", "live"
                    )
                )
            ).alias("secrets")
        )
    )
    kind = judged.schema["secrets"].dataType.simpleString()
    return found.join(judged, "row", "left").select(
        "doc", "row", F.coalesce("secrets", F.array().cast(kind)).alias("secrets")
    )


def redact_secrets(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    repository: str = "doc_id",
    owner: str = "source",
    mark: str = "[secret]",
) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping ones share one mark.

    Texts without secrets stay exactly as they are.  Rows that repeat an id with
    another text are redacted by their own secrets only.
    """
    secrets = _secrets_by_row(docs.select(id, text, *{repository, owner} - {id, text}), id, text, repository, owner)
    found = stored(
        secrets.where(F.size("secrets") > 0).select(
            F.col("row").alias("_row"), F.transform("secrets", lambda s: F.struct(s["start"], s["end"])).alias("_spans")
        ),
        "secret-places",
    ).groupBy("_row").agg(F.first("_spans").alias("_spans"))
    columns = [F.col(c) for c in docs.columns if c != text]
    both = docs.join(found, _row_key(id, text) == found["_row"], "left")
    rows = both.select(F.struct(*columns).alias("row"), F.col(text).alias("text"), F.col("_spans").alias("spans"))
    kind = rows.schema["row"].dataType.simpleString()

    def redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                _without(t, spans, mark) if spans else t
                for t, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist())
            ]
            yield pa.record_batch([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    return rows.mapInArrow(redacted, f"row {kind}, text string").select(
        *[F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns]
    )


def _without(text: str | None, spans: list[dict], mark: str) -> str | None:
    if text is None:
        return None
    out, at = [], 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def spans_of(text: str) -> list[tuple[str, int, int, str]]:
    """Every candidate span of a text: (kind, start, end, value)."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [("assign", *m.span(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span(), m[0]) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), m[0]) for m in _HEX.finditer(text)]
    taken = sorted((start, end) for _, start, end, _ in found)
    reach = [0, *accumulate((end for _, end in taken), max)]
    for m in _BARE.finditer(text):
        # Of the spans that begin before this one ends, none may reach into it.
        if _MIXED.match(m[0]) and reach[bisect_left(taken, (m.end(),))] <= m.start():
            found.append(("bare", *m.span(), m[0]))
    return found


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [
            [
                {"kind": kind, "start": start, "end": end, "value": xxhash.xxh3_64_intdigest(value) - 2**63}
                for kind, start, end, value in spans_of(text.as_py())
            ]
            for text in batch.column("text")
        ]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.int64())]))
        names = ["doc", "row", "owner", "repository"]
        yield pa.record_batch([*map(batch.column, names), pa.array(spans, kind)], [*names, "spans"])
