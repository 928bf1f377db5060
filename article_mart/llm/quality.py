"""Text quality from how well dictionaries of good and of bad text compress it.

One zstandard dictionary is trained on text labelled good and one on text labelled
bad.  A document is cut into blocks, so that a long one cannot serve as its own
dictionary, and every block is compressed with both.  The difference of the two
compressed sizes, divided by the size of the text, says which kind of text it is
like; a logistic curve fitted to other labelled documents turns that into the
probability that it is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from article_mart.session import stored

# Labelled documents of each label that are looked at, and blocks of each that a dictionary is trained on.
SAMPLE_DOCUMENTS = 4000
SAMPLE_BLOCKS = 6000

BLOCK_BYTES = 1024
DICTIONARY_BYTES = 256 * 1024
LEVEL = 3


class QualityModel(NamedTuple):
    """Dictionaries of bad and good text, and the line from the size difference to log odds."""

    bad: bytes
    good: bytes
    slope: float
    offset: float


def fit_quality(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality"
) -> QualityModel:
    """Learn from ``labels`` (``id``, and ``label`` 1 for good text or 0 for bad).

    At most ``SAMPLE_DOCUMENTS`` documents of each label are read, chosen by a hash
    of their id: half for the dictionaries, half for the curve.  Their shares among
    all labels count.  Other labels, and labels without a document, are ignored.
    Without documents of both labels, every text gets the share of good labels.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(id, F.col(label).cast("int").alias("label"))
    share = known.agg(F.avg("label")).first()[0]
    share = 0.5 if share is None else min(max(share, 0.001), 0.999)
    order = F.xxhash64(id)
    chosen = known.where("label = 0").orderBy(order, id).limit(SAMPLE_DOCUMENTS)
    chosen = chosen.unionByName(known.where("label = 1").orderBy(order, id).limit(SAMPLE_DOCUMENTS))
    # Bounded: two times SAMPLE_DOCUMENTS rows of an id and a label.
    sample = stored(
        docs.select(id, F.col(text).alias("text"))
        .join(F.broadcast(chosen), id)
        .select("label", "text", F.pmod(F.xxhash64(id, F.lit(1)), F.lit(2)).alias("half")),
        "quality-sample",
    )
    blocks = sample.where("half = 0").select("label", "text").mapInArrow(_blocks, "label int, block binary")
    dictionaries = []
    for value in (0, 1):
        rows = blocks.where(F.col("label") == value).orderBy(F.xxhash64("block")).limit(SAMPLE_BLOCKS).collect()
        dictionaries.append(_dictionary([bytes(r.block) for r in rows]))
    flat = QualityModel(*dictionaries, 0.0, float(np.log(share / (1 - share))))
    if not all(dictionaries):
        return flat
    points = sample.where("half = 1").mapInArrow(_differences(flat, ["label"]), "label int, difference double").toPandas()
    return flat._replace(**_curve(points["difference"].to_numpy(), points["label"].to_numpy(), share))


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability, between 0 and 1, that each whole text is good.

    An empty or NULL text gets the one score that belongs to no difference in size.
    A column that is already named ``score`` is replaced.
    """
    columns = [c for c in docs.columns if c != score]
    row = docs.select(F.struct(*columns).alias("row"), F.col(text).alias("text"))
    kind = row.schema["row"].dataType.simpleString()
    scored = row.mapInArrow(_differences(model, ["row"]), f"row {kind}, difference double")
    odds = F.col("difference") * model.slope + model.offset
    return scored.select("row.*", (1 / (1 + F.exp(-odds))).alias(score))


def _cut(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist()):
            blocks = _cut(text)
            yield pa.record_batch([pa.array([label] * len(blocks), pa.int32()), pa.array(blocks, pa.binary())], ["label", "block"])


def _dictionary(blocks: list[bytes]) -> bytes:
    """A trained dictionary, or the blocks themselves where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:DICTIONARY_BYTES]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False)


def _differences(model: QualityModel, columns: list[str]):
    """Size with the dictionary of bad text less that with good text, per byte of text."""

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bad, good = (_compressor(d) if model.bad and model.good else None for d in (model.bad, model.good))
        for batch in batches:
            out = []
            for text in batch.column("text"):
                blocks = _cut(text.as_py()) if bad else []
                more = sum(len(bad.compress(b)) - len(good.compress(b)) for b in blocks)
                out.append(more / max(1, sum(map(len, blocks))))
            kept = [batch.column(c) for c in columns]
            yield pa.record_batch([*kept, pa.array(out, pa.float64())], [*columns, "difference"])

    return differences


def _curve(x: np.ndarray, y: np.ndarray, share: float) -> dict[str, float]:
    """Logistic regression on one value by Newton's steps, each label weighted by its share."""
    if len(set(y)) < 2:
        return {}
    weight = np.where(y == 1, share / (y == 1).mean(), (1 - share) / (y == 0).mean())
    scale = x.std() or 1.0
    rows = np.stack([x / scale, np.ones(len(x))], axis=1)
    line = np.array([0.0, np.log(share / (1 - share))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-rows @ line))
        # A slight pull to a slope of 0 keeps the curve finite where the labels are cleanly apart.
        pull = np.array([1.0, 0.0])
        slope = rows.T @ (weight * (y - p)) - pull * line
        bend = (rows * (weight * p * (1 - p))[:, None]).T @ rows + np.diag(pull + 1e-9)
        step = np.linalg.solve(bend, slope)
        line = line + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return {"slope": float(line[0] / scale), "offset": float(line[1])}
