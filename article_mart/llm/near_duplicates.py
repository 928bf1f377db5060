"""Near-duplicate documents by HyperMinHash over word shingles.

A document is the set of its distinct runs of five words, lower-cased from A to
Z.  Its sketch has 144 registers.  Each shingle falls into one register by its
hash, and a register keeps the smallest value it was given: how many leading
zeros the value has and the ten bits that follow its first one, 16 bits in all.
Registers that stay empty are filled by hashing the shingles again, so a
document of three words has a full sketch as well.

1.  Documents with equal shingle sets become one class, however many they are.
2.  Six registers in a row make a band.  In each group of classes with an equal
    band, every class is compared with the smallest id of the group only, so a
    group of any size gives as many pairs as it has members.
3.  The share of equal registers, corrected for those that are equal by chance,
    estimates the similarity; pairs far below the threshold are left out.
4.  The others are confirmed on their full shingle sets.
5.  Groups whose members are still in several components are compared member by
    member, again by sketch first and then on the full sets.

Members of a group are dealt over tasks in each join with what is known of the group,
so neither a group of any size nor its smallest id makes one task long.

A pair at a similarity of 0.85 shares no band once in 80,000 times, one at 0.8 once in
1,500 times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from article_mart.llm.words import Words, mixed, small_slices
from article_mart.operators.graph import component_labels
from article_mart.operators.hot_keys import for_each_slice, in_slices, slices_held
from article_mart.session import stored

SHINGLE_WORDS = 5
BANDS = 24
BAND_REGISTERS = 6
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
VALUE_BITS = 48

# Share of registers that are equal by chance when two sets of about equal size
# have nothing in common: 0.17 of the steps that the mantissa tells apart.
CHANCE = 0.17 / 2**MANTISSA_BITS

# A pair is confirmed if its estimate is at most so many standard errors too low.
MARGIN = 4.5

# Members of a group that are compared with each other in one task.
BLOCK_ROWS = 1000

# Members of a group that meet its smallest id in one task, as long as slices last.
SLICE_ROWS = 100


def near_duplicate_groups(
    docs: DataFrame, id: str = "doc_id", text: str = "text", similar: int = 85
) -> DataFrame:
    """Group documents whose shingle sets have ``100 * common >= similar * united``.

    Returns one row per row of ``docs``: ``id``, ``n_shingles`` (size of its
    set), ``component_id`` (smallest id that links lead to, itself included) and
    ``kept`` (whether it is that document).  A document with fewer than five
    words has one shingle, all of them; one without words, or with NULL text,
    has none and is linked with nothing.  Rows that repeat an id count as one
    document with several texts.  A row without an id is its own component, NULL,
    and is kept.  ``id`` must be an integer column.
    """
    docs = docs.select(F.col(id).cast("long").alias("doc"), F.col(text).alias("text"))
    sketches = stored(docs.mapInArrow(_sketched, _SKETCH), "sketches")
    filled = in_slices(sketches.where("n_shingles > 0 AND doc IS NOT NULL"), "doc")
    classes = stored(
        filled.groupBy("set_a", "set_b", "n_shingles").agg(
            F.min("doc").alias("doc"),
            F.first("registers").alias("registers"),
            F.count(F.lit(1)).alias("copies"),
            slices_held(),
        ),
        "sketch-classes",
    )
    components = component_labels(_links_between(docs, classes, similar))
    copied = (
        classes.where("copies > 1")
        .join(components.withColumnRenamed("item", "doc"), "doc", "left")
        .select("set_a", "set_b", F.coalesce("component", "doc").alias("component"), "slices")
    )
    grouped = filled.join(for_each_slice(copied), ["set_a", "set_b", "slice"]).select(F.col("doc").alias("item"), "component")
    # An id with several texts may be in both lists: the smaller component holds for the id.
    every = grouped.unionByName(components).groupBy("item").agg(F.min("component").alias("component"))
    return (
        sketches.select("doc", "n_shingles")
        .join(every.withColumnRenamed("item", "doc"), "doc", "left")
        .select(
            F.col("doc").alias(id),
            "n_shingles",
            F.coalesce("component", "doc").alias("component_id"),
            F.coalesce(F.col("component") == F.col("doc"), F.lit(True)).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", similar: int = 80
) -> DataFrame:
    """Keep of each group of near-duplicate documents the one with the smallest id.

    All columns stay.  Rows that repeat an id stay or go together.
    """
    groups = near_duplicate_groups(docs, id, text, similar)
    dropped = stored(groups.where(~F.col("kept")).select(F.col(id)).distinct(), "near-duplicates")
    return docs.join(dropped, id, "left_anti")


def _links_between(docs: DataFrame, classes: DataFrame, similar: int) -> DataFrame:
    """Links (a, b) that connect all classes of similar sets, not every pair of them."""
    banded = in_slices(classes.select("doc", "registers").mapInArrow(_bands, "doc long, band long"), "doc")
    shared = (
        banded.groupBy("band")
        .agg(F.min("doc").alias("centre"), F.count(F.lit(1)).alias("members"), slices_held())
        .where("members > 1")
    )
    groups = stored(banded.join(for_each_slice(shared), ["band", "slice"]), "band-groups")
    # Both sides of this join and of those with the sets grow with the corpus, so neither is ever broadcast.
    sets = stored(
        docs.join(groups.select("doc").distinct().hint("merge"), "doc", "left_semi").mapInArrow(
            _shingled, "doc long, shingles binary"
        ),
        "shingle-sets",
    )
    registers = classes.select("doc", "registers")
    stars = (
        groups.where("doc != centre")
        .groupBy(F.col("centre").alias("a"), F.col("doc").alias("b"))
        .agg(F.max("members").alias("members"))
    )
    stars = stored(in_slices(stars, "b", F.ceil(F.col("members") / SLICE_ROWS)).drop("members"), "near-stars")
    likely = stored(_likely(stars, registers, similar), "likely-links")
    links = stored(_confirmed(likely, sets, similar), "near-links")

    # Groups that the links with their smallest member have not made one component.
    components = component_labels(links)
    labelled = groups.where("members > 2").join(
        components.withColumnRenamed("item", "doc"), "doc", "left"
    ).select("band", "slice", "doc", "members", F.coalesce("component", "doc").alias("component"))
    open_bands = (
        labelled.groupBy("band")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), slices_held())
        .where("low != high")
        .select("band", "slices")
    )
    blocks = F.ceil(F.col("members") / BLOCK_ROWS).cast("int")
    rest = (
        labelled.join(for_each_slice(open_bands), ["band", "slice"])
        .join(registers, "doc")
        .join(sets.hint("merge"), "doc")
        .withColumn("block", F.pmod(F.xxhash64("doc"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            "band",
            F.least("block", "other").alias("i"),
            F.greatest("block", "other").alias("j"),
            "block",
            "doc",
            "component",
            "registers",
            "shingles",
        )
    )
    return links.unionByName(rest.groupBy("band", "i", "j").applyInArrow(_joining_links(similar), "a long, b long"))


def _likely(pairs: DataFrame, registers: DataFrame, similar: int) -> DataFrame:
    """Pairs whose sketches do not rule out the similarity."""
    centres = for_each_slice(pairs.groupBy("a").agg(slices_held())).join(registers.toDF("a", "registers_a"), "a")
    both = pairs.join(registers.toDF("b", "registers_b"), "b").join(centres, ["a", "slice"])
    least = _least_estimate(similar)

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            estimates = _estimates(_registers(batch.column("registers_a")), _registers(batch.column("registers_b")))
            yield batch.select(["a", "b", "slice"]).filter(pa.array(estimates >= least))

    return both.mapInArrow(likely, "a long, b long, slice int")


def _confirmed(pairs: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""
    centres = for_each_slice(pairs.groupBy("a").agg(slices_held())).join(sets.toDF("a", "set_a").hint("merge"), "a")
    both = pairs.join(sets.toDF("b", "set_b").hint("merge"), "b").join(centres.hint("merge"), ["a", "slice"])

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= similar * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(confirmed, "a long, b long")


def _joining_links(similar: int):
    """Links that join components within one block of a group, or between two blocks.

    Every pair of members in different components is looked at; of the links found,
    those that join nothing new are left out, so there are fewer than members.
    """
    least = _least_estimate(similar)

    def links(key: tuple, rows: pa.Table) -> pa.Table:
        _, i, j = (k.as_py() for k in key)
        block, doc, component = (rows.column(c).to_numpy().copy() for c in ("block", "doc", "component"))
        registers = _registers(rows.column("registers").combine_chunks())
        sets = [np.frombuffer(x, np.uint64) for x in rows.column("shingles").to_pylist()]
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        a, b = [], []
        for x in left:
            others = right[component[right] != component[x]]
            others = others[_estimates(registers[x], registers[others]) >= least]
            if not len(others):
                continue
            sizes = np.array([len(sets[y]) for y in others])
            shingles = np.concatenate([sets[y] for y in others])
            at = np.minimum(np.searchsorted(sets[x], shingles), len(sets[x]) - 1)
            common = np.add.reduceat((sets[x][at] == shingles).astype(np.int64), np.cumsum(sizes) - sizes)
            linked = others[100 * common >= similar * (len(sets[x]) + sizes - common)]
            joined, first = np.unique(component[linked], return_index=True)
            a += [doc[x]] * len(first)
            b += list(doc[linked[first]])
            component[np.isin(component, joined)] = component[x]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return links


def _least_estimate(similar: int) -> float:
    share = similar / 100
    return share - MARGIN * (share * (1 - share) / REGISTERS) ** 0.5


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _estimates(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity from the share of equal registers, without those that are equal by chance."""
    return ((a == b).mean(axis=-1) - CHANCE) / (1 - CHANCE)


def _shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, in the order of text and hash: (which text, shingle)."""
    words = Words(texts, lower=True)
    first, shingle = words.windows(SHINGLE_WORDS)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    text = np.concatenate([words.text[first], short])
    shingle = np.concatenate([shingle, words.run_hash(words.first_word[short], words.counts[short])])
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    return text[new], shingle[new]


def _sketch(text: np.ndarray, shingle: np.ndarray, n: int) -> np.ndarray:
    """Registers of ``n`` texts, each with at least one shingle."""
    empty = np.uint64(2**VALUE_BITS)
    smallest = np.full(n * REGISTERS, empty, np.uint64)
    for attempt in range(2 * REGISTERS):
        value = mixed(shingle + np.uint64((attempt * 0x9E3779B97F4A7C15) % 2**64))
        if attempt < REGISTERS:
            register = ((value & np.uint64(0xFFFF)) * np.uint64(REGISTERS)) >> np.uint64(16)
        else:  # each register in turn takes all shingles
            register = attempt - REGISTERS
        slot = text * REGISTERS + np.asarray(register).astype(np.int64)
        free = smallest[slot] == empty
        np.minimum.at(smallest, slot[free], value[free] >> np.uint64(64 - VALUE_BITS))
        unfilled = (smallest.reshape(n, REGISTERS) == empty).any(axis=1)
        if not unfilled.any():
            break
        if attempt < REGISTERS:
            more = unfilled[text]
            text, shingle = text[more], shingle[more]
    fraction, exponent = np.frexp(smallest.astype(np.float64))
    mantissa = np.maximum((fraction * 2 - 1) * 2**MANTISSA_BITS, 0)
    zeros = VALUE_BITS - exponent
    return (zeros * 2**MANTISSA_BITS + mantissa.astype(np.int64)).astype(np.uint16).reshape(n, REGISTERS)


_SKETCH = T.StructType(
    [
        T.StructField("doc", T.LongType()),
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_a", T.LongType()),
        T.StructField("set_b", T.LongType()),
        T.StructField("registers", T.BinaryType()),
    ]
)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint and sketch of each document's shingle set."""
    for batch in batches:
        for rows in small_slices(batch, "text"):
            text, shingle = _shingle_sets(rows.column("text"))
            sizes = np.bincount(text, minlength=rows.num_rows)
            filled = np.flatnonzero(sizes)
            prints = np.zeros((2, rows.num_rows), np.uint64)
            sketches = np.full(rows.num_rows, None, object)
            if len(filled):
                starts = np.searchsorted(text, filled)
                for k, salt in enumerate((0x243F6A8885A308D3, 0x13198A2E03707344)):
                    prints[k, filled] = np.add.reduceat(mixed(shingle ^ np.uint64(salt)), starts)
                registers = _sketch(np.searchsorted(filled, text), shingle, len(filled))
                sketches[filled] = [r.tobytes() for r in registers]
            yield pa.record_batch(
                [
                    rows.column("doc"),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(prints[0].view(np.int64)),
                    pa.array(prints[1].view(np.int64)),
                    pa.array(sketches, pa.binary()),
                ],
                _SKETCH.names,
            )


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's full shingle set, sorted."""
    for batch in batches:
        for rows in small_slices(batch, "text"):
            text, shingle = _shingle_sets(rows.column("text"))
            ends = np.searchsorted(text, np.arange(rows.num_rows + 1))
            sets = [shingle[a:b].tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.record_batch([rows.column("doc"), pa.array(sets, pa.binary())], ["doc", "shingles"])


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and band: a hash of the band's number and registers."""
    for batch in batches:
        registers = _registers(batch.column("registers")).reshape(-1, BANDS, BAND_REGISTERS)
        band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), registers.shape[:2]).copy()
        for k in range(BAND_REGISTERS):
            band = mixed(band * np.uint64(0xD6E8FEB86659FD93) + registers[:, :, k])
        doc = np.repeat(batch.column("doc").to_numpy(), BANDS)
        yield pa.record_batch([pa.array(doc), pa.array(band.reshape(-1).view(np.int64))], ["doc", "band"])
