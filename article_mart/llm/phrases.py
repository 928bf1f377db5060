"""Phrases whose words occur together more often than by chance, from depth-limited suffix trees.

Every word begins a suffix: the words from there on, up to five and within its piece
of text.  A tree of all suffixes has a node for each phrase, and the leaves below a
node add up to how often the phrase occurs.  The tree is too large for one task, so
suffixes are divided by their first words.  A prefix that occurs too often for the
memory of a task is replaced by the prefixes one word longer, and small prefixes are
grouped until a group fills that memory.  The subtree of a group is built on its own,
by sorting its suffixes.

No phrase occurs more often than its rarest word or pair of neighbours, so suffixes end
before one that is too rare.  Documents are dealt into parts of a few megabytes, and equal
suffixes of a part travel as one leaf with their number.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from article_mart.llm.parts import dealt_documents, documents_of, joined, looked_up, unpacked
from article_mart.llm.words import Words, mixed, small_slices, text_bytes
from article_mart.session import stored

MOST_WORDS = 5
PART_BYTES = 8_000_000

# Suffixes that one task sorts; a prefix with more of them is made longer.
GROUP_SUFFIXES = 6_000_000
LONGER = -1

# Tasks that look for the best phrases of one language before the last one compares theirs.
RANKING_TASKS = 256

# Language of documents that name none, and marks that end a piece of text beside line breaks.
NO_LANGUAGE = "und"
_BREAKS = np.arange(256, dtype=np.uint8)
_BREAKS[[ord(c) for c in ".,;:!?"]] = ord("\n")


def collocations(
    docs: DataFrame, least: int = 100, first: int = 2000, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The phrases of two to five words that stand out most in each language.

    Only A-Z are lower-cased.  Texts are cut into pieces at ``. , ; : ! ?`` and line
    breaks (U+000A to U+000D), and pieces into words at spaces and tabs.  Candidates occur
    at least ``least`` times.  Cutting a candidate in two gives a score of
    ``1000 * a * n / (l * r)``, rounded down: ``a``, ``l`` and ``r`` count the phrase, its
    first part and the rest, ``n`` all words of the language.  The cut with the lowest
    score counts, the earliest of several.  A candidate that lies in a longer one with
    the same count is dropped, as it never occurs alone.

    Returns the ``first`` phrases of each language by score, then count, then text in
    byte order: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.  A NULL text is
    empty, a NULL language counts as ``und``, and repeated rows count separately.
    """
    nodes = stored(phrase_counts(docs, least, text, lang), "phrases")
    # One row for each language, stored so that Spark knows how few they are.
    total = stored(nodes.where("size(words) = 0").select("lang", F.col("f").alias("n")), "language-words")
    phrases = nodes.where("size(words) > 0")
    counts = phrases.select("lang", F.array_join("words", " ").alias("phrase"), "f")
    candidates = phrases.where("size(words) > 1").select("lang", "words", F.col("f").alias("a"))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select(
        "lang",
        part(1, F.size("words")).alias("phrase"),
        "a",
        "k",
        part(1, F.col("k")).alias("left"),
        part(F.col("k") + 1, F.size("words")).alias("right"),
    )
    named = lambda phrase, f: counts.select("lang", F.col("phrase").alias(phrase), F.col("f").alias(f))
    scored = cuts.join(named("left", "l"), ["lang", "left"]).join(named("right", "r"), ["lang", "right"]).join(total, "lang")
    wide = lambda c: F.col(c).cast("decimal(18,0)")  # products of these stay exact
    scored = scored.withColumn("all", F.lit(1000).cast("decimal(4,0)") * wide("a") * F.col("n").cast("decimal(16,0)"))
    scored = scored.withColumn("score", F.expr("`all` div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))

    # Where each candidate's own parts begin and how long they are.
    inner = candidates.where("size(words) > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.size("words") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)))
    inner = inner.select("lang", part(F.col("start"), F.col("length")).alias("phrase"), "a")
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = lowest.join(inner, ["lang", "phrase"], "left").where("longer IS NULL OR longer < cut.a")
    # A language may hold most phrases: each of many tasks finds the first of its share, then one those of all.
    alone = alone.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_TASKS)))
    order = [F.desc("cut.score"), F.desc("cut.a"), "phrase"]
    for rivals in (["lang", "share"], ["lang"]):
        alone = alone.withColumn("rank", F.row_number().over(Window.partitionBy(*rivals).orderBy(*order)))
        alone = alone.where(F.col("rank") <= first)
    return alone.select("lang", "rank", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")


def phrase_counts(docs: DataFrame, least: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """How often each phrase of up to five words occurs, for those that occur at least ``least`` times.

    Returns ``lang``, ``words`` and ``f``.  The phrase without words counts all words of
    the language.
    """
    dealt, parts = dealt_documents(docs, text, PART_BYTES)
    by_part = dealt.groupBy("part")
    buckets = parts // 8 + 1
    most = GROUP_SUFFIXES

    def grouped(counted: DataFrame, length: int) -> DataFrame:
        schema = "part long, length int, keys binary, groups binary, longer boolean"
        by_bucket = counted.groupBy("bucket")
        return stored(by_bucket.applyInArrow(lambda rows: _grouped_prefixes(rows, least, length, most), schema), "prefixes")

    def longer_counts(prefixes: DataFrame, length: int) -> DataFrame:
        return by_part.cogroup(prefixes.groupBy("part")).applyInArrow(
            lambda rows, known: _prefix_counts(rows, known, text, lang, length, buckets), counts
        )

    counts = "bucket long, part long, keys binary, counts binary"
    words = by_part.applyInArrow(lambda rows: _prefix_counts(rows, None, text, lang, 1, buckets), counts)
    found = prefixes = grouped(words, 1)
    length = 1
    while not found.where("longer").isEmpty():  # ends at the latest with whole suffixes, which are never too many
        length += 1
        found = grouped(longer_counts(prefixes, length), length)
        prefixes = prefixes.unionByName(found)
    pairs = by_part.cogroup(prefixes.groupBy("part")).applyInArrow(
        lambda rows, known: _pair_counts(rows, known, text, lang, parts), counts
    )
    frequent = pairs.groupBy("bucket").applyInArrow(lambda rows: _frequent_pairs(rows, least), "part long, pairs binary")
    prefixes = prefixes.unionByName(frequent, allowMissingColumns=True)
    leaves = by_part.cogroup(prefixes.groupBy("part")).applyInArrow(
        lambda rows, known: _leaves(rows, known, text, lang, parts),
        "lang string, group long, words array<string>, paths binary, complete binary, counts binary",
    )
    nodes = leaves.groupBy("lang", "group").applyInArrow(
        lambda rows: _subtree(rows, least), "lang string, words array<string>, f long"
    )
    # Nodes above the prefixes that divide the tree have leaves in several groups.
    return nodes.groupBy("lang", "words").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | (F.size("words") == 0))


class _Suffixes:
    """The suffixes that begin at each word of some texts."""

    def __init__(self, texts: pa.Array, languages: np.ndarray):
        data, starts = text_bytes(texts)
        data = _BREAKS[data]
        texts = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
        self.words = words = Words(texts, lower=True)
        breaks = np.concatenate([[0], np.cumsum((data >= 10) & (data <= 13))])
        n = len(words)
        new = np.ones(n + 1, bool)
        new[1:-1] = (breaks[words.start[1:]] > breaks[words.end[:-1]]) | (words.text[1:] != words.text[:-1])
        pieces = np.flatnonzero(new)
        # Words from each one to the end of its piece.
        self.room = np.minimum(np.repeat(pieces[1:], np.diff(pieces)) - np.arange(n), MOST_WORDS)
        self.language = languages[words.text]

    def keys(self, at: np.ndarray, length) -> np.ndarray:
        """A hash of the language and the first words of the suffixes ``at``."""
        return mixed(self.words.run_hash(at, length) ^ self.language[at])


def _parts_of(rows: pa.Table, text: str, lang: str):
    """A part's suffixes, a small slice of documents at a time, with the hash of each language."""
    documents = documents_of(rows)
    languages = pc.fill_null(documents.field(lang).cast(pa.string()), NO_LANGUAGE).dictionary_encode()
    hashes = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in languages.dictionary.to_pylist()]
    hashes = np.array(hashes, np.uint64)
    batch = pa.record_batch([documents.field(text).cast(pa.large_string()), languages.indices], ["text", "language"])
    for some in small_slices(batch, "text"):
        yield _Suffixes(some.column("text"), hashes[some.column("language").to_numpy()]), some.column("language").to_numpy()


class _Prefixes:
    """What is known of the prefixes of one part: their groups, or that they are made longer, and frequent pairs."""

    def __init__(self, known: pa.Table, buckets: int = 0):
        self.buckets = buckets
        if buckets:
            self.pairs = np.sort(joined(unpacked(known.column("pairs").drop_null(), np.uint64), np.uint64))
        known = known.filter(pc.is_valid(known.column("keys")))
        keys, groups = unpacked(known.column("keys"), np.uint64), unpacked(known.column("groups"), np.int64)
        lengths = known.column("length").to_numpy()
        self.keys, self.groups = [], []
        for length in range(1, MOST_WORDS + 1):
            at = np.flatnonzero(lengths == length)
            some = joined([keys[i] for i in at], np.uint64)
            order = np.argsort(some)
            self.keys.append(some[order])
            self.groups.append(joined([groups[i] for i in at], np.int64)[order])

    def placed(self, suffixes: _Suffixes, most: int = MOST_WORDS):
        """Cut suffixes before rare words and find their groups by prefixes of up to ``most`` words.

        Returns the length of each suffix, its group, the length of the prefix that
        decides the group, and which suffixes are not placed yet.
        """
        n = len(suffixes.words)
        word, frequent = looked_up(self.keys[0], suffixes.keys(np.arange(n), 1))
        length = np.minimum(suffixes.room, _run_lengths(frequent))
        if self.buckets:
            follows = length > 1
            follows[follows] = looked_up(self.pairs, _pair_keys(suffixes, np.flatnonzero(follows), self.buckets))[1]
            length = np.minimum(length, _run_lengths(follows) + 1)
        # Suffixes that end at a prefix made longer are complete in no group.
        group, decides = np.zeros(n, np.int64), np.full(n, MOST_WORDS + 1, np.int8)
        waiting = np.flatnonzero(length > 0)
        for words in range(1, most + 1):
            waiting = waiting[length[waiting] >= words]
            if not len(waiting):
                break
            at, found = looked_up(self.keys[words - 1], suffixes.keys(waiting, words))
            length[waiting[~found]] = words - 1
            waiting, to = waiting[found], self.groups[words - 1][at[found]]
            group[waiting[to != LONGER]] = to[to != LONGER]
            decides[waiting[to != LONGER]] = words
            waiting = waiting[to == LONGER]
        return word, length, group, decides, waiting


def _run_lengths(true: np.ndarray) -> np.ndarray:
    """How many values in a row are true from each one on."""
    places = np.arange(len(true))
    next_false = np.minimum.accumulate(np.where(true, len(true), places)[::-1])[::-1]
    return next_false - places


def _pair_keys(suffixes: _Suffixes, at: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and half of the hash of the first two words; a false match only leaves a suffix longer than it need be."""
    keys = suffixes.keys(at, 2)
    return ((keys & np.uint64(0xFFFFFFFF)) % np.uint64(buckets) << np.uint64(32)) | (keys >> np.uint64(32))


def _pair_counts(rows: pa.Table, known: pa.Table, text: str, lang: str, buckets: int) -> pa.Table:
    """How often each pair of neighbours occurs in a part, if both words are frequent."""
    keys = []
    if rows.num_rows:
        prefixes = _Prefixes(known)
        for suffixes, _ in _parts_of(rows, text, lang):
            length = prefixes.placed(suffixes, 0)[1]
            keys.append(_pair_keys(suffixes, np.flatnonzero(length > 1), buckets))
    keys, counts = np.unique(joined(keys, np.uint64), return_counts=True)
    part = rows.column("part")[0].as_py() if rows.num_rows else 0
    return _by_bucket(part, (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32), counts)


def _by_bucket(part: int, bucket: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Keys of a part and their counts, packed by the bucket they are sorted by."""
    used, begin = np.unique(bucket, return_index=True)
    spans = list(zip(begin, [*begin[1:], len(keys)]))
    return pa.table(
        {
            "bucket": used,
            "part": np.full(len(used), part),
            "keys": pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
            "counts": pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in spans], pa.binary()),
        }
    )


def _totals(rows: pa.Table, keys: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a bucket that occur often enough in all parts together, and how often."""
    index, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(index), np.int64)
    np.add.at(total, at, np.concatenate(unpacked(rows.column("counts"), np.uint32)))
    return index[total >= least], total[total >= least]


def _frequent_pairs(rows: pa.Table, least: int) -> pa.Table:
    """Tell each part which of its pairs are frequent enough."""
    keys = unpacked(rows.column("keys"), np.uint32)
    index, _ = _totals(rows, keys, least)
    bucket = np.uint64(rows.column("bucket")[0].as_py()) << np.uint64(32)
    pairs = [(bucket | own[looked_up(index, own)[1]]).astype(np.uint64).tobytes() for own in keys]
    return pa.table({"part": rows.column("part"), "pairs": pa.array(pairs, pa.binary())})


def _prefix_counts(rows: pa.Table, known: pa.Table | None, text: str, lang: str, length: int, buckets: int) -> pa.Table:
    """How often each prefix of ``length`` words occurs in a part, among those that are still too large when shorter."""
    keys = []
    if rows.num_rows and (known is None or pc.any(known.column("longer")).as_py()):
        prefixes = _Prefixes(known) if known is not None else None
        for suffixes, _ in _parts_of(rows, text, lang):
            at = np.arange(len(suffixes.words))
            if prefixes is not None:
                _, room, _, _, at = prefixes.placed(suffixes, length - 1)
                at = at[room[at] >= length]
            keys.append(suffixes.keys(at, length))
    keys, counts = np.unique(joined(keys, np.uint64), return_counts=True)
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    part = rows.column("part")[0].as_py() if rows.num_rows else 0
    return _by_bucket(part, bucket[order], keys[order], counts[order])


def _grouped_prefixes(rows: pa.Table, least: int, length: int, most: int) -> pa.Table:
    """Fill groups of ``most`` suffixes with the prefixes of a bucket that are frequent enough, and tell each part the groups of its own."""
    keys = unpacked(rows.column("keys"), np.uint64)
    index, total = _totals(rows, keys, least)
    # Equal suffixes of a part travel as one, so whole suffixes need not be divided.
    longer = (total > most) if length < MOST_WORDS else np.zeros(len(total), bool)
    filled = np.cumsum(np.where(longer, 0, np.minimum(total, most))) // most
    bucket = rows.column("bucket")[0].as_py()
    group = np.where(longer, LONGER, ((bucket * MOST_WORDS + length) << 24) + filled)
    out = []
    for own in keys:
        place, found = looked_up(index, own)
        out.append((own[found], group[place[found]]))
    return pa.table(
        {
            "part": rows.column("part"),
            "length": pa.array(np.full(len(out), length, np.int32)),
            "keys": pa.array([k.tobytes() for k, _ in out], pa.binary()),
            "groups": pa.array([g.tobytes() for _, g in out], pa.binary()),
            "longer": pa.array([bool((g == LONGER).any()) for _, g in out]),
        }
    )


def _leaves(rows: pa.Table, known: pa.Table, text: str, lang: str, buckets: int) -> pa.Table:
    """Distinct suffixes of a part with their number, by language and group; words are numbers in a list beside them."""
    out: dict[str, list] = {name: [] for name in ("lang", "group", "words", "paths", "complete", "counts")}
    found, spelling = [], {}
    if rows.num_rows:
        prefixes = _Prefixes(known, buckets)
        for suffixes, language in _parts_of(rows, text, lang):
            words = suffixes.words
            word, length, group, decides, _ = prefixes.placed(suffixes)
            keys = suffixes.keys(np.arange(len(words)), length)
            _, one, count = np.unique(keys, return_index=True, return_counts=True)
            place = np.minimum(one[:, None] + np.arange(MOST_WORDS), len(words) - 1)
            path = np.where(np.arange(MOST_WORDS) < length[one][:, None], word[place] + 1, 0).astype(np.int32)
            found.append((keys[one], count, path, group[one], decides[one], language[words.text[one]]))
            numbers, at = np.unique(word[length > 0], return_index=True)
            at = np.flatnonzero(length > 0)[at]
            for number, a, b in zip(numbers.tolist(), words.start[at], words.end[at]):
                if number not in spelling:
                    spelling[number] = words.data[a:b].tobytes().lower().decode()
    if found:
        keys, count, path, group, decides, language = (np.concatenate(column) for column in zip(*found))
        _, one, same = np.unique(keys, return_index=True, return_inverse=True)
        total = np.zeros(len(one), np.int64)
        np.add.at(total, same, count)
        path, group, decides, language = path[one], group[one], decides[one], language[one]
        order = np.lexsort((path[:, 0], group, language))
        edges = np.flatnonzero((np.diff(group[order], prepend=-2) != 0) | (np.diff(language[order], prepend=-2) != 0))
        names = pc.fill_null(documents_of(rows).field(lang).cast(pa.string()), NO_LANGUAGE).dictionary_encode().dictionary
        for a, b in zip(edges, [*edges[1:], len(order)]):
            some = order[a:b]
            used, local = np.unique(path[some], return_inverse=True)
            words = [spelling[number - 1] for number in used.tolist() if number]
            local = local.reshape(-1, MOST_WORDS) + (1 if used[0] else 0)
            out["lang"].append(names[int(language[some[0]])].as_py())
            out["group"].append(int(group[some[0]]))
            out["words"].append(words)
            out["paths"].append(local.T.astype(np.uint16 if len(words) < 2**16 else np.uint32).tobytes())
            out["complete"].append(decides[some].tobytes())
            out["counts"].append(total[some].astype(np.uint32).tobytes())
    kinds = (pa.string(), pa.int64(), pa.list_(pa.string()), pa.binary(), pa.binary(), pa.binary())
    return pa.table([pa.array(column, kind) for column, kind in zip(out.values(), kinds)], list(out))


def _subtree(rows: pa.Table, least: int) -> pa.Table:
    """Phrases of a group that occur at least ``least`` times, from its sorted suffixes.

    Nodes that have leaves in other groups too are returned whatever their count.
    """
    counts = np.concatenate(unpacked(rows.column("counts"), np.uint32)).astype(np.int64)
    complete = np.concatenate(unpacked(rows.column("complete"), np.int8))
    lists = rows.column("words").combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    spelled = lists.flatten().dictionary_encode()
    number, first = spelled.indices.to_numpy() + 1, 0
    paths = []
    for packed, size in zip(rows.column("paths").to_pylist(), lists.value_lengths().to_pylist()):
        own = np.concatenate([[0], number[first : first + size]]).astype(np.int32)
        first += size
        paths.append(own[np.frombuffer(packed, np.uint16 if size < 2**16 else np.uint32).reshape(MOST_WORDS, -1)])
    path = np.concatenate(paths, axis=1)
    order = np.lexsort(path[::-1])
    path, counts, complete = path[:, order], counts[order], complete[order]
    new = np.zeros(len(order), bool)
    new[0] = True
    words, f = [[]], [int(counts.sum())]
    names = np.array(["", *spelled.dictionary.to_pylist()], object)
    for depth in range(1, MOST_WORDS + 1):
        column = path[depth - 1]
        new[1:] |= column[1:] != column[:-1]
        node = np.flatnonzero(new)
        total = np.add.reduceat(counts, node)
        shown = (column[node] > 0) & ((total >= least) | (complete[node] > depth))
        words += names[path[:depth, node[shown]].T].tolist()
        f += total[shown].tolist()
    lang = [rows.column("lang")[0].as_py()] * len(f)
    return pa.table([pa.array(lang, pa.string()), pa.array(words, pa.list_(pa.string())), pa.array(f, pa.int64())], ["lang", "words", "f"])
