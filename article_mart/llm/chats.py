"""Training texts from logged chats, without the snapshots that a longer chat continues.

A chat that is logged after every turn leaves many conversations of which each
begins the next.  A rolling hash over the turns gives every beginning of every
conversation one value, so a conversation is a snapshot if the hash of all its turns
is the hash of a shorter beginning of another one.  An anti-join drops those; what is
left is rendered.

Turns are handled in blocks of a thousand, so a conversation that holds a third of
all turns is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TURNS = 1000


def render_chats(
    turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Keep conversations that none continues, and render them.

    Two conversations begin alike if their turns agree in number, role and text.  Of
    conversations that agree as a whole, the one with the smallest id stays.  A row
    that is repeated exactly counts once; several texts under one turn number are
    taken in the order of role and text.  A NULL turn number comes first, a NULL role
    or text is rendered as empty, and rows without an id are left out.

    Returns ``id``, ``part`` (from 0; one for every ``BLOCK_TURNS`` turn numbers, so
    nearly always the only one), ``turns`` and ``text``: each turn as
    ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line feed.
    Such marks inside a text lose their ``|`` signs.
    """
    rows = (
        turns.select(
            F.col(id).alias("conv"),
            F.col(turn).cast("long").alias("turn"),
            F.col(role).alias("role"),
            F.col(text).alias("said"),
        )
        .where("conv IS NOT NULL")
        .distinct()
        .withColumn("part", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-1)))
    )
    beginnings = _beginnings(rows)
    last = beginnings.groupBy("conv").agg(F.max_by(F.struct("one", "two"), F.struct("size", "one", "two")).alias("whole"), F.max("size").alias("size"))
    complete = last.groupBy("size", "whole").agg(F.min("conv").alias("conv"))
    ends = last.select("conv", F.col("size").alias("end"))
    # Distinct before the join: a first turn that a third of all chats share is one row.
    continued = (
        beginnings.join(ends, "conv").where("size < end").select("size", F.struct("one", "two").alias("whole")).distinct()
    )
    kept = complete.join(continued, ["size", "whole"], "left_anti").select("conv")
    return _rendered(rows.join(kept, "conv", "left_semi")).withColumnRenamed("conv", id)


def _beginnings(rows: DataFrame) -> DataFrame:
    """Number of turns and a 128-bit hash of every beginning: (conv, size, one, two).

    The hash of a beginning is the exclusive or of its turns' hashes, each of which
    covers the turn's number, so blocks are hashed apart and then put together.
    """
    missing = [F.isnull(c) for c in ("turn", "role", "said")]  # hashes pass over NULLs
    hashed = rows.select(
        "conv", "part", "turn",
        F.xxhash64("turn", "role", "said", *missing).alias("h1"),
        F.xxhash64(F.lit(1), "said", "role", "turn", *missing).alias("h2"),
    )
    before = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        hashed.groupBy("conv", "part")
        .agg(F.bit_xor("h1").alias("b1"), F.bit_xor("h2").alias("b2"), F.count(F.lit(1)).alias("n"))
        .select(
            "conv",
            "part",
            F.coalesce(F.bit_xor("b1").over(before), F.lit(0)).alias("b1"),
            F.coalesce(F.bit_xor("b2").over(before), F.lit(0)).alias("b2"),
            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n"),
        )
    )
    within = Window.partitionBy("conv", "part").orderBy("turn", "h1", "h2").rowsBetween(Window.unboundedPreceding, 0)
    running = hashed.select(
        "conv",
        "part",
        F.bit_xor("h1").over(within).alias("h1"),
        F.bit_xor("h2").over(within).alias("h2"),
        F.count(F.lit(1)).over(within).alias("m"),
    )
    return running.join(blocks, ["conv", "part"]).select(
        "conv",
        (F.col("n") + F.col("m")).alias("size"),
        F.col("h1").bitwiseXOR(F.col("b1")).alias("one"),
        F.col("h2").bitwiseXOR(F.col("b2")).alias("two"),
    )


def _rendered(rows: DataFrame) -> DataFrame:
    plain = lambda c: F.regexp_replace(F.coalesce(F.col(c), F.lit("")), r"<\|(im_start|im_end)\|>", "<$1>")
    line = F.concat(F.lit("<|im_start|>"), plain("role"), F.lit("\n"), plain("said"), F.lit("<|im_end|>\n"))
    return (
        rows.groupBy("conv", "part")
        .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-(2**63))).alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("said", F.lit("")).alias("said"), line.alias("line")))).alias("lines"))
        .select(
            "conv",
            (F.dense_rank().over(Window.partitionBy("conv").orderBy("part")) - 1).alias("part"),
            F.size("lines").cast("long").alias("turns"),
            F.concat_ws("", "lines.line").alias("text"),
        )
    )
