"""Chat transcripts for training, without snapshots of unfinished conversations.

Chat logs often store a conversation again after every turn.  A rolling hash
over the turns names every prefix of every conversation; those that are a
prefix of a longer one are dropped by an anti-join, and of equal ones the
smallest id stays.  The rest is rendered with role markers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentlens.llm.storage import stored

#: Turns hashed or rendered together; a long conversation spans several such blocks.
BLOCK_TURNS = 256
START, END = "<|im_start|>", "<|im_end|>"


def _hashes(position: Column) -> list[Column]:
    """Two independent hashes of a turn at its position."""
    parts = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    return [F.xxhash64(position, *parts), F.xxhash64(F.lit(17), *parts, position)]


def with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add ``position`` (from 1) and ``prefix``, which names the conversation up to that turn.

    Turns are ordered by turn, role and text.  A scan in two steps keeps long
    conversations apart: first within blocks of turn numbers, then over the
    blocks' totals.
    """
    blocks = turns.withColumn("block", F.floor(F.coalesce("turn", F.lit(-1)) / BLOCK_TURNS))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (blocks.groupBy("conv_id", "block").agg(F.count("*").alias("n"))
               .withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0))))
    within = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    placed = (blocks.join(offsets.drop("n"), ["conv_id", "block"])
              .withColumn("position", F.col("offset") + F.row_number().over(within)))
    one, two = _hashes(F.col("position"))
    placed = placed.withColumns({"one": one, "two": two})
    totals = (placed.groupBy("conv_id", "block").agg(F.bit_xor("one").alias("x"), F.bit_xor("two").alias("y"))
              .withColumns({"x": F.coalesce(F.bit_xor("x").over(before), F.lit(0)),
                            "y": F.coalesce(F.bit_xor("y").over(before), F.lit(0))}))
    so_far = within.rowsBetween(Window.unboundedPreceding, 0)
    return (placed.join(totals, ["conv_id", "block"])
            .withColumn("prefix", F.struct("position", F.bit_xor("one").over(so_far).bitwiseXOR(F.col("x")).alias("x"),
                                           F.bit_xor("two").over(so_far).bitwiseXOR(F.col("y")).alias("y")))
            .select(*turns.columns, "position", "prefix"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id and number of turns of the conversations that no other one continues or repeats."""
    whole = (turns.groupBy("conv_id").agg(F.max("prefix").alias("prefix"))
             .groupBy("prefix").agg(F.min("conv_id").alias("conv_id")))
    ends = turns.groupBy("conv_id").agg(F.max("position").alias("turns"))
    continued = turns.join(ends, "conv_id").where("position < turns").select("prefix").distinct()
    return whole.join(continued, "prefix", "left_anti").select("conv_id", F.col("prefix.position").alias("turns"))


def render_conversations(conversations: DataFrame) -> DataFrame:
    """Maximal conversations as marked-up text.

    ``conversations`` has conv_id, turn, role and text; rows without conv_id
    are left out, repeated rows are turns of their own, and null roles and
    texts are empty.  Returns conv_id, turns (their number), part (from 0) and
    text: the parts of a conversation, joined in order, are its transcript.
    Only conversations of more than BLOCK_TURNS turns have several parts.
    Markers that occur in a turn's own text lose their bars.
    """
    turns = stored(with_prefix_hashes(
        conversations.where("conv_id is not null").select("conv_id", "turn", "role", "text")), "hashed-turns")
    own = lambda c: F.regexp_replace(F.coalesce(c, F.lit("")), r"<\|(im_start|im_end)\|>", "<$1>")
    line = F.concat(F.lit(START), own("role"), F.lit("\n"), own("text"), F.lit(f"{END}\n"))
    return (turns.join(maximal_conversations(turns), "conv_id")
            .groupBy("conv_id", "turns", F.floor((F.col("position") - 1) / BLOCK_TURNS).alias("part"))
            .agg(F.array_sort(F.collect_list(F.struct("position", line.alias("line")))).alias("lines"))
            .select("conv_id", "turns", "part", F.array_join("lines.line", "").alias("text")))
