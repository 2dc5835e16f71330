"""Formatting logged conversations, once each.

A chat service logs a conversation again after every turn, so most logged
conversations are the beginning of a longer one. Rolling hashes over the turns
identify every beginning; a conversation that equals the beginning of another
is left out, and the rest is rendered with a chat template.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwell.llm.tables import read_table

START = "<|im_start|>"
END = "<|im_end|>"


def rolling_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place``, ``first`` and ``second``: two hashes of all turns up to each place, and the ``length``.

    Turns are ordered by ``turn``, nulls first, then by role and content.
    Repeated rows of a conversation count once; rows without ``conv_id`` are
    left out. Turn numbers only give the order.
    """
    content = F.struct(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "one", "other")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same = lambda name: F.lag(name).over(in_order).eqNullSafe(F.col(name))
    return (
        turns.where("conv_id IS NOT NULL")
        .select(
            "conv_id", "turn", F.xxhash64(content).alias("one"), F.xxhash64(F.lit(1), content).alias("other")
        )
        .withColumn(
            "repeat",
            same("turn") & same("one") & same("other") & (F.row_number().over(in_order) > 1),
        )
        .where("NOT repeat")
        .withColumn("place", F.row_number().over(in_order))
        .select(
            "conv_id",
            "place",
            F.bit_xor(F.xxhash64("place", "one")).over(so_far).alias("first"),
            F.bit_xor(F.xxhash64("place", "other")).over(so_far).alias("second"),
            F.count(F.lit(1)).over(Window.partitionBy("conv_id")).alias("length"),
        )
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, length, copies`` of conversations that are not the beginning of a longer one.

    Of equal conversations that with the smallest ``conv_id`` stays; ``copies``
    counts them.
    """
    hashes = rolling_hashes(turns)
    key = ["place", "first", "second"]
    whole = (
        hashes.where("place = length")
        .groupBy(*key)
        .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    )
    beginnings = hashes.where("place < length").select(*key).distinct()
    return whole.join(beginnings, key, "left_anti").select("conv_id", F.col("place").alias("length"), "copies")


def render(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, copies, text``: each maximal conversation in one text.

    Every turn becomes a start mark with its role, its text and an end mark.
    A null text is empty; a null role is written as ``unknown``. Columns other
    than ``conv_id``, ``turn``, ``role`` and ``text`` are not read.
    """
    turn = F.struct("turn", F.xxhash64("hashed").alias("one"), F.xxhash64(F.lit(1), "hashed").alias("other"), "role", "text")
    spoken = lambda t: F.concat(
        F.lit(START), F.coalesce(t["role"], F.lit("unknown")), F.lit("\n"), F.coalesce(t["text"], F.lit("")), F.lit(f"{END}\n")
    )
    hashed = F.struct(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    return (
        turns.select("conv_id", "turn", "role", "text", hashed.alias("hashed"))
        .join(maximal_conversations(turns), "conv_id")
        .groupBy("conv_id", "length", "copies")
        .agg(F.sort_array(F.array_distinct(F.collect_list(turn))).alias("said"))
        .select(
            "conv_id",
            F.col("length").alias("n_turns"),
            "copies",
            F.array_join(F.transform("said", spoken), "").alias("text"),
        )
    )


def chat_texts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logged ``conversations``, each in its longest version, as texts for training."""
    return render(read_table(spark, tables_dir, "conversations"))
