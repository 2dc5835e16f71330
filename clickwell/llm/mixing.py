"""Mixing document sources to target weights along a training run.

Each source has a weight schedule: its weight as a piecewise linear function
of training progress from 0 to 1. The schedule's integral is the source's
share of the whole mix; the part of the integral up to a moment says how many
of its words the run has asked for by then. Inverting that gives the moment at
which each document is due, and sorting the documents by it gives the
training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwell.llm.tables import read_table
from clickwell.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
BLOCKS = 4096
ORDER_SEED = 17


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, total_share: float, max_repeats: float) -> DataFrame:
    """Add ``target``: how many words the mix takes of each source.

    ``sources`` has a row per source with its ``source_size`` in words and
    its ``weight``. Together the sources get ``total_share`` times all words,
    by weight, but none more than ``max_repeats`` times its own; what a source
    can't use goes to the others by weight. With the sources in order of the
    level at which they fill up, the level that spends the total is found by
    running sums. This orders the sources, not the documents.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    fills_at = F.when(F.col("weight") > 0, cap / F.col("weight"))
    order = Window.orderBy("fills_at", "source")
    everything = Window.partitionBy()
    leveled = (
        sources.withColumn("cap", cap)
        .withColumn("fills_at", fills_at)
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(total_share)))
        .withColumn("weightless", F.col("fills_at").isNull())
    )
    filled = F.sum("cap").over(order.partitionBy("weightless").rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(
        order.partitionBy("weightless").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    level = F.when(
        ~F.col("weightless"), (F.col("total") - F.coalesce(filled, F.lit(0.0))) / open_weight
    )
    return (
        leveled.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
        .withColumn(
            "target",
            F.when(F.col("weightless"), F.lit(0.0)).otherwise(
                F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
            ),
        )
        .drop("cap", "fills_at", "total", "weightless", "level")
    )


def schedule_segments(knots: Column) -> Column:
    """The pieces of a schedule, each with the integral of the weight up to its start and end.

    ``knots`` is an array of ``(at, weight)`` with ``at`` rising from 0 to 1.
    """
    pieces = F.transform(
        F.sequence(F.lit(1), F.size(knots) - 1),
        lambda i: F.struct(
            F.element_at(knots, i)["at"].alias("start"),
            (F.element_at(knots, i + 1)["at"] - F.element_at(knots, i)["at"]).alias("length"),
            F.element_at(knots, i)["weight"].alias("first"),
            F.element_at(knots, i + 1)["weight"].alias("last"),
        ),
    )
    area = lambda p: p["length"] * (p["first"] + p["last"]) / 2
    return F.transform(
        pieces,
        lambda p, i: F.struct(
            p["start"].alias("start"),
            p["length"].alias("length"),
            p["first"].alias("first"),
            p["last"].alias("last"),
            F.aggregate(F.slice(pieces, F.lit(1), i), F.lit(0.0), lambda s, q: s + area(q)).alias("before"),
            F.aggregate(F.slice(pieces, F.lit(1), i + 1), F.lit(0.0), lambda s, q: s + area(q)).alias("after"),
        ),
    )


def due_at(demand: Column, segments: Column) -> Column:
    """The progress at which the integral of the weight reaches the share ``demand`` of the whole."""
    wanted = demand * F.element_at(segments, -1)["after"]
    piece = F.coalesce(
        F.get(F.filter(segments, lambda p: (p["after"] >= wanted) & (p["after"] > p["before"])), F.lit(0)),
        F.element_at(segments, -1),
    )
    area = wanted - piece["before"]
    slope = (piece["last"] - piece["first"]) / piece["length"]
    root = F.sqrt(F.greatest(piece["first"] * piece["first"] + 2 * slope * area, F.lit(0.0)))
    step = F.try_divide(2 * area, piece["first"] + root)
    return piece["start"] + F.least(F.coalesce(step, F.lit(0.0)), piece["length"])


def mix(
    docs: DataFrame,
    schedules: DataFrame,
    total_share: float = 1.5,
    max_repeats: float = 2.0,
    keep_unused: bool = False,
    blocks: int = BLOCKS,
) -> DataFrame:
    """The documents in training order, repeated or left out so that sources meet their targets.

    ``schedules`` has a row per source: ``source`` (null stands for documents
    without one) and ``knots``, an array of ``(at, weight)``. Sources without
    a schedule, with no weight or without words are left out. A source's
    documents come in a fixed random order, again from the start when they are
    used up, and the copy in whose middle the target is reached decides: it is
    taken if more than half of it is wanted. So a source misses its target by
    half a document at most, and reruns give the same mix.

    Returns the columns of ``docs`` and ``_size`` (words), ``_source_size``,
    ``_target``, ``_copies`` (of this document in the mix), ``_copy`` (from 1)
    and ``_position`` (training progress, 0 to 1), sorted by position across
    partitions. Names that begin with an underscore are taken; ``docs`` must not
    use them. With ``keep_unused``, documents that the mix leaves out have
    one row with null ``_copy`` and ``_position``, at the start.

    Running word counts are kept per block of a source's random order, then
    within each block, so that a source with most of the documents is spread
    over ``blocks`` groups.
    """
    spark = docs.sparkSession
    work_dir(spark)
    text_hash = F.xxhash64(F.lit(ORDER_SEED), "doc_id", "text")
    sized = docs.select(
        "*",
        word_count(F.col("text")).alias("_size"),
        text_hash.alias("_order"),
        F.pmod(F.shiftright(text_hash, 20), F.lit(blocks)).alias("_block"),
    )
    counted = (
        sized.groupBy("source", "_block").agg(F.sum("_size").alias("block_size")).checkpoint()
    )
    sources = (
        counted.groupBy("source")
        .agg(F.sum("block_size").alias("source_size"))
        .join(schedules.select(F.col("source").alias("_named"), "knots"), F.col("source").eqNullSafe(F.col("_named")), "left")
        .withColumn("segments", F.when(F.size("knots") > 1, schedule_segments(F.col("knots"))))
        .withColumn("weight", F.coalesce(F.element_at("segments", -1)["after"], F.lit(0.0)))
        .select("source", "source_size", "segments", "weight")
    )
    targets = source_targets(sources, total_share, max_repeats).withColumnRenamed("source", "_named")
    in_source = Window.partitionBy("source").orderBy("_block")
    before_block = F.sum("block_size").over(in_source) - F.col("block_size")
    starts = (
        counted.withColumn("_before", before_block)
        .join(targets, F.col("source").eqNullSafe(F.col("_named")))
        .select(
            F.col("source").alias("_named"),
            F.col("_block").alias("_in_block"),
            "_before",
            F.col("source_size").alias("_source_size"),
            F.col("target").alias("_target"),
            F.col("segments").alias("_segments"),
        )
    )
    in_block = Window.partitionBy("source", "_block").orderBy("_order", "doc_id")
    middle = (
        F.col("_before")
        + F.sum("_size").over(in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        - F.col("_size") / 2
    )
    placed = (
        sized.join(
            starts,
            F.col("source").eqNullSafe(F.col("_named")) & (F.col("_block") == F.col("_in_block")),
        )
        .withColumn("_middle", middle)
        .withColumn(
            "_copies",
            F.greatest(
                F.coalesce(
                    F.ceil(F.try_divide(F.col("_target") - F.col("_middle"), F.col("_source_size"))),
                    F.lit(0),
                ),
                F.lit(0),
            ).cast("int"),
        )
    )
    numbers = F.when(F.col("_copies") > 0, F.sequence(F.lit(1), F.col("_copies")))
    spread = placed.select("*", (F.explode_outer if keep_unused else F.explode)(numbers).alias("_copy"))
    demand = ((F.col("_copy") - 1) * F.col("_source_size") + F.col("_middle")) / F.col("_target")
    return (
        spread.withColumn("_position", due_at(demand, F.col("_segments")))
        .select(*docs.columns, "_size", "_source_size", "_target", "_copies", "_copy", "_position", "_order")
        .repartitionByRange("_position", "_order")
        .sortWithinPartitions("_position", "_order", "_copy")
        .drop("_order")
    )


def rotating_schedules(docs: DataFrame) -> DataFrame:
    """A schedule for each source of ``docs``: the sources, by name, weigh 3, 1 and 2 in turn.

    The heavy sources fade from 4 to 2 along the run, the light ones grow from
    0 to 2, and the others stay at 2. Documents without a source come last.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    knot = lambda at, weight: F.struct(F.lit(at).alias("at"), F.lit(weight).alias("weight"))
    line = lambda first, last: F.array(knot(0.0, first), knot(1.0, last))
    return docs.select("source").distinct().select(
        "source",
        F.when(number % 3 == 0, line(4.0, 2.0))
        .when(number % 3 == 1, line(0.0, 2.0))
        .otherwise(line(2.0, 2.0))
        .alias("knots"),
    )


def source_mix_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of 1.5 times all words takes of each of the ``documents``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mixed = mix(docs, rotating_schedules(docs), keep_unused=True)
    return mixed.where("_copy IS NULL OR _copy = 1").select(
        "doc_id",
        F.col("_size").alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        (F.col("_size") * F.col("_copies")).alias("taken"),
        F.col("_position").alias("first_position"),
    )
