"""Alerts for times without any customer activity, corrected when late records disprove them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwell.functions.dates import click_timestamp
from clickwell.sinks.upsert import BATCH_COLUMN, latest_rows, read_latest, read_log, write_and_fold

SILENCE_SECONDS = 10 * 60


def activity(clicks: DataFrame, limit_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """The first and last click time in each slot of ``limit_seconds``.

    No silence fits into one slot, so these times are all it takes to find silences.
    """
    return (
        clicks.select(click_timestamp("clickTime").alias("t"))
        .where("t IS NOT NULL")
        .groupBy(F.floor(F.unix_seconds("t") / limit_seconds).alias("slot"))
        .agg(F.min("t").alias("first"), F.max("t").alias("last"))
    )


def merged_activity(log: DataFrame) -> DataFrame:
    """Stored activity with one row per slot, and the latest batch that added to it."""
    return log.groupBy("slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max(BATCH_COLUMN).alias(BATCH_COLUMN)
    )


def silences(log: DataFrame, limit_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Times between successive clicks that are more than ``limit_seconds`` apart.

    All slots are put in one order. Their number depends on the time that the
    stream has run (144 a day), not on its traffic.
    """
    following = F.lead("first").over(Window.orderBy("slot"))
    return (
        merged_activity(log)
        .select(F.col("last").alias("silent_from"), following.alias("silent_until"))
        .withColumn("seconds", F.unix_seconds("silent_until") - F.unix_seconds("silent_from"))
        .where(F.col("seconds") > limit_seconds)
    )


def silence_alerts_writer(
    activity_table: str, alerts_table: str, limit_seconds: int = SILENCE_SECONDS
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that stores what each micro-batch of clicks changes about the alerts.

    A batch raises alerts, moves the end of known ones, or withdraws them: then
    ``silent_until`` is null. A replayed batch compares with the batches before
    it only, so it stores the same changes again in the place of its first attempt.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        write_and_fold(activity(batch, limit_seconds), activity_table, batch_id, merged_activity)
        log = read_log(batch.sparkSession, activity_table)
        before = silences(log.where(F.col(BATCH_COLUMN) < batch_id), limit_seconds)
        now = silences(log.where(F.col(BATCH_COLUMN) <= batch_id), limit_seconds)
        changes = (
            before.select("silent_from", F.col("silent_until").alias("known_until"))
            .join(now, "silent_from", "full")
            .where(~F.col("known_until").eqNullSafe(F.col("silent_until")))
            .drop("known_until")
        )
        write_and_fold(changes, alerts_table, batch_id, lambda alerts: latest_rows(alerts, ["silent_from"]))

    return process


def current_alerts(spark: SparkSession, alerts_table: str) -> DataFrame:
    """The alerts that hold as of now: ``silent_from``, ``silent_until`` and ``seconds``."""
    return read_latest(spark, alerts_table, ["silent_from"]).where("silent_until IS NOT NULL")
