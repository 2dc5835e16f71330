"""Streaming reports over the click stream.

Each report is a streaming query with a checkpoint. Reports that join the
dimensions count every micro-batch on its own and store what it adds. The
others are streaming aggregates: they run without a
watermark so that every record counts however late it arrives; their state
is keyed by time bucket (or visitor, or partition), lives in the RocksDB state
store, and the updated rows of every micro-batch go to a keyed table
(``clickwell.sinks.upsert``) whose latest row per key is the current result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from clickwell.functions.dates import click_timestamp
from clickwell.functions.visitors import stream_visitor_key
from clickwell.operators.clean import drop_empty_sessions
from clickwell.operators.joins import bounded_broadcast, join_products, join_users
from clickwell.operators.sessionize import merge_intervals, sessionize
from clickwell.sinks.upsert import (
    BATCH_COLUMN,
    batch_path,
    read_appended,
    read_latest,
    read_log,
    read_totals,
    summed_rows,
    upsert_writer,
    write_and_fold,
    write_batch,
)
from clickwell.sources.stream import decode_messages, parse_click_stream
from clickwell.schema import CLICK_WIDTH
from clickwell.streaming.runner import for_each_batch, release_on_end

LATE_AFTER_MS = 10 * 60 * 1000


def _stream_facts(clicks: DataFrame) -> DataFrame:
    return (
        clicks.withColumn("t", click_timestamp("clickTime"))
        .where(F.col("t").isNotNull())
        .withColumn("hour", F.date_trunc("hour", "t"))
        .withColumn("visitor", stream_visitor_key("swId"))
    )


def start_keyed(aggregated: DataFrame, keys: list[str], table: str, checkpoint: str, trigger=None):
    """Run an update-mode aggregate by ``keys`` into a keyed table at ``table``."""
    return for_each_batch(aggregated, upsert_writer(table, keys), checkpoint, trigger=trigger, output_mode="update")


# Counts of joined clicks ---------------------------------------------------------

JOINED_FIELDS = ["sessionId", "clickTime", "productUrl", "swId"]


def start_counts(
    clicks: DataFrame,
    count: Callable[[DataFrame, DataFrame, DataFrame], DataFrame],
    products: DataFrame,
    users: DataFrame,
    table: str,
    checkpoint: str,
    trigger=None,
) -> StreamingQuery:
    """Store ``count(clicks, products, users)`` of every micro-batch; read the sums with ``read_totals``.

    The last column of what ``count`` returns is the number that is summed up.

    Each micro-batch is counted as an ordinary job, in which adaptive execution
    works, and is first reduced to counts per product and visitor id, so an id
    that many clicks share is one row in the joins. The dimensions stay cached
    while the query runs.
    """
    products = products.persist()
    users = users.select("uId").persist()

    def process(batch: DataFrame, batch_id: int) -> None:
        counts = count(batch, products, users)
        write_and_fold(counts, table, batch_id, lambda log: summed_rows(log, counts.columns[-1]))

    query = for_each_batch(clicks.select(*JOINED_FIELDS), process, checkpoint, trigger=trigger)
    release_on_end(query, products, users)
    return query


def category_window_counts(duration: str, slide: str | None = None):
    """Count enriched views per category in event-time windows (tumbling, or sliding by ``slide``)."""

    def count(clicks: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
        timed = drop_empty_sessions(clicks).withColumn("t", click_timestamp("clickTime")).where("t IS NOT NULL")
        win = F.window("t", duration, slide) if slide else F.window("t", duration)
        seen = timed.groupBy(win.alias("w"), "productUrl", "swId").agg(F.count(F.lit(1)).alias("n"))
        views = join_users(join_products(seen, products), users)
        return views.groupBy("w", "category").agg(F.sum("n").alias("views")).select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "category", "views"
        )

    return count


def read_window_table(spark: SparkSession, table: str) -> DataFrame:
    return read_totals(spark, table, ["window_start", "window_end", "category"], "views")


# Visitors and records per hour -------------------------------------------------


def hourly_visitor_counts(clicks: DataFrame) -> DataFrame:
    """Records per (hour, visitor); anonymous records form the NULL visitor's row."""
    return _stream_facts(clicks).groupBy("hour", "visitor").agg(F.count(F.lit(1)).alias("records"))


def active_visitors_from_table(spark: SparkSession, table: str) -> DataFrame:
    per_visitor = read_latest(spark, table, ["hour", "visitor"])
    return per_visitor.groupBy("hour").agg(
        F.count_distinct("visitor").alias("visitors"), F.sum("records").cast("long").alias("records")
    )


def approx_hourly_visitors(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct non-anonymous visitors per hour, as a HyperLogLog++ sketch per hour of state."""
    facts = _stream_facts(clicks).where(F.col("visitor").isNotNull())
    return facts.groupBy("hour").agg(F.approx_count_distinct("visitor", rsd).cast("double").alias("visitors"))


# Latest click per visitor ------------------------------------------------------


def visitor_last_seen(clicks: DataFrame) -> DataFrame:
    """Each visitor's record with the largest time (ties: largest partition, then offset)."""
    facts = _stream_facts(clicks).where(F.col("visitor").isNotNull())
    latest = facts.groupBy("visitor").agg(
        F.max(F.struct("t", "partition", "offset", "productUrl")).alias("r")
    )
    return latest.select(
        "visitor", F.col("r.t").alias("last_seen"), F.col("r.productUrl").alias("productUrl"),
        F.col("r.partition").alias("partition"), F.col("r.offset").alias("offset"),
    )


# Partition progress ------------------------------------------------------------


def partition_progress(messages: DataFrame) -> DataFrame:
    """Per stream partition: records, last offset, first/last time, null and malformed values."""
    decoded = decode_messages(messages)
    malformed = F.col("line").isNull() | (F.col("fields") < CLICK_WIDTH)
    return decoded.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(malformed).alias("malformed"),
    )


# Clicks the enrichment drops ---------------------------------------------------


def unmatched_clicks(clicks: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Session clicks the streaming enrichment drops, by reason and event hour."""
    seen = (
        _stream_facts(drop_empty_sessions(clicks))
        .groupBy("hour", "productUrl", "swId")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    urls = bounded_broadcast(products.select("url").distinct())
    ids = users.select("uId").distinct()
    reason = F.when(F.col("url").isNull(), "no product").when(F.col("uId").isNull(), "no visitor")
    return (
        seen.join(urls, F.col("productUrl") == F.col("url"), "left")
        .join(ids, F.col("swId") == F.col("uId"), "left")
        .withColumn("reason", reason)
        .where("reason IS NOT NULL")
        .groupBy("hour", "reason")
        .agg(F.sum("n").alias("records"))
    )


# Retries dropped ---------------------------------------------------------------

COPY_KEYS = ["partition", "key", "value", "timestamp"]


def dedup_messages(messages: DataFrame) -> DataFrame:
    """Messages without producer retries: per group of copies (equal partition, key, value
    and timestamp), the copy with the smallest offset, all columns unchanged.

    A streaming aggregate keeps, per group of copies, the smallest-offset copy
    seen so far, so the result does not depend on the order in which records
    arrive within a micro-batch; each micro-batch emits the groups it touched
    (update mode), and ``append_new_writer`` appends only groups not written
    before, so a later retry of a kept message is not emitted again.
    """
    kept = messages.where(F.col("value").isNotNull()).groupBy(*COPY_KEYS).agg(
        F.min(F.struct("offset", "topic", "timestamp_type")).alias("first")
    )
    return kept.select(
        F.col("first.topic").alias("topic"), "partition", F.col("first.offset").alias("offset"),
        "timestamp", F.col("first.timestamp_type").alias("timestamp_type"), "key", "value",
    )


# Inactivity sessions -----------------------------------------------------------


def visitor_sessions_writer(table: str, gap_seconds: int = 1800):
    """``foreachBatch`` function folding each micro-batch's clicks into stored visitor sessions.

    The batch's clicks are cut into sessions, then merged with the stored
    sessions of the same visitors (a late click can extend a session or
    bridge two). Each batch stores the complete session list of the visitors
    it touched; the current table takes, per visitor, the list of the latest
    batch that touched it. A replayed batch reads only earlier batches.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        facts = _stream_facts(batch).where(F.col("visitor").isNotNull())
        fresh = sessionize(facts, "visitor", "t", gap_seconds)
        try:
            stored = current_sessions(spark, table, before=batch_id)
            stored = stored.join(fresh.select("visitor").distinct(), "visitor", "left_semi")
            combined = stored.unionByName(fresh)
        except AnalysisException:
            combined = fresh
        merged = merge_intervals(combined, "visitor", gap_seconds)
        write_batch(merged, table, batch_id)

    return process


def current_sessions(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """Stored sessions: per visitor, the rows of the latest batch that touched it."""
    log = read_log(spark, table)
    if before is not None:
        log = log.where(F.col(BATCH_COLUMN) < before)
    last = log.groupBy("visitor").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return log.join(last, ["visitor", BATCH_COLUMN], "left_semi").select(
        "visitor", "session_start", "session_end", "clicks"
    )


__all__ = [
    "active_visitors_from_table",
    "approx_hourly_visitors",
    "category_window_counts",
    "current_sessions",
    "dedup_messages",
    "hourly_visitor_counts",
    "late_records_writer",
    "partition_progress",
    "read_appended",
    "read_window_table",
    "start_counts",
    "start_keyed",
    "unmatched_clicks",
    "visitor_last_seen",
    "visitor_sessions_writer",
    "parse_click_stream",
]


# Inactivity sessions in the state store ----------------------------------------

SESSION_OUTPUT = "visitor string, session_start timestamp, session_end timestamp, clicks long"
SESSION_STATE = "starts array<long>, ends array<long>, counts array<long>"


def _merge_sessions(gap_seconds: int):
    import numpy as np
    import pandas as pd

    def merge(key, batches, state):
        (visitor,) = key
        times = np.concatenate([b["ts"].to_numpy(dtype="int64") for b in batches])
        if state.exists:
            starts, ends, counts = (np.asarray(x, dtype="int64") for x in state.get)
        else:
            starts = ends = counts = np.empty(0, dtype="int64")
        starts = np.concatenate([starts, times])
        ends = np.concatenate([ends, times])
        counts = np.concatenate([counts, np.ones(len(times), dtype="int64")])
        order = np.lexsort((ends, starts))
        starts, ends, counts = starts[order], ends[order], counts[order]
        reach = np.maximum.accumulate(ends)
        new = np.ones(len(starts), dtype=bool)
        new[1:] = starts[1:] - reach[:-1] > gap_seconds * 1_000_000
        merged_starts = starts[new]
        merged_ends = np.maximum.reduceat(ends, np.flatnonzero(new))
        merged_counts = np.add.reduceat(counts, np.flatnonzero(new))
        state.update((merged_starts.tolist(), merged_ends.tolist(), merged_counts.tolist()))
        yield pd.DataFrame({
            "visitor": visitor,
            "session_start": pd.to_datetime(merged_starts, unit="us", utc=True),
            "session_end": pd.to_datetime(merged_ends, unit="us", utc=True),
            "clicks": merged_counts,
        })

    return merge


def stateful_visitor_sessions(clicks: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per-visitor inactivity sessions kept in the state store (update mode).

    Each visitor's sessions are state (start, end and count arrays); a
    micro-batch merges the visitor's new click times into them with
    vectorised interval merging, so late clicks can extend a session or
    bridge two, and emits the visitor's current session list. State is
    looked up per touched visitor, so a micro-batch costs what it touches.
    """
    facts = _stream_facts(clicks).where(F.col("visitor").isNotNull())
    return facts.select("visitor", F.unix_micros("t").alias("ts")).groupBy("visitor").applyInPandasWithState(
        _merge_sessions(gap_seconds), SESSION_OUTPUT, SESSION_STATE, "update", "NoTimeout"
    )


def sessions_writer(table: str):
    """``foreachBatch`` function storing each batch's session lists; see ``current_sessions``."""
    return upsert_writer(table)


# Records far behind their partition ---------------------------------------------

OFFSET_BLOCK = 10_000


def late_records_writer(
    table: str, newest_table: str, late_after_ms: int = LATE_AFTER_MS, block: int = OFFSET_BLOCK
):
    """``foreachBatch`` function storing records far behind the newest earlier record of their partition.

    Each micro-batch cuts a stream partition into blocks of offsets, so that
    its records are spread over many tasks. The newest record before another
    one is in an earlier batch, in an earlier block, or before it in its own
    block. Each batch also stores the newest timestamp of every partition so
    far, which is all that the next batch needs. The result is exact if each
    partition arrives in the order of its offsets.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        records = batch.select("partition", "offset", "timestamp", F.expr(f"offset div {block}").alias("block"))
        records = records.persist()
        try:
            newest = records.groupBy("partition", "block").agg(F.max("timestamp").alias("newest"))
            if batch_id > 0:
                before_batch = batch.sparkSession.read.parquet(batch_path(newest_table, batch_id - 1))
                newest = newest.unionByName(before_batch.withColumn("block", F.lit(-1).cast("long")))
            earlier_blocks = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
            blocks = newest.select("partition", "block", F.max("newest").over(earlier_blocks).alias("before"))
            in_block = (
                Window.partitionBy("partition", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
            )
            ahead = F.greatest("before", F.max("timestamp").over(in_block))
            late = (
                records.join(blocks, ["partition", "block"])
                .withColumn("lag_ms", F.unix_millis(ahead) - F.unix_millis("timestamp"))
                .where(F.col("lag_ms") > late_after_ms)
                .select("partition", "offset", "timestamp", "lag_ms")
            )
            write_batch(late, table, batch_id)
            write_batch(newest.groupBy("partition").agg(F.max("newest").alias("newest")), newest_table, batch_id)
        finally:
            records.unpersist()

    return process
