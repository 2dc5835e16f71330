"""Inactivity sessionization that never sorts one visitor's whole history in one task.

A visitor's clicks form a new session after a gap of more than ``gap_seconds``.
The textbook plan, a window over each visitor ordered by time, puts every
click of a visitor into one task; a shared kiosk id or a crawler can hold a
large share of all clicks. Here the work is cut in two bounded steps:

1. clicks collapse to distinct (key, second) rows with a count, and a window
   over (key, day) finds the sessions inside each day: at most 86,400 rows
   per window, however heavy the key;
2. a window over each key's day segments joins segments across midnight
   when the gap allows: a key has at most one segment per 30 minutes of
   calendar, so this step is bounded by time, not by traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(
    events: DataFrame,
    key: str,
    time_col: str = "t",
    gap_seconds: int = 1800,
    weight: str | None = None,
) -> DataFrame:
    """Cut each ``key``'s events into inactivity sessions.

    A gap of exactly ``gap_seconds`` continues the session; equal times stay
    together. ``weight`` names a count column when events are pre-aggregated.
    Returns ``key, session_start, session_end, clicks``.
    """
    n = F.col(weight) if weight else F.lit(1)
    per_second = (
        events.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
        .groupBy(key, time_col)
        .agg(F.sum(n).alias("_n"))
        .withColumn("_day", F.to_date(time_col))
    )
    secs = F.col(time_col).cast("long")
    in_day = Window.partitionBy(key, "_day").orderBy(time_col)
    starts = per_second.withColumn(
        "_new",
        F.when(
            F.lag(secs).over(in_day).isNull() | (secs - F.lag(secs).over(in_day) > gap_seconds), 1
        ).otherwise(0),
    ).withColumn("_seg", F.sum("_new").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    segments = starts.groupBy(key, "_day", "_seg").agg(
        F.min(time_col).alias("_start"),
        F.max(time_col).alias("_end"),
        F.sum("_n").alias("_clicks"),
    )
    across = Window.partitionBy(key).orderBy("_start")
    prev_end = F.lag(F.col("_end").cast("long")).over(across)
    merged = segments.withColumn(
        "_new",
        F.when(prev_end.isNull() | (F.col("_start").cast("long") - prev_end > gap_seconds), 1).otherwise(0),
    ).withColumn("_sid", F.sum("_new").over(across.rowsBetween(Window.unboundedPreceding, 0)))
    return merged.groupBy(key, "_sid").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum("_clicks").cast("long").alias("clicks"),
    ).drop("_sid")


def merge_intervals(
    intervals: DataFrame,
    key: str,
    gap_seconds: int = 1800,
    start: str = "session_start",
    end: str = "session_end",
    count: str = "clicks",
) -> DataFrame:
    """Merge each ``key``'s intervals that overlap or lie at most ``gap_seconds`` apart.

    Used to fold new sessions into stored ones: intervals may overlap (a late
    click inside a known session) or bridge two sessions. Counts add up.
    The window runs over one key's sessions, which grow with time, not traffic.
    """
    order = Window.partitionBy(key).orderBy(start, end)
    reach = F.max(F.col(end).cast("long")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    flagged = intervals.withColumn(
        "_new", F.when(reach.isNull() | (F.col(start).cast("long") - reach > gap_seconds), 1).otherwise(0)
    ).withColumn("_gid", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return flagged.groupBy(key, "_gid").agg(
        F.min(start).alias(start), F.max(end).alias(end), F.sum(count).cast("long").alias(count)
    ).drop("_gid")
