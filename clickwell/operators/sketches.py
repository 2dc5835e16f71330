"""Bounded-memory summaries that Spark computes in one pass and merges across tasks."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01, error: float = 0.005) -> DataFrame:
    """Items holding at least ``support`` of all rows, found with a frequent-items sketch.

    Each task tracks a fixed number of items, however many rows or distinct
    items it sees. With that number at least 20 / ``error``, estimates are
    within a fifth of ``error`` times the number of rows: every item with
    ``support`` of the rows is reported and none with less than ``support -
    error`` of them. Nulls are no items but count as rows. Returns ``item,
    estimate``.
    """
    tracked = 2 ** math.ceil(math.log2(20 / error))
    most = math.ceil(2 / (support - error))
    item = F.col(column).cast("string").alias("item")
    summary = df.select(item).agg(
        F.count(F.lit(1)).alias("rows"), F.expr(f"approx_top_k(item, {most}, {tracked})").alias("top")
    )
    return (
        summary.select("rows", F.inline("top"))
        .where(F.col("item").isNotNull() & (F.col("count") >= F.lit(support - error / 2) * F.col("rows")))
        .select("item", F.col("count").alias("estimate"))
    )
