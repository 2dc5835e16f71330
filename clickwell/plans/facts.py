"""Click facts: parsed clicks with their time, day, hour and normalised visitor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwell.functions.dates import click_timestamp
from clickwell.functions.visitors import visitor_key


def click_facts(clicks: DataFrame, visitor=visitor_key) -> DataFrame:
    """Add ``t`` (UTC click time), ``day``, ``hour`` and ``visitor``; drop clicks whose time does not parse.

    ``visitor`` is NULL for anonymous clicks.
    """
    return (
        clicks.withColumn("t", click_timestamp("clickTime"))
        .where(F.col("t").isNotNull())
        .withColumn("day", F.to_date("t"))
        .withColumn("hour", F.date_trunc("hour", "t"))
        .withColumn("visitor", visitor("swId"))
    )
