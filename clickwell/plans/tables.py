"""Access to a folder of input tables.

A job that runs over stored inputs takes the folder that holds them and reads
``hit_log``, ``hit_messages``, ``visitor_lines`` and ``catalog_lines`` as
Parquet line and message tables. Malformed lines are left out here (the
quarantine report lists them), and ``as_of`` is fixed once per job.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from clickwell.functions.dates import resolve_as_of
from clickwell.session import use_utc
from clickwell.sources.clicks import parse_clicks
from clickwell.sources.dimensions import catalog_dimension, visitor_dimension
from clickwell.sources.lines import read_line_table, spread
from clickwell.sources.stream import (
    MESSAGE_COLUMNS,
    parse_click_stream,
    read_message_table_stream,
)

HIT_LOG = "hit_log"
HIT_MESSAGES = "hit_messages"
VISITOR_LINES = "visitor_lines"
CATALOG_LINES = "catalog_lines"


class Tables:
    """The input tables of one folder, read lazily."""

    def __init__(self, spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None):
        use_utc(spark)
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")
        self.as_of = resolve_as_of(as_of)

    def path(self, name: str) -> str:
        return os.path.join(self.tables_dir, f"{name}.parquet")

    def lines(self, name: str) -> DataFrame:
        # Only the click log is large enough to be worth spreading over the cores.
        return read_line_table(self.spark, self.path(name), balance=name == HIT_LOG)

    def clicks(self, keep: tuple[str, ...] = ()) -> DataFrame:
        """Parsed click-log rows; lines with too few fields are left out."""
        return parse_clicks(self.lines(HIT_LOG), on_malformed="drop", keep=keep)

    def catalog(self) -> DataFrame:
        return catalog_dimension(self.lines(CATALOG_LINES), on_malformed="drop")

    def visitors(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return visitor_dimension(
            self.lines(VISITOR_LINES), as_of=self.as_of, on_malformed="drop", keep=keep
        )

    def messages(self) -> DataFrame:
        """The stored message table as a batch DataFrame."""
        return spread(self.spark.read.parquet(self.path(HIT_MESSAGES)).select(*MESSAGE_COLUMNS))

    def message_stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """The stored message table replayed as a stream."""
        return read_message_table_stream(
            self.spark, self.path(HIT_MESSAGES), max_files_per_trigger
        )

    def stream_clicks(self) -> DataFrame:
        """Parsed, trimmed stream records (batch view of the stored messages)."""
        return parse_click_stream(self.messages(), on_malformed="drop")
