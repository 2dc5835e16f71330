"""Parsed click tables: the click log and the click stream as 178 named fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwell.plans.tables import Tables
from clickwell.schema import CLICK_FIELDS

_ALL_FIELDS = ", ".join(f"f[{i + 1}] AS {name}" for i, name in enumerate(CLICK_FIELDS))

CLICK_LOG_PARSE_SQL = f"""
SELECT {_ALL_FIELDS} FROM (
  SELECT string_split(CASE WHEN value LIKE '%' || chr(13) THEN left(value, length(value) - 1)
                           ELSE value END, chr(9)) AS f
  FROM hit_log) WHERE len(f) >= 178"""

_TRIMMED_FIELDS = ", ".join(
    (f"f[{i + 1}] AS {name}" if i == len(CLICK_FIELDS) - 1
     else f"regexp_replace(f[{i + 1}], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS {name}")
    for i, name in enumerate(CLICK_FIELDS)
)

CLICK_STREAM_PARSE_SQL = f"""
SELECT {_TRIMMED_FIELDS}, partition, "offset", timestamp FROM (
  SELECT string_split(decode(value), chr(9)) AS f, partition, "offset", timestamp
  FROM hit_messages WHERE value IS NOT NULL) WHERE len(f) >= 178"""


def click_log_parse_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well-formed click-log line as 178 named fields (repeats included)."""
    return Tables(spark, tables_dir).clicks()


def click_stream_parse_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well-formed stream record as 178 trimmed fields with its partition, offset and time."""
    return Tables(spark, tables_dir).stream_clicks()
