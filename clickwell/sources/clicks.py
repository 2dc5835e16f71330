"""The click log: lines of 178 tab-separated fields.

Parsing is one projection of Spark expressions: split once, pick fields by
position, name them. Column pruning then keeps only the fields a query uses,
and the width check counts tabs instead of splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.functions.text import drop_final_cr, field_count
from clickwell.schema import CLICK_FIELDS, CLICK_WIDTH, NAMED_CLICK_FIELDS
from clickwell.sources.lines import read_line_table, read_text_lines


def field_at(text: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a tab-separated line that has more than ``i`` tabs.

    Cut out by byte search (``substring_index``) without decoding or
    splitting the whole line.
    """
    return F.substring_index(F.substring_index(text, "\t", i + 1), "\t", -1)


def click_field_columns(text: str) -> list:
    """The 178 click fields of a line column as named expressions.

    The named fields, which reports read, are cut out one by one, so a
    report touches only what it reads; the numbered fields come from one
    full split of the line, which disappears from plans that do not read
    any of them and is computed once per line in plans that do.
    """
    line = F.col(text)
    full = F.split(line, "\t", -1)
    return [
        (field_at(line, i) if i in NAMED_CLICK_FIELDS else F.get(full, i)).alias(name)
        for i, name in enumerate(CLICK_FIELDS)
    ]


def _with_width(lines: DataFrame) -> DataFrame:
    text = drop_final_cr(F.col("value"))
    return lines.withColumn("_text", text).withColumn("_fields", field_count("_text"))


def well_formed_lines(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Click-log lines that have all fields, with ``_text``: the line without its final CR.

    Other lines fail the job, or are left out with ``on_malformed="drop"``.
    """
    lines = _with_width(lines)
    ok = F.col("_fields") >= CLICK_WIDTH
    if on_malformed == "drop":
        return lines.where(ok)
    if on_malformed == "fail":
        message = F.concat(
            F.lit(f"malformed click line (fewer than {CLICK_WIDTH} fields) at "),
            F.coalesce(F.col("file_name"), F.lit("?")), F.lit(":"),
            F.coalesce(F.col("line_no").cast("string"), F.lit("?")),
        )
        return lines.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(message)))
    raise ValueError("on_malformed must be 'fail' or 'drop'")


def parse_clicks(
    lines: DataFrame,
    on_malformed: str = "fail",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Click-log lines -> the 178 named click fields.

    A final carriage return belongs to the line break and is dropped. Fields
    are split on every tab, empty fields kept as ``''``, no quoting. A line
    with more than 178 fields keeps its first 178; one with fewer (a blank
    line has one) fails the job, or with ``on_malformed="drop"`` is left out
    (``malformed_click_lines`` lists them). ``keep`` passes line columns such
    as ``file_name`` or ``line_id`` through after the click fields.
    """
    return well_formed_lines(lines, on_malformed).select(*click_field_columns("_text"), *keep)


def malformed_click_lines(lines: DataFrame) -> DataFrame:
    """Click lines with fewer than 178 fields (after a final CR), with their field count."""
    return (
        _with_width(lines)
        .where(F.col("_fields") < CLICK_WIDTH)
        .select("line_id", "file_name", "line_no", "value", F.col("_fields").alias("fields"))
    )


def read_clicks(
    spark: SparkSession,
    path: str,
    on_malformed: str = "fail",
    text: bool = False,
    keep: tuple[str, ...] = (),
    quarantine_path: str | None = None,
) -> DataFrame:
    """Scan a click log: a Parquet line table, or text files (``text=True``).

    No header is removed from click logs. With ``on_malformed="drop"`` and a
    ``quarantine_path``, the dropped lines are appended there first.
    """
    lines = read_text_lines(spark, path) if text else read_line_table(spark, path)
    if on_malformed == "drop" and quarantine_path:
        malformed_click_lines(lines).write.mode("append").parquet(quarantine_path)
    return parse_clicks(lines, on_malformed=on_malformed, keep=keep)


def file_date(file_name: str = "file_name"):
    """Date a log file was written, from the ``dt=YYYY-MM-DD`` part of its path."""
    return F.try_to_date(F.regexp_extract(F.col(file_name), r"dt=(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
