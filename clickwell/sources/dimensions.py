"""The two dimensions: visitors (with ages) and the product catalog.

Both arrive as tab-separated text with a header line. The header is the very
first line of the file set and is removed wherever it recurs. Neither
dimension is de-duplicated: a repeated key multiplies the clicks joined to it,
exactly as the enrichment has always behaved (``visitor_dedup_latest`` builds
a clean one-row-per-id dimension when that is wanted).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.functions.dates import age_in_years, parse_birth_date, resolve_as_of
from clickwell.functions.text import field_count
from clickwell.sources.lines import drop_header, read_line_table, read_text_lines

VISITOR_WIDTH = 3
CATALOG_WIDTH = 2
PLACEHOLDER_IDS = ["null", "NULL"]


def _check_width(df: DataFrame, width: int, on_malformed: str, what: str) -> DataFrame:
    """Keep lines with at least ``width`` fields; fail or drop the others."""
    ok = F.col("_fields") >= width
    if on_malformed == "drop":
        return df.where(ok)
    if on_malformed == "fail":
        message = F.concat(
            F.lit(f"malformed {what} line (fewer than {width} fields) at "),
            F.coalesce(F.col("file_name"), F.lit("?")), F.lit(":"),
            F.coalesce(F.col("line_no").cast("string"), F.lit("?")),
        )
        return df.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(message)))
    raise ValueError("on_malformed must be 'fail' or 'drop'")


def _visitor_fields(lines: DataFrame, header: str | None) -> DataFrame:
    body = drop_header(lines, header)
    return body.withColumn("_fields", field_count("value"))


def visitor_dimension(
    lines: DataFrame,
    as_of: dt.date | str | None = None,
    on_malformed: str = "fail",
    header: str | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Visitor file lines -> ``uId, birth_dt, gender_cd, age``.

    Drops header lines, takes fields 0-2 of each line (untrimmed; more fields
    are ignored), drops the placeholder ids ``null`` and ``NULL`` (``Null``
    and ``''`` stay) and derives ``age`` in whole 365-day years at ``as_of``
    (default: today, fixed once). A line with fewer than 3 fields fails the
    job, or is dropped with ``on_malformed="drop"``; ``malformed_visitor_lines``
    lists those lines for quarantine. ``keep`` passes line columns through
    (for example ``file_name``, ``line_no``).
    """
    as_of = resolve_as_of(as_of)
    body = _check_width(_visitor_fields(lines, header), VISITOR_WIDTH, on_malformed, "visitor")
    parts = F.split(F.col("value"), "\t", -1)
    users = body.select(
        F.get(parts, 0).alias("uId"),
        F.get(parts, 1).alias("birth_dt"),
        F.get(parts, 2).alias("gender_cd"),
        *keep,
    ).where(~F.col("uId").isin(*PLACEHOLDER_IDS))
    return with_age(users, as_of).select("uId", "birth_dt", "gender_cd", "age", *keep)


def with_age(users: DataFrame, as_of: dt.date | str | None = None, birth_col: str = "birth_dt") -> DataFrame:
    """Add ``age``: whole 365-day years from the birth date to ``as_of`` (default: today, fixed once)."""
    as_of = resolve_as_of(as_of)
    return users.withColumn("age", age_in_years(parse_birth_date(birth_col, as_of), as_of))


def malformed_visitor_lines(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Visitor lines (headers excluded) with fewer than 3 fields, with their field count."""
    return (
        _visitor_fields(lines, header)
        .where(F.col("_fields") < VISITOR_WIDTH)
        .select("file_name", "line_no", "value", F.col("_fields").alias("fields"))
    )


def _catalog_fields(lines: DataFrame, header: str | None) -> DataFrame:
    body = drop_header(lines, header)
    # Trailing empty fields do not count: "url<TAB>" is one field.
    stripped = F.regexp_replace(F.col("value"), r"\t+\z", "")
    return body.withColumn("_stripped", stripped).withColumn("_fields", field_count("_stripped"))


def catalog_dimension(
    lines: DataFrame,
    on_malformed: str = "fail",
    header: str | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Catalog lines -> ``url, category``.

    Drops header lines; trailing empty fields are removed before counting, so
    a line ending in an empty category is malformed while ``url<TAB><TAB>x``
    keeps category ``''``. Fields past the second are ignored; values are not
    trimmed and repeated URLs stay.
    """
    body = _check_width(_catalog_fields(lines, header), CATALOG_WIDTH, on_malformed, "catalog")
    parts = F.split(F.col("_stripped"), "\t", -1)
    return body.select(F.get(parts, 0).alias("url"), F.get(parts, 1).alias("category"), *keep)


def malformed_catalog_lines(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Catalog lines (headers excluded) with fewer than 2 fields once trailing empties go."""
    return (
        _catalog_fields(lines, header)
        .where(F.col("_fields") < CATALOG_WIDTH)
        .select("file_name", "line_no", "value", F.col("_fields").alias("fields"))
    )


def quarantine(rejected: DataFrame, path: str | None) -> None:
    """Append rejected lines (with their field counts) to a quarantine folder, if one is given."""
    if path:
        rejected.write.mode("append").parquet(path)


def read_users(
    spark: SparkSession,
    path: str,
    as_of: dt.date | str | None = None,
    on_malformed: str = "fail",
    header: str | None = None,
    text: bool = False,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Scan a visitor file set (a Parquet line table, or text files with ``text=True``).

    With ``on_malformed="drop"`` and a ``quarantine_path``, the dropped lines
    are appended there before the dimension is returned.
    """
    if text:
        from clickwell.sources.lines import header_of_text_files

        lines = read_text_lines(spark, path)
        header = header if header is not None else header_of_text_files(spark, path)
    else:
        lines = read_line_table(spark, path, balance=False)
    if on_malformed == "drop":
        quarantine(malformed_visitor_lines(lines, header), quarantine_path)
    return visitor_dimension(lines, as_of=as_of, on_malformed=on_malformed, header=header)


def read_products(
    spark: SparkSession,
    path: str,
    on_malformed: str = "fail",
    header: str | None = None,
    text: bool = False,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Scan a product catalog (a Parquet line table, or text files with ``text=True``).

    With ``on_malformed="drop"`` and a ``quarantine_path``, the dropped lines
    are appended there before the dimension is returned.
    """
    if text:
        from clickwell.sources.lines import header_of_text_files

        lines = read_text_lines(spark, path)
        header = header if header is not None else header_of_text_files(spark, path)
    else:
        lines = read_line_table(spark, path, balance=False)
    if on_malformed == "drop":
        quarantine(malformed_catalog_lines(lines, header), quarantine_path)
    return catalog_dimension(lines, on_malformed=on_malformed, header=header)
