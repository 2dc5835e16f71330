"""Dimension jobs and checks: the visitor and catalog dimensions and their key quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.functions.visitors import age_band, gender_code
from clickwell.plans.oracle_sql import (
    AGE_BAND_SQL,
    CATALOG_CTE,
    GENDER_SQL,
    VISITORS_CTE,
    with_ctes,
)
from clickwell.plans.tables import Tables
from clickwell.session import scratch_path
from clickwell.sinks.tables import read_current, write_version

VISITOR_DIMENSION_SQL = with_ctes(VISITORS_CTE) + "SELECT uId, birth_dt, gender_cd, age FROM visitors"

CATALOG_DIMENSION_SQL = with_ctes(CATALOG_CTE) + "SELECT url, category FROM catalog"


def visitor_dedup_latest(visitors_with_lines: DataFrame) -> DataFrame:
    """One row per visitor id: the one from the greatest (file_name, line_no).

    Ids are exact and case-sensitive, so a lower-case copy is its own id.
    The choice is an aggregate (``max_by``), so an id repeated on many lines
    is reduced in every task before the shuffle.
    """
    order = F.struct("file_name", "line_no")
    row = F.struct("birth_dt", "gender_cd", "age", "file_name", "line_no")
    latest = visitors_with_lines.groupBy("uId").agg(F.max_by(row, order).alias("r"))
    return latest.select(
        "uId", "r.birth_dt", "r.gender_cd", "r.age", "r.file_name", "r.line_no"
    )


VISITOR_DEDUP_LATEST_SQL = with_ctes(VISITORS_CTE) + """
SELECT uId, birth_dt, gender_cd, age, file_name, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY uId ORDER BY file_name DESC, line_no DESC) AS rn
  FROM visitors) WHERE rn = 1"""


def write_table(df: DataFrame, path: str) -> int:
    """Store ``df`` as the new current version of the table at ``path`` (see ``sinks.tables``)."""
    return write_version(df, path)


def duplicate_visitor_keys(visitors: DataFrame) -> DataFrame:
    """Visitor ids on more than one line, with the number of distinct (birth_dt, gender_cd) pairs."""
    return (
        visitors.groupBy("uId")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("birth_dt", "gender_cd").alias("variants"),
        )
        .where(F.col("rows") > 1)
    )


DUPLICATE_VISITOR_KEYS_SQL = with_ctes(VISITORS_CTE) + """
SELECT uId, count(*) AS rows, count(DISTINCT (birth_dt, gender_cd)) AS variants
FROM visitors GROUP BY uId HAVING count(*) > 1"""


def duplicate_catalog_keys(catalog: DataFrame) -> DataFrame:
    """Product URLs listed more than once, with their sorted distinct categories."""
    return (
        catalog.groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sort_array(F.collect_set("category")).alias("categories"),
        )
        .where(F.col("rows") > 1)
    )


DUPLICATE_CATALOG_KEYS_SQL = with_ctes(CATALOG_CTE) + """
SELECT url, count(*) AS rows, list_sort(list(DISTINCT category)) AS categories
FROM catalog GROUP BY url HAVING count(*) > 1"""


def age_band_distribution(visitors: DataFrame) -> DataFrame:
    """Visitor rows per age band and normalised gender (repeated ids count each time)."""
    return (
        visitors.select(age_band("age").alias("age_band"), gender_code("gender_cd").alias("gender"))
        .groupBy("age_band", "gender")
        .agg(F.count(F.lit(1)).alias("visitors"))
    )


AGE_BAND_DISTRIBUTION_SQL = with_ctes(VISITORS_CTE) + f"""
SELECT {AGE_BAND_SQL} AS age_band, {GENDER_SQL} AS gender, count(*) AS visitors
FROM visitors GROUP BY 1, 2"""


def visitor_dimension_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor dimension, over the input tables in ``tables_dir``."""
    return Tables(spark, tables_dir).visitors()


def catalog_dimension_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog dimension, over the input tables in ``tables_dir``."""
    return Tables(spark, tables_dir).catalog()


def visitor_dedup_latest_from_tables(
    spark: SparkSession, tables_dir: str, table_path: str | None = None
) -> DataFrame:
    """Build the clean visitor dimension, store it (replacing the last one) and read it back."""
    t = Tables(spark, tables_dir)
    path = table_path or scratch_path(spark, "visitor_dedup_latest")
    write_table(visitor_dedup_latest(t.visitors(keep=("file_name", "line_no"))), path)
    return read_current(spark, path)


def duplicate_visitor_keys_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor ids on more than one line, with the number of distinct (birth_dt, gender_cd) pairs, over the input tables in ``tables_dir``."""
    return duplicate_visitor_keys(Tables(spark, tables_dir).visitors())


def duplicate_catalog_keys_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product URLs listed more than once, with their sorted distinct categories, over the input tables in ``tables_dir``."""
    return duplicate_catalog_keys(Tables(spark, tables_dir).catalog())


def age_band_distribution_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor rows per age band and normalised gender (repeated ids count each time), over the input tables in ``tables_dir``."""
    return age_band_distribution(Tables(spark, tables_dir).visitors())
