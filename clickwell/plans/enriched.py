"""Reports over enriched clicks: category activity, demographics and spikes.

All count the rows of ``batch_enrichment``, so a click counts once per matching
catalog row and visitor row, exactly as the enrichment emits them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwell.functions.visitors import age_band, gender_code
from clickwell.plans.enrichment import enrichment_counts
from clickwell.plans.facts import click_facts
from clickwell.plans.oracle_sql import (
    AGE_BAND_SQL,
    CATALOG_CTE,
    CLICKS_CTE,
    ENRICHED_CTE,
    GENDER_SQL,
    VISITORS_CTE,
    with_ctes,
)
from clickwell.plans.tables import Tables
from clickwell.session import work_dir

_ENRICHED = with_ctes(CLICKS_CTE, CATALOG_CTE, VISITORS_CTE, ENRICHED_CTE)


def category_views_hourly(clicks: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Per hour and category: enriched views and distinct visitor ids (``''`` not counted)."""
    hours = click_facts(clicks).select("hour", "productUrl", "swId")
    return enrichment_counts(hours, products, users.select("uId")).groupBy("hour", "category").agg(
        F.sum("views").alias("views"),
        F.count_distinct(F.when(F.col("uId") != "", F.col("uId"))).alias("visitors"),
    )


CATEGORY_VIEWS_HOURLY_SQL = _ENRICHED + """
SELECT hour, category, count(*) AS views, count(DISTINCT CASE WHEN uId <> '' THEN uId END) AS visitors
FROM enriched_facts GROUP BY 1, 2"""


def demographics_cube(clicks: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Views by category, gender and age band with every subtotal (NULL means all values)."""
    people = users.select("uId", gender_code("gender_cd").alias("gender"), age_band("age").alias("age_band"))
    counts = enrichment_counts(click_facts(clicks).select("productUrl", "swId"), products, people)
    # The cube copies its rows once per subtotal, so it gets few.
    counts = counts.groupBy("category", "gender", "age_band").agg(F.sum("views").alias("views"))
    return counts.cube("category", "gender", "age_band").agg(F.sum("views").alias("views"))


DEMOGRAPHICS_CUBE_SQL = _ENRICHED + f"""
SELECT category, gender, age_band, count(*) AS views FROM (
  SELECT category, {GENDER_SQL} AS gender, {AGE_BAND_SQL} AS age_band FROM enriched_facts)
GROUP BY CUBE (category, gender, age_band)"""


def category_views_by_country(clicks: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Per country (trimmed, lower-cased) and category: views and share of the country's views."""
    countries = clicks.select(F.lower(F.trim("country")).alias("country"), "productUrl", "swId")
    per_cell = (
        enrichment_counts(countries, products, users.select("uId"))
        .groupBy("country", "category")
        .agg(F.sum("views").alias("views"))
    )
    # One row per category of a country after the aggregate: a small window.
    return per_cell.withColumn(
        "share", F.col("views") / F.sum("views").over(Window.partitionBy("country"))
    )


CATEGORY_VIEWS_BY_COUNTRY_SQL = _ENRICHED + """
SELECT country, category, views, views / sum(views) OVER (PARTITION BY country) AS share
FROM (SELECT lower(trim(country)) AS country, category, count(*) AS views FROM enriched GROUP BY 1, 2)"""


def approx_visitors_by_category(
    clicks: DataFrame, products: DataFrame, users: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Per category: distinct non-empty visitor ids, estimated with HyperLogLog++."""
    return (
        enrichment_counts(clicks.select("productUrl", "swId"), products, users.select("uId"))
        .where(F.col("uId") != "")
        .groupBy("category")
        .agg(F.approx_count_distinct("uId", rsd).cast("double").alias("visitors"))
    )


def approx_age_quantiles_by_category(clicks: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Per category: quartiles of visitor age over enriched views (a visitor weighs by views).

    A quartile is the smallest age up to which that share of the views lies.
    """
    aged = users.where(F.col("age").isNotNull()).select("uId", "age")
    views = (
        enrichment_counts(clicks.select("productUrl", "swId"), products, aged)
        .groupBy("category", "age")
        .agg(F.sum("views").alias("views"))
    )
    # One row per age of a category: small windows.
    category = Window.partitionBy("category")
    share = F.sum("views").over(category.orderBy("age")) / F.sum("views").over(category)
    return (
        views.withColumn("share", share)
        .groupBy("category")
        .agg(*(F.min(F.when(F.col("share") >= q / 100, F.col("age"))).alias(f"p{q}") for q in (25, 50, 75)))
    )


def traffic_spike_alerts(
    hourly: DataFrame, ratio: float = 3.0, min_views: int = 20, window_hours: int = 24
) -> DataFrame:
    """Hours in which a category's views reach ``ratio`` times its trailing average.

    The baseline is the mean over the ``window_hours`` hours before, hours
    without views counting as 0; only hours at least ``window_hours`` after
    the first hour of the data are judged. The window runs per category
    over its hours with views, a set bounded by the calendar.
    """
    first_hour = hourly.select(F.min("hour")).scalar()
    secs = F.col("hour").cast("long")
    trailing = (
        Window.partitionBy("category")
        .orderBy(secs)
        .rangeBetween(-window_hours * 3600, -3600)
    )
    with_base = hourly.withColumn(
        "baseline", F.coalesce(F.sum("views").over(trailing), F.lit(0)) / F.lit(float(window_hours))
    )
    return with_base.where(
        (secs >= first_hour.cast("long") + window_hours * 3600)
        & (F.col("views") >= min_views)
        & (F.col("views") >= F.lit(ratio) * F.col("baseline"))
    ).select("hour", "category", "views", "baseline")


TRAFFIC_SPIKE_ALERTS_SQL = _ENRICHED + """
, hourly AS (SELECT hour, category, count(*) AS views FROM enriched_facts GROUP BY 1, 2),
based AS (
  SELECT h.hour, h.category, h.views,
         coalesce((SELECT sum(p.views) FROM hourly p WHERE p.category = h.category
                   AND p.hour >= h.hour - INTERVAL 24 HOUR AND p.hour <= h.hour - INTERVAL 1 HOUR), 0) / 24.0
           AS baseline
  FROM hourly h)
SELECT hour, category, views, baseline FROM based
WHERE hour >= (SELECT min(hour) FROM hourly) + INTERVAL 24 HOUR AND views >= 20 AND views >= 3 * baseline"""


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    t = Tables(spark, tables_dir)
    return t.clicks(), t.catalog(), t.visitors()


def category_views_hourly_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour and category: enriched views and distinct visitor ids (``''`` not counted), over the input tables in ``tables_dir``."""
    return category_views_hourly(*_inputs(spark, tables_dir))


def demographics_cube_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views by category, gender and age band with every subtotal (NULL means all values), over the input tables in ``tables_dir``."""
    return demographics_cube(*_inputs(spark, tables_dir))


def category_views_by_country_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country (trimmed, lower-cased) and category: views and share of the country's views, over the input tables in ``tables_dir``."""
    return category_views_by_country(*_inputs(spark, tables_dir))


def approx_visitors_by_category_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: distinct non-empty visitor ids, estimated with HyperLogLog++, over the input tables in ``tables_dir``."""
    return approx_visitors_by_category(*_inputs(spark, tables_dir))


def approx_age_quantiles_by_category_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: quartiles of visitor age over enriched views (a visitor weighs by views), over the input tables in ``tables_dir``."""
    return approx_age_quantiles_by_category(*_inputs(spark, tables_dir))


def traffic_spike_alerts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a category's views reach ``ratio`` times its trailing average, over the input tables in ``tables_dir``."""
    hourly = category_views_hourly(*_inputs(spark, tables_dir)).select("hour", "category", "views")
    # The alerts read the small hourly table twice; stored, it costs one scan of the log.
    work_dir(spark)
    return traffic_spike_alerts(hourly.checkpoint())
