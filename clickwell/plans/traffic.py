"""Daily traffic reports over the click log.

Every report starts from ``click_facts``: parsed clicks, repeats included,
with a UTC time, day, hour and normalised visitor (``{abc}`` and `` ABC``
are one visitor; ``''`` and ``null`` are anonymous). All of them are
aggregations that Spark combines partially before the shuffle, so a hot key
(a kiosk visitor, a promoted product) costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwell.plans.facts import click_facts
from clickwell.plans.oracle_sql import CLICKS_CTE, with_ctes
from clickwell.plans.tables import Tables
from clickwell.sources.clicks import file_date


def unique_visitors_daily(clicks: DataFrame) -> DataFrame:
    """Per day: distinct visitors, all clicks and anonymous clicks."""
    return click_facts(clicks).groupBy("day").agg(
        F.count_distinct("visitor").alias("visitors"),
        F.count(F.lit(1)).alias("clicks"),
        F.count_if(F.col("visitor").isNull()).alias("anonymous_clicks"),
    )


UNIQUE_VISITORS_DAILY_SQL = with_ctes(CLICKS_CTE) + """
SELECT day, count(DISTINCT visitor) AS visitors, count(*) AS clicks,
       count(*) FILTER (WHERE visitor IS NULL) AS anonymous_clicks
FROM click_facts GROUP BY day"""


def approx_unique_visitors_daily(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: distinct visitors estimated with a HyperLogLog++ sketch of bounded size.

    ``rsd`` is the relative standard deviation of the estimate.
    """
    facts = click_facts(clicks).where(F.col("visitor").isNotNull())
    return facts.groupBy("day").agg(
        F.approx_count_distinct("visitor", rsd).cast("double").alias("visitors")
    )


def geo_activity_daily(clicks: DataFrame) -> DataFrame:
    """Per day and location (country, state, city as logged): clicks and distinct visitors."""
    return click_facts(clicks).groupBy("day", "country", "state", "city").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("visitor").alias("visitors"),
    )


GEO_ACTIVITY_DAILY_SQL = with_ctes(CLICKS_CTE) + """
SELECT day, country, state, city, count(*) AS clicks, count(DISTINCT visitor) AS visitors
FROM click_facts GROUP BY day, country, state, city"""


def language_mix_daily(clicks: DataFrame) -> DataFrame:
    """Per day and browser language (trimmed, lower-cased): clicks and share of the day's clicks."""
    per_language = (
        click_facts(clicks)
        .withColumn("language", F.lower(F.trim("language")))
        .groupBy("day", "language")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    # After the aggregate a day holds one row per language, so this window is small.
    day_total = F.sum("clicks").over(Window.partitionBy("day"))
    return per_language.withColumn("share", F.col("clicks") / day_total)


LANGUAGE_MIX_DAILY_SQL = with_ctes(CLICKS_CTE) + """
SELECT day, language, clicks, clicks / sum(clicks) OVER (PARTITION BY day) AS share
FROM (SELECT day, lower(trim(language)) AS language, count(*) AS clicks
      FROM click_facts GROUP BY 1, 2)"""


def device_mix_daily(clicks: DataFrame) -> DataFrame:
    """Per day and system/browser description: clicks and distinct visitors."""
    return click_facts(clicks).groupBy("day", "sysSpec").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("visitor").alias("visitors"),
    )


DEVICE_MIX_DAILY_SQL = with_ctes(CLICKS_CTE) + """
SELECT day, sysSpec, count(*) AS clicks, count(DISTINCT visitor) AS visitors
FROM click_facts GROUP BY day, sysSpec"""


def returning_visitors_daily(clicks: DataFrame) -> DataFrame:
    """Per day: active visitors, split into returning (active on an earlier day) and new."""
    visitor_days = (
        click_facts(clicks)
        .where(F.col("visitor").isNotNull())
        .select("visitor", "day")
        .distinct()
    )
    # One row per active day of a visitor: bounded by the calendar, not by traffic.
    first_day = F.min("day").over(Window.partitionBy("visitor"))
    flagged = visitor_days.withColumn("returning", F.col("day") > first_day)
    return (
        flagged.groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("active"),
            F.count_if("returning").alias("returning"),
        )
        .withColumn("new", F.col("active") - F.col("returning"))
    )


RETURNING_VISITORS_DAILY_SQL = with_ctes(CLICKS_CTE) + """
, vd AS (SELECT DISTINCT visitor, day FROM click_facts WHERE visitor IS NOT NULL)
SELECT day, count(*) AS active, count(*) FILTER (WHERE day > first_day) AS returning,
       count(*) - count(*) FILTER (WHERE day > first_day) AS new
FROM (SELECT *, min(day) OVER (PARTITION BY visitor) AS first_day FROM vd)
GROUP BY day"""


def visitor_retention_weekly(clicks: DataFrame) -> DataFrame:
    """Of the visitors first seen in a week, how many click in each later week, and their share.

    ``cohort`` is the Monday of a visitor's first week and ``week_no`` counts
    weeks from it. Weeks without any of the cohort's visitors have no row.
    """
    visitor_weeks = (
        click_facts(clicks)
        .where(F.col("visitor").isNotNull())
        .select("visitor", F.to_date(F.date_trunc("week", "t")).alias("week"))
        .distinct()
    )
    # One row per active week of a visitor: bounded by the calendar, not by traffic.
    first_week = F.min("week").over(Window.partitionBy("visitor"))
    in_first_week = F.max(F.when(F.col("week_no") == 0, F.col("visitors"))).over(Window.partitionBy("cohort"))
    return (
        visitor_weeks.withColumn("cohort", first_week)
        .groupBy("cohort", (F.date_diff("week", "cohort") / 7).cast("int").alias("week_no"))
        .agg(F.count(F.lit(1)).alias("visitors"))
        .withColumn("retention", F.col("visitors") / in_first_week)
    )


VISITOR_RETENTION_WEEKLY_SQL = with_ctes(CLICKS_CTE) + """
, first_clicks AS (
  SELECT visitor, CAST(date_trunc('week', min(t)) AS DATE) AS cohort
  FROM click_facts WHERE visitor IS NOT NULL GROUP BY visitor),
sizes AS (SELECT cohort, count(*) AS size FROM first_clicks GROUP BY cohort)
SELECT cohort, CAST(date_diff('week', cohort, day) AS INTEGER) AS week_no,
       count(DISTINCT visitor) AS visitors, count(DISTINCT visitor) / any_value(size) AS retention
FROM click_facts JOIN first_clicks USING (visitor) JOIN sizes USING (cohort) GROUP BY 1, 2"""


def traffic_by_hour_of_day(clicks: DataFrame) -> DataFrame:
    """Per ISO weekday (1 = Monday) and hour of day: clicks, distinct dates and clicks per date."""
    facts = click_facts(clicks)
    return (
        facts.withColumn("weekday", (F.weekday("t") + 1).cast("int"))
        .withColumn("hour_of_day", F.hour("t").cast("int"))
        .groupBy("weekday", "hour_of_day")
        .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("day").alias("days"))
        .withColumn("avg_clicks", F.col("clicks") / F.col("days"))
    )


TRAFFIC_BY_HOUR_OF_DAY_SQL = with_ctes(CLICKS_CTE) + """
SELECT CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour_of_day,
       count(*) AS clicks, count(DISTINCT day) AS days, count(*) / count(DISTINCT day) AS avg_clicks
FROM click_facts GROUP BY 1, 2"""


def registration_cohorts(clicks: DataFrame) -> DataFrame:
    """Per registration month (NULL when unknown): distinct visitors and their clicks."""
    cohort = F.trunc(F.to_date(F.try_to_timestamp("regTime", F.lit("yyyy-MM-dd HH:mm:ss"))), "month")
    return (
        click_facts(clicks)
        .where(F.col("visitor").isNotNull())
        .withColumn("cohort", cohort)
        .groupBy("cohort")
        .agg(F.count_distinct("visitor").alias("visitors"), F.count(F.lit(1)).alias("clicks"))
    )


REGISTRATION_COHORTS_SQL = with_ctes(CLICKS_CTE) + """
SELECT CAST(date_trunc('month', try_strptime(regTime, '%Y-%m-%d %H:%M:%S')) AS DATE) AS cohort,
       count(DISTINCT visitor) AS visitors, count(*) AS clicks
FROM click_facts WHERE visitor IS NOT NULL GROUP BY 1"""


def late_hit_lines(clicks_with_files: DataFrame) -> DataFrame:
    """Per file date and lag in days (at least 1): lines whose click date precedes their file's date.

    Takes parsed clicks that kept ``file_name``.
    """
    facts = click_facts(clicks_with_files).withColumn("file_date", file_date("file_name"))
    lagged = facts.withColumn("lag_days", F.datediff("file_date", "day").cast("int"))
    return (
        lagged.where(F.col("lag_days") >= 1)
        .groupBy("file_date", "lag_days")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


LATE_HIT_LINES_SQL = with_ctes(CLICKS_CTE) + """
SELECT file_date, lag_days, count(*) AS lines
FROM (SELECT CAST(regexp_extract(file_name, 'dt=(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_date, day
      FROM click_facts)
CROSS JOIN LATERAL (SELECT CAST(date_diff('day', day, file_date) AS INTEGER) AS lag_days)
WHERE lag_days >= 1 GROUP BY 1, 2"""


def suspected_bots(clicks: DataFrame, threshold: int = 100) -> DataFrame:
    """Client addresses (trimmed, non-empty) with at least ``threshold`` clicks in one clock hour."""
    facts = click_facts(clicks).withColumn("ipAddress", F.trim("ipAddress"))
    return (
        facts.where(F.col("ipAddress") != "")
        .groupBy("ipAddress", "hour")
        .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("visitor").alias("visitors"))
        .where(F.col("clicks") >= threshold)
    )


SUSPECTED_BOTS_SQL = with_ctes(CLICKS_CTE) + """
SELECT trim(ipAddress) AS ipAddress, hour, count(*) AS clicks, count(DISTINCT visitor) AS visitors
FROM click_facts WHERE trim(ipAddress) <> '' GROUP BY 1, 2 HAVING count(*) >= 100"""


# Jobs over a folder of input tables.

def unique_visitors_daily_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: distinct visitors, all clicks and anonymous clicks, over the input tables in ``tables_dir``."""
    return unique_visitors_daily(Tables(spark, tables_dir).clicks())


def approx_unique_visitors_daily_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: distinct visitors estimated with a HyperLogLog++ sketch of bounded size, over the input tables in ``tables_dir``."""
    return approx_unique_visitors_daily(Tables(spark, tables_dir).clicks())


def geo_activity_daily_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and location (country, state, city as logged): clicks and distinct visitors, over the input tables in ``tables_dir``."""
    return geo_activity_daily(Tables(spark, tables_dir).clicks())


def language_mix_daily_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and browser language (trimmed, lower-cased): clicks and share of the day's clicks, over the input tables in ``tables_dir``."""
    return language_mix_daily(Tables(spark, tables_dir).clicks())


def device_mix_daily_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and system/browser description: clicks and distinct visitors, over the input tables in ``tables_dir``."""
    return device_mix_daily(Tables(spark, tables_dir).clicks())


def returning_visitors_daily_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: active visitors, split into returning (active on an earlier day) and new, over the input tables in ``tables_dir``."""
    return returning_visitors_daily(Tables(spark, tables_dir).clicks())


def visitor_retention_weekly_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each week's new visitors come back in later weeks, over the input tables in ``tables_dir``."""
    return visitor_retention_weekly(Tables(spark, tables_dir).clicks())


def traffic_by_hour_of_day_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ISO weekday (1 = Monday) and hour of day: clicks, distinct dates and clicks per date, over the input tables in ``tables_dir``."""
    return traffic_by_hour_of_day(Tables(spark, tables_dir).clicks())


def registration_cohorts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registration month (NULL when unknown): distinct visitors and their clicks, over the input tables in ``tables_dir``."""
    return registration_cohorts(Tables(spark, tables_dir).clicks())


def late_hit_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file date and lag in days (at least 1): lines whose click date precedes their file's date, over the input tables in ``tables_dir``."""
    return late_hit_lines(Tables(spark, tables_dir).clicks(keep=("file_name",)))


def suspected_bots_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client addresses (trimmed, non-empty) with at least ``threshold`` clicks in one clock hour, over the input tables in ``tables_dir``."""
    return suspected_bots(Tables(spark, tables_dir).clicks())
