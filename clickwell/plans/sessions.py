"""Session reports: site sessions (by session id) and inactivity sessions (by visitor)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwell.operators.sessionize import sessionize
from clickwell.plans.facts import click_facts
from clickwell.plans.oracle_sql import CLICKS_CTE, with_ctes
from clickwell.plans.tables import Tables


VISITOR, PRODUCT = "v", "p"


def session_clicks(clicks: DataFrame) -> DataFrame:
    """Click facts with a site session: ``sessionId`` trimmed, ``''`` left out."""
    return (
        click_facts(clicks)
        .withColumn("sessionId", F.trim("sessionId"))
        .where(F.col("sessionId") != "")
    )


def session_lengths(clicks: DataFrame) -> DataFrame:
    """Start, end, clicks and duration in seconds of each site session."""
    return session_clicks(clicks).groupBy("sessionId").agg(
        F.min("t").alias("start"), F.max("t").alias("end"), F.count(F.lit(1)).alias("clicks")
    ).withColumn("duration_s", F.col("end").cast("long") - F.col("start").cast("long"))


def session_summary(clicks: DataFrame) -> DataFrame:
    """One row per site session (trimmed ``sessionId``, ``''`` left out).

    visitor: the session's most frequent visitor (ties: smallest; NULL when
    all its clicks are anonymous); start, end, clicks, distinct products and
    duration in seconds. Each click counts once for its visitor and once for
    its product, in one aggregate that every task combines before the
    shuffle; so the log is read once and a huge session is never gathered.
    """
    items = F.array(
        F.struct(F.lit(VISITOR).alias("kind"), F.col("visitor").alias("item")),
        F.struct(F.lit(PRODUCT).alias("kind"), F.col("productUrl").alias("item")),
    )
    counts = (
        session_clicks(clicks)
        .select("sessionId", "t", F.explode(items).alias("e"))
        .groupBy("sessionId", "e.kind", "e.item")
        .agg(F.count(F.lit(1)).alias("n"), F.min("t").alias("t0"), F.max("t").alias("t1"))
    )
    of_visitor, known = F.col("kind") == VISITOR, F.col("item").isNotNull()
    return counts.groupBy("sessionId").agg(
        F.min(F.when(of_visitor & known, F.struct((-F.col("n")).alias("k"), F.col("item").alias("v"))))
        .getField("v").alias("visitor"),
        F.min("t0").alias("start"),
        F.max("t1").alias("end"),
        F.sum(F.when(of_visitor, F.col("n"))).alias("clicks"),
        F.count_if(~of_visitor & known).alias("products"),
    ).select(
        "sessionId", "visitor", "start", "end", "clicks", "products",
        (F.col("end").cast("long") - F.col("start").cast("long")).alias("duration_s"),
    )


SESSION_SUMMARY_CTE = """
sessions_in AS (SELECT *, trim(sessionId) AS sid FROM click_facts WHERE trim(sessionId) <> ''),
session_visitor AS (
  SELECT sid, arg_min(visitor, (-n, visitor)) AS visitor FROM (
    SELECT sid, visitor, count(*) AS n FROM sessions_in WHERE visitor IS NOT NULL GROUP BY 1, 2)
  GROUP BY sid),
session_summary AS (
  SELECT s.sid AS sessionId, v.visitor, min(t) AS start, max(t) AS "end", count(*) AS clicks,
         count(DISTINCT productUrl) AS products,
         CAST(epoch(max(t)) - epoch(min(t)) AS BIGINT) AS duration_s
  FROM sessions_in s LEFT JOIN session_visitor v ON s.sid = v.sid
  GROUP BY s.sid, v.visitor)"""

SESSION_SUMMARY_SQL = with_ctes(CLICKS_CTE, SESSION_SUMMARY_CTE) + "SELECT * FROM session_summary"


def bounce_rate_daily(clicks: DataFrame) -> DataFrame:
    """Per day of session start: sessions, single-click sessions and their share."""
    return (
        session_lengths(clicks)
        .withColumn("day", F.to_date("start"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("clicks") == 1).alias("bounces"))
        .withColumn("bounce_rate", F.col("bounces") / F.col("sessions"))
    )


BOUNCE_RATE_DAILY_SQL = with_ctes(CLICKS_CTE, SESSION_SUMMARY_CTE) + """
SELECT CAST(start AS DATE) AS day, count(*) AS sessions, count(*) FILTER (WHERE clicks = 1) AS bounces,
       (count(*) FILTER (WHERE clicks = 1)) / count(*) AS bounce_rate
FROM session_summary GROUP BY 1"""


def peak_open_sessions_daily(clicks: DataFrame) -> DataFrame:
    """Per day: the most sessions open in one second, the first such second, and all sessions open that day.

    A session is open from its first to its last click, both seconds included,
    and counts on every day that it touches. Openings and closings are summed
    per second before they are put in order, so a day is at most 86,401 rows
    however many sessions it has.
    """
    days = F.sequence(F.to_date("start"), F.to_date("end"))
    open_days = (
        session_lengths(clicks)
        .select("start", "end", F.explode(days).alias("day"))
        .select(
            "day",
            F.greatest("start", F.col("day").cast("timestamp")).alias("opens"),
            F.least(F.col("end") + F.expr("INTERVAL 1 SECOND"), F.date_add("day", 1).cast("timestamp")).alias("closes"),
        )
    )
    changes = F.array(
        F.struct(F.col("opens").alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("closes").alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )
    per_second = (
        open_days.select("day", F.explode(changes).alias("change"))
        .groupBy("day", "change.at")
        .agg(F.sum("change.opened").alias("opened"), F.sum("change.closed").alias("closed"))
    )
    still_open = F.sum(F.col("opened") - F.col("closed")).over(Window.partitionBy("day").orderBy("at"))
    return (
        per_second.withColumn("open", still_open)
        .groupBy("day")
        .agg(F.min(F.struct((-F.col("open")).alias("rank"), "at")).alias("top"), F.sum("opened").alias("sessions"))
        .select("day", (-F.col("top.rank")).alias("peak"), F.col("top.at").alias("peak_at"), "sessions")
    )


PEAK_OPEN_SESSIONS_DAILY_SQL = with_ctes(CLICKS_CTE, SESSION_SUMMARY_CTE) + """
, open_days AS (
  SELECT CAST(d AS DATE) AS day, greatest(start, d) AS opens,
         least("end", d + INTERVAL 1 DAY - INTERVAL 1 SECOND) AS last_open
  FROM (SELECT start, "end", unnest(generate_series(date_trunc('day', start), "end", INTERVAL 1 DAY)) AS d
        FROM session_summary)),
moments AS (
  SELECT m.day, m.opens AS moment, count(*) AS n
  FROM (SELECT DISTINCT day, opens FROM open_days) m
  JOIN open_days o ON o.day = m.day AND m.opens BETWEEN o.opens AND o.last_open GROUP BY 1, 2)
SELECT day, max(n) AS peak, arg_min(moment, (-n, moment)) AS peak_at,
       (SELECT count(*) FROM open_days o WHERE o.day = moments.day) AS sessions
FROM moments GROUP BY day"""


def approx_session_length_quantiles(clicks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day of session start: median and 90th percentile of clicks and duration.

    Uses Spark's mergeable quantile summaries (``percentile_approx``); the
    rank error is at most ``1 / accuracy`` of the day's sessions.
    """
    return (
        session_lengths(clicks)
        .withColumn("day", F.to_date("start"))
        .groupBy("day")
        .agg(
            F.percentile_approx("clicks", [0.5, 0.9], accuracy).alias("c"),
            F.percentile_approx("duration_s", [0.5, 0.9], accuracy).alias("d"),
        )
        .select(
            "day",
            F.col("c")[0].alias("clicks_p50"), F.col("c")[1].alias("clicks_p90"),
            F.col("d")[0].alias("duration_p50"), F.col("d")[1].alias("duration_p90"),
        )
    )


def inactivity_sessions(clicks: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per visitor, sessions that end after ``gap_minutes`` without a click (exactly the gap continues)."""
    facts = click_facts(clicks).where(F.col("visitor").isNotNull())
    return sessionize(facts, "visitor", "t", gap_minutes * 60).select(
        "visitor", "session_start", "session_end", "clicks"
    )


INACTIVITY_SESSIONS_SQL = with_ctes(CLICKS_CTE) + """
, gaps AS (
  SELECT visitor, t, CASE WHEN lag(t) OVER w IS NULL OR epoch(t) - epoch(lag(t) OVER w) > 1800
                          THEN 1 ELSE 0 END AS new
  FROM click_facts WHERE visitor IS NOT NULL WINDOW w AS (PARTITION BY visitor ORDER BY t)),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY visitor ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM gaps)
SELECT visitor, min(t) AS session_start, max(t) AS session_end, count(*) AS clicks
FROM numbered GROUP BY visitor, sid"""


def session_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per site session (trimmed ``sessionId``, ``''`` left out), over the input tables in ``tables_dir``."""
    return session_summary(Tables(spark, tables_dir).clicks())


def bounce_rate_daily_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of session start: sessions, single-click sessions and their share, over the input tables in ``tables_dir``."""
    return bounce_rate_daily(Tables(spark, tables_dir).clicks())


def approx_session_length_quantiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of session start: median and 90th percentile of clicks and duration, over the input tables in ``tables_dir``."""
    return approx_session_length_quantiles(Tables(spark, tables_dir).clicks())


def inactivity_sessions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per visitor, sessions that end after ``gap_minutes`` without a click (exactly the gap continues), over the input tables in ``tables_dir``."""
    return inactivity_sessions(Tables(spark, tables_dir).clicks())


def peak_open_sessions_daily_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: the most sessions open at the same moment, over the input tables in ``tables_dir``."""
    return peak_open_sessions_daily(Tables(spark, tables_dir).clicks())
