"""The ways visitors take from one product category to the next within a session."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.operators.joins import bounded_broadcast
from clickwell.plans.oracle_sql import CATALOG_CTE, CLICKS_CTE, with_ctes
from clickwell.plans.sessions import session_clicks
from clickwell.plans.tables import Tables
from clickwell.session import work_dir

PATH_SCHEMA = "path array<string>, sessions long, share double"
#: Paths of sessions that one task grows at a time.
ROWS_PER_TASK = 100_000


def category_paths(
    clicks: DataFrame, catalog: DataFrame, min_share: float = 0.01, min_sessions: int = 10
) -> DataFrame:
    """Paths of two or more categories that many sessions follow, of any length.

    A session follows a path if it views the path's categories in order, at
    rising times; other clicks may lie between, and neighbours on a path differ.
    A path is listed if at least ``min_sessions`` sessions follow it, and at
    least ``min_share`` of all sessions with a category view.

    Paths grow by one category at a time. No path is followed more often than
    its beginning or its end, so only frequent paths grow, and only by categories
    that follow their end on a frequent path. Of each session and path only the
    earliest time at which the session completes the path is kept, as whatever
    can follow a later completion can follow that one too.
    """
    work_dir(clicks.sparkSession)
    products = bounded_broadcast(catalog.select("url", "category").distinct())
    views = (
        session_clicks(clicks)
        .join(products, F.col("productUrl") == F.col("url"))
        .select("sessionId", "t", "category")
        .distinct()
        .checkpoint()
    )
    total = views.select("sessionId").distinct().count()
    completed = views.groupBy("sessionId", F.array("category").alias("path")).agg(F.min("t").alias("done"))
    frequent = []
    while True:
        followed = (
            completed.groupBy("path")
            .agg(F.count(F.lit(1)).alias("sessions"))
            .withColumn("share", F.col("sessions") / F.lit(total))
            .where((F.col("sessions") >= min_sessions) & (F.col("share") >= min_share))
            .checkpoint()
        )
        if followed.isEmpty():
            break
        frequent.append(followed)
        completed = _longer_paths(completed, followed, views).checkpoint()
    # The first paths are single categories.
    return reduce(DataFrame.unionByName, frequent[1:], clicks.sparkSession.createDataFrame([], PATH_SCHEMA))


def _longer_paths(completed: DataFrame, followed: DataFrame, views: DataFrame) -> DataFrame:
    """The ``completed`` paths that are in ``followed``, each grown by one category: ``sessionId, path, done``."""
    # Tasks are cut by rows: what a row needs in memory is many times its size in a shuffle.
    rows = followed.agg(F.sum("sessions")).first()[0]
    tasks = max(completed.sparkSession.sparkContext.defaultParallelism, rows // ROWS_PER_TASK + 1)
    return (
        completed.join(bounded_broadcast(_next_categories(followed)), "path")
        .repartition(tasks, "sessionId")
        .join(views.repartition(tasks, "sessionId"), "sessionId")
        .where((F.col("t") > F.col("done")) & F.array_contains("next", F.col("category")))
        .groupBy("sessionId", "path", "category")
        .agg(F.min("t").alias("done"))
        .select("sessionId", F.concat("path", F.array("category")).alias("path"), "done")
    )


def _next_categories(followed: DataFrame) -> DataFrame:
    """``path, next``: the categories by which each path may grow, for frequent paths of one length."""
    begun = followed.select("path", F.expr("slice(path, 2, size(path) - 1)").alias("shared"))
    ended = followed.select(
        F.expr("slice(path, 1, size(path) - 1)").alias("shared"), F.element_at("path", -1).alias("category")
    )
    return (
        begun.join(ended, "shared")
        .where(F.element_at("path", -1) != F.col("category"))
        .groupBy("path")
        .agg(F.collect_set("category").alias("next"))
    )


CATEGORY_PATHS_SQL = with_ctes(CLICKS_CTE, CATALOG_CTE).replace("WITH", "WITH RECURSIVE", 1) + """
, views AS (
  SELECT DISTINCT trim(sessionId) AS sid, t, category FROM click_facts JOIN catalog ON productUrl = url
  WHERE trim(sessionId) <> ''),
total AS (SELECT count(DISTINCT sid) AS n FROM views),
followed AS (
  SELECT sid, [category] AS path, min(t) AS done FROM views GROUP BY 1, 2
  UNION ALL
  SELECT sid, path, done FROM (
    SELECT f.sid, list_append(f.path, v.category) AS path, min(v.t) AS done
    FROM followed f JOIN views v ON v.sid = f.sid AND v.t > f.done AND v.category <> f.path[-1]
    GROUP BY 1, 2)
  QUALIFY count(*) OVER (PARTITION BY path) >= greatest(10, (SELECT n / 100 FROM total)))
SELECT path, count(*) AS sessions, count(*) / (SELECT n FROM total) AS share
FROM followed WHERE len(path) > 1 GROUP BY path"""


def category_paths_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent paths between product categories, over the input tables in ``tables_dir``."""
    t = Tables(spark, tables_dir)
    return category_paths(t.clicks(), t.catalog())
