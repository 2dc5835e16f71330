"""The index of customers: one document per visitor with who they are, when they came and what they viewed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.operators.joins import bounded_broadcast
from clickwell.plans.dimensions import visitor_dedup_latest
from clickwell.plans.facts import click_facts
from clickwell.plans.oracle_sql import CATALOG_CTE, CLICKS_CTE, VISITORS_CTE, with_ctes
from clickwell.plans.tables import Tables
from clickwell.session import scratch_path
from clickwell.sinks.index import read_current_index, replace_bulk_index


def visitor_activity(clicks: DataFrame, catalog: DataFrame, latest_visitors: DataFrame) -> DataFrame:
    """One row per visitor of the click log, whether the visitor file knows them or not.

    ``latest_visitors`` has one row per ``uId``; its gender and age are null for
    others. ``categories`` lists the viewed categories with their views, most
    viewed first, then by name. A click views every distinct category that the
    catalog lists for exactly its URL. Clicks are counted per visitor and URL
    before they meet the catalog, so a shared visitor id costs no more than the
    URLs it visited.
    """
    url_categories = bounded_broadcast(catalog.groupBy("url").agg(F.collect_set("category").alias("listed")))
    pages = (
        click_facts(clicks)
        .where(F.col("visitor").isNotNull())
        .groupBy("visitor", "productUrl")
        .agg(F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("n"))
        .join(url_categories, F.col("productUrl") == F.col("url"), "left")
    )
    # The entry without a category stands for the page itself and counts its clicks once.
    entries = F.concat(F.array(F.lit(None).cast("string")), F.coalesce("listed", F.array().cast("array<string>")))
    per_category = (
        pages.select("visitor", "first", "last", "n", F.explode(entries).alias("category"))
        .groupBy("visitor", "category")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
    )
    is_page = F.col("category").isNull()
    ranked = F.array_sort(F.collect_list(F.when(~is_page, F.struct((-F.col("n")).alias("rank"), "category"))))
    activity = per_category.groupBy("visitor").agg(
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.sum(F.when(is_page, F.col("n"))).alias("clicks"),
        F.transform(ranked, lambda c: F.struct(c["category"].alias("category"), (-c["rank"]).alias("views")))
        .alias("categories"),
    )
    known = latest_visitors.select("uId", "gender_cd", "age")
    return activity.join(known, F.col("visitor") == F.col("uId"), "left").select(
        "visitor", "gender_cd", "age", "first_seen", "last_seen", "clicks", "categories"
    )


VISITOR_ACTIVITY_SQL = with_ctes(CLICKS_CTE, VISITORS_CTE, CATALOG_CTE) + """
, latest AS (
  SELECT uId, gender_cd, age FROM (
    SELECT *, row_number() OVER (PARTITION BY uId ORDER BY file_name DESC, line_no DESC) AS rn FROM visitors)
  WHERE rn = 1),
profile AS (
  SELECT visitor, min(t) AS first_seen, max(t) AS last_seen, count(*) AS clicks
  FROM click_facts WHERE visitor IS NOT NULL GROUP BY visitor),
views AS (
  SELECT visitor, category, count(*) AS n
  FROM click_facts JOIN (SELECT DISTINCT url, category FROM catalog) ON productUrl = url
  WHERE visitor IS NOT NULL GROUP BY 1, 2),
liked AS (
  SELECT visitor, list({'category': category, 'views': n} ORDER BY n DESC, category) AS categories
  FROM views GROUP BY visitor)
SELECT visitor, gender_cd, age, first_seen, last_seen, clicks, coalesce(categories, []) AS categories
FROM profile LEFT JOIN latest ON uId = visitor LEFT JOIN liked USING (visitor)"""


def visitor_activity_index_from_tables(
    spark: SparkSession,
    tables_dir: str,
    index: str = "visitors",
    index_path: str | None = None,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Replace the index of customers kept at ``index_path`` and return its documents as rows."""
    t = Tables(spark, tables_dir, as_of)
    latest = visitor_dedup_latest(t.visitors(keep=("file_name", "line_no")))
    activity = visitor_activity(t.clicks(), t.catalog(), latest)
    path = index_path or scratch_path(spark, "visitor_activity_index")
    replace_bulk_index(activity, index, path, id_col="visitor")
    documents = read_current_index(spark, path)
    return documents.select(F.from_json("document", activity.schema).alias("d")).select("d.*")
