"""What visitors do within a session: from a category to the cart, and from a search to a product.

Both reports reduce a session to one row per category or search term, with its
first and last times, before they compare times. Long sessions, and sessions that
many clicks share, therefore cost no more than their distinct categories or terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwell.functions.urls import search_term, without_query
from clickwell.operators.joins import bounded_broadcast
from clickwell.plans.oracle_sql import CATALOG_CTE, CLICKS_CTE, with_ctes
from clickwell.plans.products import catalog_urls
from clickwell.plans.sessions import session_clicks
from clickwell.plans.tables import Tables


def _item_times(clicks: DataFrame, items: Column) -> DataFrame:
    """Per session and item: ``first``, ``last`` and ``clicks``; ``items`` lists those of a click."""
    return (
        clicks.select("sessionId", "t", F.explode(items).alias("item"))
        .groupBy("sessionId", "item")
        .agg(F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("clicks"))
    )


def category_cart_funnel(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per category, the sessions that view it and those that visit the cart later.

    A click views every category that the catalog lists for exactly its URL.
    It visits the cart if its URL, without query, ends in ``/cart``. The visit
    counts if it comes after the session's first view of the category, not at
    the same time. ``cart_rate`` is the share of such sessions.
    """
    categories = bounded_broadcast(catalog.groupBy("url").agg(F.collect_set("category").alias("categories")))
    in_cart = F.endswith(F.trim(without_query("productUrl")), F.lit("/cart"))
    # The cart is the item without a category.
    items = F.concat(
        F.coalesce("categories", F.array().cast("array<string>")),
        F.when(in_cart, F.array(F.lit(None).cast("string"))).otherwise(F.array().cast("array<string>")),
    )
    seen = _item_times(session_clicks(clicks).join(categories, F.col("productUrl") == F.col("url"), "left"), items)
    last_cart = F.max(F.when(F.col("item").isNull(), F.col("last"))).over(Window.partitionBy("sessionId"))
    return (
        seen.withColumn("last_cart", last_cart)
        .where("item IS NOT NULL")
        .groupBy(F.col("item").alias("category"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("last_cart") > F.col("first")).alias("cart_sessions"))
        .withColumn("cart_rate", F.col("cart_sessions") / F.col("sessions"))
    )


CATEGORY_CART_FUNNEL_SQL = with_ctes(CLICKS_CTE, CATALOG_CTE) + r"""
, s AS (SELECT trim(sessionId) AS sid, t, productUrl FROM click_facts WHERE trim(sessionId) <> ''),
views AS (
  SELECT sid, category, min(t) AS first_view FROM s JOIN catalog ON productUrl = url GROUP BY 1, 2),
carts AS (
  SELECT sid, max(t) AS last_cart FROM s
  WHERE trim(regexp_extract(productUrl, '^[^?#]*')) LIKE '%/cart' GROUP BY 1)
SELECT category, count(*) AS sessions, count(*) FILTER (WHERE last_cart > first_view) AS cart_sessions,
       (count(*) FILTER (WHERE last_cart > first_view)) / count(*) AS cart_rate
FROM views LEFT JOIN carts USING (sid) GROUP BY category"""


def search_term_outcomes(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per search term, how often and in how many sessions it is searched, and how often it leads to no product.

    A session is a dead end for a term if it has no click on a catalog product
    after its last search for the term; one at the same time does not count.
    ``search_term`` says which searches are the same.
    """
    products = catalog_urls(catalog).select("url", F.lit(True).alias("listed"))
    searches = session_clicks(clicks).withColumn("term", search_term("productUrl"))
    # Products are the item without a term.
    relevant = searches.join(products, F.col("productUrl") == F.col("url"), "left").where("term IS NOT NULL OR listed")
    items = F.array_distinct(F.array("term", F.when(~F.coalesce("listed", F.lit(False)), F.col("term"))))
    seen = _item_times(relevant, items)
    last_product = F.max(F.when(F.col("item").isNull(), F.col("last"))).over(Window.partitionBy("sessionId"))
    found = F.coalesce(F.col("last_product") > F.col("last"), F.lit(False))
    return (
        seen.withColumn("last_product", last_product)
        .where("item IS NOT NULL")
        .groupBy(F.col("item").alias("term"))
        .agg(
            F.sum("clicks").alias("searches"), F.count(F.lit(1)).alias("sessions"), F.count_if(~found).alias("dead_ends")
        )
        .withColumn("dead_end_rate", F.col("dead_ends") / F.col("sessions"))
    )


SEARCH_TERM_OUTCOMES_SQL = with_ctes(CLICKS_CTE, CATALOG_CTE) + r"""
, s AS (SELECT trim(sessionId) AS sid, t, productUrl FROM click_facts WHERE trim(sessionId) <> ''),
terms AS (
  SELECT sid, t, trim(regexp_replace(lower(url_decode(replace(
           regexp_extract(productUrl, '^[^?#]*\?(?:[^#]*?&)?q=([^&#]*)', 1), '+', ' '))), '\s+', ' ', 'g')) AS term
  FROM s WHERE trim(regexp_extract(productUrl, '^[^?#]*')) LIKE '%/search'),
last_search AS (
  SELECT sid, term, count(*) AS n, max(t) AS searched FROM terms WHERE term <> '' GROUP BY 1, 2),
last_product AS (
  SELECT sid, max(t) AS viewed FROM s WHERE productUrl IN (SELECT url FROM catalog) GROUP BY 1)
SELECT term, CAST(sum(n) AS BIGINT) AS searches, count(*) AS sessions,
       count(*) FILTER (WHERE viewed IS NULL OR viewed <= searched) AS dead_ends,
       (count(*) FILTER (WHERE viewed IS NULL OR viewed <= searched)) / count(*) AS dead_end_rate
FROM last_search LEFT JOIN last_product USING (sid) GROUP BY term"""


def category_cart_funnel_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sessions view each category, and how many go on to the cart, over the input tables in ``tables_dir``."""
    t = Tables(spark, tables_dir)
    return category_cart_funnel(t.clicks(), t.catalog())


def search_term_outcomes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is searched for and how often that leads to no product, over the input tables in ``tables_dir``."""
    t = Tables(spark, tables_dir)
    return search_term_outcomes(t.clicks(), t.catalog())
