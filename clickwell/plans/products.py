"""Product reports: daily top products, unmatched URLs, co-views, PageRank and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwell.functions.urls import plain_url
from clickwell.operators.graph import pagerank
from clickwell.operators.joins import bounded_broadcast
from clickwell.operators.sketches import heavy_hitters
from clickwell.plans.facts import click_facts
from clickwell.plans.oracle_sql import CATALOG_CTE, CLICKS_CTE, with_ctes
from clickwell.plans.tables import Tables


def catalog_urls(catalog: DataFrame) -> DataFrame:
    """Distinct catalog URLs, broadcast when their number is within the checked bound."""
    return bounded_broadcast(catalog.select("url").distinct())


def top_products_daily(clicks: DataFrame, catalog: DataFrame, top: int = 10) -> DataFrame:
    """Per day, the ``top`` most clicked catalog products (ties by URL), with their rank.

    A click counts once however many catalog lines list its URL (a semi
    join). The ranking window holds one row per product and day, so its
    size is bounded by the catalog, not by traffic.
    """
    matched = click_facts(clicks).join(
        catalog_urls(catalog), F.col("productUrl") == F.col("url"), "left_semi"
    )
    per_day = matched.groupBy("day", "productUrl").agg(F.count(F.lit(1)).alias("clicks"))
    order = Window.partitionBy("day").orderBy(F.col("clicks").desc(), F.col("productUrl"))
    return (
        per_day.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= top)
        .select("day", "rank", "productUrl", "clicks")
    )


TOP_PRODUCTS_DAILY_SQL = with_ctes(CLICKS_CTE, CATALOG_CTE) + """
SELECT day, CAST(rank AS INTEGER) AS rank, productUrl, clicks FROM (
  SELECT day, productUrl, clicks,
         row_number() OVER (PARTITION BY day ORDER BY clicks DESC, productUrl) AS rank
  FROM (SELECT day, productUrl, count(*) AS clicks FROM click_facts
        WHERE productUrl IN (SELECT url FROM catalog) GROUP BY 1, 2))
WHERE rank <= 10"""


def unmatched_product_urls(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Click product URLs (exact) that match no catalog URL, with their click counts."""
    per_url = clicks.groupBy("productUrl").agg(F.count(F.lit(1)).alias("clicks"))
    return per_url.join(catalog_urls(catalog), F.col("productUrl") == F.col("url"), "left_anti")


UNMATCHED_PRODUCT_URLS_SQL = with_ctes(CLICKS_CTE, CATALOG_CTE) + """
SELECT productUrl, count(*) AS clicks FROM clicks
WHERE productUrl NOT IN (SELECT url FROM catalog) GROUP BY productUrl"""


def product_url_repair(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Click URLs that miss the catalog only by their spelling, each with the catalog's ``url`` for it.

    Both have the same plain form (see ``plain_url``). If several catalog URLs
    share it, the first in code-point order is taken. ``clicks`` counts what a
    repair would save.
    """
    listed = catalog.groupBy(plain_url("url").alias("plain")).agg(F.min("url").alias("url"))
    missed = unmatched_product_urls(clicks, catalog).withColumn("plain", plain_url("productUrl"))
    return missed.where("plain <> ''").join(bounded_broadcast(listed), "plain").select("productUrl", "url", "clicks")


def _plain_sql(url: str) -> str:
    short = f"regexp_replace(regexp_extract({url}, '^[^?#]*'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    host = f"regexp_extract({short}, '^.*?://[^/]*')"
    return f"regexp_replace(lower({host}), '^https://', 'http://') || substr({short}, length({host}) + 1)"


PRODUCT_URL_REPAIR_SQL = with_ctes(CLICKS_CTE, CATALOG_CTE) + f"""
, listed AS (SELECT {_plain_sql("url")} AS plain, min(url) AS url FROM catalog GROUP BY 1),
missed AS (
  SELECT productUrl, {_plain_sql("productUrl")} AS plain, count(*) AS clicks FROM clicks
  WHERE productUrl NOT IN (SELECT url FROM catalog) GROUP BY 1, 2)
SELECT productUrl, url, clicks FROM missed JOIN listed USING (plain) WHERE plain <> ''"""


def session_products(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct (session, catalog product) pairs of clicks with a non-empty trimmed session."""
    return (
        clicks.withColumn("sessionId", F.trim("sessionId"))
        .where(F.col("sessionId") != "")
        .join(catalog_urls(catalog), F.col("productUrl") == F.col("url"), "left_semi")
        .select("sessionId", "productUrl")
        .distinct()
    )


def product_coviews(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each pair of catalog products, the number of sessions that viewed both.

    Sessions are first reduced to their sorted product sets and identical sets
    are counted together, so pairs are generated once per distinct set (most
    sessions share a handful of sets) and weighted by its session count. A
    set holds catalog products only, so its pairs are bounded by the catalog
    size however long the session is.
    """
    sets = (
        session_products(clicks, catalog)
        .groupBy("sessionId")
        .agg(F.sort_array(F.collect_list("productUrl")).alias("products"))
        .where(F.size("products") >= 2)
        .groupBy("products")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    pairs = sets.select(
        F.explode(
            F.expr(
                "flatten(transform(sequence(0, size(products) - 2), i ->"
                " transform(sequence(i + 1, size(products) - 1), j ->"
                " named_struct('a', products[i], 'b', products[j]))))"
            )
        ).alias("p"),
        "sessions",
    )
    return pairs.groupBy(F.col("p.a").alias("product_a"), F.col("p.b").alias("product_b")).agg(
        F.sum("sessions").cast("long").alias("sessions")
    )


PRODUCT_COVIEWS_CTE = """
sp AS (SELECT DISTINCT trim(sessionId) AS sid, productUrl FROM clicks
       WHERE trim(sessionId) <> '' AND productUrl IN (SELECT url FROM catalog)),
coviews AS (
  SELECT a.productUrl AS product_a, b.productUrl AS product_b, count(*) AS sessions
  FROM sp a JOIN sp b ON a.sid = b.sid AND a.productUrl < b.productUrl
  GROUP BY 1, 2)"""

PRODUCT_COVIEWS_SQL = with_ctes(CLICKS_CTE, CATALOG_CTE, PRODUCT_COVIEWS_CTE) + "SELECT * FROM coviews"


def product_pagerank(clicks: DataFrame, catalog: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of catalog products over the co-view graph weighted by shared sessions."""
    edges = product_coviews(clicks, catalog).select(
        F.col("product_a").alias("src"), F.col("product_b").alias("dst"), F.col("sessions").alias("weight")
    )
    return pagerank(edges, damping=damping).withColumnRenamed("node", "productUrl")


def approx_top_products(clicks: DataFrame, support: float = 0.01, error: float = 0.005) -> DataFrame:
    """Product URLs holding at least ``support`` of all clicks, from one bounded-memory pass."""
    return heavy_hitters(clicks, "productUrl", support, error).select(
        F.col("item").alias("productUrl"), F.col("estimate").alias("clicks_estimate")
    )


def top_products_daily_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the ``top`` most clicked catalog products (ties by URL), with their rank, over the input tables in ``tables_dir``."""
    t = Tables(spark, tables_dir)
    return top_products_daily(t.clicks(), t.catalog())


def unmatched_product_urls_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click product URLs (exact) that match no catalog URL, with their click counts, over the input tables in ``tables_dir``."""
    t = Tables(spark, tables_dir)
    return unmatched_product_urls(t.clicks(), t.catalog())


def product_url_repair_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click URLs that miss the catalog only by their spelling, over the input tables in ``tables_dir``."""
    t = Tables(spark, tables_dir)
    return product_url_repair(t.clicks(), t.catalog())


def product_coviews_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each pair of catalog products, the number of sessions that viewed both, over the input tables in ``tables_dir``."""
    t = Tables(spark, tables_dir)
    return product_coviews(t.clicks(), t.catalog())


def product_pagerank_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of catalog products over the co-view graph weighted by shared sessions, over the input tables in ``tables_dir``."""
    t = Tables(spark, tables_dir)
    return product_pagerank(t.clicks(), t.catalog())


def approx_top_products_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product URLs holding at least ``support`` of all clicks, from one bounded-memory pass, over the input tables in ``tables_dir``."""
    return approx_top_products(Tables(spark, tables_dir).clicks())
