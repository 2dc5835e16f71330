"""Data-quality reports: rejected lines, reconciliation of the enrichment, repeated lines, unmatched ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.functions.text import drop_final_cr, field_count, remove_braces
from clickwell.operators.joins import bounded_broadcast
from clickwell.plans.oracle_sql import CATALOG_CTE, CLICKS_CTE, VISITORS_CTE, with_ctes
from clickwell.plans.tables import CATALOG_LINES, HIT_LOG, HIT_MESSAGES, VISITOR_LINES, Tables
from clickwell.schema import CLICK_WIDTH
from clickwell.sources.clicks import field_at, file_date, malformed_click_lines
from clickwell.sources.dimensions import malformed_catalog_lines, malformed_visitor_lines
from clickwell.sources.stream import malformed_messages

QUARANTINE_COLUMNS = ["source", "locator", "value", "fields", "reason"]


def _file_locator() -> F.Column:
    return F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))


def malformed_line_quarantine(
    hit_lines: DataFrame,
    messages: DataFrame,
    visitor_lines: DataFrame,
    catalog_lines: DataFrame,
) -> DataFrame:
    """Every input line or message the enrichment rejects as malformed, with where it is and why."""
    too_few = F.lit("too few fields")
    parts = [
        malformed_click_lines(hit_lines).select(
            F.lit(HIT_LOG).alias("source"), _file_locator().alias("locator"), "value", "fields",
            too_few.alias("reason"),
        ),
        malformed_messages(messages).select(
            F.lit(HIT_MESSAGES).alias("source"),
            F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("locator"),
            "value", "fields", "reason",
        ),
        malformed_visitor_lines(visitor_lines).select(
            F.lit(VISITOR_LINES).alias("source"), _file_locator().alias("locator"), "value", "fields",
            too_few.alias("reason"),
        ),
        malformed_catalog_lines(catalog_lines).select(
            F.lit(CATALOG_LINES).alias("source"), _file_locator().alias("locator"), "value", "fields",
            too_few.alias("reason"),
        ),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*QUARANTINE_COLUMNS)


MALFORMED_LINE_QUARANTINE_SQL = with_ctes(CATALOG_CTE, VISITORS_CTE) + """
SELECT 'hit_log' AS source, file_name || ':' || line_no AS locator, value,
       CAST(len(string_split(CASE WHEN value LIKE '%' || chr(13) THEN left(value, length(value) - 1)
                                  ELSE value END, chr(9))) AS INTEGER) AS fields,
       'too few fields' AS reason
FROM hit_log
WHERE len(string_split(CASE WHEN value LIKE '%' || chr(13) THEN left(value, length(value) - 1)
                            ELSE value END, chr(9))) < 178
UNION ALL
SELECT 'hit_messages', partition || ':' || "offset", decode(value),
       CAST(len(string_split(decode(value), chr(9))) AS INTEGER),
       CASE WHEN value IS NULL THEN 'null value' ELSE 'too few fields' END
FROM hit_messages
WHERE value IS NULL OR len(string_split(decode(value), chr(9))) < 178
UNION ALL
SELECT 'visitor_lines', file_name || ':' || line_no, value, CAST(len(f) AS INTEGER), 'too few fields'
FROM visitor_body WHERE len(f) < 3
UNION ALL
SELECT 'catalog_lines', file_name || ':' || line_no, value, CAST(len(f) AS INTEGER), 'too few fields'
FROM catalog_body WHERE len(f) < 2"""


def enrichment_reconciliation(
    hit_lines: DataFrame, catalog: DataFrame, visitors: DataFrame
) -> DataFrame:
    """Per file date, where every click-log line went.

    lines = malformed + parsed; parsed clicks either match no catalog URL
    (no_product), match a product but no visitor (no_visitor), or produce
    enriched rows (one per matching catalog row times matching visitor row).
    The dimensions are reduced to key counts first, so repeated keys are
    accounted for without building the multiplied rows.
    """
    text = drop_final_cr(F.col("value"))
    lines = hit_lines.select(
        file_date("file_name").alias("file_date"),
        (field_count(text) >= CLICK_WIDTH).alias("ok"),
        field_at(text, 12).alias("productUrl"),
        remove_braces(field_at(text, 13)).alias("visitor_key"),
    )
    # Clicks collapse to one row per (date, product, visitor) before any join,
    # so a visitor or product with a huge share of clicks is one row per date.
    keyed = lines.groupBy("file_date", "ok", "productUrl", "visitor_key").agg(
        F.count(F.lit(1)).alias("n")
    )
    product_counts = bounded_broadcast(
        catalog.groupBy("url").agg(F.count(F.lit(1)).alias("n_products"))
    )
    visitor_counts = visitors.groupBy("uId").agg(F.count(F.lit(1)).alias("n_visitors"))
    joined = (
        keyed.join(product_counts, F.col("ok") & (F.col("productUrl") == F.col("url")), "left")
        .join(visitor_counts, F.col("n_products").isNotNull() & (F.col("visitor_key") == F.col("uId")), "left")
    )
    n = F.col("n")
    return joined.groupBy("file_date").agg(
        F.sum(n).alias("lines"),
        F.sum(F.when(~F.col("ok"), n).otherwise(0)).alias("malformed"),
        F.sum(F.when(F.col("ok"), n).otherwise(0)).alias("parsed"),
        F.sum(F.when(F.col("ok") & F.col("n_products").isNull(), n).otherwise(0)).alias("no_product"),
        F.sum(F.when(F.col("n_products").isNotNull() & F.col("n_visitors").isNull(), n).otherwise(0)).alias("no_visitor"),
        F.coalesce(F.sum(n * F.col("n_products") * F.col("n_visitors")), F.lit(0)).cast("long").alias("enriched_rows"),
    ).select("file_date", *[F.col(c).cast("long").alias(c) for c in
                            ("lines", "malformed", "parsed", "no_product", "no_visitor", "enriched_rows")])


ENRICHMENT_RECONCILIATION_SQL = with_ctes(CLICKS_CTE, CATALOG_CTE, VISITORS_CTE) + """
, pc AS (SELECT url, count(*) AS np FROM catalog GROUP BY url),
vc AS (SELECT uId, count(*) AS nv FROM visitors GROUP BY uId),
per_click AS (
  SELECT CAST(regexp_extract(c.file_name, 'dt=(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_date,
         pc.np, vc.nv
  FROM clicks c LEFT JOIN pc ON c.productUrl = pc.url
  LEFT JOIN vc ON pc.np IS NOT NULL AND replace(replace(c.swId, '{', ''), '}', '') = vc.uId),
per_line AS (
  SELECT CAST(regexp_extract(file_name, 'dt=(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_date,
         count(*) AS lines FROM hit_log GROUP BY 1)
SELECT l.file_date, l.lines, l.lines - coalesce(p.parsed, 0) AS malformed, coalesce(p.parsed, 0) AS parsed,
       coalesce(p.no_product, 0) AS no_product, coalesce(p.no_visitor, 0) AS no_visitor,
       coalesce(p.enriched_rows, 0) AS enriched_rows
FROM per_line l LEFT JOIN (
  SELECT file_date, count(*) AS parsed, count(*) FILTER (WHERE np IS NULL) AS no_product,
         count(*) FILTER (WHERE np IS NOT NULL AND nv IS NULL) AS no_visitor,
         coalesce(sum(np * nv), 0) AS enriched_rows
  FROM per_click GROUP BY 1) p ON l.file_date = p.file_date"""


def repeated_hit_lines(hit_lines: DataFrame) -> DataFrame:
    """Click-log lines (final CR dropped, empty lines ignored) that occur on more than one line."""
    lines = hit_lines.select(
        drop_final_cr(F.col("value")).alias("value"), "file_name", "line_id"
    ).where(F.col("value") != "")
    return (
        lines.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("file_name").cast("int").alias("files"),
            F.min("line_id").alias("first_line_id"),
        )
        .where(F.col("occurrences") > 1)
    )


REPEATED_HIT_LINES_SQL = """
SELECT v AS value, count(*) AS occurrences, CAST(count(DISTINCT file_name) AS INTEGER) AS files,
       min(line_id) AS first_line_id
FROM (SELECT CASE WHEN value LIKE '%' || chr(13) THEN left(value, length(value) - 1) ELSE value END AS v,
             file_name, line_id FROM hit_log)
WHERE v <> '' GROUP BY v HAVING count(*) > 1"""


def unmatched_visitor_ids(clicks: DataFrame, catalog: DataFrame, visitors: DataFrame) -> DataFrame:
    """Brace-stripped visitor ids on product-matched clicks that match no visitor row."""
    urls = bounded_broadcast(catalog.select("url").distinct())
    matched = clicks.join(urls, F.col("productUrl") == F.col("url"), "left_semi")
    ids = visitors.select("uId").distinct()
    # Counting per id before the anti join sends one row per id, not per click, through it.
    per_id = matched.groupBy(remove_braces("swId").alias("swId")).agg(F.count(F.lit(1)).alias("clicks"))
    return per_id.join(ids, F.col("swId") == F.col("uId"), "left_anti")


UNMATCHED_VISITOR_IDS_SQL = with_ctes(CLICKS_CTE, CATALOG_CTE, VISITORS_CTE) + """
SELECT replace(replace(swId, '{', ''), '}', '') AS swId, count(*) AS clicks
FROM clicks WHERE productUrl IN (SELECT url FROM catalog)
  AND replace(replace(swId, '{', ''), '}', '') NOT IN (SELECT uId FROM visitors)
GROUP BY 1"""


def malformed_line_quarantine_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every input line or message the enrichment rejects as malformed, with where it is and why, over the input tables in ``tables_dir``."""
    t = Tables(spark, tables_dir)
    return malformed_line_quarantine(
        t.lines(HIT_LOG), t.messages(), t.lines(VISITOR_LINES), t.lines(CATALOG_LINES)
    )


def enrichment_reconciliation_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file date, where every click-log line went, over the input tables in ``tables_dir``."""
    t = Tables(spark, tables_dir)
    return enrichment_reconciliation(t.lines(HIT_LOG), t.catalog(), t.visitors())


def repeated_hit_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-log lines (final CR dropped, empty lines ignored) that occur on more than one line, over the input tables in ``tables_dir``."""
    return repeated_hit_lines(Tables(spark, tables_dir).lines(HIT_LOG))


def unmatched_visitor_ids_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brace-stripped visitor ids on product-matched clicks that match no visitor row, over the input tables in ``tables_dir``."""
    t = Tables(spark, tables_dir)
    return unmatched_visitor_ids(t.clicks(), t.catalog(), t.visitors())
