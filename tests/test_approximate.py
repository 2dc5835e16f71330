"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import os

from support import duckdb_rows
from clickwell.plans import enriched, products, sessions, traffic
from clickwell.plans.oracle_sql import CATALOG_CTE, CLICKS_CTE, ENRICHED_CTE, VISITORS_CTE, with_ctes
from clickwell.plans.sessions import SESSION_SUMMARY_CTE


def _within_rank(value, ordered, q, slack):
    """``value`` occurs in ``ordered`` at a rank within ``slack`` of quantile ``q``'s rank."""
    n = len(ordered)
    target = q * n
    ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
    return ranks and any(abs(r - target) <= slack * n + 1 for r in ranks)


def test_approx_unique_visitors_daily(spark, medium_dir):
    got = {r["day"]: r["visitors"] for r in traffic.approx_unique_visitors_daily_from_tables(spark, medium_dir).collect()}
    _, exact = duckdb_rows(medium_dir, traffic.UNIQUE_VISITORS_DAILY_SQL)
    exact = {day: v for day, v, _, _ in exact if v > 0}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_visitors_by_category(spark, medium_dir):
    got = {r["category"]: r["visitors"] for r in enriched.approx_visitors_by_category_from_tables(spark, medium_dir).collect()}
    sql = with_ctes(CLICKS_CTE, CATALOG_CTE, VISITORS_CTE, ENRICHED_CTE) + (
        "SELECT category, count(DISTINCT uId) FROM enriched WHERE uId <> '' GROUP BY 1")
    _, exact = duckdb_rows(medium_dir, sql)
    assert set(got) == {c for c, _ in exact}
    assert all(abs(got[c] - v) <= 0.05 * v for c, v in exact)


def test_approx_age_quantiles(spark, medium_dir):
    got = enriched.approx_age_quantiles_by_category_from_tables(spark, medium_dir).collect()
    sql = with_ctes(CLICKS_CTE, CATALOG_CTE, VISITORS_CTE, ENRICHED_CTE) + (
        "SELECT category, list(age ORDER BY age) FROM enriched WHERE age IS NOT NULL GROUP BY 1")
    _, exact = duckdb_rows(medium_dir, sql)
    ages = dict(exact)
    assert {r["category"] for r in got} == set(ages)
    for r in got:
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _within_rank(r[col], ages[r["category"]], q, 0.01), (r, col)


def test_approx_session_length_quantiles(spark, medium_dir):
    got = sessions.approx_session_length_quantiles_from_tables(spark, medium_dir).collect()
    sql = with_ctes(CLICKS_CTE, SESSION_SUMMARY_CTE) + (
        "SELECT CAST(start AS DATE), list(clicks ORDER BY clicks), list(duration_s ORDER BY duration_s)"
        " FROM session_summary GROUP BY 1")
    _, exact = duckdb_rows(medium_dir, sql)
    by_day = {d: (c, s) for d, c, s in exact}
    assert {r["day"] for r in got} == set(by_day)
    for r in got:
        clicks, durations = by_day[r["day"]]
        assert _within_rank(r["clicks_p50"], clicks, 0.5, 0.01)
        assert _within_rank(r["clicks_p90"], clicks, 0.9, 0.01)
        assert _within_rank(r["duration_p50"], durations, 0.5, 0.01)
        assert _within_rank(r["duration_p90"], durations, 0.9, 0.01)


def test_approx_top_products(spark, medium_dir):
    got = {r["productUrl"]: r["clicks_estimate"] for r in products.approx_top_products_from_tables(spark, medium_dir).collect()}
    _, exact = duckdb_rows(medium_dir, with_ctes(CLICKS_CTE) + "SELECT productUrl, count(*) FROM clicks GROUP BY 1")
    counts = dict(exact)
    n = sum(counts.values())
    for url, c in counts.items():
        if c >= 0.01 * n:
            assert url in got
        if c < 0.005 * n:
            assert url not in got
    assert all(abs(e - counts[u]) <= 0.005 * n for u, e in got.items())


def test_pagerank_of_stored_tables_sums_to_one(spark, small_dir):
    ranks = [r["rank"] for r in products.product_pagerank_from_tables(spark, small_dir).collect()]
    assert ranks and abs(sum(ranks) - 1) < 1e-6


def test_data_dir_layout(data_dir):
    for folder in ("sf0.001", "sf0.01", "sf0.1"):
        assert os.path.exists(os.path.join(data_dir, folder, "hit_log.parquet"))
