"""Reports over enriched clicks whose visitor id is on many clicks and on many visitor lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickwell.plans import enriched

COPIES = 100_000


@pytest.fixture()
def inputs(spark):
    """Clicks without a visitor id, a visitor file with as many such lines, and one known visitor."""
    clicks = spark.range(COPIES).selectExpr(
        "'2024-01-05 10:00:00' AS clickTime", "' US' AS country", "'/tent' AS productUrl", "'' AS swId"
    ).unionByName(spark.createDataFrame(
        [("2024-01-05 10:59:59", "us", "/tent", "{ann}"), ("never", "us", "/tent", "ann"), ("2024-01-05 10:00:00", "us", "/no", "ann")],
        "clickTime string, country string, productUrl string, swId string",
    ))
    products = spark.createDataFrame([("/tent", "tents"), ("/tent", "tents"), ("/boat", "boats")], "url string, category string")
    users = spark.range(COPIES).selectExpr(
        "'' AS uId", "'' AS birth_dt", "'x' AS gender_cd", "CAST(id % 4 + 30 AS INT) AS age"
    ).unionByName(spark.createDataFrame([("ann", "", "f", 40)], "uId string, birth_dt string, gender_cd string, age int"))
    return clicks, products, users


def test_views_by_country(inputs):
    assert [tuple(r) for r in enriched.category_views_by_country(*inputs).collect()] == [
        ("us", "tents", 2 * COPIES**2 + 4, 1.0)
    ]


def test_cube(inputs):
    rows = {tuple(r)[:3]: r.views for r in enriched.demographics_cube(*inputs).collect()}
    assert rows[None, None, None] == 2 * COPIES**2 + 2
    assert rows["tents", "U", "25-34"] == 2 * COPIES**2
    assert rows["tents", "F", "35-44"] == rows[None, "F", None] == 2


def test_views_by_hour(inputs):
    rows = enriched.category_views_hourly(*inputs).collect()
    assert [(r.hour.hour, r.category, r.views, r.visitors) for r in rows] == [(10, "tents", 2 * COPIES**2 + 2, 1)]


def test_age_quartiles(inputs):
    assert [tuple(r) for r in enriched.approx_age_quantiles_by_category(*inputs).collect()] == [("tents", 31, 32, 33)]
