"""The index of customers on hand-written clicks (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from builders import click_line, line_df
from clickwell.plans.activity import visitor_activity
from clickwell.sources import catalog_dimension, parse_clicks


def activity_of(spark, rows):
    lines = [click_line(swId=v, productUrl=u, clickTime=f"2025-11-03 10:{m:02d}:00") for v, u, m in rows]
    catalog = ["url\tcategory", "/a\tshoes", "/a\tshoes", "/a\tsale", "/b\thats", "/c\tShoes"]
    known = spark.createDataFrame([("A", "F", 40), ("b", "M", 30)], "uId string, gender_cd string, age int")
    return visitor_activity(parse_clicks(line_df(spark, lines)), catalog_dimension(line_df(spark, catalog)), known)


def test_activity_of_visitors(spark):
    rows = [("{a}", "/a", 5), ("A", "/a", 1), ("A", "/b", 2), ("A", "/home", 9), ("b", "/home", 3), ("", "/a", 4)]
    got = {r["visitor"]: r for r in activity_of(spark, rows).collect()}
    a, b = got.pop("A"), got.pop("B")
    assert not got
    assert (a["gender_cd"], a["age"], a["clicks"]) == ("F", 40, 4)
    assert (a["first_seen"], a["last_seen"]) == (dt.datetime(2025, 11, 3, 10, 1), dt.datetime(2025, 11, 3, 10, 9))
    assert [tuple(c) for c in a["categories"]] == [("sale", 2), ("shoes", 2), ("hats", 1)]
    # Ids are compared exactly, so the visitor file's lower-case id is someone else.
    assert (b["gender_cd"], b["age"], b["clicks"], b["categories"]) == (None, None, 1, [])
