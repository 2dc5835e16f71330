"""Parsing and cleaning of the hand-written edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from builders import PRODUCT_LINES, USER_LINES, click_line, line_df
from clickwell.functions import field_count, java_trim, parse_birth_date, age_in_years
from clickwell.schema import CLICK_FIELDS
from clickwell.sources import catalog_dimension, parse_clicks, visitor_dimension
from clickwell.sources.dimensions import malformed_catalog_lines

AS_OF = dt.date(2024, 2, 1)


def test_click_field_names():
    assert len(CLICK_FIELDS) == 178
    assert CLICK_FIELDS[:3] == ["sessionId", "clickTime", "col_3"]
    assert CLICK_FIELDS[12:14] == ["productUrl", "swId"]
    assert CLICK_FIELDS[-1] == "col_178"


def test_visitor_dimension_edge_cases(spark):
    users = visitor_dimension(line_df(spark, USER_LINES), as_of=AS_OF)
    got = {r["uId"]: (r["birth_dt"], r["gender_cd"], r["age"]) for r in users.collect()}
    assert got == {
        "U1": ("08-Apr-84", "F", 39),
        "U2": ("7-Feb-50", "M", 74),
        "U3": ("", "", None),
        "U4": ("01-Jan-40", "U", -15),
        "Null": ("01-Jan-00", "F", 24),
    }


@pytest.mark.parametrize("text,expected", [
    ("08-April-84", dt.date(1984, 4, 8)),
    ("08-Apr-1984", dt.date(1984, 4, 8)),
    ("8-APR-84", dt.date(1984, 4, 8)),
    ("29-Feb-00", dt.date(2000, 2, 29)),
    ("31-Feb-84", None),
    ("unknown", None),
    ("", None),
    ("08-Apr-84 ", None),
    ("01-Jan-44", dt.date(2044, 1, 1)),
    ("01-Mar-44", dt.date(1944, 3, 1)),
])
def test_birth_date_rule(spark, text, expected):
    df = spark.createDataFrame([(text,)], "b string")
    assert df.select(parse_birth_date("b", AS_OF).alias("d")).first()["d"] == expected


def test_age_truncates_toward_zero(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(1984, 4, 8),)], "d date")
    ages = [r["a"] for r in df.select(age_in_years(F.col("d"), AS_OF).alias("a")).collect()]
    assert ages == [0, 39]


def test_visitor_malformed_line_fails_by_default(spark):
    lines = line_df(spark, USER_LINES + ["U9\t01-Jan-90"])
    with pytest.raises(PySparkException):
        visitor_dimension(lines, as_of=AS_OF).collect()
    assert visitor_dimension(lines, as_of=AS_OF, on_malformed="drop").count() == 5


def test_catalog_dimension_edge_cases(spark):
    lines = line_df(spark, PRODUCT_LINES)
    with pytest.raises(PySparkException):
        catalog_dimension(lines).collect()
    rows = sorted(tuple(r) for r in catalog_dimension(lines, on_malformed="drop").collect())
    assert rows == [("/a", "books"), ("/b", "sale"), ("/b", "shoes"), ("/c", "")]
    bad = malformed_catalog_lines(lines).collect()
    assert [(r["value"], r["fields"]) for r in bad] == [("/d\t", 1)]


def test_header_is_first_line_of_first_file(spark):
    rows = [(0, "b.tsv", 1, "H\tX\tY"), (1, "a.tsv", 1, "SWID\tB\tG"), (2, "a.tsv", 2, "U1\t\tF"),
            (3, "b.tsv", 2, "SWID\tB\tG")]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, value string")
    got = sorted(r["uId"] for r in visitor_dimension(lines, as_of=AS_OF).collect())
    assert got == ["H", "U1"]


def test_click_parse_widths_and_carriage_return(spark):
    lines = [
        click_line(sessionId="a", col_178="last"),
        click_line(sessionId="b", col_178="crlf") + "\r",
        click_line(width=179, sessionId="c"),
        click_line(width=177, sessionId="d"),
        "",
    ]
    df = line_df(spark, lines)
    with pytest.raises(PySparkException):
        parse_clicks(df).collect()
    parsed = parse_clicks(df, on_malformed="drop").select("sessionId", "col_178").collect()
    assert sorted(tuple(r) for r in parsed) == [("a", "last"), ("b", "crlf"), ("c", "")]


def test_java_trim_removes_control_characters(spark):
    df = spark.createDataFrame([(" \r\x01a b\t\n",)], "s string")
    row = df.select(java_trim("s").alias("j"), F.trim("s").alias("t")).first()
    assert row["j"] == "a b"
    assert row["t"] != "a b"


def test_field_count(spark):
    df = spark.createDataFrame([("",), ("a",), ("a\t",), ("\t\t",)], "s string")
    assert [r["n"] for r in df.select(field_count("s").alias("n")).collect()] == [1, 1, 2, 3]
