"""The stored click table: loads in any order, retries across files, malformed lines (all made up for the tests)."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import PySparkException

from builders import click_line
from clickwell.plans.history import ClickHistory

DDL = "line_id bigint, file_name string, line_no int, value string"


def click(day, visitor, **fields):
    return click_line(clickTime=f"2025-11-0{day} 10:00:00", swId=visitor, **fields)


LINES = {
    "2025-11-01": [(1, click(1, "{a}", sessionId=" s ")), (2, click(1, "B") + "\r"), (3, click_line(clickTime="soon"))],
    # Late clicks of the first day, some of them logged before under a larger or smaller id.
    "2025-11-02": [(0, click(1, "{a}", sessionId=" s ")), (4, click(1, "B")), (5, click(2, "null")), (6, click(2, "null"))],
    "2025-11-03": [(7, click_line(clickTime="soon")), (8, click(1, "B")), (9, click(3, "C", regTime="2025-02-30 00:00:00"))],
}
RETRIES = {1, 4, 6, 7, 8}


def lines_of(spark, *dates):
    rows = [(i, f"hits/dt={d}/c.tsv", n, v) for d in dates for n, (i, v) in enumerate(LINES[d], 1)]
    return spark.createDataFrame(rows, DDL)


def rows(history):
    return sorted(map(repr, history.clicks().collect()))


def test_any_order_of_loads_gives_the_same_table(spark, tmp_path):
    whole = ClickHistory(spark, str(tmp_path / "whole"))
    assert whole.load(lines_of(spark, *LINES)) == sorted(LINES)
    assert {r.line_id for r in whole.clicks().where("retry").collect()} == RETRIES
    dates = list(LINES)
    for n in range(2):
        random.Random(n).shuffle(dates)
        history = ClickHistory(spark, str(tmp_path / f"order{n}"))
        for date in dates:
            assert history.load(lines_of(spark, date)) == [date]
            assert history.load(lines_of(spark, date)) == []
        assert rows(history) == rows(whole) and history.loaded_dates() == set(LINES)


def test_values_are_typed(spark, tmp_path):
    history = ClickHistory(spark, str(tmp_path))
    history.load(lines_of(spark, *LINES))
    got = {r.line_id: r for r in history.clicks().collect()}
    assert (got[1].visitor, got[1].session, str(got[1].click_time)) == ("A", "s", "2025-11-01 10:00:00")
    assert (got[5].visitor, got[5].session, got[5].city) == (None, None, "")
    assert got[3].click_time is None and got[9].reg_time is None and len(got) == 10


def test_malformed_lines_fail_or_are_kept_apart(spark, tmp_path):
    lines = spark.createDataFrame([(1, "hits/dt=2025-11-01/c.tsv", 1, "short\tline"), (2, "hits/dt=2025-11-01/c.tsv", 2, click(1, "A"))], DDL)
    history = ClickHistory(spark, str(tmp_path))
    with pytest.raises(PySparkException, match="malformed click line"):
        history.load(lines)
    assert history.loaded_dates() == set()
    history.load(lines, on_malformed="drop")
    assert [r.line_id for r in history.clicks().collect()] == [2]
    assert [(r.line_id, r.value, r.fields) for r in history.quarantined().collect()] == [(1, "short\tline", 2)]


def test_no_lines(spark, tmp_path):
    history = ClickHistory(spark, str(tmp_path))
    assert history.load(spark.createDataFrame([], DDL)) == [] and history.clicks().count() == 0
