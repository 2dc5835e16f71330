"""Weekly retention and open sessions on hand-written clicks (all made up for the tests)."""

from __future__ import annotations

import datetime as dt

from builders import click_line, line_df
from clickwell.plans.sessions import peak_open_sessions_daily
from clickwell.plans.traffic import visitor_retention_weekly
from clickwell.sources import parse_clicks


def clicks_of(spark, field, rows):
    """Clicks from ``(value of field, time)``."""
    return parse_clicks(line_df(spark, [click_line(**{field: v, "clickTime": t}) for v, t in rows]))


def test_retention_counts_weeks_from_monday(spark):
    clicks = clicks_of(spark, "swId", [
        ("{A}", "2025-11-09 23:59:59"), ("a", "2025-11-10 00:00:00"), ("a", "2025-11-10 00:00:00"),
        ("B", "2025-11-03 00:00:00"), ("B", "2025-11-24 12:00:00"),
        ("C", "2025-11-12 08:00:00"), ("", "2025-11-19 08:00:00"), ("D", "no time"),
    ])
    monday = dt.date(2025, 11, 3)
    assert sorted(map(tuple, visitor_retention_weekly(clicks).collect())) == [
        (monday, 0, 2, 1.0), (monday, 1, 1, 0.5), (monday, 3, 1, 0.5), (dt.date(2025, 11, 10), 0, 1, 1.0),
    ]


def test_open_sessions_touch_in_one_second_and_run_past_midnight(spark):
    clicks = clicks_of(spark, "sessionId", [
        ("a", "2025-11-03 10:00:00"), ("a", "2025-11-03 10:05:00"),
        ("b", "2025-11-03 10:05:00"), (" b", "2025-11-05 00:00:00"),
        ("c", "2025-11-03 10:05:01"), ("c", "2025-11-03 10:05:01"), ("", "2025-11-03 10:05:00"),
    ])
    got = {r["day"].day: (r["peak"], r["peak_at"], r["sessions"]) for r in peak_open_sessions_daily(clicks).collect()}
    assert got == {
        3: (2, dt.datetime(2025, 11, 3, 10, 5), 3),
        4: (1, dt.datetime(2025, 11, 4), 1),
        5: (1, dt.datetime(2025, 11, 5), 1),
    }


def test_reports_of_no_clicks(spark):
    none = clicks_of(spark, "swId", [("A", "no time")])
    assert visitor_retention_weekly(none).count() == peak_open_sessions_daily(none).count() == 0
