"""Jobs read the click log once and keep its lines whole until they are joined."""

from __future__ import annotations

import re

from builders import click_line, line_df
from clickwell.plans import sessions
from clickwell.sources.clicks import parse_clicks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_session_reports_scan_the_log_once(spark, small_dir):
    for job in (
        sessions.session_summary_from_tables,
        sessions.bounce_rate_daily_from_tables,
        sessions.approx_session_length_quantiles_from_tables,
    ):
        assert _plan(job(spark, small_dir)).count("FileScan parquet") == 1


def test_session_summary_of_hand_written_clicks(spark):
    # Clicks made up for the test: s1 has two visitors and an anonymous click, s2 only anonymous ones.
    rows = [("s1", "B", "/x", 0), ("s1", "A", "/x", 5), ("s1", "", "/y", 9), (" s2 ", "", "/x", 7), ("", "A", "/x", 1)]
    lines = [
        click_line(sessionId=s, swId=v, productUrl=p, clickTime=f"2025-11-03 10:00:0{t}") for s, v, p, t in rows
    ]
    found = sessions.session_summary(parse_clicks(line_df(spark, lines)))
    got = {tuple(r) for r in found.select("sessionId", "visitor", "clicks", "products", "duration_s").collect()}
    assert got == {("s1", "A", 3, 2, 9), ("s2", None, 1, 1, 0)}
