"""Sinks and stored tables: bulk documents, compaction, profile merging, replaced tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from builders import USER_LINES, click_line, line_df
from clickwell.plans.dimensions import visitor_dedup_latest, write_table
from clickwell.plans.visitors import ProfileStore, visitor_profile
from clickwell.sinks.tables import read_current, write_version
from clickwell.sources import parse_clicks, visitor_dimension

AS_OF = dt.date(2024, 2, 1)


def test_a_failed_write_does_not_block_the_next(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    write_version(spark.range(3), root)
    with pytest.raises(Exception):
        write_version(spark.range(3).selectExpr("raise_error('lost') AS id"), root)
    assert read_current(spark, root).count() == 3
    write_version(spark.range(5), root)
    assert read_current(spark, root).count() == 5
    assert read_current(spark, root).columns == ["id"]


def _profile_lines():
    """Click lines over three file dates for four visitors (made up for the test)."""
    rows, rng = [], random.Random(3)
    for day in (1, 2, 3):
        for i in range(40):
            visitor = rng.choice(["{AAA}", " aaa", "BBB", "{CCC}", "", "null"])
            minute = rng.randrange(0, 24 * 60)
            ts = dt.datetime(2025, 11, day) + dt.timedelta(minutes=minute - (30 if i % 9 == 0 else 0))
            rows.append((f"hits/dt=2025-11-0{day}/c.tsv", click_line(
                sessionId=rng.choice(["s1", "s2", " s3", ""]), clickTime=ts.strftime("%Y-%m-%d %H:%M:%S"),
                swId=visitor, productUrl=rng.choice(["/a", "/b", "/c"]))))
    return rows


def test_profile_merge_is_order_free_and_idempotent(spark):
    rows = [(i, f, i + 1, v) for i, (f, v) in enumerate(_profile_lines())]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, value string")
    expected = sorted(tuple(r) for r in visitor_profile(parse_clicks(lines)).collect())
    dates = [dt.date(2025, 11, d) for d in (3, 1, 2, 1)]
    store = ProfileStore(spark, tempfile.mkdtemp(prefix="profile-"))
    merged = []
    for date in dates:
        day = lines.where(F.col("file_name").contains(date.isoformat()))
        merged.append(store.merge(parse_clicks(day), date))
    assert merged == [True, True, True, False]
    assert store.merged_dates() == {dt.date(2025, 11, d) for d in (1, 2, 3)}
    assert sorted(tuple(r) for r in store.profile().collect()) == expected


def test_a_profile_merge_that_fails_midway_can_be_repeated(spark, monkeypatch):
    rows = [(i, f, i + 1, v) for i, (f, v) in enumerate(_profile_lines())]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, value string")
    store = ProfileStore(spark, tempfile.mkdtemp(prefix="profile-"))
    first, *others = (dt.date(2025, 11, d) for d in (1, 2, 3))
    of = lambda date: parse_clicks(lines.where(F.col("file_name").contains(date.isoformat())))
    store.merge(of(first), first)
    before = sorted(tuple(r) for r in store.profile().collect())

    def lost(state):
        raise RuntimeError("lost between state and profile")

    with monkeypatch.context() as patch:
        patch.setattr("clickwell.plans.visitors.profile_from_state", lost)
        with pytest.raises(RuntimeError):
            store.merge(of(others[0]), others[0])
    assert store.merged_dates() == {first}
    assert sorted(tuple(r) for r in store.profile().collect()) == before
    assert all(store.merge(of(date), date) for date in others)
    expected = sorted(tuple(r) for r in visitor_profile(parse_clicks(lines)).collect())
    assert sorted(tuple(r) for r in store.profile().collect()) == expected


def test_a_profile_merge_stores_only_what_its_date_adds(spark):
    root = tempfile.mkdtemp(prefix="profile-")
    store = ProfileStore(spark, root)
    for day, visitor in ((1, "ANN"), (2, "BOB")):
        line = click_line(clickTime=f"2025-11-0{day} 10:00:00", sessionId="s", productUrl="/a", swId=visitor)
        store.merge(parse_clicks(line_df(spark, [line])), dt.date(2025, 11, day))
    # A product, a session and a day for each visitor.
    assert spark.read.parquet(f"{root}/data/*/added").count() == 6
    assert sorted(r.visitor for r in store.profile().collect()) == ["ANN", "BOB"]


def test_dedup_latest_table_is_replaced(spark):
    lines = line_df(spark, USER_LINES + ["U1\t09-Apr-84\tM", "u1\t\tF"])
    users = visitor_dimension(lines, as_of=AS_OF, keep=("file_name", "line_no"))
    latest = {r["uId"]: r for r in visitor_dedup_latest(users).collect()}
    assert latest["U1"]["birth_dt"] == "09-Apr-84" and latest["u1"]["gender_cd"] == "F"
    path = tempfile.mkdtemp(prefix="dim-") + "/visitors"
    assert write_table(visitor_dedup_latest(users).limit(1), path) == 0
    assert write_table(visitor_dedup_latest(users), path) == 1
    assert read_current(spark, path).count() == len(latest)


def test_daily_merge_reads_one_date(spark, small_dir):
    from clickwell.plans.visitors import merge_file_date
    from clickwell.plans.tables import Tables

    hit_log = os.path.join(small_dir, "hit_log.parquet")
    root = tempfile.mkdtemp(prefix="daily-")
    dates = sorted({r["d"] for r in spark.read.parquet(hit_log)
                   .select(F.regexp_extract("file_name", r"dt=(\d{4}-\d{2}-\d{2})", 1).alias("d")).collect()})
    chosen = dates[:4]
    for d in reversed(chosen):
        assert merge_file_date(spark, hit_log, root, dt.date.fromisoformat(d))
    assert not merge_file_date(spark, hit_log, root, dt.date.fromisoformat(chosen[0]))
    clicks = Tables(spark, small_dir).clicks(keep=("file_name",))
    clicks = clicks.where(F.regexp_extract("file_name", r"dt=(\d{4}-\d{2}-\d{2})", 1).isin(chosen))
    expected = sorted(tuple(r) for r in visitor_profile(clicks).collect())
    assert sorted(tuple(r) for r in ProfileStore(spark, root).profile().collect()) == expected
