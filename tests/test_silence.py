"""Silence alerts over micro-batches of click times (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from clickwell.streaming.silence import current_alerts, silence_alerts_writer

START = dt.datetime(2025, 11, 3, 10)


def batch(spark, *seconds):
    return spark.createDataFrame([(str(START + dt.timedelta(seconds=s)),) for s in seconds], "clickTime string")


def alerts(spark, table):
    since = lambda t: int((t - START).total_seconds())
    return sorted((since(r.silent_from), since(r.silent_until), r.seconds) for r in current_alerts(spark, table).collect())


def test_late_records_correct_alerts(spark, tmp_path):
    table = str(tmp_path / "alerts")
    process = silence_alerts_writer(str(tmp_path / "activity"), table)
    process(batch(spark, 0, 600, 1201, 4000), 0)
    assert alerts(spark, table) == [(600, 1201, 601), (1201, 4000, 2799)]
    # One late record ends the first silence, another splits the second; a retry changes nothing.
    process(batch(spark, 900, 2000, 4000), 1)
    expected = [(1201, 2000, 799), (2000, 4000, 2000)]
    assert alerts(spark, table) == expected
    process(batch(spark, 900, 2000, 4000), 1)
    assert alerts(spark, table) == expected
    process(batch(spark), 2)
    assert alerts(spark, table) == expected
    process(batch(spark, 1900, 2600, 3200, 3700, 9000), 3)
    assert alerts(spark, table) == [(1201, 1900, 699), (4000, 9000, 5000)]


def test_alerts_equal_the_gaps_of_all_times(spark, tmp_path):
    import random

    rng = random.Random(8)
    times = [rng.randrange(60_000) for _ in range(160)]
    table = str(tmp_path / "alerts")
    process = silence_alerts_writer(str(tmp_path / "activity"), table)
    for n in range(4):
        process(batch(spark, *times[n::4]), n)
    ordered = sorted(set(times))
    assert alerts(spark, table) == [(a, b, b - a) for a, b in zip(ordered, ordered[1:]) if b - a > 600]
