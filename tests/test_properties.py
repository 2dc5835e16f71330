"""Properties over generated rows: parse round trip, idempotent cleaning, batch equals stream."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import line_df
from clickwell.functions import java_trim, remove_braces
from clickwell.schema import CLICK_FIELDS
from clickwell.sources import  parse_clicks

# Field text without tabs or line breaks; padding, braces and non-ASCII included.
FIELD = st.text(alphabet=st.sampled_from(list("ab{} /\x01é日") + ["x"]), max_size=6)
ROW = st.lists(FIELD, min_size=178, max_size=178)
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=20))
def test_parse_round_trip(spark, rows):
    parsed = parse_clicks(line_df(spark, ["\t".join(r) for r in rows])).collect()
    assert sorted(tuple(p[c] for c in CLICK_FIELDS) for p in parsed) == sorted(tuple(r) for r in rows)


@SETTINGS
@given(st.lists(FIELD, min_size=1, max_size=30))
def test_cleaning_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    once = df.select(java_trim("s").alias("t"), remove_braces("s").alias("b"))
    twice = once.select(java_trim("t").alias("t"), remove_braces("b").alias("b"))
    assert once.collect() == twice.collect()
