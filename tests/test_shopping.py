"""URL repair, carts, searches and field profiles on hand-written clicks (all made up for the tests)."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from builders import click_line, line_df
from clickwell.functions.urls import decoded_parameter, plain_url, search_term
from clickwell.plans import paths
from clickwell.plans.paths import category_paths
from clickwell.plans.products import product_url_repair
from clickwell.plans.shopping import category_cart_funnel, search_term_outcomes
from clickwell.sources import catalog_dimension, parse_clicks

SHOP = "http://shop.example.org"


def clicks_of(spark, rows):
    """Clicks from ``(session, minute, url)``."""
    lines = [click_line(sessionId=s, clickTime=f"2025-11-03 10:{m:02d}:00", productUrl=u) for s, m, u in rows]
    return parse_clicks(line_df(spark, lines))


def catalog_of(spark, *lines):
    return catalog_dimension(line_df(spark, ["url\tcategory", *lines]))


def values(spark, texts, expression):
    return [r[0] for r in spark.createDataFrame([(t,) for t in texts], "x string").select(expression("x")).collect()]


def test_plain_urls(spark):
    assert values(spark, [
        " HTTPS://Shop.Example.org/A/b?x=://Y#z ", "http://S.org#F", "Cart/New ?q", "\r\n\t", "a://B", "", "/X://Y/Z",
    ], plain_url) == ["http://shop.example.org/A/b", "http://s.org", "Cart/New", "", "a://b", "", "/x://y/Z"]


def test_url_repair(spark):
    catalog = catalog_of(spark, f"{SHOP}/a\tx", f"{SHOP}/b\tx", f"{SHOP}/b \tx", f"{SHOP}/b?v=1\tx", f"{SHOP}/b\ty", "?only\tz")
    urls = [f"{SHOP}/a", f"{SHOP}/a?ref=1", "https://SHOP.example.org/a#top", f"{SHOP}/A", f"{SHOP}/b#1", f"{SHOP}/b#1", "", "?", f"{SHOP}/c"]
    clicks = clicks_of(spark, [("s", 0, u) for u in urls])
    assert sorted(map(tuple, product_url_repair(clicks, catalog).collect())) == sorted([
        (f"{SHOP}/a?ref=1", f"{SHOP}/a", 1),
        ("https://SHOP.example.org/a#top", f"{SHOP}/a", 1),
        (f"{SHOP}/b#1", f"{SHOP}/b", 2),
    ])


def test_cart_visits_count_only_after_the_first_view(spark):
    catalog = catalog_of(spark, f"{SHOP}/a\tbooks", f"{SHOP}/a\tsale", f"{SHOP}/a\tsale", f"{SHOP}/b\tshoes")
    clicks = clicks_of(spark, [
        ("before", 1, f"{SHOP}/cart"), ("before", 2, f"{SHOP}/a"),
        ("at", 1, f"{SHOP}/cart"), ("at", 1, f"{SHOP}/a"),
        (" after ", 1, f"{SHOP}/a"), ("after", 2, f"{SHOP}/cart?x=1"), ("after", 3, f"{SHOP}/a"), ("after", 3, f"{SHOP}/b"),
        ("", 1, f"{SHOP}/a"), (" ", 2, f"{SHOP}/cart"), ("other", 1, f"{SHOP}/cartoon"), ("other", 2, f"{SHOP}/cart"),
    ])
    assert sorted(map(tuple, category_cart_funnel(clicks, catalog).collect())) == [
        ("books", 3, 1, 1 / 3), ("sale", 3, 1, 1 / 3), ("shoes", 1, 0, 0.0)
    ]


def test_category_paths_equal_a_search_of_every_session(spark):
    rng = random.Random(5)
    catalog = catalog_of(spark, *(f"{SHOP}/{c}\t{c}" for c in "abcd"), f"{SHOP}/a\tsale", f"{SHOP}/a\ta")
    rows = [(f"s{s}", rng.randrange(12), f"{SHOP}/{rng.choice('aabcdx')}") for s in range(40) for _ in range(rng.randrange(14))]
    views = {}
    for s, t, url in rows:
        seen = {"a": {"a", "sale"}, "x": set()}.get(url[-1], {url[-1]})
        if seen:
            views.setdefault(s, {}).setdefault(t, set()).update(seen)

    def followed(times):
        """All paths of one session."""
        paths = {()}
        for t in sorted(times):
            paths |= {(*p, c) for p in paths for c in times[t] if not p or p[-1] != c}
        return paths

    counts = Counter(p for times in views.values() for p in followed(times))
    expected = {p: (n, n / len(views)) for p, n in counts.items() if len(p) > 1 and n >= 5 and n / len(views) >= 0.15}
    got = category_paths(clicks_of(spark, rows + rows[:20]), catalog, min_share=0.15, min_sessions=5).collect()
    assert {tuple(r.path): (r.sessions, r.share) for r in got} == expected and len(got) == len(expected)
    assert max(map(len, expected)) > 2


def test_more_sessions_on_a_path_make_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(paths, "ROWS_PER_TASK", 4)
    minute = lambda n: f"timestamp '2025-11-03 10:00:00' + make_interval(0, 0, 0, 0, 0, {n})"
    sessions = spark.range(200).selectExpr("string(id) AS sessionId")
    views = sessions.selectExpr("sessionId", f"{minute(1)} AS t", "'a' AS category").union(
        sessions.selectExpr("sessionId", f"{minute(2)} AS t", "'b' AS category")
    )
    completed = views.selectExpr("sessionId", "array(category) AS path", "t AS done")
    followed = completed.groupBy("path").count().withColumnRenamed("count", "sessions")
    longer = paths._longer_paths(completed, followed, views)
    assert longer.rdd.getNumPartitions() >= 400 / 4
    assert {tuple(r.path) for r in longer.collect()} == {("a", "b")} and longer.count() == 200


def test_no_category_paths(spark):
    assert category_paths(clicks_of(spark, [("s", 1, f"{SHOP}/a")]), catalog_of(spark, f"{SHOP}/a\ta")).collect() == []


def test_query_values_decode_or_stay(spark):
    texts = ["a+b", "caf%C3%A9", "caf%c3%a9", "100%", "a%2", "%ZZ+x", "%+1", "%E9t%E9", "%EF%BF%BD", "", "%2B", "テント"]
    assert values(spark, texts, lambda x: decoded_parameter(F.col(x))) == [
        "a b", "café", "café", "100%", "a%2", "%ZZ+x", "%+1", "%E9t%E9", "\ufffd", "", "+", "テント"
    ]


def test_search_terms(spark):
    assert values(spark, [
        f"{SHOP}/search?q=Big++Tent+", f"{SHOP}/search?page=2&q=a&q=b", f"{SHOP}/search?q&q=b", f"{SHOP}/search?sq=a",
        f"{SHOP}/search?q=+", f"{SHOP}/search#?q=a", f"{SHOP}/research/x?q=a", f"{SHOP}/search?q=a%26b#c", f"{SHOP}/search?q=%C3%89t%C3%A9",
    ], search_term) == ["big tent", "a", None, None, None, None, None, "a&b", "été"]


def test_search_outcomes(spark):
    catalog = catalog_of(spark, f"{SHOP}/a\tbooks", f"{SHOP}/search?q=gift\tgifts")
    search = lambda q: f"{SHOP}/search?q={q}"
    clicks = clicks_of(spark, [
        ("found", 1, search("tent")), ("found", 2, search("TENT+")), ("found", 3, f"{SHOP}/a"),
        ("again", 1, search("tent")), ("again", 2, f"{SHOP}/a"), ("again", 3, search("%74ent")),
        ("equal", 1, search("tent")), ("equal", 1, f"{SHOP}/a"), ("equal", 2, f"{SHOP}/a?x"),
        ("two", 1, search("bag")), ("two", 2, f"{SHOP}/a"), ("two", 3, search("50%")),
        ("listed", 1, search("bag")), ("listed", 2, search("gift")),
        ("", 1, search("tent")),
    ])
    assert sorted(map(tuple, search_term_outcomes(clicks, catalog).collect())) == [
        ("50%", 1, 1, 1, 1.0), ("bag", 2, 2, 0, 0.0), ("gift", 1, 1, 1, 1.0), ("tent", 5, 3, 2, 2 / 3)
    ]
