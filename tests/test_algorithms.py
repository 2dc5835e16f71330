"""Sketches, graph algorithms, sessionization and models against brute-force answers."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import click_line, line_df
from clickwell.operators.graph import connected_components, merge_neighbours, min_label_components, pagerank
from clickwell.operators.sessionize import sessionize
from clickwell.operators.sketches import heavy_hitters
from clickwell.sources import catalog_dimension, parse_clicks, visitor_dimension


def test_heavy_hitters_guarantee(spark):
    rng = random.Random(1)
    items = ["hot"] * 3000 + ["warm"] * 150 + ["edge"] * 60 + ["", ""] * 40
    items += [f"cold{rng.randrange(4000)}" for _ in range(9000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "u string").repartition(6)
    n = len(items)
    got = {r["item"]: r["estimate"] for r in heavy_hitters(df, "u", 0.01, 0.005).collect()}
    exact = {}
    for x in items:
        exact[x] = exact.get(x, 0) + 1
    for item, count in exact.items():
        if count >= 0.01 * n:
            assert item in got
        if count < 0.005 * n:
            assert item not in got
    for item, estimate in got.items():
        assert abs(estimate - exact[item]) <= 0.005 * n


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(2)
    nodes = [f"n{i}" for i in range(12)]
    edges = {}
    for _ in range(30):
        a, b = sorted(rng.sample(nodes, 2))
        edges[(a, b)] = edges.get((a, b), 0) + rng.randint(1, 5)
    df = spark.createDataFrame([(a, b, w) for (a, b), w in edges.items()], "src string, dst string, weight long")
    got = {r["node"]: r["rank"] for r in pagerank(df).collect()}
    present = sorted({x for e in edges for x in e})
    index = {v: i for i, v in enumerate(present)}
    w = np.zeros((len(present), len(present)))
    for (a, b), weight in edges.items():
        w[index[a], index[b]] += weight
        w[index[b], index[a]] += weight
    transition = w / w.sum(axis=1, keepdims=True)
    r = np.full(len(present), 1 / len(present))
    for _ in range(500):
        r = 0.15 / len(present) + 0.85 * transition.T @ r
    assert abs(sum(got.values()) - 1) < 1e-9
    for v, i in index.items():
        assert got[v] == pytest.approx(r[i], rel=1e-3)


def test_a_long_chain_is_one_component(spark):
    links = [(f"v{i:03d}", f"s{i + k:03d}") for i in range(300) for k in (0, 1)]
    df = spark.createDataFrame(links, "visitor string, session string")
    got = min_label_components(df, "visitor", "session").collect()
    assert len(got) == 300
    assert {r["component"] for r in got} == {"v000"}


def test_components_match_union_find(spark):
    rng = random.Random(4)
    links = [(f"v{rng.randrange(40)}", f"s{rng.randrange(30)}") for _ in range(50)]
    links += [(f"v{i}", f"s{100 + i}") for i in range(60, 70)]
    df = spark.createDataFrame(links, "visitor string, session string")
    got = {r["visitor"]: r["component"] for r in min_label_components(df, "visitor", "session").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for v, s in links:
        a, b = find(("v", v)), find(("s", s))
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for v, _ in links:
        groups.setdefault(find(("v", v)), set()).add(v)
    expected = {v: min(members) for members in groups.values() for v in members}
    assert got == expected


def test_dense_groups_leave_few_links_for_the_rounds(spark):
    # Two groups in which 200 nodes are linked with each of 8 hubs, a bridge between them, a chain and a null end.
    links = [(first + node, first + 500 + hub) for first in (0, 1000) for node in range(200) for hub in range(8)]
    chain = [(i, i + 1) for i in range(3000, 3020)]
    df = spark.createDataFrame([*links, (1199, 199), *chain, (5000, None), (5001, 5001)], "a long, b long")
    merged, left_over = merge_neighbours(df, "a", "b")
    assert merged.count() == 2 * 208 + 21
    # About one link a node, in both directions, instead of eight.
    assert left_over.count() <= 2 * merged.count()
    got = {r["node"]: r["component"] for r in connected_components(df, "a", "b").collect()}
    assert got == {node: 0 for pair in links for node in pair} | {i: 3000 for i in range(3000, 3021)}


def test_sessionize_matches_sorted_scan(spark):
    rng = random.Random(5)
    t0 = dt.datetime(2025, 11, 1, 22, 0, 0)
    events = []
    for _ in range(400):
        key = rng.choice(["k1", "k2", "kiosk", "kiosk", "kiosk"])
        events.append((key, t0 + dt.timedelta(minutes=rng.choice([0, 1, 30, 31, 45]) * rng.randrange(0, 40))))
    df = spark.createDataFrame(events, "k string, t timestamp")
    got = sorted(tuple(r) for r in sessionize(df, "k", "t", 1800).collect())
    expected = []
    for key in sorted({k for k, _ in events}):
        times = sorted(t for k, t in events if k == key)
        start = prev = times[0]
        n = 0
        for t in times:
            if (t - prev).total_seconds() > 1800:
                expected.append((key, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        expected.append((key, start, prev, n))
    assert got == sorted(expected)


def _behaviour_tables(spark):
    """Visitors whose gender follows their favourite category (made-up data for the test)."""
    rng = random.Random(6)
    catalog_lines = ["url\tcategory", "/t\ttents", "/d\tdresses", "/b\tboots", "/k\tkayaks"]
    visitor_lines = ["SWID\tBIRTH_DT\tGENDER_CD"]
    clicks = []
    for i in range(160):
        vid = f"V{i:04d}"
        gender = "F" if i % 2 else "M"
        visitor_lines.append(f"{vid}\t01-Jan-90\t{gender if i < 150 else 'U'}")
        favourite = "/d" if gender == "F" else "/t"
        for j in range(12):
            url = favourite if rng.random() < 0.8 else rng.choice(["/b", "/k", "/t", "/d"])
            ts = dt.datetime(2025, 11, 1 + j % 5, 10, j)
            clicks.append(click_line(sessionId=f"s{i}-{j // 4}", clickTime=ts.strftime("%Y-%m-%d %H:%M:%S"),
                                     swId="{" + vid + "}", productUrl=url))
    return (parse_clicks(line_df(spark, clicks)),
            catalog_dimension(line_df(spark, catalog_lines)),
            visitor_dimension(line_df(spark, visitor_lines), keep=("file_name", "line_no")))
