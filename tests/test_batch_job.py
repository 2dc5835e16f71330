"""The batch job end to end over raw text files, as it runs in production."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os
import tempfile

import pytest

from builders import PRODUCT_LINES, USER_LINES, fixture_click_lines


def _write(path: str, lines: list[str], compress: bool = False) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = ("\n".join(lines) + "\n").encode("utf-8")
    if compress:
        with gzip.open(path, "wb") as fh:
            fh.write(data)
    else:
        with open(path, "wb") as fh:
            fh.write(data)


@pytest.fixture()
def text_inputs():
    root = tempfile.mkdtemp(prefix="batch-job-")
    # Two visitor files: the header sits at the top of the first one.
    _write(f"{root}/visitors/a.tsv", USER_LINES[:5])
    _write(f"{root}/visitors/b.tsv", USER_LINES[5:])
    _write(f"{root}/catalog/products.tsv", PRODUCT_LINES[:-1])
    clicks = fixture_click_lines()[:9]
    _write(f"{root}/hits/dt=2025-11-01/c0.tsv", clicks[:4])
    _write(f"{root}/hits/dt=2025-11-02/c0.tsv.gz", clicks[4:], compress=True)
    return root


def test_dropped_lines_go_to_quarantine(spark, text_inputs):
    from clickwell.sources import read_clicks, read_products, read_users

    root = text_inputs
    _write(f"{root}/hits/dt=2025-11-03/c0.tsv", fixture_click_lines()[9:])
    _write(f"{root}/catalog/more.tsv", ["url\tcategory", "/e\t"])
    bad = f"{root}/quarantine"
    users = read_users(spark, f"{root}/visitors", as_of="2024-02-01", on_malformed="drop", text=True,
                       quarantine_path=f"{bad}/visitors")
    products = read_products(spark, f"{root}/catalog", on_malformed="drop", text=True,
                             quarantine_path=f"{bad}/catalog")
    clicks = read_clicks(spark, f"{root}/hits", on_malformed="drop", text=True, quarantine_path=f"{bad}/hits")
    assert users.count() == 5 and products.count() == 4 and clicks.count() == 9
    rejected = spark.read.parquet(f"{bad}/hits").collect()
    assert [r["fields"] for r in rejected] == [177]
    assert [r["value"] for r in spark.read.parquet(f"{bad}/catalog").collect()] == ["/e\t"]
