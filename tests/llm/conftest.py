"""Small documents with everything that real ones may lack or repeat."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, spans int, node int"
TEXTS = [
    None,
    "",
    " \n\t ",
    "word",
    "The quick brown fox jumps over the lazy dog and runs away from it.",
    "The quick brown fox jumps over the lazy dog and runs away from it.",
    "the QUICK brown fox jumps over the lazy dog and runs away from it.",
    "Größe zählt, sagte der Mann é😀 und ging\r\nnach Hause.",
    "long " * 30_000,
    "1" * 20_000,
    "   two  spaces  ",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with nulls in every column but the id, repeated texts, and extra columns with common names."""
    rows = [
        (i, text, None if i % 4 == 0 else "en", None if i % 3 == 0 else f"s{i % 3}", None if i % 2 else 7, "x", 1, None)
        for i, text in enumerate(TEXTS)
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
