"""Collocations against a count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from clickwell.llm import collocations as mined


def brute_force(rows, least, max_words, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, max_words + 1):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i : i + size])] += 1
    result = []
    for lang, known in counts.items():
        frequent = {p: a for p, a in known.items() if len(p) > 1 and a >= least}
        best = []
        for phrase, a in frequent.items():
            within = lambda longer: any(longer[i : i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
            if any(len(longer) > len(phrase) and b >= a and within(longer) for longer, b in frequent.items()):
                continue
            cuts = []
            for k in range(1, len(phrase)):
                l, r = known[phrase[:k]], known[phrase[k:]]
                cuts.append((1000 * a * total[lang] // (l * r), k, l, r))
            score, _, l, r = min(cuts)
            best.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(result)


def found(docs, *parameters):
    return sorted(map(tuple, mined.collocations(docs, *parameters).collect()))


@pytest.fixture(scope="module")
def rows():
    """Random words with planted phrases, some of which only occur within longer ones."""
    rng = random.Random(3)
    phrases = ["new york", "new york city", "state of the art", "in the end of it", "Übung macht den", "a\tb", "x x x"]
    word = lambda: rng.choice(phrases) if rng.random() < 0.3 else f"W{int(rng.paretovariate(0.7)) % 60}"
    return [
        (rng.choice(["en", "de", None]), rng.choice(["", " "]) + "".join(word() + rng.choice([" ", " ", " ", "  ", ". ", "\n", ","]) for _ in range(60)))
        for _ in range(120)
    ]


def test_phrases_equal_a_count_of_all_phrases(spark, rows):
    docs = spark.createDataFrame(rows, "lang string, text string")
    expected = brute_force(rows, 12, 5, 40)
    assert {len(r[2].split()) for r in expected} >= {2, 3, 4}
    assert found(docs, 12, 5, 40) == expected


def test_shared_places_change_no_count(spark, rows, monkeypatch):
    monkeypatch.setattr(mined, "PLACES", 32)
    monkeypatch.setattr(mined, "SLICE_BYTES", 500)
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert found(docs, 12, 4, 1000) == brute_force(rows, 12, 4, 1000)


def test_scores_beyond_64_bits(spark):
    numbers = spark.createDataFrame([(10**12, 10**14, 10**13, 3)], "a long, n long, l long, r long")
    score = mined._score(numbers.a, numbers.n, numbers.l, numbers.r)
    assert numbers.select(score).first()[0] == 10**12 * 1000 * 10**14 // (10**13 * 3)


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    rows = [(r.lang, r.text) for r in odd_docs.select("lang", "text").collect()]
    assert found(odd_docs, 2, 5, 100) == brute_force(rows, 2, 5, 100)
    assert found(no_docs) == []
