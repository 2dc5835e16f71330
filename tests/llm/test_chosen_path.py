"""Near-duplicate groups by shingle sets against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clickwell.llm import chosen_path


def brute_force(texts: dict[int, str | None], words: int, percent: int) -> dict[int, tuple[int, int]]:
    """``doc_id: (n_shingles, component_id)``."""
    sets = {}
    for doc_id, text in texts.items():
        parts = "".join(c.lower() if c.isascii() else c for c in text or "").translate(
            str.maketrans("\t\n\v\f\r", "     ")
        ).split(" ")
        parts = [p for p in parts if p]
        sets[doc_id] = {tuple(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set()
    component = {i: i for i in texts}
    for a in texts:
        for b in texts:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in texts}


def found(docs, words=3, percent=85):
    rows = chosen_path.near_duplicates(docs, words, percent).collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


@pytest.fixture(scope="module")
def edited_texts():
    """Random texts and copies of them with a few to many words replaced."""
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(3000)}"
    texts = {}
    for _ in range(25):
        base = [word() for _ in range(rng.choice([8, 40, 200]))]
        for _ in range(rng.choice([1, 4, 12])):
            copy = [word() if rng.random() < rng.choice([0, 0.01, 0.03, 0.08]) else w for w in base]
            texts[len(texts)] = " ".join(copy)
    return texts


def test_groups_equal_a_comparison_of_all_pairs(spark, edited_texts):
    docs = spark.createDataFrame(list(edited_texts.items()), "doc_id long, text string")
    expected = brute_force(edited_texts, 3, 85)
    assert len({c for _, c in expected.values()}) < len(expected)
    assert found(docs) == expected


def test_large_nodes_and_groups_of_several_blocks_lose_no_link(spark, edited_texts, monkeypatch):
    monkeypatch.setattr(chosen_path, "SMALL_NODE", 4)
    monkeypatch.setattr(chosen_path, "BLOCK_SETS", 3)
    docs = spark.createDataFrame(list(edited_texts.items()), "doc_id long, text string")
    assert found(docs) == brute_force(edited_texts, 3, 85)


def test_members_of_large_nodes_are_picked_once(spark, edited_texts, monkeypatch):
    plans, branch = [], chosen_path._branch_large_nodes

    def watched(members, *limits):
        plans.append(members._jdf.queryExecution().executedPlan().toString())
        return branch(members, *limits)

    monkeypatch.setattr(chosen_path, "SMALL_NODE", 8)
    monkeypatch.setattr(chosen_path, "_branch_large_nodes", watched)
    chosen_path.near_duplicates(spark.createDataFrame(list(edited_texts.items()), "doc_id long, text string"), 3, 85)
    # They are read several times, so they must be stored rows and no join to repeat.
    assert plans and not any("Join" in plan for plan in plans)


def test_odd_texts(spark, odd_docs):
    texts = {r.doc_id: r.text for r in odd_docs.select("doc_id", "text").collect()}
    assert found(odd_docs) == brute_force(texts, 3, 85)
    assert found(odd_docs, 5, 80) == brute_force(texts, 5, 80)


def test_empty_table_and_missing_or_repeated_ids(spark, no_docs):
    assert found(no_docs) == {}
    text = "one two three four five"
    rows = [(None, text), (7, text), (7, "something else entirely different"), (None, "alone with no id"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = chosen_path.near_duplicates(docs, 3, 85).orderBy(F.col("doc_id"), "n_shingles", "component_id").collect()
    assert [(r.doc_id, r.component_id, r.kept) for r in got] == [
        (None, None, False), (None, None, False), (None, 7, False), (7, 7, True), (7, 7, True)
    ]


def test_similarity_at_the_limit_counts(spark):
    words = [f"w{i}" for i in range(42)]
    # 40 shingles each; a new last word changes one, so 39 of 41 are shared.
    texts = {1: " ".join(words), 2: " ".join([*words[:-1], "other"])}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert found(docs, 3, 95) == {1: (40, 1), 2: (40, 1)}
    assert found(docs, 3, 96) == {1: (40, 1), 2: (40, 2)}
