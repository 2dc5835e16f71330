"""Search, conversations and trained classifiers against brute-force versions and held-out rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clickwell.llm import chats, quality, topk, toxicity


def brute_force(vectors, queries, k):
    best = set()
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        best |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], start=1)}
    return best


@pytest.mark.parametrize("largest", [3, 300, 3_000_000])
def test_top_k_equals_comparing_all(spark, largest):
    rng = random.Random(largest)
    vectors = {i: [rng.randint(-largest, largest) for _ in range(8)] for i in range(900)}
    vectors |= {i: vectors[0] for i in range(900, 1100)}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    got = {tuple(r) for r in topk.top_k(df, F.col("vec_id") % 50 == 0).collect()}
    assert got == brute_force(vectors, range(0, 1100, 50), 5)


def test_vectors_that_take_no_part(spark):
    rows = [(0, [1.0, 0.5]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [-1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = df.select("vec_id", topk.quantised(F.col("embedding")).alias("vector"))
    assert [tuple(r) for r in topk.top_k(vectors, F.col("vec_id") == 0).collect()] == [(0, 1, 5, -65536)]
    assert topk.top_k(vectors.where("vec_id = 1"), F.lit(True)).count() == 0


def test_conversations_that_begin_longer_ones_are_left_out(spark):
    # The chat turns are made up for the test.
    hello, answer, bye = ("user", "hello"), ("assistant", "hi"), ("user", "bye")
    logged = {
        1: [hello],
        2: [hello, answer],
        3: [hello, answer, bye],
        4: [hello, answer, bye],
        5: [bye, hello],
        6: [("user", None), (None, "x")],
    }
    rows = [(c, 2 * i, *turn) for c, turns in logged.items() for i, turn in enumerate(turns)]
    rows += [(3, 0, *hello), (None, 0, *hello)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("copies", F.lit(9))
    got = {r["conv_id"]: (r["n_turns"], r["copies"], r["text"]) for r in chats.render(turns).collect()}
    assert set(got) == {3, 5, 6}
    said = lambda role, text: f"<|im_start|>{role}\n{text}<|im_end|>\n"
    assert got[3] == (3, 2, said("user", "hello") + said("assistant", "hi") + said("user", "bye"))
    assert got[6] == (2, 1, said("user", "") + said("unknown", "x"))
    assert chats.render(turns.limit(0)).count() == 0


def test_chained_toxicity_on_unseen_rows(spark, odd_docs):
    # The insults are made up for the test.
    rng = random.Random(6)
    words = [f"w{i}" for i in range(300)]

    def row(i):
        bad, threat = rng.random() < 0.3, rng.random() < 0.5
        extra = (["blarg"] if bad else []) + (["zorch"] if bad and threat else [])
        return i, " ".join(rng.sample(words, 40) + extra), int(bad), int(bad and threat)

    rows = spark.createDataFrame([row(i) for i in range(1200)], "doc_id long, text string, insult int, threat int")
    chain = toxicity.train_chain(rows.where("doc_id < 900"), ["insult", "threat"])
    scored = toxicity.predict(rows.where("doc_id >= 900"), chain, ["insult", "threat"]).select(
        "doc_id", (F.col("insult") > 0.5).cast("int").alias("i"), (F.col("threat") > 0.5).cast("int").alias("t")
    )
    both = rows.join(scored, "doc_id")
    assert both.where("insult = i AND threat = t").count() >= 0.97 * both.count()
    assert toxicity.predict(odd_docs, chain, ["insult", "threat"]).where("insult > 0.5").count() == 0


def test_co_trained_quality_on_unseen_rows(spark, odd_docs):
    rng = random.Random(7)
    words = [f"word{'x' * (i % 7)}{i}" for i in range(300)]

    def row(i):
        good = i % 3 > 0
        text = " ".join(rng.sample(words, 40)) if good else " ".join([rng.choice(words)] * 40)
        source = ("books" if good else "spam") if rng.random() < 0.9 else "web"
        return i, text, "en", source, len(text), int(good)

    rows = spark.createDataFrame(
        [row(i) for i in range(900)], "doc_id long, text string, lang string, source string, n_chars long, quality int"
    )
    model = quality.co_train(rows.where("doc_id < 300"), rows.where("doc_id >= 300").drop("quality"))
    scored = rows.where("doc_id >= 300").join(quality.score_quality(rows, model), "doc_id")
    assert scored.where("(quality_score >= 0.5) = (quality = 1)").count() >= 0.97 * 600
    assert quality.score_quality(odd_docs, model).where("quality_score BETWEEN 0 AND 1").count() == odd_docs.count()
