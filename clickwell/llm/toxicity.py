"""Toxicity categories predicted by a chain of linear classifiers.

The categories are predicted one after the other, and each model also sees
the probabilities of the categories before it. In training those come from
models that have not seen the text (out-of-fold predictions), so that later
models learn to trust them no more than they deserve.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwell.llm.labelled import folds, sample, with_chosen
from clickwell.llm.linear import LinearModel, fit, sigmoid
from clickwell.llm.tables import read_table

TRAINING_ROWS = 8000
FOLDS = 3
WORD = re.compile(r"\w+")


def words(text: str | None) -> set[str]:
    """The distinct lower-case words of the whole text; none for null."""
    return set(WORD.findall((text or "").lower()))


def train_chain(
    labelled: DataFrame, categories: list[str], training_rows: int = TRAINING_ROWS
) -> list[LinearModel]:
    """One model per category, in order, from ``text`` and a 0/1 column per category.

    At most about ``training_rows`` rows are used, chosen by a hash of the
    text. Rows in which any of these columns is null are left out.
    """
    rows = sample(labelled.select("text", *categories).dropna(), training_rows, "text", *categories)
    features = [words(t) for t in rows["text"]]
    fold = folds(rows["text"], FOLDS)
    earlier = np.zeros((len(rows), 0))
    chain = []
    for category in categories:
        labels = rows[category].to_numpy(float)
        chain.append(fit(features, labels, earlier))
        unseen = np.zeros(len(rows))
        for number in range(FOLDS):
            train, held = np.flatnonzero(fold != number), np.flatnonzero(fold == number)
            model = fit([features[i] for i in train], labels[train], earlier[train])
            unseen[held] = sigmoid(model.log_odds([features[i] for i in held], earlier[held]))
        earlier = np.column_stack([earlier, unseen])
    return chain


def predict(docs: DataFrame, chain: list[LinearModel], categories: list[str]) -> DataFrame:
    """``doc_id`` and the probability of each category, by its name, for every row of ``docs``.

    A text that is null or has no words gets the probabilities of a text about
    which nothing is known. Columns other than ``doc_id`` and ``text`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models = shared.value
        for batch in batches:
            found = np.zeros((len(batch), len(models)))
            # Only words that some model knows are kept, so that long texts take little memory.
            known = set().union(*(m.weights.keys() for m in models))
            features = [words(t) & known for t in batch["text"]]
            for number, model in enumerate(models):
                found[:, number] = sigmoid(model.log_odds(features, found[:, :number]))
            yield pd.DataFrame({"doc_id": batch["doc_id"], **dict(zip(categories, found.T))})

    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(c, T.DoubleType()) for c in categories)])
    return docs.select("doc_id", "text").mapInPandas(score, schema)


def toxicity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ``documents`` are toxic, and which of these are low-quality pages too, learnt from ``labels``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select(
        "doc_id", "toxic", (F.col("toxic") * (1 - F.col("quality"))).alias("toxic_junk")
    )
    categories = ["toxic", "toxic_junk"]
    labelled = with_chosen(docs, labels.dropna(), TRAINING_ROWS)
    scores = predict(docs, train_chain(labelled, categories), categories)
    return scores.select(
        "doc_id",
        (F.col("toxic") >= 0.5).alias("is_toxic"),
        F.col("toxic").alias("toxic_score"),
        F.col("toxic_junk").alias("toxic_junk_score"),
    )
