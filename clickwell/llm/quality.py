"""Document quality by co-training two classifiers on different views.

One classifier sees the text, the other only what is known about the page: its
source, language and size. In each round each of them labels the unlabelled
documents of which it is most sure, and the other one learns from these. In the end
both are calibrated on labelled documents that neither was trained on, and
their log-odds are combined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwell.llm.labelled import folds, sample, with_chosen
from clickwell.llm.linear import LinearModel, fit, sigmoid
from clickwell.llm.tables import read_table

TRAINING_ROWS = 6000
UNLABELLED_ROWS = 6000
ROUNDS = 3
SURE_SHARE = 0.05


def text_features(text: str | None) -> set[str]:
    """The words of the whole text and its form: repeats, word lengths, symbols, capitals, lines."""
    text = text or ""
    words = text.split()
    if not words:
        return {"no words"}
    counts = Counter(words)
    lines = text.split("\n")
    letters = sum(map(str.isalpha, words))
    shares = {
        "distinct words": len(counts) / len(words) ** 0.8,
        "commonest word": counts.most_common(1)[0][1] / len(words),
        "plain words": letters / len(words),
        "capitals": sum(map(str.isupper, words)) / len(words),
        "one-sign words": sum(len(w) == 1 for w in counts) / len(counts),
        "distinct lines": len(set(lines)) / len(lines),
    }
    form = {f"{name} {round(10 * share)}" for name, share in shares.items()}
    # Names of form features hold a space, so no word can be taken for one.
    return counts.keys() | form | {f"word length {min(len(text) // len(words), 20)}"} | {f"ends {w[-1]}" for w in counts}


def page_features(source: str | None, lang: str | None, n_chars: float | None) -> set[str]:
    """What is known about a page without its text; a missing value is a feature of its own."""
    size = "none" if n_chars is None or np.isnan(n_chars) else int(n_chars).bit_length()
    return {f"source {source}", f"language {lang}", f"size {size}"}


@dataclass(frozen=True)
class QualityModel:
    """The two views' classifiers, and the weights and bias that combine their log-odds."""

    text: LinearModel
    page: LinearModel
    weights: np.ndarray
    bias: float

    def score(self, rows: pd.DataFrame) -> np.ndarray:
        views = _views(rows)
        both = np.column_stack([self.text.log_odds(views[0]), self.page.log_odds(views[1])])
        return sigmoid(both @ self.weights + self.bias)


def _views(rows: pd.DataFrame) -> tuple[list[set[str]], list[set[str]]]:
    return (
        [text_features(t) for t in rows["text"]],
        [page_features(*r) for r in zip(rows["source"], rows["lang"], rows["n_chars"])],
    )


def co_train(
    labelled: DataFrame,
    unlabelled: DataFrame,
    training_rows: int = TRAINING_ROWS,
    unlabelled_rows: int = UNLABELLED_ROWS,
    rounds: int = ROUNDS,
) -> QualityModel:
    """Train on rows with ``text``, ``source``, ``lang``, ``n_chars`` and a 0/1 ``quality``.

    At most about ``training_rows`` labelled and ``unlabelled_rows`` unlabelled
    rows are used, chosen by a hash of the text. A quarter of the labelled texts,
    with all their copies, is kept for the calibration.
    """
    columns = ["text", "source", "lang", "n_chars"]
    known = sample(labelled.select(*columns, "quality").where("quality IS NOT NULL"), training_rows, "text")
    pool = sample(unlabelled.select(*columns), unlabelled_rows, "text")
    held = folds(known["text"], 4) == 3
    labels = known["quality"].to_numpy(float)
    known_views, pool_views = _views(known), _views(pool)
    train = [[v for v, h in zip(view, held) if not h] for view in known_views]
    # What each view has been told about the pool: 0, 1, or nothing yet.
    told = [np.full(len(pool), np.nan), np.full(len(pool), np.nan)]
    models: list[LinearModel] = []
    for _ in range(rounds + 1):
        models = []
        for view in (0, 1):
            marked = np.flatnonzero(~np.isnan(told[view]))
            rows = train[view] + [pool_views[view][i] for i in marked]
            models.append(fit(rows, np.append(labels[~held], told[view][marked])))
        for view in (0, 1):
            chance = sigmoid(models[view].log_odds(pool_views[view]))
            order = np.argsort(chance, kind="stable")
            share = labels[~held].mean() if (~held).any() else 0.5
            n_good, n_bad = (int(SURE_SHARE * len(pool) * s) for s in (share, 1 - share))
            sure_good, sure_bad = order[len(order) - n_good :], order[:n_bad]
            told[1 - view][sure_good[chance[sure_good] > 0.9]] = 1
            told[1 - view][sure_bad[chance[sure_bad] < 0.1]] = 0
    both = np.column_stack(
        [m.log_odds([v for v, h in zip(view, held) if h]) for m, view in zip(models, known_views)]
    )
    combined = fit([set()] * int(held.sum()), labels[held], both)
    weights = combined.numbers if combined.numbers.any() else np.array([1.0, 0.0])
    return QualityModel(*models, weights, combined.bias if combined.numbers.any() else 0.0)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``quality_score``, the chance that the document is good, for every row of ``docs``.

    Nulls in any column are allowed: a null text counts as empty, and a missing
    source, language or size as a value of its own. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality_score": shared.value.score(batch)})

    schema = T.StructType([docs.schema["doc_id"], T.StructField("quality_score", T.DoubleType())])
    return docs.select("doc_id", "text", "source", "lang", "n_chars").mapInPandas(score, schema)


def quality_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of all ``documents``, learnt from the ``labels`` of some."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang", "n_chars")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    unlabelled = docs.select("doc_id").join(labels, "doc_id", "left_anti")
    model = co_train(
        with_chosen(docs, labels.dropna(), TRAINING_ROWS), with_chosen(docs, unlabelled, UNLABELLED_ROWS)
    )
    return score_quality(docs, model).withColumn("is_good", F.col("quality_score") >= 0.5)
