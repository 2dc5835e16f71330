"""Linear classifiers over sets of named features, trained on samples of labelled rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STEPS = 200


@dataclass(frozen=True)
class LinearModel:
    """The weight of each feature that a row may have, of each number that comes with it, and the bias."""

    weights: dict[str, float]
    numbers: np.ndarray
    bias: float

    def log_odds(self, rows: list[set[str]], numbers: np.ndarray | None = None) -> np.ndarray:
        known = self.weights
        sums = np.array([sum(map(known.__getitem__, known.keys() & row)) for row in rows], float)
        return sums + self.bias + (numbers @ self.numbers if len(self.numbers) else 0.0)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def fit(
    rows: list[set[str]],
    labels: np.ndarray,
    numbers: np.ndarray | None = None,
    least_rows: int = 3,
    penalty: float = 0.3,
) -> LinearModel:
    """Logistic regression with an L2 penalty by accelerated gradient steps.

    Features in fewer than ``least_rows`` rows are left out. Without rows of
    both labels the model only knows the bias.
    """
    numbers = np.zeros((len(rows), 0)) if numbers is None else numbers
    counts: dict[str, int] = {}
    for row in rows:
        for feature in row:
            counts[feature] = counts.get(feature, 0) + 1
    names = sorted(f for f, n in counts.items() if n >= least_rows)
    place = {f: i for i, f in enumerate(names)}
    held = [[place[f] for f in row if f in place] for row in rows]
    row_of = np.repeat(np.arange(len(rows)), list(map(len, held)))
    feature_of = np.array([i for h in held for i in h], np.int64)
    mean = (labels.sum() + 0.5) / (len(rows) + 1)
    bias = float(np.log(mean / (1 - mean)))
    weights = np.zeros(len(names) + numbers.shape[1])
    if len(set(labels.tolist())) < 2:
        return LinearModel({}, np.zeros(numbers.shape[1]), bias)
    # Steps per feature, shorter for common ones, keep the joint step within the curvature's bound.
    longest = max(map(len, held), default=0) + numbers.shape[1] + 1
    seen = np.bincount(feature_of, minlength=len(names))
    curvature = np.append(seen, np.square(numbers).sum(axis=0)) * min(longest, 40) / 4 + penalty
    ahead, before = weights, weights
    for step in range(1, STEPS + 1):
        scores = np.bincount(row_of, ahead[feature_of], len(rows)) + numbers @ ahead[len(names) :] + bias
        error = sigmoid(scores) - labels
        slope = np.append(np.bincount(feature_of, error[row_of], len(names)), numbers.T @ error)
        weights = ahead - (slope + penalty * ahead) / curvature
        bias -= 2 * float(error.mean())
        ahead = weights + (step - 1) / (step + 2) * (weights - before)
        before = weights
    return LinearModel(dict(zip(names, weights[: len(names)].tolist())), weights[len(names) :], bias)
