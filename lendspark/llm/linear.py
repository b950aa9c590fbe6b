"""Logistic regression on binary features of a bounded sample, with tied pairs of rows."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class Rows:
    """Rows as lists of the features that they have."""

    row: np.ndarray
    feature: np.ndarray
    size: int

    @classmethod
    def of(cls, lists: list) -> Rows:
        lengths = [len(x) for x in lists]
        flat = np.fromiter((f for x in lists for f in x), dtype=np.int64, count=sum(lengths))
        return cls(np.repeat(np.arange(len(lists)), lengths), flat, len(lists))


@dataclass
class Linear:
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bias: float = 0.0

    def logits(self, rows: Rows) -> np.ndarray:
        return self.bias + np.bincount(rows.row, self.weights[rows.feature], rows.size)


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(rows: Rows, labels: np.ndarray, features: int, decay: float = 1e-4,
        pairs: tuple[Rows, Rows] | None = None, tie: float = 0.0, steps: int = 400, rate: float = 0.1) -> Linear:
    """Minimise log loss, plus ``decay`` times the squared weights, plus ``tie`` times the mean squared
    difference between the scores of both rows of each pair. Without rows the model knows nothing."""
    if not rows.size:
        return Linear(np.zeros(features))
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = Linear(np.zeros(features), float(np.log(share / (1 - share))))
    first, second = np.zeros(features + 1), np.zeros(features + 1)
    for step in range(1, steps + 1):
        error = (sigmoid(model.logits(rows)) - labels) / rows.size
        slope = np.bincount(rows.feature, error[rows.row], features) + decay * model.weights
        if pairs and pairs[0].size:
            gap = 2 * tie * (model.logits(pairs[0]) - model.logits(pairs[1])) / pairs[0].size
            slope += np.bincount(pairs[0].feature, gap[pairs[0].row], features)
            slope -= np.bincount(pairs[1].feature, gap[pairs[1].row], features)
        slope = np.append(slope, error.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        move = rate * (1 - step / (steps + 1)) * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        model.weights = model.weights - move[:-1]
        model.bias -= float(move[-1])
    return model
