"""Gradient-boosted decision trees for small feature tables, in numpy.

Every level of a tree asks one question of all rows, so a tree of depth d is d (feature,
threshold) pairs and 2**d leaf values, and all trees are evaluated in one expression.
"""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Binary classifier trained on the logistic loss with second-order leaf values."""

    def __init__(self, rounds: int = 60, depth: int = 4, rate: float = 0.3, penalty: float = 1.0):
        self.rounds, self.depth, self.rate, self.penalty = rounds, depth, rate, penalty

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        questions = [(f, t) for f in range(x.shape[1]) for t in _midpoints(x[:, f])]
        answers = np.stack([x[:, f] > t for f, t in questions])
        share = y.mean()
        self.start = float(np.log(share / (1 - share)))
        score = np.full(len(y), self.start)
        features, thresholds, leaves = [], [], []
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            gradient, weight = y - p, p * (1 - p)
            leaf, chosen = np.zeros(len(y), dtype=np.int64), []
            for level in range(self.depth):
                chosen.append(self._best(answers, leaf, gradient, weight, 2 ** level))
                leaf = 2 * leaf + answers[chosen[-1]]
            n = 2 ** self.depth
            value = self.rate * np.bincount(leaf, gradient, n) / (np.bincount(leaf, weight, n) + self.penalty)
            score += value[leaf]
            features.append([questions[q][0] for q in chosen])
            thresholds.append([questions[q][1] for q in chosen])
            leaves.append(value)
        self.features, self.thresholds, self.leaves = np.array(features), np.array(thresholds), np.array(leaves)
        return self

    def _best(self, answers, leaf, gradient, weight, leaves) -> int:
        """The question whose answers, asked in every leaf, lower the loss most."""
        member = np.zeros((len(leaf), leaves))
        member[np.arange(len(leaf)), leaf] = 1
        g_all, w_all = gradient @ member, weight @ member
        g_yes, w_yes = answers @ (member * gradient[:, None]), answers @ (member * weight[:, None])
        gain = g_yes ** 2 / (w_yes + self.penalty) + (g_all - g_yes) ** 2 / (w_all - w_yes + self.penalty)
        return int(gain.sum(axis=1).argmax())

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row."""
        yes = x[:, self.features] > self.thresholds
        leaf = yes @ (1 << np.arange(self.depth - 1, -1, -1))
        total = self.start + self.leaves[np.arange(len(self.leaves)), leaf].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def _midpoints(values: np.ndarray, most: int = 16) -> np.ndarray:
    """Thresholds between the distinct values of a feature, evenly thinned to ``most``."""
    distinct = np.unique(values)
    middle = (distinct[1:] + distinct[:-1]) / 2
    return middle if len(middle) <= most else middle[np.linspace(0, len(middle) - 1, most).astype(int)]


def threshold_for(scores: np.ndarray, truth: np.ndarray, precision: float) -> float:
    """The lowest score above which at least ``precision`` of the rows are positive."""
    order = np.argsort(-scores, kind="stable")
    share = np.cumsum(truth[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(share >= precision)
    return float(scores[order[good[-1]]]) if len(good) else float("inf")
