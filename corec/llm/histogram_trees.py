"""Gradient-boosted decision trees on histograms of the features, in numpy.

Features are cut into bins once. A tree grows level by level: one count over (node, feature,
bin) gives the gradient sums of all possible splits. Finished trees are flattened into
arrays in heap order, where the children of node i are 2i+1 and 2i+2, so all rows go down
all trees at once, one level at a time.
"""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


class HistogramTrees:
    """Binary classifier trained on the logistic loss.

    With rows of one class only, or none, every score is the smoothed share of ones.
    """

    def __init__(self, trees: int = 80, depth: int = 5, rate: float = 0.15, bins: int = 64, least_rows: int = 10, penalty: float = 1.0):
        self.trees, self.depth, self.rate, self.bins, self.least_rows, self.penalty = trees, depth, rate, bins, least_rows, penalty

    def fit(self, x: np.ndarray, y: np.ndarray) -> HistogramTrees:
        share = (y.sum() + 0.5) / (len(y) + 1)
        self.start = float(np.log(share / (1 - share)))
        inner = 2 ** self.depth - 1
        grown = self.trees if 0 < y.sum() < len(y) else 0
        self.feature = np.zeros((grown, inner), dtype=np.int64)
        self.threshold = np.full((grown, inner), np.inf)
        self.value = np.zeros((grown, inner + 1))
        if not grown:
            return self
        # Bin b holds the values above edge b-1 and up to edge b.
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T, strict=True)], axis=1)
        score = np.full(len(y), self.start)
        for tree in range(grown):
            p = sigmoid(score)
            leaf = self._grow(tree, binned, edges, y - p, p * (1 - p))
            score += self.value[tree, leaf]
        return self

    def _grow(self, tree: int, binned: np.ndarray, edges: list, gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Grow one tree and return each row's leaf."""
        rows, features = binned.shape
        place = np.zeros(rows, dtype=np.int64)  # of the row's node within its level
        for level in range(self.depth):
            nodes = 2 ** level
            cell = ((place[:, None] * features + np.arange(features)) * self.bins + binned).ravel()
            below = [np.bincount(cell, None if w is None else np.repeat(w, features), nodes * features * self.bins)
                     .reshape(nodes, features, self.bins).cumsum(axis=2) for w in (gradient, weight, None)]
            (g, g_all), (w, w_all), (n, n_all) = [(b[:, :, :-1], b[:, :, -1:]) for b in below]
            gain = g ** 2 / (w + self.penalty) + (g_all - g) ** 2 / (w_all - w + self.penalty) - g_all ** 2 / (w_all + self.penalty)
            gain[(n < self.least_rows) | (n_all - n < self.least_rows)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            feature, cut = np.divmod(best, self.bins - 1)
            splits = gain.reshape(nodes, -1).max(axis=1) > 1e-9
            at = nodes - 1 + np.arange(nodes)
            self.feature[tree, at] = feature
            self.threshold[tree, at[splits]] = [edges[f][c] for f, c in zip(feature[splits], cut[splits], strict=True)]
            right = splits[place] & (binned[np.arange(rows), feature[place]] > cut[place])
            place = 2 * place + right
        leaves = 2 ** self.depth
        self.value[tree] = self.rate * np.bincount(place, gradient, leaves) / (np.bincount(place, weight, leaves) + self.penalty)
        return place

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        trees, rows = np.arange(len(self.value)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(trees)), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        leaf = node - (2 ** self.depth - 1)
        return sigmoid(self.start + self.value[trees, leaf].sum(axis=1))
