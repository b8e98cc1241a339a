"""Gradient-boosted decision trees for two classes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of equal depth: a row goes right where its feature is
    above the threshold. The leaves' sum is the log-odds of class 1."""

    start: float
    features: np.ndarray  # (trees, inner nodes)
    thresholds: np.ndarray
    leaves: np.ndarray  # (trees, leaves)

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        out = np.full(len(rows), self.start)
        every, inner = np.arange(len(rows)), self.features.shape[1]
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves):
            at = np.zeros(len(rows), np.int64)
            while len(at) and at[0] < inner:
                at = 2 * at + 1 + (rows[every, feature[at]] > threshold[at])
            out += leaf[at - inner] if len(at) else 0.0
        return out


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4,
              rate: float = 0.2, ridge: float = 5.0) -> BoostedTrees:
    """Newton boosting of the logistic loss over quantile bins. Each level of
    a tree is split at once from histograms of gradients."""
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f], "left") for f in range(rows.shape[1])], axis=1)
    columns = rows.shape[1]
    cell = binned + BINS * np.arange(columns)
    share = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3))
    start = float(np.log(share / (1 - share)))
    score, inner = np.full(len(rows), start), 2 ** depth - 1
    features, thresholds = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, 2 ** depth))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight, at = labels - p, p * (1 - p), np.zeros(len(rows), np.int64)
        for level in range(depth):
            width, first = 2 ** level, 2 ** level - 1
            cells = (cell + ((at - first) * columns * BINS)[:, None]).ravel()
            sums = np.stack([np.bincount(cells, np.repeat(v, columns), width * columns * BINS).reshape(width, columns, BINS)
                             for v in (gradient, weight)])
            left, total = np.cumsum(sums, axis=3)[..., :-1], sums.sum(axis=3)[..., None]
            gain = sum(g * g / (w + ridge) for g, w in (left, total - left))
            best = gain.reshape(width, -1).argmax(axis=1)
            features[t, first:first + width], cut = np.divmod(best, BINS - 1)
            thresholds[t, first:first + width] = edges[cut, features[t, first:first + width]]
            f = features[t, at]
            at = 2 * at + 1 + (rows[np.arange(len(rows)), f] > thresholds[t, at])
        leaf = at - inner
        leaves[t] = rate * np.bincount(leaf, gradient, 2 ** depth) / (np.bincount(leaf, weight, 2 ** depth) + ridge)
        score += leaves[t, leaf]
    return BoostedTrees(start, features, thresholds, leaves)
