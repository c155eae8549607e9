"""Gradient-boosted trees for two classes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 4
TREES = 40
RATE = 0.3
CUTS = 24


@dataclass
class Boosted:
    """Complete trees: the feature and cut of each inner node, the value of each leaf."""

    start: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(x), int)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, features[node]] > cuts[node])
            total += leaves[node - (2**DEPTH - 1)]
        return total


def fit(x: np.ndarray, y: np.ndarray) -> Boosted:
    """Fit logistic loss; each split is the best of ``CUTS`` quantiles of each feature."""
    quantiles = [np.unique(np.quantile(c, np.linspace(0, 1, CUTS + 2)[1:-1])) for c in x.T]
    start = float(np.log((y.sum() + 1) / ((1 - y).sum() + 1)))
    total = np.full(len(x), start)
    inner, trees = 2**DEPTH - 1, []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        g, h = y - p, p * (1 - p)
        features, cuts = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(x), int)
        for k in range(inner):
            own = node == k
            if own.any():
                a, b = g[own], h[own]
                best = a.sum() ** 2 / (b.sum() + 1) + 1e-6
                for f, values in enumerate(quantiles):
                    right = x[own, f][:, None] > values
                    ga, ha = a @ right, b @ right
                    gain = ga**2 / (ha + 1) + (a.sum() - ga) ** 2 / (b.sum() - ha + 1)
                    if len(gain) and gain.max() > best:
                        best, features[k], cuts[k] = gain.max(), f, values[gain.argmax()]
                node[own] = 2 * k + 1 + (x[own, features[k]] > cuts[k])
        leaf = node - inner
        sums = np.bincount(leaf, g, inner + 1), np.bincount(leaf, h, inner + 1)
        leaves = RATE * sums[0] / (sums[1] + 1)
        total += leaves[leaf]
        trees.append((features, cuts, leaves))
    return Boosted(start, *(np.stack(t) for t in zip(*trees)))
