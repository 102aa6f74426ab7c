"""Gradient-boosted trees for two classes, on binned features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete binary trees: feature and cut of each inner node, value of each leaf, one row per tree."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for each row."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        depth = self.leaves.shape[1].bit_length() - 1
        for feature, cut, leaf in zip(self.features, self.cuts, self.leaves):
            at = np.zeros(len(x), dtype=np.int64)
            for _ in range(depth):
                at = 2 * at + 1 + (x[rows, feature[at]] > cut[at])
            total += leaf[at - len(feature)]
        return total


def train_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.25, bins: int = 32, ridge: float = 5.0) -> Trees:
    """Trees that lower the logistic loss step by step; a split needs a positive gain."""
    edges = [np.unique(np.quantile(column, np.arange(1, bins) / bins)) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)])
    share = min(max(y.mean(), 1e-3), 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    total, inner = np.full(len(y), base), 2 ** depth - 1
    features, cuts, leaves = np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        at = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            nodes, first = 2 ** level, 2 ** level - 1
            sums = lambda values: np.stack([np.bincount((at - first) * bins + b, values, nodes * bins) for b in binned]).reshape(len(binned), nodes, bins).cumsum(2)
            s, c = sums(slope), sums(curve)
            value = lambda a, b: a ** 2 / (b + ridge)
            gain = value(s, c) + value(s[..., -1:] - s, c[..., -1:] - c) - value(s[..., -1:], c[..., -1:])
            gain = gain.transpose(1, 0, 2).reshape(nodes, -1)
            best = gain.argmax(1)
            split = np.full(nodes, bins)
            for node, (place, won) in enumerate(zip(best, gain[np.arange(nodes), best])):
                feature, cut = divmod(int(place), bins)
                if won > 1e-9 and cut < len(edges[feature]):
                    features[t, first + node], cuts[t, first + node], split[node] = feature, edges[feature][cut], cut
            node = at - first
            at = 2 * at + 1 + (binned[features[t, at], np.arange(len(y))] > split[node])
        place = at - inner
        leaves[t] = rate * np.bincount(place, slope, inner + 1) / (np.bincount(place, curve, inner + 1) + ridge)
        total += leaves[t, place]
    return Trees(features, cuts, leaves, base)
