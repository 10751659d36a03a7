"""Gradient-boosted decision trees for small labelled sets, scored in NumPy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Binary classifier: trees of equal depth fitted to the gradients of the log loss."""

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 16):
        self.count, self.depth, self.rate, self.bins = trees, depth, rate, bins
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins)))[:-1] for column in rows.T]
        binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)], axis=1)
        score = np.zeros(len(rows))
        for _ in range(self.count):
            chance = 1 / (1 + np.exp(-score))
            tree = self.grow(binned, cuts, labels - chance, chance * (1 - chance))
            self.trees.append(tree)
            score += self.apply(tree, rows)
        return self

    def grow(self, binned, cuts, gradient, curvature):
        inner = (1 << self.depth) - 1
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(binned), np.int64)
        for at in range(inner):
            here = node == at
            best = 1e-6
            total, weight = gradient[here].sum(), curvature[here].sum() + 1
            for f, edges in enumerate(cuts):
                bins = binned[here, f]
                up = np.cumsum(np.bincount(bins, gradient[here], len(edges) + 1))[:-1]
                heavy = np.cumsum(np.bincount(bins, curvature[here], len(edges) + 1))[:-1] + 1
                gains = up**2 / heavy + (total - up)**2 / (weight - heavy + 2) - total**2 / weight
                if len(gains) and gains.max() > best:
                    best = gains.max()
                    feature[at], threshold[at] = f, edges[gains.argmax()]
            right = here & (binned[:, feature[at]] > np.searchsorted(cuts[feature[at]], threshold[at]))
            node[here] = 2 * at + 1
            node[right] = 2 * at + 2
        leaves = np.zeros(inner + 1)
        for leaf in range(inner + 1):
            here = node == leaf + inner
            leaves[leaf] = self.rate * gradient[here].sum() / (curvature[here].sum() + 1)
        return feature, threshold, leaves

    def apply(self, tree, rows: np.ndarray) -> np.ndarray:
        feature, threshold, leaves = tree
        node = np.zeros(len(rows), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        return leaves[node - len(feature)]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Chance of the positive class for each row."""
        return 1 / (1 + np.exp(-sum(self.apply(tree, rows) for tree in self.trees)))
