"""Small gradient-boosted trees for a yes/no label, fitted and applied with numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of equal depth; level by level, node i has the children 2i+1 and 2i+2."""

    base: float
    features: np.ndarray    # (trees, inner nodes)
    thresholds: np.ndarray  # go right above
    values: np.ndarray      # (trees, leaves)

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        for features, thresholds, values in zip(self.features, self.thresholds, self.values):
            node = np.zeros(len(rows), int)
            while_inner = len(features)
            while len(node) and node[0] < while_inner:
                node = 2 * node + 1 + (rows[every, features[node]] > thresholds[node])
            total += values[node - while_inner] if len(node) else 0
        return total


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.2,
              columns: float = 0.5, bins: int = 32, seed: int = 7) -> BoostedTrees:
    """Second-order boosting of the logistic loss.

    Every tree sees a random part of the columns, so no single telling feature
    hides the others.
    """
    dice = np.random.default_rng(seed)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.column_stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)])
    base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    score, inner = np.full(len(labels), base), 2 ** depth - 1
    fitted = []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = labels - chance, np.maximum(chance * (1 - chance), 1e-6)
        open_columns = dice.permutation(rows.shape[1])[:max(1, int(columns * rows.shape[1]))]
        features, thresholds, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(labels), int)
        for parent in range(inner):
            inside = np.flatnonzero(node == parent)
            best = 1e-3
            for column in open_columns:
                size = len(cuts[column]) + 1
                left_slope = np.cumsum(np.bincount(binned[inside, column], slope[inside], size))
                left_bend = np.cumsum(np.bincount(binned[inside, column], bend[inside], size))
                right_slope, right_bend = left_slope[-1] - left_slope, left_bend[-1] - left_bend
                gain = (left_slope ** 2 / (left_bend + 1) + right_slope ** 2 / (right_bend + 1)
                        - left_slope[-1] ** 2 / (left_bend[-1] + 1))[:-1]
                if len(gain) and gain.max() > best:
                    best, features[parent], thresholds[parent] = gain.max(), column, cuts[column][gain.argmax()]
            node[inside] = 2 * parent + 1 + (rows[inside, features[parent]] > thresholds[parent])
        leaf = node - inner
        values = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        score += values[leaf]
        fitted.append((features, thresholds, values))
    return BoostedTrees(base, *map(np.array, zip(*fitted)))
