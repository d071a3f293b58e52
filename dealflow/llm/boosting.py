"""Gradient-boosted trees for yes/no labels, as flat numpy arrays.

Training works on feature histograms of a bounded sample.  Trees are complete
binary trees of one depth stored level by level, so scoring a batch is a few
array look-ups per level for all trees at once.  Chosen features can be held
monotonic: the score never falls (+1) or never rises (-1) as they grow.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """``feature`` and ``cut`` of the inner nodes, ``value`` of the leaves; one row per tree."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The estimated chance of a 1 for every row of ``x``."""
        trees, inner = np.arange(len(self.feature)), self.feature.shape[1]
        rows = np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(trees)), np.int64)
        while inner and node.size and node[0, 0] < inner:
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.cut[trees, node])
        total = self.start + self.value[trees, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, monotonic: dict[int, int] | None = None, trees: int = 60,
        depth: int = 3, rate: float = 0.2, bins: int = 64, smooth: float = 1.0) -> Trees:
    """Boosted trees for the labels ``y`` (0 or 1) of the rows of ``x``."""
    x, y, monotonic = np.asarray(x, float), np.asarray(y, float), monotonic or {}
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)], axis=1)
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = Trees(np.zeros((trees, 2**depth - 1), np.int64), np.full((trees, 2**depth - 1), np.inf),
                  np.zeros((trees, 2**depth)), float(np.log(share / (1 - share))))
    score = np.full(len(y), model.start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, weight = y - chance, chance * (1 - chance)
        node, low, high = np.zeros(len(y), np.int64), {0: -np.inf}, {0: np.inf}
        for parent in range(2**depth - 1):
            rows = np.flatnonzero(node == parent)
            low[2 * parent + 1] = low[2 * parent + 2] = low[parent]
            high[2 * parent + 1] = high[2 * parent + 2] = high[parent]
            found = _best_split(binned[rows], slope[rows], weight[rows], monotonic, smooth, low[parent], high[parent])
            if found is None:
                node[rows] = 2 * parent + 1
                continue
            feature, at, left, right = found
            model.feature[t, parent], model.cut[t, parent] = feature, edges[feature][at]
            node[rows] = 2 * parent + 1 + (binned[rows, feature] > at)
            if direction := monotonic.get(feature, 0):
                lower, upper = (2 * parent + 1, 2 * parent + 2)[::direction]
                high[lower] = low[upper] = (left + right) / 2
        for leaf in range(2**depth):
            k = leaf + 2**depth - 1
            rows = node == k
            best = slope[rows].sum() / (weight[rows].sum() + smooth)
            model.value[t, leaf] = rate * np.clip(best, low[k], high[k])
        score += model.value[t, node - (2**depth - 1)]
    return model


def _best_split(binned, slope, weight, monotonic, smooth, low, high):
    """The split of these rows with the largest gain: feature, bin, value left and right; or None."""
    best, least = None, 1e-6
    total_slope, total_weight = slope.sum(), weight.sum()
    for f in range(binned.shape[1] if len(binned) else 0):
        g = np.cumsum(np.bincount(binned[:, f], slope))[:-1]
        h = np.cumsum(np.bincount(binned[:, f], weight))[:-1]
        if not len(g):
            continue
        left = np.clip(g / (h + smooth), low, high)
        right = np.clip((total_slope - g) / (total_weight - h + smooth), low, high)
        gain = (g * left - (h + smooth) * left**2 / 2 - total_slope**2 / (total_weight + smooth) / 2
                + (total_slope - g) * right - (total_weight - h + smooth) * right**2 / 2)
        gain[(h < 0.5) | (total_weight - h < 0.5) | ((right - left) * monotonic.get(f, 0) < 0)] = -1
        if gain[k := int(np.argmax(gain))] > least:
            best, least = (f, k, left[k], right[k]), gain[k]
    return best
