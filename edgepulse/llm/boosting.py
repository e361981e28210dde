"""Gradient-boosted trees on binned features, stored as flat arrays."""

from __future__ import annotations

import numpy as np

TREES = 80
DEPTH = 4
BINS = 64
RATE = 0.15
PENALTY = 1.0


class Forest:
    """Complete binary trees: node i has children 2i+1 and 2i+2; all rows descend all trees together."""

    def __init__(self, feature: np.ndarray, threshold: np.ndarray, value: np.ndarray, base: float):
        self.feature, self.threshold, self.value, self.base = feature, threshold, value, base

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(features), len(trees)), np.int64)
        for _ in range(DEPTH if len(trees) else 0):
            picked = np.take_along_axis(features, self.feature[trees, node], axis=1)
            node = 2 * node + 1 + (picked > self.threshold[trees, node])
        total = self.base + self.value[trees, node - (2**DEPTH - 1)].sum(axis=1) if len(trees) else np.full(len(features), self.base)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(features: np.ndarray, labels: np.ndarray, trees: int = TREES) -> Forest:
    """Fit logistic loss; every level of a tree takes its splits from one histogram of gradients per feature.

    Without rows of both labels, the forest is empty and scores the share of label 1.
    """
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(rate / (1 - rate)))
    inner = 2**DEPTH - 1
    if len(np.unique(labels)) < 2:
        return Forest(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), base)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in features.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, features.T, strict=True)])
    margin = np.full(len(labels), base)
    out = [np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))]
    for t in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        pull, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            gains = np.full((len(edges), width, BINS), -np.inf)
            for f, bins in enumerate(binned):
                cell = (node - first) * BINS + bins
                g, h = (np.bincount(cell, weights=w, minlength=width * BINS).reshape(width, BINS).cumsum(axis=1) for w in (pull, curve))
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + PENALTY) + (all_g - g) ** 2 / (all_h - h + PENALTY) - all_g**2 / (all_h + PENALTY)
                gains[f, :, : len(edges[f])] = gain[:, : len(edges[f])]
            flat = gains.transpose(1, 0, 2).reshape(width, -1)
            best = flat.argmax(axis=1)
            feature, at = best // BINS, best % BINS
            split = flat[np.arange(width), best] > 1e-6
            out[0][t, first : first + width] = feature
            out[1][t, first : first + width] = [edges[f][b] if s else np.inf for f, b, s in zip(feature, at, split, strict=True)]
            local = node - first
            right = split[local] & (binned[feature[local], np.arange(len(labels))] > at[local])
            node = 2 * node + 1 + right
        leaf = node - inner
        g, h = (np.bincount(leaf, weights=w, minlength=inner + 1) for w in (pull, curve))
        out[2][t] = RATE * g / (h + PENALTY)
        margin += out[2][t][leaf]
    return Forest(*out, base)
