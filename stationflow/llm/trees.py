"""Binary trees as flat arrays, walked by all rows at once.

A tree of depth d is complete: node k has the children 2k+1 and 2k+2, and its
2**d leaves follow its 2**d - 1 inner nodes. A branch that ends early has
inner nodes that send every row left.
"""

from __future__ import annotations

import numpy as np


class Forest:
    """``feature`` and ``threshold`` of the inner nodes and ``value`` of the leaves, one row per tree."""

    def __init__(self, trees: int, depth: int):
        self.depth = depth
        self.feature = np.zeros((trees, 2**depth - 1), np.int64)
        self.threshold = np.full((trees, 2**depth - 1), np.inf)
        self.value = np.zeros((trees, 2**depth))

    def total(self, x: np.ndarray) -> np.ndarray:
        """Sum over the trees of the leaf value that each row of ``x`` reaches."""
        out, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += value[node - len(feature)]
        return out


def isolation_forest(x: np.ndarray, trees: int = 100, rows: int = 256, seed: int = 3) -> Forest:
    """Trees of random splits, each over ``rows`` random rows; a leaf's value is its expected path length.

    Rows that few random splits set apart from the others are anomalous.
    """
    rng = np.random.default_rng(seed)
    depth = max(1, int(np.ceil(np.log2(max(2, min(rows, len(x)))))))
    forest = Forest(trees, depth)
    average = lambda n: 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else float(n == 2)
    for t in range(trees):
        inside = {0: x[rng.permutation(len(x))[:rows]]}
        length = {0: 0}
        for node in range(2**depth - 1):
            part = inside.pop(node)
            low, high = (part.min(axis=0), part.max(axis=0)) if len(part) > 1 else (np.zeros(1), np.zeros(1))
            open_ = np.flatnonzero(high > low)
            left, right, length[2 * node + 1] = part, part[:0], length[node]
            if len(open_):
                f = rng.choice(open_)
                cut = rng.uniform(low[f], high[f])
                forest.feature[t, node], forest.threshold[t, node] = f, cut
                left, right = part[part[:, f] <= cut], part[part[:, f] > cut]
                length[2 * node + 1] += 1
            inside[2 * node + 1], inside[2 * node + 2] = left, right
            length[2 * node + 2] = length[2 * node + 1]
        for leaf in range(2**depth):
            node = leaf + 2**depth - 1
            forest.value[t, leaf] = length[node] + average(len(inside[node]))
    forest.value /= trees
    return forest


def boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.1, bins: int = 64, least: float = 5.0) -> tuple[Forest, float]:
    """Gradient-boosted trees for labels 0 and 1: the forest's total plus the returned start is the log-odds of 1.

    Each feature is cut into ``bins`` parts of equal size. A level of a tree
    is grown at once from histograms of gradients per node, feature and bin.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T, strict=True)], axis=1)
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(mean / (1 - mean)))
    forest, score, n_features = Forest(trees, depth), np.full(len(y), start), x.shape[1]
    flat = binned + np.arange(n_features) * bins
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first = 2**level - 1
            at = ((node - first)[:, None] * n_features * bins + flat).ravel()
            sums = [np.bincount(at, np.repeat(v, n_features), 2**level * n_features * bins).reshape(2**level, n_features, bins).cumsum(axis=2) for v in (gradient, weight)]
            g, h = sums
            all_g, all_h = g[:, :1, -1:], h[:, :1, -1:]
            gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
            gain[(h < least / 4) | (all_h - h < least / 4)] = 0
            best = gain.reshape(2**level, -1).argmax(axis=1)
            for k, b in enumerate(best):
                f, cut = divmod(int(b), bins)
                if gain[k, f, cut] > 1e-6 and cut < len(cuts[f]):
                    forest.feature[t, first + k], forest.threshold[t, first + k] = f, cuts[f][cut]
            node = 2 * node + 1 + (x[np.arange(len(y)), forest.feature[t, node]] > forest.threshold[t, node])
        leaf = node - (2**depth - 1)
        g, h = (np.bincount(leaf, v, 2**depth) for v in (gradient, weight))
        forest.value[t] = rate * g / (h + 1)
        score += forest.value[t, leaf]
    return forest, start
