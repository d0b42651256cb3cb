"""Gradient-boosted trees for two classes, with monotonic features.

Every tree is a complete binary tree laid out level by level, and all trees lie
in the same few numpy arrays, so scoring walks all rows and trees together, one
level at a time.  ``to_sql`` writes the same model as a Spark SQL expression for
jobs that stay inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """``feature`` and ``threshold``: trees x inner nodes; ``value``: trees x leaves.

    Node i has the children 2i+1 (value at most the threshold, or NaN) and 2i+2.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for every row of x."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), np.int64)
        rows = np.arange(len(x))[:, None]
        inner = self.feature.shape[1]
        while inner > 0:
            above = x[rows, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + above
            inner //= 2
        return self.base + self.value[trees, node - self.feature.shape[1]].sum(axis=1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))

    def to_sql(self, names: Sequence[str]) -> str:
        """The log-odds as a SQL expression over the named numeric columns."""
        inner = self.feature.shape[1]

        def branch(tree: int, node: int) -> str:
            if node >= inner:
                return f"{float(self.value[tree, node - inner])!r}D"
            left = branch(tree, 2 * node + 1)
            if np.isinf(self.threshold[tree, node]):
                return left
            right = branch(tree, 2 * node + 2)
            column, cut = names[self.feature[tree, node]], float(self.threshold[tree, node])
            return f"IF({column} > {cut!r}D, {right}, {left})"

        return " + ".join([f"{self.base!r}D", *(branch(t, 0) for t in range(len(self.feature)))])


def fit(
    x: np.ndarray,
    y: np.ndarray,
    monotone: Sequence[int] | None = None,
    *,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    min_rows: int = 10,
    l2: float = 1.0,
) -> Trees:
    """Fit on rows x (finite numbers) and labels y (0 or 1).

    ``monotone`` has 1 for a feature that may only raise the score, -1 for one
    that may only lower it and 0 for a free one.  Splits against a sign are
    refused, and both sides of an allowed one are kept apart at its midpoint, so
    that no later split can undo it.  Without rows, or with one class only, the
    model returns that share everywhere.
    """
    n_features = x.shape[1]
    signs = np.asarray(monotone if monotone is not None else [0] * n_features)
    inner, leaves = 2**depth - 1, 2**depth
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, leaves))
    if len(y) == 0 or y.min() == y.max():
        return Trees(feature, threshold, value, base)
    cuts = [np.unique(np.quantile(col, np.linspace(0, 1, bins + 1)[1:-1])) for col in x.T]
    binned = np.stack([np.searchsorted(c, col) for c, col in zip(cuts, x.T, strict=True)])
    margin = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)  # within its level
        low, high = np.array([-np.inf]), np.array([np.inf])
        for level in range(depth):
            n = 2**level
            best = np.full(n, 1e-9)
            pick, middle = np.full((n, 2), -1), np.zeros(n)
            for f in range(n_features):
                if len(cuts[f]) == 0:
                    continue
                size = (n, len(cuts[f]) + 1)
                cell = node * size[1] + binned[f]
                g, h, c = (
                    np.bincount(cell, w, minlength=n * size[1]).reshape(size).cumsum(axis=1)
                    for w in (gradient, weight, None)
                )
                gl, hl, cl = g[:, :-1], h[:, :-1], c[:, :-1]
                gr, hr, cr = g[:, -1:] - gl, h[:, -1:] - hl, c[:, -1:] - cl
                left = np.clip(gl / (hl + l2), low[:, None], high[:, None])
                right = np.clip(gr / (hr + l2), low[:, None], high[:, None])
                whole = np.clip(g[:, -1:] / (h[:, -1:] + l2), low[:, None], high[:, None])
                won = lambda a, b, v: a * v - (b + l2) * v * v / 2
                gain = won(gl, hl, left) + won(gr, hr, right) - won(g[:, -1:], h[:, -1:], whole)
                gain[(cl < min_rows) | (cr < min_rows) | ((right - left) * signs[f] < 0)] = 0
                at = gain.argmax(axis=1)
                rows = np.arange(n)
                better = gain[rows, at] > best
                best = np.where(better, gain[rows, at], best)
                pick[better] = np.stack([np.full(n, f), at], axis=1)[better]
                middle = np.where(better, (left + right)[rows, at] / 2, middle)
            child_low, child_high = np.repeat(low, 2), np.repeat(high, 2)
            above = np.zeros(len(y), np.int64)
            for i in np.flatnonzero(pick[:, 0] >= 0):
                f, at = pick[i]
                feature[t, n - 1 + i], threshold[t, n - 1 + i] = f, cuts[f][at]
                here = node == i
                above[here] = binned[f][here] > at
                if signs[f]:
                    up, down = (2 * i + 1, 2 * i) if signs[f] > 0 else (2 * i, 2 * i + 1)
                    child_low[up], child_high[down] = middle[i], middle[i]
            node = 2 * node + above
            low, high = child_low, child_high
        g, h = np.bincount(node, gradient, minlength=leaves), np.bincount(node, weight, minlength=leaves)
        value[t] = rate * np.clip(g / (h + l2), low, high)
        margin += value[t][node]
    return Trees(feature, threshold, value, base)
