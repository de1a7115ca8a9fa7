"""Small boosted trees on binned features, grown from histograms.

Trained where the job starts, on a sample of bounded size, and applied to
whole batches inside tasks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32


def cut_points(values: np.ndarray) -> list[np.ndarray]:
    """Quantile borders of each column, at most ``BINS`` - 1."""
    q = np.linspace(0, 1, BINS + 1)[1:-1]
    return [np.unique(np.quantile(c, q)) if len(c) else np.zeros(0) for c in values.T]


def binned(values: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, values.T)], axis=1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Node:
    value: float
    column: int = -1
    border: int = 0
    sides: list = field(default_factory=list)

    def apply(self, bins: np.ndarray, out: np.ndarray, rows: np.ndarray) -> None:
        if self.column < 0:
            out[rows] += self.value
            return
        left = bins[rows, self.column] <= self.border
        self.sides[0].apply(bins, out, rows[left])
        self.sides[1].apply(bins, out, rows[~left])


def grow(bins: np.ndarray, slope: np.ndarray, weight: np.ndarray, columns, depth: int, least: float = 5.0) -> Node:
    """Tree for the loss with gradient ``slope`` and curvature ``weight``, splitting on ``columns`` only."""
    g, h = slope.sum(), weight.sum()
    node, best = Node(-g / (h + 1.0)), 1e-6
    if depth == 0:
        return node
    for c in columns:
        gl = np.cumsum(np.bincount(bins[:, c], slope, BINS))[:-1]
        hl = np.cumsum(np.bincount(bins[:, c], weight, BINS))[:-1]
        gain = gl ** 2 / (hl + 1) + (g - gl) ** 2 / (h - hl + 1) - g ** 2 / (h + 1)
        gain[(hl < least) | (h - hl < least)] = 0
        k = int(gain.argmax())
        if gain[k] > best:
            best, node.column, node.border = gain[k], c, k
    if node.column >= 0:
        left = bins[:, node.column] <= node.border
        node.sides = [grow(bins[m], slope[m], weight[m], columns, depth - 1, least) for m in (left, ~left)]
    return node
