"""Small gradient-boosted trees for scoring candidates inside tasks."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Binary classifier: depth-limited trees on the gradient of the log loss, for features with few different values."""

    rounds: int = 40
    depth: int = 3
    rate: float = 0.3
    constant: float = 0.0
    trees: list = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> BoostedTrees:
        """Learn from rows that count ``weight`` times each."""
        values = [np.unique(column, return_inverse=True) for column in x.T]
        share = np.clip(np.average(y, weights=weight), 1e-3, 1 - 1e-3)
        self.constant = float(np.log(share / (1 - share)))
        total = np.full(len(x), self.constant)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-total))
            tree = self._grow(np.arange(len(x)), weight * (y - p), weight * p * (1 - p), values, self.depth)
            self.trees.append(tree)
            total += self._apply(tree, x)
        return self

    def _grow(self, rows: np.ndarray, g: np.ndarray, h: np.ndarray, values: list, depth: int) -> tuple:
        gs, hs = g[rows].sum(), h[rows].sum()
        best = (1e-3, None, None)
        for f, (points, place) in enumerate(values if depth else ()):
            # Sums over the rows up to each value.
            gl, hl = (np.bincount(place[rows], v[rows], len(points)).cumsum()[:-1] for v in (g, h))
            gain = gl**2 / (hl + 1) + (gs - gl) ** 2 / (hs - hl + 1) - gs**2 / (hs + 1)
            if len(gain) and gain.max() > best[0]:
                best = (gain.max(), f, int(gain.argmax()))
        if best[1] is None:
            return (self.rate * gs / (hs + 1),)
        points, place = values[best[1]]
        right = place[rows] > best[2]
        return (best[1], points[best[2]], self._grow(rows[~right], g, h, values, depth - 1),
                self._grow(rows[right], g, h, values, depth - 1))

    def _apply(self, tree: tuple, x: np.ndarray) -> np.ndarray:
        if len(tree) == 1:
            return np.full(len(x), tree[0])
        return np.where(x[:, tree[0]] > tree[1], self._apply(tree[3], x), self._apply(tree[2], x))

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of each row."""
        total = np.full(len(x), self.constant)
        for tree in self.trees:
            total += self._apply(tree, x)
        return 1 / (1 + np.exp(-total))
