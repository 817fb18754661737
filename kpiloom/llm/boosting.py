"""Small gradient-boosted trees for scoring inside a task.

Fitted on a bounded sample on the driver and applied to whole batches of rows
in tasks, where the text at hand need not be shuffled to meet a model.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Depth-limited regression trees on the logistic loss, over binned features."""

    rounds: int = 30
    depth: int = 3
    rate: float = 0.3
    min_rows: int = 5
    start: float = 0.0
    trees: list = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        share = (y.sum() + 1) / (len(y) + 2)
        self.start = float(np.log(share / (1 - share)))
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, 33)[1:-1])) for c in x.T]
        margin = np.full(len(y), self.start)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-margin))
            tree = self._grow(x, y - p, p * (1 - p), np.arange(len(y)), cuts, self.depth)
            self.trees.append(tree)
            margin += self._apply(tree, x)
        return self

    def _grow(self, x, slope, weight, rows, cuts, depth):
        """A leaf value, or (feature, cut, tree up to the cut, tree above it)."""
        total, mass = slope[rows].sum(), weight[rows].sum()
        best, split = total**2 / (mass + 1) + 1e-6, None
        if depth:
            for f, points in enumerate(cuts):
                for cut in points:
                    low = x[rows, f] <= cut
                    if self.min_rows <= low.sum() <= len(rows) - self.min_rows:
                        s, w = slope[rows][low].sum(), weight[rows][low].sum()
                        gain = s**2 / (w + 1) + (total - s) ** 2 / (mass - w + 1)
                        if gain > best:
                            best, split = gain, (f, float(cut), low)
        if split is None:
            return float(self.rate * total / (mass + 1))
        f, cut, low = split
        return (
            f,
            cut,
            self._grow(x, slope, weight, rows[low], cuts, depth - 1),
            self._grow(x, slope, weight, rows[~low], cuts, depth - 1),
        )

    def _apply(self, tree, x: np.ndarray) -> np.ndarray:
        if not isinstance(tree, tuple):
            return np.full(len(x), tree)
        f, cut, low, high = tree
        return np.where(x[:, f] <= cut, self._apply(low, x), self._apply(high, x))

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probabilities, one for each row."""
        margin = self.start + sum((self._apply(t, x) for t in self.trees), np.zeros(len(x)))
        return 1 / (1 + np.exp(-margin))
