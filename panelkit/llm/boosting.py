"""Gradient-boosted trees fitted on all rows of a cluster, small enough to travel with a task."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark import RDD

LEVELS = 256
STEP = 2.0 ** -20


@dataclass
class BoostedTrees:
    """Binary classifier: shallow trees fitted to the gradient of the log loss.

    Each tree is a full binary tree stored as arrays: the feature and the limit
    of every inner node, and the value of every leaf.
    """

    rounds: int = 40
    depth: int = 3
    rate: float = 0.3
    start: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def fit(self, rows: RDD) -> BoostedTrees:
        """Fit on blocks of rows: features as bytes, labels, and how often each row counts.

        Every level of a tree takes one pass over ``rows``, which should be
        persisted. Only sums by feature and value leave the tasks.
        """
        positive, total = rows.map(lambda block: np.array([block[1] @ block[2], block[2].sum()])).treeReduce(np.add)
        share = np.clip(positive / total, 1e-3, 1 - 1e-3)
        self.start, self.trees = float(np.log(share / (1 - share))), []
        for _ in range(self.rounds):
            self.trees.append(self._grow(rows))
        return self

    def chance(self, features: np.ndarray) -> np.ndarray:
        score = np.full(len(features), self.start)
        for column, limit, values in self.trees:
            score += values[self._nodes(column, limit, features, self.depth)]
        return 1 / (1 + np.exp(-score))

    def _grow(self, rows: RDD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inner = 2 ** self.depth - 1
        column, limit = np.zeros(inner, int), np.full(inner, np.inf)
        for level in range(self.depth):
            sums = rows.map(lambda block, level=level: self._sums(block, column, limit, level)).treeReduce(np.add)
            low = np.cumsum(sums, axis=-1)
            whole = low[..., -1:]
            gain = sum(g ** 2 / (h + 1) for g, h in (low, whole - low)) - whole[0] ** 2 / (whole[1] + 1)
            values = []
            for node, gains in enumerate(gain):
                c, value = np.unravel_index(gains.argmax(), gains.shape)
                left = whole[:, node, 0, 0]
                if gains[c, value] > 1e-6:
                    at = 2 ** level - 1 + node
                    column[at], limit[at], left = c, value, low[:, node, c, value]
                values += [g / (h + 1) for g, h in (left, whole[:, node, 0, 0] - left)]
        return column, limit, self.rate * np.array(values)

    def _sums(self, block: tuple[np.ndarray, ...], column: np.ndarray, limit: np.ndarray, level: int) -> np.ndarray:
        """Slope and weight of the loss by node of a level, feature and value."""
        features, labels, counts = block
        shape = (2 ** level, features.shape[1], LEVELS)
        node, chance = self._nodes(column, limit, features, level), self.chance(features)
        cells = ((node[:, None] * shape[1] + np.arange(shape[1])) * LEVELS + features).ravel()
        # Sums of whole steps are exact, so the trees don't depend on how the rows are dealt to tasks.
        return np.stack([np.bincount(cells, np.repeat(np.rint(part / STEP) * counts, shape[1]), np.prod(shape)).reshape(shape)
                         for part in (labels - chance, chance * (1 - chance))]) * STEP

    @staticmethod
    def _nodes(column: np.ndarray, limit: np.ndarray, features: np.ndarray, level: int) -> np.ndarray:
        """The place of each row among the nodes of a level."""
        node, rows = np.zeros(len(features), int), np.arange(len(features))
        for _ in range(level):
            node = 2 * node + 1 + (features[rows, column[node]] > limit[node])
        return node - (2 ** level - 1)
