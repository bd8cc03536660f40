"""Isolation forest for anomaly detection: outliers take fewer random splits to isolate.

See Liu, Ting and Zhou, "Isolation Forest" (2008). A standard tree scores an unseen row, however
extreme, like the nearest training row. To correct this, a row outside a node's range ends its path
there with the probability that a split drawn over the extended range would have isolated it.
"""

from math import ceil, log, log2

import numpy as np


def expected_path_length(rows: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``rows`` samples."""
    if rows <= 2:
        return max(rows - 1.0, 0.0)
    return 2 * (log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows


class IsolationForest:
    """An ensemble of trees, each fitted on its own random sample of the feature matrix ``rows``.

    Each array has one row per tree, and node n has children 2n and 2n + 1. A node that could not
    be split routes all rows left. ``path`` holds the path length of each leaf.
    """

    def __init__(
        self,
        rows: np.ndarray,
        n_trees: int = 100,
        rows_per_tree: int = 256,
        seed: int = 0,
    ):
        rng = np.random.default_rng(seed)
        sample_size = min(rows_per_tree, len(rows))
        self.height = ceil(log2(max(sample_size, 2)))
        self.usual_path = expected_path_length(sample_size)
        shape = (n_trees, 2**self.height)
        self.feature = np.zeros(shape, np.intp)
        self.path = np.zeros(shape)
        self.low, self.split, self.high = (
            np.full(shape, x) for x in (-np.inf, np.inf, np.inf)
        )
        for tree in range(n_trees):
            self._grow(tree, 1, rng.choice(rows, sample_size, replace=False), rng)

    def _grow(
        self, tree: int, node: int, rows: np.ndarray, rng: np.random.Generator
    ) -> None:
        depth = node.bit_length() - 1
        varying_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
        if depth == self.height or not len(varying_features):
            leaf = (node << (self.height - depth)) - 2**self.height
            self.path[tree, leaf] = depth + expected_path_length(len(rows))
            return
        self.feature[tree, node] = feature = varying_features[
            rng.integers(len(varying_features))
        ]
        values = rows[:, feature]
        self.low[tree, node], self.high[tree, node] = low, high = (
            values.min(),
            values.max(),
        )
        self.split[tree, node] = split = rng.uniform(low, high)
        self._grow(tree, 2 * node, rows[values <= split], rng)
        self._grow(tree, 2 * node + 1, rows[values > split], rng)

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's mean path length across all trees."""
        trees = np.arange(len(self.path))
        nodes = np.ones((len(rows), len(trees)), np.intp)
        survival_prob = np.ones(nodes.shape)
        lengths = np.zeros(nodes.shape)
        for depth in range(1, self.height + 1):
            values = np.take_along_axis(rows, self.feature[trees, nodes], axis=1)
            low = self.low[trees, nodes]
            high = self.high[trees, nodes]
            distance_to_range = np.abs(values - np.clip(values, low, high))
            isolation_prob = (
                survival_prob * distance_to_range / (high - low + distance_to_range)
            )
            lengths += isolation_prob * depth
            survival_prob -= isolation_prob
            nodes = 2 * nodes + (values > self.split[trees, nodes])
        return (
            lengths + survival_prob * self.path[trees, nodes - 2**self.height]
        ).mean(axis=1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return scores from 0 to 1 (most anomalous), or all 0.5 if fitted on under two rows."""
        if not self.usual_path:
            return np.full(len(rows), 0.5)
        return 2 ** -(self.path_lengths(rows) / self.usual_path)
