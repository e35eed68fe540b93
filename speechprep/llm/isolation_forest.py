"""Isolation forest (Liu, Ting and Zhou, 2008), which detects outliers as points isolated by few random splits."""

from dataclasses import dataclass

import numpy as np


def expected_path_length(n_points: int) -> float:
    """Return the average depth at which random splits isolate one of `n_points` points."""
    if n_points <= 1:
        return 0.0
    return 2 * float(np.sum(1 / np.arange(1, n_points))) - 2 * (n_points - 1) / n_points


@dataclass(frozen=True)
class IsolationForest:
    """Isolation trees stored one per array row in heap order: the root is node 1 and node i has children 2i and 2i + 1.

    A leaf has an infinite split threshold and propagates its path length to its left child.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    points_per_tree: int

    @classmethod
    def fit(
        cls, points: np.ndarray, n_trees: int, points_per_tree: int, seed: int
    ) -> "IsolationForest":
        rng = np.random.default_rng(seed)
        points_per_tree = min(points_per_tree, len(points))
        shape = (n_trees, 2 << max(points_per_tree - 1, 1).bit_length())
        forest = cls(
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros(shape),
            points_per_tree,
        )
        for tree in range(n_trees):
            forest._grow(
                tree,
                1,
                points[rng.choice(len(points), points_per_tree, replace=False)],
                rng,
            )
        return forest

    @property
    def height(self) -> int:
        return self.cuts.shape[1].bit_length() - 2

    def _grow(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        depth = node.bit_length() - 1
        splittable_features = np.flatnonzero((points != points[:1]).any(axis=0))
        if depth == self.height or not len(splittable_features):
            self.path_lengths[tree, node << (self.height - depth)] = (
                depth + expected_path_length(len(points))
            )
            return
        feature = splittable_features[rng.integers(len(splittable_features))]
        values = points[:, feature]
        threshold = rng.uniform(values.min(), values.max())
        self.features[tree, node], self.cuts[tree, node] = feature, threshold
        self._grow(tree, 2 * node, points[values <= threshold], rng)
        self._grow(tree, 2 * node + 1, points[values > threshold], rng)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores: near 1 for outliers and 0.5 or less for inliers.

        All scores are 0.5 if the trees were fitted on fewer than two points.
        """
        if self.points_per_tree < 2:
            return np.full(len(points), 0.5)
        row_indices = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            nodes = np.ones(len(points), np.intp)
            for _ in range(self.height):
                nodes = 2 * nodes + (
                    points[row_indices, features[nodes]] > thresholds[nodes]
                )
            total_path_length += path_lengths[nodes]
        return 2 ** (
            -total_path_length
            / len(self.cuts)
            / expected_path_length(self.points_per_tree)
        )
