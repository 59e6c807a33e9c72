"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate.

Two modifications adapt it to features on a common scale and to training on inliers only. First,
split features are sampled in proportion to their range. Second, a point outside a node's bounding
box ends its path there with the probability that such a split would have separated it from the
box. Without this, an extreme outlier would score no higher than the most anomalous inlier.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class _Tree:
    """An array-backed tree. Node ``n`` has children ``2n``, ``2n + 1``; leaves have feature -1."""

    feature: np.ndarray
    split: np.ndarray
    low: np.ndarray
    high: np.ndarray
    splits_left: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, rng: np.random.Generator) -> Self:
        num_nodes = 2 ** (math.ceil(math.log2(len(points))) + 1)
        bounds = np.zeros((2, num_nodes, points.shape[1]))
        tree = cls(
            np.full(num_nodes, -1), np.zeros(num_nodes), *bounds, np.zeros(num_nodes)
        )
        stack = [(1, points)]
        while stack:
            node, subset = stack.pop()
            low, high = tree.low[node], tree.high[node] = subset.min(
                axis=0
            ), subset.max(axis=0)
            tree.splits_left[node] = average_path_length(len(subset))
            ranges = high - low
            if 2 * node < num_nodes and ranges.any():
                feature = rng.choice(len(ranges), p=ranges / ranges.sum())
                threshold = rng.uniform(
                    low[feature], np.nextafter(high[feature], -np.inf)
                )
                tree.feature[node], tree.split[node] = feature, threshold
                is_right = subset[:, feature] > threshold
                stack += [
                    (2 * node, subset[~is_right]),
                    (2 * node + 1, subset[is_right]),
                ]
        return tree

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        lengths = np.zeros(len(points))
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        p_reach = np.ones(len(points))
        while len(rows):
            low, high = self.low[nodes], self.high[nodes]
            distance = np.abs(points - np.clip(points, low, high)).sum(axis=1)
            p_continue = 1 - distance / np.maximum(
                distance + (high - low).sum(axis=1), 1e-300
            )
            is_internal = self.feature[nodes] >= 0
            lengths[rows] += p_reach * np.where(
                is_internal, 1, 1 + p_continue * self.splits_left[nodes]
            )
            rows = rows[is_internal]
            nodes = nodes[is_internal]
            points = points[is_internal]
            p_reach = (p_reach * p_continue)[is_internal]
            is_right = (
                points[np.arange(len(rows)), self.feature[nodes]] > self.split[nodes]
            )
            nodes = 2 * nodes + is_right
        return lengths


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of isolation trees, each fitted on a subsample of ``tree_points`` points."""

    trees: tuple[_Tree, ...]
    tree_points: int

    @classmethod
    def fit(
        cls, points: np.ndarray, num_trees: int, max_samples: int, seed: int
    ) -> Self:
        """Fit the forest. With fewer than two points, the forest has no trees."""
        rng = np.random.default_rng(seed)
        sample_size = min(max_samples, len(points))
        if sample_size < 2:
            return cls((), sample_size)
        samples = (
            rng.choice(points, sample_size, replace=False) for _ in range(num_trees)
        )
        return cls(tuple(_Tree.grow(sample, rng) for sample in samples), sample_size)

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores up to 1 (isolated immediately), or zeros for an empty forest."""
        if not self.trees:
            return np.zeros(len(points))
        mean_length = sum(tree.path_lengths(points) for tree in self.trees) / len(
            self.trees
        )
        return 2 ** (-mean_length / average_path_length(self.tree_points + 1))


def average_path_length(num_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_points``."""
    return 2 * sum(1 / count for count in range(2, num_points + 1))
