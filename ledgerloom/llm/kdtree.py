"""A balanced, array-backed kd-tree with batched radius queries."""

from typing import NamedTuple

import numpy as np


class KdTree(NamedTuple):
    """Node ``i`` has children ``2i + 1`` and ``2i + 2``, each with half its slice of ``points``.

    ``lows`` and ``highs`` are the corners of each node's bounding box.
    """

    points: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: int) -> tuple["KdTree", np.ndarray]:
        """Return the tree and its point permutation. Nodes split at the widest axis's median."""
        n_leaves = 1 << ((len(points) - 1) // max(leaf_size, 2)).bit_length()
        order = np.arange(len(points))
        ranges = [(0, len(points))]
        lows = []
        highs = []
        for node in range(2 * n_leaves - 1):
            start, end = ranges[node]
            node_points = points[order[start:end]]
            lows.append(node_points.min(axis=0))
            highs.append(node_points.max(axis=0))
            if node < n_leaves - 1:
                mid = (start + end) // 2
                axis = np.argmax(highs[-1] - lows[-1])
                order[start:end] = order[start:end][
                    np.argpartition(node_points[:, axis], mid - start)
                ]
                ranges += [(start, mid), (mid, end)]
        return cls(points[order], np.array(lows), np.array(highs)), order

    def within(self, centres: np.ndarray, squared_radii: np.ndarray) -> np.ndarray:
        """Return a mask of the points within each centre's radius, pruning out-of-range nodes."""
        mask = np.zeros((len(centres), len(self.points)), bool)
        thresholds = (squared_radii - (centres**2).sum(axis=1)) / 2
        stack = [(0, 0, len(self.points), np.arange(len(centres)))]
        while stack:
            node, start, end, queries = stack.pop()
            gaps = centres[queries] - np.clip(
                centres[queries], self.lows[node], self.highs[node]
            )
            queries = queries[(gaps**2).sum(axis=1) <= squared_radii[queries]]
            if not len(queries):
                continue
            if 2 * node + 1 < len(self.lows):
                mid = (start + end) // 2
                stack.append((2 * node + 1, start, mid, queries))
                stack.append((2 * node + 2, mid, end, queries))
            else:
                leaf = self.points[start:end]
                partial_distances = (leaf**2).sum(axis=1) / 2 - centres[
                    queries
                ] @ leaf.T
                mask[queries, start:end] = (
                    partial_distances <= thresholds[queries, None]
                )
        return mask
