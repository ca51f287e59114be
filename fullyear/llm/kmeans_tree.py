"""A hierarchical k-means tree with best-bin-first traversal.

See Muja and Lowe, "Fast Approximate Nearest Neighbors with Automatic Algorithm Configuration"
(2009).
"""

import heapq
import math
from collections.abc import Iterator

import numpy as np

from fullyear.llm.neighbours import nearest_centres

# Splits need not be optimal: the search is calibrated on the resulting tree.
_LLOYD_PASSES = 12


class KMeansTree:
    """A k-means tree rooted at node 0. Leaves are numbered depth first for spatial locality."""

    def __init__(
        self, sample: np.ndarray, branching: int, leaf_points: int, seed: int = 0
    ):
        rng = np.random.default_rng(seed)
        self._splits: dict[int, tuple[range, np.ndarray]] = {}
        self._leaves: dict[int, int] = {}
        stack, n_nodes = [(0, sample)], 1
        while stack:
            node, points = stack.pop()
            n_clusters = min(branching, math.ceil(len(points) / leaf_points))
            centres = (
                _fit_kmeans(points, n_clusters, rng) if n_clusters > 1 else points[:0]
            )
            if len(centres) < 2:
                self._leaves[node] = len(self._leaves)
                continue
            children = range(n_nodes, n_nodes + len(centres))
            assignments = nearest_centres(points, centres)
            self._splits[node], n_nodes = (children, centres), children.stop
            stack += [
                (child, points[assignments == cluster])
                for cluster, child in enumerate(children)
            ]

    @property
    def n_leaves(self) -> int:
        return len(self._leaves)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf, found by following the nearest centre at every level."""
        leaves = np.empty(len(points), np.int64)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if node in self._leaves:
                leaves[rows] = self._leaves[node]
            elif len(rows):
                children, centres = self._splits[node]
                assignments = nearest_centres(points[rows], centres)
                stack += [
                    (child, rows[assignments == cluster])
                    for cluster, child in enumerate(children)
                ]
        return leaves

    def best_bins_first(self, point: np.ndarray) -> Iterator[int]:
        """Yield all leaves, always expanding the queued branch whose centre is nearest."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node in self._leaves:
                yield self._leaves[node]
            else:
                children, centres = self._splits[node]
                for branch in zip(
                    ((centres - point) ** 2).sum(axis=1).tolist(), children
                ):
                    heapq.heappush(queue, branch)


def _fit_kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Fit at most `k` centres with k-means++ initialization, dropping empty clusters."""
    seeds = []
    squared_distances = np.full(len(points), np.inf)
    while len(seeds) < k and squared_distances.sum() > 0:
        probabilities = squared_distances / squared_distances.sum() if seeds else None
        seeds.append(points[rng.choice(len(points), p=probabilities)])
        squared_distances = np.minimum(
            squared_distances, ((points - seeds[-1]) ** 2).sum(axis=1)
        )
    centres = np.array(seeds)
    for _ in range(_LLOYD_PASSES):
        assignments = nearest_centres(points, centres)
        centres = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return centres[np.unique(nearest_centres(points, centres))]
