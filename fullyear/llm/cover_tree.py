"""Cover trees and dual-tree maximum inner product search.

See Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006), and Curtin and Ram,
"Dual-tree Fast Exact Max-Kernel Search" (2014).
"""

import numpy as np

from fullyear.llm.neighbours import TopKMatches, inner_products
from fullyear.llm.ragged import Ragged

# The covering radius shrinks by this factor from one level to the next.
_BASE = 1.3
_LEAF_POINTS = 64
# Leaves are batched into one matrix product until the batch reaches this many points.
_POINTS_PER_BATCH = 512
# Bounds are widened by this fraction of the maximum possible score to absorb rounding error.
_TOLERANCE = 1e-9


def build_greedy_net(
    points: np.ndarray, start_index: int, radius: float, max_centres: int
) -> tuple[list[int], np.ndarray]:
    """Select up to `max_centres` centres more than `radius` apart by farthest-first traversal.

    Returns the centres' indices in `points` and each point's nearest-centre assignment.
    """
    centres = [start_index]
    assignments = np.zeros(len(points), np.int64)
    distances = np.linalg.norm(points - points[start_index], axis=1)
    while (
        len(centres) < max_centres
        and distances[farthest := distances.argmax()] > radius
    ):
        new_distances = np.linalg.norm(points - points[farthest], axis=1)
        assignments[new_distances < distances] = len(centres)
        distances = np.minimum(distances, new_distances)
        centres.append(int(farthest))
    return centres, assignments


def score_margin(
    query_norm: np.ndarray,
    query_radius: float,
    norm: np.ndarray,
    radius: np.ndarray | float,
) -> np.ndarray:
    """Bound how much the inner product of points in two balls differs from that of the centres."""
    return (query_norm + query_radius) * (norm + radius) * (
        1 + _TOLERANCE
    ) - query_norm * norm


class CoverTree:
    """A tree whose nodes are balls centred on data points; node 0 is the root.

    A node's children cover it at a smaller radius and are separated by more than that radius. The
    first child shares its parent's centre. Nodes with few or only identical points are not split.
    """

    def __init__(self, points: np.ndarray):
        nodes = [(0, np.arange(len(points)))]
        radii = []
        n_children = []
        while len(radii) < len(nodes):
            centre, members = nodes[len(radii)]
            radii.append(
                radius := np.linalg.norm(points[members] - points[centre], axis=1).max()
            )
            children = []
            if len(members) > _LEAF_POINTS and radius > 0:
                start_index = members.searchsorted(centre)
                centres, assignments = build_greedy_net(
                    points[members], start_index, radius / _BASE, len(members)
                )
                children = [
                    (members[c], members[assignments == n])
                    for n, c in enumerate(centres)
                ]
            nodes += children
            n_children.append(len(children))
        centres, members = zip(*nodes)
        self.centres = points[list(centres)]
        self.radii = np.array(radii)
        self.norms = np.linalg.norm(self.centres, axis=1)
        self.members = Ragged.of_lengths(
            np.concatenate(members), list(map(len, members))
        )
        self.children = Ragged.of_lengths(np.arange(1, len(nodes)), n_children)
        self.is_leaf = self.children.lengths == 0


class DualTreeSearch:
    """Branch-and-bound search that traverses a query tree and a data tree together.

    A pair of nodes is pruned if its score upper bound is below the lowest k-th score among the
    node's queries. A query's norm does not affect its ranking, so the query tree and the bounds use
    normalized queries.

    Args:
        queries: The query vectors, one per row of `top_matches`.
        vectors: The candidate vectors, identified by `ids`.
        lower_bounds: A known lower bound on each query's k-th score.
    """

    def __init__(
        self,
        queries: np.ndarray,
        vectors: np.ndarray,
        ids: np.ndarray,
        top_matches: TopKMatches,
        lower_bounds: np.ndarray,
    ):
        self._query_vectors = queries
        self._vectors = vectors
        self._ids = ids
        self._best = top_matches
        query_norms = np.linalg.norm(queries.astype(float), axis=1)
        self._lengths = np.where(query_norms > 0, query_norms, 1)
        self._queries = CoverTree(queries / self._lengths[:, None])
        self._data = CoverTree(vectors.astype(float))
        self._floors = lower_bounds / self._lengths
        self.n_scored = 0

    def run(self) -> None:
        """Score every candidate that could be in the top k and update the matches in place."""
        stack = [(0, np.array([0]))]
        while stack:
            query_node, data_nodes = stack.pop()
            data_nodes, upper_bounds = self._refine(query_node, data_nodes)
            if self._queries.is_leaf[query_node]:
                self._score_leaves(
                    self._queries.members[query_node], data_nodes, upper_bounds
                )
            elif len(data_nodes):
                stack += [
                    (child, data_nodes) for child in self._queries.children[query_node]
                ]

    def _refine(
        self, query_node: int, data_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune data nodes and expand those with a larger radius than the query node.

        For a leaf query node, data nodes are expanded down to the leaves. Returns the remaining
        nodes and their score upper bounds.
        """
        query_tree = self._queries
        data_tree = self._data
        k = self._best.k
        query_rows = query_tree.members[query_node]
        query_ball = (query_tree.norms[query_node], query_tree.radii[query_node])
        while True:
            centre_scores = (
                data_tree.centres[data_nodes] @ query_tree.centres[query_node]
            )
            if len(data_nodes) > k:
                # Centres are data points, and at most one of them is a query's self-match.
                lower_bounds = centre_scores - score_margin(
                    *query_ball, data_tree.norms[data_nodes], 0
                )
                self._raise_floors(
                    query_rows, np.partition(lower_bounds, -k - 1)[-k - 1]
                )
            upper_bounds = centre_scores + score_margin(
                *query_ball, data_tree.norms[data_nodes], data_tree.radii[data_nodes]
            )
            is_candidate = upper_bounds >= self._floors[query_rows].min()
            data_nodes = data_nodes[is_candidate]
            upper_bounds = upper_bounds[is_candidate]
            is_too_wide = query_tree.is_leaf[query_node] | (
                data_tree.radii[data_nodes] > query_tree.radii[query_node]
            )
            to_expand = is_too_wide & ~data_tree.is_leaf[data_nodes]
            if not to_expand.any():
                return data_nodes, upper_bounds
            data_nodes = np.concatenate(
                [
                    data_nodes[~to_expand],
                    data_tree.children.take(data_nodes[to_expand]).values,
                ]
            )

    def _score_leaves(
        self, query_rows: np.ndarray, leaves: np.ndarray, upper_bounds: np.ndarray
    ) -> None:
        """Score leaves by descending upper bound, so that early matches can prune the rest."""
        data_tree = self._data
        node_sizes = self._data.members.lengths
        pending = upper_bounds.argsort()[::-1]
        while len(
            pending := pending[upper_bounds[pending] >= self._floors[query_rows].min()]
        ):
            n_leaves = (
                node_sizes[leaves[pending]].cumsum().searchsorted(_POINTS_PER_BATCH) + 1
            )
            data_rows = data_tree.members.take(leaves[pending[:n_leaves]]).values
            pending = pending[n_leaves:]
            scores = inner_products(
                self._query_vectors[query_rows], self._vectors[data_rows]
            )
            self._best.offer(query_rows, self._ids[data_rows], scores)
            self._raise_floors(
                query_rows,
                self._best.kth_scores(query_rows) / self._lengths[query_rows],
            )
            self.n_scored += scores.size

    def _raise_floors(self, query_rows: np.ndarray, scores: np.ndarray | float) -> None:
        self._floors[query_rows] = np.maximum(self._floors[query_rows], scores)
