"""Test exact and approximate vector search against brute force."""

import math

import numpy as np
import pytest

from fullyear.llm.approximate_search import (
    build_index,
    calibrate,
    search_with_min_recall,
    nearest_neighbours,
)
from fullyear.llm.cover_tree import CoverTree, DualTreeSearch
from fullyear.llm.exact_search import exact_top_k
from fullyear.llm.kmeans_tree import KMeansTree
from fullyear.llm.neighbours import TopKMatches
from tests.building import make_df
from tests.comparing import rows_by_key, collect_rows
from tests.llm.samples import with_conflicting_columns

EDGE_CASE_VECTORS = [
    (0, [1.0, 0.0]),
    (1, [2.0, 0.0]),
    (1, [2.0, 0.0]),
    (2, [2.0]),
    (3, [-3.0, 0.0, 4.0]),
    (4, [0.0, 0.0]),
    (5, None),
    (6, [1.0, None]),
    (7, [math.nan, 1.0]),
    (8, [math.inf, 1.0]),
    (None, [9.0, 0.0]),
]


def make_vectors_df(spark, rows, element_type: str = "double"):
    df = make_df(spark, rows, f"vec_id bigint, embedding array<{element_type}>")
    return with_conflicting_columns(df, ["cell", "leaf", "score", "rank"])


def make_clustered_points(n_points: int, seed: int) -> np.ndarray:
    """Generate points around 40 cluster centres, with a third of the points identical."""
    rng = np.random.default_rng(seed)
    points = rng.normal(0, 30, (40, 8))[rng.integers(40, size=n_points)]
    points += rng.normal(0, 4, points.shape)
    points[::3] = points[0]
    return points.round().astype(np.int64)


def brute_force_top_k(points: np.ndarray, query_ids: range, k: int) -> dict[tuple, int]:
    top_k = {}
    for query_id in query_ids:
        order = np.argsort(-(points * points[query_id]).sum(axis=1), kind="stable")
        top_k |= {
            (query_id, rank): vec_id
            for rank, vec_id in enumerate(order[order != query_id][:k], 1)
        }
    return top_k


def test_cover_tree_satisfies_covering_separation_and_nesting_invariants():
    points = make_clustered_points(2000, 1)
    tree = CoverTree(points)
    assert sorted(tree.members.take(np.flatnonzero(tree.is_leaf)).values) == list(
        range(2000)
    )
    for node in np.flatnonzero(~tree.is_leaf):
        centres = tree.centres[tree.children[node]]
        scale = tree.radii[node] / 1.3
        distances = np.linalg.norm(centres[:, None] - centres, axis=2)
        assert (centres[0] == tree.centres[node]).all()
        assert (
            tree.radii[tree.children[node]].max()
            <= scale
            < distances[distances > 0].min()
        )


def test_dual_tree_search_is_exact_and_prunes_most_pairs():
    points = np.random.default_rng(2).integers(-1000, 1000, (20_000, 3))
    ids = np.arange(len(points))
    top_k = TopKMatches(ids[::10], 3, np.int64)
    search = DualTreeSearch(points[::10], points, ids, top_k, np.full(2000, -np.inf))
    search.run()
    actual = top_k.to_table()["vec_id"].to_numpy().reshape(-1, 3)[::10]
    assert actual.ravel().tolist() == list(
        brute_force_top_k(points, ids[::100], 3).values()
    )
    assert search.n_scored < 0.4 * 2000 * 20_000


@pytest.mark.parametrize(
    ("block_vectors", "scale"), [(8192, 1), (150, 1), (400, 10**7)]
)
def test_exact_search_matches_brute_force(spark, block_vectors, scale):
    points = make_clustered_points(1500, 3) * scale + np.arange(8)
    points[14] = 0
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()), "bigint")
    actual = exact_top_k(
        vectors_df.where("vec_id % 7 = 0"), vectors_df, 5, block_vectors
    )
    actual = rows_by_key(actual, "query_id", "rank")
    expected = brute_force_top_k(points, range(0, 1500, 7), 5)
    assert {key: row["vec_id"] for key, row in actual.items()} == expected
    assert all(
        r["score"] == points[r["query_id"]] @ points[r["vec_id"]]
        for r in actual.values()
    )


def test_exact_search_handles_edge_case_vectors(spark):
    vectors_df = make_vectors_df(spark, EDGE_CASE_VECTORS, "float")
    actual = (
        exact_top_k(vectors_df.where("vec_id IN (0, 5, 7)"), vectors_df, 5)
        .sort("rank")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (0, 1, 1, 2),
        (0, 2, 2, 2),
        (0, 3, 4, 0),
        (0, 4, 3, -3),
    ]


def test_best_bin_first_visits_all_leaves_and_query_leaf_early():
    points = np.random.default_rng(4).normal(size=(3000, 4))
    tree = KMeansTree(points, branching=4, leaf_points=20)
    visit_orders = [list(tree.best_bins_first(point)) for point in points[:50]]
    assert all(sorted(order) == list(range(tree.n_leaves)) for order in visit_orders)
    assert (
        np.mean(
            [
                order.index(leaf)
                for order, leaf in zip(visit_orders, tree.leaves_of(points))
            ]
        )
        < 1
    )


def test_calibrated_recall_generalizes_to_unsampled_queries(spark):
    points = np.random.default_rng(5).normal(size=(4000, 10))
    points[1::3] = points[0]
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    queries_df = vectors_df.where("vec_id % 5 = 0")
    index = build_index(vectors_df, sample_rows=2000, branching=8, leaf_rows=12)
    leaf_visits, recall = calibrate(index, queries_df, 5, sample_queries=300)
    assert index.leaf_sizes.sum() == 4000
    assert recall >= 0.95
    assert leaf_visits < index.tree.n_leaves / 4

    actual = collect_rows(
        nearest_neighbours(index, queries_df, 5, leaf_visits, block_vectors=300)
    )
    unit_vectors = points / np.linalg.norm(points, axis=1)[:, None]
    top_k = brute_force_top_k(unit_vectors, range(0, 4000, 5), 5)
    ground_truth = {(query_id, vec_id) for (query_id, _), vec_id in top_k.items()}
    assert len(actual) == len(ground_truth)
    assert (
        np.mean([(row["query_id"], row["vec_id"]) in ground_truth for row in actual])
        >= 0.9
    )
    cosine_similarities = [
        unit_vectors[row["query_id"]] @ unit_vectors[row["vec_id"]] for row in actual
    ]
    assert [row["score"] for row in actual] == pytest.approx(
        cosine_similarities, abs=1e-14
    )


def test_increases_leaf_visits_until_overall_recall_meets_minimum(spark):
    points = np.random.default_rng(6).normal(size=(600, 6))
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    index = build_index(vectors_df, branching=8, leaf_rows=150)
    actual = collect_rows(
        search_with_min_recall(index, vectors_df, 5, leaf_visits=1, block_vectors=400)
    )
    top_k = brute_force_top_k(
        points / np.linalg.norm(points, axis=1)[:, None], range(600), 5
    )
    ground_truth = {(query_id, vec_id) for (query_id, _), vec_id in top_k.items()}
    recall = sum(
        (row["query_id"], row["vec_id"]) in ground_truth for row in actual
    ) / len(ground_truth)
    assert recall >= 0.9
    assert all(
        row["measured_recall"] == recall and row["leaf_visits"] > 1 for row in actual
    )


def test_approximate_search_finds_all_candidates_among_edge_case_vectors(spark):
    vectors_df = make_vectors_df(spark, EDGE_CASE_VECTORS)
    index = build_index(vectors_df, leaf_rows=1)
    queries_df = vectors_df.where("vec_id IN (0, 4)")
    actual = (
        nearest_neighbours(index, queries_df, 5, leaf_visits=1).sort("rank").collect()
    )
    assert [tuple(row) for row in actual] == [
        (0, 1, 1, 1),
        (0, 2, 2, 1),
        (0, 3, 3, -0.6),
    ]


@pytest.mark.parametrize(("n_queries", "n_vectors"), [(0, 2), (2, 0), (1, 1)])
def test_search_returns_empty_without_queries_or_candidates(
    spark, n_queries, n_vectors
):
    queries_df, vectors_df = (
        make_vectors_df(spark, EDGE_CASE_VECTORS[:n]) for n in (n_queries, n_vectors)
    )
    assert exact_top_k(queries_df, vectors_df, 5).isEmpty()
    index = build_index(vectors_df)
    assert calibrate(index, queries_df, 5) == (1, 1.0)
    assert nearest_neighbours(index, queries_df, 5, 1).isEmpty()
    assert search_with_min_recall(index, queries_df, 5, 1).isEmpty()
