"""Approximate nearest neighbour search by cosine similarity, using a k-means tree.

Build an index, calibrate the leaf visits per query against measured recall, then search. Zero
vectors are excluded; see `fullyear.llm.neighbours` for the handling of nulls, duplicates and ties.
If either input is empty, the result is empty.
"""

import math
from dataclasses import dataclass
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, get, inline, lit

from fullyear.llm.kmeans_tree import KMeansTree
from fullyear.llm.neighbours import (
    BLOCK_VECTORS,
    TopKMatches,
    inner_products,
    match_schema,
    to_matrix,
    collect_vector_sample,
    search_cells,
    get_vectors_shape,
    top_k,
    filter_valid_vectors,
)
from fullyear.llm.ragged import ArrowColumn, Ragged, lengths_to_offsets, run_offsets
from fullyear.llm.tables import (
    BatchStream,
    ColumnStream,
    array_literal,
    map_arrow_column,
)
from fullyear.operators.joins import join_lookup
from fullyear.workspace import discard, store

_CALIBRATION_GROWTH_FACTOR = 1.05
# Rerunning a search costs far more than a calibration step, so leaf visits grow faster.
_SEARCH_GROWTH_FACTOR = 2
_BRUTE_FORCE_ROWS = 2048


@dataclass(frozen=True)
class TreeIndex:
    """A k-means tree, the stored `vectors` with their assigned `leaf`, and the leaf sizes."""

    tree: KMeansTree
    dimension: int
    vectors: DataFrame
    leaf_sizes: np.ndarray


class Calibration(NamedTuple):
    """The calibrated number of leaf visits and the recall it achieved."""

    leaf_visits: int
    recall: float


def build_index(
    vectors: DataFrame,
    sample_rows: int = 32_768,
    branching: int = 16,
    leaf_rows: int = 48,
) -> TreeIndex:
    """Fit the tree on at most `sample_rows` collected vectors and assign every vector to a leaf.

    Nodes are split until they hold at most `leaf_rows` sampled vectors.
    """
    vectors = _filter_nonzero_vectors(vectors)
    n_vectors, dimension = get_vectors_shape(vectors)
    sample = _to_normalized_matrix(
        collect_vector_sample(vectors, n_vectors, sample_rows)["embedding"], dimension
    )
    tree = KMeansTree(sample, branching, leaf_rows)

    def assign_leaves(columns: ColumnStream) -> ColumnStream:
        return (
            pa.array(tree.leaves_of(_to_normalized_matrix(column, dimension)))
            for column in columns
        )

    indexed = store(
        vectors.withColumn(
            "leaf", map_arrow_column(assign_leaves, col("embedding"), "bigint")
        )
    )
    leaf_sizes = np.zeros(tree.n_leaves, np.int64)
    for leaf, size in indexed.groupBy("leaf").count().collect():
        leaf_sizes[leaf] = size
    return TreeIndex(tree, dimension, indexed, leaf_sizes)


def calibrate(
    index: TreeIndex,
    queries: DataFrame,
    k: int,
    min_recall: float = 0.95,
    sample_queries: int = 512,
) -> Calibration:
    """Increase leaf visits until recall against brute force over all vectors reaches `min_recall`.

    At most `sample_queries` queries are sampled, and the reported recall covers only that sample.
    Use `search_with_min_recall` to measure recall over all queries.
    """
    if not 0 <= min_recall <= 1:
        raise ValueError("Recall must be between 0 and 1")
    queries = _filter_nonzero_vectors(queries)
    sample = collect_vector_sample(queries, queries.count(), sample_queries)
    true_leaves = _find_ground_truth_leaves(index, sample, k)
    query_vectors = _to_normalized_matrix(sample["embedding"], index.dimension)
    traversals = dict(
        zip(
            sample["vec_id"].to_pylist(), map(index.tree.best_bins_first, query_vectors)
        )
    )
    n_true = sum(map(len, true_leaves.values()))
    leaf_visits = n_found = 0
    while not leaf_visits or n_found < min_recall * n_true:
        extra_visits = max(
            math.ceil(leaf_visits * _CALIBRATION_GROWTH_FACTOR) - leaf_visits, 1
        )
        for query_id, target_leaves in true_leaves.items():
            n_found += sum(
                map(target_leaves.count, islice(traversals[query_id], extra_visits))
            )
        leaf_visits += extra_visits
    return Calibration(leaf_visits, n_found / n_true if n_true else 1.0)


def nearest_neighbours(
    index: TreeIndex,
    queries: DataFrame,
    k: int,
    leaf_visits: int,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Find each query's `k` nearest neighbours within its first `leaf_visits` leaves.

    Additional leaves are visited if needed to find `k` neighbours.

    Returns:
        `query_id`, `rank` (1-based), `vec_id` and `score` (double-precision cosine similarity).
    """
    tree = index.tree
    dimension = index.dimension
    leaf_sizes = index.leaf_sizes.tolist()
    # Group adjacent leaves into cells of about one block, so a query is shuffled once per cell.
    leaf_to_cell = (lengths_to_offsets(leaf_sizes)[:-1] // block_vectors).tolist()

    def plan_probes(query_vector: np.ndarray) -> list[tuple[int, list[int]]]:
        leaves_by_cell, n_candidates = {}, 0
        for n_visited, leaf in enumerate(tree.best_bins_first(query_vector)):
            if n_visited >= leaf_visits and n_candidates > k:
                break
            leaves_by_cell.setdefault(leaf_to_cell[leaf], []).append(leaf)
            n_candidates += leaf_sizes[leaf]
        return list(leaves_by_cell.items())

    def route_queries(columns: ColumnStream) -> ColumnStream:
        plan_type = pa.list_(
            pa.struct({"cell": pa.int64(), "leaves": pa.list_(pa.int32())})
        )
        return (
            pa.array(map(plan_probes, _to_normalized_matrix(c, dimension)), plan_type)
            for c in columns
        )

    def search(probes: pa.Table, candidates: pa.Table) -> pa.Table:
        return _search_leaves(probes, candidates.sort_by("leaf"), dimension, k)

    probe_plan = map_arrow_column(
        route_queries,
        col("embedding"),
        "array<struct<cell: bigint, leaves: array<int>>>",
    )
    routed_queries = store(
        _filter_nonzero_vectors(queries).withColumn("stops", probe_plan)
    )
    cell_lookup = array_literal(leaf_to_cell, "array<bigint>")
    cell_vectors = index.vectors.withColumn(
        "cell", get(cell_lookup, col("leaf").cast("int"))
    )
    probes = routed_queries.select("vec_id", "embedding", inline("stops"))
    return top_k(search_cells(probes, cell_vectors, search, block_vectors), k)


def search_with_min_recall(
    index: TreeIndex,
    queries: DataFrame,
    k: int,
    leaf_visits: int,
    min_recall: float = 0.9,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Run `nearest_neighbours`, increasing leaf visits until overall recall reaches `min_recall`.

    Recall is measured on the returned rows against a brute-force search. That search compares
    every query with every vector once, in bounded blocks, so it costs more than the approximate
    search itself.

    Returns:
        The columns of `nearest_neighbours`, the `leaf_visits` used and the `measured_recall`.
    """
    if not 0 <= min_recall <= 1:
        raise ValueError("Recall must be between 0 and 1")
    ground_truth = store(
        _find_exact_neighbours(
            index, _filter_nonzero_vectors(queries), k, block_vectors
        )
    )
    n_true = ground_truth.count()
    while True:
        matches = store(
            nearest_neighbours(index, queries, k, leaf_visits, block_vectors)
        )
        n_found = ground_truth.join(matches, ["query_id", "vec_id"], "semi").count()
        recall = n_found / n_true if n_true else 1.0
        if recall >= min_recall or leaf_visits >= index.tree.n_leaves:
            metrics = {"leaf_visits": lit(leaf_visits), "measured_recall": lit(recall)}
            return matches.withColumns(metrics)
        discard(matches)
        leaf_visits = min(
            max(leaf_visits, 1) * _SEARCH_GROWTH_FACTOR, index.tree.n_leaves
        )


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    return filter_valid_vectors(df, "double", lambda squared_norm: squared_norm > 0)


def _to_normalized_matrix(column: ArrowColumn, dimension: int) -> np.ndarray:
    """Return the vectors as an L2-normalized matrix, truncated to `dimension` columns.

    Extra components would only be multiplied by zeros, but they still count towards the norm.
    """
    matrix = to_matrix(
        column, max(pc.max(pc.list_value_length(column)).as_py() or 0, dimension)
    )
    truncated = matrix[:, :dimension]
    extra = matrix[:, dimension:]
    return (
        truncated
        / np.sqrt((truncated**2).sum(axis=1) + (extra**2).sum(axis=1))[:, None]
    )


def _find_ground_truth_leaves(
    index: TreeIndex, sample: pa.Table, k: int
) -> dict[int, list[int]]:
    """Map each query id to the leaves containing its exact `k` nearest neighbours."""
    dimension = index.dimension
    query_ids = sample["vec_id"].to_numpy()
    query_vectors = _to_normalized_matrix(sample["embedding"], dimension)

    def search_brute_force(batches: BatchStream) -> BatchStream:
        top_matches = TopKMatches(query_ids, k, float)
        for batch in batches:
            for start in range(0, len(batch), _BRUTE_FORCE_ROWS):
                chunk = batch.slice(start, _BRUTE_FORCE_ROWS)
                scores = inner_products(
                    query_vectors, _to_normalized_matrix(chunk["embedding"], dimension)
                )
                top_matches.offer(
                    np.arange(len(query_vectors)), chunk["vec_id"].to_numpy(), scores
                )
        yield from top_matches.to_table().to_batches()

    ground_truth = top_k(
        index.vectors.mapInArrow(search_brute_force, match_schema(index.vectors)), k
    )
    neighbour_leaves = join_lookup(
        index.vectors.select("vec_id", "leaf"), ground_truth, ["vec_id"]
    )
    return dict(
        neighbour_leaves.groupBy("query_id").agg(collect_list("leaf")).collect()
    )


def _find_exact_neighbours(
    index: TreeIndex, queries: DataFrame, k: int, block_vectors: int
) -> DataFrame:
    """Find each query's exact `k` nearest neighbours by brute force.

    All rows share one cell, so every block of queries is compared with all vectors.
    """
    dimension = index.dimension

    def search_brute_force(probes: pa.Table, candidates: pa.Table) -> pa.Table:
        query_vectors = _to_normalized_matrix(probes["embedding"], dimension)
        top_matches = TopKMatches(probes["vec_id"].to_numpy(), k, float)
        for chunk in candidates.to_batches(_BRUTE_FORCE_ROWS):
            scores = inner_products(
                query_vectors, _to_normalized_matrix(chunk["embedding"], dimension)
            )
            top_matches.offer(
                np.arange(len(query_vectors)), chunk["vec_id"].to_numpy(), scores
            )
        return top_matches.to_table()

    cell = lit(0).alias("cell")
    inputs = (df.select("vec_id", "embedding", cell) for df in (queries, index.vectors))
    return top_k(search_cells(*inputs, search_brute_force, block_vectors), k)


def _search_leaves(
    probes: pa.Table, candidates: pa.Table, dimension: int, k: int
) -> pa.Table:
    """Score each probe against the `candidates` in its leaves. These must be sorted by leaf."""
    query_vectors, vectors = (
        _to_normalized_matrix(table["embedding"], dimension)
        for table in (probes, candidates)
    )
    ids = candidates["vec_id"].to_numpy()
    leaves = candidates["leaf"].to_numpy()
    visits = Ragged.of_lists(probes["leaves"])
    leaf_order = visits.values.argsort()
    probed_leaves = visits.values[leaf_order]
    probe_rows = visits.rows()[leaf_order]
    top_matches = TopKMatches(probes["vec_id"].to_numpy(), k, float)
    for start, end in pairwise(run_offsets(leaves)):
        rows = probe_rows[
            slice(*probed_leaves.searchsorted([leaves[start], leaves[start] + 1]))
        ]
        if len(rows):
            top_matches.offer(
                rows,
                ids[start:end],
                inner_products(query_vectors[rows], vectors[start:end]),
            )
    return top_matches.to_table()
