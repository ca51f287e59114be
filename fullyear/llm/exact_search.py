"""Exact maximum inner product search using dual cover trees.

The top level of the data's cover tree partitions it into cells, which Spark distributes. A query
first probes the cell with the highest-scoring centre, then only the cells whose upper bound is at
least the k-th score found there. Within a cell, tasks build and traverse the lower levels.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, struct
from pyspark.sql.types import IntegralType

from fullyear.llm.cover_tree import DualTreeSearch, build_greedy_net, score_margin
from fullyear.llm.neighbours import (
    BLOCK_VECTORS,
    TopKMatches,
    match_schema,
    to_matrix,
    nearest_centres,
    collect_vector_sample,
    search_cells,
    get_vectors_shape,
    top_k,
    filter_valid_vectors,
)
from fullyear.llm.ragged import Ragged
from fullyear.llm.tables import ColumnStream, map_arrow_column
from fullyear.workspace import store

_MAX_CELLS = 1024
_SAMPLE_PER_CELL = 16


def exact_top_k(
    queries: DataFrame, vectors: DataFrame, k: int, block_vectors: int = BLOCK_VECTORS
) -> DataFrame:
    """Return each query's `k` largest inner products, or all if there are fewer candidates.

    Integer vectors get exact integer scores and are excluded if their squared norm overflows 64
    bits. Zero vectors are included. See `fullyear.llm.neighbours` for the handling of nulls,
    duplicates and ties. The result is empty if either input is empty.

    Returns:
        `query_id`, `rank` (1-based), `vec_id` and `score`.
    """
    input_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    is_integer = all(
        isinstance(element_type, IntegralType) for element_type in input_types
    )
    element_type, max_squared_norm = (
        ("bigint", 2.0**63 * (1 - 1e-9)) if is_integer else ("double", math.inf)
    )
    queries, vectors = (
        filter_valid_vectors(
            df, element_type, lambda squared_norm: squared_norm < max_squared_norm
        )
        for df in (queries, vectors)
    )
    n_vectors, dimension = get_vectors_shape(vectors)
    if not n_vectors:
        return top_k(vectors.sparkSession.createDataFrame([], match_schema(vectors)), k)

    def search(probes: pa.Table, candidates: pa.Table) -> pa.Table:
        matrices = [
            to_matrix(table["embedding"], dimension) for table in (probes, candidates)
        ]
        top_matches = TopKMatches(probes["vec_id"].to_numpy(), k, matrices[0].dtype)
        ids = candidates["vec_id"].to_numpy()
        lower_bounds = probes["floor"].to_numpy()
        DualTreeSearch(*matrices, ids, top_matches, lower_bounds).run()
        return top_matches.to_table()

    assigned_df, cells = _partition_into_cells(
        vectors, n_vectors, dimension, block_vectors
    )
    queries = store(queries.select("*", cells.most_promising().alias("first_cell")))
    initial_probes = queries.withColumns(
        {"cell": col("first_cell"), "floor": lit(-math.inf)}
    )
    initial_matches = store(
        top_k(search_cells(initial_probes, assigned_df, search, block_vectors), k)
    )

    lower_bounds = initial_matches.where(col("rank") == k).select(
        col("query_id").alias("vec_id"), col("score").cast("double").alias("floor")
    )
    bounded_queries = queries.join(lower_bounds, "vec_id", "left").fillna(
        {"floor": -math.inf}
    )
    remaining_probes = (
        store(bounded_queries.withColumn("cell", cells.within_reach()))
        .withColumn("cell", explode("cell"))
        .where(col("cell") != col("first_cell"))
    )
    remaining_matches = search_cells(
        remaining_probes, assigned_df, search, block_vectors
    )
    return top_k(remaining_matches.unionByName(initial_matches.drop("rank")), k)


@dataclass(frozen=True)
class _Cells:
    """The covering balls at the top level of the cover tree."""

    centres: np.ndarray
    radii: np.ndarray

    def most_promising(self) -> Column:
        def select_best_cell(columns: ColumnStream) -> ColumnStream:
            for column in columns:
                centre_scores = (
                    to_matrix(column, self.centres.shape[1]) @ self.centres.T
                )
                yield pa.array(centre_scores.argmax(axis=1))

        return map_arrow_column(select_best_cell, col("embedding"), "bigint")

    def within_reach(self) -> Column:
        """Return the cells whose score upper bound is at least the query's `floor`."""

        def select_candidate_cells(columns: ColumnStream) -> ColumnStream:
            centre_norms = np.linalg.norm(self.centres, axis=1)
            for embeddings, lower_bounds in (column.flatten() for column in columns):
                points = to_matrix(embeddings, self.centres.shape[1]).astype(float)
                query_norms = np.linalg.norm(points, axis=1, keepdims=True)
                margins = score_margin(query_norms, 0, centre_norms, self.radii)
                is_candidate = (
                    points @ self.centres.T + margins
                    >= lower_bounds.to_numpy()[:, None]
                )
                yield Ragged.of_lengths(
                    is_candidate.nonzero()[1], is_candidate.sum(axis=1)
                ).to_lists()

        return map_arrow_column(
            select_candidate_cells, struct("embedding", "floor"), "array<bigint>"
        )


def _partition_into_cells(
    vectors: DataFrame, n_vectors: int, dimension: int, block_vectors: int
) -> tuple[DataFrame, _Cells]:
    """Assign each vector to a `cell`. Centres come from a sample, radii from all vectors."""
    n_cells = min(math.ceil(n_vectors / block_vectors), _MAX_CELLS)
    sample = collect_vector_sample(vectors, n_vectors, n_cells * _SAMPLE_PER_CELL)
    candidates = to_matrix(sample["embedding"], dimension).astype(float)
    centres = candidates[build_greedy_net(candidates, 0, 0, n_cells)[0]]

    def assign_cells(columns: ColumnStream) -> ColumnStream:
        for points in (
            to_matrix(column, dimension).astype(float) for column in columns
        ):
            cells = nearest_centres(points, centres)
            distances = np.linalg.norm(points - centres[cells], axis=1)
            yield pa.StructArray.from_arrays([cells, distances], ["cell", "distance"])

    assignment = map_arrow_column(
        assign_cells, col("embedding"), "cell bigint, distance double"
    )
    assigned_df = store(
        vectors.select("*", assignment.alias("spot")).select(
            "vec_id", "embedding", "spot.*"
        )
    )
    radii = np.zeros(len(centres))
    for cell, radius in assigned_df.groupBy("cell").max("distance").collect():
        radii[cell] = radius
    return assigned_df.drop("distance"), _Cells(centres, radii)
