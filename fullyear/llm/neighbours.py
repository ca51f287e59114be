"""Shared vector search utilities: input validation, bounded-size blocks and top-k selection.

Vector tables have an integer `vec_id` and an array `embedding`. A row is excluded if its id or
embedding is null, or if any component is null or non-finite. Rows are deduplicated by id, keeping
the embedding that sorts first. Shorter vectors are treated as zero-padded. Other columns are
ignored. A query never matches the vector with its own id, and ties go to the smaller id.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from fullyear.llm.ragged import ArrowColumn, Ragged
from fullyear.llm.tables import deduplicate_by_key
from fullyear.operators.joins import join_lookup
from fullyear.workspace import materialize, store

# Target number of vectors per block. A task compares a block with about a quarter as many queries.
BLOCK_VECTORS = 8192


def filter_valid_vectors(
    df: DataFrame, component_type: str, is_valid_norm: Callable[[Column], Column]
) -> DataFrame:
    """Store and return the valid vectors whose squared norm satisfies `is_valid_norm`."""
    vectors = df.select(
        col("vec_id").cast("bigint"), col("embedding").cast(f"array<{component_type}>")
    )
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_vectors = vectors.where(
        (squared_norm < math.inf) & is_valid_norm(squared_norm)
    )
    return store(deduplicate_by_key(valid_vectors, "vec_id", col("embedding")))


def get_vectors_shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension."""
    n_vectors, dimension = vectors.agg(count("*"), F.max(F.size("embedding"))).first()
    return n_vectors, dimension or 0


def collect_vector_sample(
    vectors: DataFrame, n_vectors: int, max_samples: int
) -> pa.Table:
    """Collect the vectors with the smallest id hashes, independent of partitioning."""
    sample_key = pmod(xxhash64("vec_id"), 1 << 53) / (1 << 53)
    candidates = vectors.where(sample_key * n_vectors < 2 * max_samples + 100)
    return candidates.orderBy(sample_key, "vec_id").limit(max_samples).toArrow()


def to_matrix(column: ArrowColumn, dimension: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded or truncated to `dimension`."""
    vectors = Ragged.of_lists(column)
    width = max(vectors.lengths.max(initial=0), dimension)
    matrix = np.zeros((len(vectors), width), vectors.values.dtype)
    matrix[np.arange(width) < vectors.lengths[:, None]] = vectors.values
    return matrix[:, :dimension]


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise row inner products. Equal pairs give equal values regardless of position."""
    if left.dtype.kind == "i":
        max_magnitudes = [
            float(np.abs(matrix).max(initial=0)) for matrix in (left, right)
        ]
        if math.prod(max_magnitudes) * left.shape[1] < 2**53:
            return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return np.einsum("qd,nd->qn", left, right)


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


class TopKMatches:
    """Accumulator of the running top-k matches for each query in a block."""

    def __init__(self, query_ids: np.ndarray, k: int, dtype: np.typing.DTypeLike):
        self.k = k
        self._query_ids = query_ids
        self._none = np.iinfo(dtype).min if np.dtype(dtype).kind == "i" else -np.inf
        self._ids = np.zeros((len(query_ids), k), np.int64)
        self._scores = np.full((len(query_ids), k), self._none, dtype)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidate `ids` into the top k, given one row of `scores` per query index."""
        id_order = ids.argsort()
        ids = ids[id_order]
        scores = scores.take(id_order, axis=1)
        rows = np.arange(len(query_indices))
        scores[self._query_ids[query_indices, None] == ids] = self._none
        all_ids = [self._ids[query_indices]]
        all_scores = [self._scores[query_indices]]
        for _ in range(min(self.k, len(ids))):
            best = scores.argmax(axis=1)
            all_ids.append(ids[best])
            all_scores.append(scores[rows, best])
            scores[rows, best] = self._none
        ids = np.column_stack(all_ids)
        scores = np.column_stack(all_scores)
        top_indices = np.lexsort((~ids, scores))[:, : -self.k - 1 : -1]
        self._ids[query_indices] = np.take_along_axis(ids, top_indices, axis=1)
        self._scores[query_indices] = np.take_along_axis(scores, top_indices, axis=1)

    def kth_scores(self, query_indices: np.ndarray) -> np.ndarray:
        """Return each query's k-th best score, or a minimum sentinel if it has fewer matches."""
        return self._scores[query_indices, -1]

    def to_table(self) -> pa.Table:
        rows, ranks = np.nonzero(self._scores != self._none)
        columns = [
            self._query_ids[rows],
            self._ids[rows, ranks],
            self._scores[rows, ranks],
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])


def match_schema(vectors: DataFrame) -> str:
    score_type = vectors.schema["embedding"].dataType.elementType.simpleString()
    return f"query_id bigint, vec_id bigint, score {score_type}"


def search_cells(
    probes: DataFrame,
    vectors: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    block_size: int,
) -> DataFrame:
    """Find the matches within each `cell` by calling `search` on its probes and vectors.

    To handle skew, both sides of a large cell are hash-partitioned by id into blocks, with one call
    per block pair. This bounds the input to each call even if a third of all vectors are identical.
    """

    def count_blocks(df: DataFrame, size: int, block_col: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(count("*") / size).alias(f"n_{block_col}"))

    probe_block_counts = count_blocks(probes, max(block_size // 4, 1), "probe_block")
    block_counts = materialize(
        probe_block_counts.join(
            count_blocks(vectors, block_size, "vector_block"), "cell"
        )
    )

    def group_by_block_pair(df: DataFrame, block_col: str, other_block_col: str):
        return (
            join_lookup(df, block_counts, ["cell"])
            .withColumn(block_col, pmod(xxhash64("vec_id"), f"n_{block_col}"))
            .withColumn(
                other_block_col,
                explode(sequence(lit(0), col(f"n_{other_block_col}") - 1)),
            )
            .drop(f"n_{block_col}", f"n_{other_block_col}")
            .groupBy("cell", "probe_block", "vector_block")
        )

    def search_blocks(probe_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        if len(probe_block) and len(vector_block):
            return search(probe_block, vector_block)
        score_type = vector_block.schema.field("embedding").type.value_type
        return TopKMatches(
            np.empty(0, np.int64), 1, score_type.to_pandas_dtype()
        ).to_table()

    block_pairs = group_by_block_pair(probes, "probe_block", "vector_block").cogroup(
        group_by_block_pair(vectors, "vector_block", "probe_block")
    )
    return block_pairs.applyInArrow(search_blocks, match_schema(vectors))


def top_k(matches: DataFrame, k: int) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `vec_id` and `score` for each query's top k matches."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = matches.withColumn("rank", row_number().over(rank_window))
    return ranked.where(col("rank") <= k).select("query_id", "rank", "vec_id", "score")
