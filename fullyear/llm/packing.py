"""Pack documents into training sequences using best-fit decreasing bin packing.

Unlike concatenate-and-split, this never splits a document that fits in one sequence; see Ding et
al., "Fewer Truncations Improve Language Modeling" (2024).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    flatten,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from fullyear.llm.ragged import Ragged, concat_ranges
from fullyear.llm.tables import (
    BatchStream,
    ColumnStream,
    map_arrow_column,
    text_or_empty,
    row_struct,
)
from fullyear.llm.tokenizing import LibraryEncoder, ids_column, ids_type, read_tokenizer
from fullyear.workspace import store

_SEQUENCES_PER_GROUP = 1 << 36


def chunk_documents(
    documents: DataFrame,
    capacity: int,
    eos_id: int,
    tokenizer: str | None = None,
    packed: bool = False,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split it into chunks of at most `capacity` tokens.

    When a document is split, the first chunk holds the remainder and all later chunks are full. A
    null or empty text yields one chunk containing only the EOS token. Every row is treated as a
    document, including duplicates and rows with a null id. Other columns are ignored, and empty
    input produces no chunks.

    Returns:
        `doc_id`, `piece` (zero-based chunk index), `start` (token offset within the document),
        `length` and `token_ids`.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer)
    )

    def tokenize_and_chunk(batches: BatchStream) -> BatchStream:
        encoder = LibraryEncoder(tokenizer_bc.value)
        for batch in batches:
            for block, ids in encoder.encode(batch["text"]):
                yield _chunk_token_ids(
                    batch["doc_id"][block], ids.ending_in(eos_id), capacity, packed
                )

    schema = f"doc_id bigint, piece int, start bigint, length bigint, token_ids {ids_type(packed)}"
    texts = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(tokenize_and_chunk, schema)


def pack_chunks(
    chunks: DataFrame, capacity: int, pieces_per_group: int = 100_000
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset`, leaving no gaps between chunks.

    The input must have `doc_id`, `piece` and `length`. Chunks are hash-partitioned into groups of
    about `pieces_per_group`, so groups have similar length distributions, and each group is packed
    independently. Within a group, chunks are processed longest first, with ties broken by `doc_id`
    and `piece`. Each goes into the open sequence with the least remaining capacity that fits it.
    Tasks stream their chunks and keep only the open sequences in memory.

    All columns are preserved, except that existing `sequence_id` and `offset` columns are replaced.
    Duplicate rows are placed separately. A chunk whose length is null or outside 1 to `capacity`
    gets nulls. Empty input produces empty output.
    """
    chunks = store(chunks.drop("sequence_id", "offset"))
    n_groups = max(math.ceil(chunks.count() / pieces_per_group), 1)

    def assign_sequences(columns: ColumnStream) -> ColumnStream:
        current_group, sequences = None, None
        for column in columns:
            placements = []
            for group, length in zip(
                *(field.to_pylist() for field in column.flatten())
            ):
                if group != current_group:
                    sequences = OpenSequences(capacity, group * _SEQUENCES_PER_GROUP)
                    current_group = group
                placements.append(
                    sequences.place(length) if 0 < (length or 0) <= capacity else None
                )
            yield pa.array(
                placements, pa.struct({"sequence_id": pa.int64(), "offset": pa.int64()})
            )

    # The stored row index is stable across task retries and distinguishes duplicate rows.
    row_index = chunks.metadataColumn("_metadata")["row_index"]
    group_id = pmod(xxhash64("doc_id", "piece", row_index), n_groups).cast("int")
    placement = map_arrow_column(
        assign_sequences,
        struct("group", "row.length"),
        "sequence_id bigint, offset bigint",
    )
    return (
        chunks.select(group_id.alias("group"), row_struct(chunks).alias("row"))
        .repartitionById(n_groups, "group")
        .sortWithinPartitions("group", desc("row.length"), "row.doc_id", "row.piece")
        .select("row", placement.alias("spot"))
        .select("row.*", "spot.*")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per sequence. `token_ids` must be an array column.

    Returns:
        `sequence_id`, `token_ids`, and the `doc_ids` and `offsets` of the sequence's chunks, which
        a training job uses to build its attention mask.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            flatten("pieces.token_ids").alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _chunk_token_ids(
    doc_ids: pa.Array, ids: Ragged, capacity: int, packed: bool
) -> pa.RecordBatch:
    n_chunks = -(-ids.lengths // capacity)
    row_index = np.repeat(np.arange(len(ids)), n_chunks)
    chunk_index = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    start = (
        ids.lengths[row_index] - (n_chunks[row_index] - chunk_index) * capacity
    ).clip(0)
    chunks = Ragged(
        ids.values, np.append(ids.starts[row_index] + start, len(ids.values))
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_index),
            "piece": chunk_index.astype(np.int32),
            "start": start,
            "length": chunks.lengths,
            "token_ids": ids_column(chunks, packed),
        }
    )


class OpenSequences:
    """Partially filled sequences, indexed by a segment tree over their remaining capacity.

    Leaf `r` holds `r` if some sequence has exactly that capacity remaining, and 0 otherwise. Each
    internal node holds the maximum of its children, so a single descent finds the best fit.
    """

    def __init__(self, capacity: int, first_id: int = 0):
        self._capacity = capacity
        self._next_id = first_id
        self._n_leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._n_leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Add a chunk to the best-fit sequence or a new one; return the sequence id and offset."""
        if self._tree[1] >= length:
            remaining = self._tightest(length)
            sequence_id = self._with_room[remaining].pop()
            self._refresh(remaining)
        else:
            remaining = self._capacity
            sequence_id = self._next_id
            self._next_id += 1
        if remaining > length:
            self._with_room[remaining - length].append(sequence_id)
            self._refresh(remaining - length)
        return sequence_id, self._capacity - remaining

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._n_leaves

    def _refresh(self, remaining: int) -> None:
        tree = self._tree
        node = self._n_leaves + remaining
        node_max = remaining if self._with_room[remaining] else 0
        while node and tree[node] != node_max:
            tree[node] = node_max
            node, node_max = node >> 1, max(node_max, tree[node ^ 1])
