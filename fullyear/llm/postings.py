"""Compact posting-list encoding for shuffling every n-gram occurrence in a corpus.

One row per occurrence would be several times the size of the text. Instead, each block of documents
sends one *message* per shard, containing the relevant document ids and their sorted
`(key, document)` pairs as delta-encoded varints, as in an inverted index. Messages are
self-contained, so a retried task can safely use different block boundaries. With very many shards,
messages become small and the cost approaches that of one row per occurrence.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fullyear.llm.ragged import BLOCK_ROWS, Ragged, lengths_to_offsets, run_offsets

MESSAGE_SCHEMA = "shard int, documents array<bigint>, postings binary"
REPLY_SCHEMA = "shard int, entries binary"

_SLOT_BITS = (BLOCK_ROWS - 1).bit_length()
KEY_BITS = 63 - _SLOT_BITS
_NUMBERS_PER_BATCH = 1 << 16


class Postings(NamedTuple):
    """Decoded postings: `keys[i]` occurs in `documents[slots[i]]`. Duplicate pairs are adjacent."""

    keys: np.ndarray
    slots: np.ndarray
    documents: np.ndarray


def pack(
    documents: np.ndarray, rows: np.ndarray, keys: np.ndarray, shards: np.ndarray
) -> pa.RecordBatch:
    """Encode a block's postings as one message per destination shard.

    `keys[i]` occurs in `documents[rows[i]]` and is routed to `shards[i]`. `rows` must be sorted in
    ascending order, and keys must fit in `KEY_BITS` bits.
    """
    target_shards, shard_docs, deltas = _partition_by_shard(
        documents, rows, keys, shards
    )
    return pa.record_batch(
        {
            "shard": target_shards.astype(np.int32),
            "documents": shard_docs.to_lists(),
            "postings": _to_varints(deltas.values).joined(deltas.offsets).to_binary(),
        }
    )


def _partition_by_shard(
    documents: np.ndarray, rows: np.ndarray, keys: np.ndarray, shards: np.ndarray
) -> tuple[np.ndarray, Ragged, Ragged]:
    """Return the destination shards, with the document ids and delta-encoded pairs for each."""
    shards = shards.astype(np.min_scalar_type(shards.max(initial=0)))
    shard_order = shards.argsort(kind="stable")
    shards = shards[shard_order]
    rows = rows[shard_order]
    shard_offsets = run_offsets(shards)
    doc_offsets = run_offsets(shards, rows)
    shard_docs = Ragged(
        documents[rows[doc_offsets[:-1]]], doc_offsets.searchsorted(shard_offsets)
    )
    slots = np.arange(len(shard_docs.values)) - np.repeat(
        shard_docs.starts, shard_docs.lengths
    )

    pairs = keys[shard_order] << _SLOT_BITS | np.repeat(slots, np.diff(doc_offsets))
    for start, end in pairwise(shard_offsets.tolist()):
        pairs[start:end].sort()
    deltas = np.empty_like(pairs)
    np.subtract(pairs[1:], pairs[:-1], out=deltas[1:])
    deltas[shard_offsets[:-1]] = pairs[shard_offsets[:-1]]
    return shards[shard_offsets[:-1]], shard_docs, Ragged(deltas, shard_offsets)


def unpack_postings(messages: pa.RecordBatch | pa.Table) -> Postings:
    """Decode all postings in the given messages."""
    doc_ids = Ragged.of_lists(messages["documents"])
    encoded = Ragged.of_bytes(messages["postings"])
    deltas = _from_varints(encoded)
    prefix_sums = lengths_to_offsets(deltas.values)
    pairs = prefix_sums[1:] - np.repeat(prefix_sums[deltas.starts], deltas.lengths)
    slots = (pairs & (1 << _SLOT_BITS) - 1) + np.repeat(doc_ids.starts, deltas.lengths)
    return Postings(pairs >> _SLOT_BITS, slots, doc_ids.values)


def pack_replies(records: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
    """Serialize numpy records into one `REPLY_SCHEMA` row per destination shard."""
    order = shards.argsort(kind="stable")
    shard_records = Ragged(records.take(order), run_offsets(shards[order]))
    target_shards = shards[order[shard_records.starts]].astype(np.int32)
    return pa.record_batch(
        {"shard": target_shards, "entries": shard_records.to_binary()}
    )


def _to_varints(values: np.ndarray) -> Ragged:
    """Encode integers as LEB128 varints: 7 bits per byte, lowest first, plus a continuation bit."""
    lengths = np.ones(len(values), np.uint8)
    for n_bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= 1 << n_bits
    offsets = lengths_to_offsets(lengths)
    encoded = np.empty(offsets[-1], np.uint8)
    for start in range(0, len(values), _NUMBERS_PER_BATCH):
        batch_slice = slice(start, start + _NUMBERS_PER_BATCH)
        positions = offsets[:-1][batch_slice]
        remaining = values[batch_slice]
        while len(positions):
            encoded[positions] = remaining.astype(np.uint8) | 128
            pending = np.flatnonzero(remaining >= 128)
            positions = positions[pending] + 1
            remaining = remaining[pending] >> 7
    encoded[offsets[1:] - 1] &= 127
    return Ragged(encoded, offsets)


def _from_varints(encoded: Ragged) -> Ragged:
    ends = np.flatnonzero(encoded.values < 128)
    values = encoded.values[ends].astype(np.int64)
    lengths = np.diff(ends, prepend=-1)
    for n_read in range(1, lengths.max(initial=0)):
        pending = np.flatnonzero(lengths > n_read)
        values[pending] = (
            values[pending] << 7 | encoded.values[ends[pending] - n_read] & 127
        )
    return Ragged(values, ends.searchsorted(encoded.offsets))
