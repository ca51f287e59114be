"""TF-IDF vectors of word shingles, with exact document frequencies over a whole corpus.

Most shingles occur in only one document, so they never contribute to the overlap between two
documents. Each vector lists its shared shingles and stores only the total weight of these *private*
ones. Similarities are unchanged, and no text has to be reread or shuffled after counting.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, desc, explode

from fullyear.llm import postings
from fullyear.llm.hashing import mix
from fullyear.llm.ragged import (
    Ragged,
    rechunk_batches,
    list_offsets,
    concat_ranges,
    release_arrow_memory,
    run_offsets,
)
from fullyear.llm.tables import BatchStream
from fullyear.session import GROUP_ROWS
from fullyear.workspace import store


class Weighting(NamedTuple):
    """Column names for a vector's shared shingle weights, private weight and total weight."""

    weights: str
    private: str
    total: str


BY_PRESENCE = Weighting("ones", "n_private", "n_distinct")
BY_TF_IDF = Weighting("weights", "private", "total")
WEIGHTINGS = (BY_PRESENCE, BY_TF_IDF)
VECTOR_SCHEMA = (
    "doc_id bigint, shingles array<bigint>, weights array<double>, private double, total double, "
    "ones array<float>, n_private double, n_distinct double"
)

_TEXT_BYTES_PER_SHARD = 8 << 20
# A shingle is identified by its shard and this many hash bits. Shard size is bounded, so the
# collision rate stays at about one shingle in a million regardless of corpus size.
_HASH_BITS = 40
# The bits above the hash tag the key type: a hash, a hot shingle index, or a text length.
_ORDINARY, _HOT, _LENGTH = range(3)
# Any shingle ranked beyond this limit accounts for less than a millionth of all occurrences.
_MAX_HOT_SHINGLES = 1 << 20
_EXPECTED_SIGHTINGS, _LEAST_SIGHTINGS = 16, 4
_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("kind", "i1"),
        ("count", "<i4"),
        ("frequency", "<u4"),
        ("value", "<i8"),
    ]
)


def shingle_hashes(texts: pa.Array, width: int) -> Ragged:
    """Compute a 64-bit hash for each shingle of `width` lowercased, whitespace-delimited words.

    A text with fewer than `width` words, including an empty one, produces a single shingle.
    """
    word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    words = word_lists.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)

    offsets = list_offsets(word_lists)
    n_words = np.diff(offsets)
    starts = offsets[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words) + width * len(texts), np.uint64)
    padded[concat_ranges(starts, n_words)] = word_hashes[words.indices.to_numpy()]
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for position, multiplier in enumerate(mix(np.arange(1, width + 1)) | 1):
        window_hashes += padded[position : position + len(window_hashes)] * multiplier
    n_shingles = (n_words - width + 1).clip(1)
    return Ragged.of_lengths(
        mix(window_hashes[concat_ranges(starts, n_shingles)]), n_shingles
    )


def tf_idf_vectors(
    texts: DataFrame, n_texts: int, n_bytes: int, width: int
) -> DataFrame:
    """Compute a TF-IDF vector per row. Requires a unique, non-null `doc_id` and a non-null `text`.

    A shingle's weight is `count * (1 + ln((1 + n_texts) / (1 + document frequency)))`. Its
    occurrences are shuffled to one shard for counting, unless a sample suggests that they exceed
    `spark.fullyear.groupRows`. To avoid skew, such hot shingles stay distributed and use two-stage
    aggregation. Counts are exact in both cases.

    Returns:
        `doc_id`, the shared `shingles` with their `weights`, and the `private` and `total` weight.
        `ones`, `n_private` and `n_distinct` are the equivalents with weight 1 per distinct shingle.
    """
    broadcast = texts.sparkSession.sparkContext.broadcast
    n_shards = max(math.ceil(n_bytes / _TEXT_BYTES_PER_SHARD), 1)
    hot_hashes = _find_hot_shingles(texts, width)
    router = _ShardRouter(width, n_shards, broadcast(hot_hashes))
    entries = store(
        texts.mapInArrow(router.messages, postings.MESSAGE_SCHEMA)
        .groupBy("shard")
        .applyInArrow(lambda messages: router.replies(messages), postings.REPLY_SCHEMA)
    )
    hot_doc_freqs = broadcast(_count_hot_frequencies(entries, len(hot_hashes)))

    def build_vectors(replies: pa.Table) -> pa.Table:
        records = Ragged.of_bytes(replies["entries"], _ENTRY_DTYPE).values
        records = records.take(np.lexsort((records["value"], records["doc_id"])))
        return _vectors(
            Ragged(records, run_offsets(records["doc_id"])),
            hot_doc_freqs.value,
            n_texts,
        )

    return entries.groupBy("shard").applyInArrow(build_vectors, VECTOR_SCHEMA)


def _find_hot_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """Return the sorted hashes of shingles that may be too frequent for a single task."""

    def hash_batches(batches: BatchStream) -> BatchStream:
        for block in rechunk_batches(batches):
            hashes = shingle_hashes(block["text"], width)
            signed_hashes = Ragged(hashes.values.view(np.int64), hashes.offsets)
            yield pa.record_batch({"hashes": signed_hashes.to_lists()})

    fraction = min(_EXPECTED_SIGHTINGS / GROUP_ROWS.of(texts.sparkSession), 1.0)
    hot_shingles = (
        texts.sample(fraction, seed=0)
        .mapInArrow(hash_batches, "hashes array<bigint>")
        .select(explode(array_distinct("hashes")).alias("hash"))
        .groupBy("hash")
        .count()
        .where(col("count") >= _LEAST_SIGHTINGS)
        .orderBy(desc("count"), "hash")
        .limit(_MAX_HOT_SHINGLES)
    )
    return np.sort(hot_shingles.toArrow()["hash"].to_numpy().view(np.uint64))


@dataclass(frozen=True)
class _ShardRouter:
    """Routes occurrences to the shingle's shard, and their counts back to the document's shard."""

    width: int
    n_shards: int
    hot: Broadcast

    def messages(self, batches: BatchStream) -> BatchStream:
        """Emit postings, routing hot shingles and text lengths directly to the document's shard."""
        hot_hashes = self.hot.value
        for block in rechunk_batches(batches):
            doc_ids = block["doc_id"].to_numpy()
            hashes = shingle_hashes(block["text"], self.width).ending_in(0)
            rows = hashes.rows()
            keys = (hashes.values >> 64 - _HASH_BITS).view(np.int64)
            if len(hot_hashes):
                hot_ids = hot_hashes.searchsorted(hashes.values).clip(
                    max=len(hot_hashes) - 1
                )
                keys = np.where(
                    hot_hashes[hot_ids] == hashes.values,
                    _HOT << _HASH_BITS | hot_ids,
                    keys,
                )
            keys[hashes.offsets[1:] - 1] = _LENGTH << _HASH_BITS | hashes.lengths - 1
            shard_keys = np.where(
                keys >> _HASH_BITS == _ORDINARY, hashes.values, mix(doc_ids)[rows]
            )
            yield postings.pack(doc_ids, rows, keys, shard_keys % self.n_shards)

    def replies(self, messages: pa.Table) -> pa.Table:
        """Count one shard's postings and route the results to each document's shard."""
        release_arrow_memory()
        entries = _count_shard(messages)
        return pa.table(
            postings.pack_replies(entries, mix(entries["doc_id"]) % self.n_shards)
        )


def _count_shard(messages: pa.Table) -> np.ndarray:
    """Return one entry per key and document, skipping shingles that occur only once."""
    shard = messages["shard"][0].as_py()
    keys, slots, doc_ids = postings.unpack_postings(messages)
    keys, slots, counts = _count_distinct_pairs(keys, slots)
    key_ids = _dense_ranks(keys)
    doc_freqs = np.bincount(key_ids)
    is_repeated = (doc_freqs > 1)[key_ids] | (counts > 1)
    keep_indices = np.flatnonzero(is_repeated | (keys >> _HASH_BITS != _ORDINARY))
    key_ids = key_ids[keep_indices].astype(np.int64)

    entries = np.empty(len(keep_indices), _ENTRY_DTYPE)
    entries["kind"], values = np.divmod(keys[keep_indices], 1 << _HASH_BITS)
    entries["value"] = np.where(
        entries["kind"] == _ORDINARY, shard << 32 | key_ids, values
    )
    entries["count"], entries["frequency"] = counts[keep_indices], doc_freqs[key_ids]
    entries["doc_id"] = doc_ids[slots[keep_indices]]
    return entries


def _count_distinct_pairs(
    keys: np.ndarray, slots: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct `(key, slot)` pairs and their counts. Duplicates must be adjacent."""
    offsets = run_offsets(keys, slots)
    slots = slots[offsets[:-1]].astype(np.int32)
    counts = np.diff(offsets).astype(np.int32)
    return keys[offsets[:-1]], slots, counts


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Compute the same inverse indices as `np.unique`, with fewer copies of the keys."""
    order = keys.argsort()
    sorted_keys = keys[order]
    ranks = np.zeros(len(keys), np.int32)
    ranks[order[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1], dtype=np.int32)
    return ranks


def _count_hot_frequencies(entries: DataFrame, n_hot: int) -> np.ndarray:
    def count_per_batch(batches: BatchStream) -> BatchStream:
        for batch in batches:
            records = Ragged.of_bytes(batch["entries"], _ENTRY_DTYPE).values
            value_counts = np.unique_counts(records["value"][records["kind"] == _HOT])
            yield pa.record_batch(list(value_counts), ["number", "n"])

    doc_freqs = np.zeros(n_hot, np.int64)
    if n_hot:
        partial_counts = entries.select("entries").mapInArrow(
            count_per_batch, "number bigint, n bigint"
        )
        hot_ids, totals = partial_counts.groupBy("number").sum("n").toArrow().columns
        doc_freqs[hot_ids.to_numpy()] = totals.to_numpy()
    return doc_freqs


def _vectors(entries: Ragged, hot_doc_freqs: np.ndarray, n_texts: int) -> pa.Table:
    def idf(doc_freq: np.ndarray | int) -> np.ndarray:
        return 1 + np.log((1 + n_texts) / (1 + doc_freq))

    records = entries.values
    record_rows = entries.rows()
    is_length = records["kind"] == _LENGTH
    is_shared = ~is_length & ((records["kind"] == _HOT) | (records["frequency"] > 1))
    n_shingles = records["value"][is_length]
    shared = records[is_shared]
    shared_rows = record_rows[is_shared]
    n_shared = np.bincount(shared_rows, minlength=len(entries))
    n_distinct = n_shingles - np.bincount(record_rows, records["count"] - 1)
    is_hot = shared["kind"] == _HOT
    doc_freqs = shared["frequency"].astype(np.int64)
    doc_freqs[is_hot] = hot_doc_freqs[shared["value"][is_hot]]
    weights = Ragged.of_lengths(shared["count"] * idf(doc_freqs), n_shared)
    shingles = Ragged(
        np.where(is_hot, ~shared["value"], shared["value"]), weights.offsets
    )
    private_weight = (
        n_shingles - np.bincount(shared_rows, shared["count"], len(entries))
    ) * idf(1)
    return pa.table(
        {
            "doc_id": entries.values["doc_id"][entries.starts],
            "shingles": shingles.to_lists(),
            "weights": weights.to_lists(),
            "private": private_weight,
            "total": private_weight
            + np.bincount(shared_rows, weights.values, len(entries)),
            "ones": Ragged(
                np.ones(len(shared), np.float32), weights.offsets
            ).to_lists(),
            "n_private": n_distinct - n_shared,
            "n_distinct": n_distinct,
        }
    )
