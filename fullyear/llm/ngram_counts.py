"""Exact n-gram counts, computed one order at a time in evenly sized shards.

N-grams are hash-partitioned into shards. Each has two *links* to the next lower order: its suffix,
which drops the oldest token, and its context, which drops the newest. Each shard pre-aggregates its
contributions per link before the shuffle. As a result, the shard that owns an n-gram receives at
most one record for it from each other shard, no matter how many words precede or follow it.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fullyear.llm import postings
from fullyear.llm.ngrams import ngrams, suffix_hashes
from fullyear.llm.ragged import Ragged, rechunk_batches, run_offsets
from fullyear.llm.shard_tables import (
    ShardTable,
    decompress_array,
    build_shard_table,
    compress_array,
)
from fullyear.llm.tables import BatchStream

# The n-grams of a shard that the next higher order links to, grouped and counted by sender shard.
LINK_COLUMNS = ("linked", "senders", "n_linked")

_COUNT_HISTOGRAM_CAP = 5
_BLOB_COLUMNS = ("words", "tokens", "counts", "totals", "followers", *LINK_COLUMNS)
_SCHEMA = "n_with_count array<bigint>, total bigint, " + ", ".join(
    f"{c} binary" for c in _BLOB_COLUMNS
)


class NgramLinks(NamedTuple):
    """Distinct lower-order n-grams, with the suffix and context index of each source n-gram."""

    tokens: np.ndarray
    shards: np.ndarray
    suffixes: np.ndarray
    contexts: np.ndarray


def count_ngrams(texts: DataFrame, order: int, n_shards: int) -> dict[int, ShardTable]:
    """Count the n-grams in the `text` column and return one table per order.

    At the highest order, `counts` holds occurrence counts. Lower orders hold continuation counts
    (the number of distinct preceding tokens), which are 0 only for n-grams ending in `START`.
    Lower-order n-grams also have context statistics: `totals` sums the counts of the n-grams that
    extend them, and `followers` holds how many of those have a count of 1, 2, and 3 or more.
    """

    def count_occurrences(batches: BatchStream) -> BatchStream:
        for batch in rechunk_batches(batches):
            tokens, shards, inverse = _deduplicate_ngrams(
                ngrams(batch["text"], order)[0], n_shards
            )
            records = np.empty(len(tokens), _record_dtype(order, is_link=False))
            records["tokens"], records["count"] = tokens, np.bincount(inverse)
            yield postings.pack_replies(records, shards)

    partial_counts = texts.mapInArrow(count_occurrences, postings.REPLY_SCHEMA)
    tables = {
        order: build_shard_table(
            partial_counts,
            partial(_aggregate_counts, n=order, is_link=False),
            _SCHEMA,
            n_shards,
        )
    }
    for n in range(order - 1, 0, -1):
        link_sums = tables[n + 1].messages(partial(_emit_link_sums, n_shards=n_shards))
        tables[n] = build_shard_table(
            link_sums,
            partial(_aggregate_counts, n=n, is_link=True),
            _SCHEMA,
            n_shards,
            n_turns=n,
        )
    return tables


def summarize_counts(table: ShardTable) -> tuple[dict[int, int], int]:
    """Return a histogram of n-gram counts (1 to 4, and 5 for 5 or more) and the total count."""
    bin_sums = (
        F.sum(col("n_with_count")[count])
        for count in range(1, _COUNT_HISTOGRAM_CAP + 1)
    )
    total, *histogram = (
        n or 0 for n in table.rows.agg(F.sum("total"), *bin_sums).first()
    )
    return dict(enumerate(histogram, 1)), total


def get_observed_ngrams(shard: dict) -> np.ndarray:
    """Return a shard's n-grams with nonzero counts, in hash order.

    The result has one row per token position, newest first.
    """
    counts = decompress_array(shard["counts"])
    tokens = (
        decompress_array(shard["tokens"])
        .reshape(len(counts), -1)
        .compress(counts > 0, axis=0)
    )
    return decompress_array(shard["words"]).take(tokens.T)


def build_ngram_links(shard: dict, n_shards: int) -> NgramLinks:
    """Build the links for the n-grams from `get_observed_ngrams`, in deterministic order."""
    columns = get_observed_ngrams(shard)
    tokens, shards, inverse = _deduplicate_ngrams(
        list(np.hstack([columns[:-1], columns[1:]])), n_shards
    )
    return NgramLinks(tokens, shards, *np.split(inverse, 2))


def build_link_replies(shard: dict, records: np.ndarray) -> pa.RecordBatch:
    """Build a reply for each higher-order shard with the records of the n-grams it links to."""
    linked, senders, n_linked = (decompress_array(shard[name]) for name in LINK_COLUMNS)
    replies = Ragged.of_lengths(records.take(linked), n_linked)
    return pa.record_batch({"shard": senders, "entries": replies.to_binary()})


def unpack_link_replies(
    links: NgramLinks, messages: pa.Table, dtype: np.dtype
) -> np.ndarray:
    """Return each link's record. Replies carry no n-gram keys and are matched by request order."""
    records = np.empty(len(links.shards), dtype)
    replies = Ragged.of_bytes(messages.sort_by("sender")["entries"], dtype).values
    records[links.shards.argsort(kind="stable")] = replies
    return records


def hashes_to_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map n-gram hashes to shard ids."""
    return (hashes % n_shards).astype(np.min_scalar_type(n_shards))


def _record_dtype(n: int, is_link: bool) -> np.dtype:
    """Return the dtype of an n-gram's partial counts from one text batch or higher-order shard."""
    context_fields = [("total", "<i8"), ("followers", "<u4", (3,))] if is_link else []
    return np.dtype([("tokens", "<i8", (n,)), ("count", "<u4"), *context_fields])


def _deduplicate_ngrams(
    columns: list[np.ndarray], n_shards: int
) -> tuple[np.ndarray, ...]:
    """Return the distinct n-grams in hash order, their shards, and each row's inverse index."""
    hashes = suffix_hashes(columns)[-1]
    sort_order = _argsort_hashes(hashes)
    hash_groups = Ragged(sort_order, run_offsets(hashes[sort_order]))
    unique_indices = sort_order[hash_groups.starts]
    inverse = np.empty(len(sort_order), np.int32)
    inverse[sort_order] = hash_groups.rows()
    tokens = np.column_stack([ids[unique_indices] for ids in columns])
    return tokens, hashes_to_shards(hashes[unique_indices], n_shards), inverse


def _argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Argsort faster by sorting with indices packed into the low bits, then resolving rare ties."""
    n_bits = len(hashes).bit_length()
    packed = np.sort(
        hashes >> n_bits << n_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    approx_order = packed.view(np.int64) & (1 << n_bits) - 1
    return approx_order[hashes[approx_order].argsort(kind="stable")]


def _emit_link_sums(shard: dict, n_shards: int) -> pa.RecordBatch:
    links = build_ngram_links(shard, n_shards)
    counts = decompress_array(shard["counts"])
    counts, (n_links, n) = counts[counts > 0], links.tokens.shape
    records = np.empty(n_links, _record_dtype(n, is_link=True))
    records["tokens"] = links.tokens
    records["count"] = np.bincount(links.suffixes, minlength=n_links)
    records["total"] = np.bincount(links.contexts, counts, n_links)
    follower_bins = links.contexts * 3 + counts.clip(max=3) - 1
    records["followers"] = np.bincount(follower_bins, minlength=n_links * 3).reshape(
        -1, 3
    )
    return postings.pack_replies(records, links.shards)


def _aggregate_counts(messages: pa.Table, n: int, is_link: bool) -> dict:
    received = Ragged.of_bytes(messages["entries"], _record_dtype(n, is_link))
    records = received.values
    tokens, _, inverse = _deduplicate_ngrams(list(records["tokens"].T), 1)

    def sum_by_ngram(partial_counts: np.ndarray) -> np.ndarray:
        return np.bincount(inverse, partial_counts).astype(np.int64)

    counts = sum_by_ngram(records["count"])
    encoded_tokens = pa.array(tokens.ravel()).dictionary_encode()
    columns = {
        "words": encoded_tokens.dictionary,
        "tokens": encoded_tokens.indices,
        "counts": counts,
    }
    if is_link:
        columns |= {
            "totals": sum_by_ngram(records["total"]),
            "followers": [
                sum_by_ngram(bin_counts) for bin_counts in records["followers"].T
            ],
            "linked": inverse,
            "senders": messages["sender"],
            "n_linked": received.lengths,
        }
    return {
        "n_with_count": np.bincount(
            counts.clip(max=_COUNT_HISTOGRAM_CAP), minlength=_COUNT_HISTOGRAM_CAP + 1
        ),
        "total": counts.sum(),
        **{
            name: compress_array(np.asarray(values)) for name, values in columns.items()
        },
    }
