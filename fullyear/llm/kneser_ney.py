"""An interpolated modified Kneser-Ney language model with fully distributed n-gram counts.

With adjusted counts c and discounts D (Chen and Goodman, "An Empirical Study of Smoothing
Techniques for Language Modeling", 1998), an observed context h gives

    P(w | h) = (c(hw) - D(c(hw))) / c(h) + backoff(h) * P(w | h without its oldest token).

Each order therefore adds two terms to the lower-order log probability: log backoff(h) if h was
observed, and a gain if hw was. Every n-gram in a text is the context of the next token, so both are
stored as n-gram weights, and the log probability of a text is the sum of the weights of all its
n-grams. N-grams are hash-partitioned into shards, so frequent words or contexts do not skew shard
sizes.

The vocabulary has no frequency cutoff. Unigrams back off to a uniform distribution over all
observed tokens plus one extra entry, whose probability is used for any out-of-vocabulary word.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, octet_length, pmod, xxhash64

from fullyear.llm import postings
from fullyear.llm.hashing import mix
from fullyear.llm.ngram_counts import (
    LINK_COLUMNS,
    build_link_replies,
    unpack_link_replies,
    count_ngrams,
    summarize_counts,
    build_ngram_links,
    get_observed_ngrams,
    hashes_to_shards,
)
from fullyear.llm.ngrams import END, ngrams, suffix_hashes
from fullyear.llm.ragged import Ragged, rechunk_batches, run_offsets, iter_text_slices
from fullyear.llm.shard_tables import (
    ShardTable,
    decompress_array,
    build_shard_table,
    read_shard,
    compress_array,
)
from fullyear.llm.tables import BatchStream, text_or_empty
from fullyear.workspace import store

# Weights are quantized to integer multiples of this, so sums do not depend on summation order.
_NATS_PER_UNIT = 2.0**-12
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# A rough estimate that only affects the number of shards.
_TEXT_BYTES_PER_NGRAM = 5
_PARTIAL_SUM = np.dtype([("key", "<i8"), ("weight", "<i8"), ("n_tokens", "<i8")])
# Terms needed by the next higher order: `probability` for suffixes, the others for contexts.
_TERMS_DTYPE = np.dtype([("probability", "<f4"), ("backoff", "<f4"), ("freed", "<f8")])
_BLOB_COLUMNS = ("gaps", "weights", *_TERMS_DTYPE.names, *LINK_COLUMNS)
_WEIGHTS_SCHEMA = "start_weight bigint, " + ", ".join(
    f"{name} binary" for name in _BLOB_COLUMNS
)
# A key's lowest bit flags unigrams. The rest is a hash: in a shard of a million entries, fewer than
# one lookup in a billion collides with another n-gram.
_SINGLE, _TAG_BITS = 1, 1


@dataclass(frozen=True)
class _FoldModel:
    """One fold's out-of-vocabulary and start-of-text weights, and n-gram weights by order."""

    unseen_weight: int
    start_weight: int
    tables: tuple[ShardTable, ...]
    n_shards: int


@dataclass(frozen=True)
class KneserNey:
    """A fitted model, with separate weights for each fold of the training texts."""

    order: int
    folds: tuple[_FoldModel, ...]

    @property
    def n_folds(self) -> int:
        return len(self.folds)

    @property
    def n_shards(self) -> int:
        return sum(fold.n_shards for fold in self.folds)

    def discard(self) -> None:
        """Free the model's disk space. Earlier results of `compute_perplexities` stay readable."""
        for fold in self.folds:
            for table in fold.tables:
                table.discard()


def fit_kneser_ney(
    training_df: DataFrame,
    order: int = 3,
    *,
    cross_fit: bool = False,
    ngrams_per_shard: int = 500_000,
) -> KneserNey:
    """Fit a model on all n-grams in `text`, without pruning. Texts without tokens are ignored.

    Args:
        training_df: The training texts. If empty, all tokens are equally likely.
        order: The maximum n-gram length, at least 2.
        cross_fit: Split the texts into two folds by hash and fit a model on each. Each text is then
            scored by the other fold's model, which cannot have seen it or a duplicate of it.
        ngrams_per_shard: The approximate number of n-grams of one order a task holds in memory.
    """
    if order < 2:
        raise ValueError("The order must be at least 2")
    n_folds = 2 if cross_fit else 1
    texts = training_df.select(text_or_empty().alias("text"))
    folds = (texts.where(text_fold(n_folds) == fold_id) for fold_id in range(n_folds))
    return KneserNey(
        order, tuple(_fit_fold(fold_df, order, ngrams_per_shard) for fold_df in folds)
    )


def compute_perplexities(
    documents: DataFrame, model: KneserNey, key: str = "doc_id"
) -> DataFrame:
    """Return each document's integer `key` and the per-token `perplexity` of its full `text`.

    Rows that share a key are scored together, so duplicates do not affect the result. Null keys and
    texts without tokens are dropped. Spark splits a hot shard across as many tasks as needed.
    """
    texts = documents.select(
        col(key).cast("bigint").alias("key"), text_or_empty().alias("text")
    )
    # Score the texts in batches, each freeing its shuffle files before the next. The lookup keys
    # for one order are slightly larger than the text, so one batch's keys are smaller than it.
    n_batches = model.order + 1
    fold_col = text_fold(model.n_folds)
    batch_col = pmod(xxhash64("key"), n_batches)
    partial_scores = [
        store(
            _compute_partial_scores(
                texts.dropna().where((fold_col == fold_id) & (batch_col == batch_id)),
                fold_model,
            )
        )
        for fold_id, fold_model in enumerate(reversed(model.folds))
        for batch_id in range(n_batches)
    ]
    nats_per_token = F.sum("weight") / F.sum("n_tokens") * _NATS_PER_UNIT
    scores_by_key = reduce(DataFrame.union, partial_scores).groupBy(
        col("key").alias(key)
    )
    return scores_by_key.agg(exp(-nats_per_token).alias("perplexity"))


def text_fold(n_folds: int) -> Column:
    """Assign each `text` to a fold by hash, so that duplicates share a fold."""
    return pmod(xxhash64(text_or_empty()), n_folds)


def estimate_discounts(n_with_count: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the counts of counts 1 to 4."""
    n = [n_with_count.get(count, 0) for count in range(5)]
    if all(n[1:]):
        scale = n[1] / (n[1] + 2 * n[2])
        discounts = tuple(k - (k + 1) * scale * n[k + 1] / n[k] for k in (1, 2, 3))
        if min(discounts) > 0:
            return discounts
    return _FALLBACK_DISCOUNTS


def _fit_fold(texts: DataFrame, order: int, ngrams_per_shard: int) -> _FoldModel:
    """Count n-grams from the highest order down, then compute weights from the unigrams up."""
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_shards = math.ceil(n_bytes / _TEXT_BYTES_PER_NGRAM / ngrams_per_shard)
    counts = count_ngrams(texts, order, n_shards)
    summaries = {n: summarize_counts(table) for n, table in counts.items()}
    discounts = {
        n: np.array(estimate_discounts(n_with_count))
        for n, (n_with_count, _) in summaries.items()
    }
    base_terms = _uniform_base_terms(*summaries[1])

    tables = []
    for n in range(1, order + 1):
        # A placeholder row ensures that every shard is processed, even one with no link replies.
        messages = counts[n].rows.select("shard")
        if tables:
            replies = tables[-1].messages(_send_terms)
            messages = replies.unionByName(messages, allowMissingColumns=True)
        compute_weights = partial(
            _compute_shard_weights,
            locations=counts[n].locations,
            n_shards=n_shards,
            amounts=discounts[n],
            amounts_above=discounts.get(n + 1),
            root=None if tables else base_terms,
        )
        weights_table = build_shard_table(
            messages, compute_weights, _WEIGHTS_SCHEMA, n_shards, n_turns=max(n - 1, 1)
        )
        counts[n].discard()
        if tables:
            tables[-1] = tables[-1].narrowed("start_weight", "gaps", "weights")
        tables.append(weights_table)

    start_weights_df = reduce(
        DataFrame.union, (table.rows.select("start_weight") for table in tables[:-1])
    )
    start_weight = start_weights_df.agg(F.sum("start_weight")).first()[0] or 0
    unseen_weight = _quantize_nats(
        np.log([base_terms["probability"], base_terms["backoff"]])
    ).sum()
    return _FoldModel(int(unseen_weight), start_weight, tuple(tables), n_shards)


def _uniform_base_terms(n_with_count: Mapping[int, int], total: int) -> dict:
    """Return the uniform distribution's terms, used as the suffix and context of all unigrams."""
    discounts = estimate_discounts(n_with_count)
    discounted_mass = sum(
        discounts[min(count, 3) - 1] * n_ngrams
        for count, n_ngrams in n_with_count.items()
    )
    # The vocabulary includes `END` even if there is no text.
    probability = 1 / (max(sum(n_with_count.values()), 1) + 1)
    backoff = np.float32(discounted_mass / total if total else 1)
    return {
        "probability": np.float64(probability),
        "backoff": backoff,
        "freed": discounted_mass,
    }


def _send_terms(shard: dict) -> pa.RecordBatch:
    terms = np.rec.fromarrays(
        [decompress_array(shard[name]) for name in _TERMS_DTYPE.names], _TERMS_DTYPE
    )
    return build_link_replies(shard, np.asarray(terms))


def _compute_shard_weights(
    messages: pa.Table,
    locations: Sequence[str],
    n_shards: int,
    amounts: np.ndarray,
    amounts_above: np.ndarray | None,
    root: dict | None,
) -> dict:
    """Compute a shard's weights and terms from its counts and the terms of its links or `root`.

    Each probability is `backoff * (odds + lower-order probability)`. `amounts` and `amounts_above`
    are the discounts for this order and the next higher one, if any. The sorted keys are
    delta-encoded in `gaps` for better compression.
    """
    shard = read_shard(locations, messages["shard"][0].as_py())
    suffix = context = root
    if root is None:
        links = build_ngram_links(shard, n_shards)
        terms = unpack_link_replies(links, messages, _TERMS_DTYPE)
        suffix = terms.take(links.suffixes)
        context = terms.take(links.contexts)
    counts = decompress_array(shard["counts"])
    is_observed = counts > 0
    odds = (counts - amounts[counts.clip(1, 3) - 1])[is_observed] / context["freed"]
    odds = odds.astype(np.float32)
    weights, columns = np.zeros(len(counts), np.int32), {}
    weights[is_observed] = _quantize_nats(
        np.log1p(odds.astype(float) / suffix["probability"])
    )

    if amounts_above is not None:
        follower_counts = decompress_array(shard["followers"]).reshape(3, -1)
        columns["freed"] = (amounts_above[:, None] * follower_counts).sum(axis=0)
        totals = decompress_array(shard["totals"])
        backoff = np.ones(len(counts), np.float32)
        columns["backoff"] = np.divide(
            columns["freed"], totals, out=backoff, where=totals > 0
        )
        columns["probability"] = np.zeros(len(counts), np.float32)
        columns["probability"][is_observed] = context["backoff"] * (
            odds + suffix["probability"]
        )
        weights += _quantize_nats(np.log(backoff, dtype=float))

    keys = _keys(suffix_hashes(list(get_observed_ngrams(shard)))[-1], root is not None)
    columns |= {"gaps": np.diff(keys, prepend=0), "weights": weights[is_observed]}
    return {
        "start_weight": weights[~is_observed].sum(),
        **{name: shard[name] for name in LINK_COLUMNS},
        **{name: compress_array(values) for name, values in columns.items()},
    }


def _quantize_nats(nats: np.ndarray) -> np.ndarray:
    return np.rint(nats / _NATS_PER_UNIT).astype(np.int32)


def _keys(hashes: np.ndarray, is_unigram: np.ndarray | bool) -> np.ndarray:
    return (hashes >> 64 - postings.KEY_BITS + _TAG_BITS << _TAG_BITS).view(
        np.int64
    ) | is_unigram


def _compute_partial_scores(texts: DataFrame, fold: _FoldModel) -> DataFrame:
    """Return partial sums of `weight` and `n_tokens`, to be aggregated by `key`."""
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order, n_shards = len(fold.tables), fold.n_shards
    locations = [table.locations for table in fold.tables]
    load_shard = partial(_ModelShard, locations, fold.unseen_weight, fold.start_weight)

    def build_requests(batches: BatchStream) -> BatchStream:
        for block in rechunk_batches(batches):
            columns, rows = ngrams(block["text"], order)
            hashes = np.column_stack(suffix_hashes(columns))
            keys = _keys(hashes, np.arange(order) == 0).ravel()
            shard_ids = hashes_to_shards(hashes.ravel(), n_shards)
            yield postings.pack(
                block["key"].to_numpy(), rows.repeat(order), keys, shard_ids
            )

    def score_requests(batches: BatchStream) -> BatchStream:
        shard = None
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            for start, end in pairwise(run_offsets(shard_ids)):
                if shard is None or shard.number != shard_ids[start]:
                    shard = load_shard(shard_ids[start])
                messages = batch[start:end]
                for block in iter_text_slices(messages["postings"]):
                    partial_sums = shard.score(messages[block])
                    yield postings.pack_replies(
                        partial_sums, mix(partial_sums["key"]) % n_partitions
                    )

    return (
        texts.mapInArrow(build_requests, postings.MESSAGE_SCHEMA)
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(score_requests, postings.REPLY_SCHEMA)
        .repartition("shard")
        .mapInArrow(_sum_by_key, "key bigint, weight bigint, n_tokens bigint")
    )


def _sum_by_key(replies: BatchStream) -> BatchStream:
    """Aggregate the shards' partial sums by key within each batch."""
    for batch in replies:
        partial_sums = Ragged.of_bytes(batch["entries"], _PARTIAL_SUM).values
        keys, key_indices = np.unique_inverse(partial_sums["key"])
        totals = {
            n: np.bincount(key_indices, partial_sums[n]).astype(np.int64)
            for n in ("weight", "n_tokens")
        }
        yield pa.record_batch({"key": keys, **totals})


class _ModelShard:
    """One model shard loaded into task memory: sorted n-gram keys and their weights."""

    def __init__(
        self,
        locations: list[list[str]],
        unseen_weight: int,
        start_weight: int,
        shard_id: int,
    ):
        self.number = shard_id
        self._unseen_weight = unseen_weight
        self._start_weight = start_weight
        self._end_key = _keys(*suffix_hashes([np.array([END])]), True)
        rows = [
            row
            for table_locations in locations
            if (row := read_shard(table_locations, shard_id))
        ]
        # A zero-weight sentinel larger than all keys keeps binary search results in bounds.
        keys = [decompress_array(row["gaps"]).cumsum() for row in rows] + [
            [1 << postings.KEY_BITS]
        ]
        weights = [decompress_array(row["weights"]) for row in rows] + [[0]]
        keys = np.concatenate(keys)
        weights = np.concatenate(weights)
        sort_indices = keys.argsort(kind="stable")
        self._keys = keys[sort_indices]
        self._weights = weights[sort_indices]

    def score(self, messages: pa.RecordBatch) -> np.ndarray:
        """Return the total weight and unigram count for each document in each message."""
        keys, doc_indices, doc_keys = postings.unpack_postings(messages)
        offsets = run_offsets(keys)
        lookup_keys = keys[offsets[:-1]]
        positions = self._keys.searchsorted(lookup_keys)
        weights = np.where(
            self._keys[positions] == lookup_keys, self._weights[positions], 0
        )
        weights += (lookup_keys & _SINGLE) * self._unseen_weight
        # No n-gram ends in `START`. Like `END`, that context occurs once per text, so add it there.
        weights[lookup_keys == self._end_key] += self._start_weight
        partial_sums = np.empty(len(doc_keys), _PARTIAL_SUM)
        partial_sums["key"], partial_sums["n_tokens"] = doc_keys, np.bincount(
            doc_indices, keys & _SINGLE > 0
        )
        partial_sums["weight"] = np.bincount(
            doc_indices, np.repeat(weights, np.diff(offsets))
        )
        return partial_sums
