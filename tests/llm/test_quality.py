"""Test the language model against a reference implementation, and the filter on synthetic text."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from fullyear import workspace
from fullyear.llm import kneser_ney, postings
from fullyear.llm.kneser_ney import (
    estimate_discounts,
    fit_kneser_ney,
    compute_perplexities,
)
from fullyear.llm.ngrams import END, START, split_tokens
from fullyear.llm.quality import drop_low_quality, evaluate_quality
from fullyear.session import GROUP_ROWS, configured
from fullyear.sources.paths import open_location
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    generate_words,
)

UNKNOWN_TOKEN_ID = -1


class ReferenceKneserNeyModel:
    """Interpolated modified Kneser-Ney over lists of token ids."""

    def __init__(self, texts: list[list[int]], order: int):
        self.order = order
        self.followers = defaultdict(dict)
        self.vocabulary = {END, UNKNOWN_TOKEN_ID}.union(*texts)
        counts = Counter(ngram for text in texts if text for ngram in self.ngrams(text))
        for _ in range(order):
            discounts = estimate_discounts(Counter(counts.values()))
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = (
                    count,
                    discounts[min(count, 3) - 1],
                )
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, token_ids: list[int]) -> list[tuple]:
        padded = [START] * (self.order - 1) + token_ids + [END]
        return [tuple(padded[i : i + self.order]) for i in range(len(token_ids) + 1)]

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / len(self.vocabulary)
        )
        if not (continuations := self.followers.get(ngram[:-1])):
            return lower_order_prob
        count, discount = continuations.get(ngram[-1], (0, 0))
        total_count, total_discount = map(sum, zip(*continuations.values()))
        return (count - discount + total_discount * lower_order_prob) / total_count

    def perplexity(self, token_ids: list[int]) -> float:
        return math.exp(
            -np.mean([math.log(self.probability(g)) for g in self.ngrams(token_ids)])
        )


def to_token_ids(texts: list[str | None]) -> list[list[int]]:
    """Tokenize the texts and assign each distinct token a unique id, without hashing."""
    tokens, offsets = split_tokens(pa.array(texts))
    ids = tokens.dictionary_encode().indices.to_numpy() + END + 1
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


def test_splits_text_into_words_punctuation_and_newlines():
    tokens, offsets = split_tokens(pa.array(["It's  é1!!\n", None, "ab", "cd "]))
    assert tokens.to_pylist() == ["It", "'", "s", "é1", "!", "!", "\n", "ab", "cd"]
    assert offsets.tolist() == [0, 7, 7, 8, 9]


def test_discounts_match_hand_computed_values():
    assert estimate_discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert (
        estimate_discounts({1: 5})
        == estimate_discounts({1: 100, 2: 1, 3: 50, 4: 1})
        == (0.5, 1.0, 1.5)
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2047),
            st.integers(0, 2**52 - 1),
            st.sampled_from([0, 1, 70_000]),
        )
    )
)
def test_postings_pack_unpack_round_trip(occurrences):
    rows, keys, shards = np.array(sorted(occurrences * 2), np.int64).reshape(-1, 3).T
    messages = postings.pack(-np.arange(2048), rows, keys, shards)
    keys, slots, doc_ids = postings.unpack_postings(messages)
    shard_by_slot = np.repeat(messages["shard"], messages["documents"].value_lengths())
    assert sorted(zip(-doc_ids[slots], keys, shard_by_slot[slots])) == sorted(
        occurrences * 2
    )


@pytest.mark.parametrize(("order", "cross_fit"), [(2, False), (3, True), (4, False)])
def test_perplexities_match_reference_model(spark, order, cross_fit):
    rng = random.Random(order)
    texts = [generate_text(rng, rng.randint(1, 9)) for _ in range(90)] + EDGE_CASE_TEXTS
    documents_df = make_documents_df(
        spark, [*enumerate(texts), (89, texts[89]), (None, "no key")]
    )
    trusted_df = documents_df.where("doc_id < 70")
    model = fit_kneser_ney(trusted_df, order, cross_fit=cross_fit, ngrams_per_shard=300)
    assert model.n_shards > 2

    ids = to_token_ids(texts)
    fold_col = pmod(xxhash64(coalesce("text", lit(""))), model.n_folds)
    folds = dict(documents_df.select("doc_id", fold_col).collect())
    reference_models = [
        ReferenceKneserNeyModel([ids[n] for n in range(70) if folds[n] == fold], order)
        for fold in reversed(range(model.n_folds))
    ]
    context = reference_models[0].ngrams(ids[0])[1][:-1]
    total_prob = sum(
        reference_models[0].probability((*context, word))
        for word in reference_models[0].vocabulary
    )
    assert total_prob == pytest.approx(1)
    expected = {
        n: reference_models[folds[n]].perplexity(text)
        for n, text in enumerate(ids)
        if text
    }
    assert dict(compute_perplexities(documents_df, model).collect()) == pytest.approx(
        expected, rel=1e-3
    )


def test_large_vocabulary_has_no_token_collisions(spark):
    # Synthetic words of equal case and length, each seen 1-4 times after the same bigram.
    sentences = [f"of the w{n:05} ." for n in range(20_000) for _ in range(n % 4 + 1)]
    trusted_texts = [" ".join(sentences[n::50]) for n in range(50)]
    texts = [
        *trusted_texts,
        *(f"of the w{n} ." for n in (15_002, 15_000, 99_999, 19_998, 19_996)),
    ]
    documents_df = make_documents_df(spark, enumerate(texts))
    with configured(spark, {GROUP_ROWS.key: 1000}):
        model = fit_kneser_ney(
            documents_df.where("doc_id < 50"), ngrams_per_shard=10_000
        )
    actual = dict(
        compute_perplexities(documents_df.where("doc_id >= 50"), model).collect()
    )
    frequent_perplexity = actual[50]
    rare_perplexity = actual[51]
    unseen_perplexity = actual[52]
    assert frequent_perplexity < rare_perplexity < unseen_perplexity

    ids = to_token_ids(texts)
    reference_model = ReferenceKneserNeyModel(ids[:50], 3)
    assert actual == pytest.approx(
        {n: reference_model.perplexity(ids[n]) for n in actual}, rel=1e-3
    )


def test_rejects_low_quality_text_and_keeps_held_out_prose(spark):
    rng = random.Random(1)
    languages = ["aa", "bb"] * 200
    rows = [(n, generate_text(rng, 12, lang), lang) for n, lang in enumerate(languages)]
    for n, separator in enumerate([" | ", "!! ", "### ", "\n"], 400):
        rows.append((n, separator.join(generate_words(rng, 80)), "aa"))
    rows += [
        (500, None, "aa"),
        (501, " ", None),
        (502, generate_text(rng, 30_000), None),
    ]
    rows += [(None, rows[0][1], "aa")] * 2
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), ["perplexity", "keep", "scope", "row_key"]
    )
    trusted_df = make_df(spark, [(n,) for n in [*range(200), 0, None]], "doc_id bigint")

    results = collect_rows(evaluate_quality(documents_df, trusted_df))
    by_id = {row["doc_id"]: row for row in results}
    assert len(results) == len(rows)
    assert np.mean([by_id[n]["keep"] for n in range(200, 400)]) > 0.93
    assert not any(by_id[n]["keep"] for n in (400, 401, 402, 403, 500, 501))
    assert by_id[None]["perplexity"] == by_id[0]["perplexity"]
    for doc_id, trusted_ids in [
        (200, range(0, 200, 2)),
        (201, range(1, 200, 2)),
        (502, range(200)),
    ]:
        quantile = np.quantile([by_id[n]["perplexity"] for n in trusted_ids], 0.99)
        assert by_id[doc_id]["threshold"] == pytest.approx(quantile)


@pytest.mark.parametrize(
    "rows", [[], [(1, "kept", "aa"), (1, "kept", "aa"), (1, "", "aa")]]
)
def test_drops_only_empty_texts_without_trusted_documents(spark, rows):
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), ["row", "row_key"]
    )
    filtered_df = drop_low_quality(documents_df, make_df(spark, [], "doc_id bigint"))
    assert collect_rows(filtered_df) == collect_rows(
        documents_df.where("text = 'kept'")
    )


def test_shuffled_keys_per_batch_do_not_exceed_total_token_count(spark, monkeypatch):
    rng = random.Random(8)
    token_counts = []
    original_store = kneser_ney.store
    documents_df = make_documents_df(
        spark, ((n, " ".join(generate_words(rng, 20))) for n in range(400))
    )
    model = fit_kneser_ney(documents_df)

    def store_spy(batch_df):
        stored_df = original_store(batch_df)
        token_counts.append(stored_df.agg(F.sum("n_tokens")).first()[0])
        return stored_df

    monkeypatch.setattr(kneser_ney, "store", store_spy)
    assert compute_perplexities(documents_df, model).count() == 400
    assert model.order * max(token_counts) <= sum(token_counts)


def test_fit_writes_one_row_per_shard_not_per_ngram(spark, monkeypatch):
    row_counts = []
    original_write = workspace.write_scratch_table

    def write_spy(df, *partition_by):
        path = original_write(df, *partition_by)
        row_counts.append(spark.read.schema(df.schema).parquet(path).count())
        return path

    monkeypatch.setattr(workspace, "write_scratch_table", write_spy)
    # Every synthetic word appears before and after the same bigram.
    documents_df = make_documents_df(
        spark, ((n, f"w{n} of the w{n}") for n in range(3000))
    )
    model = fit_kneser_ney(documents_df, ngrams_per_shard=3000)
    assert 1 < max(row_counts) <= model.n_shards < 10


def test_empty_shards_do_not_affect_perplexity(spark):
    texts = ["a b", "a b a", "c"]
    documents_df = make_documents_df(
        spark, enumerate([texts[0].ljust(100), *texts[1:]])
    ).coalesce(1)
    model = fit_kneser_ney(documents_df.where("doc_id = 0"), ngrams_per_shard=1)
    ids = to_token_ids(texts)
    expected = dict(enumerate(map(ReferenceKneserNeyModel(ids[:1], 3).perplexity, ids)))
    assert dict(compute_perplexities(documents_df, model).collect()) == pytest.approx(
        expected, rel=1e-3
    )


def test_filtering_cleans_up_model_files(spark):
    rng = random.Random(9)
    documents_df = make_documents_df(
        spark, ((n, generate_text(rng, 3)) for n in range(30))
    ).coalesce(1)
    scratch_dir = Path(open_location(workspace.get_shared_folder(spark))[1])
    shards_before = set(scratch_dir.glob("table-*/shard=*"))
    filtered_df = drop_low_quality(
        documents_df, documents_df.select("doc_id"), quantile=1.0
    )
    assert set(scratch_dir.glob("table-*/shard=*")) == shards_before
    assert filtered_df.count() == 30
