"""Tests for near-duplicate clustering against an all-pairs comparison. All texts are synthetic."""

import math
import random
from collections import Counter
from itertools import chain, combinations

import numpy as np
import pytest

from fullyear.llm import near_duplicates, shingles
from fullyear.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from fullyear.llm.weighted_minhash import weighted_samples
from fullyear.workspace import materialize, get_materialized_size
from tests.comparing import collect_rows
from tests.llm.samples import (
    make_documents_df,
    with_conflicting_columns,
    generate_words,
)


def brute_force_clusters(texts: list[str]) -> dict[int, int]:
    def count_shingles(text: str) -> Counter:
        words = text.lower().split()
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))

    counts = {text: count_shingles(text) for text in texts}
    doc_frequencies = Counter(
        shingle for doc_counts in counts.values() for shingle in doc_counts
    )
    idf = {
        s: 1 + math.log((1 + len(counts)) / (1 + n)) for s, n in doc_frequencies.items()
    }
    tfidf_vectors = [{s: n * idf[s] for s, n in counts[text].items()} for text in texts]
    cluster_ids = list(range(len(texts)))
    binary_vectors = [dict.fromkeys(vector, 1) for vector in tfidf_vectors]
    pairs = (
        combinations(enumerate(vectors), 2)
        for vectors in (tfidf_vectors, binary_vectors)
    )
    for (a, left), (b, right) in chain(*pairs):
        intersection = sum(min(left[s], right[s]) for s in left.keys() & right.keys())
        if intersection >= 0.8 * (
            sum(left.values()) + sum(right.values()) - intersection
        ):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [low if label == high else label for label in cluster_ids]
    return dict(enumerate(cluster_ids))


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for i in rng.sample(range(len(edited)), n_edits):
        edited[i] = f"edit{rng.randrange(10**6)}"
    return edited


def make_near_duplicate_texts() -> list[str]:
    """Build a large borderline cluster, edit chains, shared passages, repeats and unrelated texts."""
    rng = random.Random(1)
    base_words = generate_words(rng, 300)
    passage = generate_words(rng, 120)
    texts = [base_words] * 20 + [
        apply_random_edits(rng, base_words, rng.randint(1, 4)) for _ in range(90)
    ]
    texts += [apply_random_edits(rng, text, 1) for text in texts[20:50]]
    for _ in range(3):
        texts.append(generate_words(rng, 200))
        for _ in range(10):
            texts.append(apply_random_edits(rng, texts[-1], 2))
    suffixes = [generate_words(rng, rng.randint(2, 40)) for _ in range(20)]
    texts += (
        [passage + suffix for suffix in suffixes]
        + suffixes
        + [passage * 2, passage * 9, passage * 10]
    )
    texts += [generate_words(rng, 100) for _ in range(30)]
    return [" ".join(text) for text in rng.sample(texts, len(texts))]


@pytest.mark.parametrize("n_features", [3, 400])
def test_minhash_collision_rate_matches_weighted_jaccard(n_features):
    rng = np.random.default_rng(n_features)
    left = rng.lognormal(1, 1, n_features)
    right = left * rng.lognormal(0, 0.5, n_features)
    features = np.arange(n_features)
    signatures = [
        weighted_samples(features, left, 5000),
        weighted_samples(features[:0:-1], right[:0:-1], 5000),
    ]
    right[0] = 0
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        similarity, abs=0.025
    )


def test_clusters_match_brute_force(spark, any_size, monkeypatch):
    monkeypatch.setattr(shingles, "_TEXT_BYTES_PER_SHARD", 60_000)
    monkeypatch.setattr(near_duplicates, "_TILE_SHINGLES", 3000)
    texts = make_near_duplicate_texts()
    expected = brute_force_clusters(texts)
    assert max(Counter(expected.values()).values()) == 140
    actual = collect_rows(
        cluster_near_duplicates(make_documents_df(spark, enumerate(texts)))
    )
    assert {row["doc_id"]: row["class_id"] for row in actual} == expected
    assert sorted(row["doc_id"] for row in actual if row["keep"]) == sorted(
        set(expected.values())
    )


def test_large_group_just_below_threshold_scales_linearly(spark, monkeypatch):
    rng = random.Random(3)
    row_counts = []
    original_fn = near_duplicates._seats

    def record_row_count(*args):
        result_df = materialize(original_fn(*args))
        row_counts.append(get_materialized_size(result_df).n_rows)
        return result_df

    monkeypatch.setattr(near_duplicates, "_seats", record_row_count)
    monkeypatch.setattr(near_duplicates, "_TILE_SHINGLES", 2000)
    base_words = generate_words(rng, 280)
    texts = [
        " ".join(apply_random_edits(rng, base_words, n_edits))
        for n_edits in [0] + [1] * 100 + [2] * 200
    ]
    expected = brute_force_clusters(texts)
    assert Counter(expected.values()) == {0: len(texts)}
    actual = collect_rows(
        cluster_near_duplicates(make_documents_df(spark, enumerate(texts)))
    )
    assert {row["doc_id"]: row["class_id"] for row in actual} == expected
    assert sum(row_counts) < 4 * len(texts)


def test_clusters_near_duplicates_regardless_of_group_size(spark):
    rng, texts, expected = random.Random(4), [], []
    for size in (2, 10, 150):
        base_words = generate_words(rng, 200)
        expected += [len(texts)] * size
        texts += [base_words] + [
            apply_random_edits(rng, base_words, 3) for _ in range(size - 1)
        ]
    actual = collect_rows(
        cluster_near_duplicates(
            make_documents_df(spark, enumerate(map(" ".join, texts)))
        )
    )
    assert {row["doc_id"]: row["class_id"] for row in actual} == dict(
        enumerate(expected)
    )


def test_large_group_just_below_unweighted_jaccard_threshold_scales_linearly(
    spark, monkeypatch
):
    rng = random.Random(3)
    row_counts = []
    original_fn = near_duplicates._seats

    def record_row_count(*args):
        result_df = materialize(original_fn(*args))
        row_counts.append(get_materialized_size(result_df).n_rows)
        return result_df

    monkeypatch.setattr(near_duplicates, "_seats", record_row_count)
    monkeypatch.setattr(near_duplicates, "_TILE_SHINGLES", 2000)
    base_words = generate_words(rng, 280)
    texts = [
        " ".join(apply_random_edits(rng, base_words, n_edits))
        for n_edits in [0] + [1] * 100 + [9] * 200
    ]
    expected = brute_force_clusters(texts)
    assert len(set(expected.values())) > 150 and Counter(expected.values())[0] > 90
    actual = collect_rows(
        cluster_near_duplicates(make_documents_df(spark, enumerate(texts)))
    )
    assert {row["doc_id"]: row["class_id"] for row in actual} == expected
    assert sum(row_counts) < 4 * len(texts)


def test_large_group_near_unweighted_jaccard_threshold_matches_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_TILE_SHINGLES", 3000)
    rng = random.Random(5)
    base_words = generate_words(rng, 300)
    group = [apply_random_edits(rng, base_words, rng.randint(1, 9)) for _ in range(90)]
    texts = [
        " ".join(text)
        for text in group + [apply_random_edits(rng, text, 3) for text in group[:40]]
    ]
    expected = brute_force_clusters(texts)
    assert 40 < max(Counter(expected.values()).values()) < 120
    actual = collect_rows(
        cluster_near_duplicates(make_documents_df(spark, enumerate(texts)))
    )
    assert {row["doc_id"]: row["class_id"] for row in actual} == expected


def test_shared_boilerplate_does_not_cluster_distinct_texts(spark):
    rng = random.Random(6)
    texts = [" ".join(generate_words(rng, 40) + ["la", "di"] * 300) for _ in range(60)]
    actual = collect_rows(
        cluster_near_duplicates(make_documents_df(spark, enumerate(texts)))
    )
    assert [row["keep"] for row in actual] == [True] * len(texts)


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    rng = random.Random(2)
    long_doc_words = generate_words(rng, 400_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two  Words"),
        (5, "two\u00a0words "),
        (6, "two"),
    ]
    rows += [
        (7, " ".join(long_doc_words)),
        (8, " ".join(apply_random_edits(rng, long_doc_words, 500))),
    ]
    rows += [(9, "repeated row"), (None, "two")] * 2 + [(10, "text b"), (10, "text a")]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), ["keep", "row", "key", "original"]
    )
    deduplicated = collect_rows(drop_near_duplicates(documents_df))
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        [1, 4, 6, 7, 9, 10, None, None]
    )
    assert [row["text"] for row in deduplicated if row["doc_id"] == 10] == ["text a"]
    assert all(
        list(row) == documents_df.columns and row["keep"] == "keep"
        for row in deduplicated
    )


@pytest.mark.parametrize("rows", [[], [(1, "alone")]])
def test_handles_empty_and_single_document_input(spark, rows):
    actual = cluster_near_duplicates(make_documents_df(spark, rows)).collect()
    assert [tuple(row) for row in actual] == [(1, 1, True)] * len(rows)
