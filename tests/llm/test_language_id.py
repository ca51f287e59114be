"""Tests for GRU gradients (via finite differences) and accuracy on held-out synthetic text."""

import random

import numpy as np
import pytest

from fullyear.llm import gru
from fullyear.llm.language_id import (
    drop_unidentified,
    fit_language_identifier,
    identify_languages,
    language_spans,
)
from tests.comparing import rows_by_key, collect_rows
from tests.llm.samples import (
    SYLLABLES,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def make_labelled_rows(seed: int, n_rows: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [8, 3, 1], k=n_rows)
    return [
        (n, generate_text(rng, 1 + n % 9, lang), lang)
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "xx"), (None, "123", "xx"), (None, "text", None)]
    train_df = make_documents_df(spark, make_labelled_rows(1, 200) + invalid_rows)
    return fit_language_identifier(train_df, n_steps=50)


@pytest.fixture
def network() -> gru.Network:
    initial_network = gru.init_network(3, 2, np.random.default_rng(0))
    return gru.Network(*(weights.astype(float) for weights in initial_network))


def test_gradients_match_finite_differences(network):
    windows = np.array([[1, 2, 3, 1, 2], [3, 3, 1, gru.PAD, gru.PAD]], np.uint8)
    labels = np.array([0, 1])

    def compute_loss() -> float:
        label_probs = gru.position_probabilities(network, windows)[:, labels, [0, 1]]
        return -np.log(label_probs[windows.T != gru.PAD]).mean()

    for weights, gradients in zip(
        network, gru.compute_gradients(network, windows, labels)
    ):
        is_embedding = weights is network.inputs
        for index in np.ndindex(
            weights[:, :, :5].shape if is_embedding else weights.shape
        ):
            base_loss = compute_loss()
            weights[index] += 1e-6
            assert gradients[index] == pytest.approx(
                (compute_loss() - base_loss) / 1e-6, abs=1e-5
            )
            weights[index] -= 1e-6


def test_prediction_uses_bidirectional_context_and_ignores_padding(network):
    def predict_middle(*window: int) -> np.ndarray:
        return gru.position_probabilities(network, np.array([window], np.uint8))[
            1, :, 0
        ]

    assert predict_middle(1, 2, 3, gru.PAD, gru.PAD) == pytest.approx(
        predict_middle(1, 2, 3)
    )
    assert predict_middle(9, 2, 3) != pytest.approx(predict_middle(1, 2, 3))
    assert predict_middle(1, 2, 9) != pytest.approx(predict_middle(1, 2, 3))


def test_identifies_language_of_held_out_texts(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    rows = collect_rows(
        identify_languages(make_documents_df(spark, make_labelled_rows(2, 300)), model)
    )
    assert all(
        row["lang_pred"] == row["lang"] and 0.5 < row["score"] <= 1 for row in rows
    )


def test_handles_edge_case_rows_and_long_text_with_misleading_prefix(spark, model):
    rng = random.Random(3)
    mixed_text = generate_text(rng, 2000, "bb") + generate_text(rng, 9000, "aa")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 🙂"),
        (4, mixed_text),
        (None, "стара"),
        (None, "стара"),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), ["score", "lang_pred", "row", "found"]
    )
    predictions = collect_rows(identify_languages(documents_df, model))
    assert [row["lang_pred"] for row in predictions] == ["und"] * 3 + ["aa", "cc", "cc"]
    assert [row["score"] for row in predictions[:3]] == [0, 0, 0]
    identified_rows = collect_rows(drop_unidentified(documents_df, model))
    assert [row["lang"] for row in identified_rows] == ["aa", "cc", "cc"]
    assert {row["score"] for row in identified_rows} == {"score"}


def test_spans_detect_language_switch(spark, model):
    rng = random.Random(4)
    first = generate_text(rng, 9, "aa")
    second = generate_text(rng, 9, "cc")
    documents_df = make_documents_df(spark, [(1, first + second), (2, None)])
    actual = rows_by_key(language_spans(documents_df, model), "doc_id")
    labels = [
        span["lang"]
        for span in actual[1]["spans"]
        for _ in range(span["start"], span["end"])
    ]
    expected_labels = ["aa"] * len(first.encode()) + ["cc"] * len(second.encode())
    assert np.mean(np.array(labels) == np.array(expected_labels)) > 0.95
    assert actual[2]["spans"] == []
    assert drop_unidentified(documents_df, model, least_score=0.9).isEmpty()


def test_empty_training_set_or_input_identifies_no_languages(spark, model):
    untrained_model = fit_language_identifier(make_documents_df(spark, []))
    [row] = collect_rows(
        identify_languages(make_documents_df(spark, [(1, "text")]), untrained_model)
    )
    assert (row["lang_pred"], row["score"]) == ("und", 0)
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()
