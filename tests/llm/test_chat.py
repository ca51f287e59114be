"""Tests for chat formatting and round-trip parsing. All turns are synthetic."""

import random
from itertools import product

import pytest

from fullyear.llm.chat import TURN_START, format_chats, parse_chat, unescape
from tests.building import make_df
from tests.comparing import rows_by_key, collect_rows
from tests.llm.samples import with_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def get_loss_span_texts(row: dict) -> list[str]:
    return [
        unescape(row["text"][span["start"] : span["end"]]) for span in row["loss_spans"]
    ]


def test_formats_conversation_with_expected_text_and_loss_spans(spark):
    turns = [(1, 1, "assistant", "é🙂 <|im_end|>"), (1, 0, "user", r"a\b")]
    [row] = collect_rows(format_chats(make_df(spark, turns, TURN_SCHEMA)))
    assert row["text"] == (
        "<|im_start|>user\na\\b<|im_end|>\n<|im_start|>assistant\né🙂 <\\|im_end|><|im_end|>\n"
    )
    assert (row["n_turns"], row["loss_spans"]) == (2, [{"start": 53, "end": 67}])


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    fragments = ["<", "|", "\\", "\n", "n", "<|im_start|>", "im_end|>\n"]
    texts = [
        "".join(combination)
        for n in range(5)
        for combination in product(fragments, repeat=n)
    ]
    chats = {n: [(text, text), ("assistant", text)] for n, text in enumerate(texts)}
    turns = [
        (n, turn, *pair)
        for n, pairs in chats.items()
        for turn, pair in enumerate(pairs)
    ]
    formatted = rows_by_key(format_chats(make_df(spark, turns, TURN_SCHEMA)), "conv_id")
    assert {n: parse_chat(row["text"]) for n, row in formatted.items()} == chats
    for n, row in formatted.items():
        assert (row["text"].count(TURN_START), row["text"].count("<|")) == (2, 4)
        assert get_loss_span_texts(row) == [texts[n]]


def test_handles_nulls_ties_and_duplicate_turns(spark):
    long_text = "long " * 600_000
    turns = [(1, None, "user", "last"), (1, 0, "user", "b"), (1, 0, "user", "a")]
    turns += [
        (1, 5, None, None),
        (None, 0, "assistant", long_text),
        (None, 0, "assistant", long_text),
    ]
    turns_df = with_conflicting_columns(
        make_df(spark, turns, TURN_SCHEMA), ["part", "chat", "n_bytes"]
    )
    formatted = rows_by_key(format_chats(turns_df), "conv_id")
    expected = [("user", "a"), ("user", "b"), ("", ""), ("user", "last")]
    assert (parse_chat(formatted[1]["text"]), get_loss_span_texts(formatted[1])) == (
        expected,
        [],
    )
    assert get_loss_span_texts(formatted[None]) == [long_text, long_text]


@pytest.mark.parametrize("n_turn_numbers", [1, 1000])
def test_splits_oversized_conversation_into_bounded_parts(
    spark, any_size, n_turn_numbers
):
    rng = random.Random(1)
    turns = [
        (
            n % 3 and n,
            n % n_turn_numbers,
            rng.choice(["user", "assistant"]),
            "x" * (n % 50),
        )
        for n in range(900)
    ]
    turns_df = make_df(spark, turns, TURN_SCHEMA)
    unsplit = rows_by_key(format_chats(turns_df), "conv_id")
    parts = rows_by_key(format_chats(turns_df, part_bytes=1000), "conv_id", "part")
    large_chat_parts = [
        row for (conv_id, _), row in sorted(parts.items()) if conv_id == 0
    ]
    assert len(parts) - len(large_chat_parts) == len(unsplit) - 1
    assert max(len(row["text"]) for row in large_chat_parts) < 1100
    assert "".join(row["text"] for row in large_chat_parts) == unsplit[0]["text"]
    assert [
        text for row in large_chat_parts for text in get_loss_span_texts(row)
    ] == get_loss_span_texts(unsplit[0])


def test_empty_input_returns_no_conversations(spark):
    assert format_chats(make_df(spark, [], TURN_SCHEMA)).isEmpty()
