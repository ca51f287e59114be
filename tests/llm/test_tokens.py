"""Test encoding, decoding and token files against the `tokenizers` library on synthetic text."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fullyear.llm import bpe, tokenizing
from fullyear.llm.merge_tree import MergeTable
from fullyear.llm.ragged import Ragged
from fullyear.llm.token_files import read_token_files, write_token_files
from fullyear.llm.tokenizing import LibraryEncoder, read_tokenizer
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t.,'!as1é漢\u00a0\u3000<|",
    "'ll",
    "the",
    "  ",
    "\n\n",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
LONG_TEXT = generate_text(random.Random(1), 50_000)


def encode_texts(encoder, texts: list) -> list[list[int]]:
    blocks = encoder.encode(pa.array(texts, pa.string()))
    return [ids[row].tolist() for _, ids in blocks for row in range(len(ids))]


@pytest.fixture(scope="module", params=[bpe.BytePairCodec, LibraryEncoder])
def encoder(request, definition):
    return request.param(definition)


@settings(max_examples=400, deadline=None, database=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=20), max_size=6))
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encode_texts(encoder, texts) == list(map(ids_of, texts))


def test_full_cache_does_not_affect_encoding(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 3)
    monkeypatch.setattr(tokenizing, "_NEW_WORDS_AT_ONCE", 4)
    for _ in range(2):
        assert encode_texts(encoder, EDGE_CASE_TEXTS) == list(
            map(ids_of, EDGE_CASE_TEXTS)
        )


def apply_merges_naively(symbols: list[int], merges: list[tuple]) -> list[int]:
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    while candidates := [
        (ranks[p], i) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks
    ]:
        rank, i = min(candidates)
        symbols = [*symbols[:i], merges[rank][2], *symbols[i + 2 :]]
    return symbols


@pytest.mark.parametrize("seed", range(5))
def test_merges_leftmost_lowest_rank_pair_first(seed):
    rng = random.Random(seed)
    pairs = rng.sample([(left, right) for left in range(6) for right in range(6)], 20)
    merges = [(*pair, rng.randrange(8)) for pair in pairs]
    words = [
        rng.choices(range(3), k=n) for n in [*range(20), 64, 65, 256, 257, 512, 700]
    ]
    ragged_words = Ragged.of_lengths(
        np.concatenate(words).astype(int), list(map(len, words))
    )
    result = MergeTable(merges).merge(ragged_words)
    assert result.to_lists().to_pylist() == [
        apply_merges_naively(word, merges) for word in words
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_encode_decode_round_trips_edge_case_rows(spark, ids_of, packed):
    rows = [*enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]), (None, "twice"), (None, "twice")]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), ["token_ids", "decoded", "ids"]
    )
    documents_df = documents_df.coalesce(2)
    decoded_rows = collect_rows(bpe.decode(bpe.encode(documents_df, packed=packed)))
    assert collect_rows(bpe.round_trip(documents_df, packed=packed)) == decoded_rows
    for (doc_id, text), row in zip(rows, decoded_rows, strict=True):
        ids = (
            np.frombuffer(row["token_ids"], "<u4").tolist()
            if packed
            else row["token_ids"]
        )
        assert (row["doc_id"], row["ids"], row["decoded"]) == (
            doc_id,
            "ids",
            text or "",
        )
        assert ids == ids_of(text)


def test_decoding_malformed_and_unknown_ids_matches_library(spark, tokenizer, ids_of):
    rng = random.Random(2)
    id_lists = [rng.choices(range(256), k=6) for _ in range(200)]
    id_lists += [ids_of("🙂")[:1], [50256, 99999, 5]]
    df = make_df(
        spark, [(ids,) for ids in [*id_lists, None, [None, -1]]], "token_ids array<int>"
    )
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row["decoded"] for row in collect_rows(bpe.decode(df.coalesce(1)))] == [
        *expected,
        "",
        "",
    ]


def test_non_byte_level_tokenizer_requires_library_encoder(spark, definition):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    word_tokenizer = Tokenizer.from_file(path)
    expected = [
        word_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    assert (
        encode_texts(LibraryEncoder(read_tokenizer(path)), EDGE_CASE_TEXTS) == expected
    )
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(make_documents_df(spark, []), path)


def test_token_files_contain_all_documents_in_order(spark, tmp_path, ids_of):
    rows = [
        (-(2**62), LONG_TEXT),
        *enumerate(EDGE_CASE_TEXTS),
        (99, "twice"),
        (99, "twice"),
        (None, "z"),
    ]
    shuffled = random.Random(3).sample(rows, len(rows))
    documents_df = with_conflicting_columns(
        make_documents_df(spark, shuffled), ["part", "start", "n_tokens"]
    )
    output_dir = str(tmp_path / "a [corpus]")
    manifest = collect_rows(
        write_token_files(documents_df, output_dir, 7, documents_per_part=2).sort(
            "part"
        )
    )
    expected_ids = [[*ids_of(text), 7] for _, text in rows]
    starts = np.cumsum([0, *map(len, expected_ids)]).tolist()

    def open_memmap(part: dict, suffix: str, dtype: str) -> np.ndarray:
        return np.memmap(Path(output_dir, part["name"] + suffix), dtype, "r")

    assert len(manifest) > 3
    all_tokens = np.concatenate(
        [open_memmap(part, ".tokens", "<u2") for part in manifest]
    )
    assert np.array_equal(all_tokens, np.concatenate(expected_ids))
    offsets = [
        part["base"] + open_memmap(part, ".offsets", "<u8")[:-1] for part in manifest
    ]
    assert np.concatenate(offsets).tolist() == starts[:-1]

    # An orphaned file from a failed task is not in the manifest, so the reader must ignore it.
    Path(output_dir, "tokens-000001-lost.tokens").write_bytes(b"\1\0")
    actual_rows = [
        tuple(row.values()) for row in collect_rows(read_token_files(spark, output_dir))
    ]
    expected_rows = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, expected_ids)
    ]
    assert sorted(actual_rows, key=lambda row: row[1]) == expected_rows
    with pytest.raises(FileExistsError):
        write_token_files(documents_df, output_dir, 7)


def test_token_files_use_wider_dtype_for_large_ids(spark, tmp_path, ids_of):
    write_token_files(make_documents_df(spark, [(1, "hi")]), str(tmp_path), 70_000)
    assert read_token_files(spark, str(tmp_path)).first().token_ids == [
        *ids_of("hi"),
        70_000,
    ]


def test_empty_input_produces_no_tokens(spark, tmp_path, definition):
    assert bpe.round_trip(make_documents_df(spark, [])).isEmpty()
    assert write_token_files(make_documents_df(spark, []), str(tmp_path), 0).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
