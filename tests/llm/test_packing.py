"""Tests for best-fit sequence packing against a brute-force search. All texts are synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from fullyear.llm.packing import (
    OpenSequences,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from tests.building import make_df
from tests.comparing import rows_by_key, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def brute_force_bin_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def get_contiguous_bin_loads(packed_rows: list[dict]) -> list[int]:
    loads = Counter()
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == loads[row["sequence_id"]]
        loads[row["sequence_id"]] += row["length"]
    return sorted(loads.values())


@pytest.mark.parametrize("capacity", [1, 7, 64, 1000])
def test_best_fit_search_matches_brute_force(capacity):
    lengths = sorted(
        random.Random(1).choices(range(1, capacity + 1), k=500), reverse=True
    )
    sequences = OpenSequences(capacity)
    packed_rows = [
        dict(zip(("sequence_id", "offset"), sequences.place(n)), length=n)
        for n in lengths
    ]
    assert get_contiguous_bin_loads(packed_rows) == brute_force_bin_loads(
        lengths, capacity
    )


def test_grouped_packing_adds_few_sequences_despite_duplicate_rows(spark):
    rng = random.Random(2)
    rows = [(n, 0, rng.randint(1, 100)) for n in range(2000)] + [(5, 0, 30)] * 1000
    packed_rows = collect_rows(
        pack_chunks(make_df(spark, rows, PIECE_SCHEMA), 100, pieces_per_group=750)
    )
    loads = get_contiguous_bin_loads(packed_rows)
    assert (len(packed_rows), loads[-1]) == (3000, 100)
    assert len(loads) <= 1.01 * len(
        brute_force_bin_loads([row[2] for row in rows], 100)
    )
    assert max(Counter(row["sequence_id"] >> 36 for row in packed_rows).values()) < 900


def test_preserves_unpackable_chunks_and_extra_columns(spark):
    chunks_df = make_df(
        spark, [(None, None, 4), (2, 0, None), (3, 0, 0), (4, 0, 11)], PIECE_SCHEMA
    )
    conflicting_df = with_conflicting_columns(
        chunks_df, ["offset", "group", "row", "spot", "_metadata"]
    )
    packed_by_id = rows_by_key(pack_chunks(conflicting_df, 10), "doc_id")
    assert [packed_by_id[doc_id]["offset"] for doc_id in (None, 2, 3, 4)] == [
        0,
        None,
        None,
        None,
    ]
    assert {(row["group"], row["row"]) for row in packed_by_id.values()} == {
        ("group", "row")
    }


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(random.Random(3), 3000),
                " a" * 63,
                " a" * 64,
            ]
        )
    )
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts.items()), ["length", "piece"]
    ).coalesce(2)
    packed_df = pack_chunks(chunk_documents(documents_df, 64, 2), 64)
    sequences = rows_by_key(assemble_sequences(packed_df), "sequence_id")
    chunks = collect_rows(packed_df)
    reconstructed = defaultdict(list)
    for row in sorted(chunks, key=lambda row: row["piece"]):
        assert row["start"] == len(reconstructed[row["doc_id"]])
        assert row["piece"] == 0 or row["length"] == 64
        tokens = sequences[row["sequence_id"]]["token_ids"]
        reconstructed[row["doc_id"]] += tokens[row["offset"] :][: row["length"]]
    assert reconstructed == {
        doc_id: [*ids_of(text), 2] for doc_id, text in texts.items()
    }
    assert get_contiguous_bin_loads(chunks) == brute_force_bin_loads(
        [row["length"] for row in chunks], 64
    )


def test_empty_input_returns_no_sequences(spark, definition):
    assert assemble_sequences(
        pack_chunks(chunk_documents(make_documents_df(spark, []), 8, 2), 8)
    ).isEmpty()
