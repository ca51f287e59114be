"""Test the predefined queries on stored tables, and the pipeline on synthetic documents."""

import hashlib
import random
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fullyear.llm import queries
from fullyear.workspace import store
from tests.building import make_df
from tests.comparing import assert_same_rows, rows_by_key, collect_rows
from tests.llm.samples import make_documents_df, generate_text, generate_words


@pytest.fixture(scope="module")
def documents(small_dir) -> dict[int, dict]:
    rows = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    return rows_by_key(rows, "doc_id")


def format_schema(df) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def token_ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_document_shards(spark, small_dir, documents):
    result_df = queries.document_shards(spark, small_dir)
    assert format_schema(result_df).startswith(
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
        "grown_shard int"
    )
    actual = rows_by_key(result_df, "doc_id")
    for doc_id, document in documents.items():
        content = document["text"].encode()
        assert actual[doc_id]["size"] == len(content) + 1
        assert actual[doc_id]["text_crc32"] == zlib.crc32(content)
    shard_sizes = Counter(row["shard"] for row in actual.values())
    assert sorted(shard_sizes) == list(range(8))
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1


def test_bpe_round_trip(spark, small_dir, documents, ids_of):
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(ids := ids_of(document["text"])),
            "ids_sha256": hashlib.sha256(token_ids_to_bytes(ids)).hexdigest(),
            "decoded_sha256": hashlib.sha256(document["text"].encode()).hexdigest(),
        }
        for doc_id, document in documents.items()
    ]
    assert_same_rows(queries.bpe_round_trip(spark, small_dir), expected)


def test_token_files(spark, small_dir, documents, ids_of):
    encoded = [[*ids_of(document["text"]), 0] for document in documents.values()]
    expected = [
        {
            "doc_id": n,
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": zlib.crc32(token_ids_to_bytes(ids)),
        }
        for n, ids, start in zip(
            documents, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
    assert_same_rows(queries.token_files(spark, small_dir), expected)


def test_packed_sequences(spark, small_dir, documents, ids_of):
    encoded = {
        doc_id: [*ids_of(document["text"]), 2] for doc_id, document in documents.items()
    }
    chunks = collect_rows(queries.packed_sequences(spark, small_dir))
    for chunk in chunks:
        ids = encoded[chunk["doc_id"]][chunk["start"] :][: chunk["length"]]
        assert chunk["ids_crc32"] == zlib.crc32(token_ids_to_bytes(ids))
    n_tokens = sum(map(len, encoded.values()))
    assert sum(chunk["length"] for chunk in chunks) == n_tokens
    assert len({chunk["sequence_id"] for chunk in chunks}) < 1.05 * n_tokens / 1024


def test_document_languages(spark, small_dir, documents):
    actual = rows_by_key(queries.document_languages(spark, small_dir), "doc_id")
    held_out = {
        doc_id for doc_id in documents if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert {doc_id for doc_id, row in actual.items() if row["held_out"]} == held_out
    assert (
        np.mean([actual[n]["lang_pred"] == documents[n]["lang"] for n in held_out])
        > 0.95
    )


def test_document_quality(spark, medium_dir):
    actual = rows_by_key(queries.document_quality(spark, medium_dir), "doc_id")
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    low_quality_kept, high_quality_kept = (
        [actual[r["doc_id"]]["keep"] for r in labels if r["quality"] == q]
        for q in (0, 1)
    )
    assert np.mean(high_quality_kept) > 0.97
    assert np.mean(low_quality_kept) < 0.3


def test_largest_inner_products(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.LARGEST_INNER_PRODUCTS_SQL).fetchall()
    result_df = queries.largest_inner_products(spark, small_dir)
    assert (
        format_schema(result_df)
        == "query_id bigint, rank int, vec_id bigint, score bigint"
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_nearest_embeddings(spark, large_dir):
    table = pq.read_table(f"{large_dir}/embeddings.parquet")
    ids, points = table["vec_id"].to_numpy(), np.array(table["embedding"].to_pylist())
    points /= np.linalg.norm(points, axis=1)[:, None]
    ground_truth = {
        (ids[query], ids[neighbour])
        for query in np.flatnonzero(ids % 50 == 0)
        for neighbour in np.argsort(-points @ points[query])[1:6]
    }
    actual = rows_by_key(
        queries.nearest_embeddings(spark, large_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(ground_truth)
    assert len(ground_truth & actual.keys()) >= 0.95 * len(ground_truth)


def test_reported_recall_is_measured_over_all_queries(spark, tmp_path):
    points = np.random.default_rng(7).normal(size=(901, 8))
    points /= np.linalg.norm(points, axis=1)[:, None]
    ids = np.arange(len(points)) * queries.QUERY_STRIDE
    table = pa.table({"vec_id": ids, "embedding": points.tolist()})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    nearest_ids = ids[np.argsort(-points @ points.T)[:, 1:6]]
    ground_truth = {
        (query, neighbour)
        for query, neighbours in zip(ids, nearest_ids)
        for neighbour in neighbours
    }
    actual = rows_by_key(
        queries.nearest_embeddings(spark, str(tmp_path)), "query_id", "vec_id"
    )
    recall = len(ground_truth & actual.keys()) / len(ground_truth)
    assert {row["measured_recall"] for row in actual.values()} == {recall}


def test_each_pipeline_stage_drops_expected_documents(spark, tmp_path, definition):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, 20, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 60)
    ]
    rows += [
        (200, None, "aa"),
        (201, "12 345", None),
        (202, " | ".join(generate_words(rng, 90)), "aa"),
    ]
    rows += [(203, rows[0][1], None), (204, rows[1][1] + " Ein.", "bb"), rows[2]]
    labels = [(n, 1, 0) for n in range(10, 120)] + [(202, None, None)]
    make_df(spark, labels, "doc_id bigint, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    documents_df, id_counts_by_stage = make_documents_df(spark, rows), [
        Counter(row[0] for row in rows)
    ]
    for _, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == ["doc_id", "text", "lang"]
        documents_df = store(stage(spark, documents_df, str(tmp_path)))
        id_counts_by_stage.append(
            Counter(row["doc_id"] for row in collect_rows(documents_df))
        )
    raw, language_filtered, quality_filtered, deduplicated, packed = id_counts_by_stage
    assert sorted(raw - language_filtered) == [200, 201]
    assert 202 not in quality_filtered
    assert len(language_filtered - quality_filtered) <= 4
    assert sorted(quality_filtered - deduplicated) == [2, 203, 204]
    assert packed.keys() == deduplicated.keys()


def test_pipeline_handles_empty_tables(spark, tmp_path, definition):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = make_df(spark, [], "doc_id bigint, quality int, toxic int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
