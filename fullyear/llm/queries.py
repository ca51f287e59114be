"""Predefined queries over a directory of `documents`, `labels` and `embeddings` Parquet tables.

Each query applies one operator to a full table. When the operator's output is large, the query
returns sizes and checksums instead, which can be compared across runs or implementations.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor, length, lit, sha2, transform, when

from fullyear.llm import bpe
from fullyear.llm.approximate_search import (
    build_index,
    calibrate,
    search_with_min_recall,
)
from fullyear.llm.exact_search import exact_top_k
from fullyear.llm.hilbert import assign_hilbert_shards
from fullyear.llm.language_id import fit_language_identifier, identify_languages
from fullyear.llm.near_duplicates import cluster_near_duplicates
from fullyear.llm.packing import chunk_documents, pack_chunks
from fullyear.llm.quality import evaluate_quality
from fullyear.llm.tables import text_or_empty
from fullyear.llm.token_files import read_token_files, write_token_files
from fullyear.llm.tokenizing import TOKEN_ID
from fullyear.sources.paths import literal_path
from fullyear.workspace import scratch_folder

N_SHARDS = 8
SHARD_DIMENSIONS = ("lang", "source", "size")
FILE_END_ID = 0
SEQUENCE_END_ID = 2
SEQUENCE_TOKENS = 1024
N_NEIGHBOURS = 5
QUERY_STRIDE = 50
QUANTISATION_STEPS = 256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality and not labelled as toxic."""
    is_trusted = (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    return read_table(spark, data_dir, "labels").where(is_trusted).select("doc_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, clustering by metadata with equal rows per shard."""
    text_bytes = text_or_empty().cast("binary")
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_hilbert_shards(
        metadata, SHARD_DIMENSIONS, N_SHARDS, ["text_crc32", "doc_id"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model fit on trusted text, and its `keep` flag."""
    documents = read_table(spark, data_dir, "documents")
    return evaluate_quality(documents, trusted_ids(spark, data_dir)).drop("row_key")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, and flag the document to keep in each cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third out of training to measure accuracy."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.eqNullSafe(True).alias("held_out")
    )
    model = fit_language_identifier(documents.where(~col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, find the top 5 other vectors by inner product after quantisation."""
    quantised = transform(
        col("embedding").cast("array<double>"),
        lambda x: when(F.abs(x) < math.inf, floor(x * QUANTISATION_STEPS)),
    )
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantised
    )
    return exact_top_k(
        vectors.where(col("vec_id") % QUERY_STRIDE == 0), vectors, N_NEIGHBOURS
    )


LARGEST_INNER_PRODUCTS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor({QUANTISATION_STEPS} * CAST(x AS DOUBLE)) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.steps, v.steps)::BIGINT AS score
    FROM vectors q JOIN vectors v ON v.vec_id <> q.vec_id
    WHERE q.vec_id % {QUERY_STRIDE} = 0
)
SELECT query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id, score
FROM scored QUALIFY rank <= {N_NEIGHBOURS}
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, find 5 approximate nearest neighbours by cosine and report recall."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % QUERY_STRIDE == 0)
    index = build_index(vectors)
    leaf_visits = calibrate(index, queries, N_NEIGHBOURS).leaf_visits
    return search_with_min_recall(index, queries, N_NEIGHBOURS, leaf_visits)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(read_table(spark, data_dir, "documents"), packed=True).select(
        "doc_id",
        (length("token_ids") / TOKEN_ID.itemsize).cast("bigint").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, length and checksum."""
    output_dir = output or scratch_folder(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), output_dir, FILE_END_ID)
    return read_token_files(spark, output_dir, packed=True).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to every document chunk."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def packing_plan(documents: DataFrame) -> DataFrame:
    """Pack documents, replacing each chunk's token ids with a checksum to avoid shuffling them."""
    chunks = chunk_documents(documents, SEQUENCE_TOKENS, SEQUENCE_END_ID, packed=True)
    chunk_checksums = chunks.withColumn("ids_crc32", crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_chunks(chunk_checksums, SEQUENCE_TOKENS)
