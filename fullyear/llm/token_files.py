"""Store a tokenized corpus as flat files that a training job can memory-map.

A folder holds any number of parts, in ascending `doc_id` order. Each part consists of three
headerless files of little-endian integers:

- `<name>.tokens`: the concatenated token IDs of its documents (uint16 if the vocabulary fits,
  otherwise uint32);
- `<name>.offsets`: each document's start offset within the part, then the end offset (uint64);
- `<name>.ids`: the `doc_id` of each document (int64). Null IDs sort last and are not stored.

The Parquet table `manifest` lists the parts, each with its `base`: the number of tokens in all
earlier parts. It is written last and only references files from successful task attempts.
"""

import math
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64
from tokenizers import Tokenizer

from fullyear.llm.ragged import Ragged, iter_block_slices
from fullyear.llm.tables import BatchStream, text_or_empty
from fullyear.llm.tokenizing import LibraryEncoder, ids_column, ids_type, read_tokenizer
from fullyear.sources.paths import (
    literal_path,
    create_folder,
    open_location,
    get_path_info,
    qualify_path,
)
from fullyear.workspace import materialize

_OFFSET = np.dtype("<u8")
_DOC_ID = np.dtype("<i8")
_PART_SCHEMA = (
    "part int, name string, dtype string, n_documents bigint, n_tokens bigint"
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    eos_token_id: int,
    tokenizer_path: str | None = None,
    documents_per_part: int = 25_000,
) -> DataFrame:
    """Tokenize documents, write the token files to `folder` and return the manifest.

    Each text is encoded in full and followed by `eos_token_id`, so a null or empty text produces
    only that token. Rows are not deduplicated. Ties on `doc_id` are broken by a hash of the text,
    and null IDs sort last. Columns other than `doc_id` and `text` are ignored. Empty input produces
    an empty manifest.

    Raises:
        FileExistsError: If the folder already contains a completed corpus.
    """
    spark = documents.sparkSession
    if get_path_info(spark, f"{folder}/manifest").type != fs.FileType.NotFound:
        raise FileExistsError(f"{folder} already holds token files")
    location = qualify_path(spark, create_folder(spark, folder))
    tokenizer_json = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    max_token_id = max(
        eos_token_id, *Tokenizer.from_str(tokenizer_json.value).get_vocab().values()
    )
    dtype = "<u2" if max_token_id < 1 << 16 else "<u4"

    def write_partition(batches: BatchStream) -> BatchStream:
        if (first_batch := next(batches, None)) is not None:
            encoder = LibraryEncoder(tokenizer_json.value)
            encoded_blocks = (
                (batch["doc_id"][block], token_ids.ending_in(eos_token_id))
                for batch in chain([first_batch], batches)
                for block, token_ids in encoder.encode(batch["text"])
            )
            yield _write_part(encoded_blocks, location, dtype)

    n_parts = math.ceil(documents.count() / documents_per_part)
    sort_keys = (asc_nulls_last("doc_id"), xxhash64("text"))
    parts = materialize(
        documents.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
        .repartitionByRange(
            max(n_parts, spark.sparkContext.defaultParallelism), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _PART_SCHEMA)
    )
    # There is only one small row per part, so a single-partition window is safe.
    base = F.sum("n_tokens").over(Window.partitionBy("dtype").orderBy("part")) - col(
        "n_tokens"
    )
    parts.withColumn("base", base).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per part: `part`, `name`, NumPy `dtype`, `n_documents`, `n_tokens`, `base`."""
    reader = spark.read.schema(f"{_PART_SCHEMA}, base bigint")
    return reader.parquet(literal_path(f"{folder}/manifest"))


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (corpus offset), `n_tokens` and `token_ids`."""
    location = qualify_path(spark, folder)

    def read_parts(batches: BatchStream) -> BatchStream:
        for batch in batches:
            for part in batch.to_pylist():
                yield from _read_part(location, part, packed)

    manifest = read_manifest(spark, folder)
    return manifest.repartitionById(max(manifest.count(), 1), "part").mapInArrow(
        read_parts,
        f"doc_id bigint, start bigint, n_tokens bigint, token_ids {ids_type(packed)}",
    )


def _write_part(
    encoded_blocks: Iterator[tuple[pa.Array, Ragged]], location: str, dtype: str
) -> pa.RecordBatch:
    partition_id = TaskContext.get().partitionId()
    # Unique file names keep failed or speculative attempts from corrupting each other's output.
    name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}"
    file_system, path = open_location(f"{location}/{name}")
    n_documents = n_tokens = 0
    with (
        file_system.open_output_stream(f"{path}.tokens") as token_file,
        file_system.open_output_stream(f"{path}.offsets") as offset_file,
        file_system.open_output_stream(f"{path}.ids") as id_file,
    ):
        offset_file.write(np.zeros(1, _OFFSET))
        for doc_ids, token_ids in encoded_blocks:
            token_file.write(token_ids.values.astype(dtype))
            offset_file.write((n_tokens + token_ids.offsets[1:]).astype(_OFFSET))
            id_file.write(doc_ids.drop_null().to_numpy().astype(_DOC_ID))
            n_documents, n_tokens = n_documents + len(token_ids), n_tokens + len(
                token_ids.values
            )
    return pa.record_batch(
        {
            "part": pa.array([partition_id], pa.int32()),
            "name": [name],
            "dtype": [dtype],
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
        }
    )


def _read_part(location: str, part: dict, packed: bool) -> BatchStream:
    stem = f"{location}/{part['name']}"
    dtype = np.dtype(part["dtype"])
    with (
        _open_mapped(f"{stem}.tokens") as token_file,
        _open_mapped(f"{stem}.offsets") as offset_file,
        _open_mapped(f"{stem}.ids") as id_file,
    ):
        offsets = np.frombuffer(offset_file.read_buffer(), _OFFSET).astype(np.int64)
        non_null_ids = pa.array(np.frombuffer(id_file.read_buffer(), _DOC_ID))
        doc_ids = pa.concat_arrays(
            [
                non_null_ids,
                pa.nulls(part["n_documents"] - len(non_null_ids), non_null_ids.type),
            ]
        )
        lengths = np.diff(offsets)
        for block in iter_block_slices(lengths * dtype.itemsize):
            data = token_file.read_buffer(lengths[block].sum() * dtype.itemsize)
            token_ids = Ragged.of_lengths(np.frombuffer(data, dtype), lengths[block])
            if len(token_ids.values) != token_ids.offsets[-1]:
                raise OSError(f"{stem}.tokens is cut short")
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[block],
                    "start": part["base"] + offsets[block],
                    "n_tokens": lengths[block],
                    "token_ids": ids_column(token_ids, packed),
                }
            )


def _open_mapped(location: str) -> pa.NativeFile:
    """Memory-map a local or mounted file, falling back to range reads for object stores."""
    file_system, path = open_location(location)
    if isinstance(file_system, fs.LocalFileSystem):
        return pa.memory_map(path)
    return file_system.open_input_file(path)
