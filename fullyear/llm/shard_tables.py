"""Scratch tables with one row per shard, storing numeric arrays as compressed blobs."""

import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fullyear.llm.ragged import release_arrow_memory
from fullyear.llm.tables import BatchStream
from fullyear.sources.paths import open_location
from fullyear.workspace import discard, get_storage_folder, store

MESSAGE_SCHEMA = "shard int, entries binary, sender int"

_BLOB_HEADER_FORMAT = "<3sq"
# Each task builds several shards sequentially to amortize its startup cost.
_SHARDS_PER_TASK = 4


@dataclass(frozen=True)
class ShardTable:
    """A table storing shard `n` in `parts[n % len(parts)]`. Shards without messages have no row."""

    parts: tuple[DataFrame, ...]

    @property
    def rows(self) -> DataFrame:
        return reduce(DataFrame.union, self.parts)

    @property
    def locations(self) -> list[str]:
        return [get_storage_folder(part) for part in self.parts]

    def messages(self, message_fn: Callable[[dict], pa.RecordBatch]) -> DataFrame:
        """Generate messages by applying `message_fn` to each row.

        `message_fn` returns the destination `shard` and its `entries`. The source row's shard is
        added as `sender`.
        """

        def generate_messages(batches: BatchStream) -> BatchStream:
            for batch in batches:
                for row_index in range(len(batch)):
                    release_arrow_memory()
                    (row,) = batch.slice(row_index, 1).to_pylist()
                    outgoing = message_fn(row)
                    yield outgoing.append_column(
                        "sender", np.full(len(outgoing), row["shard"], np.int32)
                    )

        return self.rows.mapInArrow(generate_messages, MESSAGE_SCHEMA)

    def narrowed(self, *columns: str) -> "ShardTable":
        """Store a new table with only `shard` and the given columns, and discard this one."""
        projected = ShardTable((store(self.rows.select("shard", *columns), "shard"),))
        self.discard()
        return projected

    def discard(self) -> None:
        discard(*self.parts)


def build_shard_table(
    messages: DataFrame,
    build_fn: Callable[[pa.Table], dict],
    columns_ddl: str,
    n_shards: int,
    n_turns: int = 1,
) -> ShardTable:
    """Group messages by shard, reduce each group to one row with `build_fn`, and store the result.

    Shards are processed in up to `n_turns` passes, each freeing its shuffle files before the next.
    """
    schema = StructType.fromDDL(f"{columns_ddl}, shard int")
    arrow_schema = to_arrow_schema(schema)

    def build_row(shard_messages: pa.Table) -> pa.Table:
        release_arrow_memory()
        row = {**build_fn(shard_messages), "shard": shard_messages["shard"][0].as_py()}
        return pa.Table.from_pylist([row], arrow_schema)

    parts, n_turns = [], min(n_turns, n_shards)
    n_cores = messages.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_shards // n_turns // _SHARDS_PER_TASK, min(n_shards, n_cores))
    for pass_id in range(n_turns):
        pass_df = messages.where(col("shard") % n_turns == pass_id).repartition(
            n_tasks, "shard"
        )
        shard_rows = pass_df.groupBy("shard").applyInArrow(build_row, schema)
        parts.append(store(shard_rows, "shard"))
    return ShardTable(tuple(parts))


def read_shard(locations: Sequence[str], shard_id: int) -> dict | None:
    """Read a shard's row from within a task, or return None if the shard is empty."""
    file_system, path = open_location(
        f"{locations[shard_id % len(locations)]}/shard={shard_id}"
    )
    if file_system.get_file_info(path).type == fs.FileType.NotFound:
        # A missing partition is an empty shard. List the parent to fail if the table is unreachable.
        file_system.get_file_info(fs.FileSelector(path.rpartition("/")[0]))
        return None
    table = pq.read_table(
        path, filesystem=file_system, partitioning=None, use_threads=False
    )
    return table.to_pylist()[0]


def compress_array(values: np.ndarray) -> bytes:
    """Compress a numeric array with zstd, byte-shuffling first as high-order bytes vary little."""
    byte_planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T
    header = struct.pack(_BLOB_HEADER_FORMAT, values.dtype.str.encode(), values.nbytes)
    return header + pa.compress(byte_planes.copy().ravel(), "zstd", asbytes=True)


def decompress_array(blob: bytes) -> np.ndarray:
    """Decompress a blob written by `compress_array` into a flat array."""
    dtype_code, n_bytes = struct.unpack_from(_BLOB_HEADER_FORMAT, blob)
    dtype = np.dtype(dtype_code.decode())
    payload = blob[struct.calcsize(_BLOB_HEADER_FORMAT) :]
    byte_planes = np.frombuffer(pa.decompress(payload, n_bytes, "zstd"), np.uint8)
    return np.column_stack(byte_planes.reshape(dtype.itemsize, -1)).ravel().view(dtype)
