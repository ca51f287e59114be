"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Everything here outlives an executor, so losing one never restarts a job from the sales lines.
"""

import tempfile
import uuid
import weakref
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, octet_length
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from fullyear.session import configured, is_local_mode

_BYTES_PER_VALUE = 16
_SIZE_OBSERVATION_NAME = "fullyear.size"
_MAX_PLAUSIBLE_BYTES = 2**256
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class TableSize(NamedTuple):
    """The row count and estimated uncompressed size of a table."""

    n_rows: int
    n_bytes: int


_sizes: weakref.WeakKeyDictionary[DataFrame, TableSize] = weakref.WeakKeyDictionary()
_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint folder in shared storage.

    `spark.checkpoint.dir` is required except in local mode.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="fullyear-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in shared storage."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage, recording its size in the same pass.

    A DataFrame that is already materialized is returned unchanged.
    """
    if rows in _sizes:
        return rows
    get_shared_folder(rows.sparkSession)
    byte_sums = [F.sum(size) for size in _variable_width_sizes(rows)]
    observed = rows.observe(_SIZE_OBSERVATION_NAME, count("*"), *byte_sums)
    result = observed.checkpoint()
    query = observed._jdf.queryExecution()
    # A checkpoint inherits its plan's size estimate, and joins multiply estimates. In a loop, the
    # digit count doubles on each iteration until big-integer arithmetic stalls query planning.
    if query.optimizedPlan().stats().sizeInBytes() > _MAX_PLAUSIBLE_BYTES:
        result = store(result)
    # An `Observation` would wait for a listener event, which a busy cluster may drop.
    metrics = query.observedMetrics().apply(_SIZE_OBSERVATION_NAME)
    n_rows, *n_bytes = (metrics.get(index) or 0 for index in range(1 + len(byte_sums)))
    _sizes[result] = TableSize(
        n_rows, n_rows * len(rows.columns) * _BYTES_PER_VALUE + sum(n_bytes)
    )
    return result


def materialize_partitioned(rows: DataFrame) -> DataFrame:
    """Materialize a repartitioned DataFrame, preserving its partitioning for downstream queries.

    AQE is disabled because a checkpoint only retains partitioning that is fixed before execution.
    """
    with configured(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return materialize(rows)


def get_materialized_size(materialized: DataFrame) -> TableSize:
    """Return the recorded size of a DataFrame returned by `materialize`."""
    return _sizes[materialized]


def store(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to Parquet in shared storage and read it back.

    Prefer this to `materialize` for large results: the files are compressed, reads benefit from
    column pruning, and Spark has accurate size statistics.
    """
    folder = write_scratch_table(rows, *partition_by)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    _folders[stored] = folder
    return stored


def get_storage_folder(stored: DataFrame) -> str:
    """Return the folder backing a DataFrame returned by `store`."""
    return _folders[stored]


def discard(*tables: DataFrame) -> None:
    """Delete tables created by `store` in this run. They must not be read afterwards."""
    for table in tables:
        spark = table.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def write_scratch_table(rows: DataFrame, *partition_by: str) -> str:
    """Write rows to a new scratch folder with shuffle file cleanup enabled, and return its path."""
    folder = scratch_folder(rows.sparkSession, "table")
    with configured(rows.sparkSession, {_SHUFFLE_CLEANUP_KEY: "true"}):
        rows.write.parquet(folder, partitionBy=list(partition_by), compression="zstd")
    return folder


def _variable_width_sizes(rows: DataFrame) -> Iterator[Column]:
    for field in rows.schema:
        match field.dataType:
            case StringType() | BinaryType():
                yield octet_length(field.name)
            case ArrayType(elementType=NumericType()):
                yield array_size(field.name) * _BYTES_PER_VALUE
            case ArrayType() | MapType() | StructType():
                yield octet_length(col(field.name).cast("string"))
