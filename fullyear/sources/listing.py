"""List sales folders and select the files to load, without opening them.

Spark's file sources silently skip empty files and names that start with `_` or `.`. An empty
period file is an error that must be reported, so folders are listed through the file system API.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, size, split, when

from fullyear.functions.periods import (
    has_period,
    has_sales_suffix,
    is_period_file,
    month_label,
    year_label,
)
from fullyear.settings import DEFAULTS, Settings
from fullyear.sources.paths import open_location, qualify_path, require_folder
from fullyear.workspace import materialize

_LISTING_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("n_bytes", pa.int64()),
        ("modified_at", pa.timestamp("us", "UTC")),
    ]
)


class FileSet(NamedTuple):
    """Files under the qualified path `root`; `files` has `file_path` (relative) and `n_bytes`."""

    root: str
    files: DataFrame

    def where(self, condition: Column) -> "FileSet":
        return FileSet(self.root, self.files.where(condition))


def list_files(spark: SparkSession, folder: str, recursive: bool = False) -> FileSet:
    """Return a snapshot of a folder's files. If `recursive`, list subfolders in parallel tasks."""
    require_folder(spark, folder)
    root = qualify_path(spark, folder)
    file_system, base_path = open_location(root)
    entries = file_system.get_file_info(fs.FileSelector(base_path))
    files = spark.createDataFrame(
        pa.Table.from_batches([_build_listing_batch(entries, base_path)])
    )
    subfolders = [
        entry.path for entry in entries if entry.type == fs.FileType.Directory
    ]
    if not (recursive and subfolders):
        return FileSet(root, files)

    def list_subfolders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_file_system, _ = open_location(root)
        for batch in batches:
            for path in batch["path"].to_pylist():
                nested_entries = task_file_system.get_file_info(
                    fs.FileSelector(path, recursive=True)
                )
                yield _build_listing_batch(nested_entries, base_path)

    subfolders_df = spark.createDataFrame(pa.table({"path": subfolders}))
    return FileSet(
        root,
        materialize(
            files.union(subfolders_df.mapInArrow(list_subfolders, files.schema))
        ),
    )


def _build_listing_batch(entries: list[fs.FileInfo], base_path: str) -> pa.RecordBatch:
    files = [entry for entry in entries if entry.is_file]
    paths = [file.path.removeprefix(base_path).lstrip("/") for file in files]
    return pa.record_batch(
        [paths, [file.size for file in files], [file.mtime for file in files]],
        schema=_LISTING_SCHEMA,
    )


def list_period_files(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> FileSet:
    """List the period files to load from a sales folder."""
    return list_files(spark, folder).where(
        is_period_file("file_path", settings.max_period)
    )


def list_delivery_files(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> FileSet:
    """List the period files of all deliveries, treating each direct subfolder as one delivery."""
    path_parts = split("file_path", "/")
    return list_files(spark, folder, recursive=True).where(
        (size(path_parts) == 2)
        & is_period_file(get(path_parts, 1), settings.max_period)
    )


def select_period_files(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List all files under a sales folder, with a `verdict` of 'selected' or the skip reason."""
    path = col("file_path")
    status = (
        when(path.contains("/"), "subfolder")
        .when(~has_sales_suffix(path), "suffix")
        .when(~has_period(path, settings.max_period), "period")
        .otherwise("selected")
    )
    return list_files(spark, folder, recursive=True).files.select(
        path,
        status.alias("verdict"),
        when(status == "selected", year_label(path)).alias("year"),
        when(status == "selected", month_label(path).try_cast("int")).alias("month"),
        "n_bytes",
    )
