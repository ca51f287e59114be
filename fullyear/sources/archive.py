"""File archives: tables that store a folder tree as one row per file, with its path and bytes."""

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from fullyear.sources.paths import create_folder, open_location, qualify_path
from fullyear.workspace import scratch_folder


def restore_folder(archive: DataFrame) -> str:
    """Extract an archive into a new folder in shared storage and return the folder's path."""
    folder = create_folder(
        archive.sparkSession, scratch_folder(archive.sparkSession, "restored")
    )
    restore_files(archive, folder)
    return folder


def restore_files(archive: DataFrame, folder: str) -> None:
    """Extract an archive into a folder, writing the files on the executors.

    Each file is staged and then moved into place, so a failed task leaves no partial file.
    """
    spark = archive.sparkSession
    location = qualify_path(spark, folder)
    staging_location = qualify_path(spark, create_folder(spark, f"{folder}.drafts"))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = open_location(location)
        temp_path = f"{open_location(staging_location)[1]}/{uuid.uuid4().hex}"
        for batch in batches:
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["file_bytes"]
            ):
                target = posixpath.normpath(posixpath.join(base_path, path))
                if not target.startswith(f"{base_path}/"):
                    raise ValueError(f"The archived path leaves its folder: {path}")
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_py())
                file_system.create_dir(posixpath.dirname(target))
                file_system.move(temp_path, target)
            yield batch.select(["file_path"])

    files = archive.select("file_path", "file_bytes")
    files.mapInArrow(write_files, "file_path string").write.format("noop").mode(
        "append"
    ).save()
