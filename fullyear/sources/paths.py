"""File system helpers that resolve paths consistently for Spark readers and Python tasks."""

import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_MAX_CONCURRENT_MOVES = 32


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, falling back to the cluster's default file system."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system.makeQualified(hadoop_path).toString()


def open_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to its Arrow file system and path. Safe to call on executors."""
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(//[^/]*)?(.*)", location, re.S
    ).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    file_system, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{authority}/"
    )
    return file_system, root.rstrip("/") + path


def open_path(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Qualify a user-supplied path and resolve it with `open_location`."""
    return open_location(qualify_path(spark, path))


def get_path_info(spark: SparkSession, path: str) -> fs.FileInfo:
    """Return the metadata for a path, including its type and size."""
    file_system, fs_path = open_path(spark, path)
    return file_system.get_file_info(fs_path)


def require_folder(spark: SparkSession, path: str) -> None:
    """Raise `FileNotFoundError` unless a folder exists at the path."""
    if get_path_info(spark, path).type != fs.FileType.Directory:
        raise FileNotFoundError(f"No such folder: {path}")


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder with its parents, and return its path."""
    file_system, fs_path = open_path(spark, path)
    file_system.create_dir(fs_path)
    return path


def create_empty_folder(spark: SparkSession, path: str) -> str:
    """Create a folder as in `create_folder`, but raise `FileExistsError` if it is not empty."""
    file_system, fs_path = open_path(spark, path)
    if file_system.get_file_info(fs.FileSelector(fs_path, allow_not_found=True)):
        raise FileExistsError(f"The folder is not empty: {path}")
    return create_folder(spark, path)


@contextmanager
def whole_file(location: str) -> Iterator[NativeFile]:
    """Write to a temporary file and move it into place on success. Safe to call on executors."""
    file_system, path = open_location(location)
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.draft"
    file_system.create_dir(posixpath.dirname(path))
    stream = file_system.open_output_stream(temp_path)
    try:
        with stream:
            yield stream
    except Exception:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def move_files(file_system: fs.FileSystem, source_to_target: Mapping[str, str]) -> None:
    """Move each file unless its target exists. Runs concurrently because object stores are slow."""

    def move_if_absent(source: str, target: str) -> None:
        if not file_system.get_file_info(target).is_file:
            file_system.move(source, target)

    for folder in set(map(posixpath.dirname, source_to_target.values())):
        file_system.create_dir(folder)
    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        list(pool.map(move_if_absent, source_to_target, source_to_target.values()))


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))
