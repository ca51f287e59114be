"""Publish the last successful run's output as a plain Parquet folder for downstream consumers."""

import json
import posixpath
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fullyear.sources.paths import literal_path, move_files, open_location, qualify_path

_PUBLISH_MARKER = "_PUBLISHED"
# Pending commit marker. It is not valid Parquet, so reads fail rather than return partial data.
_PENDING_FILE = "being-replaced.parquet"


class PublishedTable:
    """A single-writer Parquet table that is fully replaced using write-audit-publish.

    Spark's overwrite mode deletes before writing. Here each version (edition) is staged and
    validated in the sibling folder `_<name>.editions`, so a failed or rejected write leaves the
    table unchanged. Its files are then swapped in, and the previous version is archived in that
    folder. An interrupted swap is completed the next time this class accesses the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.partition_by = list(partition_by)
        parent, _, name = self.path.rpartition("/")
        self.editions_folder = f"{parent}/_{name}.editions"
        self._file_system, self._base = open_location(self.path)
        _, self._editions = open_location(self.editions_folder)

    def label(self) -> str | None:
        """Return the label of the published version, or None if nothing is published."""
        return self._marker().get("label")

    def read(self) -> DataFrame:
        """Read the published table. The DataFrame is valid until the next version is published."""
        if not (marker := self._marker()):
            raise FileNotFoundError(f"Nothing is published at {self.path}")
        return self._read(self.path, StructType.fromJson(marker["schema"]))

    def publish(
        self,
        df: DataFrame,
        label: str = "",
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Replace the whole table, and return the published rows.

        Args:
            df: The data to publish.
            label: Identifies the input state, so a rerun can detect that the table is up to date.
            check: Validates the staged data before it becomes visible; may raise to reject it.

        Raises:
            FileExistsError: If the folder contains files but is not a published table.
        """
        if not self._marker() and self._files_below(self._base):
            raise FileExistsError(
                f"{self.path} holds files that are not a published table"
            )
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        df.write.partitionBy(*self.partition_by).parquet(
            f"{self.editions_folder}/{version}"
        )
        if check:
            check(self._read(f"{self.editions_folder}/{version}", df.schema))

        staging_path = f"{self._editions}/{version}"
        marker = {"edition": version, "label": label, "schema": df.schema.jsonValue()}
        marker["files"] = self._files_below(staging_path)
        with self._file_system.open_output_stream(
            f"{staging_path}/{_PENDING_FILE}"
        ) as stream:
            stream.write(json.dumps(marker).encode())
        self._move([_PENDING_FILE], staging_path, self._base)
        return self.read()

    def _read(self, folder: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(literal_path(folder))
            .select(*schema.names)
        )

    def _marker(self) -> dict:
        """Complete any pending swap and return the commit marker, or an empty dict if none exists.

        Every step of the swap is idempotent, and markers are moved after their data files.
        """
        if pending := self._load(_PENDING_FILE):
            if previous := self._load(_PUBLISH_MARKER):
                for names in (previous["files"], [_PUBLISH_MARKER]):
                    self._move(
                        names, self._base, f"{self._editions}/{previous['edition']}"
                    )
            self._move(
                pending["files"], f"{self._editions}/{pending['edition']}", self._base
            )
            self._file_system.move(
                f"{self._base}/{_PENDING_FILE}", f"{self._base}/{_PUBLISH_MARKER}"
            )
        return self._load(_PUBLISH_MARKER)

    def _load(self, name: str) -> dict:
        if not self._file_system.get_file_info(f"{self._base}/{name}").is_file:
            return {}
        with self._file_system.open_input_stream(f"{self._base}/{name}") as stream:
            return json.loads(stream.read())

    def _files_below(self, folder: str) -> list[str]:
        selector = fs.FileSelector(folder, allow_not_found=True, recursive=True)
        entries = self._file_system.get_file_info(selector)
        return [
            posixpath.relpath(entry.path, folder) for entry in entries if entry.is_file
        ]

    def _move(self, names: Sequence[str], source: str, target: str) -> None:
        move_files(
            self._file_system,
            {f"{source}/{name}": f"{target}/{name}" for name in names},
        )
