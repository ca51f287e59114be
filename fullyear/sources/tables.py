"""Versioned Parquet tables with partition-level updates, used internally by incremental jobs."""

import json
import re
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit
from pyspark.sql.types import StructType

from fullyear.sources.paths import literal_path, open_path
from fullyear.workspace import materialize

_COMMIT_MARKER = "_COMMITTED"
_PIECES_PER_MERGE = 8


class _Segment(NamedTuple):
    """The files that one table version wrote to one partition, and their compaction level."""

    partition: str
    edition: int
    subfolder: str
    n_in_edition: int
    n_merges: int


class StoredTable:
    """A table in which every write adds a folder `_editions/edition=N`.

    A write takes effect only when its marker file appears, which lists the pieces now in force. So
    a failed write changes nothing, a change may read the table that it replaces, and partitions
    that it does not touch keep their files. One writer at a time is assumed. A plain Parquet reader
    finds nothing here rather than stale rows; results for other tools are `PublishedTable`s.

    Partitions are periods or years, whose number does not grow with the data. They are named by
    their values, as in "23/4".

    Args:
        spark: The session.
        path: The table's folder.
        partition_by: Partition columns for writes; their values must not be null.
        schema: If given, the table's columns; it then reads as empty before its first write.
        rebalance: Shuffle rows by partition, which gives small partitions one file each and splits
            large ones over many tasks. Not needed for rows that come period by period.
            Pieces that are merged are always shuffled.
        sort_by: Order the rows of each file, so that a filter on these skips most row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        schema: str | None = None,
        rebalance: bool = True,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path)
        self.partition_by = list(partition_by)
        self.schema = StructType.fromDDL(schema) if schema else None
        self.rebalance = rebalance
        self.sort_by = list(sort_by)
        self._editions = f"{path}/_editions"
        self._file_system, self._base = open_path(spark, self._editions)

    def edition(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        for version in reversed(self._started_editions()):
            if self._file_system.get_file_info(self._marker_path(version)).is_file:
                return version
        return 0

    def label(self) -> str | None:
        """Return the label of the latest committed version."""
        return self._marker(self.edition()).get("label")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of all or selected partitions. Later writes do not affect the result."""
        marker = self._marker(self.edition())
        schema = StructType.fromJson(marker["schema"]) if marker else self.schema
        if schema is None:
            raise FileNotFoundError(f"Nothing is stored at {self.path}")
        segments = [
            s
            for s in _parse_segments(marker)
            if partitions is None or s.partition in partitions
        ]
        return self._read(segments, schema)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the table partitions present in `df`."""
        names = df.select(concat_ws("/", *self.partition_by)).distinct()
        return {name for (name,) in names.collect()}

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the whole table and return the new snapshot."""
        self._write(df, lambda seg, written: False, label)
        return self.read()

    def append(self, df: DataFrame) -> None:
        """Append rows and compact segments as needed.

        Once a partition has eight segments at the same compaction level, they are merged into the
        next level. This keeps read and write amplification logarithmic in the number of appends.
        """
        self._write(df, lambda seg, written: True)
        while pending := self._due_for_merging():
            merged = self._read(pending, self.schema or df.schema)
            self._write(
                merged,
                lambda seg, _: seg not in pending,
                n_merges=pending[0].n_merges + 1,
            )

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in `df`, and clear any others listed in `partitions`."""
        self._write(
            df, lambda seg, written: seg.partition not in {*written, *partitions}
        )

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert rows by `key`, which must include the partition columns."""
        df = materialize(df)
        if affected_partitions := self.partitions_of(df):
            unchanged = self.read(affected_partitions).join(df, list(key), "anti")
            self.replace_partitions(unchanged.unionByName(df))

    def restore(self, edition: int) -> None:
        """Roll the table back to the given version. No-op if it is already current."""
        if edition != self.edition():
            version = self._started_editions()[-1] + 1
            self._file_system.create_dir(f"{self._base}/edition={version}")
            self._commit(version, self._marker(edition))

    def superseded_folders(self) -> list[str]:
        """List the folders of older versions that are no longer referenced, for cleanup."""
        active = {seg.edition for seg in self._pieces()}
        earlier = set(range(self.edition())) & set(self._started_editions())
        return [
            f"{self._editions}/edition={version}"
            for version in sorted(earlier - active)
        ]

    def _pieces(self) -> list[_Segment]:
        return _parse_segments(self._marker(self.edition()))

    def _due_for_merging(self) -> list[_Segment]:
        segments = self._pieces()
        counts = Counter((seg.partition, seg.n_merges) for seg in segments)
        eligible = [
            s for s in segments if counts[s.partition, s.n_merges] >= _PIECES_PER_MERGE
        ]
        return [seg for seg in eligible if seg.n_merges == eligible[0].n_merges]

    def _read(self, pieces: Sequence[_Segment], schema: StructType) -> DataFrame:
        if not pieces:
            nulls = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*nulls).limit(0)
        n_selected = Counter(seg.edition for seg in pieces)
        folders = {
            f"{self._editions}/edition={seg.edition}"
            + ("" if n_selected[seg.edition] == seg.n_in_edition else seg.subfolder)
            for seg in pieces
        }
        reader = self.spark.read.schema(schema).option("basePath", self._editions)
        return reader.parquet(*map(literal_path, sorted(folders))).select(*schema.names)

    def _write(
        self,
        df: DataFrame,
        should_retain: Callable[[_Segment, Collection[str]], bool],
        label: str = "",
        n_merges: int = 0,
    ) -> None:
        version = max(self._started_editions(), default=0) + 1
        if self.schema:
            df = df.select(*self.schema.names)
        if self.partition_by and (self.rebalance or n_merges):
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        df.write.partitionBy(*self.partition_by).parquet(
            f"{self._editions}/edition={version}"
        )

        written = self._subfolders_in(version)
        segments = [seg for seg in self._pieces() if should_retain(seg, written)]
        segments += [
            _Segment(name, version, written[name], len(written), n_merges)
            for name in written
        ]
        self._commit(
            version,
            {"label": label, "pieces": segments, "schema": df.schema.jsonValue()},
        )

    def _commit(self, version: int, marker: dict) -> None:
        temp_path = f"{self._marker_path(version)}.draft"
        with self._file_system.open_output_stream(temp_path) as stream:
            stream.write(json.dumps(marker).encode())
        self._file_system.move(temp_path, self._marker_path(version))

    def _marker(self, version: int) -> dict:
        if not version:
            return {}
        with self._file_system.open_input_stream(self._marker_path(version)) as stream:
            return json.loads(stream.read())

    def _marker_path(self, version: int) -> str:
        return f"{self._base}/edition={version}/{_COMMIT_MARKER}"

    def _started_editions(self) -> list[int]:
        entries = self._file_system.get_file_info(
            fs.FileSelector(self._base, allow_not_found=True)
        )
        matches = (
            re.fullmatch(r"edition=([0-9]+)", entry.base_name) for entry in entries
        )
        return sorted(int(match[1]) for match in matches if match)

    def _subfolders_in(self, version: int) -> dict[str, str]:
        """Map each partition written by the given version to its subfolder."""
        folder = f"{self._base}/edition={version}"
        subfolder = r"/[^/=]+=([^/]*)" * len(self.partition_by)
        entries = self._file_system.get_file_info(
            fs.FileSelector(folder, recursive=True)
        )
        data_file_pattern = re.compile(f"{re.escape(folder)}({subfolder})/part-.*")
        matches = (data_file_pattern.fullmatch(entry.path) for entry in entries)
        return {
            "/".join(map(unquote, match.groups()[1:])): match[1]
            for match in matches
            if match
        }


def _parse_segments(marker: dict) -> list[_Segment]:
    return [_Segment(*fields) for fields in marker.get("pieces", [])]
