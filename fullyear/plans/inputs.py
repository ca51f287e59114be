"""Input table readers and default periods for the queries."""

from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, format_string, lit, unix_micros

from fullyear.operators.estimates import Estimation, estimate
from fullyear.operators.lines import counted_lines, period_sales
from fullyear.operators.panel import build_panel
from fullyear.schemas import ARCHIVE_SCHEMA, CATALOG_SCHEMA, DELIVERED_LINES_SCHEMA
from fullyear.settings import DEFAULTS, Settings
from fullyear.sources.archive import restore_folder
from fullyear.sources.catalog_file import scan_catalog
from fullyear.sources.paths import literal_path
from fullyear.workspace import scratch_folder

PREVIOUS_YEAR = "22"
CLOSED_YEAR = "23"
RUNNING_YEAR = "24"
# First publication of the closed year; lines received at or after this time are late-arriving.
FIRST_PUBLICATION = datetime(2024, 1, 15, tzinfo=UTC)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_SCHEMAS = {
    "outlet_lines": DELIVERED_LINES_SCHEMA,
    "resent_lines": DELIVERED_LINES_SCHEMA,
    "product_catalog": CATALOG_SCHEMA,
    "catalog_files": ARCHIVE_SCHEMA,
    "inbox_files": ARCHIVE_SCHEMA,
    "trial_files": ARCHIVE_SCHEMA,
}


class CatalogRelease(NamedTuple):
    """A catalog file's path and effective timestamp (its modification time)."""

    path: str
    in_force_from: datetime


class Inputs:
    """Accessors for each pipeline stage, backed by a folder with one `<name>.parquet` per table."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings

    def table(self, name: str) -> DataFrame:
        """Read a raw table by name."""
        reader = (
            self.spark.read.schema(_SCHEMAS[name])
            if name in _SCHEMAS
            else self.spark.read
        )
        return reader.parquet(literal_path(f"{self.data_dir}/{name}.parquet"))

    def lines(self) -> DataFrame:
        """Read all delivered lines, unfiltered."""
        return self.table("outlet_lines")

    def catalog(self) -> DataFrame:
        """Read the working copy of the catalog."""
        return self.table("product_catalog")

    def sales(self, *years: str) -> DataFrame:
        """Return the lines from period files for the given years (default: all)."""
        return period_sales(self.lines(), self.settings, years)

    def counted_lines(self, *years: str) -> DataFrame:
        """Return the filtered, classified sales lines that contribute to the panel."""
        return counted_lines(self.sales(*years), self.catalog(), self.settings)

    def panel(self, *years: str) -> DataFrame:
        """Build the panel for the given years (default: all)."""
        return build_panel(self.sales(*years), self.catalog(), self.settings)

    def estimation(self, year: str) -> Estimation:
        """Compute the panel, profile and estimates for one year."""
        return estimate(self.panel(year), self.settings)

    def folder(self, archive_name: str) -> str:
        """Restore an archived folder tree and return its path."""
        return restore_folder(self.table(archive_name))

    def catalog_releases(self, newest_only: bool = False) -> list[CatalogRelease]:
        """Restore the catalog releases, oldest first.

        The files are renamed because Spark's readers treat some file name patterns specially.
        """
        archive = self.table("catalog_files")
        history = sorted(
            archive.select(unix_micros("modified_at"), "file_path").collect()
        )
        if not history:
            raise FileNotFoundError(f"There is no catalog release in {self.data_dir}")
        timestamps, paths = zip(*(history[-1:] if newest_only else history))
        position = array_position(lit(list(paths)), col("file_path"))
        safe_name = format_string("release-%d.csv", position)
        folder = restore_folder(
            archive.where(position > 0).withColumn("file_path", safe_name)
        )
        return [
            CatalogRelease(
                f"{folder}/release-{number}.csv",
                _EPOCH + timedelta(microseconds=micros),
            )
            for number, micros in enumerate(timestamps, 1)
        ]

    def newest_catalog_file(self) -> str:
        """Restore the latest catalog release and return its path."""
        return self.catalog_releases(newest_only=True)[0].path

    def newest_catalog(self) -> DataFrame:
        """Read the classified rows of the latest catalog release."""
        return scan_catalog(self.spark, self.newest_catalog_file(), self.settings)


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the query's output path, defaulting to a new scratch folder."""
    return output or scratch_folder(spark, "output")
