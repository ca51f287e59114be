"""Batch jobs that build sales, panel and estimate tables from a catalog file and period files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fullyear.jobs.publishing import write_estimates
from fullyear.operators.estimates import estimate, sort_by_outlet
from fullyear.operators.panel import build_panel, consolidate_panel
from fullyear.operators.tallies import (
    filter_panel_contributions,
    summarize_funnel,
    aggregate_files,
)
from fullyear.schemas import PANEL_SCHEMA, PERIOD
from fullyear.settings import DEFAULTS, Settings
from fullyear.sources.catalog_file import scan_catalog
from fullyear.sources.listing import FileSet, list_period_files
from fullyear.sources.published import PublishedTable
from fullyear.sources.sales_files import read_sales, scan_sales
from fullyear.sources.tables import StoredTable
from fullyear.workspace import materialize, get_materialized_size, store

_FILE_AGGREGATES_SCHEMA = (
    f"file_name string, {PANEL_SCHEMA}, n_read bigint, n_source bigint"
)
# A batch's file names pass through a single task, and its aggregates are written together.
_FILES_PER_BATCH = 20_000


def load_sales(
    spark: SparkSession, sales_folder: str, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load a sales folder into the `sales` table, partitioned by period, and return the table."""
    sales = scan_sales(spark, sales_folder, settings)
    return PublishedTable(spark, f"{output}/sales", PERIOD).publish(sales)


def build_panel_from_files(
    spark: SparkSession,
    catalog_file: str,
    sales_folder: str,
    output: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the panel from a sales folder, publish it as the `panel` table, and return it."""
    catalog = scan_catalog(spark, catalog_file, settings)
    panel = build_panel(scan_sales(spark, sales_folder, settings), catalog, settings)
    return PublishedTable(spark, f"{output}/panel").publish(panel)


def estimate_year_from_files(
    spark: SparkSession,
    catalog_file: str,
    sales_folder: str,
    output: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the full pipeline and publish `estimates`, `profile` and the per-file audit `funnel`.

    The folder is treated as one twelve-month span, regardless of its year labels. Each file is read
    once, before anything is published, so an invalid file leaves existing output unchanged.
    """
    files = list_period_files(spark, sales_folder, settings)
    aggregates = _aggregate_files(
        files, scan_catalog(spark, catalog_file, settings), settings
    )
    return _publish(store(aggregates), output, settings)


class ResumableEstimate:
    """A checkpointed `estimate_year_from_files` that can resume after any interruption.

    Each step appends the aggregates for a batch of files to the `tallies` table. Every file gets a
    row, so one atomic write both stores its aggregates and marks it as processed. The first step
    also snapshots the catalog, so that all steps classify products consistently.
    """

    def __init__(
        self,
        spark: SparkSession,
        catalog_file: str,
        sales_folder: str,
        output: str,
        settings: Settings = DEFAULTS,
    ):
        self.spark = spark
        self.catalog_file = catalog_file
        self.sales_folder = sales_folder
        self.output = output
        self.settings = settings
        self.tallies = StoredTable(
            spark, f"{output}/tallies", schema=_FILE_AGGREGATES_SCHEMA
        )
        self._catalog = StoredTable(spark, f"{output}/catalog")
        if self._catalog.label() not in (None, repr(settings)):
            raise ValueError(f"The run in {output} was started with other settings")

    def step(self, max_files: int) -> int:
        """Process up to `max_files` pending files and return the number processed."""
        n_processed = 0
        while (batch_size := min(max_files - n_processed, _FILES_PER_BATCH)) > 0:
            n_processed += (n_files := self._finish(batch_size))
            if n_files < batch_size:
                break
        return n_processed

    def _finish(self, max_files: int) -> int:
        root, files = list_period_files(self.spark, self.sales_folder, self.settings)
        processed = self.tallies.read().select(col("file_name").alias("file_path"))
        pending = files.join(processed.distinct(), "file_path", "anti")
        batch = materialize(pending.orderBy("file_path").limit(max_files))
        if n_files := get_materialized_size(batch).n_rows:
            catalog = self._pinned_catalog()
            self.tallies.append(
                _aggregate_files(FileSet(root, batch), catalog, self.settings)
            )
        return n_files

    def run(self, files_per_step: int = _FILES_PER_BATCH) -> DataFrame:
        """Process all pending files and publish the estimates unless already up to date."""
        if files_per_step < 1:
            raise ValueError("files_per_step must be positive")
        while self.step(files_per_step) == files_per_step:
            continue
        label = f"tallies up to edition {self.tallies.edition()}"
        published = PublishedTable(self.spark, f"{self.output}/estimates")
        if published.label() == label:
            return sort_by_outlet(published.read())
        return _publish(self.tallies.read(), self.output, self.settings, label)

    def _pinned_catalog(self) -> DataFrame:
        if self._catalog.edition():
            return self._catalog.read()
        catalog = scan_catalog(self.spark, self.catalog_file, self.settings)
        return self._catalog.replace(catalog, label=repr(self.settings))


def _aggregate_files(
    file_set: FileSet, catalog: DataFrame, settings: Settings
) -> DataFrame:
    """Compute aggregates with at least one row per file, including header-only files."""
    file_names = file_set.files.select(col("file_path").alias("file_name")).hint(
        "rebalance"
    )
    aggregates = aggregate_files(read_sales(file_set), catalog, settings)
    return aggregates.unionByName(file_names, allowMissingColumns=True)


def _publish(
    aggregates: DataFrame, output: str, settings: Settings, label: str = ""
) -> DataFrame:
    spark = aggregates.sparkSession
    estimation = estimate(
        consolidate_panel(filter_panel_contributions(aggregates)), settings
    )
    PublishedTable(spark, f"{output}/funnel").publish(
        summarize_funnel(aggregates), label
    )
    PublishedTable(spark, f"{output}/profile").publish(estimation.profile, label)
    return write_estimates(estimation.estimates, f"{output}/estimates", label)
