"""Queries on delivered files, which are first restored from their archive tables to folders."""

from pyspark.sql import DataFrame, SparkSession

from fullyear.jobs import deliveries, file_loads, repairs
from fullyear.operators.panel import panel_as_of
from fullyear.plans import sql_fragments as sql
from fullyear.plans.inputs import Inputs, output_folder
from fullyear.sources import listing
from fullyear.sources.catalog_file import scan_catalog_releases


def scan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the products and their classes from the latest catalog file."""
    return Inputs(spark, data_dir).newest_catalog()


def select_period_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in the sales folder, each marked as selected or with a skip reason."""
    return listing.select_period_files(
        spark, Inputs(spark, data_dir).folder("inbox_files")
    )


SELECT_PERIOD_FILES_SQL = f"""
SELECT file_name AS file_path,
    CASE WHEN contains(file_name, '/') THEN 'subfolder'
        WHEN NOT ends_with(file_name, '.gz') THEN 'suffix'
        WHEN NOT {sql.IS_PERIOD_FILE} THEN 'period' ELSE 'selected' END AS verdict,
    CASE WHEN verdict = 'selected' THEN substr(file_name, 1, 2) END AS year,
    CASE WHEN verdict = 'selected' THEN try_cast(substr(file_name, 3, 2) AS INT) END AS month,
    octet_length(file_bytes) AS n_bytes
FROM (SELECT file_path AS file_name, file_bytes FROM inbox_files)"""


def scan_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all lines from the sales folder into one typed table, partitioned by period."""
    folder = Inputs(spark, data_dir).folder("inbox_files")
    return file_loads.load_sales(spark, folder, output_folder(spark, output))


def build_panel_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the panel from the sales files, so downstream jobs need not reread them."""
    return file_loads.build_panel_from_files(
        spark, *_resolve_paths(spark, data_dir, output)
    )


def estimate_year_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the pipeline end to end, from the catalog and sales files to published estimates."""
    return file_loads.estimate_year_from_files(
        spark, *_resolve_paths(spark, data_dir, output)
    )


def resume_estimate_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate failure recovery: stop the pipeline halfway, resume it, then rerun it."""
    catalog_file, sales_folder, output = _resolve_paths(spark, data_dir, output)

    def create_job() -> file_loads.ResumableEstimate:
        return file_loads.ResumableEstimate(spark, catalog_file, sales_folder, output)

    create_job().step(
        max_files=listing.list_period_files(spark, sales_folder).files.count() // 2
    )
    create_job().run()
    return create_job().run()


def validate_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation result for each file in the trial deliveries from new data collectors."""
    return deliveries.validate_sales_files(
        spark, Inputs(spark, data_dir).folder("trial_files")
    )


def load_sound_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the trial deliveries in which every file passes validation."""
    folder = Inputs(spark, data_dir).folder("trial_files")
    return deliveries.load_valid_deliveries(spark, folder, output_folder(spark, output))


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load valid records from the trial deliveries and quarantine invalid ones with a reason."""
    folder = Inputs(spark, data_dir).folder("trial_files")
    return deliveries.quarantine_bad_records(
        spark, folder, output_folder(spark, output)
    )


def repair_sales_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the trial deliveries as loadable files where errors can be fixed automatically."""
    folder = Inputs(spark, data_dir).folder("trial_files")
    return repairs.repair_sales_files(spark, folder, output_folder(spark, output))


def panel_as_of_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel, classifying each line by the catalog release in effect at `received_at`."""
    inputs = Inputs(spark, data_dir)
    paths, effective_from = zip(*inputs.catalog_releases())
    return panel_as_of(
        inputs.sales(), scan_catalog_releases(spark, paths), effective_from
    )


def _resolve_paths(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[str, str, str]:
    inputs = Inputs(spark, data_dir)
    return (
        inputs.newest_catalog_file(),
        inputs.folder("inbox_files"),
        output_folder(spark, output),
    )
