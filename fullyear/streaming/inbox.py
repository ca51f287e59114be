"""Streaming ingestion of period files from the sales folder into the stored panel."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, substr

from fullyear.functions.periods import is_period_file
from fullyear.jobs.panel_store import PanelStore
from fullyear.operators.joins import join_lookup
from fullyear.settings import DEFAULTS, Settings
from fullyear.sources.listing import FileSet, list_period_files
from fullyear.sources.paths import literal_path, qualify_path, require_folder
from fullyear.sources.sales_files import read_sales
from fullyear.streaming.job import RECURSIVE_READ_OPTIONS, StreamJob
from fullyear.workspace import materialize, get_materialized_size

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def watch_inbox(
    sales_folder: str, catalog: DataFrame, output: str, settings: Settings = DEFAULTS
) -> StreamJob:
    """Merge files into a `PanelStore` at `output` as they are moved into `sales_folder`.

    The stream carries only file metadata, so excluded files are never opened. An invalid period
    file fails the stream before any of its batch is stored. Each file name is ingested once, even
    if the file changes later.

    Spark's file source skips empty files, which count as errors here, and names starting with `_`
    or `.`. A heartbeat therefore forces a batch on every trigger, and each batch lists the folder
    to find those files.
    """
    spark = catalog.sparkSession
    require_folder(spark, sales_folder)
    root = qualify_path(spark, sales_folder)
    catalog = materialize(catalog)
    panel_store = PanelStore(spark, output, settings)
    file_path = col("file_path")
    file_stream = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**RECURSIVE_READ_OPTIONS)
        .load(literal_path(root))
        .select(
            substr("path", lit(len(root) + 2)).alias("file_path"),
            col("length").alias("n_bytes"),
            col("modificationTime").alias("modified_at"),
        )
        .where(
            ~file_path.contains("/") & is_period_file(file_path, settings.max_period)
        )
    )
    heartbeat = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    updates = file_stream.unionByName(heartbeat.select(), allowMissingColumns=True)

    def process_batch(batch: DataFrame) -> None:
        is_hidden = (
            (col("n_bytes") == 0)
            | file_path.startswith("_")
            | file_path.startswith(".")
        )
        hidden_files = list_period_files(spark, root, settings).files.where(is_hidden)
        discovered_files = (
            batch.dropna().union(hidden_files).dropDuplicates(["file_path"])
        )
        with_file_name = materialize(
            discovered_files.withColumn("file_name", file_path)
        )
        new_files = materialize(panel_store.unknown_files(with_file_name))
        if get_materialized_size(new_files).n_rows == 0:
            return
        arrival_times = new_files.select(
            file_path, col("modified_at").alias("received_at")
        )
        sales = join_lookup(
            read_sales(FileSet(root, new_files)), arrival_times, ["file_path"]
        )
        panel_store.merge(sales, catalog)

    return StreamJob(updates, "append", process_batch, panel_store.panel.read, output)
