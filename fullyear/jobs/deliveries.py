"""Validation, loading and bad-record quarantine for raw deliveries (one folder per delivery)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    every,
    isnotnull,
    isnull,
    lit,
    substring_index,
    when,
)

from fullyear.functions.arithmetic import (
    measure_totals,
    zero_if_null,
    sum_or_zero,
    total,
)
from fullyear.operators.joins import join_lookup
from fullyear.operators.lines import cast_period, stamp_period
from fullyear.schemas import MEASURES, PERIOD, SALES_SCHEMA, TOTAL_TYPE
from fullyear.settings import DEFAULTS, Settings
from fullyear.sources.gzip_text import BAD_HEADER, UNREADABLE
from fullyear.sources.listing import FileSet, list_delivery_files
from fullyear.sources.published import PublishedTable
from fullyear.sources.sales_files import read_records, records_to_sales
from fullyear.sources.tables import StoredTable
from fullyear.workspace import materialize, get_materialized_size, store

_LINES_SCHEMA = f"folder string, file_path string, {SALES_SCHEMA}"
_FILES_SCHEMA = (
    "folder string, file_path string, n_bytes bigint, verdict string, "
    f"n_records bigint, n_bad bigint, units {TOTAL_TYPE}, revenue {TOTAL_TYPE}, loaded boolean"
)


def validate_sales_files(
    spark: SparkSession, deliveries_folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each delivered file as 'unreadable', 'bad_header', 'bad_records' or 'ok'."""
    file_set = list_delivery_files(spark, deliveries_folder, settings)
    return compute_file_verdicts(file_set.files, read_records(file_set)).drop(
        "n_bytes", *MEASURES
    )


def compute_file_verdicts(files: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate the output of `read_records` into a verdict, counts and totals per file.

    Counts and totals are null for files with a file-level error.
    """
    file_stats = records.groupBy("file_path").agg(
        F.max(when(_is_file_error(), col("fault"))).alias("file_fault"),
        count("*").alias("n_records"),
        count("fault").alias("n_bad"),
        *measure_totals(),
    )
    metric_columns = ("n_records", "n_bad", *MEASURES)
    record_verdict = when(col("n_bad") > 0, "bad_records").otherwise("ok")
    return files.join(file_stats, "file_path", "left").select(
        "file_path",
        "n_bytes",
        coalesce("file_fault", record_verdict).alias("verdict"),
        *(when(isnull("file_fault"), zero_if_null(c)).alias(c) for c in metric_columns),
    )


def load_valid_deliveries(
    spark: SparkSession,
    deliveries_folder: str,
    output: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load each delivery atomically and return one summary row per delivery.

    Sales lines are appended to the `lines` table. The `files` table is a manifest of each file's
    verdict, totals and load status, so it shows which invalid files caused a delivery's rejection.
    Loaded files are never reread, but their lines are deleted if an invalid file is later added to
    the same delivery. Rejected deliveries are revalidated on every run in case they were fixed.
    """
    lines = StoredTable(
        spark, f"{output}/lines", PERIOD, _LINES_SCHEMA, rebalance=False
    )
    manifest = StoredTable(spark, f"{output}/files", schema=_FILES_SCHEMA)
    # Roll `lines` back to the edition recorded in the manifest. Any later editions were written by
    # an interrupted run.
    lines.restore(int(manifest.label() or 0))
    loaded_files = manifest.read().where("loaded")

    root, files = list_delivery_files(spark, deliveries_folder, settings)
    pending = FileSet(root, materialize(files.join(loaded_files, "file_path", "anti")))
    records = store(read_records(pending))
    validated_files = _with_folder(
        compute_file_verdicts(pending.files, records)
    ).withColumn("loaded", lit(False))
    all_files = materialize(
        loaded_files.unionByName(validated_files).withColumnRenamed(
            "loaded", "was_loaded"
        )
    )
    delivery_status = all_files.groupBy("folder").agg(
        every(col("verdict") == "ok").alias("loaded")
    )
    file_status = join_lookup(all_files, delivery_status, ["folder"])

    changed = file_status.where(col("loaded") != col("was_loaded"))
    files_to_unload, files_to_load = (
        materialize(changed.where(flag).select("file_path"))
        for flag in ("was_loaded", "loaded")
    )
    if get_materialized_size(files_to_unload).n_rows:
        _delete_loaded_lines(lines, files_to_unload)
    if get_materialized_size(files_to_load).n_rows:
        valid_records = join_lookup(records, files_to_load, ["file_path"], "semi")
        lines.append(_with_folder(records_to_sales(valid_records)))
    return _summarize_deliveries(
        manifest.replace(file_status, label=str(lines.edition()))
    )


def _delete_loaded_lines(lines: StoredTable, files: DataFrame) -> None:
    file_names = files.select(substring_index("file_path", "/", -1).alias("file_name"))
    partitions = lines.partitions_of(cast_period(stamp_period(file_names)))
    remaining_lines = join_lookup(lines.read(partitions), files, ["file_path"], "anti")
    lines.replace_partitions(remaining_lines, partitions)


def _summarize_deliveries(files: DataFrame) -> DataFrame:
    def if_loaded(name: str) -> Column:
        return when(col("loaded"), col(name))

    return files.groupBy("folder").agg(
        count("*").alias("n_files"),
        count_if(col("verdict") != "ok").alias("n_bad_files"),
        every("loaded").alias("loaded"),
        sum_or_zero(if_loaded("n_records")).alias("n_lines"),
        *(total(if_loaded(measure)).alias(measure) for measure in MEASURES),
    )


def quarantine_bad_records(
    spark: SparkSession,
    deliveries_folder: str,
    output: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the valid records, then quarantine and return the invalid ones.

    Writes three tables to `output`: `good_records`, `quarantine` (invalid records, with their
    record number and a reason) and `rejected_files` (files skipped due to a file-level error).
    """
    records = store(
        read_records(list_delivery_files(spark, deliveries_folder, settings))
    )
    rejected_files = PublishedTable(spark, f"{output}/rejected_files").publish(
        records.where(_is_file_error()).select(
            "file_path", col("fault").alias("verdict"), col("raw_text").alias("detail")
        )
    )
    readable_records = join_lookup(
        records, rejected_files.select("file_path"), ["file_path"], "anti"
    )
    valid_records = _with_folder(
        records_to_sales(readable_records.where(isnull("fault")))
    )
    PublishedTable(spark, f"{output}/good_records", PERIOD).publish(valid_records)

    block_key = ["file_path", "block_no"]
    cumulative_window = Window.partitionBy("file_path").orderBy("block_no")
    offsets = (
        readable_records.groupBy(*block_key)
        .count()
        .select(
            *block_key,
            (F.sum("count").over(cumulative_window) - col("count")).alias("offset"),
        )
    )
    invalid_records = join_lookup(
        readable_records.where(isnotnull("fault")), offsets, block_key
    ).select(
        "file_path",
        (col("offset") + col("position")).alias("record_no"),
        col("fault").alias("reason"),
        "raw_text",
    )
    return PublishedTable(spark, f"{output}/quarantine").publish(invalid_records)


def _is_file_error() -> Column:
    return col("fault").isin(UNREADABLE, BAD_HEADER)


def _with_folder(df: DataFrame) -> DataFrame:
    return df.select(substring_index("file_path", "/", 1).alias("folder"), "*")
