"""Replay historical data through a streaming job to backfill or verify its tables.

Whole files are assigned to batches by hash, so every batch contains late data for some periods.
The job is stopped and restarted from its checkpoint after each batch.
"""

from collections.abc import Callable

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from fullyear.session import configured
from fullyear.sources.archive import restore_files
from fullyear.sources.paths import move_files, create_folder, open_path
from fullyear.streaming.job import StreamJob, stream_lines
from fullyear.workspace import scratch_folder


def replay_lines(
    lines: DataFrame, make_job: Callable[[DataFrame], StreamJob], n_batches: int = 3
) -> DataFrame:
    """Replay delivered lines through the job built by `make_job` and return its result."""
    spark = lines.sparkSession
    folder = scratch_folder(spark, "replay")
    batch_id = pmod(xxhash64("file_name", "received_at"), n_batches)
    # Allow one concurrent writer per batch so tasks can write without sorting first.
    with configured(spark, {"spark.sql.maxConcurrentOutputFileWriters": n_batches + 1}):
        lines.withColumn("batch", batch_id).write.partitionBy("batch").parquet(
            f"{folder}/waiting"
        )

    job = make_job(stream_lines(spark, create_folder(spark, f"{folder}/arrived")))
    file_system, base = open_path(spark, folder)
    for index in range(n_batches):
        staging_folder = f"{base}/waiting/batch={index}"
        if file_system.get_file_info(staging_folder).type == fs.FileType.Directory:
            entries = file_system.get_file_info(fs.FileSelector(staging_folder))
            files = [entry for entry in entries if entry.extension == "parquet"]
            prefix = f"{base}/arrived/{index}"
            move_files(
                file_system, {file.path: f"{prefix}-{file.base_name}" for file in files}
            )
        else:
            lines.limit(0).write.mode("append").parquet(f"{folder}/arrived")
        job.catch_up()
    return job.read()


def replay_files(
    archive: DataFrame, make_job: Callable[[str], StreamJob], n_batches: int = 3
) -> DataFrame:
    """Restore archived files to the job's input folder in batches and return the job's result."""
    inbox = create_folder(
        archive.sparkSession, scratch_folder(archive.sparkSession, "inbox")
    )
    job = make_job(inbox)
    for index in range(n_batches):
        restore_files(
            archive.where(pmod(xxhash64("file_path"), n_batches) == index), inbox
        )
        job.catch_up()
    return job.read()
