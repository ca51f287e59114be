"""Define and run streaming jobs that maintain output tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fullyear.schemas import DELIVERED_LINES_SCHEMA
from fullyear.sources.paths import literal_path

# By default, file streams skip files over a week older than the newest. Effectively disable that.
RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "100000d"}


@dataclass(frozen=True)
class StreamJob:
    """A restartable streaming job that keeps its checkpoint and tables under `output`.

    Spark reprocesses interrupted batches, so `store` must be idempotent.

    Attributes:
        updates: The streaming DataFrame.
        output_mode: The streaming output mode: 'append', 'update' or 'complete'.
        store: Applies one micro-batch to the stored tables.
        read: Reads the stored result.
        output: The job's output folder.
    """

    updates: DataFrame
    output_mode: str
    store: Callable[[DataFrame], object]
    read: Callable[[], DataFrame]
    output: str

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query, passing `trigger` options to `DataStreamWriter.trigger`."""
        writer = (
            self.updates.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/progress")
            .foreachBatch(lambda batch, _: self.store(batch))
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream delivered lines from Parquet files in a folder and its subfolders."""
    reader = spark.readStream.schema(DELIVERED_LINES_SCHEMA).options(
        **RECURSIVE_READ_OPTIONS
    )
    return reader.parquet(literal_path(folder))
