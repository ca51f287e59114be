"""SparkSession defaults and size thresholds read from the session config."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # A file stream would otherwise launch one task per new file just to get its size.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
    # Streaming state holds one row per panel row, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, it is left to `spark-submit`."""
    builder = SparkSession.builder.appName("fullyear").config(
        map={**_STARTUP_CONFIG, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    defaults = dict(_DEFAULT_CONFIG)
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass(frozen=True)
class Threshold:
    """A size at which an operator switches execution strategy. It never affects results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


BROADCAST_BYTES = Threshold("spark.fullyear.broadcastBytes", 64 << 20)
GROUP_ROWS = Threshold("spark.fullyear.groupRows", 100_000)
GZIP_TASK_BYTES = Threshold("spark.fullyear.gzipTaskBytes", 32 << 20)
TEXT_BLOCK_BYTES = Threshold("spark.fullyear.textBlockBytes", 2 << 20)
