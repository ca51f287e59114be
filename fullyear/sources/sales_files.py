"""Reader for sales files: gzipped, `;`-delimited text with a header row, named by period."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    format_string,
    inline,
    isnotnull,
    isnull,
    raise_error,
    struct,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fullyear.functions.arithmetic import zero_if_null, sum_or_zero
from fullyear.functions.text import parse_measure
from fullyear.operators.lines import cast_period, normalize_codes, stamp_period
from fullyear.schemas import LINE_FIELDS, MEASURES, PERIOD
from fullyear.session import GZIP_TASK_BYTES, TEXT_BLOCK_BYTES
from fullyear.settings import DEFAULTS, Settings
from fullyear.sources.gzip_text import (
    BLOCK_SCHEMA,
    RECORD_SCHEMA,
    Block,
    read_gzip_blocks,
    parse_block,
)
from fullyear.sources.listing import FileSet, list_period_files
from fullyear.sources.paths import open_location

# Opening a file costs about as much as decompressing and parsing this many bytes.
_OPEN_COST_BYTES = 16 << 10
_MIN_TASK_BYTES = 512 << 10
# A file larger than this multiple of the per-core workload causes a straggler task.
_FILE_SKEW_FACTOR = 2


def scan_sales(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read sales from the period files in a folder. Other files are never opened."""
    return read_sales(list_period_files(spark, folder, settings)).drop("file_path")


def read_sales(file_set: FileSet) -> DataFrame:
    """Read sales from the given files, failing with the file path on any corrupt file or record."""
    message = format_string(
        "Bad sales file %s (%s): %s", "file_path", "fault", "raw_text"
    )
    valid = when(isnull("fault"), array(struct("file_path", *LINE_FIELDS)))
    # Validate in a generator so the optimizer cannot prune the check or push filters below it.
    validated = read_records(file_set).select(
        inline(valid.otherwise(raise_error(message)))
    )
    return records_to_sales(validated)


def records_to_sales(records: DataFrame) -> DataFrame:
    """Add the file name and period to valid records and normalize codes, keeping `file_path`."""
    with_file_name = records.withColumn(
        "file_name", substring_index("file_path", "/", -1)
    )
    sales = normalize_codes(cast_period(stamp_period(with_file_name)))
    return sales.select("file_path", "file_name", *PERIOD, *LINE_FIELDS)


def read_records(file_set: FileSet) -> DataFrame:
    """Read typed records from the given files, flagging malformed data instead of failing.

    A malformed record has `fault` set to 'field_count', 'outlet' or 'measure', and its text in
    `raw_text`. Everything after an unclosed quote becomes a single 'field_count' record. A corrupt
    file adds one row with a null `position` and the fault 'unreadable' or 'bad_header'.
    `block_no` and `position` locate a record within its file.
    """
    parsed = _read_text_records(file_set).withColumns(
        {
            "parsed_outlet_id": col("outlet_id").try_cast("bigint"),
            **{f"parsed_{measure}": parse_measure(measure) for measure in MEASURES},
        }
    )
    numeric = ("outlet_id", *MEASURES)
    is_invalid = {name: isnotnull(name) & isnull(f"parsed_{name}") for name in numeric}
    parse_error = when(is_invalid["outlet_id"], "outlet").when(
        is_invalid["units"] | is_invalid["revenue"], "measure"
    )
    record_text = array_join(array(*LINE_FIELDS), ";", "")
    return parsed.select(
        "file_path",
        "block_no",
        "position",
        *(
            col(f"parsed_{name}" if name in numeric else name).alias(name)
            for name in LINE_FIELDS
        ),
        coalesce("fault", parse_error).alias("fault"),
        coalesce("raw_text", when(parse_error.isNotNull(), record_text)).alias(
            "raw_text"
        ),
    )


def _read_text_records(file_set: FileSet) -> DataFrame:
    """Decompress and parse the files in parallel.

    Gzip is not splittable, so a file large enough to cause a straggler is only decompressed by its
    task, and its blocks are shuffled for parsing. Every other file, regardless of size, is filtered
    and aggregated in the stage that reads it.
    """
    root, files = file_set
    spark = files.sparkSession
    block_bytes = TEXT_BLOCK_BYTES.of(spark)

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        file_system, base = open_location(root)
        for batch in batches:
            for path in batch["file_path"].to_pylist():
                yield from read_gzip_blocks(file_system, base, path, block_bytes)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            yield from parse_block(block)

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            yield pa.RecordBatch.from_pylist([block._asdict()], schema=BLOCK_SCHEMA)

    def parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from parse_block(Block(**row))

    n_files, work_bytes, max_file_bytes = files.agg(
        count("*"),
        sum_or_zero(col("n_bytes") + _OPEN_COST_BYTES),
        zero_if_null(F.max("n_bytes")),
    ).first()
    bytes_per_core = work_bytes // spark.sparkContext.defaultParallelism
    task_bytes = min(
        max(bytes_per_core, _MIN_TASK_BYTES) + 1, GZIP_TASK_BYTES.of(spark)
    )
    n_tasks = max(math.ceil(work_bytes / task_bytes), 1)

    def distribute(files_df: DataFrame) -> DataFrame:
        return files_df.select("file_path").repartition(max(min(n_tasks, n_files), 1))

    skew_threshold_bytes = max(_FILE_SKEW_FACTOR * bytes_per_core, task_bytes)
    is_large = col("n_bytes") > skew_threshold_bytes
    record_schema = from_arrow_schema(RECORD_SCHEMA)
    records = distribute(files.where(~is_large)).mapInArrow(parse_files, record_schema)
    if max_file_bytes <= skew_threshold_bytes:
        return records
    blocks = distribute(files.where(is_large)).mapInArrow(
        decompress, from_arrow_schema(BLOCK_SCHEMA)
    )
    shuffled = blocks.repartition(n_tasks, "file_path", "block_no")
    return records.unionByName(shuffled.mapInArrow(parse_blocks, record_schema))
