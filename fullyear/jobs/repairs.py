"""Repair delivery files that fail to load only because of encoding or formatting errors."""

import csv
import gzip
import io
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from fullyear.jobs.deliveries import compute_file_verdicts
from fullyear.schemas import MEASURES, SALES_FILE_HEADER, SALES_FILE_SEPARATOR
from fullyear.settings import DEFAULTS, Settings
from fullyear.sources.gzip_text import (
    GZIP_ERRORS,
    UnclosedQuoteError,
    validate_utf8_chunks,
    gzip_chunks,
    mask_bare_carriage_returns,
    align_chunks_to_records,
)
from fullyear.sources.listing import FileSet, list_delivery_files
from fullyear.sources.paths import (
    create_empty_folder,
    open_location,
    qualify_path,
    whole_file,
)
from fullyear.sources.published import PublishedTable
from fullyear.sources.sales_files import read_records
from fullyear.workspace import materialize, scratch_folder

_GZIP_SIGNATURE = b"\x1f\x8b"
_CHUNK_BYTES = 1 << 20
_SWAP_DELIMITERS = bytes.maketrans(b",;", b";,")
_MEASURE_HEADERS = [
    header for header, name in SALES_FILE_HEADER.items() if name in MEASURES
]
_REPORT_SCHEMA = pa.schema(
    {"file_path": pa.string(), "repairs": pa.list_(pa.string()), "reason": pa.string()}
)

ChunkStreamFactory = Callable[[], Iterator[bytes]]


def repair_sales_files(
    spark: SparkSession,
    deliveries_dir: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write every valid or repairable file to a new `deliveries` folder under `output_dir`.

    Files that fail validation are reparsed, allowing for missing compression, Latin-1 encoding,
    comma delimiters, repeated headers, an upper-case header and decimal commas. A file is
    'repaired' if it then passes validation and 'rejected' otherwise; values are never guessed.
    Source files are not modified. The `log` table records each file's `repairs` and rejection
    `reason`.

    Returns:
        One row per file with its `outcome`, plus `n_records`, `units` and `revenue` as read back
        from the output folder.
    """
    target = qualify_path(spark, create_empty_folder(spark, f"{output_dir}/deliveries"))
    staging_dir = qualify_path(
        spark, create_empty_folder(spark, scratch_folder(spark, "repairs"))
    )

    def validate_files(folder: str) -> FileSet:
        listing = list_delivery_files(spark, folder, settings)
        return FileSet(
            listing.root,
            materialize(compute_file_verdicts(listing.files, read_records(listing))),
        )

    is_valid = col("verdict") == "ok"
    originals = validate_files(deliveries_dir)
    repair_reports = _map_files(_rewrite_file, originals.where(~is_valid), staging_dir)
    rewritten = validate_files(staging_dir)
    for accepted in (originals.where(is_valid), rewritten.where(is_valid)):
        _map_files(_copy_file, accepted, target)

    valid_log = originals.files.where(is_valid).select(
        "file_path", lit("sound").alias("outcome")
    )
    repair_log = repair_reports.join(rewritten.files, "file_path", "left").select(
        "file_path",
        when(is_valid, "repaired").otherwise("rejected").alias("outcome"),
        "repairs",
        coalesce("reason", when(~is_valid, col("verdict"))).alias("reason"),
    )
    log = PublishedTable(spark, f"{output_dir}/log").publish(
        repair_log.unionByName(valid_log, True)
    )
    output_stats = validate_files(target).files.select(
        "file_path", "n_records", *MEASURES
    )
    return log.select("file_path", "outcome").join(output_stats, "file_path", "left")


def _map_files(
    func: Callable[[str, str], dict], file_set: FileSet, target: str
) -> DataFrame:
    """Call `func(source, target)` for each file on the executors and materialize its reports."""
    root, files = file_set

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch["file_path"].to_pylist()
            reports = [
                {"file_path": p, **func(f"{root}/{p}", f"{target}/{p}")} for p in paths
            ]
            yield pa.RecordBatch.from_pylist(reports, _REPORT_SCHEMA)

    n_tasks = files.sparkSession.sparkContext.defaultParallelism
    repartitioned = files.select("file_path").repartition(n_tasks)
    return materialize(
        repartitioned.mapInArrow(process_batches, from_arrow_schema(_REPORT_SCHEMA))
    )


def _read_raw_chunks(location: str) -> Iterator[bytes]:
    file_system, path = open_location(location)
    with file_system.open_input_stream(path, compression=None) as stream:
        yield from iter(partial(stream.read, _CHUNK_BYTES), b"")


def _copy_file(source: str, target: str) -> dict:
    with whole_file(target) as stream:
        stream.writelines(_read_raw_chunks(source))
    return {}


def _rewrite_file(source: str, target: str) -> dict:
    repairs: set[str] = set()
    try:
        records = _repair_records(
            _parse_records(_make_utf8_reader(source, repairs), repairs), repairs
        )
        with whole_file(target) as raw, gzip.open(
            raw, "wt", 6, "utf-8", newline=""
        ) as text_stream:
            csv.writer(text_stream, delimiter=SALES_FILE_SEPARATOR).writerows(records)
    except GZIP_ERRORS:
        return {"repairs": sorted(repairs), "reason": "damaged_gzip"}
    except UnclosedQuoteError:
        return {"repairs": sorted(repairs), "reason": "open_quote"}
    return {"repairs": sorted(repairs)}


def _make_utf8_reader(source: str, repairs: set[str]) -> ChunkStreamFactory:
    """Return a factory that opens a new stream of the file as UTF-8 chunks on each call."""
    read_chunks = partial(gzip_chunks, *open_location(source), _CHUNK_BYTES)
    if not next(_read_raw_chunks(source), b"").startswith(_GZIP_SIGNATURE):
        read_chunks = partial(_read_raw_chunks, source)
        repairs.add("plain_text")
    try:
        for _ in validate_utf8_chunks(read_chunks()):
            continue
    except UnicodeDecodeError:
        repairs.add("latin_1")
        return lambda: (chunk.decode("latin-1").encode() for chunk in read_chunks())
    return lambda: validate_utf8_chunks(read_chunks())


def _parse_records(
    read_chunks: ChunkStreamFactory, repairs: set[str]
) -> Iterator[list[str]]:
    """Parse semicolon- or comma-delimited text into records.

    For comma-delimited input, commas and semicolons are temporarily swapped to reuse the parser.
    """
    header_line = next(read_chunks(), b"").lstrip(b"\r\n").partition(b"\n")[0]
    swap_table = None if b";" in header_line else _SWAP_DELIMITERS
    if swap_table:
        repairs.add("comma_separator")

    def read_normalized_chunks() -> Iterator[bytes]:
        return (chunk.translate(swap_table) for chunk in read_chunks())

    csv.field_size_limit(sys.maxsize)
    for block in align_chunks_to_records(
        read_normalized_chunks(), read_normalized_chunks()
    ):
        masked, placeholder = mask_bare_carriage_returns(block)
        lines = io.StringIO(masked.decode(), newline="")
        for record in filter(None, csv.reader(lines, delimiter=SALES_FILE_SEPARATOR)):
            yield [
                f.encode().translate(swap_table).decode().replace(placeholder, "\r")
                for f in record
            ]


def _repair_records(
    records: Iterator[list[str]], repairs: set[str]
) -> Iterable[list[str]]:
    header = next(records, [])
    column_names = [name.encode().lower().decode() for name in header]
    if column_names != header:
        repairs.add("header_case")
    yield column_names
    measure_indices = [
        column_names.index(name) for name in _MEASURE_HEADERS if name in column_names
    ]
    for record in records:
        if record == header:
            repairs.add("repeated_header")
            continue
        for index in measure_indices:
            if index < len(record) and record[index].count(",") == 1:
                record[index] = record[index].replace(",", ".")
                repairs.add("decimal_comma")
        yield record
