"""Executor-side helpers that decompress a sales file and parse it into Arrow string columns.

Spark's CSV source assumes one column order for all files in a scan, silently replaces invalid
UTF-8, and can only fail on or skip a corrupt file. Deliveries need per-file column order, strict
decoding and corrupt file reporting, so Arrow's CSV reader parses the fields. Casting, validation
and aggregation stay in Spark.
"""

import codecs
import csv
import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import closing
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyarrow import fs

from fullyear.schemas import NULL_MARKERS, SALES_FILE_HEADER, SALES_FILE_SEPARATOR

UNREADABLE = "unreadable"
BAD_HEADER = "bad_header"
FIELD_COUNT = "field_count"
GZIP_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error)

BLOCK_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("block_no", pa.int64()),
        ("header", pa.list_(pa.string())),
        ("text", pa.binary()),
        ("fault", pa.string()),
    ]
)
RECORD_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("block_no", pa.int64()),
        ("position", pa.int64()),
        *((name, pa.string()) for name in SALES_FILE_HEADER.values()),
        ("fault", pa.string()),
        ("raw_text", pa.string()),
    ]
)

# A record ends at a line feed outside quotes; a quote opens only at the start of a field.
_FIELDS_PATTERN = re.compile(
    rb'(?:[^"\n]++|(?<![^;\n])"(?:[^"]++|"")*+"|(?<=[^;\n])")*+'
)
_RECORD_PATTERN = re.compile(_FIELDS_PATTERN.pattern + rb"\n")
_COMPLETE_RECORDS_PATTERN = re.compile(rb"(?:%s)*+" % _RECORD_PATTERN.pattern)
_BARE_CR_PATTERN = re.compile(rb"\r(?!\n)")
_EXCERPT_BYTES = 1000


class Block(NamedTuple):
    """Complete data records from one file, or an error code in `fault` with details in `text`.

    An error is record-level if `block_no` is set, and file-level otherwise.
    """

    file_path: str
    block_no: int | None
    header: list[str] | None
    text: bytes
    fault: str | None = None


class UnclosedQuoteError(Exception):
    """Raised when input ends inside a quoted field. The message is the start of that record."""


def read_gzip_blocks(
    file_system: fs.FileSystem, base_path: str, path: str, block_bytes: int
) -> Iterator[Block]:
    """Stream a gzip file as blocks of about `block_bytes`.

    The file is always read to the end, since corruption takes precedence over a bad header. Storage
    errors are not reported as data errors: they fail the task so that Spark retries it.
    """

    def read_chunks() -> Iterator[bytes]:
        return validate_utf8_chunks(
            gzip_chunks(file_system, f"{base_path}/{path}", block_bytes)
        )

    header, block_no = None, 0
    try:
        for block_no, text in enumerate(
            align_chunks_to_records(read_chunks(), read_chunks())
        ):
            if header is None:
                header, text = _split_header(text)
            if header and text and not _get_missing_columns(header):
                yield Block(path, block_no, header, text)
    except UnclosedQuoteError as quote_error:
        if not _get_missing_columns(header or []):
            yield Block(
                path, block_no + 1, header, str(quote_error).encode(), FIELD_COUNT
            )
    except (*GZIP_ERRORS, UnicodeDecodeError) as error:
        yield Block(path, None, None, str(error).encode(), UNREADABLE)
        return
    if missing := _get_missing_columns(header or []):
        yield Block(
            path,
            None,
            None,
            f"The header lacks {', '.join(missing)}".encode(),
            BAD_HEADER,
        )


def gzip_chunks(file_system: fs.FileSystem, path: str, n_bytes: int) -> Iterator[bytes]:
    """Yield decompressed chunks. Raises one of `GZIP_ERRORS` for a corrupt or truncated file."""
    with file_system.open_input_stream(path, compression=None) as raw:
        buffered = io.BufferedReader(raw)
        if not buffered.peek(1):
            raise EOFError("The file has no bytes")
        gzip_file = gzip.GzipFile(fileobj=buffered)
        while chunk := gzip_file.read(max(n_bytes, len(codecs.BOM_UTF8))):
            yield chunk


def validate_utf8_chunks(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Yield the chunks, stripping a leading byte order mark. Raises on invalid UTF-8."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    for index, chunk in enumerate(chunks):
        decoder.decode(chunk)
        yield chunk if index else chunk.removeprefix(codecs.BOM_UTF8)
    decoder.decode(b"", final=True)


def align_chunks_to_records(
    chunks: Iterator[bytes], replay_chunks: Iterator[bytes]
) -> Iterator[bytes]:
    """Align chunks to record boundaries; raise `UnclosedQuoteError` if input ends inside quotes.

    A chunk with no record boundary is not buffered, as it may follow an unclosed quote. If the
    record does end, the chunk is re-read from `replay_chunks`, a second iterator over the same data
    that is only consumed in that case.
    """
    partial_record, parser_context, n_skipped, replay_lag = b"", b"", 0, 0

    def reassemble_record() -> bytes:
        nonlocal n_skipped, replay_lag
        if not n_skipped:
            return partial_record
        skipped, n_skipped, replay_lag = (
            islice(replay_chunks, replay_lag, replay_lag + n_skipped),
            0,
            0,
        )
        return b"".join([partial_record, *skipped])

    with closing(replay_chunks):
        for chunk in chunks:
            if not _RECORD_PATTERN.match(parser_context + chunk):
                parser_context, n_skipped = (
                    _get_parser_state_byte(parser_context + chunk),
                    n_skipped + 1,
                )
                continue
            text = reassemble_record() + chunk
            end = (
                _COMPLETE_RECORDS_PATTERN.match(text).end()
                if b'"' in text
                else text.rfind(b"\n") + 1
            )
            yield text[:end]
            partial_record = parser_context = text[end:]
            replay_lag += 1
        if not _FIELDS_PATTERN.fullmatch(parser_context):
            n_skipped = min(n_skipped, 1)
            raise UnclosedQuoteError(
                reassemble_record()[:_EXCERPT_BYTES].decode(errors="ignore")
            )
        yield reassemble_record()


def _get_parser_state_byte(partial_record: bytes) -> bytes:
    """Return one byte that leaves the parser in the same quoting state as `partial_record`."""
    if not _FIELDS_PATTERN.fullmatch(partial_record):
        return b'"'
    return b"x" if _FIELDS_PATTERN.fullmatch(partial_record + b'"') else b";"


def mask_bare_carriage_returns(text: bytes) -> tuple[bytes, str]:
    """Replace bare carriage returns with a placeholder, returning the text and the placeholder.

    CSV readers would otherwise treat them as record terminators.
    """
    placeholder = uuid.uuid4().hex
    return _BARE_CR_PATTERN.sub(placeholder.encode(), text), placeholder


def _split_header(text: bytes) -> tuple[list[str] | None, bytes]:
    text = re.sub(rb"\A(?:\r?\n)+", b"", text, count=1)
    if not text:
        return None, text
    end = _FIELDS_PATTERN.match(text).end() + 1
    line = mask_bare_carriage_returns(text[:end])[0].decode()
    try:
        return next(csv.reader([line], delimiter=SALES_FILE_SEPARATOR)), text[end:]
    except csv.Error:
        return [], text[end:]


def _get_missing_columns(header: list[str]) -> list[str]:
    return [name for name in SALES_FILE_HEADER if name not in header]


def parse_block(block: Block) -> Iterator[pa.RecordBatch]:
    """Parse a block into records with a 1-based `position`, resolving fields by header name."""
    if block.fault:
        position = None if block.block_no is None else 1
        detail = block.text.decode()
        yield _build_record_batch(
            block, 1, position=[position], fault=[block.fault], raw_text=[detail]
        )
        return

    invalid_rows: dict[int, str] = {}
    masked_text, placeholder = mask_bare_carriage_returns(block.text)

    def handle_invalid_row(row: arrow_csv.InvalidRow) -> str:
        invalid_rows[row.number] = row.text.replace(placeholder, "\r")
        return "skip"

    column_names = [str(position) for position in range(len(block.header))]
    for header_name, name in SALES_FILE_HEADER.items():
        column_names[block.header.index(header_name)] = name
    required_columns = list(SALES_FILE_HEADER.values())
    # The leading line break keeps Arrow from dropping a byte order mark that is part of a field.
    text = b"\n" + masked_text
    table = arrow_csv.read_csv(
        pa.BufferReader(text),
        arrow_csv.ReadOptions(
            column_names=column_names, use_threads=False, block_size=len(text) + 1
        ),
        arrow_csv.ParseOptions(
            delimiter=SALES_FILE_SEPARATOR,
            newlines_in_values=True,
            invalid_row_handler=handle_invalid_row,
        ),
        arrow_csv.ConvertOptions(
            include_columns=required_columns,
            column_types=dict.fromkeys(required_columns, pa.string()),
            null_values=NULL_MARKERS,
            strings_can_be_null=True,
            check_utf8=False,
        ),
    )
    positions = np.arange(1, len(table) + len(invalid_rows) + 1)
    if invalid_rows:
        positions = np.setdiff1d(positions, list(invalid_rows))
        yield _build_record_batch(
            block,
            len(invalid_rows),
            position=list(invalid_rows),
            fault=[FIELD_COUNT] * len(invalid_rows),
            raw_text=list(invalid_rows.values()),
        )
    fields = {name: table[name].combine_chunks() for name in required_columns}
    if len(masked_text) > len(block.text):
        fields = {
            name: pc.replace_substring(fields[name], placeholder, "\r")
            for name in required_columns
        }
    yield _build_record_batch(block, len(table), position=positions, **fields)


def _build_record_batch(block: Block, n_rows: int, **columns) -> pa.RecordBatch:
    columns["file_path"] = pa.repeat(block.file_path, n_rows)
    columns["block_no"] = pa.repeat(pa.scalar(block.block_no, pa.int64()), n_rows)
    for field in RECORD_SCHEMA:
        if field.name not in columns:
            columns[field.name] = pa.nulls(n_rows, field.type)
    return pa.record_batch(
        [columns[name] for name in RECORD_SCHEMA.names], schema=RECORD_SCHEMA
    )
