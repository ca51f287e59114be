"""Test file selection and CSV parsing. The corrupt input files are synthetic."""

import csv
import gzip
import io
import random
import tracemalloc
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyarrow import fs
from pyspark.sql.functions import spark_partition_id

from fullyear import build_panel, scan_catalog, scan_sales
from fullyear.jobs.deliveries import validate_sales_files
from fullyear.schemas import LINE_FIELDS, NULL_MARKERS
from fullyear.session import GZIP_TASK_BYTES, TEXT_BLOCK_BYTES, configured
from fullyear.sources.archive import restore_folder
from fullyear.sources.gzip_text import read_gzip_blocks, parse_block
from fullyear.sources.listing import select_period_files
from fullyear.sources.sales_export import write_sales_folder
from tests.building import (
    HEADER,
    make_catalog_df,
    make_line,
    make_sales_df,
    make_df,
    write_files,
)
from tests.comparing import (
    assert_same_rows,
    rows_by_key,
    get_physical_plan,
    collect_rows,
)

VALID_CSV = HEADER + "1;1;tx;1;1\n"
HEADER_WITH_NOTE = HEADER.replace("\n", ";note\n")
UNCLOSED_QUOTE_CSV = (
    HEADER_WITH_NOTE + '1;1;tx;1;1;\n2;1;tx;1;1;"open\n' + "3;1;tx;1;1;\n" * 1000
)
BARE_CR_CSV = HEADER + "1;1;tx;1;1\r2;1;tx;1;1\n"


def collect_line_fields(sales) -> list[tuple]:
    return sorted(
        (tuple(row[name] for name in LINE_FIELDS) for row in collect_rows(sales)),
        key=str,
    )


def test_selects_files_by_name(spark, tmp_path):
    names_by_status = {
        "selected": [
            "2301.gz",
            "2312_b [2].csv.gz",
            "2314.gz",
            "xx05.gz",
            "_x04.gz",
            "2302 a:b%20.gz",
        ],
        "period": ["2300.gz", "2315.gz", "23ab.gz", "231.gz", "23 1.gz"],
        "suffix": ["2302.GZ", "2303.csv", ".2301.gz.crc"],
        "subfolder": ["sub/2306.gz", "2301/deep/2301.gz"],
    }
    expected = {
        name: status for status, names in names_by_status.items() for name in names
    }
    files = {
        name: VALID_CSV if status == "selected" else b""
        for name, status in expected.items()
    }
    folder = write_files(tmp_path / "in [box]", files)
    listing = rows_by_key(select_period_files(spark, folder), "file_path")
    assert {name: row["verdict"] for name, row in listing.items()} == expected
    assert (listing["xx05.gz"]["year"], listing["xx05.gz"]["month"]) == ("xx", 5)
    assert set(rows_by_key(scan_sales(spark, folder), "file_name")) == set(
        names_by_status["selected"]
    )


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, tmp_path):
    assert scan_sales(spark, str(tmp_path)).isEmpty()
    for reader in (scan_sales, select_period_files):
        with pytest.raises(FileNotFoundError):
            reader(spark, str(tmp_path / "missing"))


def test_columns_are_resolved_from_each_file_header(spark, tmp_path, any_size):
    files = {
        "2301_plain.gz": HEADER + "1;007;tx;1;0.00005\n\n2; 7;a\\;-1.5;-0.00005\n\n",
        "2301_mixed.gz": '\ufeff"euro";year;note;unita;fonte;tx_aic_code;pdf_phy_id\r\n'
        '2;99;"a;""b""\r\nc";1;"p;""tx""";000;3\r\n4;99;5" tape;"NA";"";N/A;null',
        "2301_parts.gz": gzip.compress(HEADER.encode())
        + gzip.compress(b"5;x;tx;1;1\n"),
        "2301_none.gz": HEADER.rstrip(),
    }
    sales = scan_sales(spark, write_files(tmp_path, files))
    assert {(row["year"], row["month"]) for row in collect_rows(sales)} == {("23", 1)}
    assert collect_line_fields(sales) == [
        (1, "7", "tx", 1, Decimal("0.0001")),
        (2, " 7", "a\\", Decimal("-1.5"), Decimal("-0.0001")),
        (3, "0", 'p;"tx"', 1, 2),
        (5, "x", "tx", 1, 1),
        (None, None, None, None, 4),
    ]


@pytest.mark.parametrize(
    ("content", "fault"),
    [
        (b"", "unreadable"),
        (VALID_CSV.encode(), "unreadable"),
        (gzip.compress(VALID_CSV.encode())[:-2], "unreadable"),
        (gzip.compress(b"wrong;header\n\xe8\n"), "unreadable"),
        ("", "bad_header"),
        (VALID_CSV.replace("\n", "\r"), "bad_header"),
        (VALID_CSV.replace(";", ","), "bad_header"),
        (VALID_CSV + "1;1;est;1\n", "field_count"),
        pytest.param(UNCLOSED_QUOTE_CSV, "field_count", id="open quote"),
        (BARE_CR_CSV, "field_count"),
        (VALID_CSV + "1.0;1;est;1;1\n", "outlet"),
        (VALID_CSV + f"{2**63};1;est;1;1\n", "outlet"),
        (VALID_CSV + ";;;1,5;1\n", "measure"),
        (VALID_CSV + "1;1;est;1;99999999999999.99995\n", "measure"),
        (VALID_CSV + "1;1;est;Infinity;1\n", "measure"),
        (VALID_CSV + "1;1;est;１;1\n", "measure"),
    ],
)
def test_invalid_file_fails_load_even_if_bad_rows_would_be_filtered(
    spark, tmp_path, content, fault
):
    sales = scan_sales(
        spark, write_files(tmp_path, {"2301.gz": VALID_CSV, "2302_bad.gz": content})
    )
    with pytest.raises(Exception, match=rf"2302_bad\.gz \({fault}\)"):
        build_panel(sales, make_catalog_df(spark)).collect()


def test_validation_reports_exact_record_counts(spark, tmp_path, any_size):
    files = {
        "a/2401.gz": UNCLOSED_QUOTE_CSV,
        "a/2402.gz": BARE_CR_CSV,
        "a/2403.gz": '"' + VALID_CSV,
    }
    files["a/2404.gz"] = HEADER_WITH_NOTE + "1;1;tx;1;1;a\rb\n"
    report = validate_sales_files(spark, write_files(tmp_path, files)).sort("file_path")
    assert [row[1:] for row in report.collect()] == [
        ("bad_records", 2, 1),
        ("bad_records", 1, 1),
        ("bad_header", None, None),
        ("ok", 1, 0),
    ]


@pytest.mark.parametrize("ending", ["", '"\n4;1;tx;1;1;\n'])
def test_quoted_field_is_buffered_only_if_terminated(tmp_path, ending):
    text = UNCLOSED_QUOTE_CSV + "3;1;tx;1;1;\n" * 1_000_000 + ending
    folder = write_files(tmp_path, {"2301.gz": text})
    tracemalloc.start()
    blocks = list(read_gzip_blocks(fs.LocalFileSystem(), folder, "2301.gz", 50_000))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    if ending:
        assert (
            HEADER_WITH_NOTE.encode() + b"".join(block.text for block in blocks)
            == text.encode()
        )
    else:
        assert [block.fault for block in blocks] == [None, "field_count"]
        assert peak_bytes < len(text) / 10


def test_many_large_files_are_aggregated_without_shuffling_blocks(spark, tmp_path):
    n_files = 4 * spark.sparkContext.defaultParallelism
    folder = write_files(tmp_path, {f"2301_{n}.gz": VALID_CSV for n in range(n_files)})
    with configured(spark, {GZIP_TASK_BYTES.key: 10}):
        panel = build_panel(scan_sales(spark, folder), make_catalog_df(spark))
    exchanges = [
        node for node in get_physical_plan(panel).splitlines() if "Exchange" in node
    ]
    assert not any("block_no" in node for node in exchanges)
    assert panel.first().n_lines == n_files


def test_single_large_file_is_parsed_in_parallel(spark, tmp_path):
    rng = random.Random(1)
    records = [f'{n};{rng.getrandbits(90)};"tx\n{n}";1;1\n' for n in range(20_000)]
    folder = write_files(
        tmp_path, {"2301.gz": HEADER + "".join(records), "2302.gz": VALID_CSV}
    )
    with configured(spark, {GZIP_TASK_BYTES.key: 50_000, TEXT_BLOCK_BYTES.key: 10_000}):
        rows = collect_rows(
            scan_sales(spark, folder).withColumn("task", spark_partition_id())
        )
    large_file_rows = [row for row in rows if row["month"] == 1]
    assert sorted(row["outlet_id"] for row in large_file_rows) == list(range(20_000))
    assert len(rows) == 20_001
    assert len({row["task"] for row in large_file_rows}) > 4


FIELD_STRATEGY = st.text(st.sampled_from('ab1 ;"\n\r\\è\ufeff'), max_size=8)


@settings(
    max_examples=200,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    records=st.lists(st.lists(FIELD_STRATEGY, min_size=4, max_size=6), max_size=12),
    quoting=st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
    line_end=st.sampled_from(["\n", "\r\n", "\n\n"]),
    block_bytes=st.integers(1, 200),
)
def test_blocks_split_on_record_boundaries(
    tmp_path, records, quoting, line_end, block_bytes
):
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter=";", quoting=quoting, lineterminator=line_end)
    writer.writerows([HEADER.rstrip().split(";"), *records])
    folder = write_files(tmp_path, {"2301.gz": buffer.getvalue()})
    blocks = read_gzip_blocks(fs.LocalFileSystem(), folder, "2301.gz", block_bytes)
    rows = [
        row
        for block in blocks
        for batch in parse_block(block)
        for row in batch.to_pylist()
    ]
    rows.sort(key=lambda row: (row["block_no"], row["position"]))
    values = [
        [None if field in NULL_MARKERS else field for field in record]
        for record in records
    ]
    expected = [record if len(record) == 5 else "field_count" for record in values]
    assert [
        row["fault"] or [row[name] for name in LINE_FIELDS] for row in rows
    ] == expected


def test_sales_export_round_trip(spark, tmp_path):
    sales = make_sales_df(
        spark,
        make_line(
            "2301.gz", code=' a;"b"\n\\ ', source=" tx ", units=None, revenue=-0.0001
        ),
        make_line("2314.gz", outlet=None, code=None, source=None, units=99999999999999),
        make_line("x%05.gz"),
        make_line("x%05.gz"),
    )
    write_sales_folder(sales, str(tmp_path / "out"))
    reloaded = scan_sales(spark, str(tmp_path / "out"))
    assert_same_rows(reloaded.drop("file_name"), sales.drop("file_name", "received_at"))
    with pytest.raises(FileExistsError):
        write_sales_folder(sales, str(tmp_path / "out"))


def test_catalog_columns_are_resolved_by_position(spark, tmp_path):
    path = tmp_path / "release [1].csv"
    path.write_bytes(
        b'\r\nE|X\r\n007|G\r\n\r\n"a|""b"|"X"\n"NA"|E\n7 |E\n#1|X\n8|E \n9|e\n10|\n007|G'
    )
    assert sorted(map(tuple, scan_catalog(spark, str(path)).collect()), key=str) == [
        ("#1", "X", "X"),
        ("7 ", "E", "E"),
        ("7", "G", "E"),
        ("7", "G", "E"),
        ('a|"b', "X", "X"),
        (None, "E", "E"),
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
def test_catalog_preserves_special_characters_in_codes(spark, tmp_path, quoting):
    codes = [
        "".join(chars) for n in (1, 2, 3, 4) for chars in product('a |"\\#é', repeat=n)
    ]
    with open(tmp_path / "catalog.csv", "w", encoding="utf-8-sig", newline="") as file:
        writer = csv.writer(file, delimiter="|", quoting=quoting)
        writer.writerows((code, "E") for code in ["header", *codes])
    catalog = scan_catalog(spark, str(tmp_path / "catalog.csv"))
    assert sorted(row["product_code"] or "" for row in collect_rows(catalog)) == sorted(
        codes
    )


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (b"a|b\n1|P|3\n", "Malformed"),
        (b"a|b\n1|E\n2\n", "Malformed"),
        (b"a|b|c\n1|E\n", "Malformed"),
        (b"a|b\n1|E\n \n", "Malformed"),
        (b"a|b\n\xe8|E\n", "Malformed"),
        (b"", "empty"),
        (None, "No such"),
    ],
)
def test_malformed_or_missing_catalog_raises(spark, tmp_path, content, message):
    if content is not None:
        (tmp_path / "catalog.csv").write_bytes(content)
    with pytest.raises(Exception, match=message):
        scan_catalog(spark, str(tmp_path / "catalog.csv"))


def test_restore_folder_rejects_path_traversal(spark):
    archive = make_df(
        spark, [("../outside", b"x")], "file_path string, file_bytes binary"
    )
    with pytest.raises(Exception, match="leaves its folder"):
        restore_folder(archive)
