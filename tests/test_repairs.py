"""Tests for repairing delivered sales files. All malformed files are synthetic test data."""

import gzip
from decimal import Decimal

from fullyear import scan_sales
from fullyear.jobs.repairs import repair_sales_files
from tests.building import HEADER, snapshot_mtimes, write_files
from tests.comparing import rows_by_key

VALID_CSV = HEADER + "1;1;tx;2;3.5\n"
COMMA_HEADER = HEADER.replace(";", ",").upper()
REPAIRABLE_FILES = {
    "a/2401.gz": (VALID_CSV.encode(), ["plain_text"]),
    "a/2402.gz": (
        VALID_CSV.replace("3.5", "3,5") + HEADER,
        ["decimal_comma", "repeated_header"],
    ),
    "a/2403.gz": (
        gzip.compress(
            f'\r\n{COMMA_HEADER}1,"è;"",\n",t;\rx,2,"3,5"\n\n{COMMA_HEADER}'.encode(
                "latin-1"
            )
        ),
        [
            "comma_separator",
            "decimal_comma",
            "header_case",
            "latin_1",
            "repeated_header",
        ],
    ),
}
UNREPAIRABLE_FILES = {
    "b/2401.gz": (b"", "bad_header"),
    "b/2402.gz": (gzip.compress(VALID_CSV.encode())[:-3], "damaged_gzip"),
    "b/2403.gz": (VALID_CSV + "1;1;tx;1,000,5;1\n", "bad_records"),
    "b/2404.gz": (COMMA_HEADER + '1,1,tx,1,"1\n', "open_quote"),
    "b/2405.gz": (VALID_CSV + "1;1;tx;1;1\r2;1;tx;1;1\n", "bad_records"),
}


def test_repairs_formatting_errors_and_rejects_unrepairable_files(spark, tmp_path):
    files = {
        name: content
        for name, (content, _) in (REPAIRABLE_FILES | UNREPAIRABLE_FILES).items()
    }
    input_dir = write_files(
        tmp_path / "in", files | {"c/2401.gz": VALID_CSV, "c/note.txt": b"stray"}
    )
    mtimes_before = snapshot_mtimes(tmp_path / "in")
    result = repair_sales_files(spark, input_dir, str(tmp_path / "out")).collect()
    expected_totals = (1, 2, Decimal("3.5"))
    assert {row[0]: row[1:] for row in result} == (
        dict.fromkeys(REPAIRABLE_FILES, ("repaired", *expected_totals))
        | dict.fromkeys(UNREPAIRABLE_FILES, ("rejected", None, None, None))
        | {"c/2401.gz": ("sound", *expected_totals)}
    )
    assert snapshot_mtimes(tmp_path / "in") == mtimes_before

    repair_log = rows_by_key(
        spark.read.parquet(str(tmp_path / "out" / "log")), "file_path"
    )
    assert all(
        repair_log[name]["repairs"] == repairs
        for name, (_, repairs) in REPAIRABLE_FILES.items()
    )
    assert all(
        repair_log[name]["reason"] == reason
        for name, (_, reason) in UNREPAIRABLE_FILES.items()
    )
    repaired_dir = tmp_path / "out" / "deliveries"
    assert set(snapshot_mtimes(repaired_dir)) == {*REPAIRABLE_FILES, "c/2401.gz"}
    special_chars_row = (
        scan_sales(spark, str(repaired_dir / "a")).where("month = 3").first()
    )
    assert (special_chars_row.product_code, special_chars_row.source) == (
        'è;",\n',
        "t;\rx",
    )
    rerun_df = repair_sales_files(spark, str(repaired_dir), str(tmp_path / "again"))
    assert [row.outcome for row in rerun_df.collect()] == ["sound"] * 4
