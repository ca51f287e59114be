"""Generate a small dataset full of edge cases. All data, including corrupt files, is synthetic."""

import gzip
import math
import random
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.building import HEADER, make_line, utc

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_MEASURE_TYPE = pa.decimal128(18, 4)
_LINES_SCHEMA = {
    "file_name": pa.string(),
    "received_at": _TIMESTAMP_TYPE,
    "outlet_id": pa.int64(),
    "product_code": pa.string(),
    "source": pa.string(),
    "units": _MEASURE_TYPE,
    "revenue": _MEASURE_TYPE,
}
_ARCHIVE_SCHEMA = {
    "file_path": pa.string(),
    "modified_at": _TIMESTAMP_TYPE,
    "file_bytes": pa.binary(),
}
_LINEITEM_SCHEMA = {
    "l_partkey": pa.int64(),
    "l_suppkey": pa.int64(),
    "l_quantity": pa.float64(),
    "l_extendedprice": pa.float64(),
    "l_shipdate": pa.timestamp("us"),
}

_CATALOG_ROWS = [
    *[
        ("001", "E"),
        ("2", "G"),
        ("3", "X"),
        ("04", "X"),
        ("5", "P"),
        ("0", "E"),
        ("", "X"),
    ],
    *[
        ("6", "E"),
        ("006", "E"),
        ("7", "E"),
        ("7", "X"),
        ("7", "G"),
        ("0K1", "E"),
        ("K2", "X"),
    ],
    *[
        ("8", "e"),
        ("9", None),
        (None, "E"),
        ("10", "E "),
        ("0" + "9" * 30, "X"),
        ("１", "X"),
    ],
]
_EDGE_CASE_CODES = [
    *[
        None,
        "",
        "000",
        "5",
        "6",
        "7",
        "8",
        "9",
        "K1",
        "0K1",
        "0K2",
        "k2",
        "1 ",
        "01\n",
        "１",
    ],
    *["9" * 30, "-1", "1.0", "unlisted"],
]
_EDGE_CASE_SOURCES = [
    None,
    "",
    "TX",
    " tx ",
    "t x",
    "est",
    "pos_tx",
    "ｔｘ",
    "tx",
    "tx",
    "tx_ret",
]
_EDGE_CASE_FILE_NAMES = [
    *[
        "xx04.gz",
        "XX04.gz",
        "é104.gz",
        "2 04.gz",
        "%404.gz",
        "_x04.gz",
        "0704.gz",
        "２304.gz",
    ],
    *["2300.gz", "2315.gz", "23ab.gz", "231.gz", "23 1.gz", "23+1.gz"],
    *["2302.GZ", "2303.csv", ".gz"],
]


def write_edge_case_tables(output_dir: Path, with_sales: bool = True) -> None:
    """Write the tables as Parquet. If `with_sales` is false, only the catalog tables have rows."""
    rng = random.Random(7)
    lines = _make_lines(rng)
    tables = {
        "outlet_lines": (_LINES_SCHEMA, lines),
        "resent_lines": (_LINES_SCHEMA, _make_resent_lines(lines)),
        "product_catalog": (
            {"product_code": pa.string(), "type_code": pa.string()},
            _CATALOG_ROWS,
        ),
        "catalog_files": (_ARCHIVE_SCHEMA, _make_catalog_files()),
        "inbox_files": (_ARCHIVE_SCHEMA, _make_inbox_files(lines)),
        "trial_files": (_ARCHIVE_SCHEMA, _make_trial_files()),
        "lineitem": (_LINEITEM_SCHEMA, _make_line_items(rng)),
        "part": (
            {"p_partkey": pa.int64(), "p_type": pa.string()},
            enumerate(["A", "a", "B", None]),
        ),
    }
    for name, (columns, rows) in tables.items():
        records = [
            dict(zip(columns, row)) for row in rows if with_sales or "catalog" in name
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )


def _make_lines(rng: random.Random) -> list[tuple]:
    lines = []
    periods = [(year, month) for year in (22, 23, 24) for month in range(1, 13)][:30]
    for period_index, (year, month) in enumerate(periods):
        period_end = utc(2000 + year + month // 12, month % 12 + 1, 1)
        main_delivery = {
            "file": f"{year}{month:02}_a.csv.gz",
            "at": period_end + timedelta(14, 0, -(month % 2)),
        }
        late_delivery = {
            "file": f"{year}{month:02}_a [b].gz",
            "at": period_end + timedelta(rng.randint(20, 300)),
        }
        for outlet in (*range(1, 19), -5, 0, 2**62):
            if outlet > 12 and rng.random() < 0.12:
                continue
            delivery = (
                late_delivery
                if outlet in (3, 4, 14) and rng.random() < 0.4
                else main_delivery
            )
            seasonal_factor = 1 + 0.4 * math.sin(month / 2 + outlet % 3)
            for code in ("1", "0002", "3", "4") * (12 if outlet == 1 else 1):
                units = rng.randint(1, 9)
                revenue = round(units * seasonal_factor * rng.uniform(8, 12), 2)
                lines.append(
                    make_line(
                        **delivery,
                        outlet=outlet,
                        code=code,
                        units=units,
                        revenue=revenue,
                    )
                )
        for _ in range(15):
            edge_case_line = make_line(
                **rng.choice([main_delivery, late_delivery]),
                outlet=rng.choice([None, 1, 2, 3, 13, 30]),
                code=rng.choice(_EDGE_CASE_CODES),
                source=rng.choice(_EDGE_CASE_SOURCES),
                units=rng.choice([None, 0, -2, 0.5, 300]),
                revenue=rng.choice([None, 0, -20.25, 7.0001, 3000]),
            )
            lines += [edge_case_line] * rng.choice([1, 1, 2])
        lines.append(make_line(**main_delivery, outlet=31, units=month, revenue=None))
        lines.append(
            make_line(**main_delivery, outlet=32, units=-month, revenue=-month * 3 - 1)
        )
        lines += [
            make_line(**main_delivery, outlet=33, units=sign, revenue=5 * sign)
            for sign in (1, -1)
        ]
        lines += [
            make_line(**main_delivery, outlet=outlet, revenue=40 + month)
            for outlet in (34, 35)
        ]
        # An outlet whose id changes every month and that reports under both the old and new id.
        for outlet in (100 + period_index * 7 % 31, 100 + (period_index + 1) * 7 % 31):
            lines += [
                make_line(**main_delivery, outlet=outlet, units=units)
                for units in range(1, 6)
            ]
    lines += [
        make_line(f"23{month}.gz", outlet) for month in (13, 14) for outlet in (2, 15)
    ]
    lines += [
        make_line(f"23{month:02}_c.gz", 40, units=month)
        for month in (*range(1, 12), 13)
    ]
    lines += [
        make_line("2413.gz", 1, revenue=9999),
        make_line("2305_new.gz", 41, at=utc(2024, 1, 15)),
    ]
    lines += [
        make_line(name, outlet) for name in _EDGE_CASE_FILE_NAMES for outlet in (1, 42)
    ]
    lines += [
        ("2303_a (2).csv.gz", *row[1:]) for row in lines if row[0] == "2303_a.csv.gz"
    ]
    rng.shuffle(lines)
    return lines


def _make_resent_lines(lines: list[tuple]) -> list[tuple]:
    def make_file_version(file_name: str, offset_days: int, stride: int) -> list[tuple]:
        original_rows = [row for row in lines if row[0] == file_name]
        return [
            (file_name, row[1] + timedelta(offset_days), *row[2:])
            for row in original_rows[::stride]
        ]

    return [
        *make_file_version("2304_a.csv.gz", 5, 2),
        *make_file_version("2304_a.csv.gz", 9, 3),
        *make_file_version("2305_a.csv.gz", 0, 2),
        *make_file_version("2306_a.csv.gz", -1, 2),
        *make_file_version("2307_a.csv.gz", 1, 1),
        make_line("xx04.gz", source="est", at=utc(2024, 1, 1)),
        make_line("%404.gz", source="est", at=utc(2024, 1, 1)),
        make_line("2501_first.gz"),
        make_line("2315.gz", at=utc(2024, 1, 1)),
    ]


def _make_catalog_files() -> list[tuple]:
    return [
        ("old.csv", utc(2022, 6, 1), b"a|b\n1|E\n2|X\n3|X\n"),
        ("mid.csv", utc(2023, 7, 15), b"a|b\r\n1|E\r\n\r\n1|G\r\n4|X\r\n"),
        ("New [1].csv", utc(2024, 2, 1), b"a|b\n1|X\n"),
        (
            "new [1].csv",
            utc(2024, 2, 1),
            b'"A"|"B"\n"01"|"G"\n2|G\n3|E\n5|X\n6|E\nNA|E\n"x|""y"|X',
        ),
    ]


def _make_inbox_files(lines: list[tuple]) -> list[tuple]:
    def format_field(value) -> str:
        return (
            "NA"
            if value is None
            else f'"{value}"' if isinstance(value, str) else str(value)
        )

    csv_by_file = defaultdict(lambda: HEADER)
    for name, _, *values in lines:
        if not name.startswith(("22", "24")):
            csv_by_file[name] += ";".join(map(format_field, values)) + "\n"
    csv_by_file["2306_empty.gz"] = HEADER
    reordered_header = '\ufeff"euro";n;unita;fonte;tx_aic_code;pdf_phy_id\r\n'
    csv_by_file["2306_other.gz"] = reordered_header + '.00005;"a\r\n;";1;tx;1;7'
    files = {name: gzip.compress(text.encode()) for name, text in csv_by_file.items()}
    files |= {
        "2399.gz": b"corrupt",
        "2301/2301.gz": b"corrupt",
        "year=23/2301.gz": b"",
        "note": b"",
    }
    return [(name, utc(2024, 1, 1), content) for name, content in files.items()]


def _make_trial_files() -> list[tuple]:
    valid_csv = HEADER + "1;01;tx;2;3.5\n\nNA;;est;NULL;1\n"
    malformed_records = '1;2\n1;2\nx;1;tx;y;1\n1;"a\nb";tx;1,5;1\n'
    csv_by_file = {
        "sound/2401.gz": valid_csv,
        "sound/2402 [b].gz": HEADER.rstrip(),
        "sound/old/2401.gz": "junk",
        "header only/2401.gz": HEADER,
        "records/2401.gz": valid_csv,
        "records/2402.gz": valid_csv + malformed_records + valid_csv + "1;1;tx;1;1;\n",
        "headers/2401.gz": valid_csv.upper(),
        "headers/2402.gz": "",
        "2401.gz": valid_csv,
    }
    compressed = gzip.compress(valid_csv.encode() * 20)
    files = {
        name: gzip.compress(text.encode()) for name, text in csv_by_file.items()
    } | {
        "sound/2499.gz": b"junk",
        "stray/readme.txt": b"junk",
        "bytes/2401.gz": b"",
        "bytes/2402.gz": valid_csv.encode(),
        "bytes/2403.gz": compressed[:-3],
        "bytes/2404.gz": compressed[:-8] + bytes(4) + compressed[-4:],
        "bytes/2405.gz": gzip.compress(
            (valid_csv * 20 + "1;è;tx;1;1\n").encode("latin-1")
        ),
    }
    return [(name, utc(2024, 4, 1), content) for name, content in files.items()]


def _make_line_items(rng: random.Random) -> list[tuple]:
    edge_case_values = [None, math.nan, math.inf, 1e15, 0.00005, -2.00015, 1.00004]
    return [
        (
            rng.choice([0, 0, 0, 1, 1, 1, 2, 3, 9, None]),
            rng.choice([1, 1, 1, 2, 2, 2, 3, 3, 4, None]),
            rng.choice([*edge_case_values, 5.0, 7.0, 11.0]),
            rng.choice(
                [*edge_case_values, *(round(rng.uniform(1, 99), 2) for _ in range(9))]
            ),
            rng.choice(
                [None, *[utc(1996, 12, 1) + timedelta(rng.randint(0, 420))] * 20]
            ),
        )
        for _ in range(1200)
    ]
