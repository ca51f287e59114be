"""Pure Python reference implementations of file parsing and estimation, to verify Spark results."""

import csv
import gzip
import io
import re
import zlib
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from statistics import median

import pyarrow.parquet as pq

from fullyear.plans.estimation import BUILD_PANEL_SQL
from fullyear.schemas import MEASURES, NULL_MARKERS, PANEL_KEY, SALES_FILE_HEADER
from tests.comparing import run_sql


def read_table(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def is_period_file(name: str) -> bool:
    return re.fullmatch(r"..(0[1-9]|1[0-4]).*\.gz", name) is not None


def normalize_code(code: str | None) -> str | None:
    return str(int(code)) if code and re.fullmatch("[0-9]+", code) else code


def parse_catalog(content: bytes) -> list[dict]:
    records = [
        r
        for r in csv.reader(io.StringIO(content.decode(), newline=""), delimiter="|")
        if r
    ]
    return [
        {
            "product_code": None if code in NULL_MARKERS else normalize_code(code),
            "type_code": type_code,
            "product_class": "X" if type_code == "X" else "E",
        }
        for code, type_code in records[1:]
        if type_code in ("E", "G", "X")
    ]


def read_catalog_releases(data_dir: str) -> list[dict]:
    return sorted(
        read_table(data_dir, "catalog_files"),
        key=lambda f: (f["modified_at"], f["file_path"]),
    )


def newest_catalog(data_dir: str) -> list[dict]:
    return parse_catalog(read_catalog_releases(data_dir)[-1]["file_bytes"])


def parse_sales_file(content: bytes) -> tuple[str, list[dict | str]]:
    """Return the file's validation status and each record's parsed values or rejection reason."""
    try:
        text = gzip.decompress(content or b"?").decode("utf-8-sig")
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return "unreadable", []
    header, *rows = [
        r for r in csv.reader(io.StringIO(text, newline=""), delimiter=";") if r
    ] or [[]]
    if not set(SALES_FILE_HEADER) <= set(header):
        return "bad_header", []
    records = [_parse_record(header, row) for row in rows]
    return "bad_records" if any(isinstance(r, str) for r in records) else "ok", records


def _parse_record(header: list[str], row: list[str]) -> dict | str:
    if len(row) != len(header):
        return "field_count"
    fields = {
        name: row[header.index(raw_name)]
        for raw_name, name in SALES_FILE_HEADER.items()
    }
    record = {
        name: None if text in NULL_MARKERS else text for name, text in fields.items()
    }
    if (outlet := record["outlet_id"]) is not None:
        if not re.fullmatch("-?[0-9]+", outlet) or not -(2**63) <= int(outlet) < 2**63:
            return "outlet"
        record["outlet_id"] = int(outlet)
    for measure in MEASURES:
        if (number := record[measure]) is not None:
            if not re.fullmatch(r"-?([0-9]{1,14}|[0-9]{0,14}\.[0-9]+)", number):
                return "measure"
            record[measure] = Decimal(number).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return record


def lines_to_sales(lines: list[dict]) -> list[dict]:
    return [
        line
        | {
            "year": name[:2],
            "month": int(name[2:4]),
            "product_code": normalize_code(line["product_code"]),
        }
        for line in lines
        if is_period_file(name := line["file_name"])
    ]


def read_inbox_sales(data_dir: str) -> list[dict]:
    files = [
        f for f in read_table(data_dir, "inbox_files") if "/" not in f["file_path"]
    ]
    return lines_to_sales(
        [
            {"file_name": file["file_path"]} | record
            for file in files
            if is_period_file(file["file_path"])
            for record in parse_sales_file(file["file_bytes"])[1]
        ]
    )


def trial_files(data_dir: str) -> dict[str, tuple[str, list[dict | str]]]:
    return {
        path: parse_sales_file(file["file_bytes"])
        for file in read_table(data_dir, "trial_files")
        if (path := file["file_path"]).count("/") == 1
        and is_period_file(path.split("/")[1])
    }


def filter_and_classify_sales(sales: list[dict], catalog: list[dict]) -> list[dict]:
    classes = defaultdict(list)
    for row in catalog:
        if row["type_code"] in ("E", "G", "X") and row["product_code"] is not None:
            classes[normalize_code(row["product_code"])].append(
                "X" if row["type_code"] == "X" else "E"
            )
    return [
        sale | {"product_class": product_class}
        for sale in sales
        if "tx" in (sale["source"] or "") and sale["outlet_id"] is not None
        for product_class in classes.get(sale["product_code"], [])
    ]


def panel(classified_sales: list[dict]) -> list[dict]:
    sums = defaultdict(Counter)
    for line in classified_sales:
        sums[tuple(line[name] for name in PANEL_KEY)].update(
            n_lines=1, units=line["units"] or 0, revenue=line["revenue"] or 0
        )
    return [dict(zip(PANEL_KEY, key)) | dict(values) for key, values in sums.items()]


def group_by_series(panel_rows: list[dict]) -> dict[tuple, list[dict]]:
    series = defaultdict(list)
    for row in panel_rows:
        series[row["outlet_id"], row["product_class"]].append(row)
    return series


def profile(panel_rows: list[dict]) -> dict[tuple, float]:
    """Return the seasonal index for each product class, month and measure."""
    indices = defaultdict(list)
    for (_, product_class), rows in group_by_series(panel_rows).items():
        totals = {
            measure: float(sum(row[measure] for row in rows)) for measure in MEASURES
        }
        if len(rows) == 12 and all(totals.values()):
            for row in rows:
                for measure, total in totals.items():
                    indices[product_class, row["month"], measure].append(
                        12 * float(row[measure]) / total
                    )
    medians = {key: median(values) for key, values in indices.items()}
    sums = Counter()
    for (product_class, _, measure), value in medians.items():
        sums[product_class, measure] += value
    return {key: 12 * value / sums[key[0], key[2]] for key, value in medians.items()}


def estimates(panel_rows: list[dict]) -> list[dict]:
    indices = profile(panel_rows)
    coverage = Counter(
        outlet for outlet, _ in {(r["outlet_id"], r["month"]) for r in panel_rows}
    )
    result = []
    for (outlet, product_class), rows in group_by_series(panel_rows).items():
        record = {
            "outlet_id": outlet,
            "product_class": product_class,
            "outlet_months": coverage[outlet],
        }
        for measure in MEASURES:
            observed = sum(row[measure] for row in rows)
            weight = sum(
                indices.get((product_class, row["month"], measure), 0.0) for row in rows
            )
            is_eligible = coverage[outlet] >= 10 and weight
            record[f"{measure}_observed"], record[f"{measure}_weight"] = (
                observed,
                weight,
            )
            record[f"{measure}_estimate"] = (
                12 * float(observed) / weight if is_eligible else None
            )
        result.append(record)
    return result


def monthly_revenues(data_dir: str, year: str = "23") -> dict[tuple, dict[int, float]]:
    """Return each series' revenue by month."""
    rows = [row for row in run_sql(BUILD_PANEL_SQL, data_dir) if row["year"] == year]
    return {
        key: {row["month"]: float(row["revenue"]) for row in series_rows}
        for key, series_rows in group_by_series(rows).items()
    }


def positive_monthly_revenues(data_dir: str) -> dict[tuple, dict[int, float]]:
    """Return `monthly_revenues` filtered to calendar months with positive revenue."""
    series = {
        key: {
            month: value
            for month, value in revenues.items()
            if month <= 12 and value > 0
        }
        for key, revenues in monthly_revenues(data_dir).items()
    }
    return {key: revenues for key, revenues in series.items() if revenues}
