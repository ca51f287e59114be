"""Builders for small test inputs."""

import gzip
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fullyear.operators.lines import period_sales
from fullyear.schemas import CATALOG_SCHEMA, DELIVERED_LINES_SCHEMA, PANEL_SCHEMA
from fullyear.session import (
    BROADCAST_BYTES,
    GROUP_ROWS,
    GZIP_TASK_BYTES,
    TEXT_BLOCK_BYTES,
)

HEADER = "pdf_phy_id;tx_aic_code;fonte;unita;euro\n"
ALL_MONTHS = range(1, 13)
# These thresholds force small inputs through the code paths meant for very large ones.
LOW_THRESHOLDS = {
    BROADCAST_BYTES.key: -1,
    GROUP_ROWS.key: 3,
    GZIP_TASK_BYTES.key: 40_000,
    TEXT_BLOCK_BYTES.key: 64,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def to_decimal(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.0001"))


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_line(
    file="2301.gz", outlet=1, code="1", source="tx", units=1, revenue=10, at=None
) -> tuple:
    return (
        file,
        at or utc(2023, 2, 1),
        outlet,
        code,
        source,
        to_decimal(units),
        to_decimal(revenue),
    )


def make_lines_df(spark: SparkSession, *lines: tuple) -> DataFrame:
    return make_df(spark, lines, DELIVERED_LINES_SCHEMA)


def make_sales_df(spark: SparkSession, *lines: tuple) -> DataFrame:
    return period_sales(make_lines_df(spark, *lines))


def make_catalog_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a catalog DataFrame, defaulting to product 1 of type E and product 2 of type X."""
    return make_df(spark, rows or [("1", "E"), ("2", "X")], CATALOG_SCHEMA)


def make_series(
    outlet, product_class, months, units=10, revenue=100, year="23"
) -> list[tuple]:
    """Build panel rows for one series. Each measure is a constant or a month-to-value mapping."""

    def get_value(measure, month):
        return to_decimal(measure[month] if isinstance(measure, Mapping) else measure)

    return [
        (outlet, product_class, year, m, 1, get_value(units, m), get_value(revenue, m))
        for m in months
    ]


def make_panel_df(spark: SparkSession, *all_series: list[tuple]) -> DataFrame:
    return make_df(spark, [row for rows in all_series for row in rows], PANEL_SCHEMA)


def write_files(folder: Path, files: Mapping[str, str | bytes]) -> str:
    """Write files to a folder and return its path. Text is gzipped; bytes are written as is."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        file_bytes = (
            gzip.compress(content.encode()) if isinstance(content, str) else content
        )
        (folder / name).write_bytes(file_bytes)
    return str(folder)


def snapshot_mtimes(folder: Path) -> dict[str, int]:
    """Return the modification time of every file under a folder, keyed by relative path."""
    files = (path for path in folder.rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}
