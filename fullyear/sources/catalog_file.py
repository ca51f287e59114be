"""Read catalog files: pipe-delimited text with a header and two columns, code and type."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, is_valid_utf8, lit, make_valid_utf8

from fullyear.functions.text import null_if_missing_marker
from fullyear.operators.catalog import classify_catalog
from fullyear.schemas import CATALOG_FILE_SEPARATOR, CATALOG_SCHEMA
from fullyear.settings import DEFAULTS, Settings
from fullyear.sources.paths import literal_path, get_path_info

_DIALECT = {"sep": CATALOG_FILE_SEPARATOR, "escape": '"'}


def scan_catalog(
    spark: SparkSession, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read a catalog release and classify its products.

    Columns are resolved by position, ignoring header names. Raises if the file is missing or empty,
    contains invalid UTF-8, or has a record without exactly two fields.
    """
    return scan_catalog_releases(spark, [path], settings).drop("release")


def scan_catalog_releases(
    spark: SparkSession, paths: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Read multiple files as in `scan_catalog`; `release` is each file's index in `paths`."""
    if not paths:
        raise FileNotFoundError("There is no catalog release")
    for path in paths:
        _require_readable(spark, path)
    _validate_catalog_files(spark, paths)
    reader = spark.read.schema(CATALOG_SCHEMA).options(header=True, **_DIALECT)
    releases = [
        reader.csv(literal_path(path)).withColumn("release", lit(index))
        for index, path in enumerate(paths)
    ]
    fields = {
        name: null_if_missing_marker(name) for name in ("product_code", "type_code")
    }
    return classify_catalog(
        reduce(DataFrame.union, releases).withColumns(fields), settings
    )


def _require_readable(spark: SparkSession, path: str) -> None:
    info = get_path_info(spark, path)
    if not info.is_file:
        raise FileNotFoundError(f"No such catalog file: {path}")
    if info.size == 0:
        raise ValueError(f"The catalog file is empty: {path}")
    if info.base_name.startswith(("_", ".")):
        raise ValueError(
            f"Spark does not read files whose name starts with '_' or '.': {path}"
        )


def _validate_catalog_files(spark: SparkSession, paths: Sequence[str]) -> None:
    """Raise if any line is malformed or contains invalid UTF-8.

    A CSV scan alone misses invalid UTF-8, malformed headers, and bad records that are filtered out.
    """
    options = {**_DIALECT, "columnNameOfCorruptRecord": "misfit"}
    corrupt_record = from_csv("value", f"{CATALOG_SCHEMA}, misfit string", options)[
        "misfit"
    ]
    bad_row = (
        spark.read.text([literal_path(path) for path in paths])
        .where(
            (col("value") != "")
            & (~is_valid_utf8("value") | corrupt_record.isNotNull())
        )
        .select("_metadata.file_path", make_valid_utf8("value").alias("record"))
        .first()
    )
    if bad_row:
        raise ValueError(
            f"Malformed record in catalog file {bad_row.file_path}: {bad_row.record!r}"
        )
