"""Sales line preparation for the panel: period parsing, filtering and catalog joins.

*Delivered lines* are raw rows tagged only with their file name. *Sales* are lines from period
files, with year and month added; their product codes may not be normalised yet. All
transformations in this module also support streaming DataFrames.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    sequence,
    when,
)

from fullyear.functions.periods import is_period_file, month_label, year_label
from fullyear.functions.text import is_numeric_code, normalize_code, source_matches
from fullyear.operators.catalog import catalog_listings
from fullyear.operators.joins import join_lookup
from fullyear.settings import DEFAULTS, Settings


def stamp_period(lines: DataFrame) -> DataFrame:
    """Extract `year` and `month` labels from the file name, overwriting any existing values."""
    return lines.withColumns(
        {"year": year_label("file_name"), "month": month_label("file_name")}
    )


def cast_period(lines: DataFrame) -> DataFrame:
    """Cast the month label to an integer, or null if the cast fails."""
    return lines.withColumn("month", col("month").try_cast("int"))


def period_sales(
    lines: DataFrame, settings: Settings = DEFAULTS, years: Sequence[str] = ()
) -> DataFrame:
    """Convert delivered lines to sales, optionally filtered to the given year labels.

    Years are filtered by file name prefix so predicate pushdown can skip Parquet row groups.
    """
    if any(len(year) != 2 for year in years):
        raise ValueError(f"A year label has two characters, got {years!r}")
    if years:
        lines = lines.where(
            reduce(or_, (col("file_name").startswith(year) for year in years))
        )
    period_lines = lines.where(is_period_file("file_name", settings.max_period))
    return cast_period(stamp_period(period_lines))


def normalize_codes(sales: DataFrame) -> DataFrame:
    """Normalise product codes to their canonical form without leading zeros."""
    return sales.withColumn("product_code", normalize_code())


def filter_source(sales: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep the lines whose source marks them as real transactions."""
    return sales.where(source_matches(settings.source_pattern))


def filter_valid_lines(sales: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep lines that pass the source filter and have a non-null outlet ID."""
    return filter_source(sales, settings).where(col("outlet_id").isNotNull())


def filter_product_lines(sales: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep valid lines with a product code, whether in the catalog or not, and normalise it."""
    return normalize_codes(
        filter_valid_lines(sales, settings).where(isnotnull("product_code"))
    )


def join_by_code(
    sales: DataFrame,
    products: DataFrame,
    how: str = "inner",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join sales to products on the normalised code (inner or left), returning normalised codes.

    Normalisation is the most expensive per-row step, so the lookup side is expanded instead: each
    numeric code gets an unpadded variant and one with a leading zero. Only sales lines with more
    leading zeros need normalising before the join.
    """
    code = col("product_code")
    padded = when(is_numeric_code(), concat(lit("0"), code))
    code_variants = products.withColumn(
        "_spelling", explode(array_compact(array(code, padded)))
    )
    join_key = when(code.startswith("00"), normalize_code()).otherwise(code)
    # The sentinel "000" matches no product. A non-nullable key avoids an extra Spark null check.
    keyed_sales = sales.withColumn("_spelling", coalesce(join_key, lit("000")))
    lookup = code_variants.withColumnRenamed("product_code", "_listed_code")
    return (
        join_lookup(keyed_sales, lookup, [*also_on, "_spelling"], how)
        .withColumn("product_code", coalesce("_listed_code", normalize_code()))
        .drop("_spelling", "_listed_code")
    )


def match_catalog(
    sales: DataFrame, catalog: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per sales line and product class, with its multiplicity in `n_listings`."""
    return join_by_code(sales, catalog_listings(catalog, settings))


def join_catalog(
    sales: DataFrame, catalog: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explode the `match_catalog` result to one row per sales line and matching catalog row."""
    matched = match_catalog(sales, catalog, settings)
    listing_index = explode(sequence(lit(1), "n_listings"))
    return matched.withColumn("listing", listing_index).select(
        *sales.columns, "product_class"
    )


def counted_lines(
    sales: DataFrame, catalog: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return valid lines that match the catalog, with `product_class` and `n_listings`."""
    return match_catalog(filter_valid_lines(sales, settings), catalog, settings)
