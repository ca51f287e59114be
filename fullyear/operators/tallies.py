"""Per-file aggregates that produce both the panel and the ingestion audit in a single pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from fullyear.functions.arithmetic import sum_or_zero
from fullyear.functions.text import source_matches
from fullyear.operators.catalog import catalog_listings
from fullyear.operators.lines import join_by_code
from fullyear.operators.panel import line_sums
from fullyear.schemas import PERIOD, SERIES_KEY
from fullyear.settings import DEFAULTS, Settings


def aggregate_files(
    sales: DataFrame,
    catalog: DataFrame,
    settings: Settings = DEFAULTS,
    by: Sequence[str] = ("file_name",),
    also_sum: Sequence[str] = (),
) -> DataFrame:
    """Aggregate sales into panel rows per file, plus one row for each file's excluded lines.

    The row for excluded lines has a null outlet and class. All rows include `n_read` (input lines)
    and `n_source` (lines passing the source filter). The columns in `also_sum` are summed over all
    input lines.
    """
    first_class = F.min("product_class").over(Window.partitionBy("product_code"))
    listings = catalog_listings(catalog, settings).withColumn(
        "is_further_class", col("product_class") != first_class
    )
    joined = join_by_code(sales, listings, "left")

    # The join fans out to one row per product class, so avoid double counting the input lines.
    is_first_copy = ~col("is_further_class").eqNullSafe(True)
    is_valid_source = source_matches(settings.source_pattern)
    is_valid = (
        is_valid_source
        & col("outlet_id").isNotNull()
        & col("product_class").isNotNull()
    )
    series_cols = [when(is_valid, col(name)).alias(name) for name in SERIES_KEY]
    return joined.groupBy(*by, *series_cols, *PERIOD).agg(
        *line_sums(when(is_valid_source, col("n_listings"))),
        count_if(is_first_copy).alias("n_read"),
        count_if(is_first_copy & is_valid_source).alias("n_source"),
        *(sum_or_zero(when(is_first_copy, col(name))).alias(name) for name in also_sum),
    )


def filter_panel_contributions(file_aggregates: DataFrame) -> DataFrame:
    """Keep the per-file aggregates that contribute to the panel."""
    return file_aggregates.where(col("outlet_id").isNotNull())


def summarize_funnel(file_aggregates: DataFrame) -> DataFrame:
    """Count each file's lines: read, kept or removed by the source filter, joined and included."""
    return file_aggregates.groupBy("file_name").agg(
        sum_or_zero("n_read").alias("n_read"),
        sum_or_zero("n_source").alias("n_source"),
        sum_or_zero(col("n_read") - col("n_source")).alias("n_removed"),
        sum_or_zero("n_lines").alias("n_joined"),
        sum_or_zero(when(col("outlet_id").isNotNull(), col("n_lines"))).alias(
            "n_counted"
        ),
    )


def ingest_funnel(
    sales: DataFrame, catalog: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each file's lines per ingestion step to show where they are dropped or duplicated."""
    return summarize_funnel(aggregate_files(sales, catalog, settings))
