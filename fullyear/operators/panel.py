"""Sales panel aggregated by outlet, product class, year and month."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from fullyear.functions.arithmetic import measure_totals, sum_or_zero, total
from fullyear.functions.periods import (
    is_calendar_month,
    is_numeric_year,
    to_month_index,
)
from fullyear.operators.catalog import catalog_listings
from fullyear.operators.lines import counted_lines, join_by_code, filter_valid_lines
from fullyear.schemas import MEASURES, PANEL_KEY, PANEL_SCHEMA, SERIES_KEY
from fullyear.settings import DEFAULTS, Settings


def line_sums(weight: Column) -> list[Column]:
    """Return sum expressions for `n_lines`, `units` and `revenue`, weighting lines by `weight`."""
    return [
        sum_or_zero(weight).alias("n_lines"),
        *(total(col(measure) * weight).alias(measure) for measure in MEASURES),
    ]


def panel_sums() -> list[Column]:
    """Return sum expressions for `n_lines`, `units` and `revenue` over panel rows."""
    return [sum_or_zero("n_lines").alias("n_lines"), *measure_totals()]


def monthly_sales(classified_lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate classified lines by the panel key and any extra columns in `by`.

    Lines with null measures are counted, and months that net to zero are retained.
    """
    weight = col("n_listings") if "n_listings" in classified_lines.columns else lit(1)
    return classified_lines.groupBy(*by, *PANEL_KEY).agg(*line_sums(weight))


def file_monthly_sales(classified_lines: DataFrame) -> DataFrame:
    """Aggregate monthly sales per file, so panel values can be traced to their source files."""
    return monthly_sales(classified_lines, by=["file_name"])


def build_panel(
    sales: DataFrame, catalog: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter, classify and aggregate sales into the panel.

    The filter, catalog join and partial aggregation run in the scan stage. The only shuffle moves
    pre-aggregated rows, so it is not skewed even if one outlet has a third of all lines.
    """
    projected = sales.select(
        "outlet_id", "product_code", "source", "year", "month", *MEASURES
    )
    return monthly_sales(counted_lines(projected, catalog, settings))


def panel_as_of(
    sales: DataFrame,
    releases: DataFrame,
    effective_from: Sequence[datetime],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the panel, classifying each line by the catalog release in effect at `received_at`.

    `releases` holds the rows of all catalog releases, numbered from 0 in `release`, and
    `effective_from` their ascending start times. Lines that predate all releases use the first.
    Computing the release number per line turns this as-of join into an equi-join.
    """
    started = (
        (col("received_at") >= lit(start)).cast("int") for start in effective_from[1:]
    )
    valid_lines = filter_valid_lines(sales, settings).withColumn(
        "release", sum(started, lit(0))
    )
    listings = catalog_listings(releases, settings, by=["release"])
    return monthly_sales(join_by_code(valid_lines, listings, also_on=["release"]))


def union_batches(*panels: DataFrame) -> DataFrame:
    """Union panels by column name, or return an empty panel if none are given."""
    if not panels:
        return SparkSession.active().createDataFrame([], PANEL_SCHEMA)
    return reduce(DataFrame.unionByName, panels)


def consolidate_panel(partial_aggregates: DataFrame) -> DataFrame:
    """Re-aggregate unioned panels or per-file aggregates to one row per panel key."""
    return partial_aggregates.groupBy(*PANEL_KEY).agg(*panel_sums())


def month_of_year_sales(panel: DataFrame) -> DataFrame:
    """Aggregate sales by series and month number across all years."""
    return panel.groupBy(*SERIES_KEY, "month").agg(
        count("*").alias("n_years"), *panel_sums()
    )


def filter_calendar_months(df: DataFrame) -> DataFrame:
    """Keep rows with a valid year and calendar month, and add the `running_month` index."""
    calendar_rows = df.where(is_numeric_year() & is_calendar_month())
    return calendar_rows.withColumn("running_month", to_month_index())
