"""Totals, lengths and seasonal indices per series (one outlet and product class).

A series has at most one row per period, so window partitions by series or outlet stay small
regardless of how many sales lines an outlet has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, collect_set, count, size, when

from fullyear.functions.arithmetic import ratio, total
from fullyear.functions.periods import MONTHS_PER_YEAR, is_calendar_month
from fullyear.functions.vectors import collect_month_vector
from fullyear.schemas import MEASURES, SERIES_KEY
from fullyear.settings import DEFAULTS, Settings

INDICES = tuple(f"{measure}_index" for measure in MEASURES)


def series_totals(panel: DataFrame) -> DataFrame:
    """Compute `units_total` and `revenue_total` per series."""
    return panel.groupBy(*SERIES_KEY).agg(
        *(total(m).alias(f"{m}_total") for m in MEASURES)
    )


def series_month_counts(panel: DataFrame) -> DataFrame:
    """Count panel rows per series as `series_months`."""
    return panel.groupBy(*SERIES_KEY).agg(count("*").alias("series_months"))


def outlet_coverage(panel: DataFrame) -> DataFrame:
    """Count distinct month numbers per outlet, across classes and years, as `outlet_months`."""
    n_months = size(collect_set("month")).cast("bigint")
    return panel.groupBy("outlet_id").agg(n_months.alias("outlet_months"))


def attach_series_totals(panel: DataFrame, span: Sequence[str] = ()) -> DataFrame:
    """Add the series' `units_total` and `revenue_total` to every row."""
    series_window = Window.partitionBy(*SERIES_KEY, *span)
    return panel.withColumns(
        {f"{m}_total": F.sum(m).over(series_window) for m in MEASURES}
    )


def attach_series_months(panel: DataFrame, span: Sequence[str] = ()) -> DataFrame:
    """Add the series' row count to every row as `series_months`."""
    return panel.withColumn(
        "series_months", count("*").over(Window.partitionBy(*SERIES_KEY, *span))
    )


def attach_outlet_coverage(panel: DataFrame, coverage: DataFrame) -> DataFrame:
    """Inner join a precomputed `outlet_coverage`, dropping unmatched outlets."""
    return panel.join(coverage, "outlet_id")


def outlet_coverage_window(panel: DataFrame, span: Sequence[str] = ()) -> DataFrame:
    """Add the outlet's distinct month count to every row as `outlet_months`.

    Later per-series windows and aggregations reuse the partitioning by outlet without a shuffle.
    """
    months = collect_set("month").over(Window.partitionBy("outlet_id", *span))
    return panel.withColumn("outlet_months", size(months).cast("bigint"))


def filter_complete_series(
    panel: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep rows whose `series_months` equals the season length; longer series are also excluded."""
    return panel.where(col("series_months") == settings.season_length)


def conditional_indices(
    panel: DataFrame, settings: Settings = DEFAULTS, span: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ratio to its series' monthly mean, per measure.

    An index is null if the series is incomplete or its total for that measure is 0.
    """
    n_periods = settings.season_length
    is_complete = col("series_months") == n_periods
    return attach_series_months(attach_series_totals(panel, span), span).withColumns(
        {
            f"{m}_index": when(is_complete, ratio(m, f"{m}_total", n_periods))
            for m in MEASURES
        }
    )


def complete_series_indices(
    panel: DataFrame, settings: Settings = DEFAULTS, span: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of complete series, with their totals and seasonal indices."""
    indexed = conditional_indices(panel, settings, span)
    return filter_complete_series(indexed, settings).drop("series_months")


def drop_missing_indices(indexed: DataFrame) -> DataFrame:
    """Drop rows with a missing index for any measure."""
    return indexed.dropna(subset=list(INDICES))


def revenue_vectors(panel: DataFrame) -> DataFrame:
    """Aggregate a one-year panel to one row per series, with a `revenues` array by calendar month.

    `n_months` and `revenue_observed` cover all rows of the series, including non-calendar periods.
    """
    return panel.groupBy(*SERIES_KEY).agg(
        count("*").alias("n_months"),
        total("revenue").alias("revenue_observed"),
        collect_month_vector("revenue").alias("revenues"),
    )


def calendar_year_series(panel: DataFrame) -> DataFrame:
    """Return `revenue_vectors` for the series that cover exactly January to December."""
    n_calendar_months = size(array_compact("revenues"))
    return revenue_vectors(panel).where(
        (col("n_months") == MONTHS_PER_YEAR) & (n_calendar_months == MONTHS_PER_YEAR)
    )


def filter_positive_revenue_months(panel: DataFrame) -> DataFrame:
    """Keep calendar months with positive revenue, as required by ratio and log models."""
    return panel.where(is_calendar_month() & (col("revenue") > 0))
