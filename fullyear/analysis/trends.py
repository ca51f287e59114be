"""Trend analysis that controls for seasonality and outlet churn."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    lit,
    product,
    regr_slope,
    when,
)

from fullyear.functions.arithmetic import ratio, total
from fullyear.functions.periods import is_calendar_month, period_label
from fullyear.operators.estimates import attach_profile
from fullyear.operators.panel import filter_calendar_months
from fullyear.operators.profile import seasonal_profile
from fullyear.schemas import MEASURES, PANEL_KEY, PROFILE_KEY, SERIES_KEY
from fullyear.settings import DEFAULTS, Settings


def deseasonalize(panel: DataFrame, profile: DataFrame) -> DataFrame:
    """Add `*_adjusted` columns: each measure divided by its seasonal index, or null without one."""
    return attach_profile(panel, profile).select(
        *PANEL_KEY,
        *MEASURES,
        *(ratio(m, f"{m}_index").alias(f"{m}_adjusted") for m in MEASURES),
    )


def series_trends(adjusted: DataFrame, min_months: int = 12) -> DataFrame:
    """Compute the mean and monthly least-squares slope of each deseasonalized revenue series."""
    return (
        filter_calendar_months(adjusted)
        .where(isnotnull("revenue_adjusted"))
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_months"),
            avg("revenue_adjusted").alias("mean_revenue"),
            regr_slope("revenue_adjusted", "running_month").alias("monthly_slope"),
        )
        .where(col("n_months") >= min_months)
    )


def like_for_like_growth(
    panel: DataFrame, base_year: str, comparison_year: str
) -> DataFrame:
    """Compare two years for each series, using only the calendar months reported in both."""
    years = {"before": base_year, "after": comparison_year}
    yearly_sums = {
        f"{m}_{suffix}": F.sum(when(col("year") == year, col(m)))
        for m in MEASURES
        for suffix, year in years.items()
    }
    ratios = {
        f"{m}_ratio": when(col(f"{m}_before") > 0, ratio(f"{m}_after", f"{m}_before"))
        for m in MEASURES
    }
    return (
        panel.where(col("year").isin(base_year, comparison_year) & is_calendar_month())
        .repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY, "month")
        .agg(*(value.alias(name) for name, value in yearly_sums.items()))
        .dropna()
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_months"),
            *(total(name).alias(name) for name in yearly_sums),
        )
        .withColumns(ratios)
    )


def common_sample_trend(panel: DataFrame) -> DataFrame:
    """Compute a chain-linked revenue index per class.

    Each month-over-month link uses only the outlets present in both months.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("running_month")
    has_previous_month = (
        lag("running_month").over(series_window) == col("running_month") - 1
    )
    links = (
        filter_calendar_months(panel)
        .select(
            "product_class",
            "running_month",
            when(has_previous_month, col("revenue")).alias("now"),
            when(has_previous_month, lag("revenue").over(series_window)).alias(
                "earlier"
            ),
        )
        .groupBy("product_class", "running_month")
        .agg(
            count("now").alias("n_outlets"),
            when(
                (F.sum("now") > 0) & (F.sum("earlier") > 0),
                ratio(F.sum("now"), F.sum("earlier")),
            ).alias("link_ratio"),
        )
    )
    cumulative_window = Window.partitionBy("product_class").orderBy("running_month")
    cumulative_ratio = product(coalesce("link_ratio", lit(1.0))).over(cumulative_window)
    return links.select(
        "product_class",
        period_label("running_month").alias("period"),
        "n_outlets",
        "link_ratio",
        (100 * cumulative_ratio).alias("chain_index"),
    )


def profile_drift(
    panel: DataFrame,
    base_year: str,
    comparison_year: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return both years' seasonal profiles and the ratio of comparison year to base year."""
    both_years = panel.where(col("year").isin(base_year, comparison_year))
    yearly_indices = [
        F.max(when(col("year") == year, col(f"{m}_index"))).alias(f"{m}_{suffix}")
        for m in MEASURES
        for suffix, year in (("before", base_year), ("after", comparison_year))
    ]
    return (
        seasonal_profile(both_years, settings, span=["year"])
        .groupBy(*PROFILE_KEY)
        .agg(*yearly_indices)
        .withColumns(
            {f"{m}_ratio": ratio(f"{m}_after", f"{m}_before") for m in MEASURES}
        )
    )
