"""Outlet reporting coverage and anomaly detection for reported months."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lead,
    lit,
    median,
    posexplode,
    when,
)

from fullyear.functions.arithmetic import ratio
from fullyear.functions.periods import is_calendar_month, period_label
from fullyear.functions.text import source_matches
from fullyear.operators.catalog import classify_catalog
from fullyear.operators.estimates import attach_profile
from fullyear.operators.joins import join_lookup
from fullyear.operators.lines import join_by_code
from fullyear.operators.ordering import MEDIAN, exact_quantiles
from fullyear.operators.panel import filter_calendar_months
from fullyear.operators.series import complete_series_indices, drop_missing_indices
from fullyear.schemas import PROFILE_KEY, SERIES_KEY
from fullyear.settings import DEFAULTS, Settings
from fullyear.workspace import materialize, get_materialized_size

_SPREAD_EPSILON = 1e-6


def coverage_gaps(
    sales: DataFrame, catalog: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each outlet's gaps: consecutive missing months between two months in the panel.

    `n_dropped_lines` distinguishes unreported months (0) from those with all lines filtered out.
    """
    catalog_codes = classify_catalog(catalog, settings).select(
        "product_code", lit(True).alias("listed")
    )
    lines = filter_calendar_months(sales.where(isnotnull("outlet_id")))
    is_included = source_matches(settings.source_pattern) & col("listed")
    months = (
        join_by_code(lines, catalog_codes.distinct(), "left")
        .groupBy("outlet_id", "running_month")
        .agg(count("*").alias("n_lines"), (count_if(is_included) > 0).alias("present"))
    )
    outlet_window = Window.partitionBy("outlet_id").orderBy("running_month")
    cumulative_dropped = F.sum(when(col("present"), 0).otherwise(col("n_lines"))).over(
        outlet_window
    )
    prev_month = lag("running_month").over(outlet_window)
    return (
        months.withColumn("dropped", cumulative_dropped)
        .where("present")
        .select(
            "outlet_id",
            period_label(prev_month + 1).alias("first_period"),
            period_label(col("running_month") - 1).alias("last_period"),
            (col("running_month") - prev_month - 1).alias("n_months"),
            (col("dropped") - lag("dropped").over(outlet_window)).alias(
                "n_dropped_lines"
            ),
        )
        .where(col("n_months") > 0)
    )


def outlet_turnover(panel: DataFrame) -> DataFrame:
    """Count active, new, returning and churned outlets per calendar month."""
    outlet_window = Window.partitionBy("outlet_id").orderBy("running_month")
    month = col("running_month")
    prev_month = lag(month).over(outlet_window)
    next_month = lead(month).over(outlet_window)
    activity = (
        filter_calendar_months(panel)
        .repartition("outlet_id")
        .select("outlet_id", month)
        .distinct()
        .select(
            month,
            when(prev_month.isNull(), "new")
            .when(prev_month < month - 1, "back")
            .otherwise("stayed")
            .alias("arrival"),
            when(~next_month.eqNullSafe(month + 1), "lost").alias("departure"),
        )
    )
    event = col("event")
    return (
        activity.select(
            month, posexplode(array("arrival", "departure")).alias("delay", "event")
        )
        .groupBy(
            period_label(month + col("delay")).alias("period"), month + col("delay")
        )
        .agg(
            count_if(event != "lost").alias("n_outlets"),
            *(
                count_if(event == name).alias(f"n_{name}")
                for name in ("new", "back", "lost")
            ),
        )
        .where(col("n_outlets") > 0)
        .select("period", "n_outlets", "n_new", "n_back", "n_lost")
    )


def find_low_revenue_months(
    panel: DataFrame, profile: DataFrame, threshold: float = 0.5, min_months: int = 6
) -> DataFrame:
    """Find reported months with deseasonalised revenue under `threshold` times the series median."""
    series_window = Window.partitionBy(*SERIES_KEY)
    adjusted_revenue = ratio("revenue", "revenue_index")
    level = col("level")
    expected_revenue = level * col("revenue_index")
    return (
        attach_profile(panel, profile)
        .where(is_calendar_month() & (col("revenue_index") > 0))
        .withColumns(
            {
                "level": median(adjusted_revenue).over(series_window),
                "n": count("*").over(series_window),
            }
        )
        .where(
            (col("n") >= min_months)
            & (level > 0)
            & (adjusted_revenue < threshold * level)
        )
        .select(
            *SERIES_KEY, "month", "revenue", expected_revenue.alias("revenue_expected")
        )
    )


def seasonal_outliers(
    panel: DataFrame, settings: Settings = DEFAULTS, max_score: float = 5.0
) -> DataFrame:
    """Find outlier months in complete series.

    A month is an outlier if its revenue index is more than `max_score` median absolute deviations
    (MAD) from the median for its class and month.
    """
    indices = drop_missing_indices(complete_series_indices(panel, settings))
    indices = materialize(indices.select(*SERIES_KEY, "month", "revenue_index"))
    max_rows = get_materialized_size(indices).n_rows

    def with_median(df: DataFrame, column: str, output_column: str) -> DataFrame:
        medians = exact_quantiles(
            df, PROFILE_KEY, {output_column: (column, MEDIAN)}, max_rows
        )
        return join_lookup(df, medians.drop("n_values"), PROFILE_KEY)

    deviation = col("revenue_index") - col("revenue_median")
    indices_with_median = with_median(indices, "revenue_index", "revenue_median")
    return (
        with_median(
            indices_with_median.withColumn("distance", F.abs(deviation)),
            "distance",
            "spread",
        )
        .withColumn("score", ratio(deviation, "spread"))
        .where((col("spread") > _SPREAD_EPSILON) & (F.abs("score") > max_score))
        .select(*SERIES_KEY, "month", "revenue_index", "revenue_median", "score")
    )
