"""Forecast each series' monthly revenue for the year following its history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    coalesce,
    count,
    exp,
    lit,
    log,
    median,
    min_by,
    when,
)

from fullyear.functions.arithmetic import clamp, zero_if_null, ratio
from fullyear.functions.periods import (
    CALENDAR_MONTHS,
    explode_calendar_months,
    is_calendar_month,
)
from fullyear.functions.vectors import at_month
from fullyear.operators.ordering import MEDIAN, exact_quantiles
from fullyear.schemas import PROFILE_KEY, SERIES_KEY
from fullyear.workspace import materialize, get_materialized_size

# Minimum observed months in a year to estimate seasonality or growth reliably.
_MIN_MONTHS = 6
# Actual-to-expected ratios outside this range are more likely errors than recurring effects.
_SERIES_FACTOR_RANGE = (0.4, 2.5)
# Shrinkage prior: average a series' residuals as if it had this many extra years of zero residuals.
_PRIOR_YEARS = 1


def forecast_monthly_revenue(
    panel: DataFrame, history_years: Sequence[str], year: str
) -> DataFrame:
    """Forecast monthly revenue for `year` from consecutive `history_years`, given oldest first.

    The forecast is level * growth * seasonality * series factor. The level is the series' median
    deseasonalised revenue in its latest year. Growth and seasonality are product class medians. The
    series factor is the series' historical deviation from these in that calendar month. The output
    also includes the historical mean as a baseline and, where available, the actual revenue.
    """
    panel = materialize(
        panel.where(is_calendar_month() & F.col("year").isin(*history_years, year))
    )
    years_back = (
        len(history_years) + 1 - array_position(lit(list(history_years)), F.col("year"))
    )
    history = panel.where(F.col("year").isin(*history_years)).select(
        *SERIES_KEY,
        "month",
        years_back.alias("years_back"),
        F.col("revenue").cast("double")
    )
    max_group_size = get_materialized_size(panel).n_rows
    seasonality = _compute_class_seasonality(history, max_group_size)
    series = materialize(
        _compute_series_features(_with_seasonality(history, seasonality))
    )
    growth = exact_quantiles(
        series, ["product_class"], {"growth": ("own_growth", MEDIAN)}, max_group_size
    )

    trend = F.pow(coalesce("growth", lit(1.0)), "years_back")
    forecast = F.col("level") * trend * F.col("season") * exp(at_month("log_habits"))
    actuals = panel.where(F.col("year") == year).select(
        *SERIES_KEY, "month", F.col("revenue").alias("revenue_actual")
    )
    return (
        _with_seasonality(series.select("*", explode_calendar_months()), seasonality)
        .join(broadcast(growth), "product_class")
        .select(
            *SERIES_KEY, "month", forecast.alias("revenue_forecast"), "revenue_baseline"
        )
        .join(actuals, [*SERIES_KEY, "month"], "left")
    )


def _compute_class_seasonality(history: DataFrame, max_group_size: int) -> DataFrame:
    series_year_window = Window.partitionBy(*SERIES_KEY, "years_back")
    mean_revenue = avg("revenue").over(series_year_window)
    is_eligible = (count("*").over(series_year_window) >= _MIN_MONTHS) & (
        mean_revenue > 0
    )
    indices = history.withColumn(
        "index", when(is_eligible, ratio("revenue", mean_revenue))
    )
    seasonality = exact_quantiles(
        indices, PROFILE_KEY, {"season": ("index", MEDIAN)}, max_group_size
    )
    return materialize(seasonality.where(F.col("season") > 0).drop("n_values"))


def _with_seasonality(df: DataFrame, seasonality: DataFrame) -> DataFrame:
    return df.join(broadcast(seasonality), list(PROFILE_KEY), "left").fillna(
        {"season": 1.0}
    )


def _compute_series_features(history: DataFrame) -> DataFrame:
    series_year_window = Window.partitionBy(*SERIES_KEY, "years_back")
    adjusted_revenue = F.col("revenue") / F.col("season")
    level = F.col("level")
    is_eligible = (F.col("n_months") >= _MIN_MONTHS) & (level > 0)
    deviation = when(
        is_eligible, log(clamp(ratio(adjusted_revenue, level), *_SERIES_FACTOR_RANGE))
    )
    deviations = [
        when(F.col("month") == month, F.col("deviation")) for month in CALENDAR_MONTHS
    ]
    log_factors = [
        zero_if_null(F.sum(col)) / (count(col) + _PRIOR_YEARS) for col in deviations
    ]
    latest_level, previous_level = (
        F.max(when(is_eligible & (F.col("years_back") == n), level)) for n in (1, 2)
    )
    return (
        history.repartition(*SERIES_KEY)
        .withColumn("level", median(adjusted_revenue).over(series_year_window))
        .withColumn("n_months", count("*").over(series_year_window))
        .withColumn("deviation", deviation)
        .groupBy(*SERIES_KEY)
        .agg(
            avg("revenue").alias("revenue_baseline"),
            min_by(level, "years_back").alias("level"),
            F.min("years_back").alias("years_back"),
            ratio(latest_level, previous_level).alias("own_growth"),
            array(*log_factors).alias("log_habits"),
        )
    )
