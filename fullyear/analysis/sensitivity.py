"""Backtests of estimate accuracy and sensitivity analysis of the estimation rules."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    create_map,
    explode,
    lit,
    sequence,
    when,
)

from fullyear.functions.arithmetic import (
    clamp,
    measure_totals,
    ratio,
    sum_or_zero,
    total,
)
from fullyear.functions.periods import (
    MONTHS_PER_YEAR,
    is_calendar_month,
    to_month_index,
    timestamp_to_month_index,
)
from fullyear.functions.vectors import collect_month_vector, vector_sum
from fullyear.operators.estimates import Estimation, estimate, compute_series_weights
from fullyear.operators.joins import join_lookup, repartition_before_explode
from fullyear.operators.ordering import MEDIAN, exact_quantiles
from fullyear.operators.panel import monthly_sales
from fullyear.operators.series import calendar_year_series
from fullyear.schemas import PANEL_KEY, SERIES_KEY
from fullyear.settings import DEFAULTS, Settings
from fullyear.workspace import materialize, get_materialized_size


def estimate_backtest(estimation: Estimation, max_gap: int = 4) -> DataFrame:
    """Backtest complete series by holding out every span of up to `max_gap` consecutive months.

    Returns one row per class, gap length and first held-out month, comparing the revenue estimated
    from the remaining months with the actual total.
    """
    complete_series = materialize(
        calendar_year_series(estimation.panel).where(col("revenue_observed") > 0)
    )
    indices = estimation.profile.groupBy("product_class").agg(
        collect_month_vector("revenue_index").alias("indices")
    )
    gap_start = col("first_month")
    gap_length = col("gap_months")

    def sum_outside_gap(vector: str) -> Column:
        before_gap = F.slice(vector, lit(1), gap_start - 1)
        return vector_sum(
            concat(before_gap, F.slice(vector, gap_start + gap_length, MONTHS_PER_YEAR))
        )

    estimated = ratio(
        sum_outside_gap("revenues"),
        sum_outside_gap("indices"),
        estimation.settings.season_length,
    )
    group_key = ["product_class", "gap_months", "first_month"]
    scenarios = materialize(
        join_lookup(
            repartition_before_explode(complete_series, "outlet_id"),
            indices,
            ["product_class"],
        )
        .withColumn("gap_months", explode(sequence(lit(1), lit(max_gap))))
        .withColumn(
            "first_month", explode(sequence(lit(1), MONTHS_PER_YEAR + 1 - gap_length))
        )
        .select(*group_key, ratio(estimated, "revenue_observed").alias("ratio"))
    )
    errors = scenarios.dropna().withColumn("error", F.abs(col("ratio") - 1))
    means = errors.groupBy(*group_key).agg(
        count("*").alias("n_series"),
        avg("ratio").alias("mean_ratio"),
        avg("error").alias("mean_error"),
    )
    max_rows = get_materialized_size(complete_series).n_rows
    medians = exact_quantiles(
        errors, group_key, {"median_error": ("error", MEDIAN)}, max_rows
    )
    return means.join(medians.drop("n_values"), group_key)


def coverage_gate_sweep(estimation: Estimation) -> DataFrame:
    """Estimate market totals at every `min_months` threshold, by outlet and by series coverage."""
    season_length = estimation.settings.season_length
    estimated = ratio("revenue", "revenue_weight", season_length)
    by_coverage = (
        compute_series_weights(estimation.panel, estimation.profile)
        .groupBy("product_class", "outlet_months", "series_months")
        .agg(
            count(estimated).alias("n_series"),
            total(when(estimated.isNotNull(), col("revenue"))).alias("observed"),
            F.sum(estimated).alias("estimated"),
        )
    )
    coverage_by_basis = create_map(
        lit("outlet"), "outlet_months", lit("series"), "series_months"
    )
    meets_threshold = col("coverage") >= col("min_months")
    return (
        by_coverage.select("*", explode(coverage_by_basis).alias("basis", "coverage"))
        .withColumn("min_months", explode(sequence(lit(1), lit(season_length))))
        .groupBy("product_class", "basis", "min_months")
        .agg(
            sum_or_zero(when(meets_threshold, col("n_series"))).alias("n_series"),
            total(when(meets_threshold, col("observed"))).alias("revenue_observed"),
            sum_or_zero(when(meets_threshold, col("estimated"))).alias(
                "revenue_estimate"
            ),
        )
    )


def extra_period_impact(estimation: Estimation) -> DataFrame:
    """Compare each revenue estimate with a rerun that excludes the extra (non-calendar) periods."""
    extra_revenue = estimation.panel.groupBy(*SERIES_KEY).agg(
        total(when(~is_calendar_month(), col("revenue"))).alias("revenue_extra")
    )
    compared_columns = ("outlet_months", "revenue_estimate")
    without_extra = estimate(
        estimation.panel.where(is_calendar_month()), estimation.settings
    ).estimates.select(
        *SERIES_KEY, *(col(name).alias(f"{name}_12") for name in compared_columns)
    )
    with_extra = estimation.estimates.select(*SERIES_KEY, *compared_columns)
    return extra_revenue.join(with_extra, list(SERIES_KEY)).join(
        without_extra, list(SERIES_KEY), "left"
    )


def estimate_vintages(
    classified_lines: DataFrame, settings: Settings = DEFAULTS, max_wait: int = 6
) -> DataFrame:
    """Estimate market totals as of 1 to `max_wait` months after year end.

    `classified_lines` holds the `counted_lines` of one numeric year. `revenue_ratio` compares each
    vintage with the estimate from all lines, showing how long publishing should wait for late files.
    """
    final_vintage = max_wait + 1
    arrival_month = timestamp_to_month_index("received_at")
    arrival_lag = clamp(
        arrival_month - to_month_index("year", lit(MONTHS_PER_YEAR)), 1, final_vintage
    )
    sales_by_lag = monthly_sales(
        classified_lines.withColumn("needed_wait", arrival_lag), by=["needed_wait"]
    )
    vintages = (
        repartition_before_explode(sales_by_lag, "outlet_id")
        .withColumn(
            "months_waited", explode(sequence("needed_wait", lit(final_vintage)))
        )
        .groupBy("months_waited", *PANEL_KEY)
        .agg(*measure_totals())
    )
    is_final = col("months_waited") == final_vintage
    final_estimate = F.max(when(is_final, col("revenue_estimate")))
    return (
        estimate(vintages, settings, span=["months_waited"])
        .estimates.groupBy("product_class", "months_waited")
        .agg(
            count("revenue_estimate").alias("n_estimated"),
            sum_or_zero("revenue_estimate").alias("revenue_estimate"),
        )
        .withColumn("final", final_estimate.over(Window.partitionBy("product_class")))
        .withColumn("revenue_ratio", ratio("revenue_estimate", "final"))
        .where(~is_final)
        .drop("final")
    )
