"""Predict the probability that a reporting outlet misses the next month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lag,
    lead,
    lit,
    log,
    log1p,
    row_number,
)

from fullyear.functions.arithmetic import clamp, zero_if_null
from fullyear.functions.periods import MONTHS_PER_YEAR, period_label
from fullyear.models.logistic import fit_probability
from fullyear.operators.joins import join_lookup
from fullyear.operators.panel import filter_calendar_months, panel_sums
from fullyear.schemas import PANEL_VALUES
from fullyear.workspace import materialize

# Smoothing prior for the gap rate: an outlet with no history starts at 0.3 gaps in 6 months.
_PRIOR_GAPS = 0.3
_PRIOR_MONTHS = 6
# Changes in log sales are clipped to this magnitude. A change below `_THIN_MONTH_THRESHOLD`
# suggests a partial delivery.
_MAX_CHANGE = 2.0
_THIN_MONTH_THRESHOLD = -0.3


def outlet_dropout_risk(panel: DataFrame, year: str) -> DataFrame:
    """Score each outlet and month of `year` with a model trained only on earlier years.

    Features describe the outlet's past reporting gaps and the month's volume relative to both its
    own history and the market. No feature uses future data. `missed_next` is the observed label, so
    the panel's latest month, whose outcome is unknown, is excluded.
    """
    start_month = int(year) * MONTHS_PER_YEAR
    outlet_months = _aggregate_outlet_months(panel)
    latest_month = outlet_months.agg(F.max("running_month")).first()[0]
    month_index = col("running_month")
    examples, feature_cols = _with_features(
        outlet_months.where(month_index < lit(latest_month))
    )
    risk = fit_probability(
        examples.where(month_index + 1 < start_month), feature_cols, col("missed_next")
    )
    return examples.where(
        month_index.between(start_month, start_month + MONTHS_PER_YEAR - 1)
    ).select(
        "outlet_id",
        period_label(month_index).alias("period"),
        "missed_next",
        risk.alias("risk"),
    )


def _aggregate_outlet_months(panel: DataFrame) -> DataFrame:
    month_index = col("running_month")
    outlet_window = Window.partitionBy("outlet_id").orderBy(month_index)
    trailing_window = outlet_window.rowsBetween(-MONTHS_PER_YEAR, -1)
    log_values = {name: log1p(greatest(name, lit(0.0))) for name in PANEL_VALUES}
    return materialize(
        filter_calendar_months(panel)
        .repartition("outlet_id")
        .groupBy("outlet_id", month_index)
        .agg(*panel_sums())
        .withColumn(
            "is_back",
            zero_if_null(
                (lag(month_index).over(outlet_window) < month_index - 1).cast("int")
            ),
        )
        .select(
            "outlet_id",
            month_index,
            "is_back",
            (~lead(month_index).over(outlet_window).eqNullSafe(month_index + 1)).alias(
                "missed_next"
            ),
            row_number().over(outlet_window).alias("n_months"),
            F.sum("is_back").over(outlet_window).alias("n_gaps"),
            log_values["n_lines"].alias("size"),
            *(
                (value - avg(value).over(trailing_window)).alias(name)
                for name, value in log_values.items()
            ),
        )
    )


def _with_features(outlet_months: DataFrame) -> tuple[DataFrame, list[str]]:
    changes = {name: clamp(name, -_MAX_CHANGE, _MAX_CHANGE) for name in PANEL_VALUES}
    market_changes = outlet_months.groupBy("running_month").agg(
        *(avg(change).alias(f"market_{name}") for name, change in changes.items())
    )
    gap_rate = (col("n_gaps") + _PRIOR_GAPS) / (col("n_months") + _PRIOR_MONTHS)
    features = {
        "gap_rate": gap_rate,
        "log_gap_rate": log(gap_rate),
        "is_back": col("is_back").cast("double"),
        "size": col("size"),
    }
    for name, change in changes.items():
        relative_change = zero_if_null(change - col(f"market_{name}"))
        features[f"{name}_change"] = relative_change
        features[f"{name}_drop"] = clamp(
            relative_change, 3 * _THIN_MONTH_THRESHOLD, _THIN_MONTH_THRESHOLD
        )
    return join_lookup(outlet_months, market_changes, ["running_month"]).withColumns(
        features
    ), list(features)
