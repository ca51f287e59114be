"""Iteratively fitted revenue profiles, for panels where the plain median performs poorly."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from fullyear.functions.arithmetic import ratio
from fullyear.functions.periods import (
    MONTHS_PER_YEAR,
    explode_calendar_months,
    is_calendar_month,
)
from fullyear.functions.vectors import (
    at_month,
    manhattan_distance,
    month_mask,
    aggregate_elementwise,
    rescale_to_sum,
    mask_vector,
    vector_sum,
)
from fullyear.operators.ordering import MEDIAN, exact_quantiles
from fullyear.operators.series import (
    attach_outlet_coverage,
    calendar_year_series,
    outlet_coverage,
    revenue_vectors,
    filter_positive_revenue_months,
)
from fullyear.schemas import SERIES_KEY
from fullyear.settings import DEFAULTS, Settings
from fullyear.workspace import materialize, get_materialized_size

_DISTANCE_TOLERANCE = 1e-6
_FIT_TOLERANCE = 1e-13
_MAX_FIT_STEPS = 1_000_000


def refined_annual_estimates(
    panel: DataFrame, settings: Settings = DEFAULTS, iterations: int = 5
) -> DataFrame:
    """Estimate annual revenue using a profile fitted to complete and nearly complete series.

    Starting from a flat profile, each iteration normalizes every series with at least `min_months`
    rows by its level under the current profile. The monthly medians of the normalized series form
    the next profile.
    """
    panel = materialize(panel.where(is_calendar_month()))
    series = materialize(revenue_vectors(panel))
    max_group_size = get_materialized_size(series).n_rows
    weight = vector_sum(mask_vector("indices", "revenues"))
    observed = col("revenue_observed").cast("double")
    is_eligible = (
        (col("n_months") >= settings.min_months) & (observed > 0) & (col("weight") > 0)
    )
    normalized = transform(
        "revenues", lambda x: when(is_eligible, x * col("weight") / observed)
    )
    indices = transform(
        rescale_to_sum("medians", MONTHS_PER_YEAR), lambda x: coalesce(x, lit(0.0))
    )

    weighted = series.withColumn("weight", col("n_months").cast("double"))
    for _ in range(iterations):
        medians = _monthly_medians(
            weighted.withColumn("shape", normalized), max_group_size
        )
        profile = materialize(medians.select("product_class", indices.alias("indices")))
        weighted = series.join(broadcast(profile), "product_class").withColumn(
            "weight", weight
        )

    has_min_coverage = col("outlet_months") >= settings.min_months
    return attach_outlet_coverage(weighted, outlet_coverage(panel)).select(
        *SERIES_KEY,
        "revenue_observed",
        col("weight").alias("revenue_weight"),
        when(has_min_coverage, ratio(observed, "weight", MONTHS_PER_YEAR)).alias(
            "revenue_estimate"
        ),
    )


def trimmed_seasonal_profile(
    panel: DataFrame, max_iterations: int = 20, max_distance_ratio: float = 2.0
) -> DataFrame:
    """Compute the revenue profile after iteratively removing outlier series.

    Each iteration permanently drops series whose distance from their class's median shape exceeds
    `max_distance_ratio` times the median distance. Trimming stops when no outliers remain or after
    `max_iterations`.
    """
    observed = col("revenue_observed")
    shape = transform("revenues", lambda x: ratio(x, observed, MONTHS_PER_YEAR))
    complete_series = calendar_year_series(panel).where(observed > 0)
    all_shapes = materialize(
        complete_series.select("product_class", shape.alias("shape"))
    )
    distance = manhattan_distance("shape", "medians").alias("distance")
    max_distance = greatest(max_distance_ratio * col("usual"), lit(_DISTANCE_TOLERANCE))
    inliers = all_shapes
    median_shapes = materialize(
        _monthly_medians(all_shapes, get_materialized_size(all_shapes).n_rows)
    )
    for _ in range(max_iterations):
        n_inliers = get_materialized_size(inliers).n_rows
        scored = inliers.join(broadcast(median_shapes), "product_class").select(
            *all_shapes.columns, distance
        )
        median_distances = exact_quantiles(
            scored, ["product_class"], {"usual": ("distance", MEDIAN)}, n_inliers
        )
        inliers = materialize(
            scored.join(broadcast(median_distances), "product_class")
            .where(col("distance") <= max_distance)
            .select(*all_shapes.columns)
        )
        if get_materialized_size(inliers).n_rows == n_inliers:
            break
        median_shapes = materialize(_monthly_medians(inliers, n_inliers))

    return (
        all_shapes.groupBy("product_class")
        .agg(count("*").alias("n_start"))
        .join(broadcast(median_shapes), "product_class")
        .select("*", explode_calendar_months())
        .select(
            "product_class",
            "month",
            "n_start",
            col("n_values").alias("n_kept"),
            at_month(rescale_to_sum("medians", MONTHS_PER_YEAR)).alias("revenue_index"),
        )
    )


def _monthly_medians(series: DataFrame, max_group_size: int) -> DataFrame:
    """Compute the element-wise `medians` of the `shape` arrays in each product class."""
    exploded = series.select(
        "product_class", posexplode("shape").alias("position", "index")
    )
    group_cols = ["product_class", "position"]
    sorted_entries = sort_array(collect_list(struct("position", "median")))
    return (
        exact_quantiles(
            exploded, group_cols, {"median": ("index", MEDIAN)}, max_group_size
        )
        .groupBy("product_class")
        .agg(
            F.max("n_values").alias("n_values"),
            sorted_entries["median"].alias("medians"),
        )
    )


def level_season_fit(panel: DataFrame) -> DataFrame:
    """Fit a revenue-weighted profile to all series: revenue = series level * seasonal index.

    Uses iterative proportional fitting over the observed cells. Series with the same observed
    months are equivalent to one series with their summed revenue, so Spark aggregates each class to
    at most 4,095 month patterns in one pass, and the iterations never rescan the panel.
    """
    patterns = (
        revenue_vectors(filter_positive_revenue_months(panel))
        .groupBy("product_class", month_mask("revenues").alias("mask"))
        .agg(
            count("*").alias("n_series"),
            aggregate_elementwise(F.sum, "revenues").alias("revenues"),
        )
    )
    return patterns.groupBy("product_class").applyInPandas(
        _fit_patterns,
        "product_class string, month int, n_series bigint, revenue_index double",
    )


def _fit_patterns(patterns: pd.DataFrame) -> pd.DataFrame:
    revenues = np.nan_to_num(np.stack(patterns["revenues"]).astype(float))
    months = np.flatnonzero(revenues.any(axis=0))
    revenues = revenues[:, months]
    observed_mask = (revenues > 0).astype(float)
    pattern_totals = revenues.sum(axis=1)
    month_totals = revenues.sum(axis=0)

    indices = np.ones(len(months))
    for _ in range(_MAX_FIT_STEPS):
        levels = pattern_totals / (observed_mask @ indices)
        previous_indices = indices
        indices = month_totals / (levels @ observed_mask)
        indices /= indices.mean()
        if np.abs(indices / previous_indices - 1).max() < _FIT_TOLERANCE:
            break
    else:
        raise ArithmeticError(
            "The months are too weakly connected for the fit to converge"
        )
    return pd.DataFrame(
        {
            "product_class": patterns["product_class"].iloc[0],
            "month": months + 1,
            "n_series": patterns["n_series"].to_numpy() @ (revenues > 0),
            "revenue_index": indices,
        }
    )
