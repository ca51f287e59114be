"""Poisson bootstrap confidence intervals for the seasonal profile and market estimates.

Each replicate draws every outlet a Poisson(1) number of times, based on a hash of seed, replicate
and outlet (Chamandy et al., "Estimating Uncertainty for Massive Data Streams", 2012). As a result,
no samples are stored, task retries are deterministic, and all replicates run in one pass.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    percentile,
    pmod,
    posexplode,
    raise_error,
    sequence,
    signum,
    sort_array,
    sqrt,
    stddev,
    when,
    xxhash64,
)

from fullyear.analysis.market import ALL
from fullyear.functions.arithmetic import ratio, sum_or_zero, total
from fullyear.operators.estimates import ESTIMATES, attach_profile
from fullyear.operators.joins import repartition_before_explode
from fullyear.operators.ordering import MEDIAN, exact_quantiles, running_totals
from fullyear.operators.profile import MEDIANS, normalize_profile
from fullyear.operators.series import (
    INDICES,
    complete_series_indices,
    drop_missing_indices,
    outlet_coverage_window,
)
from fullyear.schemas import MEASURES, PROFILE_KEY, SERIES_KEY
from fullyear.settings import DEFAULTS, Settings
from fullyear.workspace import materialize, get_materialized_size

ORIGINAL_REPLICATE = 0

_SPAN = ["replicate"]
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))
# Among n values, a resampled median's rank has a standard deviation of sqrt(n) / 2.
_BAND_DEVIATIONS = 10


def bootstrap_intervals(
    panel: DataFrame,
    settings: Settings = DEFAULTS,
    replicates: int = 200,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute percentile confidence intervals for every profile index and market total.

    Returns one row per `statistic`, product class and month. Market totals ('units_estimate',
    'revenue_estimate') use month 0 and include an 'ALL' class rollup. `value` is the point estimate
    from the original panel.
    """
    statistics = compute_replicate_statistics(panel, settings, replicates, seed)
    resampled_value = when(col("replicate") != ORIGINAL_REPLICATE, col("value"))
    tail_probability = (1 - confidence) / 2
    return statistics.groupBy("statistic", *PROFILE_KEY).agg(
        F.max(when(col("replicate") == ORIGINAL_REPLICATE, col("value"))).alias(
            "value"
        ),
        percentile(resampled_value, tail_probability).alias("lower"),
        percentile(resampled_value, 1 - tail_probability).alias("upper"),
        stddev(resampled_value).alias("standard_error"),
        F.count(resampled_value).alias("n_replicates"),
    )


def compute_replicate_statistics(
    panel: DataFrame, settings: Settings, replicates: int, seed: int
) -> DataFrame:
    """Compute each replicate's statistics from its own profile. Replicate 0 is the input panel."""
    panel = materialize(panel)
    profiles = materialize(
        _compute_replicate_profiles(panel, settings, replicates, seed)
    )
    market_totals = _compute_replicate_market_totals(
        panel, profiles, settings, replicates, seed
    )
    key_cols = [*_SPAN, *PROFILE_KEY]
    return profiles.unpivot(key_cols, INDICES, "statistic", "value").union(
        market_totals.withColumn("month", lit(0)).unpivot(
            key_cols, ESTIMATES, "statistic", "value"
        )
    )


def resample(df: DataFrame, replicates: int, seed: int) -> DataFrame:
    """Repeat each row once per `replicate`, with its outlet's number of `draws` (possibly 0)."""
    uniform = pmod(xxhash64(lit(seed), "outlet_id", "replicate"), lit(2**40)) / 2**40
    draws = when(col("replicate") == ORIGINAL_REPLICATE, 1)
    for count, probability in enumerate(_POISSON_CDF):
        draws = draws.when(col("uniform") < probability, count)
    return (
        repartition_before_explode(df, "outlet_id")
        .withColumn(
            "replicate", explode(sequence(lit(ORIGINAL_REPLICATE), lit(replicates)))
        )
        .withColumn("uniform", uniform)
        .withColumn("draws", draws.otherwise(len(_POISSON_CDF)))
        .drop("uniform")
    )


def _compute_replicate_profiles(
    panel: DataFrame, settings: Settings, replicates: int, seed: int
) -> DataFrame:
    """Compute exact median profiles per replicate, shuffling only values near the original median.

    For a distant value, it only matters which side of the median it falls on. Such values are
    replaced with -inf or +inf and aggregated before the shuffle, which leaves about 10 * sqrt(n) of
    a month's n values.
    """
    group_cols = [*PROFILE_KEY, "measure"]
    indices = drop_missing_indices(complete_series_indices(panel, settings)).select(
        *SERIES_KEY,
        "year",
        "month",
        posexplode(array(*INDICES)).alias("measure", "index"),
    )
    indices = materialize(indices.withColumn("n", lit(1)))
    ranked = running_totals(indices, group_cols, ["index", "outlet_id", "year"], ["n"])
    rank_offset = col("n_running") - (col("n_overall") + 1) / 2
    is_near_median = F.abs(rank_offset) <= _BAND_DEVIATIONS * sqrt("n_overall") / 2
    censored_index = when(is_near_median, col("index")).otherwise(
        signum(rank_offset) * math.inf
    )

    censored = ranked.select("outlet_id", *group_cols, censored_index.alias("index"))
    draw_counts = (
        resample(censored, replicates, seed)
        .where(col("draws") > 0)
        .groupBy(*_SPAN, *group_cols, "index")
        .agg(F.sum("draws").alias("draws"))
    )
    max_group_size = (
        _BAND_DEVIATIONS * (math.isqrt(get_materialized_size(indices).n_rows) + 1) + 3
    )
    quantiles = {"median": ("index", MEDIAN)}
    medians = exact_quantiles(
        draw_counts, [*_SPAN, *group_cols], quantiles, max_group_size, times="draws"
    )
    pivoted_medians = medians.groupBy(*_SPAN, *PROFILE_KEY).agg(
        *(
            F.max(when(col("measure") == position, _require_finite("median"))).alias(
                name
            )
            for position, name in enumerate(MEDIANS)
        )
    )
    return normalize_profile(pivoted_medians, settings, _SPAN)


def _require_finite(median_col: str) -> Column:
    out_of_band_error = raise_error(
        "A resampled median lies ten deviations out; use another seed"
    )
    return when(F.abs(median_col) >= math.inf, out_of_band_error).otherwise(
        col(median_col)
    )


def _compute_replicate_market_totals(
    panel: DataFrame,
    profiles: DataFrame,
    settings: Settings,
    replicates: int,
    seed: int,
) -> DataFrame:
    """Estimate the market totals for each replicate.

    Series with the same observed months share a weight, so they are summed before scaling.
    """
    series = (
        outlet_coverage_window(panel)
        .where(col("outlet_months") >= settings.min_months)
        .groupBy(*SERIES_KEY)
        .agg(
            sort_array(collect_list("month")).alias("months"),
            *(total(m).cast("double").alias(m) for m in MEASURES),
        )
    )
    pattern_cols = [*_SPAN, "product_class", "months"]
    pattern_months = (
        resample(series, replicates, seed)
        .groupBy(*pattern_cols)
        .agg(*(F.sum(col(m) * col("draws")).alias(m) for m in MEASURES))
        .withColumn("month", explode("months"))
    )
    season_length = settings.season_length
    return (
        attach_profile(pattern_months, profiles, _SPAN)
        .groupBy(*pattern_cols)
        .agg(
            *(
                ratio(F.max(m), F.sum(f"{m}_index"), season_length).alias(m)
                for m in MEASURES
            )
        )
        .withColumn("product_class", explode(array("product_class", lit(ALL))))
        .groupBy(*_SPAN, "product_class")
        .agg(*(sum_or_zero(m).alias(f"{m}_estimate") for m in MEASURES))
    )
