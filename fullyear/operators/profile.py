"""Seasonal profile: the normalized median index of complete series, per class and month."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, first, when

from fullyear.functions.arithmetic import zero_if_null, ratio, sum_or_zero
from fullyear.operators.joins import join_lookup
from fullyear.operators.ordering import MEDIAN, SKETCH_ACCURACY, exact_quantiles
from fullyear.operators.series import INDICES, conditional_indices
from fullyear.schemas import MEASURES, PROFILE_KEY
from fullyear.settings import DEFAULTS, Settings
from fullyear.workspace import materialize, get_materialized_size

MEDIANS = tuple(f"{measure}_median" for measure in MEASURES)
QUARTILES = {"q1": 0.25, "median": MEDIAN, "q3": 0.75}


def nullify_partial_indices(indexed: DataFrame) -> DataFrame:
    """Set all of a row's indices to null if any is null, so every median uses the same series."""
    all_non_null = reduce(and_, (col(name).isNotNull() for name in INDICES))
    return indexed.withColumns(
        {name: when(all_non_null, col(name)) for name in INDICES}
    )


def median_indices(
    indexed: DataFrame,
    span: Sequence[str] = (),
    with_quartiles: bool = False,
    group_bound: int | None = None,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute exact, unweighted medians of the indices, with the sample size as `n_series`.

    Every class and month of the input gets a row, with null medians if no series has indices there.
    See `exact_quantiles` for `group_bound` and `accuracy`.
    """
    probs = QUARTILES if with_quartiles else {"median": MEDIAN}
    quantiles = {
        f"{m}_{name}": (f"{m}_index", p) for m in MEASURES for name, p in probs.items()
    }
    group_cols = [*span, *PROFILE_KEY]
    paired = nullify_partial_indices(indexed)
    medians = exact_quantiles(
        paired, group_cols, quantiles, group_bound, accuracy=accuracy
    )
    return medians.withColumnRenamed("n_values", "n_series")


def attach_medians(panel: DataFrame, medians: DataFrame) -> DataFrame:
    """Left join the medians on class and month; unmatched rows get nulls."""
    return join_lookup(
        panel, medians.select(*PROFILE_KEY, *MEDIANS), PROFILE_KEY, "left"
    )


def replace_with_median(indexed: DataFrame) -> DataFrame:
    """Replace all indices with the joined medians, keeping the original values as `*_own`."""
    renamed = indexed.withColumnsRenamed({f"{m}_index": f"{m}_own" for m in MEASURES})
    return renamed.withColumnsRenamed({f"{m}_median": f"{m}_index" for m in MEASURES})


def first_index_per_month(indexed: DataFrame) -> DataFrame:
    """Deduplicate `replace_with_median` output, whose indices are constant per class and month."""
    agg_exprs = [first(name, ignorenulls=True).alias(name) for name in INDICES]
    return indexed.groupBy(*PROFILE_KEY).agg(*agg_exprs)


def attach_profile_totals(
    medians: DataFrame, span: Sequence[str] = (), measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Add the per-class sum of medians to every row as `*_median_sum`."""
    window = Window.partitionBy(*span, "product_class")
    return medians.withColumns(
        {
            f"{m}_median_sum": zero_if_null(F.sum(f"{m}_median").over(window))
            for m in measures
        }
    )


def normalize_profile(
    medians: DataFrame,
    settings: Settings = DEFAULTS,
    span: Sequence[str] = (),
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Add `*_index` columns by rescaling each class's medians to sum to the season length."""
    n_periods = settings.season_length
    indices = {
        f"{m}_index": ratio(f"{m}_median", f"{m}_median_sum", n_periods)
        for m in measures
    }
    with_totals = attach_profile_totals(medians, span, measures)
    return with_totals.withColumns(indices).select(*medians.columns, *indices)


def profile_with_medians(
    panel: DataFrame, settings: Settings = DEFAULTS, span: Sequence[str] = ()
) -> DataFrame:
    """Compute the `seasonal_profile`, including the underlying medians and series counts."""
    panel = materialize(panel)
    indexed = conditional_indices(panel, settings, span)
    medians = median_indices(
        indexed, span, group_bound=get_materialized_size(panel).n_rows
    )
    return normalize_profile(medians, settings, span)


def seasonal_profile(
    panel: DataFrame, settings: Settings = DEFAULTS, span: Sequence[str] = ()
) -> DataFrame:
    """Compute `units_index` and `revenue_index` for every class and month of a one-year panel."""
    return profile_with_medians(panel, settings, span).select(
        *span, *PROFILE_KEY, *INDICES
    )


def profile_totals(profile: DataFrame) -> DataFrame:
    """Summarize `profile_with_medians` per class: control totals and months with no median."""
    return profile.groupBy("product_class").agg(
        count("*").alias("n_months"),
        count_if(col("n_series") == 0).alias("n_without_median"),
        *(sum_or_zero(name).alias(f"{name}_sum") for name in (*MEDIANS, *INDICES)),
    )


def sort_profile(profile: DataFrame) -> DataFrame:
    """Order by class, then month."""
    return profile.orderBy(*PROFILE_KEY)
