"""Full-year estimates, extrapolated from observed sales and the share of the season they cover."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, struct, when

from fullyear.functions.arithmetic import ratio, sum_or_zero, total
from fullyear.operators.joins import join_lookup
from fullyear.operators.profile import seasonal_profile
from fullyear.operators.series import (
    INDICES,
    attach_series_months,
    outlet_coverage_window,
)
from fullyear.schemas import MEASURES, PANEL_KEY, PROFILE_KEY, SERIES_KEY
from fullyear.settings import DEFAULTS, Settings
from fullyear.workspace import materialize

ESTIMATES = tuple(f"{measure}_estimate" for measure in MEASURES)
WEIGHTS = tuple(f"{measure}_weight" for measure in MEASURES)
OBSERVED = tuple(f"{measure}_observed" for measure in MEASURES)


class Estimation(NamedTuple):
    """A panel with its fitted profile and estimates. The panel and profile are materialised."""

    panel: DataFrame
    profile: DataFrame
    estimates: DataFrame
    settings: Settings


def attach_profile(
    panel: DataFrame, profile: DataFrame, span: Sequence[str] = ()
) -> DataFrame:
    """Left join the profile's seasonal indices to the panel. Unmatched rows get nulls."""
    join_keys = [*span, *PROFILE_KEY]
    return join_lookup(panel, profile, join_keys, "left").select(
        *panel.columns, *INDICES
    )


def series_summary(weighted: DataFrame, span: Sequence[str] = ()) -> DataFrame:
    """Return per-series totals, summed indices (`*_weight`), and series and outlet coverage."""
    return weighted.groupBy(*span, *SERIES_KEY).agg(
        *(total(m).alias(m) for m in MEASURES),
        *(sum_or_zero(f"{m}_index").alias(f"{m}_weight") for m in MEASURES),
        count("*").alias("series_months"),
        F.max("outlet_months").alias("outlet_months"),
    )


def compute_series_weights(
    panel: DataFrame, profile: DataFrame, span: Sequence[str] = ()
) -> DataFrame:
    """Compute `series_summary` from a panel and a profile with a single shuffle by outlet."""
    weighted = outlet_coverage_window(attach_profile(panel, profile, span), span)
    return series_summary(weighted, span)


def annualize(summary: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add `*_estimate` columns, null if coverage is below `min_months` or the weight is 0.

    The threshold applies per outlet: a class sold in only one month is still annualised if its
    outlet has enough coverage.
    """
    has_min_coverage = col("outlet_months") >= settings.min_months
    season_length = settings.season_length
    return summary.withColumns(
        {
            f"{m}_estimate": when(
                has_min_coverage, ratio(m, f"{m}_weight", season_length)
            )
            for m in MEASURES
        }
    )


def project_columns(
    df: DataFrame, columns: Sequence[str], renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Select `columns` in the given order, then apply `renames`."""
    return df.select(*columns).withColumnsRenamed(dict(renames or {}))


def select_published_columns(
    annualized: DataFrame, span: Sequence[str] = ()
) -> DataFrame:
    """Project to the published schema, which includes both estimates and observed totals."""
    columns = [*span, *SERIES_KEY, *ESTIMATES, *WEIGHTS, "outlet_months", *MEASURES]
    return project_columns(annualized, columns, dict(zip(MEASURES, OBSERVED)))


def annual_estimates(
    panel: DataFrame,
    profile: DataFrame,
    settings: Settings = DEFAULTS,
    span: Sequence[str] = (),
) -> DataFrame:
    """Estimate every series of a one-year panel with the given profile."""
    return select_published_columns(
        annualize(compute_series_weights(panel, profile, span), settings), span
    )


def estimate(
    panel: DataFrame, settings: Settings = DEFAULTS, span: Sequence[str] = ()
) -> Estimation:
    """Fit and apply a seasonal profile, computing the panel only once."""
    panel = materialize(panel)
    profile = materialize(seasonal_profile(panel, settings, span))
    return Estimation(
        panel, profile, annual_estimates(panel, profile, settings, span), settings
    )


def sort_by_outlet(df: DataFrame) -> DataFrame:
    """Order by outlet, then class."""
    return df.orderBy(*SERIES_KEY)


def reattach_measures(weighted: DataFrame, match_year: bool = True) -> DataFrame:
    """Pair each weighted panel row's indices and coverage with the measures for the same month.

    `match_year=False` reproduces the legacy weighted panel, whose join key omitted the year: a
    month present in k years fans out to k * k rows, so its sales count k times. Use this mode to
    reconcile legacy multi-year results, where k is the number of years compared. The window
    reuses the outlet partitioning from the coverage calculation.
    """
    keys = list(PANEL_KEY) if match_year else [*SERIES_KEY, "month"]
    month_measures = collect_list(struct(*MEASURES)).over(Window.partitionBy(*keys))
    return (
        attach_series_months(weighted)
        .withColumn("same_month", month_measures)
        .select(*keys, inline("same_month"), "series_months", *INDICES, "outlet_months")
    )
