"""Queries for iterative and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from fullyear.models import (
    bootstrap,
    donors,
    dropout,
    forecast,
    iterated_profiles,
    low_rank,
    product_classes,
    segments,
)
from fullyear.plans.inputs import (
    CLOSED_YEAR,
    PREVIOUS_YEAR,
    RUNNING_YEAR,
    Inputs,
    output_folder,
)
from fullyear.sources.published import PublishedTable


def donor_outlet_estimates(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Estimate revenue for each nearly complete series from the most similar complete outlet."""
    return donors.donor_outlet_estimates(Inputs(spark, data_dir).panel(year))


def bootstrap_market_intervals(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR, seed: int = 0
) -> DataFrame:
    """Compute 95% bootstrap intervals for the profile and market estimate by resampling outlets."""
    return bootstrap.bootstrap_intervals(Inputs(spark, data_dir).panel(year), seed=seed)


def refined_annual_estimates(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Estimate revenue using a profile fitted on both complete and nearly complete series."""
    return iterated_profiles.refined_annual_estimates(
        Inputs(spark, data_dir).panel(year)
    )


def level_season_fit(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Fit a revenue-weighted profile on all series, including incomplete ones."""
    return iterated_profiles.level_season_fit(Inputs(spark, data_dir).panel(year))


def trimmed_seasonal_profile(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Fit the seasonal profile, iteratively removing outlier series until none remain."""
    return iterated_profiles.trimmed_seasonal_profile(
        Inputs(spark, data_dir).panel(year)
    )


def seasonal_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    year: str = CLOSED_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Cluster complete series by seasonal shape, and publish each cluster's size and centroid."""
    assignments, clusters = segments.cluster_shapes(Inputs(spark, data_dir).panel(year))
    PublishedTable(spark, f"{output_folder(spark, output)}/clusters").publish(clusters)
    return assignments


def segment_profile_estimates(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Compute full-year estimates using the profile of each series' seasonal segment."""
    return segments.segment_profile_estimates(Inputs(spark, data_dir).panel(year))


def low_rank_panel_completion(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Fit all twelve months of each series using rank-2 matrix completion."""
    return low_rank.low_rank_completion(Inputs(spark, data_dir).panel(year))


def forecast_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    year: str = RUNNING_YEAR,
    history: tuple[str, ...] = (PREVIOUS_YEAR, CLOSED_YEAR),
) -> DataFrame:
    """Forecast each series' monthly revenue for `year` from the prior years in `history`."""
    panel = Inputs(spark, data_dir).panel(*history, year)
    return forecast.forecast_monthly_revenue(panel, history, year)


def outlet_dropout_risk(
    spark: SparkSession, data_dir: str, year: str = RUNNING_YEAR
) -> DataFrame:
    """Predict, per outlet and month of `year`, the probability of not reporting the next month."""
    return dropout.outlet_dropout_risk(Inputs(spark, data_dir).panel(), year)


def infer_product_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of class X from sales patterns, for products with enough sales."""
    inputs = Inputs(spark, data_dir)
    return product_classes.infer_product_class(inputs.sales(), inputs.catalog())
