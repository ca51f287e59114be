"""Publish estimates as a full overwrite, year by year, or as an upsert."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, isnull, when

from fullyear.functions.arithmetic import sum_or_zero, total
from fullyear.operators.estimates import ESTIMATES, OBSERVED, estimate, sort_by_outlet
from fullyear.operators.ordering import max_group_size
from fullyear.schemas import SERIES_KEY, TOTAL_TYPE
from fullyear.settings import DEFAULTS, Settings
from fullyear.sources.paths import literal_path
from fullyear.sources.published import PublishedTable
from fullyear.sources.tables import StoredTable
from fullyear.workspace import materialize

_RUNS_SCHEMA = (
    "year string, accepted boolean, n_series bigint, published_year string, n_published bigint, "
    f"revenue_observed {TOTAL_TYPE}, revenue_estimate double"
)


class EstimateValidationError(ValueError):
    """Raised when estimates fail validation and are not published."""


def write_estimates(estimates: DataFrame, path: str, label: str = "") -> DataFrame:
    """Overwrite the published estimates and return the stored rows sorted by outlet.

    The new rows become visible only once fully written and validated to have one row per series.
    """
    table = PublishedTable(estimates.sparkSession, path)
    return sort_by_outlet(
        table.publish(estimates, label, check=_require_one_row_per_series)
    )


def _require_one_row_per_series(estimates: DataFrame) -> None:
    if (n_rows := max_group_size(estimates, SERIES_KEY)) > 1:
        raise EstimateValidationError(
            f"There must be one row per series, but one series has {n_rows}"
        )


def _require_every_class_estimated(estimates: DataFrame) -> None:
    class_counts = estimates.groupBy("product_class").agg(
        count("revenue_estimate").alias("n")
    )
    if unestimated := class_counts.where(col("n") == 0).first():
        raise EstimateValidationError(
            f"Class {unestimated.product_class} has no revenue estimate"
        )


def publish_years_sequentially(
    panel: DataFrame, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each year's estimates to the same path, in chronological order.

    A year is skipped if any of its product classes has no revenue estimate.

    Returns:
        One row per year with its `accepted` flag and summary metrics from reading the path as
        plain Parquet after the attempt.
    """
    spark = panel.sparkSession
    table = PublishedTable(spark, path)
    estimates = materialize(estimate(panel, settings, span=["year"]).estimates)
    aggs = (count("*"), total("revenue_observed"), sum_or_zero("revenue_estimate"))
    runs = []
    for year, n_series in sorted(estimates.groupBy("year").count().collect()):
        accepted = True
        metrics = (None, 0, Decimal(0), 0.0)
        year_estimates = estimates.where(col("year") == year)
        try:
            table.publish(year_estimates, year, check=_require_every_class_estimated)
        except EstimateValidationError:
            accepted = False
        if table.label() is not None:
            metrics = (
                spark.read.parquet(literal_path(path)).agg(F.max("year"), *aggs).first()
            )
        runs.append((year, accepted, n_series, *metrics))
    return spark.createDataFrame(runs, _RUNS_SCHEMA)


def backfill_years(
    panel: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULTS,
    years: Sequence[str] = (),
) -> DataFrame:
    """Estimate each year of a panel independently in one pass and return all stored estimates.

    Writes the `profiles` and `estimates` tables under `output_dir`, partitioned by year. Only the
    partitions for `years` (by default, the years in the panel) are overwritten.
    """
    filtered_panel = panel.where(col("year").isin(*years)) if years else panel
    result = estimate(filtered_panel, settings, span=["year"])
    profiles_table, estimates_table = (
        StoredTable(panel.sparkSession, f"{output_dir}/{name}", ["year"])
        for name in ("profiles", "estimates")
    )
    profiles_table.replace_partitions(result.profile, years)
    estimates_table.replace_partitions(result.estimates, years)
    return estimates_table.read()


def upsert_estimates(
    updates: DataFrame, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert estimates into the published table and return each series' `revision` type.

    A series is 'new', 'suppressed' (below `min_months`), 'released' (previously below it),
    'restated' (observed sales changed) or 'same_sales' (any change is due to the profile alone).
    """
    existing = materialize(PublishedTable(updates.sparkSession, path).read())
    updates = materialize(updates)
    write_estimates(
        existing.join(updates, list(SERIES_KEY), "anti").unionByName(updates), path
    )

    value_cols = ("outlet_months", *ESTIMATES, *OBSERVED)
    previous = existing.select(
        *SERIES_KEY, *(col(name).alias(f"old_{name}") for name in value_cols)
    )
    same_sales = array(*OBSERVED) == array(*(f"old_{name}" for name in OBSERVED))
    revision = (
        when(isnull("old_outlet_months"), "new")
        .when(col("outlet_months") < settings.min_months, "suppressed")
        .when(col("old_outlet_months") < settings.min_months, "released")
        .when(~same_sales, "restated")
        .otherwise("same_sales")
    )
    return updates.join(previous, list(SERIES_KEY), "left").select(
        *SERIES_KEY,
        revision.alias("revision"),
        "outlet_months",
        *(f"old_{name}" for name in ESTIMATES),
        *ESTIMATES,
    )
