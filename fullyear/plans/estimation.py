"""Core estimation queries: panel, seasonal profile, full-year estimates and diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fullyear.jobs.publishing import write_estimates
from fullyear.operators import catalog, estimates, panel, profile, series, tallies
from fullyear.operators.joins import mark_broadcastable
from fullyear.plans import sql_fragments as sql
from fullyear.plans.inputs import CLOSED_YEAR, PREVIOUS_YEAR, Inputs, output_folder
from fullyear.schemas import PANEL_KEY, PANEL_VALUES, SERIES_KEY
from fullyear.settings import DEFAULTS, Settings
from fullyear.sources.published import PublishedTable
from fullyear.workspace import materialize


def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by outlet, product class, year and month."""
    return Inputs(spark, data_dir).panel()


BUILD_PANEL_SQL = f"{sql.WITH_PANEL} SELECT * FROM panel"


def seasonal_profile(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Compute each class's median seasonal profile from the outlets that sold it all year."""
    return profile.sort_profile(
        profile.seasonal_profile(Inputs(spark, data_dir).panel(year))
    )


SEASONAL_PROFILE_SQL = f"""{sql.WITH_ESTIMATES}
SELECT * EXCLUDE (span) FROM profile ORDER BY product_class, month"""


def annual_estimates(
    spark: SparkSession,
    data_dir: str,
    year: str = CLOSED_YEAR,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish full-year units and revenue per outlet and class, estimated from reported months."""
    panel_df = materialize(Inputs(spark, data_dir, settings).panel(year))
    profile_df = mark_broadcastable(profile.seasonal_profile(panel_df, settings))
    result = estimates.annual_estimates(panel_df, profile_df, settings)
    return write_estimates(result, f"{output_folder(spark, output)}/estimates")


ANNUAL_ESTIMATES_SQL = f"""{sql.WITH_ESTIMATES}
SELECT * EXCLUDE (span) FROM estimates ORDER BY outlet_id, product_class"""


def product_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog rows per product class, most frequent first."""
    return catalog.product_class_counts(Inputs(spark, data_dir).catalog())


PRODUCT_CLASS_COUNTS_SQL = f"""
SELECT product_class, count(*) AS n_products FROM {sql.classified_catalog_query("product_catalog")}
GROUP BY product_class ORDER BY n_products DESC"""


def ingest_funnel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish per-file counts of lines read, passing the source filter and matching the catalog."""
    inputs = Inputs(spark, data_dir)
    funnel = tallies.ingest_funnel(inputs.sales(), inputs.catalog())
    return PublishedTable(spark, f"{output_folder(spark, output)}/funnel").publish(
        funnel
    )


INGEST_FUNNEL_SQL = f"""{sql.WITH_PANEL},
lines AS (
    SELECT file_name, count(*) AS n_read, count(*) FILTER (contains(source, 'tx')) AS n_source
    FROM sales GROUP BY file_name),
pairs AS (
    SELECT file_name, count(*) AS n_joined, count(outlet_id) AS n_counted
    FROM sales JOIN listed USING (product_code) WHERE contains(source, 'tx') GROUP BY file_name)
SELECT file_name, n_read, n_source, n_read - n_source AS n_removed,
    coalesce(n_joined, 0) AS n_joined, coalesce(n_counted, 0) AS n_counted
FROM lines LEFT JOIN pairs USING (file_name)"""


def file_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's contribution to the panel."""
    return panel.file_monthly_sales(Inputs(spark, data_dir).counted_lines())


FILE_MONTHLY_SALES_SQL = f"""{sql.WITH_PANEL}
SELECT file_name, {sql.PANEL_KEY}, {sql.LINE_SUMS} FROM counted GROUP BY ALL"""


def month_of_year_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by series and month number across all years."""
    return panel.month_of_year_sales(Inputs(spark, data_dir).panel())


MONTH_OF_YEAR_SALES_SQL = f"""{sql.WITH_PANEL}
SELECT outlet_id, product_class, month, count(DISTINCT year) AS n_years, {sql.LINE_SUMS}
FROM counted GROUP BY ALL"""


def complete_series_indices(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Compute each month's ratio to the monthly mean for series that cover the whole year."""
    return series.complete_series_indices(Inputs(spark, data_dir).panel(year))


COMPLETE_SERIES_INDICES_SQL = f"""{sql.WITH_ESTIMATES}
SELECT * EXCLUDE (span, series_months, outlet_months) FROM indexed WHERE series_months = 12"""


def median_indices(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Compute exact medians and quartiles of the indices to show their spread in each month."""
    indexed = series.conditional_indices(
        materialize(Inputs(spark, data_dir).panel(year))
    )
    return profile.median_indices(indexed, with_quartiles=True).where(
        col("n_series") > 0
    )


MEDIAN_INDICES_SQL = f"""{sql.WITH_ESTIMATES}
SELECT product_class, month, count(*) AS n_series,
    quantile_cont(units_index, 0.25) AS units_q1, median(units_index) AS units_median,
    quantile_cont(units_index, 0.75) AS units_q3,
    quantile_cont(revenue_index, 0.25) AS revenue_q1, median(revenue_index) AS revenue_median,
    quantile_cont(revenue_index, 0.75) AS revenue_q3
FROM paired GROUP BY ALL"""


def replace_with_median(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Return the year's panel rows with both their original and class median indices."""
    indexed = series.conditional_indices(
        materialize(Inputs(spark, data_dir).panel(year))
    )
    joined = profile.attach_medians(
        indexed, mark_broadcastable(profile.median_indices(indexed))
    )
    return profile.replace_with_median(joined).select(
        *SERIES_KEY,
        "month",
        "series_months",
        "units_own",
        "revenue_own",
        *series.INDICES,
    )


REPLACE_WITH_MEDIAN_SQL = f"""{sql.WITH_ESTIMATES}
SELECT outlet_id, product_class, month, series_months,
    units_index AS units_own, revenue_index AS revenue_own,
    units_median AS units_index, revenue_median AS revenue_index
FROM indexed JOIN medians USING (product_class, month)"""


def profile_totals(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Sum each class's indices before and after normalization, and count months with no median."""
    return profile.profile_totals(
        profile.profile_with_medians(Inputs(spark, data_dir).panel(year))
    )


PROFILE_TOTALS_SQL = f"""{sql.WITH_ESTIMATES}
SELECT product_class, count(*) AS n_months, count(*) - count(units_median) AS n_without_median,
    coalesce(sum(units_median), 0) AS units_median_sum,
    coalesce(sum(revenue_median), 0) AS revenue_median_sum,
    coalesce(sum(units_index), 0) AS units_index_sum,
    coalesce(sum(revenue_index), 0) AS revenue_index_sum
FROM medians JOIN profile USING (product_class, month) GROUP BY product_class"""


def outlet_coverage_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every panel row with its series length and its outlet's distinct month count."""
    with_coverage = series.outlet_coverage_window(Inputs(spark, data_dir).panel())
    return series.attach_series_months(with_coverage).select(
        *PANEL_KEY, *PANEL_VALUES, "series_months", "outlet_months"
    )


OUTLET_COVERAGE_WINDOW_SQL = f"""{sql.WITH_PANEL}
SELECT *, count(*) OVER (PARTITION BY outlet_id, product_class) AS series_months,
    count(DISTINCT month) OVER (PARTITION BY outlet_id) AS outlet_months
FROM panel"""


def reattach_measures(
    spark: SparkSession,
    data_dir: str,
    year: str = CLOSED_YEAR,
    previous_year: str = PREVIOUS_YEAR,
) -> DataFrame:
    """Reproduce the legacy two-year weighted panel, whose join key omits the year."""
    panel_df = materialize(Inputs(spark, data_dir).panel(previous_year, year))
    profile_df = mark_broadcastable(
        profile.seasonal_profile(panel_df.where(col("year") == year))
    )
    weighted = series.outlet_coverage_window(
        estimates.attach_profile(panel_df, profile_df)
    )
    return estimates.reattach_measures(weighted, match_year=False)


REATTACH_MEASURES_SQL = f"""{sql.WITH_ESTIMATES},
two_years AS (
    SELECT *, count(*) OVER (PARTITION BY outlet_id, product_class) AS series_months,
        count(DISTINCT month) OVER (PARTITION BY outlet_id) AS outlet_months
    FROM panel WHERE year IN ('22', '23'))
SELECT outlet_id, product_class, month, other.units, other.revenue, own.series_months,
    units_index, revenue_index, own.outlet_months
FROM two_years own JOIN two_years other USING (outlet_id, product_class, month)
LEFT JOIN profile USING (product_class, month)"""
