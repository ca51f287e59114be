"""One query per intermediate stage of the estimation pipeline, for tracing a result's lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fullyear.jobs import publishing
from fullyear.operators import catalog, estimates, lines, panel, profile, series
from fullyear.plans import estimation
from fullyear.plans import sql_fragments as sql
from fullyear.plans.inputs import CLOSED_YEAR, FIRST_PUBLICATION, Inputs, output_folder
from fullyear.schemas import SALES_FILE_HEADER
from fullyear.workspace import materialize


def filter_product_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the catalog to the product types included in the panel."""
    return catalog.filter_product_types(Inputs(spark, data_dir).catalog())


FILTER_PRODUCT_TYPES_SQL = (
    "SELECT * FROM product_catalog WHERE type_code IN ('E', 'G', 'X')"
)


def recode_product_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the product class to the in-scope catalog rows."""
    return catalog.recode_product_class(filter_product_types(spark, data_dir))


RECODE_PRODUCT_CLASS_SQL = f"""
SELECT *, CASE WHEN type_code = 'X' THEN 'X' ELSE 'E' END AS product_class
FROM ({FILTER_PRODUCT_TYPES_SQL})"""


def stamp_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add year and month labels, parsed from the file name, to every raw line."""
    return lines.stamp_period(Inputs(spark, data_dir).lines())


STAMP_PERIOD_SQL = """
SELECT *, substr(file_name, 1, 2) AS year, substr(file_name, 3, 2) AS month FROM outlet_lines"""


def cast_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines from period files, with an integer month and a normalized product code."""
    return lines.normalize_codes(Inputs(spark, data_dir).sales())


CAST_PERIOD_SQL = f"{sql.WITH_SALES} SELECT * FROM sales"


def filter_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the sales whose source marks them as actual transactions."""
    return lines.filter_source(cast_period(spark, data_dir))


FILTER_SOURCE_SQL = f"{sql.WITH_SALES} SELECT * FROM sales WHERE contains(source, 'tx')"


def join_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the product class onto transactions, producing one row per matching catalog row."""
    return lines.join_catalog(
        filter_source(spark, data_dir), Inputs(spark, data_dir).catalog()
    )


JOIN_CATALOG_SQL = f"""{sql.WITH_PANEL}
SELECT sales.*, product_class FROM sales JOIN listed USING (product_code)
WHERE contains(source, 'tx')"""


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the per-file aggregates of the on-time and late-arriving batches."""
    valid_lines = Inputs(spark, data_dir).counted_lines()
    on_time = col("received_at") < FIRST_PUBLICATION
    batches = (
        panel.file_monthly_sales(valid_lines.where(cond))
        for cond in (on_time, ~on_time)
    )
    return panel.union_batches(*batches)


UNION_BATCHES_SQL = f"""{sql.WITH_PANEL}
SELECT file_name, {sql.PANEL_KEY}, {sql.LINE_SUMS} FROM counted
GROUP BY file_name, {sql.PANEL_KEY}, {sql.ARRIVED_IN_TIME}"""


def monthly_sales(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Build one year's panel, the input to its seasonal profile and estimates."""
    return panel.monthly_sales(Inputs(spark, data_dir).counted_lines(year))


MONTHLY_SALES_SQL = f"{sql.WITH_PANEL} SELECT * FROM panel WHERE year = '23'"


def series_totals(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Sum units and revenue per series for the year."""
    return series.series_totals(monthly_sales(spark, data_dir, year))


SERIES_TOTALS_SQL = f"""{sql.WITH_ESTIMATES}
SELECT DISTINCT outlet_id, product_class, units_total, revenue_total FROM measured"""


def series_month_counts(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Count reported months per series for the year."""
    return series.series_month_counts(monthly_sales(spark, data_dir, year))


SERIES_MONTH_COUNTS_SQL = f"""{sql.WITH_ESTIMATES}
SELECT DISTINCT outlet_id, product_class, series_months FROM measured"""


def outlet_coverage(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Count distinct reported months per outlet for the year."""
    return series.outlet_coverage(monthly_sales(spark, data_dir, year))


OUTLET_COVERAGE_SQL = (
    f"{sql.WITH_ESTIMATES} SELECT DISTINCT outlet_id, outlet_months FROM measured"
)


def attach_series_totals(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Add series totals to the year's panel rows."""
    return series.attach_series_totals(monthly_sales(spark, data_dir, year))


ATTACH_SERIES_TOTALS_SQL = f"""{sql.WITH_ESTIMATES}
SELECT * EXCLUDE (span, series_months, outlet_months) FROM measured"""


def attach_series_months(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Add series month counts to the year's panel rows."""
    return series.attach_series_months(monthly_sales(spark, data_dir, year))


ATTACH_SERIES_MONTHS_SQL = f"""{sql.WITH_ESTIMATES}
SELECT * EXCLUDE (span, units_total, revenue_total, outlet_months) FROM measured"""


def attach_outlet_coverage(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Add outlet coverage to the year's panel rows."""
    df = materialize(monthly_sales(spark, data_dir, year))
    return series.attach_outlet_coverage(df, series.outlet_coverage(df))


ATTACH_OUTLET_COVERAGE_SQL = f"""{sql.WITH_ESTIMATES}
SELECT * EXCLUDE (span, units_total, revenue_total, series_months) FROM measured"""


def filter_complete_series(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Filter the panel to series with exactly twelve months."""
    return series.filter_complete_series(attach_series_months(spark, data_dir, year))


FILTER_COMPLETE_SERIES_SQL = f"{ATTACH_SERIES_MONTHS_SQL} WHERE series_months = 12"


def conditional_indices(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Add per-series seasonal indices to the year's panel rows (null for incomplete series)."""
    return series.conditional_indices(monthly_sales(spark, data_dir, year))


CONDITIONAL_INDICES_SQL = f"""{sql.WITH_ESTIMATES}
SELECT * EXCLUDE (span, outlet_months) FROM indexed"""


def drop_missing_indices(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Drop rows with a null index, leaving the rows used to compute the medians."""
    return series.drop_missing_indices(conditional_indices(spark, data_dir, year))


DROP_MISSING_INDICES_SQL = f"""{sql.WITH_ESTIMATES}
SELECT * EXCLUDE (span, outlet_months) FROM paired"""


def attach_medians(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Join the median indices to the year's panel rows on class and month."""
    df = materialize(monthly_sales(spark, data_dir, year))
    return profile.attach_medians(
        df, profile.median_indices(series.conditional_indices(df))
    )


ATTACH_MEDIANS_SQL = f"""{sql.WITH_ESTIMATES}
SELECT * EXCLUDE (span, n_series) FROM spans JOIN medians USING (span, product_class, month)"""


def first_index_per_month(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Return the unnormalized profile: one pair of median indices per class and month."""
    return profile.first_index_per_month(
        estimation.replace_with_median(spark, data_dir, year)
    )


FIRST_INDEX_PER_MONTH_SQL = f"""{sql.WITH_ESTIMATES}
SELECT product_class, month, units_median AS units_index, revenue_median AS revenue_index
FROM medians"""


def attach_profile_totals(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Return the median indices with the per-class sums used to normalize them."""
    indexed = series.conditional_indices(
        materialize(monthly_sales(spark, data_dir, year))
    )
    return profile.attach_profile_totals(profile.median_indices(indexed))


ATTACH_PROFILE_TOTALS_SQL = f"""{sql.WITH_ESTIMATES}
SELECT * EXCLUDE (span), coalesce(sum(units_median) OVER class, 0) AS units_median_sum,
    coalesce(sum(revenue_median) OVER class, 0) AS revenue_median_sum
FROM medians WINDOW class AS (PARTITION BY product_class)"""


def normalize_profile(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Return the medians alongside the normalized profile indices."""
    return profile.profile_with_medians(monthly_sales(spark, data_dir, year))


NORMALIZE_PROFILE_SQL = f"""{sql.WITH_ESTIMATES}
SELECT * EXCLUDE (span) FROM medians JOIN profile USING (span, product_class, month)"""


def sort_profile(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Sort the medians and profile indices by class and month."""
    return profile.sort_profile(normalize_profile(spark, data_dir, year))


SORT_PROFILE_SQL = f"{NORMALIZE_PROFILE_SQL} ORDER BY product_class, month"


def attach_profile(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Join the profile indices to the year's panel rows as seasonal weights."""
    df = materialize(monthly_sales(spark, data_dir, year))
    return estimates.attach_profile(df, profile.seasonal_profile(df))


ATTACH_PROFILE_SQL = f"""{sql.WITH_ESTIMATES}
SELECT * EXCLUDE (span) FROM spans JOIN profile USING (span, product_class, month)"""


def series_summary(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Aggregate observed sales, seasonal weights and coverage per series."""
    weighted = series.outlet_coverage_window(attach_profile(spark, data_dir, year))
    return estimates.series_summary(weighted)


SERIES_SUMMARY_SQL = f"{sql.WITH_ESTIMATES} SELECT * EXCLUDE (span) FROM summary"


def sort_by_outlet(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Sort the series summaries by outlet and class."""
    return estimates.sort_by_outlet(series_summary(spark, data_dir, year))


SORT_BY_OUTLET_SQL = f"{SERIES_SUMMARY_SQL} ORDER BY outlet_id, product_class"


def annualize(spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR) -> DataFrame:
    """Add full-year estimates to the series summaries."""
    return estimates.annualize(series_summary(spark, data_dir, year))


ANNUALIZE_SQL = f"""{sql.WITH_ESTIMATES}
SELECT summary.* EXCLUDE (span), units_estimate, revenue_estimate
FROM summary JOIN estimates USING (outlet_id, product_class)"""


def keep_observed(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Return the estimates in the published schema without writing them."""
    return estimates.select_published_columns(annualize(spark, data_dir, year))


KEEP_OBSERVED_SQL = f"{sql.WITH_ESTIMATES} SELECT * EXCLUDE (span) FROM estimates"


def project_columns(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Select keys and estimates, renaming outlet and measures to match the sales file headers."""
    header_map = {name: header for header, name in SALES_FILE_HEADER.items()}
    columns = ["outlet_id", "product_class", *estimates.ESTIMATES]
    renames = {
        name: header_map.get(name.removesuffix("_estimate"), name) for name in columns
    }
    return estimates.project_columns(annualize(spark, data_dir, year), columns, renames)


PROJECT_COLUMNS_SQL = f"""{sql.WITH_ESTIMATES}
SELECT outlet_id AS pdf_phy_id, product_class, units_estimate AS unita, revenue_estimate AS euro
FROM estimates"""


def write_estimates(
    spark: SparkSession,
    data_dir: str,
    year: str = CLOSED_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Publish the final estimates table, replacing any previous version."""
    path = f"{output_folder(spark, output)}/estimates"
    return publishing.write_estimates(keep_observed(spark, data_dir, year), path)


WRITE_ESTIMATES_SQL = KEEP_OBSERVED_SQL
