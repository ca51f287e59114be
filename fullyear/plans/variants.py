"""Estimate variants for other time spans, classes, grains and inputs, plus sensitivity analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fullyear.analysis import sensitivity, variants
from fullyear.operators.estimates import estimate
from fullyear.operators.profile import seasonal_profile
from fullyear.plans import sql_fragments as sql
from fullyear.plans.inputs import CLOSED_YEAR, RUNNING_YEAR, Inputs
from fullyear.settings import Settings
from fullyear.workspace import materialize

ONE_CLASS_PER_TYPE = Settings(
    class_of_type={code: code for code in ("E", "G", "X", "P")}
)


def impute_missing_months(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Return all twelve months per series, imputing gaps from its estimate and seasonal profile."""
    return variants.impute_missing_months(Inputs(spark, data_dir).estimation(year))


IMPUTE_MISSING_MONTHS_SQL = f"""{sql.WITH_ESTIMATES},
calendar AS (
    SELECT outlet_id, product_class, month, units_estimate * units_index / 12 AS units_filled,
        revenue_estimate * revenue_index / 12 AS revenue_filled
    FROM (SELECT *, unnest(range(1, 13))::INT AS month FROM estimates)
    LEFT JOIN profile USING (product_class, month))
SELECT outlet_id, product_class, month,
    CASE WHEN n_lines IS NOT NULL THEN 'observed'
        WHEN units_filled IS NULL AND revenue_filled IS NULL THEN 'missing'
        ELSE 'imputed' END AS kind,
    coalesce(units::DOUBLE, units_filled) AS units,
    coalesce(revenue::DOUBLE, revenue_filled) AS revenue
FROM calendar LEFT JOIN spans USING (outlet_id, product_class, month)"""


def rolling_year_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate moving annual totals for every rolling twelve-month window in the history."""
    return variants.rolling_year_estimates(Inputs(spark, data_dir).panel())


ROLLING_YEAR_ESTIMATES_SQL = f"""{sql.WITH_PANEL},
dated AS (SELECT *, {sql.RUNNING_MONTH} AS t FROM panel WHERE {sql.IS_CALENDAR_MONTH}),
ends AS (SELECT DISTINCT t AS span FROM dated WHERE t >= (SELECT min(t) FROM dated) + 11),
{sql.estimation_ctes("SELECT * FROM dated JOIN ends ON t BETWEEN span - 11 AND span")}
SELECT {sql.period_label("span")} AS span_end, * EXCLUDE (span) FROM estimates"""


def year_to_date_projection(
    spark: SparkSession,
    data_dir: str,
    year: str = RUNNING_YEAR,
    previous_year: str = CLOSED_YEAR,
) -> DataFrame:
    """Project full-year totals from year-to-date sales using the prior year's seasonal profile."""
    panel = materialize(Inputs(spark, data_dir).panel(previous_year, year))
    profile = seasonal_profile(panel.where(col("year") == previous_year))
    return variants.year_to_date_projection(panel.where(col("year") == year), profile)


YEAR_TO_DATE_PROJECTION_SQL = f"""{sql.WITH_ESTIMATES},
running AS (
    SELECT *, count(DISTINCT month) OVER (PARTITION BY outlet_id) AS outlet_months,
        count(DISTINCT month) OVER () - 2 AS gate
    FROM panel WHERE year = '24')
SELECT outlet_id, product_class,
    CASE WHEN outlet_months >= gate
        THEN 12 * sum(units)::DOUBLE / nullif(sum(units_index), 0) END AS units_estimate,
    CASE WHEN outlet_months >= gate
        THEN 12 * sum(revenue)::DOUBLE / nullif(sum(revenue_index), 0) END AS revenue_estimate,
    coalesce(sum(units_index), 0) AS units_weight,
    coalesce(sum(revenue_index), 0) AS revenue_weight,
    outlet_months, sum(units) AS units_observed, sum(revenue) AS revenue_observed
FROM running LEFT JOIN profile USING (product_class, month)
GROUP BY outlet_id, product_class, outlet_months, gate"""


def estimates_by_type_code(
    spark: SparkSession,
    data_dir: str,
    year: str = CLOSED_YEAR,
    settings: Settings = ONE_CLASS_PER_TYPE,
) -> DataFrame:
    """The estimates under other settings, by default with types E, G, X and P as four classes."""
    return Inputs(spark, data_dir, settings).estimation(year).estimates


ESTIMATES_BY_TYPE_CODE_SQL = f"""{sql.WITH_SALES},
typed AS (
    SELECT {sql.NORMALIZED_CODE} AS product_code, type_code AS product_class
    FROM product_catalog WHERE type_code IN ('E', 'G', 'X', 'P')),
panel AS {sql.panel_query("sales", "typed")},
{sql.estimation_ctes("SELECT *, year AS span FROM panel WHERE year = '23'")}
SELECT * EXCLUDE (span) FROM estimates"""


def product_seasonal_profiles(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Compute a seasonal profile for each product."""
    return variants.product_seasonal_profiles(Inputs(spark, data_dir).sales(year))


PRODUCT_SEASONAL_PROFILES_SQL = f"""{sql.WITH_SALES},
by_product AS (
    SELECT year AS span, outlet_id, product_code AS product_class, month, {sql.MEASURE_SUMS}
    FROM kept WHERE year = '23' AND product_code IS NOT NULL GROUP BY ALL),
{sql.estimation_ctes("SELECT * FROM by_product")}
SELECT product_class AS product_code, month, n_series, units_index, revenue_index
FROM medians JOIN profile USING (product_class, month) WHERE n_series > 0"""


def product_annual_estimates(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Estimate the full-year market total for each product."""
    inputs = Inputs(spark, data_dir)
    return variants.product_annual_estimates(inputs.sales(year), inputs.catalog())


PRODUCT_ANNUAL_ESTIMATES_SQL = f"""{sql.WITH_ESTIMATES}
SELECT product_class, product_code, count(DISTINCT outlet_id) AS n_outlets,
    coalesce(sum(units), 0) AS units_observed, coalesce(sum(revenue), 0) AS revenue_observed,
    coalesce(sum(12 * units::DOUBLE / units_weight) FILTER (e.units_estimate IS NOT NULL), 0)
        AS units_estimate,
    coalesce(sum(12 * revenue::DOUBLE / revenue_weight) FILTER (e.revenue_estimate IS NOT NULL), 0)
        AS revenue_estimate
FROM counted JOIN estimates e USING (outlet_id, product_class)
WHERE year = '23' GROUP BY product_class, product_code"""


def supplier_annual_estimates(
    spark: SparkSession, data_dir: str, ship_year: int = 1997
) -> DataFrame:
    """Estimate full-year totals per supplier and part type from the warehouse fact table."""
    inputs = Inputs(spark, data_dir)
    line_items = inputs.table("lineitem")
    start, end = (
        lit(f"{year}-01-01").cast(line_items.schema["l_shipdate"].dataType)
        for year in (ship_year, ship_year + 1)
    )
    facts = line_items.where(
        (col("l_shipdate") >= start) & (col("l_shipdate") < end)
    ).select(
        col("l_suppkey").alias("outlet_id"),
        col("l_partkey").alias("product_code"),
        col("l_shipdate").alias("sold_on"),
        col("l_quantity").alias("units"),
        col("l_extendedprice").alias("revenue"),
    )
    product_classes = inputs.table("part").select(
        col("p_partkey").alias("product_code"), col("p_type").alias("product_class")
    )
    return estimate(variants.panel_from_dated_facts(facts, product_classes)).estimates


SUPPLIER_ANNUAL_ESTIMATES_SQL = f"""
WITH shipped AS (
    SELECT l_suppkey AS outlet_id, p_type AS product_class, month(l_shipdate) AS month,
        try_cast(l_quantity::VARCHAR AS DECIMAL(18, 4)) AS units,
        try_cast(l_extendedprice::VARCHAR AS DECIMAL(18, 4)) AS revenue
    FROM lineitem JOIN part ON l_partkey = p_partkey
    WHERE year(l_shipdate) = 1997 AND l_suppkey IS NOT NULL AND p_type IS NOT NULL),
panel AS (SELECT outlet_id, product_class, month, {sql.MEASURE_SUMS} FROM shipped GROUP BY ALL),
{sql.estimation_ctes("SELECT *, '97' AS span FROM panel")}
SELECT * EXCLUDE (span) FROM estimates"""


def estimate_backtest(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Measure estimation error by holding out months from fully reported series."""
    return sensitivity.estimate_backtest(Inputs(spark, data_dir).estimation(year))


ESTIMATE_BACKTEST_SQL = f"""{sql.WITH_ESTIMATES},
tested AS (
    SELECT *, unnest(range(1, 5))::INT AS gap_months FROM (
        SELECT * FROM measured WHERE series_months = 12 AND revenue_total > 0
        QUALIFY max(month) OVER (PARTITION BY outlet_id, product_class) = 12)),
cases AS (
    SELECT product_class, gap_months, first_month,
        12 * sum(revenue)::DOUBLE / sum(revenue_index) / revenue_total::DOUBLE AS ratio
    FROM (SELECT *, unnest(range(1, 14 - gap_months))::INT AS first_month FROM tested)
    JOIN profile USING (product_class, month)
    WHERE month < first_month OR month >= first_month + gap_months
    GROUP BY outlet_id, product_class, gap_months, first_month, revenue_total
    HAVING sum(revenue_index) <> 0)
SELECT product_class, gap_months, first_month, count(*) AS n_series, avg(ratio) AS mean_ratio,
    avg(abs(ratio - 1)) AS mean_error, median(abs(ratio - 1)) AS median_error
FROM cases GROUP BY ALL"""


def coverage_gate_sweep(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Estimate market totals at each minimum-months coverage threshold."""
    return sensitivity.coverage_gate_sweep(Inputs(spark, data_dir).estimation(year))


COVERAGE_GATE_SWEEP_SQL = f"""{sql.WITH_ESTIMATES},
bases AS (
    SELECT *, 'outlet' AS basis, outlet_months AS coverage FROM summary
    UNION ALL SELECT *, 'series', series_months FROM summary),
gates AS (
    SELECT *, coverage >= min_months AND revenue_weight <> 0 AS passes
    FROM (SELECT *, unnest(range(1, 13))::INT AS min_months FROM bases))
SELECT product_class, basis, min_months, count(*) FILTER (passes) AS n_series,
    coalesce(sum(revenue) FILTER (passes), 0) AS revenue_observed,
    coalesce(sum(12 * revenue::DOUBLE / revenue_weight) FILTER (passes), 0) AS revenue_estimate
FROM gates GROUP BY ALL"""


def extra_period_impact(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Compare each revenue estimate with and without accounting periods 13 and 14."""
    return sensitivity.extra_period_impact(Inputs(spark, data_dir).estimation(year))


EXTRA_PERIOD_IMPACT_SQL = f"""{sql.WITH_PANEL},
runs AS (SELECT *, unnest([12, 14]) AS span FROM panel WHERE year = '23'),
{sql.estimation_ctes("SELECT * FROM runs WHERE month <= span")}
SELECT outlet_id, product_class,
    a.revenue_observed - coalesce(c.revenue_observed, 0) AS revenue_extra,
    a.outlet_months, a.revenue_estimate,
    c.outlet_months AS outlet_months_12, c.revenue_estimate AS revenue_estimate_12
FROM (SELECT * FROM estimates WHERE span = 14) a
LEFT JOIN (SELECT * FROM estimates WHERE span = 12) c USING (outlet_id, product_class)"""


def estimate_vintages(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Compute point-in-time market estimates as of one to six months after year end."""
    return sensitivity.estimate_vintages(Inputs(spark, data_dir).counted_lines(year))


ESTIMATE_VINTAGES_SQL = f"""{sql.WITH_PANEL},
vintages AS (
    SELECT span, {sql.PANEL_KEY}, {sql.MEASURE_SUMS}
    FROM (SELECT *, unnest(range(1, 8))::INT AS span FROM counted WHERE year = '23')
    WHERE span = 7 OR epoch_us(received_at) < epoch_us(make_date(2024, 1 + span, 1))
    GROUP BY ALL),
{sql.estimation_ctes("SELECT * FROM vintages")},
markets AS (
    SELECT product_class, span AS months_waited, count(revenue_estimate) AS n_estimated,
        coalesce(sum(revenue_estimate), 0) AS revenue_estimate
    FROM estimates GROUP BY ALL)
SELECT early.*, early.revenue_estimate / nullif(whole.revenue_estimate, 0) AS revenue_ratio
FROM markets early JOIN markets whole USING (product_class)
WHERE early.months_waited < 7 AND whole.months_waited = 7"""
