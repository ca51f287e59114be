"""Data quality checks: coverage gaps, anomalous months, catalog issues, and duplicate sales."""

from pyspark.sql import DataFrame, SparkSession

from fullyear.analysis import audits, cleaning, coverage, duplicates
from fullyear.operators.profile import seasonal_profile
from fullyear.plans import sql_fragments as sql
from fullyear.plans.inputs import CLOSED_YEAR, Inputs
from fullyear.workspace import materialize


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive missing months per outlet and count the filtered-out lines in each gap."""
    inputs = Inputs(spark, data_dir)
    return coverage.coverage_gaps(inputs.sales(), inputs.catalog())


COVERAGE_GAPS_SQL = f"""{sql.WITH_PANEL},
present AS (SELECT DISTINCT outlet_id, {sql.RUNNING_MONTH} AS t FROM panel WHERE {sql.IS_CALENDAR_MONTH}),
gaps AS (
    SELECT outlet_id, t + 1 AS first_t,
        lead(t) OVER (PARTITION BY outlet_id ORDER BY t) - 1 AS last_t
    FROM present QUALIFY last_t >= first_t),
dated AS (SELECT outlet_id, {sql.RUNNING_MONTH} AS t FROM sales WHERE {sql.IS_CALENDAR_MONTH})
SELECT gaps.outlet_id, {sql.period_label("first_t")} AS first_period,
    {sql.period_label("last_t")} AS last_period, last_t - first_t + 1 AS n_months,
    count(t) AS n_dropped_lines
FROM gaps LEFT JOIN dated ON dated.outlet_id = gaps.outlet_id AND t BETWEEN first_t AND last_t
GROUP BY gaps.outlet_id, first_t, last_t"""


def outlet_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reporting, new, returning and churned outlets per month."""
    return coverage.outlet_turnover(Inputs(spark, data_dir).panel())


OUTLET_TURNOVER_SQL = f"""{sql.WITH_PANEL},
present AS (SELECT DISTINCT outlet_id, {sql.RUNNING_MONTH} AS t FROM panel WHERE {sql.IS_CALENDAR_MONTH}),
lost AS (
    SELECT t, count(*) AS n
    FROM (SELECT outlet_id, t + 1 AS t FROM present EXCEPT SELECT * FROM present) GROUP BY t)
SELECT {sql.period_label("t")} AS period, count(*) AS n_outlets,
    count(*) FILTER (last_seen IS NULL) AS n_new, count(*) FILTER (last_seen < t - 1) AS n_back,
    coalesce(n, 0) AS n_lost
FROM (SELECT t, lag(t) OVER (PARTITION BY outlet_id ORDER BY t) AS last_seen FROM present)
LEFT JOIN lost USING (t) GROUP BY t, n"""


def thin_months(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Find reported months whose low revenue suggests partial data, which biases estimates down."""
    panel = materialize(Inputs(spark, data_dir).panel(year))
    return coverage.find_low_revenue_months(panel, seasonal_profile(panel))


THIN_MONTHS_SQL = f"""{sql.WITH_ESTIMATES},
levelled AS (
    SELECT outlet_id, product_class, month, revenue, revenue_index, count(*) OVER series AS n,
        median(revenue::DOUBLE / revenue_index) OVER series AS usual
    FROM spans JOIN profile USING (product_class, month) WHERE month <= 12 AND revenue_index > 0
    WINDOW series AS (PARTITION BY outlet_id, product_class))
SELECT outlet_id, product_class, month, revenue, usual * revenue_index AS revenue_expected
FROM levelled WHERE n >= 6 AND usual > 0 AND revenue::DOUBLE / revenue_index < usual / 2"""


def seasonal_outliers(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Find outliers against class seasonality in complete series, such as data entry errors."""
    return coverage.seasonal_outliers(Inputs(spark, data_dir).panel(year))


SEASONAL_OUTLIERS_SQL = f"""{sql.WITH_ESTIMATES},
spreads AS (
    SELECT outlet_id, product_class, month, revenue_index, revenue_median,
        median(abs(revenue_index - revenue_median)) OVER (PARTITION BY product_class, month)
            AS spread
    FROM paired JOIN medians USING (product_class, month))
SELECT * EXCLUDE (spread), (revenue_index - revenue_median) / spread AS score
FROM spreads WHERE spread > 0.000001 AND abs(score) > 5"""


def unmatched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sold products dropped by the catalog join, with their sales totals."""
    inputs = Inputs(spark, data_dir)
    return audits.unmatched_products(inputs.sales(), inputs.catalog())


UNMATCHED_PRODUCTS_SQL = f"""{sql.WITH_PANEL}
SELECT product_code,
    CASE WHEN product_code IN (SELECT {sql.NORMALIZED_CODE} FROM product_catalog)
        THEN 'other_type' ELSE 'unlisted' END AS reason,
    count(DISTINCT outlet_id) AS n_outlets, {sql.LINE_SUMS}
FROM kept ANTI JOIN listed USING (product_code)
WHERE product_code IS NOT NULL GROUP BY product_code"""


def catalog_duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with duplicate catalog rows and the sales overcounted by join fan-out."""
    inputs = Inputs(spark, data_dir)
    return audits.catalog_duplicate_impact(inputs.sales(), inputs.catalog())


CATALOG_DUPLICATE_IMPACT_SQL = f"""{sql.WITH_PANEL},
repeated AS (
    SELECT product_code, count(*) AS n_listings, count(DISTINCT product_class) AS n_classes
    FROM listed WHERE product_code IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
SELECT product_code, n_listings, n_classes, count(outlet_id) AS n_lines,
    (n_listings - 1) * coalesce(sum(units), 0) AS excess_units,
    (n_listings - 1) * coalesce(sum(revenue), 0) AS excess_revenue
FROM repeated LEFT JOIN kept USING (product_code) GROUP BY product_code, n_listings, n_classes"""


def copied_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files redelivered under a different name, whose sales the panel double-counts."""
    return duplicates.copied_files(Inputs(spark, data_dir).lines())


COPIED_FILES_SQL = f"""
WITH files AS (
    SELECT file_name, min(received_at) AS arrival, {sql.LINE_SUMS},
        list_sort(list(struct_pack(outlet_id, product_code, source, units, revenue))) AS content
    FROM outlet_lines WHERE {sql.IS_PERIOD_FILE} GROUP BY file_name)
SELECT file_name, first_value(file_name) OVER (
        PARTITION BY substr(file_name, 1, 4), content ORDER BY arrival, file_name) AS original_name,
    n_lines, revenue
FROM files QUALIFY file_name <> original_name"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by period and source, flagging the sources that pass the source filter."""
    return audits.source_mix(Inputs(spark, data_dir).sales())


SOURCE_MIX_SQL = f"""{sql.WITH_SALES}
SELECT year, month, source, contains(source, 'tx') AS passes,
    count(DISTINCT outlet_id) AS n_outlets, {sql.LINE_SUMS},
    count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS line_share
FROM (SELECT * REPLACE (coalesce(source, '') AS source) FROM sales) GROUP BY year, month, source"""


def linked_outlet_ids(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Group the IDs of renumbered outlets and count the months each group covers in the year."""
    return duplicates.linked_outlet_ids(Inputs(spark, data_dir).sales(), year)


LINKED_OUTLET_IDS_SQL = f"""{sql.WITH_SALES},
{sql.outlet_group_ctes("kept")},
sizes AS (
    SELECT group_id, count(DISTINCT outlet_id) AS group_size,
        count(DISTINCT month) FILTER (year = '23') AS group_months
    FROM grouped JOIN kept USING (outlet_id) GROUP BY group_id)
SELECT outlet_id, group_id, group_size, group_months FROM grouped JOIN sizes USING (group_id)"""


def cleaned_annual_estimates(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Compute estimates after deduplicating files and catalog rows and merging renumbered IDs."""
    inputs = Inputs(spark, data_dir)
    return cleaning.cleaned_estimates(inputs.lines(), inputs.catalog(), year)


_WITH_REPAIRS = f"""{sql.WITH_PANEL},
{sql.outlet_group_ctes("(SELECT * FROM kept WHERE year = '23')")},
originals AS (SELECT * FROM sales ANTI JOIN ({COPIED_FILES_SQL}) USING (file_name)),
single AS (
    SELECT product_code, product_class FROM listed GROUP BY product_code, product_class
    QUALIFY 1 = row_number() OVER (PARTITION BY product_code ORDER BY -count(*), product_class)),
listed_once AS {sql.panel_query("originals", "single")},
steps AS (
    SELECT 0 AS span, * FROM panel
    UNION ALL SELECT 1, * FROM {sql.panel_query("originals", "listed")}
    UNION ALL SELECT 2, * FROM listed_once
    UNION ALL SELECT 3, listed_once.* REPLACE (group_id AS outlet_id)
    FROM listed_once JOIN grouped USING (outlet_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY group_id, product_class, year, month ORDER BY revenue DESC, units DESC)),
{sql.estimation_ctes("SELECT * FROM steps WHERE year = '23'")}"""

CLEANED_ANNUAL_ESTIMATES_SQL = f"""{_WITH_REPAIRS}
SELECT * EXCLUDE (span) FROM estimates WHERE span = 3"""


def cleaning_waterfall(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Show the impact of each data cleaning step on the estimated market totals."""
    inputs = Inputs(spark, data_dir)
    return cleaning.cleaning_waterfall(inputs.lines(), inputs.catalog(), year)


CLEANING_WATERFALL_SQL = f"""{_WITH_REPAIRS}
SELECT span AS step,
    ['none', 'copied_files', 'repeated_listings', 'renumbered_outlets'][span + 1] AS repair,
    product_class, count(*) AS n_outlets, count(revenue_estimate) AS n_estimated,
    sum(units_observed) AS units_observed, sum(revenue_observed) AS revenue_observed,
    coalesce(sum(units_estimate), 0) AS units_estimate,
    coalesce(sum(revenue_estimate), 0) AS revenue_estimate
FROM estimates GROUP BY ALL"""
