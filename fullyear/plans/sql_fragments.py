"""Common table expressions (DuckDB dialect) shared by the SQL versions of the queries."""

from collections.abc import Sequence

NORMALIZED_CODE = """CASE WHEN regexp_full_match(product_code, '[0-9]+')
    THEN coalesce(nullif(ltrim(product_code, '0'), ''), '0') ELSE product_code END"""
IS_PERIOD_FILE = r"regexp_full_match(file_name, '(?s)..(0[1-9]|1[0-4]).*\.gz')"
IS_CALENDAR_MONTH = "regexp_full_match(year, '[0-9]{2}') AND month <= 12"
RUNNING_MONTH = "try_cast(year AS INT) * 12 + month - 1"
MEASURE_SUMS = "coalesce(sum(units), 0) AS units, coalesce(sum(revenue), 0) AS revenue"
LINE_SUMS = f"count(*) AS n_lines, {MEASURE_SUMS}"
PANEL_KEY = "outlet_id, product_class, year, month"
ARRIVED_IN_TIME = "received_at < TIMESTAMPTZ '2024-01-15 00:00:00+00'"


def period_label(month_index: str) -> str:
    """Build a SQL expression that formats a month index as `YYMM`."""
    return f"printf('%02d%02d', ({month_index}) // 12, ({month_index}) % 12 + 1)"


def sales_query(lines: str) -> str:
    """Build a subquery for lines from period files, with year, month and normalized code."""
    return f"""(
    SELECT * REPLACE ({NORMALIZED_CODE} AS product_code),
        substr(file_name, 1, 2) AS year, try_cast(substr(file_name, 3, 2) AS INT) AS month
    FROM {lines} WHERE {IS_PERIOD_FILE})"""


def classified_catalog_query(catalog: str) -> str:
    """Build a subquery for in-scope catalog rows, with normalized code and product class."""
    return f"""(
    SELECT * REPLACE ({NORMALIZED_CODE} AS product_code),
        CASE WHEN type_code = 'X' THEN 'X' ELSE 'E' END AS product_class
    FROM {catalog} WHERE type_code IN ('E', 'G', 'X'))"""


def panel_query(
    sales: str, catalog: str, using: Sequence[str] = ("product_code",)
) -> str:
    """Build a subquery that joins sales to a classified catalog and aggregates by panel key."""
    return f"""(
    SELECT {PANEL_KEY}, {LINE_SUMS}
    FROM {sales} JOIN {catalog} USING ({", ".join(using)})
    WHERE contains(source, 'tx') AND outlet_id IS NOT NULL
    GROUP BY {PANEL_KEY})"""


def estimation_ctes(panel_sql: str) -> str:
    """Build the CTEs up to `estimates` from a query returning panel rows with a `span` column."""
    return f"""
spans AS ({panel_sql}),
measured AS (
    SELECT *, count(*) OVER series AS series_months,
        sum(units) OVER series AS units_total, sum(revenue) OVER series AS revenue_total,
        count(DISTINCT month) OVER (PARTITION BY span, outlet_id) AS outlet_months
    FROM spans WINDOW series AS (PARTITION BY span, outlet_id, product_class)),
indexed AS (
    SELECT *,
        CASE WHEN series_months = 12
            THEN 12 * units::DOUBLE / nullif(units_total::DOUBLE, 0) END AS units_index,
        CASE WHEN series_months = 12
            THEN 12 * revenue::DOUBLE / nullif(revenue_total::DOUBLE, 0) END AS revenue_index
    FROM measured),
paired AS (SELECT * FROM indexed WHERE units_index IS NOT NULL AND revenue_index IS NOT NULL),
medians AS (
    SELECT span, product_class, month, count(units_index) AS n_series,
        median(units_index) AS units_median, median(revenue_index) AS revenue_median
    FROM (SELECT DISTINCT span, product_class, month FROM spans)
    LEFT JOIN paired USING (span, product_class, month)
    GROUP BY span, product_class, month),
profile AS (
    SELECT span, product_class, month,
        12 * units_median / nullif(sum(units_median) OVER class, 0) AS units_index,
        12 * revenue_median / nullif(sum(revenue_median) OVER class, 0) AS revenue_index
    FROM medians WINDOW class AS (PARTITION BY span, product_class)),
summary AS (
    SELECT span, outlet_id, product_class, {MEASURE_SUMS},
        coalesce(sum(units_index), 0) AS units_weight,
        coalesce(sum(revenue_index), 0) AS revenue_weight,
        count(*) AS series_months, max(outlet_months) AS outlet_months
    FROM measured JOIN profile USING (span, product_class, month)
    GROUP BY span, outlet_id, product_class),
estimates AS (
    SELECT span, outlet_id, product_class,
        CASE WHEN outlet_months >= 10
            THEN 12 * units::DOUBLE / nullif(units_weight, 0) END AS units_estimate,
        CASE WHEN outlet_months >= 10
            THEN 12 * revenue::DOUBLE / nullif(revenue_weight, 0) END AS revenue_estimate,
        units_weight, revenue_weight, outlet_months,
        units AS units_observed, revenue AS revenue_observed
    FROM summary)"""


def outlet_group_ctes(sales: str) -> str:
    """Build the CTEs up to `grouped`, which maps each outlet to its smallest linked outlet ID."""
    return f"""
baskets AS (
    SELECT outlet_id, year, month,
        list_sort(list(DISTINCT struct_pack(product_code, units, revenue))) AS basket
    FROM {sales} WHERE product_code IS NOT NULL AND units IS NOT NULL AND revenue IS NOT NULL
    GROUP BY outlet_id, year, month HAVING len(basket) >= 5),
links AS (
    SELECT DISTINCT a.outlet_id AS one, b.outlet_id AS other
    FROM baskets a JOIN baskets b USING (year, month, basket)),
grouped AS (
    WITH RECURSIVE reach AS (
        SELECT DISTINCT outlet_id, outlet_id AS reached FROM {sales}
        UNION SELECT outlet_id, other FROM reach JOIN links ON reached = one)
    SELECT outlet_id, min(reached) AS group_id FROM reach GROUP BY outlet_id)"""


WITH_SALES = f"""
WITH sales AS {sales_query("outlet_lines")},
kept AS (SELECT * FROM sales WHERE contains(source, 'tx') AND outlet_id IS NOT NULL)"""

WITH_PANEL = f"""{WITH_SALES},
listed AS {classified_catalog_query("product_catalog")},
counted AS (SELECT * FROM kept JOIN listed USING (product_code)),
panel AS {panel_query("sales", "listed")}"""

WITH_ESTIMATES = f"""{WITH_PANEL},
{estimation_ctes("SELECT *, year AS span FROM panel WHERE year = '23'")}"""
