"""Market reports and trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fullyear.analysis import market, nowcast, prices, trends
from fullyear.operators.profile import seasonal_profile
from fullyear.plans import sql_fragments as sql
from fullyear.plans.inputs import CLOSED_YEAR, PREVIOUS_YEAR, Inputs, output_folder
from fullyear.sources.published import PublishedTable
from fullyear.workspace import materialize


def market_totals(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Return market estimates per class and overall, with revenue suppressed for low coverage."""
    return market.market_totals(Inputs(spark, data_dir).estimation(year).estimates)


MARKET_TOTALS_SQL = f"""{sql.WITH_ESTIMATES}
SELECT coalesce(e.product_class, 'ALL') AS product_class, count(DISTINCT outlet_id) AS n_outlets,
    count(DISTINCT outlet_id) FILTER (outlet_months < 10) AS n_suppressed,
    coalesce(sum(units_observed), 0) AS units_observed,
    coalesce(sum(revenue_observed), 0) AS revenue_observed,
    coalesce(sum(revenue_observed) FILTER (outlet_months < 10), 0) AS revenue_suppressed,
    coalesce(sum(units_estimate), 0) AS units_estimate,
    coalesce(sum(revenue_estimate), 0) AS revenue_estimate
FROM estimates e GROUP BY ROLLUP (e.product_class)"""


def sales_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a cube of sales and outlet counts by class, year and month, with all subtotals."""
    cube = market.build_sales_cube(Inputs(spark, data_dir).panel())
    return PublishedTable(spark, f"{output_folder(spark, output)}/cube").publish(cube)


SALES_CUBE_SQL = f"""{sql.WITH_PANEL}
SELECT coalesce(c.product_class, 'ALL') AS product_class, coalesce(c.year, 'ALL') AS year,
    coalesce(c.month, 0) AS month, count(DISTINCT outlet_id) AS n_outlets, {sql.LINE_SUMS}
FROM counted c GROUP BY CUBE (c.product_class, c.year, c.month) HAVING count(*) > 0"""


def panel_by_month_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the panel to one column per period, so a series and its gaps appear in one row."""
    return market.pivot_panel_by_month(Inputs(spark, data_dir).panel())


PANEL_BY_MONTH_COLUMNS_SQL = f"""{sql.WITH_PANEL}
SELECT outlet_id, product_class, year, measure,
    {", ".join(f"sum(amount) FILTER (month = {m}) AS m{m:02}" for m in range(1, 15))}
FROM (SELECT *, 'units' AS measure, units AS amount FROM panel
    UNION ALL SELECT *, 'revenue', revenue FROM panel)
GROUP BY ALL"""


def outlet_ranking(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Rank outlets by estimated revenue per class, with deciles and cumulative market share."""
    return market.outlet_ranking(Inputs(spark, data_dir).estimation(year).estimates)


OUTLET_RANKING_SQL = f"""{sql.WITH_ESTIMATES}
SELECT outlet_id, product_class, revenue_estimate, rank() OVER best_first AS revenue_rank,
    (1 + 10 * (rank() OVER best_first - 1) // count(*) OVER class)::INT AS decile,
    sum(revenue_estimate) OVER best_first / nullif(sum(revenue_estimate) OVER class, 0)
        AS cumulative_share
FROM estimates WHERE revenue_estimate IS NOT NULL
WINDOW class AS (PARTITION BY product_class),
    best_first AS (PARTITION BY product_class ORDER BY round(revenue_estimate, 4) DESC)"""


def deseasonalized_panel(
    spark: SparkSession,
    data_dir: str,
    year: str = CLOSED_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Publish one year's profile and use the published copy to deseasonalize the full history."""
    panel = materialize(Inputs(spark, data_dir).panel())
    profile = seasonal_profile(panel.where(col("year") == year))
    published = PublishedTable(
        spark, f"{output_folder(spark, output)}/profile"
    ).publish(profile)
    return trends.deseasonalize(panel, published)


DESEASONALIZED_PANEL_SQL = f"""{sql.WITH_ESTIMATES}
SELECT {sql.PANEL_KEY}, units, revenue, units::DOUBLE / nullif(units_index, 0) AS units_adjusted,
    revenue::DOUBLE / nullif(revenue_index, 0) AS revenue_adjusted
FROM panel LEFT JOIN profile USING (product_class, month)"""


def series_trends(
    spark: SparkSession, data_dir: str, year: str = CLOSED_YEAR
) -> DataFrame:
    """Fit a revenue trend per series after deseasonalizing with the given year's profile."""
    return trends.series_trends(deseasonalized_panel(spark, data_dir, year))


SERIES_TRENDS_SQL = f"""
SELECT outlet_id, product_class, count(*) AS n_months, avg(revenue_adjusted) AS mean_revenue,
    regr_slope(revenue_adjusted, {sql.RUNNING_MONTH}) AS monthly_slope
FROM ({DESEASONALIZED_PANEL_SQL}) WHERE {sql.IS_CALENDAR_MONTH} AND revenue_adjusted IS NOT NULL
GROUP BY ALL HAVING count(*) >= 12"""


def like_for_like_growth(
    spark: SparkSession,
    data_dir: str,
    year: str = CLOSED_YEAR,
    previous_year: str = PREVIOUS_YEAR,
) -> DataFrame:
    """Compute series growth on months reported in both years, so gaps don't count as declines."""
    panel = Inputs(spark, data_dir).panel(previous_year, year)
    return trends.like_for_like_growth(panel, previous_year, year)


LIKE_FOR_LIKE_GROWTH_SQL = f"""{sql.WITH_PANEL}
SELECT outlet_id, product_class, count(*) AS n_months,
    sum(b.units) AS units_before, sum(a.units) AS units_after,
    sum(b.revenue) AS revenue_before, sum(a.revenue) AS revenue_after,
    CASE WHEN units_before > 0 THEN units_after::DOUBLE / units_before END AS units_ratio,
    CASE WHEN revenue_before > 0 THEN revenue_after::DOUBLE / revenue_before END AS revenue_ratio
FROM panel b JOIN panel a USING (outlet_id, product_class, month)
WHERE b.year = '22' AND a.year = '23' AND month <= 12 GROUP BY outlet_id, product_class"""


def common_sample_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked revenue index per class that controls for outlet turnover."""
    return trends.common_sample_trend(Inputs(spark, data_dir).panel())


COMMON_SAMPLE_TREND_SQL = f"""{sql.WITH_PANEL},
dated AS (SELECT *, {sql.RUNNING_MONTH} AS t FROM panel WHERE {sql.IS_CALENDAR_MONTH}),
links AS (
    SELECT product_class, t, count(earlier) AS n_outlets, sum(earlier)::DOUBLE AS denominator,
        (sum(revenue) FILTER (earlier IS NOT NULL))::DOUBLE AS numerator,
        CASE WHEN numerator > 0 AND denominator > 0 THEN numerator / denominator END AS link_ratio
    FROM dated
    LEFT JOIN (SELECT outlet_id, product_class, t + 1 AS t, revenue AS earlier FROM dated)
        USING (outlet_id, product_class, t)
    GROUP BY product_class, t)
SELECT product_class, {sql.period_label("t")} AS period, n_outlets, link_ratio,
    100 * product(coalesce(link_ratio, 1)) OVER (PARTITION BY product_class ORDER BY t)
        AS chain_index
FROM links"""


def profile_drift(
    spark: SparkSession,
    data_dir: str,
    year: str = CLOSED_YEAR,
    previous_year: str = PREVIOUS_YEAR,
) -> DataFrame:
    """Compare two years' seasonal profiles to show whether the older one is still usable."""
    panel = Inputs(spark, data_dir).panel(previous_year, year)
    return trends.profile_drift(panel, previous_year, year)


PROFILE_DRIFT_SQL = f"""{sql.WITH_PANEL},
{sql.estimation_ctes("SELECT *, year AS span FROM panel")}
SELECT product_class, month, b.units_index AS units_before, a.units_index AS units_after,
    b.revenue_index AS revenue_before, a.revenue_index AS revenue_after,
    a.units_index / nullif(b.units_index, 0) AS units_ratio,
    a.revenue_index / nullif(b.revenue_index, 0) AS revenue_ratio
FROM (SELECT * FROM profile WHERE span = '22') b
FULL JOIN (SELECT * FROM profile WHERE span = '23') a USING (product_class, month)"""


def late_sales_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's final revenue, accounting for late-arriving files."""
    return nowcast.late_sales_nowcast(Inputs(spark, data_dir).counted_lines())


LATE_SALES_NOWCAST_SQL = f"""{sql.WITH_PANEL},
dated AS (
    SELECT product_class, coalesce(revenue, 0) AS revenue, {sql.RUNNING_MONTH} AS sold,
        date_diff('month', DATE '2000-01-01', make_timestamp(epoch_us(received_at))) AS arrived
    FROM counted WHERE {sql.IS_CALENDAR_MONTH}),
timed AS (
    SELECT *, greatest(arrived - sold, 1) AS delay, greatest(max(arrived) OVER () - sold, 1) AS age
    FROM dated),
growth AS (
    SELECT product_class, step, sum(revenue) FILTER (delay < step) AS earlier,
        sum(revenue) FILTER (delay <= step) AS later
    FROM (SELECT *, unnest(range(2, age + 1)) AS step FROM timed) GROUP BY ALL),
periods AS (
    SELECT product_class, sold, age, sum(revenue) AS revenue_received FROM timed GROUP BY ALL)
SELECT p.product_class, {sql.period_label("sold")} AS period, age, revenue_received,
    coalesce(product(later::DOUBLE / earlier::DOUBLE), 1) AS completion_factor,
    revenue_received * completion_factor AS revenue_expected
FROM periods p LEFT JOIN growth g
    ON g.product_class = p.product_class AND step > age AND earlier > 0 AND later > 0
GROUP BY p.product_class, sold, age, revenue_received"""


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index per class from matched outlet-product pairs."""
    return prices.matched_price_index(Inputs(spark, data_dir).counted_lines())


MATCHED_PRICE_INDEX_SQL = f"""{sql.WITH_PANEL},
items AS (
    SELECT product_class, outlet_id, product_code, {sql.RUNNING_MONTH} AS sold, {sql.MEASURE_SUMS}
    FROM counted WHERE {sql.IS_CALENDAR_MONTH} GROUP BY ALL),
priced AS (
    SELECT *, revenue::DOUBLE / units::DOUBLE AS price FROM items WHERE least(units, revenue) > 0),
changes AS (
    SELECT product_class, a.sold AS s, b.sold AS t, ln(b.price / a.price) AS change,
        (a.revenue / sum(a.revenue) OVER pair + b.revenue / sum(b.revenue) OVER pair) / 2 AS weight
    FROM priced a JOIN priced b USING (product_class, outlet_id, product_code)
    WINDOW pair AS (PARTITION BY product_class, a.sold, b.sold)),
links AS (SELECT product_class, s, t, sum(weight * change) AS change FROM changes GROUP BY ALL),
levels AS (
    SELECT product_class, b.t AS sold, 100 * exp(avg(a.change + b.change)) AS price_index
    FROM (FROM links QUALIFY s = min(s) OVER (PARTITION BY product_class)) a
    JOIN links b USING (product_class) WHERE a.t = b.s GROUP BY ALL),
months AS (
    SELECT product_class, sold, count(*) AS n_items, sum(revenue) AS revenue
    FROM priced GROUP BY ALL)
SELECT product_class, {sql.period_label("sold")} AS period, n_items, revenue, price_index,
    100 * revenue::DOUBLE / price_index AS revenue_real
FROM months LEFT JOIN levels USING (product_class, sold)"""
