"""Queries that replay historical data through a streaming job and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from fullyear.analysis.variants import expected_months
from fullyear.plans import sql_fragments as sql
from fullyear.plans.inputs import CLOSED_YEAR, RUNNING_YEAR, Inputs, output_folder
from fullyear.streaming import arrivals, estimates
from fullyear.streaming.inbox import watch_inbox
from fullyear.streaming.replay import replay_files, replay_lines


def stream_inbox_to_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the stored panel as files arrive in a watched sales directory."""
    inputs = Inputs(spark, data_dir)
    catalog, output = inputs.newest_catalog(), output_folder(spark, output)
    archive = inputs.table("inbox_files")
    return replay_files(archive, lambda inbox: watch_inbox(inbox, catalog, output))


def stream_annual_estimates(
    spark: SparkSession,
    data_dir: str,
    year: str = CLOSED_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Refresh the published estimates after every micro-batch of lines."""
    inputs, output = Inputs(spark, data_dir), output_folder(spark, output)
    return replay_lines(
        inputs.lines(),
        lambda lines: estimates.running_estimates(
            lines, inputs.catalog(), year, output
        ),
    )


STREAM_ANNUAL_ESTIMATES_SQL = (
    f"{sql.WITH_ESTIMATES} SELECT * EXCLUDE (span) FROM estimates"
)


def stream_gate_crossings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Record when each outlet reached the coverage threshold required to estimate a year."""
    inputs, output = Inputs(spark, data_dir), output_folder(spark, output)
    return replay_lines(
        inputs.lines(),
        lambda lines: estimates.coverage_threshold_crossings(
            lines, inputs.catalog(), output
        ),
    )


STREAM_GATE_CROSSINGS_SQL = f"""{sql.WITH_PANEL}
SELECT outlet_id, year, min(received_at) AS qualified_at,
    count(*) OVER (PARTITION BY outlet_id, year) AS outlet_months
FROM counted GROUP BY outlet_id, year, month
QUALIFY row_number() OVER (PARTITION BY outlet_id, year ORDER BY min(received_at)) = 10"""


def stream_distinct_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate lines on arrival and return monthly totals per outlet."""
    history, output = Inputs(spark, data_dir).lines(), output_folder(spark, output)
    deduplicated = replay_lines(
        history, lambda lines: arrivals.deduplicate_lines(lines, output)
    )
    return arrivals.outlet_month_totals(deduplicated)


STREAM_DISTINCT_LINES_SQL = f"""{sql.WITH_SALES}
SELECT outlet_id, year, month, {sql.LINE_SUMS}
FROM (SELECT DISTINCT * EXCLUDE (file_name, received_at) FROM kept) GROUP BY ALL"""


def stream_arrival_lateness(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate total and late-arriving lines and revenue by period and arrival week."""
    history, output = Inputs(spark, data_dir).lines(), output_folder(spark, output)
    return replay_lines(history, lambda lines: arrivals.arrival_lateness(lines, output))


STREAM_ARRIVAL_LATENESS_SQL = f"""{sql.WITH_SALES},
timed AS (
    SELECT year, month, revenue, make_timestamp(epoch_us(received_at)) AS arrival,
        arrival >= make_date(2000 + try_cast(year AS INT), least(month, 12), 15) + INTERVAL 1 MONTH
            AS is_late
    FROM sales WHERE regexp_full_match(year, '[0-9][0-9]'))
SELECT to_timestamp(epoch(date_trunc('week', arrival))) AS week_start, year, month,
    count(*) AS n_lines, coalesce(sum(revenue), 0) AS revenue, count(*) FILTER (is_late) AS n_late,
    coalesce(sum(revenue) FILTER (is_late), 0) AS late_revenue
FROM timed GROUP BY ALL"""


def stream_reporting_spells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each outlet's deliveries to show when it stops reporting."""
    history, output = Inputs(spark, data_dir).lines(), output_folder(spark, output)
    return replay_lines(
        history, lambda lines: arrivals.reporting_sessions(lines, output)
    )


STREAM_REPORTING_SPELLS_SQL = f"""{sql.WITH_SALES},
pauses AS (
    SELECT *, epoch_us(received_at)
        - lag(epoch_us(received_at)) OVER (PARTITION BY outlet_id ORDER BY received_at) AS pause
    FROM kept),
numbered AS (
    SELECT *, count(*) FILTER (pause > 45 * 86400000000)
        OVER (PARTITION BY outlet_id ORDER BY received_at) AS spell
    FROM pauses)
SELECT outlet_id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS n_lines,
    coalesce(sum(revenue), 0) AS revenue
FROM numbered GROUP BY outlet_id, spell"""


def stream_month_alerts(
    spark: SparkSession,
    data_dir: str,
    year: str = RUNNING_YEAR,
    previous_year: str = CLOSED_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Flag current-year months that deviate sharply from what last year's estimate predicts."""
    inputs, output = Inputs(spark, data_dir), output_folder(spark, output)
    periods = range(1, inputs.settings.max_period + 1)
    expected = expected_months(inputs.estimation(previous_year), periods)
    return replay_lines(
        inputs.lines(),
        lambda lines: estimates.month_alerts(
            lines, inputs.catalog(), expected, year, output
        ),
    )


STREAM_MONTH_ALERTS_SQL = f"""{sql.WITH_ESTIMATES}
SELECT outlet_id, product_class, month, revenue,
    revenue_estimate * revenue_index / 12 AS revenue_expected,
    CASE WHEN revenue < revenue_expected / 2 THEN 'low'
        WHEN revenue > revenue_expected * 2 THEN 'high' END AS alert
FROM panel JOIN estimates USING (outlet_id, product_class) JOIN profile USING (product_class, month)
WHERE year = '24' AND revenue_expected > 0 AND alert IS NOT NULL"""
