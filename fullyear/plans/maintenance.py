"""Table maintenance queries: each writes an initial state and applies an update to it."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fullyear.jobs import publishing
from fullyear.jobs.catalog_store import CatalogStore
from fullyear.jobs.panel_store import PanelStore, merge_report
from fullyear.operators.estimates import estimate
from fullyear.operators.lines import period_sales
from fullyear.operators.panel import consolidate_panel, monthly_sales
from fullyear.plans import sql_fragments as sql
from fullyear.plans.inputs import CLOSED_YEAR, FIRST_PUBLICATION, Inputs, output_folder
from fullyear.schemas import PANEL_KEY, PANEL_VALUES
from fullyear.workspace import materialize


def backfill_yearly_estimates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: Sequence[str] = (),
) -> DataFrame:
    """Backfill profiles and estimates for all years, or reprocess only the given years."""
    panel = Inputs(spark, data_dir).panel(*years)
    return publishing.backfill_years(panel, output_folder(spark, output), years=years)


BACKFILL_YEARLY_ESTIMATES_SQL = f"""{sql.WITH_PANEL},
{sql.estimation_ctes("SELECT *, year AS span FROM panel")}
SELECT span AS year, * EXCLUDE (span) FROM estimates"""


def publish_checked_estimates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish years sequentially to one path, keeping the last valid result if a check fails."""
    path = f"{output_folder(spark, output)}/estimates"
    return publishing.publish_years_sequentially(Inputs(spark, data_dir).panel(), path)


PUBLISH_CHECKED_ESTIMATES_SQL = f"""{sql.WITH_PANEL},
{sql.estimation_ctes("SELECT *, year AS span FROM panel")},
runs AS (
    SELECT span AS year, count(*) AS n_series, sum(revenue_observed) AS observed,
        sum(revenue_estimate) AS estimated, count(DISTINCT product_class)
            = count(DISTINCT product_class) FILTER (revenue_estimate IS NOT NULL) AS accepted
    FROM estimates GROUP BY span),
history AS (SELECT *, max(year) FILTER (accepted) OVER (ORDER BY year) AS shown FROM runs)
SELECT h.year, h.accepted, h.n_series, h.shown AS published_year,
    coalesce(r.n_series, 0) AS n_published, coalesce(r.observed, 0) AS revenue_observed,
    coalesce(r.estimated, 0) AS revenue_estimate
FROM history h LEFT JOIN runs r ON r.year = h.shown"""


def merge_late_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = FIRST_PUBLICATION,
) -> DataFrame:
    """Write the panel as of the cutoff, then merge the late-arriving lines into it."""
    inputs = Inputs(spark, data_dir)
    is_on_time = col("received_at") < cutoff
    store = PanelStore(spark, output_folder(spark, output))
    store.load(inputs.sales().where(is_on_time), inputs.catalog())
    changes = store.merge(inputs.sales().where(~is_on_time), inputs.catalog())
    return merge_report(store.panel.read(), changes)


MERGE_LATE_FILES_SQL = f"""{sql.WITH_PANEL}
SELECT {sql.PANEL_KEY}, {sql.LINE_SUMS},
    count(*) FILTER (NOT {sql.ARRIVED_IN_TIME}) AS added_lines,
    CASE added_lines WHEN 0 THEN 'keep' WHEN count(*) THEN 'insert' ELSE 'update' END AS outcome
FROM counted GROUP BY {sql.PANEL_KEY}"""


def replace_resent_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the panel, apply the corrected files, and return the changed rows."""
    inputs = Inputs(spark, data_dir)
    store = PanelStore(spark, output_folder(spark, output))
    store.load(inputs.sales(), inputs.catalog())
    changes = store.replace_resent(
        period_sales(inputs.table("resent_lines")), inputs.catalog()
    )
    return changes.select(*PANEL_KEY, "outcome", *PANEL_VALUES)


REPLACE_RESENT_FILES_SQL = f"""{sql.WITH_PANEL},
newest AS (
    SELECT * FROM resent_lines resent
    WHERE NOT EXISTS (
        SELECT 1 FROM (SELECT DISTINCT file_name, received_at FROM outlet_lines) sent
        WHERE sent.file_name = resent.file_name AND sent.received_at >= resent.received_at)
    QUALIFY received_at = max(received_at) OVER (PARTITION BY file_name)),
replaced AS (
    SELECT * FROM outlet_lines ANTI JOIN newest USING (file_name) UNION ALL SELECT * FROM newest),
corrected AS {sql.panel_query(sql.sales_query("replaced"), "listed")}
SELECT {sql.PANEL_KEY},
    CASE WHEN p.n_lines IS NULL THEN 'insert' WHEN c.n_lines IS NULL THEN 'delete'
        ELSE 'update' END AS outcome,
    c.n_lines, c.units, c.revenue
FROM panel p FULL JOIN corrected c USING ({sql.PANEL_KEY})
WHERE (p.n_lines, p.units, p.revenue) IS DISTINCT FROM (c.n_lines, c.units, c.revenue)"""


def revise_estimates(
    spark: SparkSession,
    data_dir: str,
    year: str = CLOSED_YEAR,
    output: str | None = None,
    cutoff: datetime = FIRST_PUBLICATION,
) -> DataFrame:
    """Publish estimates as of the cutoff, then upsert and report revisions from late data."""
    classified_lines = Inputs(spark, data_dir).counted_lines(year)
    flagged = classified_lines.withColumn("in_time", col("received_at") < cutoff)
    partial_sums = materialize(monthly_sales(flagged, by=["in_time"]))
    path = f"{output_folder(spark, output)}/estimates"
    publishing.write_estimates(estimate(partial_sums.where("in_time")).estimates, path)
    return publishing.upsert_estimates(
        estimate(consolidate_panel(partial_sums)).estimates, path
    )


REVISE_ESTIMATES_SQL = f"""{sql.WITH_PANEL},
early_sales AS (SELECT * FROM sales WHERE {sql.ARRIVED_IN_TIME}),
early AS {sql.panel_query("early_sales", "listed")},
states AS (SELECT *, 'old' AS span FROM early UNION ALL SELECT *, 'new' FROM panel),
{sql.estimation_ctes("SELECT * FROM states WHERE year = '23'")}
SELECT outlet_id, product_class,
    CASE WHEN o.span IS NULL THEN 'new'
        WHEN n.outlet_months < 10 THEN 'suppressed'
        WHEN o.outlet_months < 10 THEN 'released'
        WHEN o.units_observed <> n.units_observed OR o.revenue_observed <> n.revenue_observed
            THEN 'restated'
        ELSE 'same_sales' END AS revision,
    n.outlet_months, o.units_estimate AS old_units_estimate,
    o.revenue_estimate AS old_revenue_estimate, n.units_estimate, n.revenue_estimate
FROM (SELECT * FROM estimates WHERE span = 'new') n
LEFT JOIN (SELECT * FROM estimates WHERE span = 'old') o USING (outlet_id, product_class)"""


def merge_catalog_release(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the working catalog, merge the latest release into it, and log the changes."""
    inputs = Inputs(spark, data_dir)
    store = CatalogStore(spark, output_folder(spark, output))
    store.load(inputs.catalog())
    return store.merge_release(inputs.newest_catalog())


def reclassify_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the panel, reclassify it with the latest catalog release, and return changed rows."""
    inputs = Inputs(spark, data_dir)
    store = PanelStore(spark, output_folder(spark, output))
    store.load(inputs.sales(), inputs.catalog())
    return store.reclassify(inputs.sales(), inputs.newest_catalog()).drop("outcome")
