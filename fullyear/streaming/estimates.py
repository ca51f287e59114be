"""Streaming jobs that derive estimates, coverage threshold crossings and alerts from sales."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, get, size, sort_array, when

from fullyear.jobs.publishing import write_estimates
from fullyear.operators.estimates import estimate
from fullyear.operators.lines import counted_lines, period_sales
from fullyear.operators.panel import build_panel
from fullyear.schemas import PANEL_KEY, PANEL_SCHEMA, PERIOD, SERIES_KEY, TOTAL_TYPE
from fullyear.settings import DEFAULTS, Settings
from fullyear.sources.published import PublishedTable
from fullyear.sources.tables import StoredTable
from fullyear.streaming.job import StreamJob
from fullyear.workspace import materialize

_CROSSINGS_SCHEMA = (
    "outlet_id bigint, year string, qualified_at timestamp, outlet_months bigint"
)
_ALERTS_SCHEMA = (
    "outlet_id bigint, product_class string, month int, "
    f"revenue {TOTAL_TYPE}, revenue_expected double, alert string"
)


def running_estimates(
    lines: DataFrame,
    catalog: DataFrame,
    year: str,
    output: str,
    settings: Settings = DEFAULTS,
) -> StreamJob:
    """Update a year's `panel` and publish its `profile` and `estimates` after each batch.

    A single late line can change the profile and therefore every estimate, so both are recomputed
    from the stored panel. Previously processed lines are never reread.
    """
    spark = lines.sparkSession
    panel = StoredTable(spark, f"{output}/panel", PERIOD, PANEL_SCHEMA)
    estimates = PublishedTable(spark, f"{output}/estimates")

    def process_batch(batch: DataFrame) -> None:
        panel.upsert(batch, PANEL_KEY)
        result = estimate(panel.read(), settings)
        PublishedTable(spark, f"{output}/profile").publish(result.profile)
        write_estimates(result.estimates, estimates.path)

    updates = build_panel(period_sales(lines, settings, [year]), catalog, settings)
    return StreamJob(updates, "update", process_batch, estimates.read, output)


def coverage_threshold_crossings(
    lines: DataFrame, catalog: DataFrame, output: str, settings: Settings = DEFAULTS
) -> StreamJob:
    """Record in `crossings` when each outlet reached `min_months` reported months in a year.

    State holds the earliest arrival time for each month, so an out-of-order line can still move
    `qualified_at` earlier.
    """
    first_arrivals = [
        F.min(when(col("month") == month, col("received_at")))
        for month in range(1, settings.max_period + 1)
    ]
    updates = (
        counted_lines(period_sales(lines, settings), catalog, settings)
        .groupBy("outlet_id", "year")
        .agg(sort_array(array_compact(array(*first_arrivals))).alias("arrivals"))
        .select(
            "outlet_id",
            "year",
            get("arrivals", settings.min_months - 1).alias("qualified_at"),
            size("arrivals").cast("bigint").alias("outlet_months"),
        )
        .where(col("outlet_months") >= settings.min_months)
    )
    table = StoredTable(
        lines.sparkSession, f"{output}/crossings", ["year"], _CROSSINGS_SCHEMA
    )
    process_batch = partial(table.upsert, key=["outlet_id", "year"])
    return StreamJob(updates, "update", process_batch, table.read, output)


def month_alerts(
    lines: DataFrame,
    catalog: DataFrame,
    expected: DataFrame,
    year: str,
    output: str,
    settings: Settings = DEFAULTS,
    factor: float = 2.0,
) -> StreamJob:
    """Maintain an `alerts` table of monthly revenue anomalies for `year`.

    `expected` provides a static `revenue_expected` per series and month. Revenue is flagged 'low'
    or 'high' when it differs from that baseline by a ratio greater than `factor`. An alert is
    cleared when later lines resolve it.
    """
    key = [*SERIES_KEY, "month"]
    table = StoredTable(
        lines.sparkSession, f"{output}/alerts", ["month"], _ALERTS_SCHEMA
    )
    baseline = col("revenue_expected")
    expected = materialize(expected.where(baseline > 0).select(*key, baseline))
    revenue = col("revenue").cast("double")
    lower_bound = baseline / factor
    upper_bound = baseline * factor
    alert = when(revenue < lower_bound, "low").when(revenue > upper_bound, "high")

    def process_batch(batch: DataFrame) -> None:
        batch = materialize(batch.select(*key, "revenue"))
        if months := table.partitions_of(batch):
            alerts = (
                batch.join(expected, key)
                .withColumn("alert", alert)
                .dropna(subset=["alert"])
            )
            unchanged = table.read(months).join(batch, key, "anti")
            table.replace_partitions(unchanged.unionByName(alerts), months)

    updates = build_panel(period_sales(lines, settings, [year]), catalog, settings)
    return StreamJob(updates, "update", process_batch, table.read, output)
