"""Reporting tables: market totals, subtotals, the wide panel and the outlet ranking."""

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    floor,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    when,
)

from fullyear.functions.arithmetic import ratio, sum_or_zero, total
from fullyear.operators.estimates import ESTIMATES, OBSERVED
from fullyear.operators.joins import join_lookup
from fullyear.operators.ordering import running_totals
from fullyear.operators.panel import panel_sums
from fullyear.schemas import MEASURES, PANEL_VALUES, SERIES_KEY
from fullyear.settings import DEFAULTS, Settings
from fullyear.workspace import materialize, get_materialized_size

ALL = "ALL"
_PANEL_ROWS_PER_TASK = 100_000


def market_totals(estimates: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return totals per class and for 'ALL', with outlets and revenue suppressed by `min_months`."""
    is_suppressed = col("outlet_months") < settings.min_months
    aggregates = [
        count_distinct("outlet_id").alias("n_outlets"),
        count_distinct(when(is_suppressed, col("outlet_id"))).alias("n_suppressed"),
        *(total(name).alias(name) for name in OBSERVED),
        total(when(is_suppressed, col("revenue_observed"))).alias("revenue_suppressed"),
        *(sum_or_zero(name).alias(name) for name in ESTIMATES),
    ]
    estimates = materialize(estimates)
    grand_total = estimates.agg(lit(ALL).alias("product_class"), *aggregates)
    return estimates.groupBy("product_class").agg(*aggregates).unionByName(grand_total)


def build_sales_cube(panel: DataFrame) -> DataFrame:
    """Cube sales and distinct outlets by class, year and month; subtotals show 'ALL' or month 0.

    The panel is repartitioned by outlet, with the partition count scaled to its size. No outlet
    spans partitions, so distinct counts are additive and only aggregated cells are shuffled again.
    """
    subtotal_labels = {"product_class": ALL, "year": ALL, "month": 0}
    grouping_sets = product(
        *((col(name), lit(None).alias(name)) for name in subtotal_labels)
    )
    cell_keys = [
        struct(lit(grouping_id).alias("subset"), *key)
        for grouping_id, key in enumerate(grouping_sets)
    ]
    panel, spark = materialize(panel), panel.sparkSession
    n_partitions = math.ceil(get_materialized_size(panel).n_rows / _PANEL_ROWS_PER_TASK)
    return (
        panel.repartition(
            max(n_partitions, spark.sparkContext.defaultParallelism), "outlet_id"
        )
        .select("outlet_id", *PANEL_VALUES, inline(array(*cell_keys)))
        .groupBy("outlet_id", "subset", *subtotal_labels)
        .agg(*panel_sums())
        .groupBy("subset", *subtotal_labels)
        .agg(count("outlet_id").alias("n_outlets"), *panel_sums())
        .drop("subset")
        .fillna(subtotal_labels)
    )


def pivot_panel_by_month(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Pivot to one row per series, year and measure, with a column per period (null if missing)."""
    measures_by_month = map_from_entries(
        collect_list(struct("month", struct(*MEASURES)))
    )
    measure_rows = [
        struct(
            lit(measure).alias("measure"),
            *(
                col("months")[month][measure].alias(f"m{month:02}")
                for month in range(1, settings.max_period + 1)
            ),
        )
        for measure in MEASURES
    ]
    yearly_series = panel.groupBy(*SERIES_KEY, "year").agg(
        measures_by_month.alias("months")
    )
    return yearly_series.select(*SERIES_KEY, "year", inline(array(*measure_rows)))


def outlet_ranking(estimates: DataFrame) -> DataFrame:
    """Compute each estimated outlet's rank, decile and cumulative market share within its class.

    Estimates that are equal when rounded to four decimals are tied. Ties are aggregated first and
    the ranking is distributed, so neither a class nor a large tie is processed by a single task.
    """
    estimated = materialize(
        estimates.where(isnotnull("revenue_estimate")).select(
            *SERIES_KEY,
            "revenue_estimate",
            F.round("revenue_estimate", 4).alias("level"),
        )
    )
    tie_key = ["product_class", "level"]
    tie_groups = estimated.groupBy(*tie_key).agg(
        count("*").alias("n"), F.sum("revenue_estimate").alias("revenue")
    )
    n_greater = col("n_running") - col("n")
    ranks = running_totals(
        tie_groups, ["product_class"], [desc("level")], ["n", "revenue"]
    ).select(
        *tie_key,
        (n_greater + 1).alias("revenue_rank"),
        (floor(10 * n_greater / col("n_overall")) + 1).cast("int").alias("decile"),
        ratio("revenue_running", "revenue_overall").alias("cumulative_share"),
    )
    return join_lookup(estimated, ranks, tie_key).select(
        *SERIES_KEY, "revenue_estimate", "revenue_rank", "decile", "cumulative_share"
    )
