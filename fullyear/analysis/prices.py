"""Matched-item price indices, comparing the same products in the same outlets."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    struct,
    when,
)

from fullyear.functions.arithmetic import ratio, sum_or_zero, total
from fullyear.functions.periods import period_label
from fullyear.operators.panel import line_sums, filter_calendar_months
from fullyear.schemas import MEASURES, SERIES_KEY
from fullyear.workspace import materialize

_ITEM_KEY = (*SERIES_KEY, "product_code")
_LINES_PER_TASK = 100_000
# Hot-key threshold: more lines per item need no extra memory, but would cause a straggler task.
_HOT_ITEM_LINES = 10 * _LINES_PER_TASK
_SAMPLE_FRACTION = 0.001


def matched_price_index(classified_lines: DataFrame) -> DataFrame:
    """Compute each class's monthly price index (first month = 100) and revenue at base prices.

    An *item* is a product in an outlet, priced in a month if its units and revenue exceed 0. Two
    months are compared by the Törnqvist index of the items priced in both. To avoid chain drift, a
    month's index is the geometric mean over all paths from the base month through one link month
    (GEKS). It is null if no such path exists.
    """
    links = materialize(_compute_price_links(classified_lines))
    is_same_month = col("start") == col("end")
    reversed_columns = {
        "start": col("end"),
        "end": col("start"),
        "log_ratio": -col("log_ratio"),
    }
    bidirectional_links = links.union(
        links.where(~is_same_month).withColumns(reversed_columns)
    )

    base_month = F.min("start").over(Window.partitionBy("product_class"))
    base_links = (
        links.withColumn("is_first", col("start") == base_month)
        .where("is_first")
        .select(
            "product_class",
            col("end").alias("start"),
            col("log_ratio").alias("first_leg"),
        )
    )
    price_indices = (
        bidirectional_links.join(base_links, ["product_class", "start"])
        .groupBy("product_class", "end")
        .agg((100 * exp(avg(col("first_leg") + col("log_ratio")))).alias("price_index"))
    )
    months = links.where(is_same_month).join(
        price_indices, ["product_class", "end"], "left"
    )
    return months.select(
        "product_class",
        period_label("end").alias("period"),
        "n_items",
        "revenue",
        "price_index",
        ratio("revenue", "price_index", 100).alias("revenue_real"),
    )


def _compute_price_links(classified_lines: DataFrame) -> DataFrame:
    """Compute the matched item count and `log_ratio` per class and month pair `start <= end`.

    An item has at most one price per month, so a window over its price history holds one short
    list at a time, whereas a groupBy would buffer the lists of all items. Month pairs are aggregated
    map-side, so only one row per month pair and task is shuffled. `revenue` is the month's revenue
    where `start == end`, and 0 for all other pairs.
    """
    log_price = log(ratio("revenue", "units")).alias("log_price")
    price = struct(
        "running_month", col("revenue").cast("double").alias("weight"), "log_price"
    )
    item_window = Window.partitionBy(*_ITEM_KEY).orderBy("running_month")
    cumulative_window = item_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    pairs = (
        _partition_by_item(filter_calendar_months(classified_lines))
        .groupBy(*_ITEM_KEY, "running_month")
        .agg(*line_sums(col("n_listings")))
        .where((col("units") > 0) & (col("revenue") > 0))
        .select(*_ITEM_KEY, "running_month", "revenue", log_price)
        .withColumn("prices", collect_list(price).over(cumulative_window))
        .select("product_class", "revenue", price.alias("new"), "prices")
        .select("product_class", "revenue", "new", explode("prices").alias("old"))
    )
    is_same_month = col("old.running_month") == col("new.running_month")
    log_change = col("new.log_price") - col("old.log_price")
    weights = [col(f"{side}.weight") for side in ("old", "new")]
    return pairs.groupBy(
        "product_class",
        col("old.running_month").alias("start"),
        col("new.running_month").alias("end"),
    ).agg(
        count("*").alias("n_items"),
        total(when(is_same_month, col("revenue"))).alias("revenue"),
        (
            sum(F.sum(weight * log_change) / F.sum(weight) for weight in weights) / 2
        ).alias("log_ratio"),
    )


def _partition_by_item(calendar_lines: DataFrame) -> DataFrame:
    """Repartition by item key, scaling the partition count to the number of lines.

    Most items have only a line or two per month, so map-side aggregation would make each scan task
    buffer nearly all its input. Only hot keys are pre-aggregated. A sample is used to detect them
    and to estimate the total line count; it does not affect the result.
    """
    lines = calendar_lines.select(*_ITEM_KEY, "running_month", "n_listings", *MEASURES)
    sample = lines.select(*_ITEM_KEY).sample(_SAMPLE_FRACTION, seed=0)
    item_counts = materialize(
        sample.groupBy(*_ITEM_KEY).agg((count("*") / _SAMPLE_FRACTION).alias("n"))
    )
    is_hot = col("n") > _HOT_ITEM_LINES
    n_lines, n_hot_keys = item_counts.agg(sum_or_zero("n"), count_if(is_hot)).first()
    if n_hot_keys:
        hot_keys = broadcast(item_counts.where(is_hot))
        preaggregated = (
            lines.join(hot_keys, list(_ITEM_KEY), "semi")
            .groupBy(*_ITEM_KEY, "running_month")
            .agg(*line_sums(col("n_listings")))
            .select(*_ITEM_KEY, "running_month", lit(1).alias("n_listings"), *MEASURES)
        )
        lines = lines.join(hot_keys, list(_ITEM_KEY), "anti").unionByName(preaggregated)
    n_cores = lines.sparkSession.sparkContext.defaultParallelism
    return lines.repartition(
        max(math.ceil(n_lines / _LINES_PER_TASK), n_cores), *_ITEM_KEY
    )
