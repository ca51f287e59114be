"""Running totals and exact quantiles for groups that are too large for one task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    get,
    isnotnull,
    lit,
    percentile,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from fullyear.functions.arithmetic import zero_if_null, sum_or_zero
from fullyear.operators.joins import join_lookup
from fullyear.session import GROUP_ROWS
from fullyear.workspace import materialize

MEDIAN = 0.5

Quantiles = Mapping[str, tuple[str, float]]

SKETCH_ACCURACY = 1000
_MIN_SKETCH_ACCURACY = 100


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add `<column>_running` (inclusive cumulative sum) and `<column>_overall` (total) per group.

    A window over `keys` would sort each group in a single task. Instead, rows are range
    partitioned, summed within each partition, and offset by the group's subtotals from preceding
    partitions. `order_by` must be unique within a group, so aggregate ties first.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    ).withColumn("_group", struct(*keys))

    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only a partition's first and last groups can cross a boundary: at most two rows per partition.
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            "_group",
            "_range",
            count("*").over(group_window).alias("_n_ranges"),
            struct(*(F.sum(c).over(preceding_window).alias(c) for c in columns)).alias(
                "_before"
            ),
            struct(*(F.sum(c).over(group_window).alias(c) for c in columns)).alias(
                "_overall"
            ),
        )
        .where(col("_n_ranges") > 1)
    )

    partition_window = Window.partitionBy("_range", *keys).orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return partitioned.join(broadcast(offsets), ["_group", "_range"], "left").select(
        *df.columns,
        *(
            (zero_if_null(f"_before.{c}") + F.sum(c).over(running_window)).alias(
                f"{c}_running"
            )
            for c in columns
        ),
        *(
            coalesce(f"_overall.{c}", F.sum(c).over(total_window)).alias(f"{c}_overall")
            for c in columns
        ),
    )


def max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group, or 0 if the input is empty."""
    largest = df.groupBy(*keys).count().select("count").orderBy(desc("count")).first()
    return largest[0] if largest else 0


def sketch_accuracy(values_per_task: float) -> int:
    """Choose an `accuracy` for `exact_quantiles` from the number of values per group and task.

    Each task shuffles one sketch per group, then the values near the quantile. Higher accuracy
    means larger sketches but fewer values. The two costs balance at a small multiple of the
    square root of `values_per_task`.
    """
    return min(
        max(round(4 * math.sqrt(values_per_task)), _MIN_SKETCH_ACCURACY),
        SKETCH_ACCURACY,
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Quantiles,
    max_group_rows: int | None = None,
    times: str | None = None,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return one row per group with exact, linearly interpolated quantiles, ignoring nulls.

    Each group is sorted in a single task only if no group exceeds `spark.fullyear.groupRows`.
    Otherwise, values are ranked across tasks.

    Args:
        df: Input data. Should be cheap to count, since group sizes are checked first.
        keys: Grouping columns.
        quantiles: Mapping of output column to (input column, probability).
        max_group_rows: Known upper bound on group size. A low enough bound skips the size check.
        times: Integer column of frequency weights. Each row counts once if omitted.
        accuracy: Accuracy of the sketch used to narrow down large groups. Affects only performance.

    Returns:
        `keys`, `n_values` (non-null count of the first input column) and the quantiles.
    """
    limit = GROUP_ROWS.of(df.sparkSession)
    if max_group_rows is None or max_group_rows > limit:
        max_group_rows = max_group_size(df, keys)
    if max_group_rows > limit:
        return _ranked_quantiles(df, keys, quantiles, times, accuracy)
    if times:
        return _weighted_quantiles(df, keys, quantiles, times)

    # For high-cardinality values, a sorted array is twice as fast as `percentile`'s hash map.
    columns = list(dict.fromkeys(column for column, _ in quantiles.values()))
    sorted_arrays = [
        sort_array(collect_list(col(c).cast("double"))).alias(c) for c in columns
    ]

    def compute_quantile(column: str, probability: float) -> Column:
        position = (size(column) - 1) * probability
        lower, upper = (
            get(column, round_fn(position).cast("int")) for round_fn in (floor, ceil)
        )
        return _interpolate(lower, upper, position - floor(position))

    quantile_exprs = [
        compute_quantile(*spec).alias(name) for name, spec in quantiles.items()
    ]
    n_values = size(columns[0]).cast("bigint").alias("n_values")
    return (
        df.groupBy(*keys).agg(*sorted_arrays).select(*keys, n_values, *quantile_exprs)
    )


def _weighted_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Quantiles, times: str
) -> DataFrame:
    first_column, _ = next(iter(quantiles.values()))
    return df.groupBy(*keys).agg(
        sum_or_zero(when(isnotnull(first_column), col(times))).alias("n_values"),
        *(
            percentile(*spec, col(times)).alias(name)
            for name, spec in quantiles.items()
        ),
    )


def _interpolate(lower: Column, upper: Column, fraction: Column) -> Column:
    return when(lower == upper, lower).otherwise(
        (1 - fraction) * lower + fraction * upper
    )


def _ranked_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Quantiles,
    times: str | None,
    accuracy: int,
) -> DataFrame:
    """Compute quantiles from distributed cumulative counts of the distinct values."""
    values = df.select(
        *keys,
        (col(times) if times else lit(1)).alias("_n"),
        *(
            col(column).cast("double").alias(name)
            for name, (column, _) in quantiles.items()
        ),
    )
    if not times:
        values = _collapse_far_values(materialize(values), keys, quantiles, accuracy)
    value_counts = (
        values.select(
            *keys, "_n", posexplode(array(*quantiles)).alias("_target", "_value")
        )
        .groupBy(*keys, "_target", "_value")
        .agg(sum_or_zero(when(isnotnull("_value"), col("_n"))).alias("_n"))
    )
    ranked = running_totals(value_counts, [*keys, "_target"], ["_value"], ["_n"])

    def compute_quantile(target_index: int, probability: float) -> Column:
        is_target = col("_target") == target_index
        position = (col("_n_overall") - 1) * probability

        def get_value_at(rank: Column) -> Column:
            contains_rank = rank.between(
                col("_n_running") - col("_n"), col("_n_running") - 1
            )
            return F.max(when(is_target & contains_rank, col("_value")))

        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        fraction = F.max(when(is_target, position - floor(position)))
        return _interpolate(lower, upper, fraction)

    return ranked.groupBy(*keys).agg(
        F.sum(when(col("_target") == 0, col("_n"))).alias("n_values"),
        *(
            compute_quantile(i, p).alias(name)
            for i, (name, (_, p)) in enumerate(quantiles.items())
        ),
    )


def _collapse_far_values(
    values: DataFrame, keys: Sequence[str], quantiles: Quantiles, accuracy: int
) -> DataFrame:
    """Replace values guaranteed to be below or above a quantile with -inf or +inf.

    They still count towards ranks but are combined map-side before the shuffle, so only
    `6 / accuracy` of a large group is sorted. The bounds come from a sketch and are wider than its
    guaranteed rank error.
    """
    margin = 3 / accuracy
    bounds_exprs, collapsed = [], {}
    for name, (_, p) in quantiles.items():
        probabilities = [max(p - margin, 0.0), min(p + margin, 1.0)]
        approx_bounds = percentile_approx(name, probabilities, accuracy)
        # Skip small groups, where the margin would be less than the gap between adjacent values.
        bounds_exprs.append(
            when(count(name) >= 2 * accuracy, approx_bounds).alias(f"_{name}")
        )
        value, bounds = col(name), col(f"_{name}")
        sentinel = when(value < bounds[0], -math.inf).when(value > bounds[1], math.inf)
        collapsed[name] = sentinel.otherwise(value)
    group_bounds = values.groupBy(*keys).agg(*bounds_exprs)
    large_groups = group_bounds.dropna("all", subset=[f"_{name}" for name in quantiles])
    return join_lookup(values, large_groups, keys, "left").withColumns(collapsed)
