"""Sharding along a Hilbert curve, so that a filter on any of several columns skips most shards.

Uses only native DataFrame expressions; no Python runs on the executors.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    floor,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from fullyear.llm.tables import array_literal, named, row_struct
from fullyear.operators.ordering import running_totals
from fullyear.sources.paths import literal_path
from fullyear.workspace import materialize

# `monotonically_increasing_id` stores the row number in this many low bits, below the partition ID.
_ROW_NUMBER_BITS = 33


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    tie_breakers: Sequence[str] = (),
    bits: int = 8,
) -> DataFrame:
    """Add `curve_index`, `shard` and `slot` (the consecutive 0-based row number within the shard).

    Each dimension is bucketed by exact quantiles into at most `2 ** bits` cells, so any orderable
    type and any distribution is supported. Rows are sorted along the curve through those cells and
    split into shards whose row counts differ by at most one. They are shuffled once, by range;
    `tie_breakers` spread a skewed cell across tasks and shards.

    Nulls sort first in each dimension. Rows that tie on all sort keys, such as duplicates, get
    adjacent slots. All input columns are preserved, except that those named like an output column
    are replaced. With fewer rows than shards, including empty input, some shards stay empty.
    """
    if n_shards < 1 or not 1 <= bits <= 16 or not 1 <= bits * len(dimensions) <= 63:
        raise ValueError(
            "Needs a shard, a dimension, 1 to 16 bits each and at most 63 in all"
        )
    cells = [
        _find_cell_index(named(name), lower_bounds, bits)
        for name, lower_bounds in zip(
            dimensions, _compute_cell_lower_bounds(df, dimensions, bits)
        )
    ]
    indexed_df = df.select(
        row_struct(df).alias("row"), curve_index(cells, bits).alias("index")
    )
    sort_keys = ["index", *(col("row")[name] for name in tie_breakers)]
    ranked_df, n_rows = _with_position(indexed_df, sort_keys)
    shard = expr(f"position * {n_shards} div {max(n_rows, 1)}")
    shard_start = expr(f"(shard * {n_rows} + {n_shards - 1}) div {n_shards}")
    passthrough_columns = df.drop("curve_index", "shard", "slot").columns
    return ranked_df.withColumn("shard", shard).select(
        *(col("row")[name].alias(name) for name in passthrough_columns),
        col("index").alias("curve_index"),
        col("shard").cast("int"),
        (col("position") - shard_start).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, dimensions: Sequence[str], path: str) -> None:
    """Write the data to `rows/shard=<n>` and per-shard min/max statistics to `bounds`."""
    sharded_df.write.partitionBy("shard").parquet(f"{path}/rows")
    shard_bounds(sharded_df, dimensions).write.parquet(f"{path}/bounds")


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return one row per shard, with a struct of each dimension's min (`low`) and max (`high`)."""
    return sharded_df.groupBy("shard").agg(
        *(
            struct(F.min(named(d)).alias("low"), F.max(named(d)).alias("high")).alias(d)
            for d in dimensions
        )
    )


def read_bounding_box(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple]
) -> DataFrame:
    """Read the rows within inclusive `(low, high)` ranges, pruning shards that do not overlap."""
    bounds_df = spark.read.parquet(literal_path(f"{path}/bounds"))
    df = spark.read.parquet(literal_path(f"{path}/rows"))
    for name, (low, high) in ranges.items():
        bounds_df = bounds_df.where(
            (named(name)["low"] <= high) & (named(name)["high"] >= low)
        )
        df = df.where(named(name).between(low, high))
    return df.where(
        col("shard").isin([shard for (shard,) in bounds_df.select("shard").collect()])
    )


def curve_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert curve index of a point whose coordinates have `bits` bits each.

    Implements the transform from Skilling, "Programming the Hilbert curve" (2004), as a fold over
    all bits, most significant first, so the expression stays small regardless of the bit count.
    """
    axes = range(len(coordinates))
    steps = [
        {"bit": 1 << level, "axis": axis}
        for level in reversed(range(bits))
        for axis in axes
    ]
    steps = array_literal(steps, "array<struct<bit: int, axis: int>>")

    def is_bit_set(point: Column, step: Column) -> Column:
        return point[step["axis"]].bitwiseAND(step["bit"]) != 0

    def invert_or_swap(point: Column, step: Column) -> Column:
        """Invert axis 0's lower bits if the bit is set; otherwise swap them with this axis's."""
        low_mask = step["bit"] - 1
        should_invert = is_bit_set(point, step)
        diff_bits = point[0].bitwiseXOR(point[step["axis"]]).bitwiseAND(low_mask)
        xor_masks = [when(should_invert, low_mask).otherwise(diff_bits)]
        xor_masks += [
            when((step["axis"] == a) & ~should_invert, diff_bits).otherwise(0)
            for a in axes[1:]
        ]
        return array(*(point[axis].bitwiseXOR(xor_masks[axis]) for axis in axes))

    def decode_gray_code(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            return index * 2 + (index + is_bit_set(point, step).cast("int")) % 2

        return aggregate(steps, lit(0).cast("bigint"), append_bit)

    return aggregate(
        steps, array(*coordinates).cast("array<int>"), invert_or_swap, decode_gray_code
    )


def _compute_cell_lower_bounds(
    df: DataFrame, dimensions: Sequence[str], bits: int
) -> list[list[Row]]:
    """Return each dimension's sorted non-empty cells (at most `2 ** bits`) with lower bounds."""
    value_columns = [f"value{axis}" for axis in range(len(dimensions))]
    axis_structs = (
        struct(
            lit(axis).alias("axis"),
            *(
                when(lit(n == name), named(d)).alias(n)
                for n, d in zip(value_columns, dimensions)
            ),
        )
        for axis, name in enumerate(value_columns)
    )
    counts_df = (
        df.select(inline(array(*axis_structs))).groupBy("axis", *value_columns).count()
    )
    cumulative_df = running_totals(
        counts_df.dropna("all", subset=value_columns),
        ["axis"],
        value_columns,
        ["count"],
    )
    mid_quantile = (col("count_running") - col("count") / 2) / col("count_overall")
    lower_bounds = (
        cumulative_df.groupBy("axis", floor(mid_quantile * (1 << bits)).alias("cell"))
        .agg(*(F.min(name).alias(name) for name in value_columns))
        .collect()
    )
    lower_bounds.sort(key=lambda bound: bound.cell)
    return [
        [
            Row(cell=bound.cell, value=bound[name])
            for bound in lower_bounds
            if bound.axis == axis
        ]
        for axis, name in enumerate(value_columns)
    ]


def _find_cell_index(value: Column, lower_bounds: Sequence[Row], bits: int) -> Column:
    """Find a value's cell by binary search over the cells' lower bounds."""
    if not lower_bounds:
        return lit(0)
    boundaries = array(*(lit(bound.value) for bound in lower_bounds))
    bound_index = aggregate(
        lit(
            [
                1 << level
                for level in reversed(range(bits))
                if 1 << level < len(lower_bounds)
            ]
            or [1]
        ),
        lit(0),
        lambda index, step: when(
            get(boundaries, index + step) <= value, index + step
        ).otherwise(index),
    )
    cell = get(
        array_literal([bound.cell for bound in lower_bounds], "array<int>"), bound_index
    )
    return when(value.isNull(), 0).otherwise(cell)


def _with_position(
    df: DataFrame, sort_keys: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Return `df` with a global 0-based `position` in sort order, and the total row count."""
    sorted_df = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("position", monotonically_increasing_id())
    )
    partition_id = shiftright("position", _ROW_NUMBER_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)
        ),
    ]
    offset = get(array_literal(offsets, "array<bigint>"), partition_id)
    local_position = col("position").bitwiseAND((1 << _ROW_NUMBER_BITS) - 1)
    return sorted_df.withColumn("position", offset + local_position), offsets[-1]
