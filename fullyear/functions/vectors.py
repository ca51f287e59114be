"""Vector arithmetic on arrays with one element per calendar month, where null means missing."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    lit,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from fullyear.functions.arithmetic import as_column
from fullyear.functions.periods import CALENDAR_MONTHS, MONTHS_PER_YEAR


def collect_month_vector(value: Column | str) -> Column:
    """Aggregate a group with at most one row per `month` into an array of doubles."""
    value = as_column(value).cast("double")
    return array(
        *(F.max(when(col("month") == month, value)) for month in CALENDAR_MONTHS)
    )


def aggregate_elementwise(agg_func: Callable[[Column], Column], vector: str) -> Column:
    """Aggregate a group's arrays element-wise."""
    return array(
        *(agg_func(col(vector)[position]) for position in range(MONTHS_PER_YEAR))
    )


def at_month(vector: Column | str) -> Column:
    """Return the element for the row's `month`."""
    return get(vector, col("month") - 1)


def vector_sum(vector: Column | str) -> Column:
    """Sum the non-null elements."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + coalesce(x, lit(0.0)))


def mask_vector(vector: Column | str, mask: Column | str) -> Column:
    """Set the elements of `vector` to null wherever `mask` is null."""
    return zip_with(vector, mask, lambda x, mask_value: when(mask_value.isNotNull(), x))


def rescale_to_sum(vector: Column | str, target_sum: float = 1.0) -> Column:
    """Scale `vector` so that its non-null elements sum to `target_sum`."""
    return aggregate(
        vector,
        lit(0.0),
        lambda acc, x: acc + coalesce(x, lit(0.0)),
        lambda total: transform(vector, lambda x: try_divide(x * target_sum, total)),
    )


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product over the months that are non-null in both arrays."""
    return vector_sum(zip_with(left, right, lambda x, y: x * y))


def euclidean_distance(left: Column | str, right: Column | str) -> Column:
    """Compute the Euclidean (L2) distance over the months that are non-null in both arrays."""
    return sqrt(vector_sum(zip_with(left, right, lambda x, y: (x - y) * (x - y))))


def manhattan_distance(left: Column | str, right: Column | str) -> Column:
    """Compute the Manhattan (L1) distance over the months that are non-null in both arrays."""
    return vector_sum(zip_with(left, right, lambda x, y: F.abs(x - y)))


def month_mask(vector: Column | str) -> Column:
    """Encode the non-null months as a bitmask, with January as the least significant bit."""
    bits = transform(
        vector, lambda x, position: when(x.isNotNull(), F.pow(2.0, position))
    )
    return vector_sum(bits).cast("int")
