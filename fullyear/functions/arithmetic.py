"""Sums and ratios with the library's conventions: an empty sum is 0, and x / 0 is null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from fullyear.schemas import MEASURES, TOTAL_TYPE


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum counts or doubles, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(value))


def total(value: Column | str) -> Column:
    """Compute the exact sum of a measure, returning 0 for empty or all-null input."""
    return sum_or_zero(value).cast(TOTAL_TYPE)


def measure_totals() -> list[Column]:
    """Return a `total` aggregate for each measure, aliased to the measure name."""
    return [total(measure).alias(measure) for measure in MEASURES]


def ratio(numerator: Column | str, denominator: Column | str, scale: int = 1) -> Column:
    """Return `scale * numerator / denominator` as a double, or null if the denominator is 0.

    Operands are cast first, because high-precision decimal division keeps only six decimal places.
    """
    return try_divide(
        as_column(numerator).cast("double") * scale,
        as_column(denominator).cast("double"),
    )


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp a value to the range [`low`, `high`], preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)
