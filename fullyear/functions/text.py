"""String expressions for product codes, source labels and text file fields."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import length, octet_length, regexp_replace, when

from fullyear.functions.arithmetic import as_column
from fullyear.schemas import MEASURE_TYPE, NULL_MARKERS


def is_numeric_code(code: Column | str = "product_code") -> Column:
    """Check whether a code contains only ASCII digits."""
    return as_column(code).rlike(r"\A[0-9]+\z")


def normalize_code(code: Column | str = "product_code") -> Column:
    """Strip leading zeros from numeric codes (`000` becomes `0`); leave other codes unchanged."""
    return regexp_replace(code, r"\A0+(?=[0-9]+\z)", "")


def source_matches(pattern: str, source: Column | str = "source") -> Column:
    """Check whether the source contains `pattern`. Literal patterns allow predicate pushdown."""
    source = as_column(source)
    return (
        source.contains(pattern)
        if re.escape(pattern) == pattern
        else source.rlike(pattern)
    )


def null_if_missing_marker(field: Column | str) -> Column:
    """Replace missing-value markers (`NULL_MARKERS`) with null."""
    field = as_column(field)
    return when(~field.isin(*NULL_MARKERS), field)


def parse_measure(field: Column | str) -> Column:
    """Parse an ASCII number, rounding half up to four decimal places; return null if invalid."""
    field = as_column(field)
    return when(octet_length(field) == length(field), field.try_cast(MEASURE_TYPE))
