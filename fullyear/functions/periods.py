"""Period parsing from file names (`YYMM*.gz`) and month arithmetic across year boundaries."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    explode,
    floor,
    least,
    lit,
    lpad,
    make_date,
    sequence,
    substring,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)

from fullyear.functions.arithmetic import as_column
from fullyear.schemas import SALES_FILE_SUFFIX

MONTHS_PER_YEAR = 12
CALENDAR_MONTHS = tuple(range(1, MONTHS_PER_YEAR + 1))
SECONDS_PER_DAY = 86_400


def year_label(file_name: Column | str) -> Column:
    """Extract the year label (characters 1-2) from a file name. It may be non-numeric."""
    return substring(file_name, 1, 2)


def month_label(file_name: Column | str) -> Column:
    """Extract the month label (characters 3-4) from a file name."""
    return substring(file_name, 3, 2)


def has_sales_suffix(file_name: Column | str) -> Column:
    """Check whether a file name ends with the sales file suffix (case-sensitive)."""
    return as_column(file_name).endswith(SALES_FILE_SUFFIX)


def has_period(file_name: Column | str, max_period: int) -> Column:
    """Check whether the month label is two ASCII digits from 01 to `max_period`."""
    return month_label(file_name).isin(
        [f"{month:02}" for month in range(1, max_period + 1)]
    )


def is_period_file(file_name: Column | str, max_period: int) -> Column:
    """Check whether a file name has the sales suffix and valid period required for loading."""
    return has_sales_suffix(file_name) & has_period(file_name, max_period)


def is_numeric_year(year: Column | str = "year") -> Column:
    """Check whether both characters of a year label are ASCII digits."""
    return substring(year, 1, 1).between("0", "9") & substring(year, 2, 1).between(
        "0", "9"
    )


def is_calendar_month(month: Column | str = "month") -> Column:
    """Check whether a month number is a calendar month (1-12) rather than an extra period."""
    return as_column(month).between(1, MONTHS_PER_YEAR)


def to_month_index(
    year: Column | str = "year", month: Column | str = "month"
) -> Column:
    """Return the number of months since January of year 00, so consecutive months differ by one."""
    return as_column(year).try_cast("int") * MONTHS_PER_YEAR + as_column(month) - 1


def period_label(month_index: Column | str) -> Column:
    """Format a month index (see `to_month_index`) as `YYMM`."""
    month_index = as_column(month_index)
    year = floor(month_index / MONTHS_PER_YEAR)
    return lpad((year * 100 + month_index % MONTHS_PER_YEAR + 1).cast("string"), 4, "0")


def explode_calendar_months() -> Column:
    """Generate one row for each `month` from January to December."""
    return explode(sequence(lit(1), lit(MONTHS_PER_YEAR))).alias("month")


def period_end(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Return the exclusive UTC end timestamp of a period in year 20YY.

    Extra periods end at the same time as December.
    """
    first_day = make_date(
        as_column(year).try_cast("int") + 2000,
        least(month, lit(MONTHS_PER_YEAR)),
        lit(1),
    )
    epoch_days = unix_date(add_months(first_day, 1)).cast("bigint")
    return timestamp_seconds(epoch_days * SECONDS_PER_DAY)


def timestamp_to_month_index(timestamp: Column | str) -> Column:
    """Convert a timestamp to its month index in UTC, with 2000 as year 00."""
    date = utc_date(timestamp)
    return to_month_index(F.year(date) - 2000, F.month(date))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
