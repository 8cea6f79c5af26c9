"""Date and time expressions that are independent of the session time zone.

A *month number* counts months from January of year 0, so consecutive months differ by one, even
across year boundaries. Four-digit years bound the size of any group with one row per month.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    make_date,
    month,
    unix_micros,
    unix_seconds,
    when,
)

FIRST_YEAR = 1000
LAST_YEAR = 9999

# Sentinel periods for rows whose year or month is null or out of range, respectively.
MISSING_MONTH = -1
INVALID_MONTH = 0

SECONDS_PER_DAY = 86_400
_MICROS_PER_SECOND = 1_000_000


def is_valid_month() -> Column:
    """Check that `year` and `month` form a valid month; null or false if either is null."""
    return col("year").between(FIRST_YEAR, LAST_YEAR) & col("month").between(1, 12)


def in_years(years: Collection[int | None]) -> Column:
    """Check whether `year` is in `years`, where None matches a null year."""
    matches_year = col("year").isin([year for year in years if year is not None])
    return matches_year | col("year").isNull() if None in years else matches_year


def month_start() -> Column:
    """Return the first day of the month given by `year` and `month`, or null if invalid."""
    return when(is_valid_month(), make_date("year", "month", lit(1)))


def month_number() -> Column:
    """Compute the month number from `year` and `month`."""
    return col("year").cast("bigint") * 12 + col("month") - 1


def period() -> Column:
    """Return the month number, `MISSING_MONTH` or `INVALID_MONTH`, keeping cardinality bounded."""
    is_missing = col("year").isNull() | col("month").isNull()
    return when(is_valid_month(), month_number()).otherwise(
        when(is_missing, MISSING_MONTH).otherwise(INVALID_MONTH)
    )


def month_number_of(date: Column) -> Column:
    """Convert a date to its month number."""
    return F.year(date) * 12 + month(date) - 1


def month_number_to_date(number: Column) -> Column:
    """Convert a month number to the first day of that month."""
    return make_date(floor(number / 12), number % 12 + 1, lit(1))


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / SECONDS_PER_DAY))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / _MICROS_PER_SECOND
