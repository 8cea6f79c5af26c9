"""Column expressions for the flight counts and delay minutes in reports."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from onblock.schemas import CAUSE_COUNT_COLUMNS, CAUSE_MINUTE_COLUMNS

# A report is on time if the total delay across all its flights is below this threshold.
ON_TIME_LIMIT_MINUTES = 15


def row_sum(columns: Iterable[Column]) -> Column:
    """Sum the columns row-wise, returning null if any of them is null."""
    return reduce(operator.add, columns)


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum the values in a group, returning 0 if it has no non-null values."""
    return or_zero(F.sum(value))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator as a double; null if the denominator is 0 or null."""
    return try_divide(numerator * 100.0, denominator)


def traffic_aggregates() -> list[Column]:
    """Return the `total_flights` and `delayed_flights` aggregates for a group of reports."""
    return [
        total("arr_flights").alias("total_flights"),
        total("arr_del15").alias("delayed_flights"),
    ]


def sum_aggregates(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, keeping its name for further rollups."""
    return [F.sum(column).alias(column) for column in columns]


def delay_percentage() -> Column:
    """Return `delayed_flights` as a percentage of `total_flights`."""
    return percentage(col("delayed_flights"), col("total_flights")).alias(
        "delay_percentage"
    )


def has_valid_measures() -> Column:
    """Return true if flight count and delay are non-null and non-negative, else null or false."""
    return (col("arr_flights") >= 0) & (col("arr_delay") >= 0)


def on_time_flag() -> Column:
    """Return 1 if a report is on time, or 0 if it is late or its delay is null."""
    return when(col("arr_delay") < ON_TIME_LIMIT_MINUTES, 1).otherwise(0)


def total_delay() -> Column:
    """Sum delay minutes across the five causes, treating nulls as 0."""
    return row_sum(map(or_zero, CAUSE_MINUTE_COLUMNS))


def total_cause_minutes() -> Column:
    """Sum delay minutes across the five causes, returning null if any is null."""
    return row_sum(map(col, CAUSE_MINUTE_COLUMNS))


def cause_flights() -> Column:
    """Sum delayed flights over the five causes as bigint to avoid overflow; null if any is null."""
    return row_sum(col(column).cast("bigint") for column in CAUSE_COUNT_COLUMNS)
