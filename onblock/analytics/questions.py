"""Standard punctuality queries. See `plans.reports` for the SQL equivalents.

In this module, a sum over no values is null rather than 0, and division by zero returns null.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, try_divide

from onblock.functions.measures import (
    row_sum,
    cause_flights,
    total_cause_minutes,
    delay_percentage,
    percentage,
    sum_aggregates,
)
from onblock.functions.text import standardized
from onblock.operators.cleaning import has_route
from onblock.operators.names import with_standard_name
from onblock.schemas import CARRIER, CAUSE_MINUTE_COLUMNS, CAUSES, MONTH_KEY, Dimension


def _punctuality_metrics(df: DataFrame, *keys: str) -> DataFrame:
    totals = df.groupBy(*keys).agg(
        F.sum("arr_del15").alias("delayed_flights"),
        F.sum("arr_flights").alias("total_flights"),
    )
    return totals.select("*", delay_percentage())


def _aggregate_with_names(
    reports: DataFrame,
    lookup: DataFrame | None,
    dimension: Dimension,
    measures: list[str],
    *keys: str,
) -> DataFrame:
    """Sum measures by dimension code and `keys`, adding the name. Stored facts need no lookup.

    Silver reports that do not qualify as facts can still supply a code's name, so they are kept
    in a separate group to avoid a second scan. Reports are pre-aggregated by reported name
    because `min` on a string column forces a sort-based aggregation.
    """
    code_col = dimension.code
    name_col = dimension.name
    if lookup is None:
        return reports.groupBy(code_col, name_col, *keys).agg(
            *sum_aggregates(*measures)
        )
    totals = (
        reports.filter(col(code_col).isNotNull())
        .groupBy(code_col, *keys, has_route().alias("is_fact"), name_col)
        .agg(*sum_aggregates(*measures))
        .groupBy(code_col, *keys, "is_fact")
        .agg(F.min(name_col).alias(name_col), *sum_aggregates(*measures))
        .withColumn(name_col, F.min(name_col).over(Window.partitionBy(code_col)))
        .filter("is_fact")
    )
    return with_standard_name(totals, lookup, dimension)


def overall_delay_percentage(facts: DataFrame) -> DataFrame:
    """Return the percentage of arrivals delayed by 15 minutes or more."""
    delayed_pct = percentage(F.sum("arr_del15"), F.sum("arr_flights"))
    return facts.agg(delayed_pct.alias("delayed_flight_percentage"))


def punctuality_by_name(
    reports: DataFrame, lookup: DataFrame | None, dimension: Dimension
) -> DataFrame:
    """Return punctuality by carrier or airport name, worst first, merging codes that share a name."""
    totals_by_code = _aggregate_with_names(
        reports, lookup, dimension, ["arr_del15", "arr_flights"]
    )
    metrics_by_name = _punctuality_metrics(totals_by_code, dimension.name)
    return metrics_by_name.orderBy(desc("delay_percentage"), dimension.name)


def carrier_by_month(facts: DataFrame, carrier: str) -> DataFrame:
    """Return monthly punctuality for one carrier. The code is standardized before matching."""
    carrier_facts = facts.filter(col("carrier") == standardized(lit(carrier)))
    return _punctuality_metrics(carrier_facts, *MONTH_KEY).orderBy(*MONTH_KEY)


def flights_by_cause(facts: DataFrame) -> DataFrame:
    """Return the number of delayed flights attributed to each cause."""
    return facts.agg(
        *(F.sum(f"{cause}_ct").alias(f"{cause}_delay_count") for cause in CAUSES)
    )


def minutes_by_cause(facts: DataFrame) -> DataFrame:
    """Return the delay minutes attributed to each cause."""
    return facts.agg(
        *(F.sum(f"{cause}_delay").alias(f"{cause}_delay_minutes") for cause in CAUSES)
    )


def minutes_per_delayed_flight(facts: DataFrame) -> DataFrame:
    """Return the average delay per delayed flight, using only facts with delayed flights."""
    avg_delay = try_divide(F.sum("arr_delay"), F.sum("arr_del15"))
    return facts.filter(col("arr_del15") > 0).agg(
        avg_delay.alias("avg_delay_per_delayed_flight")
    )


def yearly_trend(
    facts: DataFrame, first_year: int, keep_known_causes: bool
) -> DataFrame:
    """Return delay minutes, delayed flights and average delay by year.

    Reports with a null cause are excluded from the totals. With `keep_known_causes`, their
    non-null causes still count towards the average.
    """
    complete_minutes = F.sum(total_cause_minutes())
    minutes: Column = (
        row_sum(map(F.sum, CAUSE_MINUTE_COLUMNS))
        if keep_known_causes
        else complete_minutes
    )
    avg_delay = F.round(try_divide(minutes, F.sum("arr_del15")), 2)
    return (
        facts.filter(col("year") >= first_year)
        .groupBy("year")
        .agg(
            complete_minutes.alias("total_delay_minutes"),
            F.sum(cause_flights()).alias("total_delayed_flights"),
            avg_delay.alias("average_delay_per_delayed_flight"),
        )
        .orderBy("year")
    )


def cancellations(reports: DataFrame, carrier_lookup: DataFrame | None) -> DataFrame:
    """Return cancelled and diverted flight counts by carrier code and year."""
    measures = ["arr_cancelled", "arr_diverted"]
    totals = _aggregate_with_names(reports, carrier_lookup, CARRIER, measures, "year")
    return totals.select(
        "carrier",
        "carrier_name",
        "year",
        col("arr_cancelled").alias("total_cancellations"),
        col("arr_diverted").alias("total_diversions"),
    ).orderBy("year", "carrier")
