"""Dashboard datasets with additive measures that a BI tool can filter and re-aggregate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, grouping, try_divide

from onblock.analytics.causes import delay_cause_breakdown
from onblock.functions.measures import (
    delay_percentage,
    sum_aggregates,
    total,
    traffic_aggregates,
)
from onblock.operators.cleaning import with_delay_fields
from onblock.operators.names import deduplicate_lookup
from onblock.operators.skew import lookup_join
from onblock.schemas import AIRPORT, CARRIER, FACT_TABLE, MEASURES, MONTH_KEY, Dimension
from onblock.sources.folder import TableSource
from onblock.sources.scratch import materialize

CUBE_TABLE = "punctuality_cube"

_CUBE_DIMENSIONS = {
    "year": "all_years",
    "carrier": "all_carriers",
    "iso_country": "all_countries",
}


def punctuality_cube(facts: DataFrame, airport_lookup: DataFrame) -> DataFrame:
    """Build a cube of totals by year, carrier and country, including all subtotals.

    Facts are pre-aggregated by route and year to reduce the input to the country lookup and the
    cube's expansion into eight grouping sets.
    """
    route_years = (
        with_delay_fields(facts)
        .groupBy("year", "carrier", "airport")
        .agg(
            F.sum("on_time_flag").alias("on_time_rows"),
            total("arr_cancelled").alias("cancelled_flights"),
            *sum_aggregates("total_delay"),
            *traffic_aggregates(),
        )
    )
    measures = route_years.drop("year", "carrier", "airport").columns
    grouping_flags = [
        (grouping(dim) == 1).alias(flag) for dim, flag in _CUBE_DIMENSIONS.items()
    ]
    return (
        lookup_join(
            route_years, deduplicate_lookup(airport_lookup, AIRPORT), "airport", "left"
        )
        .cube(*_CUBE_DIMENSIONS)
        .agg(
            *grouping_flags,
            count_distinct("airport").alias("airports"),
            *sum_aggregates(*measures),
        )
        .select(
            *_CUBE_DIMENSIONS.values(),
            *_CUBE_DIMENSIONS,
            "airports",
            *measures,
            delay_percentage(),
        )
    )


def _aggregate_by_dimension(
    gold: TableSource, dimension: Dimension, *keys: str
) -> DataFrame:
    totals = (
        gold.read(FACT_TABLE)
        .groupBy(dimension.id, *keys)
        .agg(
            count("*").alias("reports"),
            *sum_aggregates("on_time_flag", "total_delay", *MEASURES),
        )
    )
    return totals.join(gold.read(dimension.table), dimension.id)


def _punctuality_metrics(totals: DataFrame, *keys: str) -> DataFrame:
    on_time = F.sum("on_time_flag").alias("on_time_reports")
    metrics = totals.groupBy(*keys).agg(
        *sum_aggregates("reports"), on_time, *traffic_aggregates()
    )
    return metrics.select("*", delay_percentage())


def _disruption_metrics(totals: DataFrame, *keys: str) -> DataFrame:
    metrics = totals.groupBy(*keys).agg(
        *traffic_aggregates(),
        total("total_delay").alias("delay_minutes"),
        total("arr_cancelled").alias("cancelled_flights"),
        total("arr_diverted").alias("diverted_flights"),
    )
    minutes_per_flight = try_divide("delay_minutes", "delayed_flights")
    return metrics.withColumn("minutes_per_flight", minutes_per_flight)


def page_extracts(gold: TableSource) -> dict[str, dict[str, DataFrame]]:
    """Return the datasets for both dashboard pages, keyed by page and then table name.

    The fact table is scanned twice: once to aggregate by airport and year, and once to aggregate
    by carrier and month for all other datasets.
    """
    carrier_cols, airport_cols = ([dim.code, dim.name] for dim in (CARRIER, AIRPORT))
    carrier_months = materialize(_aggregate_by_dimension(gold, CARRIER, *MONTH_KEY))
    airport_years = _aggregate_by_dimension(gold, AIRPORT, "year")
    return {
        "on_time_performance": {
            "punctuality_overall": _punctuality_metrics(carrier_months),
            "punctuality_by_carrier_month": _punctuality_metrics(
                carrier_months, *carrier_cols, *MONTH_KEY
            ),
            "punctuality_by_airport_year": _punctuality_metrics(
                airport_years, *airport_cols, "year"
            ),
        },
        "delay_trends": {
            "causes_by_year": delay_cause_breakdown(carrier_months, "year"),
            "disruptions_by_year": _disruption_metrics(carrier_months, "year"),
            "disruptions_by_carrier_year": _disruption_metrics(
                carrier_months, *carrier_cols, "year"
            ),
        },
    }
