"""Effects of market concentration and route mix on carrier punctuality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from onblock.functions.measures import (
    delay_percentage,
    percentage,
    sum_aggregates,
    total,
    traffic_aggregates,
)
from onblock.operators.cleaning import filter_valid_months
from onblock.schemas import ROUTE_KEY


def _aggregate_route_years(facts: DataFrame) -> DataFrame:
    totals = (
        filter_valid_months(facts)
        .groupBy(*ROUTE_KEY, "year")
        .agg(*traffic_aggregates())
    )
    return totals.filter(col("total_flights") > 0)


def hub_dominance(facts: DataFrame) -> DataFrame:
    """Compare the largest carrier's delay percentage with the others' for each airport and year.

    `concentration` is the Herfindahl index, the sum of the carriers' squared shares of flights.
    Ties for largest carrier are broken by the smallest carrier code.
    """
    flights = col("total_flights")
    delayed = col("delayed_flights")
    leader_sort_key = struct(-flights, "carrier", flights, delayed)
    leader_flights = col("leader.total_flights")
    leader_delayed = col("leader.delayed_flights")
    return (
        _aggregate_route_years(facts)
        .groupBy("airport", "year")
        .agg(
            count("*").alias("carriers"),
            *sum_aggregates("total_flights", "delayed_flights"),
            F.sum(flights**2).alias("squared_flights"),
            F.min(leader_sort_key).alias("leader"),
        )
        .select(
            "airport",
            "year",
            "carriers",
            "total_flights",
            (col("squared_flights") / flights**2).alias("concentration"),
            col("leader.carrier").alias("leading_carrier"),
            (leader_flights / flights).alias("leading_share"),
            percentage(leader_delayed, leader_flights).alias("leader_percentage"),
            percentage(delayed - leader_delayed, flights - leader_flights).alias(
                "others_percentage"
            ),
        )
    )


def _join_previous_year(route_years: DataFrame) -> DataFrame:
    """Pair each route's metrics (`now`) with the previous year's (`before`).

    `before` is null for newly opened routes and `now` is null for closed routes.
    """
    year = col("year")
    metrics = struct("total_flights", "delayed_flights", delay_percentage())

    def get_lagged_metrics(years_back: int) -> Column:
        return F.max(when(col("years_back") == years_back, metrics))

    return (
        route_years.withColumn("years_back", explode(lit([0, 1])))
        .groupBy(*ROUTE_KEY, (year + col("years_back")).alias("year"))
        .agg(get_lagged_metrics(0).alias("now"), get_lagged_metrics(1).alias("before"))
    )


def decompose_yearly_change(facts: DataFrame) -> DataFrame:
    """Decompose each carrier's year-over-year change in delay percentage into four components.

    Continuing routes contribute changes in delay rate (`performance_points`) and flight share
    (`mix_points`); opened and closed routes contribute the rest. Following Griliches and Regev
    (1995), routes are measured against the mean of the carrier's two yearly percentages, so the
    components sum to the total change and both years are treated symmetrically.
    """
    is_continuing = col("now").isNotNull() & col("before").isNotNull()
    flights = {period: col(f"{period}.total_flights") for period in ("now", "before")}
    rate = {period: col(f"{period}.delay_percentage") for period in flights}

    def weighted_sum(period: str, value: Column) -> Column:
        """Sum `value` across routes, weighted by each route's share of the period's flights."""
        return try_divide(total(flights[period] * value), F.sum(flights[period]))

    current_rate = weighted_sum("now", rate["now"])
    previous_rate = weighted_sum("before", rate["before"])

    def weighted_deviation(period: str, value: Column, condition: Column) -> Column:
        share = weighted_sum(period, when(condition, 1))
        return (
            weighted_sum(period, when(condition, value))
            - share * (current_rate + previous_rate) / 2
        )

    rate_change = rate["now"] - rate["before"]
    mean_rate = (rate["now"] + rate["before"]) / 2
    components = {
        "performance": (
            weighted_sum("now", rate_change) + weighted_sum("before", rate_change)
        )
        / 2,
        "mix": weighted_deviation("now", mean_rate, is_continuing)
        - weighted_deviation("before", mean_rate, is_continuing),
        "opening": weighted_deviation("now", rate["now"], ~is_continuing),
        "closing": 0 - weighted_deviation("before", rate["before"], ~is_continuing),
    }
    return (
        _join_previous_year(_aggregate_route_years(facts))
        .groupBy("carrier", "year")
        .agg(
            count_if(is_continuing).alias("kept_routes"),
            count_if(col("before").isNull()).alias("opened_routes"),
            count_if(col("now").isNull()).alias("closed_routes"),
            current_rate.alias("delay_percentage"),
            (current_rate - previous_rate).alias("change_points"),
            *(
                points.alias(f"{component}_points")
                for component, points in components.items()
            ),
        )
        .filter(col("change_points").isNotNull())
    )
