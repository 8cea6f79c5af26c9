"""Airport, carrier and route rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, first, rank, row_number, try_divide

from onblock.functions.measures import (
    delay_percentage,
    sum_aggregates,
    total,
    traffic_aggregates,
)
from onblock.functions.months import month_number_to_date
from onblock.operators.cleaning import filter_valid_months
from onblock.operators.numbering import GlobalOrder
from onblock.operators.summary import monthly_traffic
from onblock.schemas import MONTH_KEY, REPORT_KEY, ROUTE_KEY


def worst_airports(facts: DataFrame, min_flights: int, top_n: int) -> DataFrame:
    """Return each year's `top_n` least punctual airports with at least `min_flights` arrivals.

    Spark applies the top-N limit within each task before shuffling by year.
    """
    rank_window = Window.partitionBy("year").orderBy(
        desc("delay_percentage"), "airport"
    )
    return (
        filter_valid_months(facts)
        .groupBy("year", "airport")
        .agg(*traffic_aggregates())
        .filter(col("total_flights") >= min_flights)
        .select("*", delay_percentage())
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "year",
            "place",
            "airport",
            "total_flights",
            "delayed_flights",
            "delay_percentage",
        )
    )


def rank_carriers_by_month(facts: DataFrame) -> DataFrame:
    """Rank carriers each month, most punctual first, including their previous month's rank."""
    rank_window = Window.partitionBy("month_number").orderBy("delay_percentage")
    previous_month_window = (
        Window.partitionBy("carrier").orderBy("month_number").rangeBetween(-1, -1)
    )
    return (
        monthly_traffic(facts, "carrier")
        .filter(col("total_flights") > 0)
        .withColumn("place", rank().over(rank_window))
        .select(
            month_number_to_date(col("month_number")).alias("date"),
            "carrier",
            "total_flights",
            "delay_percentage",
            "place",
            first("place").over(previous_month_window).alias("previous_place"),
        )
    )


def mix_adjusted_delays(facts: DataFrame) -> DataFrame:
    """Compare each carrier's yearly delayed flights with the count expected at competitors' rates.

    Competitors are all other carriers at the same airport in the same month. Their totals are
    the airport's totals minus the carrier's, which avoids a self-join.
    """
    flights = col("total_flights")
    delayed = col("delayed_flights")
    airport_month_window = Window.partitionBy("airport", *MONTH_KEY)
    competitor_flights = F.sum(flights).over(airport_month_window) - flights
    competitor_delayed = F.sum(delayed).over(airport_month_window) - delayed
    expected = try_divide(
        flights.cast("double") * competitor_delayed, competitor_flights
    )
    return (
        filter_valid_months(facts)
        .groupBy(*REPORT_KEY)
        .agg(*traffic_aggregates())
        .withColumn("expected_delayed", expected)
        .filter((flights > 0) & col("expected_delayed").isNotNull())
        .groupBy("carrier", "year")
        .agg(
            count("*").alias("cells"),
            *sum_aggregates("total_flights", "delayed_flights", "expected_delayed"),
        )
        .withColumn("delay_ratio", try_divide("delayed_flights", "expected_delayed"))
    )


def route_pareto(facts: DataFrame) -> DataFrame:
    """Rank routes with delays by delayed flights, descending, and add their cumulative share."""
    delayed = col("delayed_flights")
    routes = facts.groupBy(*ROUTE_KEY).agg(total("arr_del15").alias("delayed_flights"))
    ranking = GlobalOrder(routes.filter(delayed > 0), [delayed.desc(), *ROUTE_KEY])
    running_total, grand_total = ranking.running_total("delayed_flights")
    return ranking.with_columns(
        place=ranking.row_number(),
        cumulative_share=running_total / grand_total,
        in_top_80=(running_total - delayed) * 5 < grand_total * 4,
    )
