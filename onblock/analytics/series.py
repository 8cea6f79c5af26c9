"""Monthly time series analytics for routes and airports.

Facts are aggregated by month before windowing, so each window holds at most one row per calendar
month. Range frames over month numbers ensure that missing months never lengthen a period.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    first,
    lag,
    lead,
    median,
    row_number,
    struct,
    try_divide,
    when,
)

from onblock.functions.measures import delay_percentage, percentage, sum_aggregates
from onblock.functions.months import month_number_to_date, month_number
from onblock.operators.cleaning import filter_valid_months
from onblock.operators.summary import monthly_traffic
from onblock.schemas import ROUTE_KEY

_TRAFFIC_COLUMNS = ["total_flights", "delayed_flights"]

# Scale factor and standard threshold for the modified z-score (Iglewicz and Hoaglin, 1993).
_OUTLIER_SCALE = 0.6745
_OUTLIER_THRESHOLD = 3.5

_EPSILON = 1e-6


def _month_ordered_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("month_number")


def _month_start_date() -> Column:
    return month_number_to_date(col("month_number")).alias("date")


def _active_route_months(facts: DataFrame) -> DataFrame:
    return monthly_traffic(facts, *ROUTE_KEY).filter(col("total_flights") > 0)


def rolling_12_month_punctuality(facts: DataFrame) -> DataFrame:
    """Compute punctuality over the trailing 12 calendar months per route and reported month."""
    rolling_window = _month_ordered_window(*ROUTE_KEY).rangeBetween(-11, 0)
    return (
        monthly_traffic(facts, *ROUTE_KEY)
        .select(
            *ROUTE_KEY,
            _month_start_date(),
            count("*").over(rolling_window).cast("int").alias("months"),
            *(
                F.sum(column).over(rolling_window).alias(column)
                for column in _TRAFFIC_COLUMNS
            ),
        )
        .select("*", delay_percentage())
    )


def year_over_year(facts: DataFrame) -> DataFrame:
    """Compare each airport's monthly traffic and punctuality with the same month a year earlier."""
    prior_year_window = _month_ordered_window("airport").rangeBetween(-12, -12)
    return (
        monthly_traffic(facts, "airport")
        .select(
            "airport",
            _month_start_date(),
            *_TRAFFIC_COLUMNS,
            "delay_percentage",
            first("total_flights").over(prior_year_window).alias("previous_flights"),
            first("delay_percentage")
            .over(prior_year_window)
            .alias("previous_percentage"),
        )
        .withColumn(
            "change_points", col("delay_percentage") - col("previous_percentage")
        )
    )


def seasonality(facts: DataFrame) -> DataFrame:
    """Compute each airport's delay rate by month of year and its ratio to the all-year rate."""
    airport_window = Window.partitionBy("airport")
    flights, delayed = (
        F.sum(column).over(airport_window) for column in _TRAFFIC_COLUMNS
    )
    overall_delay_pct = percentage(delayed, flights)
    return (
        monthly_traffic(facts, "airport", "month")
        .repartition("airport")
        .groupBy("airport", "month")
        .agg(count("*").cast("int").alias("years"), *sum_aggregates(*_TRAFFIC_COLUMNS))
        .select("*", delay_percentage())
        .withColumn("seasonal_index", try_divide("delay_percentage", overall_delay_pct))
    )


def reporting_gaps(facts: DataFrame) -> DataFrame:
    """Find ranges of missing months between each route's reported months."""
    route_window = _month_ordered_window(*ROUTE_KEY)
    current_month = col("month_number")
    previous_month = col("last_reported")
    return (
        monthly_traffic(facts, *ROUTE_KEY)
        .withColumns(
            {
                "last_reported": lag("month_number").over(route_window),
                "flights_before": lag("total_flights").over(route_window),
            }
        )
        .filter(current_month > previous_month + 1)
        .select(
            *ROUTE_KEY,
            month_number_to_date(previous_month + 1).alias("gap_start"),
            month_number_to_date(current_month - 1).alias("gap_end"),
            (current_month - previous_month - 1).cast("int").alias("months"),
            "flights_before",
        )
    )


def delay_streaks(facts: DataFrame, min_months: int) -> DataFrame:
    """Find streaks of at least `min_months` where a route's delay rate exceeded the network's."""
    route_traffic = monthly_traffic(facts, *ROUTE_KEY)
    network_rates = (
        route_traffic.groupBy("month_number")
        .agg(*sum_aggregates(*_TRAFFIC_COLUMNS))
        .select("month_number", delay_percentage().alias("network_percentage"))
    )
    # Gaps and islands: month number minus row number is constant across consecutive months.
    streak_id = col("month_number") - row_number().over(
        _month_ordered_window(*ROUTE_KEY)
    )
    return (
        # Four-digit years allow at most 108,000 months, so the broadcast is bounded.
        route_traffic.join(broadcast(network_rates), "month_number")
        .filter(col("delay_percentage") > col("network_percentage"))
        .withColumn("streak", streak_id)
        .groupBy(*ROUTE_KEY, "streak")
        .agg(
            month_number_to_date(F.min("month_number")).alias("streak_start"),
            month_number_to_date(F.max("month_number")).alias("streak_end"),
            count("*").cast("int").alias("months"),
            *sum_aggregates(*_TRAFFIC_COLUMNS),
        )
        .filter(col("months") >= min_months)
        .drop("streak")
    )


def outlier_months(facts: DataFrame, min_months: int = 12) -> DataFrame:
    """Find outliers in each route's monthly delay rate using the modified z-score."""
    route_window = Window.partitionBy(*ROUTE_KEY)
    deviation = col("delay_percentage") - col("median_percentage")
    median_abs_deviation = median(F.abs(deviation)).over(route_window)
    return (
        _active_route_months(facts)
        .withColumns(
            {
                "months": count("*").over(route_window),
                "median_percentage": median("delay_percentage").over(route_window),
            }
        )
        .filter(col("months") >= min_months)
        .withColumn(
            "score", try_divide(_OUTLIER_SCALE * deviation, median_abs_deviation)
        )
        .filter(F.abs("score") > _OUTLIER_THRESHOLD)
        .select(
            *ROUTE_KEY,
            _month_start_date(),
            "delay_percentage",
            "median_percentage",
            "score",
        )
    )


def delay_trends(facts: DataFrame, min_months: int = 24) -> DataFrame:
    """Fit a least-squares trend line to each route's monthly delay rate, weighted by flights.

    Time is centered on the route's weighted mean month. This reduces the fit to two sums and
    avoids catastrophic cancellation from squaring four-digit years.
    """
    route_window = Window.partitionBy(*ROUTE_KEY)
    weight = col("total_flights").cast("double")
    mean_month = F.sum(weight * col("month_number")).over(route_window) / F.sum(
        weight
    ).over(route_window)
    years = col("years")
    delay_pct = col("delay_percentage")
    mean_delay_pct = F.sum(weight * delay_pct).over(route_window) / F.sum(weight).over(
        route_window
    )
    slope = try_divide(
        F.sum(weight * years * (delay_pct - col("mean_share"))),
        F.sum(weight * years * years),
    )
    return (
        _active_route_months(facts)
        .withColumns(
            {
                "years": (col("month_number") - mean_month) / 12,
                "mean_share": mean_delay_pct,
            }
        )
        .groupBy(*ROUTE_KEY)
        .agg(
            count("*").cast("int").alias("months"),
            _snap_to_zero(slope).alias("points_per_year"),
            _snap_to_zero(first("mean_share") + slope * F.max(years)).alias(
                "latest_fit"
            ),
        )
        .filter(col("months") >= min_months)
    )


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) < _EPSILON, 0.0).otherwise(value)


def airport_name_versions(reports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of airport names from silver reports.

    Each month uses its most frequently reported name. Missing months do not close a version.
    """
    airport_window = _month_ordered_window("airport")
    most_frequent_name = F.min(struct(-col("count"), "airport_name"))["airport_name"]
    is_renamed = ~col("airport_name").eqNullSafe(
        lag("airport_name").over(airport_window)
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("airport").orderBy("version")
    )
    return (
        filter_valid_months(reports)
        .filter(col("airport").isNotNull() & (col("airport_name") != ""))
        .groupBy("airport", month_number().alias("month_number"), "airport_name")
        .count()
        .groupBy("airport", "month_number")
        .agg(most_frequent_name.alias("airport_name"))
        .withColumn("version", count_if(is_renamed).over(airport_window).cast("int"))
        .groupBy("airport", "version", "airport_name")
        .agg(
            month_number_to_date(F.min("month_number")).alias("valid_from"),
            count("*").cast("int").alias("months"),
        )
        .withColumn("valid_to", next_valid_from)
        .select(
            "airport", "version", "airport_name", "valid_from", "valid_to", "months"
        )
    )
