"""Estimate a carrier's delay rate at an airport that it has never served."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, least, lit

from onblock.analytics.network import fit_delay_factors
from onblock.functions.measures import delay_percentage, traffic_aggregates
from onblock.models.training import filter_plausible_facts
from onblock.schemas import ROUTE_KEY
from onblock.sources.scratch import materialize

_ITERATIONS = 4

# Number of delayed flights at which a carrier's or airport's history and the prior weigh equally.
_PRIOR_WEIGHT = 10.0


def estimate_new_routes(facts_df: DataFrame, first_test_year: int) -> DataFrame:
    """Return actual and predicted delay percentages for routes first seen in the test years.

    The prediction is the overall rate times a carrier factor and an airport factor. The factors
    are fitted jointly on earlier years to control for each carrier's airport mix. Unseen codes
    default to a factor of 1.
    """
    is_past = (col("year") < first_test_year).alias("is_past")
    routes_df = materialize(
        filter_plausible_facts(facts_df)
        .groupBy(*ROUTE_KEY, is_past)
        .agg(*traffic_aggregates())
    )
    train_df = routes_df.filter("is_past")
    overall_rate, factors_df = fit_delay_factors(train_df, _ITERATIONS, _PRIOR_WEIGHT)

    new_routes_df = routes_df.filter(~col("is_past")).join(
        train_df.select(*ROUTE_KEY), ROUTE_KEY, "left_anti"
    )
    estimate = lit(100 * overall_rate)
    for key in ROUTE_KEY:
        lookup_df = factors_df.filter(col("kind") == key).select("code", "factor")
        new_routes_df = new_routes_df.join(
            lookup_df.toDF(key, f"{key}_factor"), key, "left"
        )
        estimate *= coalesce(f"{key}_factor", lit(1.0))
    return new_routes_df.select(
        *ROUTE_KEY,
        "total_flights",
        delay_percentage().alias("actual_percentage"),
        least(estimate, lit(100.0)).alias("predicted_percentage"),
    )
