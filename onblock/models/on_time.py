"""Predict a report's on-time flag from its flight count and route history.

The flag requires a month with almost no delayed flights. For a route with delay rate p and
n flights, the probability is roughly (1 - p)^n. A logistic regression calibrates that probability.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, floor, greatest, lit, log1p

from onblock.functions.measures import on_time_flag, traffic_aggregates
from onblock.models.training import (
    fit,
    compute_overall_delay_rate,
    filter_plausible_facts,
    smoothed_ratio,
    with_feature_vector,
)
from onblock.schemas import REPORT_KEY, ROUTE_KEY
from onblock.sources.scratch import materialize

# Number of flights at which a route's delay rate and the overall rate have equal weight.
_ROUTE_PRIOR_WEIGHT = 50

# Clipping threshold: beyond this many expected delayed flights, the probability is effectively 0.
_MAX_NEG_LOG_PROBABILITY = 20.0


def _with_late_rate(facts_df: DataFrame, model_path: str) -> DataFrame:
    routes_df = facts_df.sparkSession.read.parquet(f"{model_path}/routes")
    late_rate = smoothed_ratio(
        col("delayed_flights"),
        col("total_flights"),
        _ROUTE_PRIOR_WEIGHT,
        compute_overall_delay_rate(routes_df),
    )
    return facts_df.join(routes_df, ROUTE_KEY, "left").select(
        *REPORT_KEY,
        "arr_flights",
        on_time_flag().alias("on_time_flag"),
        (floor(late_rate * 100) / 100).alias("late_rate"),
    )


def _build_features() -> list[Column]:
    flights = col("arr_flights")
    log_prob = greatest(
        flights * log1p(-col("late_rate")), lit(-_MAX_NEG_LOG_PROBABILITY)
    )
    return [log_prob, exp(log_prob), log1p(flights)]


def train(facts_df: DataFrame, model_path: str) -> None:
    """Save historical route totals, then fit and save the logistic regression.

    Rates are bucketed to whole percentages, so the facts aggregate to a small weighted table and
    the solver doesn't rescan them on each iteration.
    """
    routes_df = (
        filter_plausible_facts(facts_df).groupBy(*ROUTE_KEY).agg(*traffic_aggregates())
    )
    routes_df.write.mode("overwrite").parquet(f"{model_path}/routes")
    grouped = _with_late_rate(facts_df, model_path).groupBy(
        "arr_flights", "late_rate", "on_time_flag"
    )
    features = _build_features()
    model = fit(
        LogisticRegression(regParam=1e-5, tol=1e-4),
        materialize(grouped.count()),
        features,
        label=col("on_time_flag"),
        weight=col("count"),
        prior=[([0.0] * len(features), flag) for flag in (0.0, 1.0)],
    )
    model.write().overwrite().save(f"{model_path}/regression")


def predict(facts_df: DataFrame, model_path: str) -> DataFrame:
    """Return each fact's actual on-time flag and the saved model's `probability` that it is 1."""
    model = LogisticRegressionModel.load(f"{model_path}/regression")
    scored_df = model.transform(
        with_feature_vector(_with_late_rate(facts_df, model_path), _build_features())
    )
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return scored_df.select(*REPORT_KEY, "arr_flights", "on_time_flag", probability)
