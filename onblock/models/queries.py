"""Predefined queries that train a model on a source's earlier years and apply it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from onblock import inputs
from onblock.inputs import Source
from onblock.models import forecast, on_time
from onblock.models.airport_types import cluster_airports
from onblock.models.imputation import estimate_minutes
from onblock.models.new_routes import estimate_new_routes
from onblock.operators.cleaning import filter_valid_months
from onblock.schemas import REPORT_KEY
from onblock.sources.scratch import materialize, new_scratch_folder


def _train_forecaster(
    features_df: DataFrame, first_test_year: int
) -> forecast.Forecaster:
    model_path = new_scratch_folder(features_df.sparkSession, "forecast-model")
    forecast.train(features_df, first_test_year, model_path)
    return forecast.Forecaster(model_path)


def delay_rate_forecast(
    spark: SparkSession, source: Source, first_test_year: int = 2005
) -> DataFrame:
    """Return each route's one-month-ahead delay rate forecast and its actual rate."""
    features_df = forecast.build_route_features(
        inputs.facts(spark, source), first_test_year
    )
    return _train_forecaster(features_df, first_test_year).predict(
        features_df, first_test_year
    )


def delay_driver_attribution(
    spark: SparkSession, source: Source, first_test_year: int = 2005
) -> DataFrame:
    """Attribute each route's forecast to carrier, airport, season and recent history."""
    features_df = forecast.build_route_features(
        inputs.facts(spark, source), first_test_year
    )
    return _train_forecaster(features_df, first_test_year).explain(
        features_df, first_test_year
    )


def on_time_classifier(
    spark: SparkSession, source: Source, first_test_year: int = 2005
) -> DataFrame:
    """Return the predicted on-time probability and actual flag for each test-set report."""
    columns = [*REPORT_KEY, "arr_flights", "arr_del15", "arr_delay"]
    facts_df = materialize(
        filter_valid_months(inputs.facts(spark, source)).select(*columns)
    )
    model_path = new_scratch_folder(spark, "on-time-model")
    on_time.train(facts_df.filter(col("year") < first_test_year), model_path)
    return on_time.predict(facts_df.filter(col("year") >= first_test_year), model_path)


def new_route_delay_estimate(
    spark: SparkSession, source: Source, first_test_year: int = 2004
) -> DataFrame:
    """Return each new route's actual delay rate and the rate predicted from earlier years."""
    return estimate_new_routes(inputs.facts(spark, source), first_test_year)


def impute_missing_minutes(
    spark: SparkSession, source: Source, first_test_year: int = 2005
) -> DataFrame:
    """Estimate delay minutes for reports missing them and for a holdout set with known values."""
    return estimate_minutes(inputs.raw_reports(spark, source), first_test_year)


def airport_cause_clusters(
    spark: SparkSession, source: Source, types: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster airports by their distribution of delay causes."""
    return cluster_airports(inputs.facts(spark, source), types, seed)
