"""Shared training utilities: fact filtering, smoothed ratios and fitting with a prior."""

from collections.abc import Iterable, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col
from pyspark.sql.types import ArrayType, DoubleType, StructType

from onblock.functions.measures import or_zero
from onblock.operators.cleaning import filter_valid_months
from onblock.schemas import make_fields
from onblock.sources.scratch import local_rows

_TRAINING_SCHEMA = StructType(
    make_fields(ArrayType(DoubleType()), "features")
    + make_fields(DoubleType(), "label", "weight")
)


def filter_plausible_facts(facts_df: DataFrame) -> DataFrame:
    """Keep facts with a valid month, a positive flight count and a delayed count within range."""
    flights = col("arr_flights")
    return filter_valid_months(facts_df).filter(
        (flights > 0) & col("arr_del15").between(0, flights)
    )


def compute_overall_delay_rate(totals_df: DataFrame) -> float:
    """Compute the delay rate, smoothed to stay strictly between 0 and 1 even with no flights."""
    rate = smoothed_ratio(
        F.sum("delayed_flights"), F.sum("total_flights"), 2, towards=0.5
    )
    return totals_df.agg(rate).first()[0]


def smoothed_ratio(
    numerator: Column, denominator: Column, prior_weight: float, towards: float = 1.0
) -> Column:
    """Return the ratio smoothed with `prior_weight` pseudo-observations at the ratio `towards`."""
    return (or_zero(numerator) + prior_weight * towards) / (
        or_zero(denominator) + prior_weight
    )


def with_feature_vector(df: DataFrame, features: Sequence[Column | str]) -> DataFrame:
    """Add the `features` vector column that a fitted model expects."""
    return df.withColumn(
        "features", array_to_vector(array(*features).cast("array<double>"))
    )


def fit(
    estimator: Estimator,
    df: DataFrame,
    features: Sequence[Column | str],
    label: Column,
    weight: Column,
    prior: Iterable[tuple[list[float], float]],
) -> Model:
    """Fit a weighted Spark ML estimator.

    `prior` supplies (features, label) pseudo-observations of weight 1. Real data quickly outweighs
    them, but they keep the fit well-defined when a feature is constant or the input is empty.
    """
    observed_df = df.select(array(*features), label, weight).toDF(
        *_TRAINING_SCHEMA.names
    )
    prior_df = local_rows(
        df.sparkSession, [(*example, 1.0) for example in prior], _TRAINING_SCHEMA
    )
    train_df = observed_df.union(prior_df).withColumn(
        "features", array_to_vector(col("features"))
    )
    return estimator.setWeightCol("weight").fit(train_df)


def unit_vectors(size: int) -> list[list[float]]:
    """Return a one-hot vector for each of `size` features."""
    return [[float(row == column) for column in range(size)] for row in range(size)]
