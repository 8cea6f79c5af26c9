"""Impute missing delay minutes from a report's delayed flight counts.

A regression estimates the minutes per delayed flight for each cause. Delay durations vary widely
between carriers, so the estimate is then scaled by a per-carrier factor.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit

from onblock.functions.measures import ON_TIME_LIMIT_MINUTES, row_sum, cause_flights
from onblock.functions.text import standardized
from onblock.models.training import fit, smoothed_ratio, unit_vectors
from onblock.operators.cleaning import without_repeats
from onblock.schemas import CAUSE_COUNT_COLUMNS, REPORT_KEY
from onblock.sources.scratch import materialize

# Number of expected minutes at which a carrier's history and the prior have equal weight.
_PRIOR_WEIGHT_MINUTES = 5000


def _fit_typical_minutes(train_df: DataFrame) -> Column:
    """Regress delay minutes on cause counts across all carriers and return the prediction."""
    min_delay = float(ON_TIME_LIMIT_MINUTES)
    model = fit(
        LinearRegression(solver="normal", fitIntercept=False, regParam=1e-9),
        train_df.filter(col("cause_flights") > 0),
        CAUSE_COUNT_COLUMNS,
        label=col("arr_delay"),
        # Use inverse-variance weights: the variance of a sum of delays grows with their count.
        weight=1 / col("cause_flights"),
        prior=[
            ([0.0] * len(CAUSE_COUNT_COLUMNS), 0.0),
            *((vector, min_delay) for vector in unit_vectors(len(CAUSE_COUNT_COLUMNS))),
        ],
    )
    coefficients = zip(
        CAUSE_COUNT_COLUMNS, model.coefficients.toArray().tolist(), strict=True
    )
    return row_sum(col(column) * max(minutes, 0.0) for column, minutes in coefficients)


def estimate_minutes(raw_df: DataFrame, first_test_year: int) -> DataFrame:
    """Estimate delay minutes where they are missing and, for evaluation, in the test years."""
    minutes, year = col("arr_delay"), col("year")
    valid_df = raw_df.filter(
        cause_flights().isNotNull() & (least(*CAUSE_COUNT_COLUMNS) >= 0)
    )
    reports_df = materialize(
        without_repeats(valid_df).select(
            *REPORT_KEY,
            *CAUSE_COUNT_COLUMNS,
            cause_flights().alias("cause_flights"),
            "arr_delay",
            standardized("carrier").alias("standard_carrier"),
        )
    )
    train_df = reports_df.filter((year < first_test_year) & (minutes >= 0))
    baseline = _fit_typical_minutes(train_df)
    factor = smoothed_ratio(
        F.sum(minutes), F.sum(baseline), _PRIOR_WEIGHT_MINUTES
    ).alias("factor")
    carriers_df = materialize(train_df.groupBy("standard_carrier").agg(factor))
    estimate = (baseline * coalesce("factor", lit(1.0))).alias("estimated_delay")
    return (
        reports_df.filter(
            minutes.isNull() | ((year >= first_test_year) & (minutes >= 0))
        )
        .join(carriers_df, "standard_carrier", "left")
        .select(*REPORT_KEY, "cause_flights", "arr_delay", estimate)
    )
