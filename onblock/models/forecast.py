"""Forecast each route's delay rate one month ahead and attribute the forecast to its features.

Each feature is the log ratio of observed to expected delayed flights, using prior months only.
Features cover the carrier, the airport (adjusted for its carriers), and the airport's seasonality
and recent route history (both adjusted for carrier and airport). A linear regression on the log
delay rate learns their weights. Unseen codes have no history, so their features are 0.
"""

import math

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from onblock.functions.measures import row_sum, sum_aggregates
from onblock.functions.months import month_number_to_date
from onblock.models.training import (
    fit,
    compute_overall_delay_rate,
    filter_plausible_facts,
    smoothed_ratio,
    unit_vectors,
)
from onblock.operators.summary import monthly_traffic
from onblock.schemas import ROUTE_KEY
from onblock.sources.scratch import materialize

# Feature groups for which `explain` reports a contribution.
_FEATURE_GROUPS = {
    "carrier": ["carrier_level"],
    "airport": ["airport_level"],
    "season": ["season_level"],
    "history": ["last_year_level", "last_month_level"],
}
_FEATURES = [feature for features in _FEATURE_GROUPS.values() for feature in features]

# Number of expected delayed flights at which the history and the prior have equal weight.
_LEVEL_PRIOR_WEIGHT = 40
_SEASON_PRIOR_WEIGHT = 200


def _trailing_window(*keys: Column | str, months: int | None = None) -> WindowSpec:
    start = Window.unboundedPreceding if months is None else -months
    return Window.partitionBy(*keys).orderBy("month_number").rangeBetween(start, -1)


def _smoothed_log_ratio(
    window: WindowSpec, prior_weight: float = _LEVEL_PRIOR_WEIGHT
) -> Column:
    observed, expected = (
        F.sum(column).over(window) for column in ("delayed_flights", "expected")
    )
    return log(smoothed_ratio(observed, expected, prior_weight))


def _before(year: int) -> Column:
    return col("month_number") < year * 12


def build_route_features(facts_df: DataFrame, first_test_year: int) -> DataFrame:
    """Build and materialize traffic totals and features, with one row per route and month.

    Carriers are pre-aggregated by month before windowing to avoid skew, as one carrier may have a
    large share of all routes. The other windows all partition by airport and share one shuffle.
    """
    routes_df = materialize(
        monthly_traffic(filter_plausible_facts(facts_df), *ROUTE_KEY)
    )
    baseline_delays = col("total_flights") * compute_overall_delay_rate(
        routes_df.filter(_before(first_test_year))
    )
    carriers_df = materialize(
        routes_df.groupBy("carrier", "month_number")
        .agg(
            *sum_aggregates("delayed_flights"), F.sum(baseline_delays).alias("expected")
        )
        .select(
            "carrier",
            "month_number",
            _smoothed_log_ratio(_trailing_window("carrier")).alias("carrier_level"),
        )
    )
    season_window = _trailing_window("airport", col("month_number") % 12)
    return materialize(
        routes_df.join(carriers_df, ["carrier", "month_number"])
        .withColumn("expected", baseline_delays * exp("carrier_level"))
        .withColumn("airport_level", _smoothed_log_ratio(_trailing_window("airport")))
        .withColumn("expected", col("expected") * exp("airport_level"))
        .withColumns(
            {
                "season_level": _smoothed_log_ratio(
                    season_window, _SEASON_PRIOR_WEIGHT
                ),
                "last_year_level": _smoothed_log_ratio(
                    _trailing_window("airport", "carrier", months=12)
                ),
                "last_month_level": _smoothed_log_ratio(
                    _trailing_window("airport", "carrier", months=1)
                ),
            }
        )
        .drop("expected")
    )


def train(features_df: DataFrame, first_test_year: int, model_path: str) -> None:
    """Fit the model on the months before `first_test_year` and save it."""
    train_df = features_df.filter(_before(first_test_year))
    overall_rate = compute_overall_delay_rate(train_df)
    delay_rate = smoothed_ratio(
        col("delayed_flights"), col("total_flights"), 2, towards=overall_rate
    )
    prior_vectors = [[0.0] * len(_FEATURES), *unit_vectors(len(_FEATURES))]
    model = fit(
        LinearRegression(solver="normal", regParam=1e-6),
        train_df,
        _FEATURES,
        label=log(delay_rate),
        weight=col("total_flights"),
        prior=[(vector, math.log(overall_rate)) for vector in prior_vectors],
    )
    model.write().overwrite().save(f"{model_path}/regression")


class Forecaster:
    """Loads a saved linear model and applies it as a native column expression."""

    def __init__(self, model_path: str) -> None:
        model = LinearRegressionModel.load(f"{model_path}/regression")
        weights = dict(
            zip(_FEATURES, model.coefficients.toArray().tolist(), strict=True)
        )
        self._base = min(100.0, 100 * math.exp(model.intercept))
        self._effects = {
            group: row_sum(col(feature) * weights[feature] for feature in features)
            for group, features in _FEATURE_GROUPS.items()
        }
        self._total_effect = row_sum(self._effects.values())
        self._prediction = least(self._base * exp(self._total_effect), lit(100.0))

    def predict(self, features_df: DataFrame, first_year: int) -> DataFrame:
        """Return predicted and actual delay percentages per route and month from `first_year`."""
        return self._select(
            features_df,
            first_year,
            col("total_flights"),
            col("delay_percentage").alias("actual_percentage"),
        )

    def explain(self, features_df: DataFrame, first_year: int) -> DataFrame:
        """Return each feature group's contribution to the forecast, in percentage points.

        Effects are multiplicative, so the difference from the baseline is allocated in proportion
        to their logarithms. Contributions sum exactly to that difference and are order-independent.
        """
        points_per_effect = when(
            F.abs(self._total_effect) < 1e-9, self._base
        ).otherwise(try_divide(self._prediction - self._base, self._total_effect))
        contributions = [
            (effect * points_per_effect).alias(f"{group}_points")
            for group, effect in self._effects.items()
        ]
        magnitudes = [
            struct(F.abs(effect).alias("size"), lit(group).alias("name"))
            for group, effect in self._effects.items()
        ]
        largest = greatest(*magnitudes)
        top_group = when(largest["size"] > 0, largest["name"]).alias("main_influence")
        baseline = lit(self._base).alias("base_percentage")
        return self._select(
            features_df, first_year, top_group, baseline, *contributions
        )

    def _select(
        self, features_df: DataFrame, first_year: int, *extra_columns: Column
    ) -> DataFrame:
        return features_df.filter(~_before(first_year)).select(
            *ROUTE_KEY,
            month_number_to_date(col("month_number")).alias("date"),
            *extra_columns,
            self._prediction.alias("predicted_percentage"),
        )
