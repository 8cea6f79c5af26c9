"""Tests for analytics and model edge cases that the sample data does not cover."""

import random

import pytest
from pyspark.sql.functions import col, desc, expr, least, lit, when

from onblock import inputs
from onblock.analytics import markets, queries, questions
from onblock.analytics.causes import disruption_correlations
from onblock.analytics.estimates import sample_per_carrier
from onblock.analytics.identity import group_airport_codes
from onblock.analytics.restatements import correction_profile
from onblock.models import forecast, on_time
from onblock.models.airport_types import cluster_airports
from onblock.models.imputation import estimate_minutes
from onblock.models.new_routes import estimate_new_routes
from onblock.operators.cleaning import filter_valid_months
from onblock.quality.profile import estimate_distinct_values
from onblock.schemas import CAUSE_MINUTE_COLUMNS, FEED_SCHEMA
from tests import open_results
from tests.comparison import assert_same_rows
from tests.rows import make_delivery, make_df, report, values


def test_yearly_trend_averages_differ_when_delay_cause_is_null(spark):
    complete = report(arr_del15=4, nas_delay=1)
    incomplete = report(arr_del15=4, nas_delay=40, weather_delay=None)
    facts = make_df(spark, [complete, incomplete, report(year=1999, nas_delay=99)])
    assert tuple(questions.yearly_trend(facts, 2000, False).first()) == (
        2001,
        1.0,
        0,
        0.13,
    )
    assert tuple(questions.yearly_trend(facts, 2000, True).first()) == (
        2001,
        1.0,
        0,
        5.13,
    )


def test_correlation_is_null_for_constant_ratio(spark):
    rows = [
        report(
            arr_flights=10 * n, arr_cancelled=n, nas_delay=n * n, weather_delay=-n * n
        )
        for n in range(1, 40)
    ]
    result_df = disruption_correlations(make_df(spark, rows)).filter(
        "correlation IS NOT NULL"
    )
    assert values(result_df, "column_a", "column_b", "correlation") == [
        ("nas_delay", "weather_delay", pytest.approx(-1))
    ]


def test_yearly_change_decomposition_handles_simpsons_paradox(spark):
    def make_route(year: int, airport: str, flights: int, delayed: int) -> dict:
        return report(
            year=year, airport=airport, arr_flights=flights, arr_del15=delayed
        )

    low_delay = [make_route(2001, "CALM", 900, 90), make_route(2002, "CALM", 100, 5)]
    high_delay = [make_route(2001, "BUSY", 100, 50), make_route(2002, "BUSY", 900, 405)]
    new_route = [make_route(2003, "NEW", 100, 21), make_route(2005, "NEW", 100, 0)]
    change_df = markets.decompose_yearly_change(
        make_df(spark, low_delay + high_delay + new_route)
    )
    point_columns = [
        column for column in change_df.columns if column.endswith("_points")
    ]
    assert values(change_df, "year", *point_columns) == [
        pytest.approx((2002, 27, -5, 32, 0, 0)),
        pytest.approx((2003, -20, 0, 0, -10, -10)),
    ]


def test_others_percentage_is_null_for_single_carrier_airport(spark):
    multi_carrier = [report(carrier="BB", arr_del15=1), report(arr_del15=3)]
    rows = [
        *multi_carrier,
        report(airport="YYY"),
        report(airport="YYY", carrier="BB", arr_flights=0),
    ]
    columns = [
        "concentration",
        "leading_carrier",
        "leader_percentage",
        "others_percentage",
    ]
    assert values(markets.hub_dominance(make_df(spark, rows)), "airport", *columns) == [
        ("XXX", 0.5, "AA", 30, 10),
        ("YYY", 1, "AA", 0, None),
    ]


def test_unchanged_redelivery_is_not_counted_as_restatement(spark):
    feed = [
        *(
            make_delivery(month, "2006-01-01", month=month, arr_del15=1)
            for month in (1, 2, 3)
        ),
        make_delivery(4, "2006-03-01", month=1, arr_del15=1, carrier=" aa"),
        make_delivery(5, "2006-01-03", month=2, arr_del15=5),
        make_delivery(6, "2006-01-05", month=3, withdrawn=True),
    ]
    (profile,) = correction_profile(make_df(spark, feed * 2, FEED_SCHEMA)).collect()
    assert tuple(profile) == ("AA", 3, 1, 1, 3.0, 10.0, 30.0, 20.0)


@pytest.mark.parametrize("shuffled", [False, True])
def test_groups_airport_codes_transitively_by_shared_name(spark, shuffled):
    codes = [f"C{i:03}" for i in range(200)]
    if shuffled:
        random.Random(5).shuffle(codes)
    chain = [
        (code, f"name {i + offset}")
        for i, code in enumerate(codes)
        for offset in (0, 1)
    ]
    same_name = [(f"h{i:03} ", "Municipal") for i in range(500)]
    blanks = [
        ("L1", ""),
        ("L2", " "),
        ("L3", None),
        (" ", "name 0"),
        (" ", "Municipal"),
    ]
    rows = [
        report(airport=code, airport_name=name)
        for code, name in chain + same_name + blanks
    ]
    groups_df = (
        group_airport_codes(make_df(spark, rows))
        .groupBy("group_code", "group_size")
        .count()
    )
    assert values(groups_df, "group_code", "group_size", "count") == [
        ("C000", 200, 200),
        ("H000", 500, 500),
        ("L1", 1, 1),
        ("L2", 1, 1),
        ("L3", 1, 1),
    ]


@pytest.mark.parametrize("iterations", [1, 2, 3])
@pytest.mark.parametrize("name", ["network_centrality", "carrier_airport_effects"])
def test_runs_requested_number_of_iterations(spark, awkward_dir, name, iterations):
    result = getattr(queries, name)(spark, awkward_dir, iterations).toArrow()
    getattr(open_results, name)(result, awkward_dir, iterations)


def test_distinct_estimates_stay_accurate_beyond_sketch_size(spark):
    columns = ["id", "id % 50000 / 7 AS fraction", "string(id % 3) AS text"]
    df = spark.range(600_000).selectExpr(*columns)
    assert values(estimate_distinct_values(df), "column_name", "distinct_estimate") == [
        ("fraction", pytest.approx(50_000, rel=0.03)),
        ("id", pytest.approx(600_000, rel=0.03)),
        ("text", 3),
    ]


def test_sample_depends_on_seed_but_not_row_order(spark):
    facts = spark.range(3000).withColumn(
        "carrier", when(col("id") < 5, "BB").otherwise("AA")
    )

    def collect_sample(df, seed: int) -> list:
        return values(sample_per_carrier(df, col("id"), ["id"], 50, seed), "draw", "id")

    assert len(collect_sample(facts, 1)) == 55
    reordered_df = facts.orderBy(desc("id")).repartition(3)
    assert (
        collect_sample(facts, 1)
        == collect_sample(reordered_df, 1)
        != collect_sample(facts, 2)
    )


def test_clustering_separates_rare_airport_types_in_imbalanced_data(spark):
    common = [report(airport=f"A{i}", carrier_delay=10) for i in range(300)]
    rare = [
        report(airport=column, **{column: 10}) for column in CAUSE_MINUTE_COLUMNS[1:4]
    ]
    clustered_df = cluster_airports(make_df(spark, common + rare), types=4, seed=0)
    cluster_sizes_df = clustered_df.groupBy("cluster").count()
    assert values(cluster_sizes_df, "count") == [1, 1, 1, 300]


def _mask_delay_outcomes(df, condition: str):
    """Alter the delay outcomes of valid rows matching the condition, to detect target leakage."""
    masked_outcomes = {
        "arr_del15": least("arr_del15", lit(0)),
        "arr_delay": col("arr_delay") * 0.001,
    }
    should_mask = expr(condition) & col("arr_del15").between(0, col("arr_flights"))
    return df.withColumns(
        {
            name: when(should_mask, masked).otherwise(col(name))
            for name, masked in masked_outcomes.items()
        }
    )


def test_forecast_does_not_leak_current_or_future_outcomes(spark, small_dir, tmp_path):
    def forecast_through_march(facts):
        features = forecast.build_route_features(facts, 2005)
        forecast.train(features, 2005, str(tmp_path))
        predictions = forecast.Forecaster(str(tmp_path)).predict(features, 2005)
        return predictions.filter("date <= '2005-03-01'").drop("actual_percentage")

    facts = inputs.facts(spark, small_dir)
    masked_facts = _mask_delay_outcomes(facts, "year = 2005 AND month >= 3")
    assert_same_rows(
        forecast_through_march(masked_facts), forecast_through_march(facts)
    )


def test_other_models_do_not_leak_test_set_outcomes(spark, small_dir, tmp_path):
    raw_df = inputs.raw_reports(spark, small_dir)
    facts = filter_valid_months(inputs.facts(spark, small_dir))
    on_time.train(facts.filter("year < 2005"), str(tmp_path))
    for input_df, predict in [
        (facts, lambda df: estimate_new_routes(df, 2004).drop("actual_percentage")),
        (facts, lambda df: on_time.predict(df, str(tmp_path)).drop("on_time_flag")),
        (raw_df, lambda df: estimate_minutes(df, 2005).drop("arr_delay")),
    ]:
        assert_same_rows(
            predict(_mask_delay_outcomes(input_df, "year >= 2005")), predict(input_df)
        )
