"""Validators for results that SQL cannot fully specify: surrogate keys, estimates and predictions.

Each validator is named after its query and takes the query result and the data directory.
"""

import bisect
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from onblock.schemas import CAUSE_COUNT_COLUMNS, CAUSE_MINUTE_COLUMNS, ROUTE_KEY
from tests.comparison import assert_matches, expected, expected_facts


def _assert_valid_surrogate_keys(rows: pd.DataFrame) -> None:
    for key in ROUTE_KEY:
        pairs = rows[[key, f"{key}_id"]].drop_duplicates()
        assert pairs[key].is_unique and pairs[f"{key}_id"].is_unique
        assert (pairs[f"{key}_id"] > 0).all()


def _assert_estimates_close(estimates: pd.Series, exact: pd.Series) -> None:
    assert ((estimates - exact).abs() <= np.maximum(0.05 * exact, 2)).all()


def _dated_facts(data_dir: str) -> pd.DataFrame:
    return expected_facts(data_dir).dropna(subset="date")


def _assert_beats_baseline(
    rows: pd.DataFrame, data_dir: str, year: int, enough: int
) -> None:
    assert rows.predicted_percentage.between(0, 100).all()
    if len(rows) >= enough:
        history = _dated_facts(data_dir).query(
            f"year < {year} and 0 <= arr_del15 <= arr_flights"
        )
        overall_percentage = 100 * history.arr_del15.sum() / history.arr_flights.sum()
        model_mae, baseline_mae = (
            np.average(
                (prediction - rows.actual_percentage).abs(), weights=rows.total_flights
            )
            for prediction in (rows.predicted_percentage, overall_percentage)
        )
        assert model_mae <= 0.8 * baseline_mae


def _node_values(result: pa.Table, column: str) -> dict:
    return {(row["kind"], row["code"]): row[column] for row in result.to_pylist()}


def gold_star_build(result: pa.Table, data_dir: str) -> None:
    assert_matches(result, "gold_star_build_without_ids", data_dir)
    rows = result.to_pandas()
    assert rows.flight_id.is_unique and (rows.flight_id > 0).all()
    _assert_valid_surrogate_keys(rows)


def layers_apply_corrections(result: pa.Table, data_dir: str) -> None:
    assert_matches(result, "layers_apply_corrections_without_ids", data_dir)
    ids = result["flight_id"].to_pandas()
    assert ids.is_unique and (ids > 0).all()


def database_gold_append(result: pa.Table, data_dir: str) -> None:
    assert_matches(result, "database_gold_append_without_ids", data_dir)
    _assert_valid_surrogate_keys(result.to_pandas())


def stream_gold_upsert(result: pa.Table, data_dir: str) -> None:
    assert_matches(result, "stream_gold_upsert_without_ids", data_dir)
    _assert_valid_surrogate_keys(result.to_pandas())


def fact_incremental_append(result: pa.Table, data_dir: str) -> None:
    assert_matches(result, "fact_incremental_append_without_ids", data_dir)
    rows = result.to_pandas()
    existing = rows[rows.stored_id.notna()]
    appended = rows[rows.stored_id.isna()]
    assert (existing.flight_id == existing.stored_id).all()
    assert appended.flight_id.is_unique
    assert (appended.flight_id > max(existing.flight_id, default=0)).all()


def dashboard_page_extracts(result: pa.Table, data_dir: str) -> None:
    facts = expected_facts(data_dir)
    rows = result.to_pandas()
    assert not rows.drop(columns="value").duplicated().any()
    source_columns = {
        "total_flights": ["arr_flights"],
        "delayed_flights": ["arr_del15"],
        "on_time_reports": ["on_time_flag"],
        "delay_minutes": CAUSE_MINUTE_COLUMNS,
        "cancelled_flights": ["arr_cancelled"],
        "diverted_flights": ["arr_diverted"],
    }
    assert facts.empty or (rows.page.nunique(), rows.data_set.nunique()) == (2, 6)
    additive = rows[rows.measure.isin(source_columns)]
    for (data_set, measure), cells in additive.groupby(["data_set", "measure"]):
        by_cause = data_set == "causes_by_year" and measure == "delayed_flights"
        amounts = (
            facts[CAUSE_COUNT_COLUMNS if by_cause else source_columns[measure]]
            .astype(float)
            .sum(axis=1)
        )
        assert cells.value.sum() == pytest.approx(amounts.sum())
        for key in ("year", "month", "carrier_name", "airport_name"):
            if key.removesuffix("_name") in data_set:
                expected_totals = amounts.groupby(facts[key]).sum().to_dict()
                assert cells.groupby(key).value.sum().to_dict() == pytest.approx(
                    expected_totals
                )


def approx_distinct_profile(result: pa.Table, data_dir: str) -> None:
    exact = expected("exact_distinct_profile", data_dir).to_pandas()
    rows = result.to_pandas().merge(exact, on=["column_name", "non_null_rows"])
    assert len(rows) == result.num_rows == len(exact)
    _assert_estimates_close(rows.distinct_estimate, rows.distinct_values)


def approx_route_coverage(result: pa.Table, data_dir: str) -> None:
    exact = expected("exact_route_coverage", data_dir).to_pandas()
    rows = result.to_pandas().merge(exact, on=["year", "quarter", "total_flights"])
    assert len(rows) == result.num_rows == len(exact)
    _assert_estimates_close(rows.routes_x, rows.routes_y)
    _assert_estimates_close(rows.airports_x, rows.airports_y)


def approx_delay_quantiles(result: pa.Table, data_dir: str) -> None:
    groups = expected("sorted_minutes_per_delayed_flight", data_dir).to_pylist()
    delays_by_carrier = {group["carrier"]: group["minutes"] for group in groups}
    assert Counter(result["carrier"].to_pylist()) == Counter(delays_by_carrier.keys())
    for row in result.to_pylist():
        delays = delays_by_carrier[row["carrier"]]
        assert (
            row["fact_rows"] == len(delays) and row["p50"] <= row["p90"] <= row["p99"]
        )
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = bisect.bisect_left(delays, row[column]) + 1
            max_rank = bisect.bisect(delays, row[column])
            tolerance = 0.002 * len(delays) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(delays)
                <= max_rank + tolerance
            )


def stratified_fact_sample(result: pa.Table, data_dir: str) -> None:
    columns = ["carrier", "year", "month", "airport", "arr_flights", "arr_delay"]
    sample_counts, population_counts = (
        Counter(tuple(row.values()) for row in table.select(columns).to_pylist())
        for table in (result, expected("gold_star_build_without_ids", data_dir))
    )
    assert sample_counts <= population_counts
    samples = dict(list(result.to_pandas().groupby("carrier")))
    for carrier, facts in expected_facts(data_dir).groupby("carrier"):
        sample = samples[carrier]
        assert sorted(sample.draw) == list(range(1, min(len(facts), 200) + 1))
        assert (sample.carrier_facts == len(facts)).all()
        assert sample.weight.sum() == pytest.approx(len(facts))
        for column in ("year", "month", "arr_flights"):
            thresholds = facts[column].dropna().unique()
            cdfs = [
                (rows[column].to_numpy()[:, None] <= thresholds).mean(0)
                for rows in (sample, facts)
            ]
            assert (abs(cdfs[0] - cdfs[1]) <= 0.2).all()


def carrier_airport_effects(
    result: pa.Table, data_dir: str, iterations: int = 10
) -> None:
    facts = expected_facts(data_dir).query("arr_flights > 0 and arr_del15 >= 0")
    flights = facts.arr_flights.astype(float)
    delayed = facts.arr_del15.astype(float)
    baseline_delayed = flights * delayed.sum() / max(flights.sum(), 1)
    factors = {key: pd.Series(1.0, facts[key].unique()) for key in ROUTE_KEY}
    for key, other_key in [ROUTE_KEY, ROUTE_KEY[::-1]] * iterations:
        divisor = (
            (baseline_delayed * facts[other_key].map(factors[other_key]))
            .groupby(facts[key])
            .sum()
        )
        factors[key] = (delayed.groupby(facts[key]).sum() / divisor).where(
            divisor != 0, 1.0
        )
    totals = {key: flights.groupby(facts[key]).sum() for key in ROUTE_KEY}
    for column, expected_values in (("factor", factors), ("total_flights", totals)):
        by_node = {
            (key, code): value
            for key in ROUTE_KEY
            for code, value in expected_values[key].items()
        }
        assert _node_values(result, column) == pytest.approx(by_node, rel=1e-9)


def network_centrality(result: pa.Table, data_dir: str, iterations: int = 20) -> None:
    facts = expected_facts(data_dir).astype({"arr_flights": float})
    edges = facts.groupby(ROUTE_KEY).arr_flights.sum().loc[lambda flights: flights > 0]
    nodes = sorted(
        {node for route in edges.index for node in zip(ROUTE_KEY, route, strict=True)}
    )
    weights = np.zeros((len(nodes), len(nodes)))
    for route, flights in edges.items():
        endpoints = [nodes.index(node) for node in zip(ROUTE_KEY, route, strict=True)]
        weights[endpoints, endpoints[::-1]] = flights
    scores = uniform = np.ones(len(nodes)) / len(nodes)
    for _ in range(iterations):
        scores = 0.15 * uniform + 0.85 * weights @ (scores / weights.sum(axis=0))
    for column, expected_values in (
        ("score", scores),
        ("links", (weights > 0).sum(axis=0)),
    ):
        by_node = dict(zip(nodes, expected_values, strict=True))
        assert _node_values(result, column) == pytest.approx(by_node, rel=1e-9)


def delay_rate_forecast(result: pa.Table, data_dir: str) -> None:
    assert_matches(result, "forecast_targets", data_dir)
    _assert_beats_baseline(result.to_pandas(), data_dir, year=2005, enough=1000)


def delay_driver_attribution(result: pa.Table, data_dir: str) -> None:
    rows = result.to_pandas()
    assert len(rows) == expected("forecast_targets", data_dir).num_rows
    contributions = rows.filter(like="_points")
    assert np.allclose(
        rows.base_percentage + contributions.sum(axis=1), rows.predicted_percentage
    )
    for top_feature, group in contributions.abs().groupby(rows.main_influence):
        assert np.allclose(group[f"{top_feature}_points"], group.max(axis=1))


def new_route_delay_estimate(result: pa.Table, data_dir: str) -> None:
    assert_matches(result, "new_route_targets", data_dir)
    _assert_beats_baseline(result.to_pandas(), data_dir, year=2004, enough=40)


def on_time_classifier(result: pa.Table, data_dir: str) -> None:
    assert_matches(result, "on_time_targets", data_dir)
    rows = result.to_pandas()
    assert rows.probability.between(0, 1).all()
    if len(rows) >= 1000:
        base_rate = _dated_facts(data_dir).query("year < 2005").on_time_flag.mean()
        model_brier, baseline_brier = (
            ((prediction - rows.on_time_flag) ** 2).mean()
            for prediction in (rows.probability, base_rate)
        )
        assert model_brier <= 0.85 * baseline_brier


def impute_missing_minutes(result: pa.Table, data_dir: str) -> None:
    assert_matches(result, "imputation_targets", data_dir)
    rows = result.to_pandas()
    assert (rows.estimated_delay >= 0).all()
    assert (rows[rows.cause_flights == 0].estimated_delay == 0).all()
    held_out = rows.dropna(subset="arr_delay")
    if len(held_out) >= 1000:
        raw = pd.read_parquet(f"{data_dir}/raw_dataset.parquet").drop_duplicates()
        history = raw[(raw[CAUSE_COUNT_COLUMNS] >= 0).all(axis=1)].query(
            "year < 2005 and arr_delay >= 0"
        )
        baseline = (
            held_out.cause_flights
            * history.arr_delay.sum()
            / history[CAUSE_COUNT_COLUMNS].to_numpy().sum()
        )
        model_mae, baseline_mae = (
            (prediction - held_out.arr_delay).abs().mean()
            for prediction in (held_out.estimated_delay, baseline)
        )
        assert model_mae <= 0.8 * baseline_mae


def airport_cause_clusters(result: pa.Table, data_dir: str) -> None:
    assert_matches(result, "airport_cause_shares", data_dir)
    rows = result.to_pandas()
    shares = rows.filter(like="_share")
    assert rows.cluster.between(0, 3).all()
    assert rows.cluster.nunique() == min(4, len(shares.drop_duplicates()))
    if len(rows):
        centroids = shares.groupby(rows.cluster).mean()
        inertia = (
            (shares.to_numpy() - centroids.loc[rows.cluster].to_numpy()) ** 2
        ).sum()
        squared_distances = (
            (shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2
        ).sum(axis=2)
        assert squared_distances.min(axis=1).sum() >= 0.98 * inertia
        assert (
            len(rows) < 100
            or inertia <= 0.65 * ((shares - shares.mean()) ** 2).to_numpy().sum()
        )
