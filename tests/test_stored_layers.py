"""Tests for queries and corrections on layers that are already loaded."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from onblock.plans import corrections, gold, load, maintenance, reports, silver
from onblock.plans.layer_corrections import QUARANTINE_TABLE, apply_corrections
from onblock.plans.queries import gold_star_audit
from onblock.quality.queries import fact_load_diff
from onblock.registry import discover_queries
from onblock.schemas import CARRIER, CLEANED_TABLE, FACT_TABLE, FEED_SCHEMA, RAW_TABLE
from onblock.session import run_concurrently
from onblock.sources.layers import Lakehouse, Layer
from tests.comparison import assert_same_rows
from tests.failures import stopped_at
from tests.rows import make_delivery, make_df, report, values


@pytest.fixture
def layers(spark, lakehouse) -> Lakehouse:
    """Return a lakehouse loaded with one report each for January and February of 2004 and 2005."""
    raw_rows = [
        report(year=y, month=m, arr_del15=m) for y in (2004, 2005) for m in (1, 2)
    ]
    lakehouse.bronze.publish({RAW_TABLE: make_df(spark, raw_rows)})
    load.run_stages(load.build_transform_stages(lakehouse.bronze, lakehouse), lakehouse)
    return lakehouse


def _filter_silver(layers: Lakehouse, condition: str, **overrides) -> None:
    filtered_df = (
        layers.silver.read(CLEANED_TABLE).filter(condition).withColumns(overrides)
    )
    layers.silver.publish({CLEANED_TABLE: filtered_df})


def test_audit_detects_violations_in_stored_star_schema(spark, layers):
    corrupted_df = (
        layers.gold.read(FACT_TABLE)
        .filter("month = 1")
        .withColumn("total_delay", lit(-1.0))
    )
    layers.gold.publish({FACT_TABLE: corrupted_df})
    failed_df = gold_star_audit(spark, layers).filter("NOT passed")
    assert values(failed_df, "rule", "violations") == [
        ("derived_columns", 2),
        ("no_row_missing", 2),
    ]


def test_queries_match_sql_reports_when_gold_has_rows_not_in_silver(
    spark, layers, tmp_path
):
    for job, year in (
        (maintenance.append_facts, 2006),
        (maintenance.reload_years, 2005),
    ):
        _filter_silver(layers, "year >= 2005", year=lit(year), carrier=lit("BB"))
        job(
            layers.gold,
            layers.silver.read(CLEANED_TABLE),
            silver.read_lookups(layers.silver),
        )
    maintenance.repair_facts(layers.gold, str(tmp_path))
    results = reports.run_report_queries(layers.gold, reports.REPORT_QUERIES)

    def assert_query_matches_report(name: str) -> None:
        assert_same_rows(discover_queries()[name](spark, layers), results[name])

    run_concurrently(spark, assert_query_matches_report, results)
    assert values(results["yearly_delay_trend_null_safe"], "year") == [2004, 2005, 2006]


def test_month_filters_prune_year_partitions(spark, layers, configure, monkeypatch):
    def assert_pruned(df, table: str) -> None:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert re.search(
            rf"FileScan .*\.{table}\[.*PartitionFilters: \[[^\]]*= 2005", plan
        ), plan

    configure({"spark.sql.maxMetadataStringLength": 1000})
    _filter_silver(layers, "year = 2005")
    cleaned_df = layers.silver.read(CLEANED_TABLE)
    feed_df = make_df(spark, [], FEED_SCHEMA)
    assert_pruned(fact_load_diff(spark, layers), FACT_TABLE)
    assert_pruned(gold_star_audit(spark, layers), FACT_TABLE)
    raw_df = layers.bronze.read(RAW_TABLE)
    months_df = cleaned_df.select("year", "month")
    assert_pruned(corrections.summarize_months(raw_df, feed_df, months_df), RAW_TABLE)
    appended_dfs = {}
    monkeypatch.setattr(
        Layer, "append", lambda self, table, df: appended_dfs.update({table: df})
    )
    maintenance.append_facts(
        layers.gold, cleaned_df, silver.read_lookups(layers.silver)
    )
    assert_pruned(appended_dfs[FACT_TABLE], FACT_TABLE)


def test_corrections_update_all_layers_after_retry_and_preserve_unaffected_data(
    spark, layers
):
    def list_2004_files() -> set[Path]:
        return set(Path(layers.gold.location).parent.glob("*/*/year=2004/*.parquet"))

    february_ids = values(
        layers.gold.read(FACT_TABLE).filter("month = 2"), "year", "flight_id"
    )
    files_before = list_2004_files()
    first_batch = [
        make_delivery(1, "2006-01-09", year=2005, carrier=" aa", withdrawn=True),
        make_delivery(2, "2006-01-09", year=2006, carrier="bb"),
        make_delivery(3, "2006-01-09", year=2007),
        make_delivery(4, "2006-01-09", airport=None),
    ]
    with stopped_at(Layer, "replace_years", after=True, call=3):
        apply_corrections(make_df(spark, first_batch, FEED_SCHEMA), layers)
    apply_corrections(make_df(spark, first_batch, FEED_SCHEMA), layers)
    stale_delivery = make_delivery(5, "2006-01-02", year=2005)
    second_batch = [
        stale_delivery,
        make_delivery(6, "2006-02-01", year=2007, withdrawn=True),
    ]
    apply_corrections(make_df(spark, second_batch, FEED_SCHEMA), layers)

    expected_months = [(2004, 1), (2004, 2), (2005, 2), (2006, 1)]
    for layer, table in zip(
        layers, (RAW_TABLE, CLEANED_TABLE, FACT_TABLE), strict=True
    ):
        assert values(layer.read(table), "year", "month") == expected_months
    facts_df = gold.read_facts(layers.gold)
    assert values(facts_df.filter("month = 2"), "year", "flight_id") == february_ids
    carriers_df = layers.gold.read(CARRIER.table)
    assert values(carriers_df, "carrier_id", "carrier") == [(1, "AA"), (2, "BB")]
    assert values(layers.bronze.read(QUARANTINE_TABLE), "delivery_id") == [4]
    assert files_before and list_2004_files() == files_before
