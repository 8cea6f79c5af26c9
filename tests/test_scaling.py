"""Tests for query plan properties that only matter on large or skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    get,
    input_file_name,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from onblock import inputs
from onblock.analytics import queries
from onblock.analytics.estimates import prefilter_lowest_hashes, sample_per_carrier
from onblock.operators.landing import parse_records
from onblock.operators.names import resolve_code_names, with_standard_name
from onblock.operators.numbering import GlobalOrder
from onblock.operators.skew import replicate_rows, null_safe_anti_join
from onblock.operators.star import to_fact_rows, with_flight_ids, with_stable_flight_ids
from onblock.plans import reports
from onblock.quality.lookups import find_unmatched_codes
from onblock.schemas import CARRIER
from onblock.sources.scratch import materialize
from tests.rows import report, values

ROWS = 60_000

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


def _final_plan(df: DataFrame) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _largest_share(df: DataFrame, partition_fn=spark_partition_id) -> float:
    row_counts = values(
        df.select(partition_fn().alias("part")).groupBy("part").count(), "count"
    )
    return max(row_counts) / sum(row_counts)


@pytest.fixture
def as_if_large(configure) -> None:
    """Disable automatic broadcast joins and lower AQE thresholds to simulate a large dataset."""
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )


@pytest.fixture(scope="module")
def skewed_reports(spark) -> DataFrame:
    """Return skewed reports in which half the rows are identical except for `nas_ct`."""
    carrier = when(col("id") % 2 == 0, "AA").otherwise(F.hex(col("id") % 5000))
    columns = {name: lit(value) for name, value in report().items()}
    columns |= {"carrier": carrier, "nas_ct": col("id").cast("int")}
    return materialize(
        spark.range(ROWS, numPartitions=8).withColumns(columns).drop("id")
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("join", ["names", "ids", "keys"])
def test_skew_join_splits_hot_key_when_other_side_is_too_large_to_broadcast(
    skewed_reports, join
):
    dim_df = skewed_reports.select(
        "carrier", "carrier_name", col("nas_ct").alias("carrier_id")
    )
    joined_df = {
        "names": with_standard_name(skewed_reports, dim_df.drop("carrier_id"), CARRIER),
        "ids": to_fact_rows(skewed_reports, {CARRIER: dim_df}),
        "keys": null_safe_anti_join(
            skewed_reports, dim_df.select("carrier").filter("carrier <> 'AA'")
        ),
    }[join]
    assert "skew=true" in _final_plan(joined_df)


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_and_running_totals_continue_across_range_partitions(spark):
    global_order = GlobalOrder(spark.range(ROWS).repartition(5), [desc("id")])
    running_total, grand_total = global_order.running_total("id")
    numbered_df = global_order.with_columns(
        place=global_order.row_number(), so_far=running_total
    )
    assert grand_total == sum(range(ROWS))
    assert len(numbered_df.inputFiles()) > 8
    is_correct = f"place = {ROWS} - id AND so_far = {grand_total} - id * (id - 1) / 2"
    assert numbered_df.filter(is_correct).count() == ROWS


@pytest.mark.usefixtures("as_if_large")
def test_stable_id_assignment_distributes_tied_rows_across_tasks(skewed_reports):
    numbered_df = with_stable_flight_ids(skewed_reports)
    repartitioned_df = with_stable_flight_ids(skewed_reports.repartition(3))
    assert values(numbered_df, "flight_id") == list(range(1, ROWS + 1))
    assert values(numbered_df, "flight_id", "nas_ct") == values(
        repartitioned_df, "flight_id", "nas_ct"
    )
    assert _largest_share(numbered_df, input_file_name) < 0.15


@pytest.mark.usefixtures("as_if_large")
def test_large_year_is_written_in_parallel_with_unique_ids(skewed_reports):
    facts_df = with_flight_ids(skewed_reports.repartition(8), after=100)
    ids = values(facts_df, "flight_id", "nas_ct")
    assert len({flight_id for flight_id, _ in ids}) == ROWS and ids[0][0] > 100
    assert _largest_share(materialize(facts_df), input_file_name) < 0.3


def test_replicate_rows_distributes_large_group_across_tasks(spark):
    groups_df = spark.range(3).withColumn(
        "copies", get(lit([0, 1, 10_001]), expr("int(id)"))
    )
    replicated_df = replicate_rows(groups_df, chunk_size=100)
    assert values(replicated_df, "id", "copy") == [(1, 1)] + [
        (2, copy) for copy in range(1, 10_002)
    ]
    assert _largest_share(replicated_df) < 0.3


@pytest.mark.parametrize(
    "query", [queries.worst_airports_by_year, queries.stratified_fact_sample]
)
def test_top_n_queries_apply_window_group_limit_before_shuffle(spark, small_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", _final_plan(query(spark, small_dir))
    )


def test_filters_are_pushed_down_through_deduplication(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = _final_plan(queries.yearly_delay_trend(spark, small_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(year,2000\)", plan)


def test_resolve_code_names_avoids_full_row_deduplication(spark, small_dir):
    reports_df = inputs.silver_reports(spark, small_dir)
    lookup_df = inputs.lookup(spark, small_dir, CARRIER)
    assert "weather_ct" not in _final_plan(
        resolve_code_names(reports_df, lookup_df, CARRIER)
    )


def test_report_queries_prune_year_partitions(spark, small_dir):
    results = reports.run_report_queries(
        inputs.build_gold_layer(spark, small_dir), reports.REPORT_QUERIES
    )
    plan = _final_plan(results["yearly_delay_trend_null_safe"])
    assert re.search(r"PartitionFilters: \[[^\]]*year#\d+ >= 2000", plan)


def test_parse_records_codegen_stays_below_jit_size_limit(
    spark, small_dir, configure, capsys
):
    configure({"spark.sql.adaptive.enabled": False})
    parse_records(inputs.delivered_files(spark, small_dir)).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_find_unmatched_codes_scans_reports_once_for_both_dimensions(spark, small_dir):
    reports_df = inputs.silver_reports(spark, small_dir)
    lookups = inputs.lookups(spark, small_dir)
    plan = _final_plan(find_unmatched_codes(reports_df, lookups))
    assert len(re.findall(r"FileScan parquet \[year#", plan)) == 1


def test_reports_are_aggregated_before_sorting_to_resolve_names(spark, small_dir):
    plan = _final_plan(queries.otp_by_carrier(spark, small_dir))
    plan_nodes = re.findall(
        r"Exchange|SortAggregate", plan.partition("FileScan parquet [year#")[0]
    )
    assert plan_nodes[-2:] == ["Exchange", "Exchange"]


def test_query_on_stored_layers_prunes_unused_columns(spark, lakehouse, small_dir):
    loaded_lakehouse = lakehouse._replace(
        gold=inputs.build_gold_layer(spark, small_dir)
    )
    assert "weather_ct" not in _final_plan(
        queries.route_rolling_year(spark, loaded_lakehouse)
    )


def test_large_sample_prefilters_rows_before_sorting(skewed_reports):
    hashed_df = skewed_reports.withColumn("lot", xxhash64(lit(1), "nas_ct")).filter(
        "carrier = 'AA'"
    )
    assert 5000 <= prefilter_lowest_hashes(hashed_df, 5000).count() < 11_000
    sample_df = sample_per_carrier(
        hashed_df, col("nas_ct"), ["nas_ct"], size=5000, seed=1
    )
    lowest_hash_keys = [key for _, key in values(hashed_df, "lot", "nas_ct")[:5000]]
    assert values(sample_df, "draw", "nas_ct") == list(enumerate(lowest_hash_keys, 1))
