"""Tests for task memory usage: scan tasks must not hold all their input reports in a hash table."""

import re
from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from onblock.operators import skew
from onblock.operators.names import get_reported_codes
from onblock.operators.skew import count_copies, merge_duplicates
from onblock.registry import discover_queries
from onblock.schemas import AIRPORT
from onblock.sources.scratch import materialize
from onblock.sources.tables import SwapTable, partitions_side_by_side
from tests.rows import values

FULL_ROW_AGGREGATE_PATTERN = r"Aggregate\(keys=\[.*airport_name#.*weather_ct#.*\n"
SCAN_WITHOUT_SHUFFLE_PATTERN = r"(?:(?!.*Exchange).*\n)*?.*FileScan"

QUERIES = [
    "silver_rejects",
    "approx_route_coverage",
    "delay_count_by_cause",
    "delay_minutes_by_cause",
    "delayed_pct",
    "fact_surrogate_key",
    "impute_missing_minutes",
    "yearly_delay_trend",
    "yearly_delay_trend_null_safe",
    "on_time_classifier",
    "silver_clean_strict",
    "cause_correlation",
    "layers_full_run",
    "approx_delay_quantiles",
    "avg_delay_per_delayed",
    "layer_reconciliation",
    "stratified_fact_sample",
    "fact_year_reload",
]


def _executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_reports_are_shuffled_before_deduplication(spark, small_dir, monkeypatch, name):
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        plans.append(_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    plans.append(_executed_plan(discover_queries()[name](spark, small_dir)))
    assert any(re.search(FULL_ROW_AGGREGATE_PATTERN, plan) for plan in plans)
    assert not any(
        re.search(FULL_ROW_AGGREGATE_PATTERN + SCAN_WITHOUT_SHUFFLE_PATTERN, plan)
        for plan in plans
    )


@pytest.mark.parametrize("hot_rows", [0, 50_000])
def test_deduplication_bounds_partition_size_for_large_tables(
    spark, configure, hot_rows
):
    configure({"spark.sql.shuffle.partitions": 2})
    df = spark.range(1_000_000).selectExpr(f"greatest(id, {hot_rows}) AS key", "id")
    partition_ids_df = merge_duplicates(df, ["key"]).select(
        spark_partition_id().alias("task")
    )
    partition_sizes = values(partition_ids_df.groupBy("task").count(), "count")
    assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) < 250_000


@pytest.mark.parametrize("row_count", [10**6, 10**8, 10**10])
def test_rows_per_task_are_bounded_across_table_sizes(row_count):
    assert 100_000 <= row_count / skew.tasks_for(row_count) <= 1_500_000


@pytest.mark.parametrize(
    "name",
    [
        "approx_route_coverage",
        "delay_count_by_cause",
        "delay_minutes_by_cause",
        "delayed_pct",
        "fact_surrogate_key",
        "yearly_delay_trend",
        "yearly_delay_trend_null_safe",
        "on_time_classifier",
        "silver_clean_strict",
        "cause_correlation",
        "approx_delay_quantiles",
        "avg_delay_per_delayed",
        "stratified_fact_sample",
        "fact_year_reload",
    ],
)
def test_reports_are_repartitioned_to_computed_task_count(
    spark, small_dir, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        plans.append(_executed_plan(writer._df))
        original_write(writer, path)

    num_tasks = spark.sparkContext.defaultParallelism + 3
    monkeypatch.setattr(skew, "tasks_for", lambda row_count: num_tasks)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    plans.append(_executed_plan(discover_queries()[name](spark, small_dir)))
    repartition_pattern = (
        rf".*Exchange hashpartitioning\(year#.*, {num_tasks}\), REPARTITION_BY_NUM"
    )
    assert any(
        re.search(FULL_ROW_AGGREGATE_PATTERN + repartition_pattern, plan)
        for plan in plans
    )


def test_deduplication_spreads_hot_key_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(100_000).selectExpr("nullif(id * (id % 2), 0) AS key", "id")
    merged_df = merge_duplicates(df.union(df), ["key"], count_copies)
    assert values(merged_df.groupBy("copies").count(), "copies", "count") == [
        (2, 100_000)
    ]
    partition_sizes_df = (
        merged_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(values(partition_sizes_df, "count")) < 20_000


def test_get_reported_codes_does_not_sort_reports(spark):
    name_expr = "if(id % 3 = 2, null, concat('N', 9 - id % 5)) AS airport_name"
    reports_df = spark.range(300).selectExpr(
        "string(nullif(id % 3, 0)) AS airport", name_expr
    )
    codes_df = get_reported_codes(materialize(reports_df), AIRPORT)
    assert not re.search(
        r"Sort \[.*\n" + SCAN_WITHOUT_SHUFFLE_PATTERN, _executed_plan(codes_df)
    )
    assert dict(codes_df.collect()) == {"1": "N5", "2": None}


def test_partitioned_write_uses_concurrent_writers_to_avoid_sort(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_limit = spark.conf.get(conf_key)
    writer_limits = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    df = spark.range(400, numPartitions=1).selectExpr(
        "id", "int(1987 + id % 40) AS year"
    )
    table = SwapTable(spark, str(tmp_path / "years"), df.schema, ["year"])
    table.replace(df)
    assert values(table.read(), "id", "year") == values(df, "id", "year")
    assert min(writer_limits) > 40 and spark.conf.get(conf_key) == original_limit


def test_writer_limit_is_restored_only_after_last_overlapping_write(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_limit = spark.conf.get(conf_key)
    with ExitStack() as later_write:
        with partitions_side_by_side(spark):
            later_write.enter_context(partitions_side_by_side(spark))
        assert int(spark.conf.get(conf_key)) > 40
    assert spark.conf.get(conf_key) == original_limit
