"""Tests for table storage and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from onblock.functions.months import MISSING_MONTH, INVALID_MONTH
from onblock.schemas import REPORTS_SCHEMA
from onblock.sources import files
from onblock.sources.scratch import materialize, new_scratch_folder
from onblock.sources.tables import (
    MonthPartitionedTable,
    SwapTable,
    get_distinct_periods,
)
from tests.failures import INJECTED_FAILURE_MESSAGE, inject_task_failure, stopped_at
from tests.rows import make_df, report, values

JANUARY, FEBRUARY, MARCH = (2001 * 12 + month for month in range(3))


def test_replace_can_read_from_the_same_table(spark, tmp_path):
    table = SwapTable(spark, f"{tmp_path}/table", REPORTS_SCHEMA)
    assert table.read().isEmpty()
    table.replace(make_df(spark, [report(month=1)]))
    for _ in range(3):
        table.replace(table.read().withColumn("month", col("month") + 1))
    assert values(table.read(), "month") == [4]
    assert values(
        spark.read.parquet(table.path, recursiveFileLookup=True), "month"
    ) == [4]
    assert values(
        spark.read.parquet(f"{tmp_path}/_swap/table/*/previous"), "month"
    ) == [1, 2, 3]


@pytest.mark.parametrize("moves", [1, 2])
@pytest.mark.parametrize("method", ["replace", "replace_partitions"])
def test_swap_interrupted_between_renames_is_recovered(spark, tmp_path, method, moves):
    table = SwapTable(spark, f"{tmp_path}/table", REPORTS_SCHEMA, ["year"])
    table.replace(make_df(spark, [report(year=2001), report(year=None)]))
    with stopped_at(files, "move", after=True, call=moves):
        getattr(table, method)(table.read().withColumn("month", col("month") + 1))
    assert values(table.read(), "year", "month") == [(None, 2), (2001, 2)]


def test_replace_rejects_directory_with_unmanaged_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError, match="another program"):
        SwapTable(spark, str(tmp_path), REPORTS_SCHEMA).replace(make_df(spark, []))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    table = SwapTable(spark, f"{tmp_path}/table", REPORTS_SCHEMA)
    table.replace(make_df(spark, [report(month=1)]))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.replace(
            inject_task_failure(make_df(spark, [report(month=2)] * 20).repartition(2))
        )
    assert values(table.read(), "month") == [1]


def test_append_ignores_uncommitted_output_from_killed_job(spark, tmp_path):
    table = SwapTable(spark, f"{tmp_path}/table", REPORTS_SCHEMA)
    df = make_df(spark, [report(month=2)])
    table.replace(make_df(spark, [report(month=1)]))
    # Output from a completed task is staged here until the job commits.
    df.write.parquet(f"{table.path}/_temporary/0/task_200101010000_0001_m_000000")
    table.append(df)
    assert values(table.read(), "month") == [1, 2]


def test_replace_drops_old_partitions_in_dynamic_overwrite_mode(
    spark, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table = SwapTable(spark, f"{tmp_path}/table", REPORTS_SCHEMA, ["year"])
    for year in (2001, 2002, None):
        table.replace(make_df(spark, [report(year=year)]))
    assert values(table.read(), "year") == [None]


@pytest.fixture
def months(spark, tmp_path) -> MonthPartitionedTable:
    table = MonthPartitionedTable(spark, f"{tmp_path}/months", REPORTS_SCHEMA)
    table.append(make_df(spark, [report(month=month) for month in (1, 2, 3, 13, None)]))
    return table


def test_missing_and_invalid_months_have_dedicated_periods(months):
    assert get_distinct_periods(months.read()) == [
        MISSING_MONTH,
        INVALID_MONTH,
        JANUARY,
        FEBRUARY,
        MARCH,
    ]
    assert months.stored_periods() == {
        MISSING_MONTH,
        INVALID_MONTH,
        JANUARY,
        FEBRUARY,
        MARCH,
    }
    assert values(months.read([INVALID_MONTH]), "month") == [13]
    assert months.read([]).isEmpty()


def test_read_lists_only_requested_partitions(months):
    partition_dirs = {
        Path(file).parent.name for file in months.read([MARCH, MARCH + 1]).inputFiles()
    }
    assert partition_dirs == {f"period={MARCH}"}


def test_replace_clears_target_months_without_rows_and_preserves_other_months(
    spark, months
):
    march_dir = Path(months.path, f"period={MARCH}")
    march_files = sorted(march_dir.iterdir())
    months.replace(
        [JANUARY, FEBRUARY], make_df(spark, [report(month=1, arr_flights=7)])
    )
    assert values(months.read(), "month", "arr_flights") == [
        (None, 10),
        (1, 7),
        (3, 10),
        (13, 10),
    ]
    assert sorted(march_dir.iterdir()) == march_files


def test_interrupted_rewrite_is_recovered_before_next_rewrite(spark, months):
    def add_flight(df):
        return df.withColumn("arr_flights", col("arr_flights") + 1)

    with stopped_at(MonthPartitionedTable, "replace"):
        months.rewrite([JANUARY], add_flight)
    # Simulate the worst-case failure: January's old files are deleted but the new ones are not yet in place.
    months.replace([JANUARY], make_df(spark, []))
    months.rewrite([FEBRUARY], add_flight)
    months.rewrite([FEBRUARY], add_flight)
    rewritten_df = months.read([JANUARY, FEBRUARY, MARCH])
    assert values(rewritten_df, "month", "arr_flights") == [(1, 11), (2, 12), (3, 10)]


def test_materialize_writes_to_session_checkpoint_directory(spark):
    materialized_df = materialize(spark.range(3))
    assert values(materialized_df, "id") == [0, 1, 2]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_make_temporary_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.make_temporary_folder(spark, str(tmp_path))
