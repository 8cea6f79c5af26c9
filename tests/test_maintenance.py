"""Tests for jobs that modify stored tables: idempotency and preserving unaffected partitions."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from onblock import inputs
from onblock.functions.months import MISSING_MONTH
from onblock.operators.star import with_codes
from onblock.plans import corrections, maintenance
from onblock.plans.gold import read_dimensions
from onblock.schemas import FACT_TABLE, FEED_SCHEMA
from onblock.sources.layers import Layer
from onblock.sources.scratch import materialize
from onblock.sources.tables import MonthPartitionedTable, SwapTable
from tests.comparison import assert_same_rows, expected
from tests.failures import stopped_at
from tests.rows import at, make_delivery, make_df, report, values


@pytest.fixture
def star(spark, lakehouse, awkward_dir) -> Layer:
    prior_facts_df = inputs.table(spark, awkward_dir, "prior_fact")
    maintenance.import_star(
        lakehouse.gold, inputs.prior_members(spark, awkward_dir), prior_facts_df
    )
    return lakehouse.gold


@pytest.fixture(scope="module")
def reports(spark, awkward_dir):
    return materialize(inputs.silver_reports(spark, awkward_dir))


@pytest.fixture(scope="module")
def lookups(spark, awkward_dir):
    return inputs.lookups(spark, awkward_dir)


def _assert_idempotent(star: Layer, job, ignoring: str = "") -> None:
    job()
    snapshots = {
        table: star.read(table).drop(ignoring).toArrow()
        for table in star.declared_tables
    }
    job()
    for table, snapshot in snapshots.items():
        assert_same_rows(star.read(table).drop(ignoring), snapshot)


def _list_files(table_dir: str, partition: str) -> list[Path]:
    files = sorted(Path(table_dir, partition).glob("*.parquet"))
    assert files
    return files


def test_append_facts_is_idempotent(star, reports, lookups):
    append = partial(maintenance.append_facts, star, reports, lookups)
    _assert_idempotent(star, append)


def test_refresh_names_is_idempotent(star, lookups):
    _assert_idempotent(star, lambda: maintenance.refresh_names(star, lookups))


def test_new_dimension_members_do_not_reuse_orphaned_foreign_keys(
    star, reports, lookups
):
    facts_before = with_codes(
        star.read(FACT_TABLE), read_dimensions(star), "left"
    ).toArrow()
    maintenance.add_members(star, reports, lookups)
    assert_same_rows(
        with_codes(star.read(FACT_TABLE), read_dimensions(star), "left"), facts_before
    )


def test_reload_preserves_other_year_partitions_and_assigns_new_ids(
    star, reports, lookups
):
    fact_dir = star.folder(FACT_TABLE)
    other_year_files = _list_files(fact_dir, "year=2000")
    old_ids = values(star.read(FACT_TABLE), "flight_id")
    is_reloaded = col("year") == 2005
    reload = partial(
        maintenance.reload_years, star, reports.filter(is_reloaded), lookups
    )
    _assert_idempotent(star, reload, ignoring="flight_id")
    new_ids = values(star.read(FACT_TABLE).filter(is_reloaded), "flight_id")
    assert _list_files(fact_dir, "year=2000") == other_year_files
    assert len(set(new_ids)) == len(new_ids) and min(new_ids) > max(old_ids)


def test_interrupted_or_repeated_repair_loses_no_facts(
    spark, star, awkward_dir, tmp_path
):
    original_facts = star.read(FACT_TABLE).toArrow()
    with stopped_at(SwapTable, "switch"):
        maintenance.repair_facts(star, str(tmp_path))
    assert_same_rows(star.read(FACT_TABLE), original_facts)

    total_copies = sum(values(maintenance.repair_facts(star, str(tmp_path)), "copies"))
    maintenance.repair_facts(star, str(tmp_path))
    assert (
        total_copies + spark.read.parquet(str(tmp_path)).count()
        == original_facts.num_rows
    )
    expected_facts = expected("fact_repair", awkward_dir).drop_columns("copies")
    assert_same_rows(
        star.read(FACT_TABLE).select(expected_facts.column_names), expected_facts
    )


def test_merge_feed_is_idempotent(spark, awkward_dir, tmp_path):
    raw_df = inputs.raw_reports(spark, awkward_dir)
    target = corrections.store_reports(raw_df, f"{tmp_path}/reports")
    feed_df = inputs.table(spark, awkward_dir, "report_feed")
    for _ in range(2):
        corrections.merge_feed(
            target, feed_df, SwapTable(spark, f"{tmp_path}/quarantine", FEED_SCHEMA)
        )
    assert_same_rows(target.read(), expected("report_upsert", awkward_dir))


def test_late_arriving_stale_version_does_not_restore_withdrawn_report(spark, tmp_path):
    target = corrections.store_reports(
        make_df(spark, [report(), report(month=2)]), f"{tmp_path}/in"
    )
    early_rows = [
        make_delivery(1, "2006-01-09", withdrawn=True),
        make_delivery(2, "2006-01-09", airport=None),
    ]
    late_rows = [make_delivery(3, "2006-01-02", "2006-02-01", carrier="aa ")]
    quarantine = SwapTable(spark, f"{tmp_path}/out", FEED_SCHEMA)
    corrections.merge_feed(target, make_df(spark, early_rows, FEED_SCHEMA), quarantine)
    feed_df = make_df(spark, early_rows + late_rows, FEED_SCHEMA)
    corrections.merge_feed(target, feed_df, quarantine, since=at("2006-02-01"))
    assert values(target.read(), "month") == [2]
    assert values(quarantine.read(), "delivery_id") == [2]


def test_summary_refresh_drops_empty_groups_and_preserves_other_partitions(
    spark, tmp_path
):
    raw_df = make_df(
        spark, [report(month=month) for month in (1, 2, 3)] + [report(carrier="BB")]
    )
    summary = corrections.store_summary(raw_df, str(tmp_path))
    march_partition = f"period={2001 * 12 + 2}"
    files_before = _list_files(summary.path, march_partition)
    feed_rows = [
        make_delivery(1, "2006-01-01", month=1, arr_flights=25),
        make_delivery(2, "2006-01-01", month=1, carrier="bb", arr_delay=None),
        make_delivery(3, "2006-01-01", month=2, withdrawn=True),
    ]
    corrections.refresh_summary(summary, raw_df, make_df(spark, feed_rows, FEED_SCHEMA))
    totals = values(summary.read(), "month", "carrier", "total_flights")
    assert totals == [(1, "AA", 25), (3, "AA", 10)]
    assert _list_files(summary.path, march_partition) == files_before


def test_delivery_for_invalid_month_does_not_recompute_other_months(spark, tmp_path):
    raw_df = make_df(spark, [report(month=month) for month in (None, 0, 13)])
    summary = corrections.store_summary(raw_df, str(tmp_path))
    files_before = _list_files(summary.path, f"period={MISSING_MONTH}")
    feed_df = make_df(
        spark, [make_delivery(1, "2006-01-01", month=13, airport="YYY")], FEED_SCHEMA
    )
    corrections.refresh_summary(
        summary, raw_df.withColumn("arr_flights", lit(1)), feed_df
    )
    assert values(summary.read(), "month", "total_flights") == [
        (None, 10),
        (0, 10),
        (13, 11),
    ]
    assert _list_files(summary.path, f"period={MISSING_MONTH}") == files_before


def test_incremental_feed_run_rewrites_only_months_with_new_deliveries(spark, tmp_path):
    raw_df = make_df(spark, [report(month=month) for month in (1, 2)])
    early_rows = [make_delivery(1, "2006-01-09", month=1, arr_flights=11)]
    late_rows = [make_delivery(2, "2006-02-09", month=2, arr_flights=12)]
    since = at("2006-02-01")
    summary = corrections.apply_feed(
        raw_df, make_df(spark, early_rows, FEED_SCHEMA), str(tmp_path), since
    )
    january_files = _list_files(f"{tmp_path}/reports", f"period={2001 * 12}")
    corrections.apply_feed(
        raw_df,
        make_df(spark, early_rows + late_rows, FEED_SCHEMA),
        str(tmp_path),
        since,
    )
    assert values(summary.read(), "month", "total_flights") == [(1, 11), (2, 12)]
    assert _list_files(f"{tmp_path}/reports", f"period={2001 * 12}") == january_files


def test_interrupted_merge_does_not_overwrite_reinitialized_table(spark, tmp_path):
    feed_df = make_df(
        spark, [make_delivery(1, "2006-01-09", airport="YYY")], FEED_SCHEMA
    )
    quarantine = SwapTable(spark, f"{tmp_path}/out", FEED_SCHEMA)
    target = corrections.store_reports(
        make_df(spark, [report(arr_flights=1)]), f"{tmp_path}/in"
    )
    with stopped_at(MonthPartitionedTable, "replace"):
        corrections.merge_feed(target, feed_df, quarantine)
    corrections.store_reports(make_df(spark, [report(arr_flights=2)]), target.path)
    corrections.merge_feed(target, feed_df, quarantine)
    assert values(target.read(), "airport", "arr_flights") == [("XXX", 2), ("YYY", 10)]
