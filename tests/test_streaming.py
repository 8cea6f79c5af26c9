"""Tests for streaming jobs: state across micro-batches and recovery from mid-batch failures."""

import gzip
import os
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from onblock import inputs
from onblock.plans.queries import landing_ingest
from onblock.schemas import CARRIER, FEED_SCHEMA, MINUTE_COLUMNS
from onblock.sources.tables import MonthPartitionedTable
from onblock.streaming.current import StreamingStarSchema, MonthlyPunctuality
from onblock.streaming.inbox import feed_stream, landing_stream
from onblock.streaming.job import StreamingJob
from onblock.streaming.landing import LandingIngest
from onblock.streaming.monitoring import OverdueReports
from onblock.streaming.queries import stream_landing_ingest
from onblock.streaming.silver import SilverCleaning
from tests.failures import stopped_at
from tests.rows import (
    at,
    make_delivery,
    make_file_lines,
    make_df,
    values,
    write_data_dir,
)


def _process_deliveries(job: StreamingJob, deliveries) -> None:
    df = (
        make_df(job.spark, deliveries, FEED_SCHEMA)
        if isinstance(deliveries, list)
        else deliveries
    )
    df.write.mode("append").parquet(f"{job.folder}/inbox")
    job.catch_up(feed_stream(job.spark, f"{job.folder}/inbox"))


def test_silver_deduplicates_across_batches_in_single_run(spark, tmp_path):
    job = SilverCleaning(spark, str(tmp_path))
    inbox = f"{tmp_path}/inbox"
    for i, overrides in enumerate([{}, {"arr_delay": -0.0}, {"carrier": "aa"}]):
        df = make_df(
            spark, [make_delivery(i, f"200{i}-01-01", **overrides)], FEED_SCHEMA
        )
        df.write.mode("append").parquet(inbox)
    conf_before = spark.conf.getAll
    query = job.start(feed_stream(spark, inbox, files_per_batch=1))
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    assert values(job.read(), "carrier") == ["AA", "AA"]
    assert spark.conf.getAll == conf_before


def test_log_compaction_preserves_tombstones_when_interrupted(
    spark, empty_dir, tmp_path
):
    job = StreamingStarSchema(spark, str(tmp_path), inputs.lookups(spark, empty_dir))
    job.facts = replace(job.facts, batches_per_compaction=2)
    _process_deliveries(
        job,
        [make_delivery(1, "2006-01-05"), make_delivery(2, "2006-01-05", airport="YYY")],
    )
    with stopped_at(MonthPartitionedTable, "replace"):
        _process_deliveries(job, [make_delivery(3, "2006-01-09", withdrawn=True)])
    job.catch_up(feed_stream(spark, f"{job.folder}/inbox"))
    assert values(job.facts.read(), "delivery_id") == [2, 3]
    assert len(job.facts.read().inputFiles()) == 1
    _process_deliveries(job, [make_delivery(4, "2006-01-07", arr_flights=99)])
    assert values(job.read(), "airport", "arr_flights") == [("YYY", 10)]


def test_single_correction_updates_large_month_incrementally(
    spark, empty_dir, tmp_path
):
    deliveries = [make_delivery(i, "2006-01-05", airport=f"A{i}") for i in range(200)]
    correction_df = make_df(
        spark,
        [make_delivery(999, "2006-01-09", airport="A7", arr_flights=3)],
        FEED_SCHEMA,
    )
    star_job = StreamingStarSchema(
        spark, f"{tmp_path}/star", inputs.lookups(spark, empty_dir)
    )
    _process_deliveries(star_job, deliveries)
    files_before = set(star_job.facts.read().inputFiles())
    _process_deliveries(star_job, correction_df)
    files_after = set(star_job.facts.read().inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*files_after - files_before).count() == 1
    )

    totals_job = MonthlyPunctuality(spark, f"{tmp_path}/totals")
    _process_deliveries(totals_job, deliveries)
    correction_df.write.mode("append").parquet(f"{totals_job.folder}/inbox")
    query = totals_job.start(feed_stream(spark, f"{totals_job.folder}/inbox"))
    query.awaitTermination()
    (state_metrics,) = query.lastProgress.stateOperators
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (200, 1)
    assert values(totals_job.read(), "reports", "total_flights") == [(200, 1993)]


def test_batch_cleans_up_temporary_tables(spark, empty_dir, tmp_path):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"), "onblock")
    paths_before = set(scratch_dir.glob("step-*"))
    job = StreamingStarSchema(spark, str(tmp_path), inputs.lookups(spark, empty_dir))
    _process_deliveries(job, [make_delivery(1, "2006-01-05")])
    assert set(scratch_dir.glob("step-*")) == paths_before


def test_star_schema_applies_each_batch_and_preserves_surrogate_keys(
    spark, empty_dir, tmp_path
):
    job = StreamingStarSchema(spark, str(tmp_path), inputs.lookups(spark, empty_dir))
    _process_deliveries(job, [make_delivery(1, "2006-01-05", carrier="MM")])
    assert values(job.read(), "carrier", "carrier_id", "arr_flights") == [("MM", 1, 10)]
    _process_deliveries(
        job, [make_delivery(2, "2006-01-09", carrier="mm", withdrawn=True)]
    )
    assert job.read().isEmpty()
    stale_delivery = make_delivery(3, "2006-01-07", carrier="MM")
    _process_deliveries(
        job, [stale_delivery, make_delivery(4, "2006-01-07", arr_flights=3)]
    )
    assert values(job.read(), "carrier", "carrier_id", "arr_flights") == [("AA", 2, 3)]
    assert values(job.members()[CARRIER], "carrier_id", "carrier") == [
        (1, "MM"),
        (2, "AA"),
    ]


def test_overdue_alert_is_raised_updated_and_retracted(spark, tmp_path):
    job = OverdueReports(spark, str(tmp_path))

    def read_alerts() -> list[tuple]:
        alerts = job.read().select("date", "deadline", "first_received_at").toArrow()
        return [tuple(row.values()) for row in alerts.to_pylist()]

    _process_deliveries(
        job,
        [
            make_delivery(1, "2001-02-10"),
            make_delivery(2, "2001-03-31 23:59:59.999999", year=None),
        ],
    )
    assert read_alerts() == []
    _process_deliveries(
        job, [make_delivery(3, "2001-04-01", carrier=None, withdrawn=True)]
    )
    assert read_alerts() == [(date(2001, 2, 1), date(2001, 4, 1), None)]
    _process_deliveries(job, [make_delivery(4, "2001-04-02", month=2)])
    assert read_alerts() == [(date(2001, 2, 1), date(2001, 4, 1), at("2001-04-02"))]
    _process_deliveries(job, [make_delivery(5, "2001-03-20", month=2)])
    assert read_alerts() == []


def test_landing_files_are_split_line_numbered_and_ingested_exactly_once(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = LandingIngest(spark, f"{tmp_path}/job")
    header = ",".join(["arr_flights", *MINUTE_COLUMNS])
    # The malformed lines are synthetic.
    large_file_lines = [header, *["2,,,,,,"] * 700, "", "cut", *["2,,,,,,"] * 300]
    (inbox / "large 1+1%.csv").write_text("\r\n".join(large_file_lines))
    job.catch_up(landing_stream(spark, str(inbox)))
    (inbox / "packed.csv.gz").write_bytes(
        gzip.compress(f"{header}\n5,,,,,,\nx,,,,,,\n".encode())
    )
    with stopped_at(LandingIngest, "process", after=True):
        job.catch_up(landing_stream(spark, str(inbox)))
    job.catch_up(landing_stream(spark, str(inbox)))
    assert values(job.read(), "file_name", "accepted", "rejected", "total_flights") == [
        ("large 1+1%.csv", 1000, 1, 2000),
        ("packed.csv.gz", 1, 1, 5),
    ]
    assert values(job.quarantine.read(), "line_no", "line_text") == [
        (3, "x,,,,,,"),
        (703, "cut"),
    ]


def test_stream_matches_batch_for_unusual_file_names_carriage_returns_and_boms(
    spark, tmp_path
):
    header = ",".join(["arr_flights", "carrier", *MINUTE_COLUMNS])
    # The malformed lines are synthetic.
    records = ["2,AA,,,,,,", '3,"a\rb",,,,,,', "4,AA,,,,,,\r"]
    file_names = ["", "c.csv._COPYING_", "a:*?" * 99]
    lines = [
        line
        for name in file_names
        for line in make_file_lines(name, [header, *records])
    ]
    lines += make_file_lines("marked", [f"\ufeff{header}", *records])
    data_dir = write_data_dir(tmp_path, {"landing_lines": lines})
    stream_df = stream_landing_ingest(spark, data_dir, batches=1)
    assert values(stream_df, *stream_df.columns) == [
        (n, 2, 1, 5) for n in sorted([*file_names, "marked"])
    ]
    batch_df = landing_ingest(spark, data_dir).groupBy("file_name").sum("arr_flights")
    assert values(batch_df, *batch_df.columns) == values(
        stream_df, "file_name", "total_flights"
    )


def test_same_named_files_in_different_directories_use_their_own_headers(
    spark, tmp_path
):
    inbox = tmp_path / "the inbox"
    minutes_header = ",".join(MINUTE_COLUMNS)
    for subdir, header_prefix in {
        "01": "arr_flights,month",
        "02": "month,arr_flights",
    }.items():
        (inbox / subdir).mkdir(parents=True)
        (inbox / subdir / "report.csv").write_text(
            f"{header_prefix},{minutes_header}\n2,7,,,,,,\n"
        )
    job = LandingIngest(spark, f"{tmp_path}/job")
    job.catch_up(landing_stream(spark, f"{inbox}/", files_per_batch=1))
    assert len(list(Path(job.receipts.path).glob("batch=*"))) == 2
    assert values(job.read(), "file_name", "rejected", "total_flights") == [
        ("01/report.csv", 0, 2),
        ("02/report.csv", 0, 7),
    ]


def test_running_job_processes_deliveries_as_they_arrive(spark, tmp_path):
    job = MonthlyPunctuality(spark, f"{tmp_path}/job")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    query = job.start(feed_stream(spark, str(inbox)), interval="100 milliseconds")
    try:
        for i, flights in enumerate([10, 25], 1):
            correction = make_delivery(i, f"2006-01-0{i}", arr_flights=flights)
            make_df(spark, [correction], FEED_SCHEMA).write.mode("append").parquet(
                str(inbox)
            )
            # Wait twice: the first call can return on a file listing that began before the write.
            for _ in range(2):
                query.processAllAvailable()
            assert values(job.read(), "reports", "total_flights") == [(1, flights)]
    finally:
        query.stop()


def test_late_arriving_file_with_old_modification_time_is_processed(spark, tmp_path):
    job = SilverCleaning(spark, str(tmp_path))
    _process_deliveries(job, [make_delivery(1, "2006-01-05", month=1)])
    make_df(
        spark, [make_delivery(2, "2006-01-05", month=2)], FEED_SCHEMA
    ).write.parquet(f"{tmp_path}/archive")
    for file in (tmp_path / "archive").glob("*.parquet"):
        os.utime(file, (at("2006-01-05").timestamp(),) * 2)
        shutil.copy2(file, tmp_path / "inbox")
    job.catch_up(feed_stream(spark, f"{tmp_path}/inbox"))
    assert values(job.read(), "month") == [1, 2]
