"""Batch jobs that apply the report feed to stored tables, rewriting only the affected months.

`feed` is the full feed history. Versions can arrive out of order, so deliveries from earlier runs
are needed to determine the latest version of a report. `since` limits processing to months with
deliveries received at or after that time.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructType

from onblock.operators.cleaning import to_facts
from onblock.operators.months import MonthSet
from onblock.operators.skew import null_safe_anti_join
from onblock.operators.summary import CARRIER_MONTHS, summarize_carrier_months
from onblock.operators.versions import (
    VERSION_ORDER,
    apply_deliveries,
    has_complete_key,
    is_live,
    get_keyed_deliveries,
    latest_versions,
)
from onblock.schemas import (
    FEED_SCHEMA,
    MONTH_KEY,
    REPORT_KEY,
    REPORTS_SCHEMA,
    make_fields,
)
from onblock.sources.scratch import materialize
from onblock.sources.tables import (
    MonthPartitionedTable,
    SwapTable,
    get_distinct_periods,
)

MERGED_REPORTS_SCHEMA = StructType(
    REPORTS_SCHEMA.fields + make_fields(LongType(), "delivery_id")
)


def _get_affected_months(deliveries: DataFrame, since: datetime | None) -> DataFrame:
    if since is not None:
        deliveries = deliveries.filter(col("received_at") >= since)
    return materialize(deliveries.select(*MONTH_KEY).distinct())


def store_reports(raw: DataFrame, path: str) -> MonthPartitionedTable:
    """Write raw reports partitioned by month, as a target for `merge_feed`."""
    target = MonthPartitionedTable(raw.sparkSession, path, MERGED_REPORTS_SCHEMA)
    initial_reports = raw.withColumn("delivery_id", lit(None).cast("bigint"))
    target.finish_rewrite()
    target.replace(target.stored_periods(), initial_reports)
    return target


def merge_feed(
    target: MonthPartitionedTable,
    feed: DataFrame,
    quarantine: SwapTable,
    since: datetime | None = None,
) -> None:
    """Apply the feed's upserts and deletes. Deliveries with an incomplete key are quarantined."""
    quarantine.replace(feed.filter(~has_complete_key()).distinct())
    valid_feed = feed.filter(has_complete_key())
    months = _get_affected_months(valid_feed, since)
    deliveries = valid_feed.filter(MonthSet.of(months).holds_row()).join(
        months, MONTH_KEY, "left_semi"
    )
    target.rewrite(
        get_distinct_periods(months),
        lambda existing: apply_deliveries(existing, deliveries),
    )


def store_summary(raw: DataFrame, path: str) -> MonthPartitionedTable:
    """Write the carrier-by-month summary of raw reports, as a target for `refresh_summary`."""
    summary = MonthPartitionedTable(raw.sparkSession, path, CARRIER_MONTHS)
    summary.finish_rewrite()
    summary.replace(summary.stored_periods(), summarize_carrier_months(to_facts(raw)))
    return summary


def summarize_months(raw: DataFrame, feed: DataFrame, months: DataFrame) -> DataFrame:
    """Summarize the given months, with feed deliveries taking precedence over raw reports."""
    month_filter = MonthSet.of(months).holds_row()
    raw, feed = (
        df.filter(month_filter).join(months, MONTH_KEY, "left_semi")
        for df in (raw, feed)
    )
    columns = [*REPORT_KEY, "arr_flights", "arr_del15"]
    deliveries = get_keyed_deliveries(feed).select(
        *columns, *VERSION_ORDER, is_live().alias("live")
    )
    unchanged = null_safe_anti_join(to_facts(raw), deliveries.select(*REPORT_KEY))
    upserts = latest_versions(deliveries, REPORT_KEY).filter("live")
    return summarize_carrier_months(
        unchanged.select(*columns).union(upserts.select(*columns))
    )


def refresh_summary(
    summary: MonthPartitionedTable,
    raw: DataFrame,
    feed: DataFrame,
    since: datetime | None = None,
) -> None:
    """Recompute the summary for only the months that have deliveries.

    Invalid months share one partition, so existing rows are preserved for those without deliveries.
    """
    months = _get_affected_months(feed.filter(has_complete_key()), since)
    updates = summarize_months(raw, feed, months)
    summary.rewrite(
        get_distinct_periods(months),
        lambda existing: existing.join(months, MONTH_KEY, "left_anti").union(updates),
    )


def apply_feed(
    raw: DataFrame, feed: DataFrame, output_dir: str, since: datetime | None = None
) -> MonthPartitionedTable:
    """Update the `reports`, `summary` and `quarantine` tables under `output_dir`.

    On the first run or without `since`, they are fully rebuilt. Returns the summary table.
    """
    spark = raw.sparkSession
    reports = MonthPartitionedTable(
        spark, f"{output_dir}/reports", MERGED_REPORTS_SCHEMA
    )
    summary = MonthPartitionedTable(spark, f"{output_dir}/summary", CARRIER_MONTHS)
    if since is None or not summary.stored_periods():
        store_reports(raw, reports.path)
        store_summary(raw, summary.path)
        since = None
    merge_feed(
        reports, feed, SwapTable(spark, f"{output_dir}/quarantine", FEED_SCHEMA), since
    )
    refresh_summary(summary, raw, feed, since)
    return summary
