"""Restatements of monthly totals caused by corrections in the report feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lag,
    last_day,
    when,
)

from onblock.functions.measures import delay_percentage, percentage, sum_aggregates
from onblock.functions.months import SECONDS_PER_DAY, seconds_between, to_utc_date
from onblock.operators.versions import (
    TOTAL_COLUMNS,
    VERSION_ORDER,
    version_contribution,
    differences,
    get_keyed_deliveries,
)
from onblock.schemas import MONTH_KEY, REPORT_KEY


def month_end_snapshots(feed: DataFrame) -> DataFrame:
    """Return each reporting month's totals as of the end of every month with deliveries.

    To avoid replicating deliveries per cutoff date, each report contributes only the deltas of
    its current version. These are summed by reporting month, and only those small aggregates are
    expanded to later cutoffs.
    """
    month_end = last_day(to_utc_date("received_at"))
    report_window = Window.partitionBy(*REPORT_KEY).orderBy("known_from")
    deltas = (
        get_keyed_deliveries(feed)
        .groupBy(*REPORT_KEY, month_end.alias("known_from"))
        .agg(F.max(version_contribution()).alias("latest"))
        .withColumn("current", F.max("latest").over(report_window))
        .select(
            *MONTH_KEY,
            "known_from",
            *differences(col("current"), lag("current").over(report_window))
        )
        .groupBy(*MONTH_KEY, "known_from")
        .agg(*sum_aggregates(*TOTAL_COLUMNS))
    )
    # There is at most one cutoff per calendar month, so the collected array stays small.
    cutoff_dates = feed.agg(collect_set(month_end)).scalar()
    return (
        deltas.withColumn("cut_offs", cutoff_dates)
        .withColumn("as_of", explode("cut_offs"))
        .filter(col("as_of") >= col("known_from"))
        .groupBy("as_of", *MONTH_KEY)
        .agg(*sum_aggregates(*TOTAL_COLUMNS))
        .filter(col("reports") > 0)
        .select("*", delay_percentage())
    )


def correction_profile(feed: DataFrame) -> DataFrame:
    """Summarize corrections by carrier for reports whose first version was active.

    A report is `restated` if its total or delayed flight counts differ between its first and
    current versions, and `taken_back` if it is no longer active. `days_to_settle` is the mean
    number of days between the two versions of those reports.
    """
    first, current = col("first"), col("current")
    is_retracted = current["reports"] == 0
    is_changed = first.dropFields(*VERSION_ORDER) != current.dropFields(*VERSION_ORDER)
    lag_days = seconds_between(first["filed_at"], current["filed_at"]) / SECONDS_PER_DAY

    def compute_delay_pct(version: Column) -> Column:
        return percentage(
            F.sum(version["delayed_flights"]), F.sum(version["total_flights"])
        )

    return (
        get_keyed_deliveries(feed)
        .groupBy(*REPORT_KEY)
        .agg(
            F.min(version_contribution()).alias("first"),
            F.max(version_contribution()).alias("current"),
        )
        .filter(first["reports"] == 1)
        .groupBy("carrier")
        .agg(
            count("*").alias("reports"),
            count_if(is_changed & ~is_retracted).alias("restated"),
            count_if(is_retracted).alias("taken_back"),
            avg(when(is_changed, lag_days)).alias("days_to_settle"),
            compute_delay_pct(first).alias("first_percentage"),
            compute_delay_pct(current).alias("current_percentage"),
            (compute_delay_pct(current) - compute_delay_pct(first)).alias(
                "change_points"
            ),
        )
    )
