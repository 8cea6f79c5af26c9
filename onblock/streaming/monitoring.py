"""Monitor the feed's daily volume, delivery lag and overdue reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    floor,
    when,
    year,
)
from pyspark.sql.types import DateType, LongType, StringType, StructType, TimestampType

from onblock.functions.measures import sum_aggregates
from onblock.functions.months import (
    LAST_YEAR,
    month_number_to_date,
    month_number,
    month_number_of,
    seconds_between,
    to_utc_date,
)
from onblock.functions.text import standardized
from onblock.operators.cleaning import filter_valid_months, fault
from onblock.operators.versions import get_keyed_deliveries
from onblock.schemas import FEED_SCHEMA, REPORT_KEY, ROUTE_KEY, make_fields
from onblock.sources.scratch import local_rows
from onblock.sources.tables import (
    MonthPartitionedTable,
    SwapTable,
    get_distinct_periods,
)
from onblock.streaming.job import StreamingJob
from onblock.streaming.state import (
    MonthlyLog,
    deduplicate_stream,
    overwrite_idempotently,
)

_LATE_AFTER_SECONDS = 24 * 60 * 60

_DAILY_KEY = ["filed_on", "carrier"]
_DAILY_COUNT_COLUMNS = ["deliveries", "withdrawals", "unusable", "late"]
_DAILY_METRICS_SCHEMA = StructType(
    make_fields(DateType(), "filed_on")
    + make_fields(StringType(), "carrier")
    + make_fields(LongType(), *_DAILY_COUNT_COLUMNS, "max_lag_seconds")
)

# The report for month M is due at the start of month M + 2.
_MONTHS_TO_DEADLINE = 2

_FIRST_RECEIPT_SCHEMA = StructType(
    [FEED_SCHEMA[column] for column in REPORT_KEY]
    + make_fields(TimestampType(), "first_received_at")
)
_CLOCK_SCHEMA = StructType(make_fields(LongType(), "month_number"))


class FeedHealth(StreamingJob):
    """Counts the deliveries in `feed_stream` per carrier and filing date.

    Replayed deliveries are deduplicated in the state store, and new ones are added to the stored
    counts. The table has one row per carrier and day, so its size is independent of feed volume.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.days = SwapTable(spark, f"{folder}/daily_counts", _DAILY_METRICS_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        lag_seconds = seconds_between("filed_at", "received_at")
        deliveries = stream_df.select(
            "delivery_id",
            to_utc_date("filed_at").alias("filed_on"),
            standardized("carrier").alias("carrier"),
            "withdrawn",
            (~col("withdrawn") & fault().isNotNull()).alias("unusable"),
            (lag_seconds > _LATE_AFTER_SECONDS).alias("late"),
            floor(lag_seconds).alias("lag_seconds"),
        )
        return deduplicate_stream(deliveries)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_metrics = batch_df.groupBy(*_DAILY_KEY).agg(
            count("*").alias("deliveries"),
            count_if("withdrawn").alias("withdrawals"),
            count_if("unusable").alias("unusable"),
            count_if("late").alias("late"),
            F.max("lag_seconds").alias("max_lag_seconds"),
        )
        merged_metrics = (
            batch_metrics.unionByName(self.days.read())
            .groupBy(*_DAILY_KEY)
            .agg(
                *sum_aggregates(*_DAILY_COUNT_COLUMNS),
                F.max("max_lag_seconds").alias("max_lag_seconds"),
            )
        )
        overwrite_idempotently(self.days, batch_id, merged_metrics)

    def read(self) -> DataFrame:
        return self.days.read()


def _get_first_receipts(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy(*REPORT_KEY).agg(
        F.min("first_received_at").alias("first_received_at")
    )


class OverdueReports(StreamingJob):
    """Maintains alerts for routes that reported one month but missed the next month's deadline.

    The clock is a high-water mark: the month of the latest `received_at` in the feed. A batch
    recomputes only the months it contains, the month after each, and any that have just become due.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.receipts = MonthlyLog(
            spark, f"{folder}/receipts", _FIRST_RECEIPT_SCHEMA, _get_first_receipts
        )
        self.alerts = MonthPartitionedTable(
            spark, f"{folder}/alerts", _FIRST_RECEIPT_SCHEMA
        )
        self.clock = SwapTable(spark, f"{folder}/clock", _CLOCK_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*REPORT_KEY, "withdrawn", "received_at")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Log receipts and update alerts, advancing the clock only after both are written."""
        previous_clock = self.clock.read().agg(F.max("month_number")).first()[0] or 0
        batch_clock = (
            batch_df.agg(month_number_of(to_utc_date(F.max("received_at")))).first()[0]
            or 0
        )
        current_clock = max(previous_clock, batch_clock)

        receipts = (
            filter_valid_months(get_keyed_deliveries(batch_df))
            .filter(~col("withdrawn") & (col("year") < LAST_YEAR))
            .select(*REPORT_KEY, col("received_at").alias("first_received_at"))
        )
        batch_months = get_distinct_periods(receipts)
        self.receipts.add(receipts, batch_id, batch_months)

        expected_months = {month + 1 for month in self.receipts.stored_periods()}
        due_months = {
            month
            for month in expected_months
            if month + _MONTHS_TO_DEADLINE <= current_clock
        }
        newly_due = {
            month
            for month in due_months
            if month + _MONTHS_TO_DEADLINE > previous_clock
        }
        stale_months = newly_due | {
            month
            for month in due_months
            if month in batch_months or month - 1 in batch_months
        }
        if stale_months:
            self.alerts.replace(stale_months, self._overdue(stale_months))
        if current_clock > previous_clock:
            self.clock.replace(
                local_rows(self.spark, [(current_clock,)], _CLOCK_SCHEMA)
            )

    def _overdue(self, months: set[int]) -> DataFrame:
        """Compute alerts for the given months, whose deadlines have passed."""
        # An on-time receipt satisfies its own month and means a report is expected for the next.
        month = col("month_number")
        received_at = col("first_received_at")
        is_on_time = (
            month_number_of(to_utc_date(received_at)) < month + _MONTHS_TO_DEADLINE
        )
        is_report_month = month == month_number()
        return (
            self.receipts.read(months | {m - 1 for m in months})
            .withColumn(
                "month_number", explode(array(month_number(), month_number() + 1))
            )
            .filter(month.isin(*months))
            .groupBy(*ROUTE_KEY, "month_number")
            .agg(
                F.min(when(is_report_month, received_at)).alias("first_received_at"),
                bool_or(~is_report_month & is_on_time).alias("expected"),
                bool_or(is_report_month & is_on_time).alias("settled"),
            )
            .filter(col("expected") & ~col("settled"))
            .withColumns(
                {
                    "year": year(month_number_to_date(month)),
                    "month": F.month(month_number_to_date(month)),
                }
            )
        )

    def read(self) -> DataFrame:
        """Return the alerts, with the first receipt time of any report that eventually arrived."""
        return self.alerts.read().select(
            *ROUTE_KEY,
            month_number_to_date(month_number()).alias("date"),
            month_number_to_date(month_number() + _MONTHS_TO_DEADLINE).alias(
                "deadline"
            ),
            "first_received_at",
        )
