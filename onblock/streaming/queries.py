"""Predefined queries that replay a data directory's deliveries through a streaming job.

The input is split into `batches` batches, and the job is restarted between them. Each run stores
its inbox, checkpoint and tables in its own directory under `spark.checkpoint.dir`.
"""

from pyspark.sql import DataFrame, SparkSession

from onblock import inputs
from onblock.inputs import Source
from onblock.schemas import REPORT_KEY
from onblock.sources.scratch import new_scratch_folder
from onblock.streaming.current import StreamingStarSchema, MonthlyPunctuality
from onblock.streaming.inbox import replay_feed, replay_files
from onblock.streaming.job import StreamingJob
from onblock.streaming.landing import LandingIngest
from onblock.streaming.monitoring import FeedHealth, OverdueReports
from onblock.streaming.silver import SilverCleaning


def _replay_and_read(job: StreamingJob, source: Source, batches: int) -> DataFrame:
    replay_feed(inputs.table(job.spark, source, "report_feed"), job, batches)
    return job.read()


def stream_landing_ingest(
    spark: SparkSession, source: Source, batches: int = 3
) -> DataFrame:
    """Replay the delivered files and return accepted and rejected record counts per file."""
    job = LandingIngest(spark, new_scratch_folder(spark, "landing-stream"))
    return replay_files(inputs.delivered_files(spark, source), job, batches)


def stream_silver_clean(
    spark: SparkSession, source: Source, batches: int = 3
) -> DataFrame:
    """Replay the feed through the cleaning job and return the resulting silver table."""
    job = SilverCleaning(spark, new_scratch_folder(spark, "silver-stream"))
    return _replay_and_read(job, source, batches)


def stream_gold_upsert(
    spark: SparkSession, source: Source, batches: int = 3
) -> DataFrame:
    """Upsert the feed into a star schema and return the facts joined to their dimensions."""
    job = StreamingStarSchema(
        spark, new_scratch_folder(spark, "star-stream"), inputs.lookups(spark, source)
    )
    dimension_columns = ["carrier_id", "airport_id", "carrier_name", "airport_name"]
    measure_columns = [
        "arr_flights",
        "arr_del15",
        "arr_delay",
        "on_time_flag",
        "total_delay",
    ]
    facts = _replay_and_read(job, source, batches)
    return facts.select(
        *REPORT_KEY, *dimension_columns, "delivery_id", *measure_columns
    )


def stream_monthly_otp(
    spark: SparkSession, source: Source, batches: int = 3
) -> DataFrame:
    """Return current on-time performance per carrier and month, with corrections applied."""
    job = MonthlyPunctuality(spark, new_scratch_folder(spark, "punctuality-stream"))
    return _replay_and_read(job, source, batches)


def stream_feed_health(
    spark: SparkSession, source: Source, batches: int = 3
) -> DataFrame:
    """Count deliveries, withdrawals, unusable reports and late arrivals per carrier and day."""
    job = FeedHealth(spark, new_scratch_folder(spark, "health-stream"))
    return _replay_and_read(job, source, batches)


def stream_overdue_reports(
    spark: SparkSession, source: Source, batches: int = 3
) -> DataFrame:
    """Return the routes and months whose report was not received by its deadline."""
    job = OverdueReports(spark, new_scratch_folder(spark, "overdue-stream"))
    return _replay_and_read(job, source, batches)
