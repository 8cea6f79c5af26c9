"""Streaming file sources for inbox directories, and helpers to replay archived input into them."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    concat_ws,
    left,
    lit,
    md5,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from onblock.functions.measures import sum_aggregates
from onblock.operators.landing import DeliveredFiles
from onblock.schemas import FEED_SCHEMA
from onblock.streaming.job import StreamingJob

DEFAULT_FILES_PER_BATCH = 1000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def _reader(spark: SparkSession) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return spark.readStream.option("maxFileAge", "36500d")


def feed_stream(
    spark: SparkSession, inbox: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream deliveries from the Parquet files that arrive in `inbox`."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return _reader(spark).schema(FEED_SCHEMA).options(**options).parquet(inbox)


def landing_stream(
    spark: SparkSession, inbox: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the `path` and `inbox` of each new file. Files must be complete when moved in.

    The stream omits file contents, so a backlog is processed in batches of whole files, and each
    batch reads its own files in splits.
    """
    max_files = files_per_batch or DEFAULT_FILES_PER_BATCH
    reader = _reader(spark).options(
        recursiveFileLookup=True, maxFilesPerTrigger=max_files
    )
    listing = reader.load(inbox, "binaryFile", _BINARY_FILE_SCHEMA)
    return listing.select("path", lit(inbox).alias("inbox"))


def _split_by_arrival_time(feed: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    arrival = unix_micros("received_at")
    min_ts, max_ts = (
        micros or 0 for micros in feed.agg(F.min(arrival), F.max(arrival)).first()
    )
    step = (max_ts - min_ts) // num_batches + 1
    for start in range(min_ts, max_ts + 1, step):
        bounds = (timestamp_micros(lit(micros)) for micros in (start, start + step - 1))
        yield feed.filter(col("received_at").between(*bounds))


def replay_feed(feed: DataFrame, job: StreamingJob, num_batches: int) -> None:
    """Backfill a new job from archived deliveries, restarting it between batches."""
    inbox = f"{job.folder}/inbox"
    for deliveries in _split_by_arrival_time(feed, num_batches):
        deliveries.write.mode("append").parquet(inbox)
        job.catch_up(feed_stream(job.spark, inbox))


def replay_files(
    files: DeliveredFiles, job: StreamingJob, num_batches: int
) -> DataFrame:
    """Backfill a new job from archived files, and return its totals by original file name.

    The job is restarted between batches. Each block of lines is written as a separate file with a
    header row, under a sanitized name that every file system and reader accepts.
    """
    sanitized_name = regexp_replace(left("file_name", lit(80)), "[^A-Za-z0-9.]", "-")
    partition_col = concat_ws("-", sanitized_name, md5("file_name"), "block").alias(
        "part"
    )
    headerless_blocks = files.blocks.filter(col("header_place").isNull())
    headers = headerless_blocks.select(
        "file_name", "block", col("header_line").alias("line_text")
    )
    lines = files.lines.unionByName(headers, allowMissingColumns=True)
    inbox = f"{job.folder}/inbox"
    for batch_index in range(num_batches):
        batch_df = (
            lines.filter(pmod(xxhash64("file_name"), lit(num_batches)) == batch_index)
            .select(partition_col, "place", "line_text")
            .repartition("part")
            .sortWithinPartitions("part", asc_nulls_first("place"))
            .drop("place")
        )
        batch_df.write.mode("append").partitionBy("part").text(inbox, lineSep="\r\n")
        job.catch_up(landing_stream(job.spark, inbox))
    result_df = job.read().withColumn(
        "file_name", regexp_extract("file_name", "part=([^/]+)", 1)
    )
    block_totals = result_df.withColumnRenamed("file_name", "part")
    joined_df = block_totals.join(
        files.blocks.select(partition_col, "file_name"), "part"
    )
    return joined_df.groupBy("file_name").agg(
        *sum_aggregates(*block_totals.drop("part").columns)
    )
