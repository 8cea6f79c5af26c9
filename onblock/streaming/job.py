"""Base class for streaming jobs: output directory, checkpointing and the two trigger modes."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from onblock.sources.scratch import short_lived_steps

# State is never evicted, so it is kept in RocksDB on disk, with incremental checkpoints.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily default unset state store configs while a query copies the session config."""
    unset_keys = _STATE_STORE_DEFAULTS.keys() - spark.conf.getAll.keys()
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoint in one directory.

    A job started on an existing directory resumes from its checkpoint. Spark then retries any
    interrupted batch, so every job's writes are idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations ahead of `foreachBatch`."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the prepared stream to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as "5 minutes", or else `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
        )
        with _QUERY_START_LOCK, _apply_state_store_defaults(self.spark):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all input that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_steps():
            self.process(batch_df, batch_id)
