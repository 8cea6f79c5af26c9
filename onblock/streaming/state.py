"""Helpers for keeping state across micro-batches in the state store, a log or running totals."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from onblock.sources.tables import MonthPartitionedTable, SwapTable


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    A streaming `dropDuplicates` shuffles all copies of a row to one task, whereas an aggregation
    combines them before the shuffle. In a stream, `current_timestamp` is the batch timestamp, so a
    row is new if its earliest and latest timestamps are equal.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(is_new.alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


@dataclass(frozen=True)
class MonthlyLog(MonthPartitionedTable):
    """A month-partitioned log of all batches, which may contain multiple rows per key.

    `condense` deduplicates to one row per key. Readers also apply it, so appending a batch twice is
    safe. Periodically, a batch compacts the months it affects to limit the number of files.
    """

    condense: Callable[[DataFrame], DataFrame]
    batches_per_compaction: int = 32

    def add(self, batch_df: DataFrame, batch_id: int, periods: list[int]) -> None:
        """Write a batch whose rows fall in `periods`, compacting those partitions when due."""
        if (batch_id + 1) % self.batches_per_compaction:
            self.append(self.condense(batch_df))
        else:
            self.rewrite(
                periods, lambda log_df: self.condense(log_df.unionByName(batch_df))
            )


def overwrite_idempotently(table: SwapTable, batch_id: int, df: DataFrame) -> None:
    """Overwrite a running-totals table, unless an earlier attempt of this batch already did."""
    if table.generation() <= batch_id:
        table.replace(df)
    else:
        # Force evaluation: Spark commits a batch's state only if its rows are computed.
        df.write.format("noop").mode("append").save()
