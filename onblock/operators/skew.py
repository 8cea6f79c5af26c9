"""Joins, deduplication and row expansion that stay parallel under key skew."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    xxhash64,
)

from onblock.functions.text import named

# A function that collapses each group of duplicate rows into one row.
Merge = Callable[[DataFrame], DataFrame]

_COPIES_PER_CHUNK = 10_000
_HOT_KEY_ROW_THRESHOLD = 20_000
_SAMPLE_FRACTION = 0.002
_MAX_HOT_KEYS = 1000
_ROWS_PER_TASK = 200_000
_MAX_ROWS_PER_TASK = 1_500_000
# Above this many shuffle partitions, Spark sorts each file split in memory.
_SHUFFLE_BYPASS_THRESHOLD = 200


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | list[str] | list[Column],
    how: str = "inner",
) -> DataFrame:
    """Join rows to a lookup table that was aggregated to one row per key.

    No broadcast is forced: Spark broadcasts automatically if the table is below its size
    threshold. Above it, adaptive query execution (AQE) splits a hot key over many tasks, but only
    if both sides are shuffled for the join. Rebalancing discards the aggregation's partitioning,
    which Spark would otherwise reuse, preventing the skew join optimization.
    """
    return rows.join(lookup.hint("rebalance"), on, how)


def null_safe_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join `rows` on all columns of `keys`, using null-safe equality."""
    distinct_keys = keys.distinct().toDF(*(f"_{column}" for column in keys.columns))
    join_conditions = [
        col(column).eqNullSafe(col(f"_{column}")) for column in keys.columns
    ]
    return lookup_join(rows, distinct_keys, join_conditions, "left_anti")


def count_copies(rows: DataFrame) -> DataFrame:
    """Return distinct rows with their count in `copies`, pre-aggregating before the shuffle."""
    return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))


def drop_copies(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows, pre-aggregating before the shuffle."""
    return rows.distinct()


def row_hash(rows: DataFrame) -> Column:
    """Return a hash of all columns."""
    return xxhash64(*map(named, rows.columns))


def rebalance_partitions(rows: DataFrame) -> DataFrame:
    """Rebalance rows into partitions sized by AQE, which can split even duplicates of one row."""
    # Input column names are trimmed, so the leading space prevents a name collision.
    return (
        rows.withColumn(" hash", row_hash(rows))
        .hint("rebalance", named(" hash"))
        .drop(" hash")
    )


def tasks_for(row_count: float) -> int:
    """Return the number of tasks needed to bound how many rows each holds in memory."""
    preferred_tasks = min(ceil(row_count / _ROWS_PER_TASK), _SHUFFLE_BYPASS_THRESHOLD)
    return max(preferred_tasks, ceil(row_count / _MAX_ROWS_PER_TASK))


def _repartition_by_key(
    rows: DataFrame, key: Sequence[str], row_count: float
) -> DataFrame:
    """Repartition by key. AQE only coalesces partitions, so large tables get an explicit count."""
    spark = rows.sparkSession
    num_tasks = tasks_for(row_count)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return rows.repartition(*key)
    return rows.repartition(num_tasks, *key)


def merge_duplicates(
    rows: DataFrame, key: Sequence[str], merge: Merge = drop_copies
) -> DataFrame:
    """Merge duplicate rows of a large table in which most rows, and most keys, are distinct.

    Map-side aggregation would make each task hold its whole file split uncompressed, so rows are
    repartitioned by key first. Rows with hot keys are spread over many tasks instead, and shuffled
    again after partial aggregation. A sample is used to detect hot keys and estimate the partition
    count; it can't affect the result.
    """
    key_hash = xxhash64(*key)
    sample_df = rows.select(key_hash.alias("hash")).sample(_SAMPLE_FRACTION, seed=0)
    counts_df = sample_df.rollup("hash").count()
    frequent_df = counts_df.filter(
        col("count") >= _HOT_KEY_ROW_THRESHOLD * _SAMPLE_FRACTION
    )
    hot_key_counts = dict(frequent_df.orderBy(desc("count")).take(_MAX_HOT_KEYS + 1))
    # Hashes are never null, so the null entry is the rollup's grand total.
    row_count = hot_key_counts.pop(None, 0) / _SAMPLE_FRACTION
    if not hot_key_counts:
        return merge(_repartition_by_key(rows, key, row_count))
    is_hot = key_hash.isin(list(hot_key_counts))
    non_skewed_df = _repartition_by_key(rows.filter(~is_hot), key, row_count)
    skewed_df = rebalance_partitions(rows.filter(is_hot))
    return merge(non_skewed_df).union(merge(skewed_df))


def replicate_rows(rows: DataFrame, chunk_size: int = _COPIES_PER_CHUNK) -> DataFrame:
    """Repeat each row `copies` times, with a 1-based index in the `copy` column.

    A row's copies are split into chunks that are repartitioned before being exploded,
    so no single task has to emit a very large group.
    """
    copies = col("copies")
    start = col("_first_copy")
    chunks = rows.filter(copies > 0).withColumn(
        "_first_copy", explode(sequence(lit(1), copies, lit(chunk_size)))
    )
    # Chunks are tiny until exploded, so set the partition count to stop AQE from coalescing them.
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        chunks.repartition(shuffle_partitions, *chunks.columns)
        .withColumn(
            "copy", explode(sequence(start, least(start + chunk_size - 1, copies)))
        )
        .drop("copies", "_first_copy")
    )
