"""Partition documents into size-bounded shards using extendible hashing.

A shard is the set of documents that share a hash prefix. Starting from a single root bucket, only
buckets that exceed the byte limit are split on their next bit. As the corpus grows, documents
therefore move only out of shards that overflow.

A bucket's ID is its prefix with a leading 1 bit: the root is 1, and n splits into 2n and 2n + 1.
The directory has one slot per fixed-length prefix and maps each slot to its shard. The rare
oversized slot uses an overflow directory keyed by full hash. Both directories are DataFrames built
from byte counts alone.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from onblock.llm.documents import (
    pack_row,
    salt_duplicate_hashes,
    unpack_row,
    text_or_empty,
)
from onblock.operators.skew import lookup_join
from onblock.sources.scratch import materialize

DEFAULT_SHARD_BYTES = 16 << 20

_HASH_BITS = 62
# Slots average at most an eighth of a shard, so they rarely overflow.
_SPARE_BITS = 3


def _ancestor_bucket(bucket_col: str, depth: int, ancestor_depth: Column) -> Column:
    """Return the ancestor at `ancestor_depth` of the bucket in `bucket_col` at `depth`."""
    return call_function("shiftright", col(bucket_col), depth - ancestor_depth)


def _split_oversized(
    cells: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each `cell` at `depth` to its shallowest enclosing bucket that needs no split.

    Such a bucket fits within `max_bytes` or contains a single hash. `target` is null if none exists.
    """
    levels = cells.withColumn("depth", explode(sequence(lit(min_depth), lit(depth))))
    levels = levels.withColumn("shard", _ancestor_bucket("cell", depth, col("depth")))
    buckets = levels.groupBy("shard").agg(
        F.sum("bytes").alias("shard_bytes"),
        (F.min("lowest") == F.max("highest")).alias("single"),
    )
    is_valid_shard = (col("shard_bytes") <= max_bytes) | col("single")
    target = F.min(when(is_valid_shard, struct("shard", "shard_bytes")))
    return (
        lookup_join(levels, buckets, "shard")
        .groupBy("cell")
        .agg(target.alias("target"))
    )


def _aggregate_cells(df: DataFrame, depth: int) -> DataFrame:
    return df.groupBy(
        _ancestor_bucket("hash", _HASH_BITS, lit(depth)).alias("cell")
    ).agg(
        F.sum("n_bytes").alias("bytes"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )


@dataclass(frozen=True)
class _ShardDirectory:
    depth: int
    slots: DataFrame
    overflow: DataFrame | None = None

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add a `target` struct with each row's shard and that shard's size."""
        slot = _ancestor_bucket("hash", _HASH_BITS, lit(self.depth))
        joined = df.withColumn("cell", slot).join(self.slots, "cell")
        if self.overflow is None:
            return joined
        joined = joined.join(self.overflow.toDF("hash", "deeper"), "hash", "left")
        return joined.withColumn("target", coalesce("target", "deeper"))


def _build_directory(sizes: DataFrame, max_bytes: int) -> _ShardDirectory:
    total_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    depth = min((total_bytes // max_bytes).bit_length() + _SPARE_BITS, _HASH_BITS)
    slots = materialize(
        _split_oversized(_aggregate_cells(sizes, depth), 0, depth, max_bytes)
    )
    oversized_slots = slots.filter(col("target").isNull())
    if oversized_slots.isEmpty():
        return _ShardDirectory(depth, slots)
    hashes = _aggregate_cells(
        _ShardDirectory(depth, oversized_slots).look_up(sizes), _HASH_BITS
    )
    overflow = materialize(_split_oversized(hashes, depth, _HASH_BITS, max_bytes))
    return _ShardDirectory(depth, slots, overflow)


def assign_shards(docs: DataFrame, max_bytes: int = DEFAULT_SHARD_BYTES) -> DataFrame:
    """Assign each row to a shard, adding `n_bytes`, `hash_prefix`, `shard_bytes` and `shard`.

    Existing columns with these names are replaced. A row's size is the UTF-8 length of its text, or
    0 if null. Every shard fits within `max_bytes`, except that an oversized document gets its own
    shard. Duplicate rows and rows with null IDs are preserved; duplicates share a shard unless they
    would exceed the limit.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive.")
    hashed = docs.select(
        pack_row(docs.columns),
        xxhash64("doc_id", text_or_empty()).alias("hash"),
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
    )
    bucket_id = shiftrightunsigned("hash", 64 - _HASH_BITS).bitwiseOR(
        lit(1 << _HASH_BITS)
    )
    hashed = salt_duplicate_hashes(hashed, "n_bytes", max_bytes).withColumn(
        "hash", bucket_id
    )
    directory = _build_directory(
        materialize(hashed.select("hash", "n_bytes")), max_bytes
    )
    assigned = directory.look_up(hashed).select("row", "n_bytes", "target.*")
    assigned = assigned.withColumn(
        "hash_prefix", substring(F.bin("shard"), 2, _HASH_BITS)
    )
    return unpack_row(assigned, "n_bytes", "hash_prefix", "shard_bytes", "shard")


def write_shards(
    docs: DataFrame, folder: str, max_bytes: int = DEFAULT_SHARD_BYTES
) -> DataFrame:
    """Write the output of `assign_shards` to a new folder and read it back.

    Each shard is one Parquet file in the partition directory `shard=NUMBER`.
    """
    assigned = assign_shards(docs, max_bytes)
    partitioned = assigned.repartition("shard").sortWithinPartitions("shard")
    partitioned.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(assigned.schema).parquet(folder)
