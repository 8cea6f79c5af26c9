"""Use a Bloom filter to avoid shuffling rows that cannot have a match.

The filter has a fixed maximum size, so it can always be broadcast. As it fills up, more false
positives reach the exact comparison, but results are unaffected. Inputs are scanned several
times, so they should come from stored tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from onblock.functions.text import named
from onblock.operators.skew import rebalance_partitions, row_hash

# Number of 64-bit words. The false positive rate reaches about 10% at 13 million hashes.
_FILTER_WORDS = 1 << 20


def _bloom_word_index(hash_col: Column) -> Column:
    return pmod(hash_col, lit(_FILTER_WORDS))


def _bloom_bit_mask(hash_col: Column) -> Column:
    positions = (
        shiftrightunsigned(hash_col, shift).bitwiseAND(63) for shift in (46, 52, 58)
    )
    mask1, mask2, mask3 = (
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in positions
    )
    return mask1.bitwiseOR(mask2).bitwiseOR(mask3)


def _screen(
    rows: DataFrame, hash_col: Column, hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into definite non-matches and candidate matches for a `hash` in `hashes_df`."""
    # Input column names are trimmed, so the leading spaces prevent name collisions.
    words = hashes_df.groupBy(_bloom_word_index(col("hash")).alias(" word"))
    bloom_df = words.agg(bit_or(_bloom_bit_mask(col("hash"))).alias(" bits"))
    probed_df = rows.join(
        broadcast(bloom_df), _bloom_word_index(hash_col) == col(" word"), "left"
    )
    might_match = coalesce(
        bitwise_not(" bits").bitwiseAND(_bloom_bit_mask(hash_col)) == 0, lit(False)
    )
    unmatched_df = probed_df.filter(~might_match)
    candidates_df = probed_df.filter(might_match)
    return unmatched_df.drop(" word", " bits"), candidates_df.drop(" word", " bits")


def screened_distinct(rows: DataFrame) -> DataFrame:
    """Deduplicate rows. For unique rows, only a hash is shuffled, barring false positives."""
    # Add zero to normalize -0.0 to 0.0, as grouping does.
    float_columns = [
        name for name, dtype in rows.dtypes if dtype in ("float", "double")
    ]
    rows = rows.withColumns(
        {name: named(name) + lit(0).cast("float") for name in float_columns}
    )
    duplicate_hashes = (
        rows.groupBy(row_hash(rows).alias("hash")).count().filter(col("count") > 1)
    )
    unique_df, candidates_df = _screen(rows, row_hash(rows), duplicate_hashes)
    return unique_df.union(rebalance_partitions(candidates_df).distinct())


def bloom_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join `rows` on all columns of `keys`, shuffling only the candidate matches."""
    # Equal values of different types hash differently, so those columns are left to the join.
    hash_col = xxhash64(
        lit(0), *(column[0] for column in keys.dtypes if column in rows.dtypes)
    )
    unmatched_df, candidates_df = _screen(
        rows, hash_col, keys.select(hash_col.alias("hash"))
    )
    return unmatched_df.unionByName(candidates_df.join(keys, keys.columns, "left_anti"))
