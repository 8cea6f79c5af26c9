"""Approximate analytics using sketches and samples, with known accuracy and bounded memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    log2,
    percentile_approx,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from onblock.functions.measures import sum_aggregates
from onblock.functions.sketches import distinct_sketch
from onblock.operators.cleaning import filter_valid_months
from onblock.operators.skew import lookup_join
from onblock.schemas import MONTH_KEY, ROUTE_KEY

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def delay_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate quantiles of minutes per delayed flight, by carrier and overall (null carrier)."""
    quantiles = percentile_approx(
        "minutes", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        facts.filter(col("arr_del15") > 0)
        .select("carrier", (col("arr_delay") / col("arr_del15")).alias("minutes"))
        .rollup("carrier")
        .agg(
            count("*").alias("fact_rows"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def monthly_coverage(facts: DataFrame) -> DataFrame:
    """Return monthly flight totals and HLL sketches (up to 17 kB) of routes and airports served."""
    return (
        filter_valid_months(facts)
        .filter(col("arr_flights") > 0)
        .groupBy(*MONTH_KEY)
        .agg(
            F.sum("arr_flights").alias("total_flights"),
            distinct_sketch(struct(*ROUTE_KEY)).alias("routes"),
            distinct_sketch(col("airport")).alias("airports"),
        )
    )


def coverage_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up `monthly_coverage` to quarterly, yearly and total flight, route and airport counts."""
    distinct_counts = [
        hll_sketch_estimate(hll_union_agg(sketch)).alias(sketch)
        for sketch in ("routes", "airports")
    ]
    return (
        monthly_sketches.withColumn("quarter", ceil(col("month") / 3).cast("int"))
        .rollup("year", "quarter")
        .agg(*sum_aggregates("total_flights"), *distinct_counts)
    )


def prefilter_lowest_hashes(hashed: DataFrame, size: int) -> DataFrame:
    """Return a superset of each carrier's `size` rows with the lowest hashes (`lot`).

    A log2 histogram of the hashes, with at most 64 buckets per carrier, gives the exact cutoff
    bucket. The result rarely exceeds `2 * size` rows per carrier. Each row also gets its
    carrier's total row count as `carrier_facts`.
    """
    nonnegative_hash = shiftrightunsigned(col("lot").bitwiseXOR(lit(-(2**63))), 1)
    bucketed = hashed.withColumn("magnitude", floor(log2(nonnegative_hash + 1.0)))
    preceding_count = F.sum("count").over(
        Window.partitionBy("carrier").orderBy("magnitude")
    ) - col("count")
    cutoffs = (
        bucketed.groupBy("carrier", "magnitude")
        .count()
        .withColumn("needed", when(preceding_count < size, col("magnitude")))
        .groupBy("carrier")
        .agg(F.max("needed").alias("limit"), F.sum("count").alias("carrier_facts"))
    )
    return lookup_join(bucketed, cutoffs, "carrier").filter(
        col("magnitude") <= col("limit")
    )


def sample_per_carrier(
    facts: DataFrame, unique_key: Column, columns: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Uniformly sample up to `size` facts per carrier and add a sampling `weight`.

    Selects the rows with the lowest seeded hash of `unique_key`, so the sample is independent of
    row order and partitioning. `unique_key` must uniquely identify each fact, e.g. `flight_id`.
    Regardless of `size`, only the candidates from `prefilter_lowest_hashes` are sorted.
    """
    hashed = facts.select(
        "carrier", *columns, xxhash64(lit(seed), unique_key).alias("lot")
    )
    hash_window = Window.partitionBy("carrier").orderBy("lot", *columns)
    weight = col("carrier_facts") / least("carrier_facts", lit(size))
    return (
        # Without an extra exchange, the window would stop Spark from splitting a skewed join key.
        prefilter_lowest_hashes(hashed, size)
        .hint("rebalance")
        .withColumn("draw", row_number().over(hash_window))
        .filter(col("draw") <= size)
        .select("carrier", "draw", "carrier_facts", weight.alias("weight"), *columns)
    )
