"""Measure data drift between stored and new reports: null counts and Kolmogorov-Smirnov distances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from onblock.functions.measures import sum_aggregates, total
from onblock.functions.text import standardized
from onblock.operators.numbering import GlobalOrder
from onblock.operators.reshape import to_long_form
from onblock.operators.skew import lookup_join
from onblock.schemas import MEASURES
from onblock.sources.scratch import materialize

_SIDES = ("old", "new")


def _count_values(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count each `value` in both datasets per `series` (a measure for one carrier or for all)."""
    carrier = standardized("carrier").alias("carrier")
    combined = old_df.select(carrier, *MEASURES, lit(False).alias("is_new")).union(
        new_df.select(carrier, *MEASURES, lit(True))
    )
    # Add zero counts so the all-carrier series exist even when there are no reports.
    zero_counts = old_df.sparkSession.range(1).select(
        explode(lit(MEASURES)).alias("measure"),
        *(lit(0).alias(side) for side in _SIDES),
    )
    return (
        to_long_form(combined, {"carrier": "string", "is_new": "boolean"})
        .groupBy("carrier", "measure", "value")
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
        .unionByName(zero_counts, allowMissingColumns=True)
        .withColumn("carrier", explode(array_distinct(array("carrier", lit(None)))))
        .groupBy(struct("carrier", "measure").alias("series"), "value")
        .agg(*sum_aggregates(*_SIDES))
    )


def measure_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return both datasets' non-null counts, null counts and KS distance per carrier and measure.

    Rows with a null carrier cover all reports. `distance` is the maximum difference between the two
    empirical CDFs, or null if either dataset has no non-null values. It is computed exactly,
    without sorting a whole series in a single task.
    """
    value = col("value")
    counts = materialize(_count_values(old_df, new_df))
    ordered = GlobalOrder(counts.filter(value.isNotNull()), ["series", "value"])
    cumulative = ordered.with_columns(
        **{f"{s}_so_far": ordered.running_total(s)[0] for s in _SIDES}
    )
    series_stats = cumulative.groupBy("series").agg(
        *(
            F.min(col(f"{side}_so_far") - col(side)).alias(f"{side}_before")
            for side in _SIDES
        ),
        *(F.sum(side).alias(f"{side}_size") for side in _SIDES),
    )
    old_cdf, new_cdf = (
        try_divide(col(f"{side}_so_far") - col(f"{side}_before"), f"{side}_size")
        for side in _SIDES
    )
    cdf_diffs = lookup_join(cumulative, series_stats, "series").withColumn(
        "gap", F.abs(old_cdf - new_cdf)
    )
    return (
        cdf_diffs.unionByName(counts.filter(value.isNull()), allowMissingColumns=True)
        .groupBy("series.carrier", "series.measure")
        .agg(
            *(
                total(when(value.isNotNull(), col(s))).alias(f"{s}_values")
                for s in _SIDES
            ),
            *(total(when(value.isNull(), col(s))).alias(f"{s}_nulls") for s in _SIDES),
            F.max("gap").alias("distance"),
        )
    )


def measure_feed_drift(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Measure drift between all raw reports and the deduplicated feed, excluding withdrawals."""
    deliveries = feed.filter(~col("withdrawn")).select(
        "delivery_id", "carrier", *MEASURES
    )
    return measure_drift(raw, deliveries.distinct())
