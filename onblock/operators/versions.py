"""Report versioning for the change feed.

A delivery contains a full report or withdraws it. Deliveries with the same month, standardised
carrier and airport are versions of one report. The *current* version has the latest `filed_at`,
regardless of arrival order. It is *live* unless it is withdrawn or has invalid measures.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from onblock.functions.measures import has_valid_measures, or_zero
from onblock.functions.text import standardized
from onblock.operators.cleaning import has_route
from onblock.operators.skew import null_safe_anti_join
from onblock.schemas import MONTH_KEY, REPORT_COLUMNS, REPORT_KEY

VERSION_ORDER = ["filed_at", "delivery_id"]

# The totals that a live version contributes to.
TOTAL_COLUMNS = ["reports", "total_flights", "delayed_flights"]

_STANDARD_KEY = [*MONTH_KEY, "_standard_carrier", "airport"]


def has_complete_key() -> Column:
    """Return whether a delivery has a value for every report key column."""
    return col("year").isNotNull() & col("month").isNotNull() & has_route()


def is_live() -> Column:
    """Return true if a version counts towards totals, and false or null otherwise."""
    return ~col("withdrawn") & has_valid_measures()


def get_keyed_deliveries(feed: DataFrame) -> DataFrame:
    """Return the deliveries that have a complete key, with the carrier code standardised."""
    return feed.filter(has_complete_key()).withColumn(
        "carrier", standardized("carrier")
    )


def latest_versions(
    deliveries: DataFrame, key: Sequence[str] = tuple(REPORT_KEY)
) -> DataFrame:
    """Return the latest delivery per key by `filed_at`, breaking ties by highest `delivery_id`.

    Partial aggregation keeps one row per key in each task, so reports with many versions stay cheap.
    """
    payload = [
        column for column in deliveries.columns if column not in [*key, *VERSION_ORDER]
    ]
    latest = F.max(struct(*VERSION_ORDER, *payload)).alias("_latest")
    return deliveries.groupBy(*key).agg(latest).select(*key, "_latest.*")


def version_contribution() -> Column:
    """Return a version's contribution to `TOTAL_COLUMNS` as a struct that sorts in version order."""
    amounts = zip(
        TOTAL_COLUMNS,
        (lit(1), or_zero("arr_flights"), or_zero("arr_del15")),
        strict=True,
    )
    fields = [
        when(is_live(), n).otherwise(0).cast("bigint").alias(name)
        for name, n in amounts
    ]
    return struct(*VERSION_ORDER, *fields)


def differences(after: Column, before: Column) -> list[Column]:
    """Return the `TOTAL_COLUMNS` deltas between two version contributions. `before` may be null."""
    return [(after[name] - or_zero(before[name])).alias(name) for name in TOTAL_COLUMNS]


def apply_deliveries(reports: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Apply each report's current version to the raw reports as an upsert or delete.

    Deliveries must have a complete key. Rows keep their original, unstandardised values, and
    `delivery_id` identifies the delivery that wrote each row.
    """
    reports, deliveries = (
        df.withColumn("_standard_carrier", standardized("carrier"))
        for df in (reports, deliveries)
    )
    unchanged_df = null_safe_anti_join(reports, deliveries.select(*_STANDARD_KEY))
    upserts_df = latest_versions(deliveries, _STANDARD_KEY).filter(~col("withdrawn"))
    columns = [*REPORT_COLUMNS, "delivery_id"]
    return unchanged_df.select(*columns).unionByName(upserts_df.select(*columns))
