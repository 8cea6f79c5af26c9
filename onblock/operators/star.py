"""Star schema dimensions, facts and their surrogate keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, xxhash64

from onblock.functions.months import month_start
from onblock.operators.cleaning import has_route, with_delay_fields
from onblock.operators.numbering import with_sequence
from onblock.operators.skew import lookup_join
from onblock.schemas import (
    FACTS_SCHEMA,
    MEASURES,
    REPORT_COLUMNS,
    REPORT_KEY,
    Dimension,
)

# Maps each dimension to its dimension table.
Members = Mapping[Dimension, DataFrame]

FACT_ORDER = [*REPORT_KEY, "arr_flights", "arr_delay"]


def build_new_members(
    codes: DataFrame, existing: DataFrame, dimension: Dimension, after: int
) -> DataFrame:
    """Build members for codes not yet in the dimension, with ids above `after` in code order."""
    new_codes = codes.join(existing, dimension.code, "left_anti")
    return with_sequence(new_codes, dimension.id, [dimension.code], after)


def get_ids_by_code(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one id per code, taking the minimum if an earlier load assigned several."""
    return (
        members.filter(col(dimension.code).isNotNull())
        .groupBy(dimension.code)
        .agg(F.min(dimension.id).alias(dimension.id))
    )


def with_derived_columns(facts: DataFrame) -> DataFrame:
    """Add the derived fact columns `on_time_flag`, `total_delay` and `date`."""
    return with_delay_fields(facts).withColumn("date", month_start())


def to_fact_rows(reports: DataFrame, members: Members) -> DataFrame:
    """Replace codes and names with dimension ids, dropping reports with a null or unknown code."""
    for dimension, dimension_df in members.items():
        joined_df = lookup_join(
            reports, get_ids_by_code(dimension_df, dimension), dimension.code
        )
        reports = joined_df.drop(dimension.code, dimension.name)
    return with_derived_columns(reports)


def with_codes(facts: DataFrame, members: Members, how: str = "inner") -> DataFrame:
    """Join stored facts to their dimensions to add codes and names."""
    for dimension, dimension_df in members.items():
        facts = facts.join(dimension_df, dimension.id, how)
    return facts


def merge_duplicate_facts(facts: DataFrame, members: Members) -> DataFrame:
    """Deduplicate facts on month, route and measures. The input must include dimension codes.

    Each group keeps its minimum `flight_id`, its row count in `copies` and the minimum id per code.
    """
    deduplicated_df = (
        facts.filter(has_route())
        .groupBy(*REPORT_KEY, *MEASURES)
        .agg(F.min("flight_id").alias("flight_id"), count("*").alias("copies"))
    )
    return to_fact_rows(deduplicated_df, members)


def with_flight_ids(
    facts: DataFrame, after: int = 0, rebalance: bool = True
) -> DataFrame:
    """Rebalance facts by year for writing and assign each a unique `flight_id` above `after`.

    The ids have gaps, but need no sort and no second pass. They are generated by the task that
    writes the row, so a retried task can't collide with another. Write the result directly.
    If the source is already partitioned by year, set `rebalance` to False to skip the shuffle.
    """
    first_id = max(after, 0) + 1
    by_year = facts.hint("rebalance", "year") if rebalance else facts
    return by_year.withColumn("flight_id", monotonically_increasing_id() + first_id)


def new_facts(
    reports: DataFrame, members: Members, after: int = 0, rebalance: bool = True
) -> DataFrame:
    """Convert silver reports to fact rows with ids above `after`. Write the result directly."""
    facts = to_fact_rows(reports.select(*REPORT_COLUMNS), members)
    return with_flight_ids(facts, after, rebalance).select(*FACTS_SCHEMA.names)


def with_stable_flight_ids(
    facts: DataFrame, keep: list[str] | None = None
) -> DataFrame:
    """Assign consecutive ids from 1 in `FACT_ORDER` that are stable across rebuilds.

    Ties are broken by a hash of the whole row, which also lets a large run of ties be split over
    several tasks. `keep` selects the columns to retain before sorting.
    """
    tie_breaker = xxhash64(*facts.columns).alias("_tie_breaker")
    pruned_df = facts.select(*(keep or facts.columns), tie_breaker)
    return with_sequence(pruned_df, "flight_id", [*FACT_ORDER, "_tie_breaker"]).drop(
        "_tie_breaker"
    )
