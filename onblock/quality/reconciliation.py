"""Reconcile rows across layers and between consecutive loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when, xxhash64

from onblock.functions.measures import has_valid_measures, sum_aggregates, total
from onblock.functions.text import standardized
from onblock.operators.cleaning import filter_valid_months, fault, has_route, to_facts
from onblock.operators.months import MonthSet
from onblock.operators.skew import count_copies, merge_duplicates
from onblock.schemas import MEASURES, MONTH_KEY, REPORT_KEY
from onblock.sources.scratch import materialize


def reconcile_layers(raw_reports: DataFrame) -> DataFrame:
    """Count, per report month, the raw rows that become facts and those dropped for each reason."""
    occurrences = col("copies")
    outcome = (
        when(fault() == "missing_flights", "missing")
        .when(fault().isNotNull(), "corrupt")
        .when(~has_route(), "keyless")
        .otherwise("fact")
    )
    return (
        merge_duplicates(raw_reports, REPORT_KEY, count_copies)
        .withColumn("fate", outcome)
        .groupBy(*MONTH_KEY)
        .agg(
            F.sum(occurrences).alias("raw_rows"),
            F.sum(occurrences - 1).alias("duplicate_rows"),
            *(
                count_if(col("fate") == name).alias(f"{name}_rows")
                for name in ("missing", "corrupt", "keyless", "fact")
            ),
            total(occurrences * col("arr_flights")).alias("raw_flights"),
            total(when(col("fate") == "fact", col("arr_flights"))).alias(
                "fact_flights"
            ),
        )
    )


def _find_conflict_candidates(raw_reports: DataFrame) -> DataFrame:
    """Return raw reports with a duplicate (month, route) key, plus any hash collisions."""
    reports = raw_reports.filter(has_valid_measures() & has_route())
    hashed = reports.withColumn(
        "key_hash", xxhash64(*MONTH_KEY, standardized("carrier"), "airport")
    )
    duplicate_hashes = (
        hashed.groupBy("key_hash").count().filter(col("count") > 1).drop("count")
    )
    return hashed.join(materialize(duplicate_hashes), "key_hash", "left_semi").drop(
        "key_hash"
    )


def find_grain_conflicts(raw_reports: DataFrame) -> DataFrame:
    """Return the (month, route) keys with multiple fact rows, which are double-counted in totals.

    Conflicts are rare, so reports are prefiltered by key hash before being compared in full.
    Hash collisions only add candidates and can't change the result.
    """
    facts = to_facts(_find_conflict_candidates(raw_reports))
    flights = col("arr_flights")
    occurrences = col("copies")
    return (
        count_copies(facts.select(*REPORT_KEY, *MEASURES))
        .groupBy(*REPORT_KEY)
        .agg(
            F.sum(occurrences).alias("fact_rows"),
            count("*").alias("versions"),
            F.min(flights).alias("min_flights"),
            F.max(flights).alias("max_flights"),
            (F.sum(occurrences * flights) - F.max(flights)).alias("surplus_flights"),
        )
        .filter(col("fact_rows") > 1)
    )


def diff_rows(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ, with `surplus` as actual minus expected.

    The comparison is null-safe. A single shuffle finds both extra and missing rows.
    """
    signed_actual = actual.withColumn("surplus", lit(1))
    signed_expected = expected.withColumn("surplus", lit(-1))
    count_diffs = (
        signed_actual.unionByName(signed_expected)
        .groupBy(*expected.columns)
        .agg(*sum_aggregates("surplus"))
    )
    return count_diffs.filter(col("surplus") != 0)


def diff_loads(old_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Return the (month, route) keys that a reload would add, remove or change.

    Only months present on both sides are compared. They are computed first, so that all other
    months are pruned at the scan.
    """
    old_facts, new_facts = (
        filter_valid_months(facts.filter(has_route()))
        for facts in (old_facts, new_facts)
    )
    common_months = MonthSet.of(new_facts.filter(MonthSet.of(old_facts).holds_row()))

    def aggregate_by_key(facts: DataFrame, side: str) -> DataFrame:
        totals = struct(
            count("*").alias(f"{side}_rows"),
            total("arr_flights").alias(f"{side}_flights"),
            total("arr_del15").alias(f"{side}_delayed"),
        )
        return (
            facts.filter(common_months.holds_row())
            .groupBy(*REPORT_KEY)
            .agg(totals.alias(side))
        )

    return (
        aggregate_by_key(old_facts, "old")
        .join(aggregate_by_key(new_facts, "new"), REPORT_KEY, "full")
        .select(
            *REPORT_KEY,
            _change_type(col("old"), col("new")).alias("status"),
            "old.*",
            "new.*",
        )
        .filter(col("status").isNotNull())
    )


def _change_type(old: Column, new: Column) -> Column:
    return (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "changed")
    )
