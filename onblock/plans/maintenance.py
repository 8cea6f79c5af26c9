"""Maintenance jobs that update an existing star schema without a full rebuild.

`reports` holds silver rows and `lookups` holds the cleaned lookup table for each dimension. Reports
are scanned several times, so they should come from a materialized table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, when

from onblock.operators.cleaning import filter_valid_months, has_route
from onblock.operators.months import MonthSet
from onblock.operators.names import Lookups, resolve_code_names, with_standard_name
from onblock.operators.numbering import get_max_id
from onblock.operators.skew import null_safe_anti_join
from onblock.operators.star import (
    Members,
    merge_duplicate_facts,
    new_facts,
    build_new_members,
    with_codes,
    with_derived_columns,
)
from onblock.plans.gold import read_dimensions
from onblock.schemas import DIMENSIONS, FACT_TABLE, FACTS_SCHEMA, REPORT_KEY, Dimension
from onblock.session import run_concurrently
from onblock.sources.layers import Layer
from onblock.sources.scratch import materialize


def import_star(gold: Layer, members: Members, facts: DataFrame | None = None) -> None:
    """Initialize a gold layer from another load's tables, without repairing data quality issues."""
    tables = {dimension.table: dim_df for dimension, dim_df in members.items()}
    if facts is not None:
        tables[FACT_TABLE] = with_derived_columns(facts)
    gold.publish(tables)


def add_members(gold: Layer, reports: DataFrame, lookups: Lookups) -> None:
    """Append dimension members for new codes in `reports`, leaving existing members unchanged.

    New ids also exceed the fact table's foreign keys, so an orphaned fact can't match a new member.
    """
    members = read_dimensions(gold)
    facts = gold.read(FACT_TABLE)

    def append_new_members(dimension: Dimension) -> None:
        existing = members[dimension]
        used_ids = existing.select(dimension.id).union(facts.select(dimension.id))
        codes = resolve_code_names(reports, lookups[dimension], dimension)
        new_members = build_new_members(
            codes, existing, dimension, get_max_id(used_ids, dimension.id)
        )
        gold.append(dimension.table, new_members)

    run_concurrently(gold.spark, append_new_members, DIMENSIONS)


def refresh_names(gold: Layer, lookups: Lookups) -> None:
    """Update member names from the lookups, keeping the existing name if the lookup has none."""
    gold.publish(
        {
            dim.table: with_standard_name(existing, lookups[dim], dim).select(
                *existing.columns
            )
            for dim, existing in read_dimensions(gold).items()
        }
    )


def append_facts(gold: Layer, reports: DataFrame, lookups: Lookups) -> int:
    """Append facts for reports whose month and route are not yet in the fact table.

    Returns the previous maximum `flight_id`; the appended facts are exactly those with a higher id.
    """
    add_members(gold, reports, lookups)
    members = read_dimensions(gold)
    existing = gold.read(FACT_TABLE)
    max_id = get_max_id(existing, "flight_id")
    loaded_months = MonthSet.of(existing.filter(MonthSet.of(reports).holds_row()))
    loaded_keys = with_codes(
        existing.filter(loaded_months.holds_row()), members
    ).select(*REPORT_KEY)
    # Reports for months with no existing facts, usually the majority, skip the anti join.
    unmatched = null_safe_anti_join(
        reports.filter(loaded_months.holds_row()), loaded_keys
    )
    new_reports = reports.filter(loaded_months.lacks_row()).unionByName(unmatched)
    gold.append(FACT_TABLE, new_facts(new_reports, members, max_id))
    return max_id


def reload_years(gold: Layer, reports: DataFrame, lookups: Lookups) -> int:
    """Overwrite only the year partitions that have reports with a valid year and month.

    Returns the previous maximum `flight_id`; the reloaded facts are exactly those with a higher id.
    """
    add_members(gold, reports, lookups)
    max_id = get_max_id(gold.read(FACT_TABLE), "flight_id")
    gold.replace_years(
        FACT_TABLE,
        new_facts(filter_valid_months(reports), read_dimensions(gold), max_id),
    )
    return max_id


def repair_facts(gold: Layer, quarantine_path: str) -> DataFrame:
    """Quarantine orphaned facts, consolidate duplicate dimension ids and deduplicate facts.

    Orphans are written before the table is replaced, to a directory named after the table's
    generation, so a retry overwrites the same directory and a later repair creates a new one.
    Returns the remaining facts, with the number of original rows merged into each in `copies`.
    """
    members = read_dimensions(gold)
    facts = with_codes(gold.read(FACT_TABLE), members, "left")
    generation = gold.storage(FACT_TABLE).generation()
    broken_keys = [when(col(dim.code).isNull(), dim.id) for dim in DIMENSIONS]
    orphans = facts.filter(~has_route()).select(
        *FACTS_SCHEMA.names, array_compact(array(*broken_keys)).alias("broken_keys")
    )
    orphans.write.mode("overwrite").parquet(
        f"{quarantine_path}/generation={generation}"
    )
    repaired = materialize(merge_duplicate_facts(facts, members))
    gold.publish({FACT_TABLE: repaired.select(*FACTS_SCHEMA.names)})
    return repaired
