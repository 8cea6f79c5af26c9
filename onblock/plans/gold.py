"""Transform the silver layer into the gold star schema."""

from pyspark.sql import DataFrame

from onblock.operators.names import resolve_code_names
from onblock.operators.numbering import get_max_id
from onblock.operators.reshape import union_all
from onblock.operators.star import Members, new_facts, build_new_members, with_codes
from onblock.plans.silver import read_lookups
from onblock.schemas import CLEANED_TABLE, DIMENSIONS, FACT_TABLE, Dimension
from onblock.session import run_concurrently
from onblock.sources.folder import TableSource
from onblock.sources.layers import Layer
from onblock.sources.scratch import materialize


def read_dimensions(gold: TableSource) -> Members:
    """Read both dimension tables."""
    return {dimension: gold.read(dimension.table) for dimension in DIMENSIONS}


def read_facts(gold: TableSource) -> DataFrame:
    """Read the fact table joined to its dimensions, the `facts` input to analytics and models."""
    return with_codes(gold.read(FACT_TABLE), read_dimensions(gold))


def build_dimensions(silver: TableSource, gold: Layer) -> None:
    """Upsert every silver code with its current name and publish both dimensions.

    Existing members keep their surrogate keys and aren't dropped yet, so the previous fact table
    stays valid until the new one is published.
    """
    members = read_dimensions(gold)
    lookups = read_lookups(silver)
    reports = silver.read(CLEANED_TABLE)

    def rebuild_dimension(dimension: Dimension) -> tuple[str, DataFrame]:
        existing = members[dimension]
        codes = materialize(resolve_code_names(reports, lookups[dimension], dimension))
        updated = existing.drop(dimension.name).join(codes, dimension.code)
        unmatched = existing.join(codes, dimension.code, "left_anti")
        new_members = build_new_members(
            codes, existing, dimension, get_max_id(existing, dimension.id)
        )
        parts = (
            [new_members, updated, unmatched]
            if existing.inputFiles()
            else [new_members]
        )
        return dimension.table, union_all(parts)

    gold.publish(dict(run_concurrently(gold.spark, rebuild_dimension, DIMENSIONS)))


def build_facts(silver: TableSource, gold: Layer) -> None:
    """Publish the fact table, then drop dimension members whose codes are no longer in silver."""
    reports = silver.read(CLEANED_TABLE)
    members = read_dimensions(gold)
    repartition_by_year = not isinstance(silver, Layer)
    tables = {FACT_TABLE: new_facts(reports, members, 0, repartition_by_year)}
    for dimension, existing in members.items():
        if gold.storage(dimension.table).generation() > 1:
            codes = reports.select(dimension.code).distinct()
            tables[dimension.table] = existing.join(codes, dimension.code, "left_semi")
    gold.publish(tables)


def build_star(silver: TableSource, gold: Layer) -> None:
    """Publish the dimensions, then the fact table."""
    build_dimensions(silver, gold)
    build_facts(silver, gold)
