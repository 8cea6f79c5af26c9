"""Standard names for carrier and airport codes.

Lookups contain duplicate codes, sometimes with different names. They are deduplicated to the
minimum name per code before any join to prevent fan-out. All functions expect cleaned lookups.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from onblock.operators.skew import lookup_join
from onblock.schemas import AIRPORT, CARRIER, Dimension

# Maps each dimension to its cleaned lookup table.
Lookups = Mapping[Dimension, DataFrame]


def deduplicate_lookup(lookup: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per code with its `standard_name` and, for airports, minimum `iso_country`."""
    code = dimension.lookup_code
    name = dimension.lookup_name
    extra_aggs = [F.min(c).alias(c) for c in lookup.columns if c == "iso_country"]
    return (
        lookup.filter(col(code).isNotNull())
        .groupBy(col(code).alias(dimension.code))
        .agg(F.min(name).alias("standard_name"), *extra_aggs)
    )


def with_standard_name(
    df: DataFrame, lookup: DataFrame, dimension: Dimension
) -> DataFrame:
    """Replace each row's name with the standard one, if any, and add the country for airports."""
    return (
        lookup_join(df, deduplicate_lookup(lookup, dimension), dimension.code, "left")
        .withColumn(dimension.name, coalesce("standard_name", dimension.name))
        .drop("standard_name")
    )


def with_standard_names(
    reports: DataFrame, carrier_lookup: DataFrame, airport_lookup: DataFrame
) -> DataFrame:
    """Standardise carrier and airport names in reports and add the airport's `iso_country`."""
    enriched_df = with_standard_name(reports, carrier_lookup, CARRIER)
    return with_standard_name(enriched_df, airport_lookup, AIRPORT)


def get_reported_codes(reports: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per reported code with its minimum reported name.

    Spark computes a string minimum with a sort aggregate, which sorts every row in a task. The
    input is therefore reduced to distinct (code, name) pairs and rebalanced first. The rebalance
    also stops the optimizer from removing the distinct as redundant.
    """
    code, name = dimension.code, dimension.name
    name_variants = reports.filter(col(code).isNotNull()).select(code, name).distinct()
    return (
        name_variants.hint("rebalance", code).groupBy(code).agg(F.min(name).alias(name))
    )


def resolve_code_names(
    reports: DataFrame, lookup: DataFrame, dimension: Dimension
) -> DataFrame:
    """Resolve each reported code to its standard name, or else to its minimum reported name."""
    resolved_df = with_standard_name(
        get_reported_codes(reports, dimension), lookup, dimension
    )
    return resolved_df.select(dimension.code, dimension.name)
