"""Check the cleaned lookup tables for conflicting mappings and unmatched codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from onblock.functions.text import standardized
from onblock.operators.names import Lookups
from onblock.operators.reshape import union_dimensions
from onblock.operators.skew import count_copies, lookup_join
from onblock.schemas import DIMENSIONS, Dimension


def _get_code_name_pairs(lookup: DataFrame, dimension: Dimension) -> DataFrame:
    return (
        lookup.select(dimension.lookup_code, dimension.lookup_name)
        .toDF("code", "name")
        .dropna()
    )


def find_conflicts(lookup: DataFrame, dimension: Dimension) -> DataFrame:
    """Return codes with multiple names and names with multiple codes, with sorted `variants`."""
    bidirectional_pairs = array(
        *(
            struct(
                lit(kind).alias("kind"),
                col(kind).alias("value"),
                col(other).alias("variant"),
            )
            for kind, other in (("code", "name"), ("name", "code"))
        )
    )
    return (
        count_copies(_get_code_name_pairs(lookup, dimension))
        .select(inline(bidirectional_pairs), "copies")
        .groupBy("kind", "value")
        .agg(
            sort_array(collect_list("variant")).alias("variants"),
            F.sum("copies").alias("lookup_rows"),
        )
        .filter(size("variants") > 1)
    )


def find_unmatched_codes(reports: DataFrame, lookups: Lookups) -> DataFrame:
    """Return silver report codes that have no name in the lookups, with row and flight totals.

    Carrier and airport codes are aggregated in one pass, so the reports are computed only once.
    """
    code_structs = [
        struct(lit(dim.code).alias("dimension"), col(dim.code).alias("code"))
        for dim in DIMENSIONS
    ]
    report_codes = (
        reports.select(inline(array(*code_structs)), "arr_flights")
        .filter(col("code").isNotNull())
        .groupBy("dimension", "code")
        .agg(
            count("*").alias("silver_rows"), F.sum("arr_flights").alias("total_flights")
        )
        .withColumn("cleaned", standardized("code"))
    )
    lookup_codes = (
        union_dimensions(
            "dimension", lambda dim: _get_code_name_pairs(lookups[dim], dim)
        )
        .select("dimension", col("code").alias("cleaned"))
        .distinct()
        .withColumn("matches_if_cleaned", lit(True))
    )
    # Lookup codes are standardized, so a code matches exactly only if it equals its cleaned form.
    is_exact_match = col("matches_if_cleaned") & (col("code") == col("cleaned"))
    return (
        lookup_join(report_codes, lookup_codes, ["dimension", "cleaned"], "left")
        .fillna({"matches_if_cleaned": False})
        .filter(~is_exact_match)
        .drop("cleaned")
    )
