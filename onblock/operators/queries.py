"""Predefined queries that demonstrate individual operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from onblock import inputs
from onblock.inputs import Source
from onblock.operators.cleaning import clean_reports_strictly, with_delay_fields
from onblock.operators.field_types import infer_types
from onblock.operators.landing import check_headers
from onblock.operators.names import resolve_code_names, with_standard_names
from onblock.operators.numbering import with_sequence
from onblock.operators.reshape import union_dimensions
from onblock.operators.star import FACT_ORDER, with_stable_flight_ids
from onblock.schemas import (
    AIRPORT,
    CARRIER,
    DIMENSIONS,
    MONTH_KEY,
    REPORT_KEY,
    TEXT_COLUMNS,
    Dimension,
)
from onblock.session import run_concurrently


def landing_header_check(spark: SparkSession, source: Source) -> DataFrame:
    """Report which columns of each delivered file are in place, moved, missing or unknown."""
    return check_headers(inputs.table(spark, source, "landing_lines"))


def landing_type_inference(spark: SparkSession, source: Source) -> DataFrame:
    """Infer the column types of each delivered file from its data."""
    return infer_types(inputs.delivered_files(spark, source))


def silver_lookups_clean(spark: SparkSession, source: Source) -> DataFrame:
    """Return every row of both lookups with all strings trimmed and upper-cased."""

    def read_lookup(dimension: Dimension) -> DataFrame:
        country = (
            col("iso_country") if dimension is AIRPORT else lit(None).cast("string")
        )
        return inputs.lookup(spark, source, dimension).select(
            col(dimension.lookup_code).alias("code"),
            col(dimension.lookup_name).alias("name"),
            country.alias("iso_country"),
        )

    return union_dimensions("lookup", read_lookup)


def silver_clean_strict(spark: SparkSession, source: Source) -> DataFrame:
    """Return cleaned reports with valid months only, deduplicated after text normalization."""
    return clean_reports_strictly(inputs.raw_reports(spark, source))


def derive_delay_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Derive the on-time flag and total delay for every raw report."""
    derived_df = with_delay_fields(inputs.raw_reports(spark, source))
    return derived_df.select(*REPORT_KEY, "arr_delay", "on_time_flag", "total_delay")


def normalize_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return cleaned reports with standard carrier and airport names and the airport's country."""
    lookups = inputs.lookups(spark, source)
    reports = inputs.silver_reports(spark, source)
    enriched_df = with_standard_names(reports, lookups[CARRIER], lookups[AIRPORT])
    return enriched_df.select(*MONTH_KEY, *TEXT_COLUMNS, "iso_country", "arr_flights")


def gold_dimensions(spark: SparkSession, source: Source) -> DataFrame:
    """Build both dimensions, with surrogate keys assigned from 1 in code order."""
    reports = inputs.silver_names(spark, source)

    def build_dimension(dimension: Dimension) -> tuple[Dimension, DataFrame]:
        codes = resolve_code_names(
            reports, inputs.lookup(spark, source, dimension), dimension
        )
        numbered_df = with_sequence(codes.toDF("code", "name"), "member_id", ["code"])
        return dimension, numbered_df.select("code", "member_id", "name")

    dimension_dfs = dict(run_concurrently(spark, build_dimension, DIMENSIONS))
    return union_dimensions("dimension", dimension_dfs.get)


def fact_surrogate_key(spark: SparkSession, source: Source) -> DataFrame:
    """Assign facts consecutive surrogate keys that are stable across rebuilds."""
    numbered_df = with_stable_flight_ids(
        inputs.facts_to_load(spark, source), keep=FACT_ORDER
    )
    return numbered_df.select("flight_id", *FACT_ORDER)
