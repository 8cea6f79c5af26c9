"""Inputs for the built-in queries, read from a data folder or loaded lakehouse layers.

Reports from a data folder are cleaned on the fly, while layers are read as stored. Analytics
read facts from gold, which retains history that silver may no longer contain. Both source types
are treated as read-only.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from onblock.operators.cleaning import (
    clean_reports,
    has_route,
    standardize_text,
    to_facts,
    cast_numeric_columns,
)
from onblock.operators.landing import DeliveredFiles
from onblock.operators.skew import drop_copies
from onblock.operators.star import with_codes
from onblock.plans.gold import build_star, read_facts
from onblock.plans.silver import clean
from onblock.schemas import (
    CLEANED_TABLE,
    DIMENSIONS,
    FACT_TABLE,
    FOLDER_TABLES,
    LAYER_TABLES,
    RAW_TABLE,
    REPORT_COLUMNS,
    TEXT_COLUMNS,
    Dimension,
    SchemaError,
)
from onblock.sources.csv_files import CsvFolder
from onblock.sources.folder import DataFolder, TableSource
from onblock.sources.layers import Lakehouse, Layer, create_scratch_lakehouse
from onblock.sources.scratch import new_scratch_folder

# A data folder path or a loaded lakehouse.
Source = str | Lakehouse

_PRIOR_TABLES = {
    "prior_fact": FACT_TABLE,
    **{f"prior_{dimension.table}": dimension.table for dimension in DIMENSIONS},
}


@dataclass(frozen=True)
class _LakehouseSource:
    """Expose a lakehouse as a data folder: inputs from bronze, the prior star schema from gold."""

    lakehouse: Lakehouse

    def read(self, table: str) -> DataFrame:
        bronze, _, gold = self.lakehouse
        if table in bronze.declared_tables:
            return bronze.read(table)
        if table in _PRIOR_TABLES:
            return gold.read(_PRIOR_TABLES[table]).select(*FOLDER_TABLES[table].names)
        raise SchemaError(
            f"The layers hold no {table}, so this query needs a data folder."
        )


def tables(spark: SparkSession, source: Source) -> TableSource:
    """Return a reader that exposes the source's tables under their data folder names."""
    return (
        _LakehouseSource(source)
        if isinstance(source, Lakehouse)
        else DataFolder(spark, source)
    )


def table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table from the source."""
    return tables(spark, source).read(name)


def raw_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Read the raw report columns and cast the numeric ones."""
    return cast_numeric_columns(table(spark, source, RAW_TABLE).select(*REPORT_COLUMNS))


def silver_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cleaned reports."""
    if isinstance(source, Lakehouse):
        return source.silver.read(CLEANED_TABLE).select(*REPORT_COLUMNS, "date")
    return clean_reports(raw_reports(spark, source))


def silver_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return cleaned codes and names, so codes can be listed without shuffling full reports."""
    if isinstance(source, Lakehouse):
        return silver_reports(spark, source).select(*TEXT_COLUMNS)
    return clean_reports(raw_reports(spark, source), drop_copies).select(*TEXT_COLUMNS)


def facts_to_load(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cleaned reports that have both a carrier and an airport."""
    if isinstance(source, Lakehouse):
        return silver_reports(spark, source).filter(has_route())
    return to_facts(raw_reports(spark, source))


def facts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the facts for analysis, with their dimension codes and names."""
    if isinstance(source, Lakehouse):
        return read_facts(source.gold)
    return facts_to_load(spark, source)


def fact_measures(
    spark: SparkSession, source: Source, *dimensions: Dimension
) -> DataFrame:
    """Return the facts with codes for the given dimensions, avoiding joins to the others."""
    if not isinstance(source, Lakehouse):
        return facts_to_load(spark, source)
    dimension_dfs = {
        dimension: source.gold.read(dimension.table) for dimension in dimensions
    }
    return with_codes(source.gold.read(FACT_TABLE), dimension_dfs)


def reports_and_lookup(
    spark: SparkSession, source: Source, dimension: Dimension
) -> tuple[DataFrame, DataFrame | None]:
    """Return cleaned reports and their name lookup, or stored facts and None for a lakehouse."""
    if isinstance(source, Lakehouse):
        return fact_measures(spark, source, dimension), None
    return silver_reports(spark, source), lookup(spark, source, dimension)


def prior_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Read the fact table from a previous load, including any derived columns."""
    if isinstance(source, Lakehouse):
        return source.gold.read(FACT_TABLE)
    return table(spark, source, "prior_fact")


def delivered_files(spark: SparkSession, source: Source) -> DeliveredFiles:
    """Return the raw report files as delivered."""
    return DeliveredFiles.from_lines(table(spark, source, "landing_lines"))


def lookup(spark: SparkSession, source: Source, dimension: Dimension) -> DataFrame:
    """Return the cleaned lookup table for a dimension."""
    return standardize_text(table(spark, source, dimension.lookup))


def lookups(spark: SparkSession, source: Source) -> dict[Dimension, DataFrame]:
    """Return both cleaned lookup tables, keyed by dimension."""
    return {dimension: lookup(spark, source, dimension) for dimension in DIMENSIONS}


def prior_members(spark: SparkSession, source: Source) -> dict[Dimension, DataFrame]:
    """Read both dimension tables from a previous load."""
    return {
        dimension: table(spark, source, f"prior_{dimension.table}")
        for dimension in DIMENSIONS
    }


def export_as_csv(
    spark: SparkSession, source: Source, table_names: Iterable[str] | None = None
) -> CsvFolder:
    """Export tables as CSV input files, defaulting to the reports and both lookups."""
    csv_folder = CsvFolder(spark, new_scratch_folder(spark, "input"), multi_line=True)
    csv_folder.export(tables(spark, source), table_names or LAYER_TABLES["bronze"])
    return csv_folder


def build_gold_layer(spark: SparkSession, source: Source) -> Layer:
    """Build a new gold layer from the source's raw reports and lookups."""
    lakehouse = create_scratch_lakehouse(spark)
    clean(tables(spark, source), lakehouse.silver)
    build_star(lakehouse.silver, lakehouse.gold)
    return lakehouse.gold


def star(spark: SparkSession, source: Source) -> Layer:
    """Return the stored gold layer, or build one if the source is a data folder."""
    return (
        source.gold
        if isinstance(source, Lakehouse)
        else build_gold_layer(spark, source)
    )
