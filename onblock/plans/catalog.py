"""Create the layers in the catalog, and report their table schemas and statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit
from pyspark.sql.types import StringType, StructType

from onblock.functions.text import named
from onblock.operators.reshape import aggregate_to_rows, with_labels, union_all
from onblock.schemas import make_fields
from onblock.sources.layers import Lakehouse, Layer
from onblock.sources.scratch import local_rows

_COLUMN_LISTING_SCHEMA = StructType(
    make_fields(StringType(), "layer", "table_name", "column_name", "data_type")
)


def create_layers(lakehouse: Lakehouse) -> None:
    """Create the three databases and their nine tables if they do not exist."""
    for layer in lakehouse:
        layer.create()


def recover_catalog(lakehouse: Lakehouse) -> dict[str, list[str]]:
    """Register every table that has a folder in a layer, and return their names by layer.

    Schemas are read from the data files, which are not modified. Tables that are already registered
    are left unchanged.
    """
    tables_by_layer = {layer.name: layer.stored_tables() for layer in lakehouse}
    for layer in lakehouse:
        for table in tables_by_layer[layer.name]:
            layer.register(table)
    return tables_by_layer


def compute_column_stats(lakehouse: Lakehouse) -> DataFrame:
    """Return each column's type, row count and null count for the declared catalog tables."""

    def profile_table(layer: Layer, table: str) -> DataFrame:
        df = layer.spark.table(layer.qualified_name(table))
        aggs_by_column = {
            name: [
                lit(data_type).alias("data_type"),
                count("*").alias("row_count"),
                count_if(named(name).isNull()).alias("null_rows"),
            ]
            for name, data_type in df.dtypes
        }
        stats_df = aggregate_to_rows(df, "column_name", aggs_by_column)
        return with_labels(stats_df, layer=layer.name, table_name=table)

    return union_all(
        profile_table(layer, name)
        for layer in lakehouse
        for name in layer.declared_tables
    )


def list_columns(lakehouse: Lakehouse) -> DataFrame:
    """List every column that the catalog reports for the declared tables."""
    spark = lakehouse.gold.spark
    columns = [
        (layer.name, table, name.lower(), data_type)
        for layer in lakehouse
        for table in layer.declared_tables
        for name, data_type in spark.table(layer.qualified_name(table)).dtypes
    ]
    return local_rows(spark, columns, _COLUMN_LISTING_SCHEMA)


def _compute_table_totals(layer: Layer, table: str) -> DataFrame:
    df = layer.read(table)
    total_flights, delay_minutes = (
        F.sum(column) if column in df.columns else lit(None)
        for column in ("arr_flights", "arr_delay")
    )
    return df.agg(
        lit(layer.name).alias("layer"),
        lit(table).alias("table_name"),
        count("*").alias("row_count"),
        total_flights.cast("bigint").alias("total_flights"),
        delay_minutes.cast("double").alias("delay_minutes"),
    )


def compute_control_totals(lakehouse: Lakehouse) -> DataFrame:
    """Compute control totals per table: row count and, for reports, flights and delay minutes."""
    return union_all(
        _compute_table_totals(layer, table)
        for layer in lakehouse
        for table in layer.declared_tables
    )
