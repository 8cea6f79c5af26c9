"""Compare Parquet tables with their database mirror row by row, without modifying either.

Rows are compared in Spark, so case, padding and accents matter regardless of database collation.
Monthly checksums are compared first, and only months with a mismatch are shuffled in full.
"""

from collections.abc import Iterable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from onblock.functions.measures import sum_aggregates, total
from onblock.functions.text import named
from onblock.operators.months import MonthSet
from onblock.operators.reshape import with_labels
from onblock.schemas import MONTH_KEY, SchemaError
from onblock.session import run_concurrently
from onblock.sources.jdbc import Database
from onblock.sources.layers import Layer
from onblock.sources.scratch import materialize

_SIDES = ("parquet", "database")
_ROW_COUNT_COLUMNS = [f"{side}_rows" for side in _SIDES]

_union_allow_missing_columns = partial(
    reduce, partial(DataFrame.unionByName, allowMissingColumns=True)
)


class Comparison(NamedTuple):
    """A summary per table, and the distinct rows whose counts differ between the two sides."""

    verdicts: DataFrame
    differences: DataFrame


def _describe_missing(sides: Mapping[str, DataFrame]) -> list[str]:
    columns = dict.fromkeys(column for df in sides.values() for column in df.columns)
    return [f"{side} lacks the table" for side in _SIDES if side not in sides] + [
        f"{side} lacks {column}"
        for side, df in sides.items()
        for column in columns
        if column not in df.columns
    ]


def _compare_table(table: str, sides: Mapping[str, DataFrame]) -> Comparison:
    first_df, *other_dfs = sides.values()
    columns = [
        named(c) for c in first_df.columns if all(c in df.columns for df in other_dfs)
    ]
    combined = _union_allow_missing_columns(
        df.select(
            *columns, *(lit(int(side == name)).alias(f"{name}_rows") for name in _SIDES)
        )
        for side, df in sides.items()
    )
    count_diff = col("parquet_rows") - col("database_rows")
    # xxhash64 skips nulls, so include null indicators to capture their positions.
    checksum = xxhash64(lit(0), *columns, *(column.isNull() for column in columns))
    month_key = (
        MONTH_KEY
        if {(name, "int") for name in MONTH_KEY} <= set(combined.dtypes)
        else []
    )
    checksum_diff = F.sum(count_diff * checksum.cast("decimal(20)")).alias("balance")
    totals = materialize(
        combined.groupBy(*month_key).agg(
            *sum_aggregates(*_ROW_COUNT_COLUMNS), checksum_diff
        )
    )
    if month_key:
        combined = combined.filter(
            MonthSet.of(totals.filter(col("balance") != 0)).holds_row()
        )
    differences = materialize(
        combined.groupBy(*columns)
        .agg(*sum_aggregates(*_ROW_COUNT_COLUMNS))
        .filter(count_diff != 0)
    )

    missing = _describe_missing(sides)
    summary = _union_allow_missing_columns(
        [totals, differences.select(count_diff.alias("surplus"))]
    ).agg(
        *(
            total(count_column).alias(count_column)
            for count_column in _ROW_COUNT_COLUMNS
        ),
        count("surplus").alias("differing_rows"),
        lit(missing).cast("array<string>").alias("lacking"),
        ((count("surplus") == 0) & lit(not missing)).alias("agrees"),
    )
    return Comparison(
        with_labels(summary, table_name=table),
        with_labels(differences, table_name=table),
    )


def compare_tables(
    parquet_tables: Mapping[str, DataFrame], db_tables: Mapping[str, DataFrame]
) -> Comparison:
    """Compare tables by name on their common columns, and report missing tables and columns."""
    tables = {**parquet_tables, **db_tables}
    if not tables:
        raise SchemaError("Neither side holds a table.")

    def compare(table: str) -> Comparison:
        sides = zip(_SIDES, (parquet_tables, db_tables), strict=True)
        return _compare_table(
            table, {side: dfs[table] for side, dfs in sides if table in dfs}
        )

    results = run_concurrently(
        next(iter(tables.values())).sparkSession, compare, tables
    )
    summaries, differences = map(
        _union_allow_missing_columns, zip(*results, strict=True)
    )
    value_columns = map(named, differences.drop(*_ROW_COUNT_COLUMNS).columns)
    return Comparison(
        summaries, differences.select(*value_columns, *_ROW_COUNT_COLUMNS)
    )


def read_database_tables(
    database: Database, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Materialize the named tables that exist in the database, so each is read in full once."""
    return {
        name: materialize(database.read(name))
        for name in names
        if database.has_table(name)
    }


def compare_layer(layer: Layer, database: Database | None = None) -> Comparison:
    """Compare all tables of a layer with those in its mirror, or in another database."""
    if not (database := database or layer.mirror):
        raise SchemaError(f"The {layer.name} layer has no mirror to compare it with.")
    parquet_tables = {table: layer.read(table) for table in layer.stored_tables()}
    return compare_tables(
        parquet_tables,
        read_database_tables(database, {**layer.declared_tables, **parquet_tables}),
    )
