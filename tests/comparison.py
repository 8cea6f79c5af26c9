"""Run the library's cross-check SQL in DuckDB and compare results with it."""

import math
from functools import cache

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from onblock.registry import build_cross_check_sql
from onblock.schemas import FOLDER_TABLES


@cache
def expected(statement: str, data_dir: str) -> pa.Table:
    """Run the named cross-check statement against a data directory and return its result."""
    with duckdb.connect() as connection:
        for table in FOLDER_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(build_cross_check_sql()[statement]).to_arrow_table()


def expected_facts(data_dir: str) -> pd.DataFrame:
    """Compute the expected fact table for a data directory without Spark."""
    return expected("gold_star_build_without_ids", data_dir).to_pandas()


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        # Sort by floating-point columns last so that rounding error doesn't change the row order.
        cells = sorted(zip(float_mask, row, strict=True), key=lambda cell: cell[0])
        return [
            (
                value is not None,
                float(f"{value:.8g}") if is_float and value is not None else value,
            )
            for is_float, value in cells
        ]

    float_mask = [
        pa.types.is_floating(table.schema.field(name).type) for name in columns
    ]
    return sorted(
        zip(*(table[name].to_pylist() for name in columns), strict=True), key=sort_key
    )


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _type_family(data_type: pa.DataType) -> str:
    return str(data_type).removeprefix("large_").split("<")[0].split("[")[0]


def assert_same_rows(
    actual: DataFrame | pa.Table, reference: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, reference = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, reference)
    )
    assert [(f.name, _type_family(f.type)) for f in actual.schema] == [
        (f.name, _type_family(f.type)) for f in reference.schema
    ]
    assert (
        actual.num_rows == reference.num_rows
    ), f"{actual.num_rows} != {reference.num_rows} rows"
    columns = reference.column_names
    for row, ref in zip(
        _sorted_rows(actual, columns), _sorted_rows(reference, columns), strict=True
    ):
        assert row == ref or all(map(_is_close, row, ref)), f"{row} != {ref}"


def assert_matches(actual: DataFrame | pa.Table, statement: str, data_dir: str) -> None:
    """Assert that the result matches a cross-check statement on that statement's output columns."""
    reference = expected(statement, data_dir)
    assert_same_rows(actual.select(reference.column_names), reference)
