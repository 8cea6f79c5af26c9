"""Union and reshape DataFrames into a common schema."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from onblock.schemas import DIMENSIONS, Dimension


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def with_labels(rows: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify the source of the rows."""
    return rows.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def union_dimensions(
    label: str, build_df: Callable[[Dimension], DataFrame]
) -> DataFrame:
    """Union the carrier and airport results, with a leading column identifying the dimension."""
    return union_all(
        with_labels(build_df(dim), **{label: dim.code}) for dim in DIMENSIONS
    )


def to_long_form(rows: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """Unpivot all non-key columns into one row per input row and `measure`.

    `keys` maps key columns to their types. Missing keys are null, and every `value` is a double.
    """
    missing = {
        key: lit(None).cast(dtype)
        for key, dtype in keys.items()
        if key not in rows.columns
    }
    measures = {
        name: col(name).cast("double") for name in rows.columns if name not in keys
    }
    wide_df = rows.withColumns(missing | measures)
    return wide_df.unpivot(list(keys), list(measures), "measure", "value")


def aggregate_to_rows(
    rows: DataFrame, label: str, groups: Mapping[str, list[Column]]
) -> DataFrame:
    """Compute same-schema groups of aggregates in one pass, and return a labelled row for each."""
    structs = [
        struct(lit(name).alias(label), *columns) for name, columns in groups.items()
    ]
    return rows.agg(array(*structs).alias("groups")).select(inline("groups"))
