"""Global row numbers and running totals without a single-partition sort."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from onblock.functions.measures import total
from onblock.sources.scratch import materialize


class GlobalOrder:
    """A range-partitioned, sorted table that provides global row numbers and running totals.

    Each partition is numbered by its own task and offset by the totals of the preceding ones. Only
    one row per partition is collected. The partitions are materialized first, because Spark picks
    range boundaries by sampling, and a recomputation could change them and invalidate the offsets.
    """

    def __init__(self, rows: DataFrame, order_by: Sequence[Column | str]) -> None:
        positions = {
            "_range": spark_partition_id(),
            "_position": monotonically_increasing_id(),
        }
        sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        self._rows = materialize(sorted_df.withColumns(positions))

    def with_columns(self, **columns: Column) -> DataFrame:
        """Return the table with added columns, which may use `row_number` and `running_total`."""
        return self._rows.withColumns(columns).drop("_range", "_position")

    def row_number(self) -> Column:
        """Return the consecutive, 1-based global row number."""
        offsets, preceding_rows = {}, 0
        for partition_id, size, first_position in self._per_range(
            count("*"), F.min("_position")
        ):
            offsets[partition_id] = preceding_rows + 1 - first_position
            preceding_rows += size
        return col("_position") + _lookup_partition_value(offsets)

    def running_total(self, column: str) -> tuple[Column, int]:
        """Return the inclusive running total of an integer column, and its grand total."""
        offsets, grand_total = {}, 0
        for partition_id, subtotal in self._per_range(total(column)):
            offsets[partition_id] = grand_total
            grand_total += subtotal
        window = Window.partitionBy("_range").orderBy("_position")
        return (
            F.sum(column).over(window) + _lookup_partition_value(offsets),
            grand_total,
        )

    def _per_range(self, *aggregates: Column) -> list:
        return sorted(self._rows.groupBy("_range").agg(*aggregates).collect())


def _lookup_partition_value(values: dict[int, int]) -> Column:
    """Look up the value for the row's partition in a single array literal."""
    by_partition = [values.get(index, 0) for index in range(max(values, default=0) + 1)]
    return from_json(lit(json.dumps(by_partition)), "array<bigint>")[col("_range")]


def with_sequence(
    rows: DataFrame, name: str, order_by: Sequence[Column | str], after: int = 0
) -> DataFrame:
    """Add consecutive row numbers in the given order, starting at `after + 1`."""
    global_order = GlobalOrder(rows, order_by)
    return global_order.with_columns(**{name: global_order.row_number() + after})


def get_max_id(rows: DataFrame, column: str) -> int:
    """Return the maximum value of an id column, or 0 if it has no values."""
    return rows.agg(F.max(column)).first()[0] or 0
