"""Transfer text and numeric arrays between Spark and Python workers in size-bounded batches."""

import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from onblock.shipping import ship_package

Columns = dict[str, Iterable]
Records = list[dict]

_SLICE_BYTES = 2 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to about `_SLICE_BYTES`, regardless of row width.

    Several copies of each batch are held off-heap, where they cannot spill to disk.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, _SLICE_BYTES)
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def _to_record_batch(rows: Columns | Records, schema: pa.Schema) -> pa.RecordBatch:
    if isinstance(rows, dict):
        return pa.RecordBatch.from_pydict(rows, schema)
    return pa.RecordBatch.from_pylist(rows, schema)


def _slice_batch(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    values = batch[column]
    if pa.types.is_list(values.type):
        sizes = 8 * pc.list_value_length(values).to_numpy().astype(np.int64)
    else:
        sizes = pc.binary_length(values).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // _SLICE_BYTES
    _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
    for start, length in zip(starts, lengths):
        yield batch.slice(start, length)


def map_slices(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Columns | Records],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply a function to slices of whole rows that hold about 2 MB in the column `sized_by`."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _slice_batch(batch, sized_by):
                yield _to_record_batch(work(batch_slice), arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def _batch_by_size(records: Iterator[dict]) -> Iterator[Records]:
    batch, size = [], 0
    for record in records:
        batch.append(record)
        size += sum(map(sys.getsizeof, record.values()))
        if size >= _SLICE_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def map_records(
    rows: DataFrame, work: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply a generator to each partition's rows, so it can keep a file open across them."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record for batch in batches for record in plain(batch.to_struct_array())
        )
        for batch in _batch_by_size(work(records)):
            yield _to_record_batch(batch, arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: list[str],
    work: Callable[[pa.Table], Columns | Records],
    schema: str,
) -> DataFrame:
    """Apply a function to each group of rows. Callers must choose keys that bound group size."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(work(group), arrow_schema)])

    # Repartition on all keys, or Spark would reuse an existing single-key partitioning even if skewed.
    return rows.repartition(*keys).groupBy(*keys).applyInArrow(process_group, schema)


def to_strings(values: pa.Array) -> list[str]:
    """Decode an array without nulls to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        raw.decode(errors="replace")
        for raw in values.cast(pa.large_binary()).to_pylist()
    ]


def plain(values: pa.Array) -> list:
    """Convert an array like `to_pylist`, but column by column, which is faster for nested types."""
    data_type = values.type
    if values.null_count:
        non_null_values = iter(plain(values.drop_null()))
        return [
            next(non_null_values) if is_valid else None
            for is_valid in plain(values.is_valid())
        ]
    if pa.types.is_struct(data_type) and data_type.num_fields:
        names = [field.name for field in data_type]
        return [dict(zip(names, row)) for row in zip(*map(plain, values.flatten()))]
    if pa.types.is_list(data_type):
        items = plain(values.flatten())
        end_offsets = values.value_lengths().to_numpy().cumsum()
        return [items[start:end] for start, end in pairwise([0, *end_offsets.tolist()])]
    if pa.types.is_integer(data_type) or pa.types.is_boolean(data_type):
        return values.to_numpy(zero_copy_only=False).tolist()
    return values.to_pylist()


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build a list array whose row i holds `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
