"""Sketch aggregates that summarize any number of values in constant space."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

# Sketches of 2^14 registers have a standard error of 0.8% and count small sets almost exactly.
_REGISTER_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null values.

    Values are hashed first because Spark's sketch supports few types and ignores empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _REGISTER_BITS)
