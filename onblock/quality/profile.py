"""Column-level data profiling. Each profile is computed for all columns at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    hll_sketch_estimate,
    lit,
    row_number,
    sort_array,
    try_divide,
    when,
)

from onblock.functions.measures import or_zero, total
from onblock.functions.sketches import distinct_sketch
from onblock.functions.text import named
from onblock.operators.field_types import compute_field_stats
from onblock.operators.landing import DeliveredFiles
from onblock.operators.reshape import aggregate_to_rows
from onblock.schemas import (
    COUNT_COLUMNS,
    MINUTE_COLUMNS,
    MONTH_KEY,
    REPORT_COLUMNS,
    ROUTE_KEY,
)
from onblock.sources.scratch import materialize

_FILE_PROFILE_COLUMNS = (
    """file_name column_name status inferred_type row_count empty_values
    misfit_values min_value max_value avg_value unprofiled_rows""".split()
)


def _sample_values(
    df: DataFrame, columns: Sequence[str], sample_size: int
) -> DataFrame:
    """Return the `sample_size` smallest distinct non-empty values of each column.

    Each task emits at most that many values per column.
    """
    value_window = Window.partitionBy("column_name").orderBy("value")
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .filter(col("value") != "")
        .distinct()
        .withColumn("place", row_number().over(value_window))
        .filter(col("place") <= sample_size)
        .groupBy("column_name")
        .agg(sort_array(collect_list("value")).alias("samples"))
    )


def profile_columns(
    df: DataFrame,
    null_check_columns: Sequence[str] = (*ROUTE_KEY, "arr_flights", *MINUTE_COLUMNS),
    range_columns: Sequence[str] = tuple(MINUTE_COLUMNS),
    sample_columns: Sequence[str] = tuple(ROUTE_KEY),
    sample_size: int = 10,
) -> DataFrame:
    """Return each column's type and row count, plus requested missing counts, ranges and samples.

    The input is scanned once and pre-aggregated by the sampled columns. Both the statistics and
    the samples are derived from that result. Ranges of string columns cover numeric values only.
    """
    types = dict(df.dtypes)
    sampled = [name for name in sample_columns if name in types]
    partial_aggs = [count("*").alias("rows")]
    column_aggs = {}

    def add_partial_agg(aggregate: Column) -> str:
        partial_aggs.append(aggregate.alias(f"subtotal_{len(partial_aggs)}"))
        return f"subtotal_{len(partial_aggs) - 1}"

    for name, data_type in types.items():
        value = named(name)
        number = named(name).try_cast("double")
        missing_count = min_value = max_value = avg_value = lit(None)
        if name in null_check_columns:
            is_missing = (
                value.isNull() | (value == "")
                if data_type == "string"
                else value.isNull()
            )
            missing_count = total(add_partial_agg(count_if(is_missing)))
        if name in range_columns:
            min_value = F.min(add_partial_agg(F.min(number)))
            max_value = F.max(add_partial_agg(F.max(number)))
            avg_value = try_divide(
                F.sum(add_partial_agg(F.sum(number))),
                F.sum(add_partial_agg(count(number))),
            )
        range_stats = {
            "min_value": min_value,
            "max_value": max_value,
            "avg_value": avg_value,
        }
        column_aggs[name] = [
            lit(data_type).alias("data_type"),
            total("rows").alias("row_count"),
            missing_count.cast("bigint").alias("null_or_empty"),
            *(stat.cast("double").alias(label) for label, stat in range_stats.items()),
        ]
    group_keys = [named(name).cast("string").alias(name) for name in sampled]
    pre_aggregated = materialize(df.groupBy(*group_keys).agg(*partial_aggs))
    stats = aggregate_to_rows(pre_aggregated, "column_name", column_aggs)
    if not sampled:
        return stats.withColumn("samples", lit(None).cast("array<string>"))
    samples = when(col("column_name").isin(sampled), coalesce("samples", array()))
    samples_df = _sample_values(pre_aggregated, sampled, sample_size)
    return stats.join(samples_df, "column_name", "left").withColumn("samples", samples)


def profile_files(files: DeliveredFiles) -> DataFrame:
    """Profile every report column and any extra header columns, per file.

    `status` is absent, extra, mistyped or ok. `misfit_values` counts values that don't parse as
    the column's declared numeric type. Only well-formed records are profiled, and
    `unprofiled_rows` counts the malformed ones. Ranges cover numeric values only.
    """
    stats = materialize(compute_field_stats(files))
    position = col("position")
    name = col("column_name")
    row_counts = stats.groupBy("file_name").agg(
        total(when(position == 1, col("records"))).alias("row_count"),
        total(when(position.isNull(), col("records"))).alias("unprofiled_rows"),
    )
    column_names = array_remove(array_union(lit(REPORT_COLUMNS), "names"), "")
    type_mismatches = or_zero(
        when(name.isin(MINUTE_COLUMNS), col("filled") - col("numbers")).when(
            name.isin(*MONTH_KEY, *COUNT_COLUMNS), col("filled") - col("counts")
        )
    )
    status = (
        when(position == 0, "absent")
        .when(~name.isin(REPORT_COLUMNS), "extra")
        .when(type_mismatches > 0, "mistyped")
        .otherwise("ok")
    )
    stats_if_present = {
        "inferred_type": coalesce("inferred_type", lit("string")),
        "empty_values": or_zero("empty"),
        "misfit_values": type_mismatches,
    }
    return (
        files.headers()
        .withColumn("column_name", explode(column_names))
        .withColumn("position", array_position("names", name))
        .join(stats, ["file_name", "position"], "left")
        .join(row_counts, "file_name", "left")
        .fillna(0, ["row_count", "unprofiled_rows"])
        .withColumn("status", status)
        .withColumns(
            {
                label: when(position > 0, stat)
                for label, stat in stats_if_present.items()
            }
        )
        .select(*_FILE_PROFILE_COLUMNS)
    )


def estimate_distinct_values(df: DataFrame) -> DataFrame:
    """Compute each column's non-null count and approximate distinct count in one scan."""
    column_aggs = {
        name: [
            count(name).alias("non_null_rows"),
            hll_sketch_estimate(distinct_sketch(col(name))).alias("distinct_estimate"),
        ]
        for name in df.columns
    }
    return aggregate_to_rows(df, "column_name", column_aggs)
