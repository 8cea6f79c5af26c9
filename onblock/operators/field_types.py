"""Field profiling and lossless type inference for delivered files."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    count_if,
    explode,
    get,
    length,
    lit,
    posexplode,
    posexplode_outer,
    when,
)
from pyspark.sql.types import IntegerType

from onblock.functions.fields import (
    FIELD_TYPES,
    NUMBER_FORMAT,
    lossless_cast,
    narrowest_type,
    unquoted,
)
from onblock.operators.landing import DeliveredFiles
from onblock.schemas import (
    QUARANTINED_LINES_SCHEMA,
    REPORT_COLUMNS,
    REPORTS_SCHEMA,
    TEXT_COLUMNS,
)
from onblock.sources.scratch import materialize

# Maximum number of decimal digits that a double is guaranteed to preserve.
_DOUBLE_DIGITS = 15


def compute_field_stats(files: DeliveredFiles) -> DataFrame:
    """Compute counts, inferred type and value range per file and field `position`.

    Malformed records are grouped under a null `position`.
    """
    value = col("value")
    as_number = col("as_number")
    number = as_number.cast("double")
    valid_fields = when(col("damage").isNull(), col("fields"))
    return (
        files.records()
        .select("file_name", posexplode_outer(valid_fields).alias("index", "field"))
        .withColumn("value", unquoted(col("field")))
        .withColumn("as_number", when(value.rlike(NUMBER_FORMAT), value))
        .groupBy("file_name", (col("index") + 1).alias("position"))
        .agg(
            count("*").alias("records"),
            get(lit(FIELD_TYPES), F.max(narrowest_type(value))).alias("inferred_type"),
            count_if(value != "").alias("filled"),
            count_if(value == "").alias("empty"),
            count(as_number).alias("numbers"),
            count(lossless_cast(as_number, IntegerType())).alias("counts"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            avg(number).alias("avg_value"),
        )
    )


def infer_types(files: DeliveredFiles) -> DataFrame:
    """Infer the narrowest type for each column of each file from all its well-formed records."""
    return (
        files.headers()
        .select("file_name", posexplode("names").alias("index", "column_name"))
        .withColumn("position", col("index") + 1)
        .join(compute_field_stats(files), ["file_name", "position"], "left")
        .select(
            "file_name", "position", "column_name", "inferred_type", "filled", "empty"
        )
        .fillna({"inferred_type": "string", "filled": 0, "empty": 0})
    )


def _collect_type_stats(records: DataFrame) -> dict[int, Row]:
    """Collect type inference statistics for the non-null values at each index of `values`."""
    value = col("value")
    stats_df = (
        records.select(posexplode("values").alias("place", "value"))
        .filter(value.isNotNull())
        .groupBy("place")
        .agg(
            F.max(narrowest_type(value)).alias("widest"),
            F.max(length(value)).alias("longest"),
            *(
                bool_and(value.try_cast(dtype).cast("string").eqNullSafe(value)).alias(
                    dtype
                )
                for dtype in ("bigint", "double")
            ),
        )
    )
    return {row.place: row for row in stats_df.collect()}


def _infer_lossless_type(name: str, stats: Row | None) -> str:
    """Infer the narrowest type that stores a column without loss.

    Numeric report columns must preserve their values. All other columns must also preserve their
    exact string representation.
    """
    if stats is None or name in TEXT_COLUMNS:
        return (
            REPORTS_SCHEMA[name].dataType.simpleString()
            if name in REPORT_COLUMNS
            else "string"
        )
    dtype = FIELD_TYPES[stats.widest]
    if name in REPORT_COLUMNS:
        is_lossless = dtype != "double" or stats.longest <= _DOUBLE_DIGITS
    else:
        is_lossless = stats["double" if dtype == "double" else "bigint"]
    return dtype if is_lossless else "string"


def parse_with_inferred_types(files: DeliveredFiles) -> tuple[DataFrame, DataFrame]:
    """Return the well-formed records with inferred types, and the lines to quarantine.

    Records include every named column from any accepted file. Each column gets the narrowest
    lossless type, so a single `n/a` makes it a string column.
    """
    header_names = (
        files.headers().filter("accepted").select(explode("names")).distinct()
    )
    extra_columns = {name for (name,) in header_names.collect()} - {"", *REPORT_COLUMNS}
    columns = [*REPORT_COLUMNS, *sorted(extra_columns)]
    is_valid = col("reason").isNull()
    records = materialize(
        files.records(columns)
        .withColumnRenamed("fault", "reason")
        .withColumn("line_text", when(~is_valid, col("line_text")))
        .select(*QUARANTINED_LINES_SCHEMA.names, "values")
    )
    valid_df = records.filter(is_valid)
    type_stats = _collect_type_stats(valid_df)
    typed_values = [
        get("values", index)
        .cast(_infer_lossless_type(name, type_stats.get(index)))
        .alias(name)
        for index, name in enumerate(columns)
    ]
    return valid_df.select(*typed_values), records.filter(~is_valid).drop("values")
