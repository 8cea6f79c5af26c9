"""Clean raw reports into silver rows and facts.

*Silver rows* are deduplicated raw reports with valid flight counts and delays. *Facts* are silver
rows with a non-null carrier and airport. *Dated facts* also have a valid calendar month.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    substring_index,
    when,
)
from pyspark.sql.types import StringType

from onblock.functions.fields import NUMBER_FORMAT, canonical_number
from onblock.functions.measures import has_valid_measures, on_time_flag, total_delay
from onblock.functions.months import is_valid_month, month_start
from onblock.functions.text import named, standardized
from onblock.operators.reshape import aggregate_to_rows
from onblock.operators.skew import Merge, count_copies, replicate_rows, merge_duplicates
from onblock.schemas import (
    MEASURES,
    MINUTE_COLUMNS,
    MONTH_KEY,
    REPORT_KEY,
    REPORTS_SCHEMA,
    TEXT_COLUMNS,
)

# Silver preserves raw airport codes; only strict cleaning standardizes them.
_STANDARDIZED_IN_SILVER = ["carrier", "carrier_name", "airport_name"]
_INTEGER_COLUMNS = [*MONTH_KEY, "arr_flights"]


def standardize_text(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Trim and uppercase the given columns, defaulting to all string columns."""
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
    return df.withColumns({name: standardized(named(name)) for name in columns})


def _get_numeric_column_types(reports: DataFrame) -> dict[str, str]:
    """Return the source data type of each numeric report column."""
    return {
        name: dtype for name, dtype in reports.dtypes if name in (*MONTH_KEY, *MEASURES)
    }


def _cast_to_number(name: str, dtype: str) -> Column:
    value = col(name)
    if dtype == "string":
        value = when(value.rlike(NUMBER_FORMAT), value)
        value = substring_index(value, ".", 1) if name in _INTEGER_COLUMNS else value
    is_integer = name in _INTEGER_COLUMNS or (
        dtype == "int" and name not in MINUTE_COLUMNS
    )
    return value.try_cast("int" if is_integer else "double")


def cast_numeric_columns(reports: DataFrame) -> DataFrame:
    """Cast numeric columns whose source type differs from the declared schema.

    Non-numeric strings become null. Year, month and flights are truncated toward zero, or null on
    32-bit overflow. Other counts become doubles, as a delayed flight may be split across causes.
    """
    dtypes = _get_numeric_column_types(reports).items()
    mismatched = [
        (n, dtype)
        for n, dtype in dtypes
        if dtype != REPORTS_SCHEMA[n].dataType.simpleString()
    ]
    return reports.withColumns(
        {name: _cast_to_number(name, dtype) for name, dtype in mismatched}
    )


def without_repeats(reports: DataFrame) -> DataFrame:
    """Deduplicate reports without any task holding an entire file split in memory."""
    return merge_duplicates(reports, REPORT_KEY)


def _deduplicate_reports(
    raw: DataFrame, distinct: Merge = without_repeats
) -> DataFrame:
    """Deduplicate reports, comparing numeric columns by value even when stored as strings."""
    string_columns = [
        name
        for name, dtype in _get_numeric_column_types(raw).items()
        if dtype == "string"
    ]
    return distinct(
        raw.withColumns({name: canonical_number(col(name)) for name in string_columns})
    )


def conversion_losses(raw: DataFrame) -> DataFrame:
    """Count values truncated or nulled by casting, per numeric column, after deduplication."""
    counts, loss_labels = {}, []
    for name, dtype in _get_numeric_column_types(raw).items():
        raw_value = col(name)
        cast_value = _cast_to_number(name, dtype)
        label = when(raw_value.try_cast("double") != cast_value, f"cut {name}")
        loss_labels.append(
            label.when(raw_value.isNotNull() & cast_value.isNull(), f"nulled {name}")
        )
        counts[name] = [
            count_if(col(" loss") == f"{loss_type} {name}").alias(f"{loss_type}_values")
            for loss_type in ("cut", "nulled")
        ]
    # Source column names are trimmed, so " loss" can't collide. Unaffected rows aren't shuffled.
    affected_df = raw.withColumn(" loss", explode(array_compact(array(*loss_labels))))
    return aggregate_to_rows(_deduplicate_reports(affected_df), "column_name", counts)


def standardize_reports(reports: DataFrame) -> DataFrame:
    """Standardize the carrier code and both name columns, and add the month start as `date`."""
    return standardize_text(reports, _STANDARDIZED_IN_SILVER).withColumn(
        "date", month_start()
    )


def clean_reports(raw: DataFrame, distinct: Merge = without_repeats) -> DataFrame:
    """Build silver rows. Deduplication precedes standardization, so text variants are all kept.

    Extra columns are preserved. An existing `date` column is renamed to `delivered_date`.
    """
    deduped_df = _deduplicate_reports(raw, distinct).withColumnRenamed(
        "date", "delivered_date"
    )
    return standardize_reports(
        cast_numeric_columns(deduped_df).filter(has_valid_measures())
    )


def clean_reports_strictly(
    raw: DataFrame, distinct: Merge = without_repeats
) -> DataFrame:
    """Build silver rows with valid months, deduplicated after standardizing all codes and names."""
    valid_df = cast_numeric_columns(raw).filter(has_valid_measures() & is_valid_month())
    return distinct(standardize_text(valid_df, TEXT_COLUMNS)).withColumn(
        "date", month_start()
    )


def has_route() -> Column:
    """Return whether both carrier and airport are non-null. Empty strings count as codes."""
    return col("carrier").isNotNull() & col("airport").isNotNull()


def to_facts(raw: DataFrame) -> DataFrame:
    """Build facts from raw reports, still keyed by codes rather than surrogate IDs."""
    return clean_reports(raw.filter(has_route()))


def filter_valid_months(facts_df: DataFrame) -> DataFrame:
    """Keep facts with a valid calendar month."""
    return facts_df.filter(is_valid_month())


def with_delay_fields(reports: DataFrame) -> DataFrame:
    """Add non-null `on_time_flag` and `total_delay` columns to raw or cleaned reports."""
    return reports.withColumns(
        {"on_time_flag": on_time_flag(), "total_delay": total_delay()}
    )


def fault() -> Column:
    """Return a report's first validation failure, or null if it is valid."""
    flights = col("arr_flights")
    delay = col("arr_delay")
    return (
        when(flights.isNull(), "missing_flights")
        .when(flights < 0, "negative_flights")
        .when(delay.isNull(), "missing_delay")
        .when(delay < 0, "negative_delay")
    )


def rejected_reports(raw: DataFrame) -> DataFrame:
    """Return every raw row that `clean_reports` drops, unmodified, with a rejection `reason`."""
    retained_count = fault().isNull().cast("int")
    counts_df = merge_duplicates(raw, REPORT_KEY, count_copies)
    rejected_df = counts_df.withColumn("copies", col("copies") - retained_count)
    reason = coalesce(when(col("copy") == 1, fault()), lit("duplicate"))
    return replicate_rows(rejected_df).withColumn("reason", reason).drop("copy")
