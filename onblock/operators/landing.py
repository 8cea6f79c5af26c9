"""Header validation, parsing and type casting for delivered CSV files with per-file headers.

A file's first line is its header and every other non-empty line is one record.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    array_union,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    size,
    struct,
    transform,
    trim,
    when,
)

from onblock.functions.fields import (
    COUNT_FORMAT,
    MINUTES_FORMAT,
    is_fully_parsed,
    split_fields,
    unquoted,
    extract_field_values,
)
from onblock.schemas import (
    LANDED_REPORTS_SCHEMA,
    MEASURES,
    MINUTE_COLUMNS,
    MONTH_KEY,
    QUARANTINED_LINES_SCHEMA,
    REPORT_COLUMNS,
    REPORTS_SCHEMA,
)
from onblock.sources.scratch import materialize

# Lines are joined to their header per block, so that a large file is spread over many tasks.
_LINES_PER_BLOCK = 100_000
_BYTE_ORDER_MARK = "\ufeff"


def _parse_header_names(line: Column) -> Column:
    """Parse a header into trimmed, lower-case names, or an empty array if quoting is malformed."""
    line = regexp_replace(line, f"^{_BYTE_ORDER_MARK}+", "")
    fields = split_fields(line)
    names = transform(fields, lambda field: lower(trim(unquoted(field))))
    return when(is_fully_parsed(fields, line), names).otherwise(
        array().cast("array<string>")
    )


def _has_required_columns(names: Column) -> Column:
    return size(array_except(lit(MINUTE_COLUMNS), names)) == 0


def _position(names: Column, name: Column) -> Column:
    """Return the 1-based position of the first occurrence of `name`, or null if it is absent."""
    return nullif(array_position(names, name), lit(0)).cast("int")


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with the column `names` from its header."""
    header_line = min_by("line_text", "line_no").alias("header_line")
    headers = lines.groupBy("file_name").agg(header_line)
    return headers.select(
        "file_name", _parse_header_names(col("header_line")).alias("names")
    )


def check_headers(lines: DataFrame) -> DataFrame:
    """Compare each file's header with the report schema, returning one row per file and column."""
    names = col("names")
    expected_names = lit(REPORT_COLUMNS)
    expected = col("expected_position")
    actual = col("actual_position")
    columns = array_remove(array_union(expected_names, names), "")
    status = (
        when(actual.isNull(), "missing")
        .when(expected.isNull(), "unknown")
        .when(expected == actual, "ok")
        .otherwise("moved")
    )
    return (
        parse_file_headers(lines)
        .withColumn("column_name", explode(columns))
        .withColumn("expected_position", _position(expected_names, col("column_name")))
        .withColumn("actual_position", _position(names, col("column_name")))
        .withColumns({"status": status, "file_accepted": _has_required_columns(names)})
        .drop("names")
    )


@dataclass(frozen=True)
class DeliveredFiles:
    """File `lines` grouped into blocks, with a small `blocks` table of per-block metadata.

    The metadata holds the file's header and the offset (`shift`) from a line's position (`place`)
    to its line number, so a single join provides both line numbers and the column layout.
    """

    lines: DataFrame
    blocks: DataFrame

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "DeliveredFiles":
        """Build from a DataFrame with `file_name`, `line_no` and `line_text` columns."""
        block = floor(col("line_no") / _LINES_PER_BLOCK)
        indexed_df = lines.withColumn("block", block).withColumnRenamed(
            "line_no", "place"
        )
        return cls._with_blocks(indexed_df, lit(0))

    @classmethod
    def from_splits(cls, splits: DataFrame) -> "DeliveredFiles":
        """Build from a DataFrame with `file_name`, `block` and `line_text` columns.

        Each `block` must be a file split that a single task reads in order.
        """
        indexed_df = materialize(
            splits.withColumn("place", monotonically_increasing_id())
        )
        cumulative_lines = F.sum("lines").over(
            Window.partitionBy("file_name").orderBy("block")
        )
        return cls._with_blocks(indexed_df, cumulative_lines - col("last_place"))

    @classmethod
    def _with_blocks(cls, lines: DataFrame, offset: Column) -> "DeliveredFiles":
        first_line = F.min(struct("block", "place", "line_text")).alias("first_line")
        header = col("header")
        blocks = (
            lines.groupBy("file_name", "block")
            .agg(
                first_line,
                count("*").alias("lines"),
                F.max("place").alias("last_place"),
            )
            .withColumn(
                "header", F.min("first_line").over(Window.partitionBy("file_name"))
            )
            .select(
                "file_name",
                "block",
                "lines",
                offset.alias("shift"),
                when(col("block") == header.block, header.place).alias("header_place"),
                header.line_text.alias("header_line"),
                _parse_header_names(header.line_text).alias("names"),
            )
        )
        return cls(lines, materialize(blocks))

    def headers(self) -> DataFrame:
        """Return one row per file with its header `names` and whether it is `accepted`."""
        accepted = _has_required_columns(col("names")).alias("accepted")
        first_blocks = self.blocks.filter(col("header_place").isNotNull())
        return first_blocks.select("file_name", "names", accepted)

    def records(self, columns: Sequence[str] = tuple(REPORT_COLUMNS)) -> DataFrame:
        """Return each record with its `fields`, the `values` of the given columns, and any errors.

        `damage` flags malformed quoting or a wrong field count. `fault` holds the header error if
        a required column is missing, and otherwise falls back to `damage`.
        """
        names = col("names")
        line = col("line_text")
        fields = col("fields")
        layouts = self.blocks.select(
            "file_name",
            "block",
            "shift",
            "header_place",
            size(names).alias("header_width"),
            when(~_has_required_columns(names), "header_lacks_required_column").alias(
                "header_fault"
            ),
            transform(lit(list(columns)), lambda name: _position(names, name)).alias(
                "places"
            ),
        )
        parse_error = when(~is_fully_parsed(fields, line), "broken_quoting").when(
            size(fields) != col("header_width"), "wrong_field_count"
        )
        return (
            self.lines.filter(line != "")
            .join(layouts, ["file_name", "block"])
            .filter(~col("place").eqNullSafe(col("header_place")))
            .withColumns(
                {"line_no": col("place") + col("shift"), "fields": split_fields(line)}
            )
            .withColumns(
                {
                    "damage": parse_error,
                    "values": extract_field_values(fields, col("places")),
                }
            )
            .withColumn("fault", coalesce("header_fault", "damage"))
        )


def _number_format_error(column: str, value: Column) -> Column:
    number_format = MINUTES_FORMAT if column in MINUTE_COLUMNS else COUNT_FORMAT
    return when(~value.rlike(number_format), f"bad_number:{column}")


def parse_records(files: DeliveredFiles) -> DataFrame:
    """Parse records into typed report columns, with raw text and a `reason` for invalid ones."""
    values = {
        column: get("values", index) for index, column in enumerate(REPORT_COLUMNS)
    }
    reason = coalesce(
        "fault", *(_number_format_error(c, values[c]) for c in [*MONTH_KEY, *MEASURES])
    )
    typed_values = [
        values[field.name].try_cast(field.dataType).alias(field.name)
        for field in REPORTS_SCHEMA
    ]
    return (
        files.records()
        .select(
            "file_name", "line_no", "line_text", reason.alias("reason"), *typed_values
        )
        .withColumn("line_text", when(col("reason").isNotNull(), col("line_text")))
    )


@contextmanager
def sifted_records(files: DeliveredFiles) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the valid records as typed reports, and the invalid lines with a rejection `reason`.

    The parsed records are cached until the context exits. Otherwise Spark would parse them once
    per output and push the filters below the parsing, where they split each line once per column.
    """
    records = parse_records(files).persist()
    is_valid = col("reason").isNull()
    try:
        yield (
            records.filter(is_valid).select(*LANDED_REPORTS_SCHEMA.names),
            records.filter(~is_valid).select(*QUARANTINED_LINES_SCHEMA.names),
        )
    finally:
        records.unpersist()
