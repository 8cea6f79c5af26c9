"""CSV input and export: UTF-8, a header line and RFC 4180 quoting.

Reads are lossless. A record that can't be parsed exactly fails the job, and the error includes the
offending text.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_csv,
    inline,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from onblock.functions.fields import lossless_cast
from onblock.functions.text import named
from onblock.schemas import (
    DIMENSIONS,
    FRACTIONAL_REPORTS_SCHEMA,
    LAYER_TABLES,
    MINUTE_COLUMNS,
    RAW_TABLE,
    SchemaError,
)
from onblock.session import run_concurrently
from onblock.sources.files import qualified
from onblock.sources.folder import TableSource

_DIALECT_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_OPTIONS = {"mode": "FAILFAST", "unescapedQuoteHandling": "RAISE_ERROR"}
# These Unicode noncharacters don't occur in text, so each line is read as a single field.
_WHOLE_LINE_OPTIONS = {"sep": "\uffff", "quote": "\ufffe"}

# Limit report files to about 130 MB, since a single task may have to read a whole file.
_ROWS_PER_FILE = 1_000_000

# Input without these columns is rejected. Any other declared column is filled with nulls if missing.
REQUIRED_COLUMNS = {
    RAW_TABLE: MINUTE_COLUMNS,
    **{dim.lookup: [dim.lookup_code, dim.lookup_name] for dim in DIMENSIONS},
}


def _ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure a materialized DataFrame has at least one partition per core, shuffling only if needed."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new CSV folder. Nulls and empty strings both become empty fields."""
    writer = df.write.options(
        **_DIALECT_OPTIONS, emptyValue="", maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.csv(path, header=True)


def _raise_error_expr(message: str, value: Column) -> Column:
    return raise_error(concat(lit(f"{message}: "), value))


def _read_fields(
    spark: SparkSession, path: str, multi_line: bool
) -> tuple[list[str], DataFrame]:
    """Return the header names and a DataFrame of positional string columns (`_0`, `_1`, ...)."""
    options = {
        **_DIALECT_OPTIONS,
        **_STRICT_OPTIONS,
        "header": True,
        "enforceSchema": False,
    }
    raw_df = spark.read.options(
        **options, multiLine=multi_line, columnPruning=False
    ).csv(path)
    positional_names = [f"_{index}" for index in range(len(raw_df.columns))]
    if multi_line or not positional_names:
        return raw_df.columns, raw_df.toDF(*positional_names)
    # Spark silently closes an unterminated quote at the end of a line, so validate lines first.
    lines_df = spark.read.options(**options, **_WHOLE_LINE_OPTIONS).csv(path)
    line = F.col("line")
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    quote_error = _raise_error_expr(
        "A quote isn't closed; if fields hold line breaks, set multi_line", line
    )
    schema = ", ".join(f"{name} string" for name in positional_names)
    validated_line = when(quote_count % 2 == 0, line).otherwise(quote_error)
    fields = from_csv(validated_line, schema, _DIALECT_OPTIONS | _STRICT_OPTIONS)
    return raw_df.columns, lines_df.toDF("line").select(inline(array(fields)))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Iterable[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file, or a folder of files with identical headers.

    Columns are matched by name, ignoring order and case. Missing columns are filled with nulls, and
    extra columns are kept as strings. Malformed quoting, a wrong field count or a value that can't
    be cast losslessly fails the job.

    Large files are read in splits. Set `multi_line` if fields may contain line breaks; each file is
    then read in full by a single task.
    """
    header, fields_df = _read_fields(spark, path, multi_line)
    columns_by_name = {}
    for index, name in enumerate(header):
        columns_by_name.setdefault(name.strip(" ").lower(), F.col(f"_{index}"))
    if missing := [column for column in required if column not in columns_by_name]:
        raise SchemaError(f"{path} lacks the required columns {', '.join(missing)}")

    def cast_column(schema_field: StructField) -> Column:
        raw_col = columns_by_name.pop(schema_field.name, lit(None).cast("string"))
        if schema_field.dataType == StringType():
            return raw_col.alias(schema_field.name)
        message = f"{schema_field.name} is no {schema_field.dataType.simpleString()}; load it as delivered"
        cast_error = when(raw_col.isNotNull(), _raise_error_expr(message, raw_col))
        return coalesce(
            lossless_cast(raw_col, schema_field.dataType), cast_error
        ).alias(schema_field.name)

    declared_columns = list(map(cast_column, schema))
    return fields_df.select(
        *declared_columns, *(col.alias(name) for name, col in columns_by_name.items())
    )


def infer_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a CSV file for exploration, with an inferred schema and no validation."""
    reader = spark.read.options(
        **_DIALECT_OPTIONS, header=True, multiLine=multi_line, inferSchema=True
    )
    df = reader.csv(path)
    source_names = {name.strip(" ").lower(): name for name in reversed(df.columns)}
    return df.select(
        *(named(old).alias(new) for new, old in reversed(source_names.items()))
    )


def read_splits(
    spark: SparkSession, folder: str, paths: Sequence[str] = ()
) -> DataFrame:
    """Read lines from the given files, or all files under a folder, in order within each split.

    Lines end with LF or CRLF. `file_name` is the path relative to the folder, and `block` is the
    split's byte offset in that file.
    """
    escaped_paths = [
        re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path) for path in paths or [folder]
    ]
    lines_df = spark.read.text(escaped_paths, lineSep="\n", recursiveFileLookup=True)
    depth = len(re.findall("[^/]+", qualified(spark, folder)))
    relative_uri = regexp_replace("_metadata.file_path", f"^([^/]+/+){{0,{depth}}}", "")
    return lines_df.select(
        url_decode(replace(relative_uri, lit("+"), lit("%2B"))).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        regexp_replace("value", r"\r\z", "").alias("line_text"),
    )


@dataclass(frozen=True)
class CsvFolder:
    """An input folder containing the reports and both lookup tables, named `TABLE.csv` by default.

    With `fractional_counts`, all counts except the flight count are doubles. With `as_delivered`,
    ingestion parses each report file by its own header and quarantines bad records instead of failing.
    """

    spark: SparkSession
    path: str
    file_names: Mapping[str, str] = field(default_factory=dict)
    multi_line: bool = False
    fractional_counts: bool = False
    as_delivered: bool = False

    def read(self, table: str) -> DataFrame:
        """Read a table with its bronze schema. Raise `SchemaError` if a required column is missing."""
        is_fractional = self.fractional_counts and table == RAW_TABLE
        schema = (
            FRACTIONAL_REPORTS_SCHEMA
            if is_fractional
            else LAYER_TABLES["bronze"][table]
        )
        required = REQUIRED_COLUMNS[table]
        return read_csv(
            self.spark, self.location(table), schema, required, self.multi_line
        )

    def export(self, source: TableSource, tables: Iterable[str]) -> None:
        """Export tables from `source` to this folder, in enough files to allow parallel reads."""

        def export_table(table: str) -> None:
            df = source.read(table)
            write_csv(
                _ensure_min_partitions(df) if table == RAW_TABLE else df,
                self.location(table),
            )

        run_concurrently(self.spark, export_table, tables)

    def location(self, table: str) -> str:
        """Return the path of a table's CSV file or folder."""
        return f"{self.path}/{self.file_names.get(table, f'{table}.csv')}"
