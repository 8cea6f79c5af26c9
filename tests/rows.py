"""Helpers for building small test tables. All carriers, airports and figures are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from onblock.schemas import FOLDER_TABLES, MEASURES, REPORTS_SCHEMA
from onblock.sources.scratch import local_rows


def report(**overrides: object) -> dict:
    """Build a valid report row, then apply the given column overrides."""
    return {
        "year": 2001,
        "month": 1,
        "carrier": "AA",
        "carrier_name": "Alpha Air",
        "airport": "XXX",
        "airport_name": "Ex Field",
        **dict.fromkeys(MEASURES, 0),
        "arr_flights": 10,
        **overrides,
    }


def at(timestamp: str) -> datetime:
    """Parse an ISO 8601 timestamp as UTC."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def make_delivery(
    delivery_id: int, filed_at: str, received_at: str | None = None, **overrides: object
) -> dict:
    """Build a delivery row for a valid report. `received_at` defaults to `filed_at`."""
    timestamps = {"filed_at": at(filed_at), "received_at": at(received_at or filed_at)}
    return report(
        **{"delivery_id": delivery_id, "withdrawn": False, **timestamps, **overrides}
    )


def make_file_lines(file_name: str, lines: Iterable[str], start: int = 1) -> list[dict]:
    """Build one row per line of a source file, numbered from `start`."""
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start)
    ]


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = REPORTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from dict rows, filling missing columns with null."""
    return local_rows(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def write_data_dir(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write each table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in FOLDER_TABLES.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
