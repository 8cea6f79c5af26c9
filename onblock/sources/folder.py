"""Parquet source for a data folder, with each input table stored as `NAME.parquet`."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from onblock.schemas import FOLDER_TABLES


class TableSource(Protocol):
    """Interface for reading tables by name from a data folder, CSV folder, layer or database."""

    def read(self, table: str) -> DataFrame: ...


@dataclass(frozen=True)
class DataFolder:
    """Read-only access to a data folder."""

    spark: SparkSession
    path: str

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(FOLDER_TABLES[table]).parquet(
            self._location(table)
        )

    def stored_schema(self, table: str) -> StructType:
        """Return the schema stored in the table's Parquet files."""
        return self.spark.read.parquet(self._location(table)).schema

    def _location(self, table: str) -> str:
        return f"{self.path}/{table}.parquet"
