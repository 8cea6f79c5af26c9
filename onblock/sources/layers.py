"""The bronze, silver and gold layers: Parquet folders that are published as catalog tables."""

import re
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructType

from onblock.functions.months import in_years
from onblock.functions.text import named
from onblock.schemas import (
    CLEANED_TABLE,
    FACT_TABLE,
    LAYER_TABLES,
    RAW_TABLE,
    SchemaError,
    require_no_truncation,
)
from onblock.session import run_concurrently
from onblock.sources import files
from onblock.sources.jdbc import Database
from onblock.sources.scratch import materialize, new_scratch_folder
from onblock.sources.tables import SWAP_DIR, SwapTable

VERSIONS_TABLE = "report_versions"

_TABLE_NAME = re.compile("[A-Za-z0-9][A-Za-z0-9_]*")
_YEAR_PARTITIONED_TABLES = {RAW_TABLE, CLEANED_TABLE, FACT_TABLE, VERSIONS_TABLE}


@dataclass(frozen=True)
class Layer:
    """A lakehouse layer: a catalog database whose tables are stored at `location/TABLE`.

    The files are the source of truth. A table has the schema it was last published with, and one
    missing from the catalog is re-registered from its files. If `mirror` is set, every table is also
    replicated to that relational database.
    """

    spark: SparkSession
    name: str
    location: str
    database: str
    mirror: Database | None = None

    @property
    def declared_tables(self) -> Mapping[str, StructType]:
        return LAYER_TABLES[self.name]

    def qualified_name(self, table: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(table)}"

    def folder(self, table: str) -> str:
        """Return the path of a table's current Parquet data. The path is stable across loads."""
        return f"{self.location}/{table}"

    def stored_tables(self) -> list[str]:
        """List the tables in storage, including undeclared ones."""
        folders = (self.location, self.folder(SWAP_DIR))
        names = {
            name for folder in folders for name in files.list_folder(self.spark, folder)
        }
        return sorted(filter(self.has_table, filter(_TABLE_NAME.fullmatch, names)))

    def has_table(self, table: str) -> bool:
        """Return whether the table has been created or published."""
        folders = (self.folder(table), self.folder(f"{SWAP_DIR}/{table}"))
        if not any(files.exists(self.spark, folder) for folder in folders):
            return False
        return table in self.declared_tables or self._has_files(table)

    def storage(self, table: str) -> SwapTable:
        """Return the `SwapTable` that manages a table's files."""
        return self._store(table, self.read(table).schema)

    def create(self) -> None:
        """Create the database and its declared tables if they don't exist."""
        for table in self.declared_tables:
            self.register(table)

    def register(self, table: str) -> None:
        """Register a table in the catalog if it is missing, without modifying its data files."""
        if table not in self.declared_tables and not self.has_table(table):
            raise SchemaError(f"The {self.name} layer holds no table {table}.")
        folder = self._store(table, StructType()).open()
        if not self.spark.catalog.tableExists(self.qualified_name(table)):
            stored_schema = (
                self._has_files(table) and self.spark.read.parquet(folder).schema
            )
            self._create_table(
                table, self._store(table, stored_schema or self.declared_tables[table])
            )

    def read(self, table: str) -> DataFrame:
        """Read a table through the catalog, registering it if needed."""
        self.register(table)
        self.spark.catalog.refreshTable(self.qualified_name(table))
        df = self.spark.table(self.qualified_name(table))
        return df.select(*map(named, self._store(table, df.schema).schema.names))

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace tables in the given order. No change is visible until all tables are staged."""
        stores = {table: self._store(table, df.schema) for table, df in tables.items()}
        changes = run_concurrently(
            self.spark, lambda table: stores[table].stage(tables[table]), tables
        )
        for (table, store), change in zip(stores.items(), changes, strict=True):
            name = self.qualified_name(table)
            if (
                self.spark.catalog.tableExists(name)
                and self.read(table).schema != store.schema
            ):
                # The table is external, so this drops its catalog metadata but keeps its files.
                self.spark.sql(f"DROP TABLE {name}")
            store.switch(change)
            self._create_table(table, store)
            self.spark.catalog.refreshTable(name)
        if self.mirror is not None:
            for table in tables:
                self.mirror.replace(table, self.read(table))

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table. Update the mirror incrementally if in sync, otherwise reload it."""
        store = self._store_for(table, df)
        mirror_is_current = self._mirror_is_current(table)
        df = materialize(df.to(store.schema)) if mirror_is_current else df
        store.append(df)
        self.spark.catalog.refreshTable(self.qualified_name(table))
        if mirror_is_current:
            self.mirror.add(table, df)
        elif self.mirror is not None:
            self.mirror.replace(table, self.read(table))

    def replace_years(
        self, table: str, df: DataFrame, extra_years: Collection[int] = ()
    ) -> None:
        """Overwrite the year partitions present in `df`, and clear any others in `extra_years`."""
        store = self._store_for(table, df)
        mirror_is_current = self._mirror_is_current(table)
        if not store.partition_by:
            raise SchemaError(
                f"{table} isn't stored by year, so it can only be replaced whole."
            )
        years = store.replace_partitions(df, extra_years)
        self.spark.catalog.refreshTable(self.qualified_name(table))
        if mirror_is_current:
            self.mirror.add(
                table, self.read(table).filter(in_years(years)), replacing_years=years
            )
        elif self.mirror is not None:
            self.mirror.replace(table, self.read(table))

    def _mirror_is_current(self, table: str) -> bool:
        if self.mirror is None or not self.mirror.has_table(table):
            return False
        return self.mirror.count(table) == self.read(table).count()

    def _store_for(self, table: str, df: DataFrame) -> SwapTable:
        """Return a table's storage after validating that `df` fits its schema without truncation."""
        store = self.storage(table)
        require_no_truncation(table, store.schema, df.schema)
        return store

    def _store(self, table: str, schema: StructType) -> SwapTable:
        declared_columns = self.declared_tables.get(table, StructType()).names
        column_names = [
            *(n for n in declared_columns if n in schema.names),
            *schema.names,
        ]
        ordered_schema = StructType()
        for name in dict.fromkeys(column_names):
            ordered_schema.add(name, schema[name].dataType)
        has_year = "year" in schema.names and schema["year"].dataType == IntegerType()
        partition_columns = (
            ["year"] if has_year and table in _YEAR_PARTITIONED_TABLES else []
        )
        return SwapTable(
            self.spark,
            self.folder(table),
            ordered_schema.toNullable(),
            partition_columns,
        )

    def _has_files(self, table: str) -> bool:
        names = files.list_folder(self.spark, self._store(table, StructType()).open())
        return any(name.endswith(".parquet") or "=" in name for name in names)

    def _create_table(self, table: str, store: SwapTable) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} "
            f"LOCATION {self._path_literal(self.location)}"
        )
        # Rely on partition discovery so that a swap needs no catalog update.
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified_name(table)} ({store.schema.toDDL()}) "
            f"USING parquet LOCATION {self._path_literal(store.path)}"
        )

    def _path_literal(self, path: str) -> str:
        escaped = (
            files.qualified(self.spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        return f"'{escaped}'"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Lakehouse(NamedTuple):
    """The bronze, silver and gold layers."""

    bronze: Layer
    silver: Layer
    gold: Layer


def create_scratch_lakehouse(spark: SparkSession) -> Lakehouse:
    """Return an empty lakehouse in the shared scratch folder, with unique database names."""
    root = new_scratch_folder(spark, "lakehouse")
    suffix = uuid.uuid4().hex[:12]
    return Lakehouse(
        *(
            Layer(spark, name, f"{root}/{name}", f"{name}_{suffix}")
            for name in Lakehouse._fields
        )
    )
