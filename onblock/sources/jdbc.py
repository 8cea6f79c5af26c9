"""JDBC source and sink that reads and writes over parallel connections.

Spark commits each task's inserts separately, so a task retried after its commit inserts
duplicate rows. Every write method here detects this and ensures each row is stored exactly once.
"""

import logging
import math
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import closing, contextmanager, nullcontext
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    encode,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    percentile,
)
from pyspark.sql.types import StructType

from onblock.functions.text import named
from onblock.schemas import SchemaError

log = logging.getLogger(__name__)

# Synthetic partition column added to replaced tables. It balances parallel reads across
# connections regardless of skew in the data columns. `Database.read` drops it.
_SLICE_COLUMN = "scan_slice"
_SLICES = 4096

_WRITE_ATTEMPTS = 3
_INSERT_BATCH_ROWS = 5000
_DERBY_DROPPED_STATE = "08006"


@dataclass(frozen=True)
class Dialect:
    """What differs between the supported databases: the connector class and pieces of SQL."""

    connector: str | None
    quote: str
    generated_key: str
    long_text: str
    rename_table: str
    # Only needed where dropping one table and renaming another can't share a transaction.
    swap_tables: tuple[str, ...] = ()
    counts_utf16_units: bool = False


DIALECTS = {
    "mysql": Dialect(
        connector="com.mysql.cj.jdbc.Driver",
        quote="`",
        generated_key="BIGINT NOT NULL AUTO_INCREMENT",
        long_text="LONGTEXT",
        rename_table="RENAME TABLE {table}_next TO {table}",
        swap_tables=(
            "DROP TABLE IF EXISTS {table}_previous",
            "RENAME TABLE {table} TO {table}_previous, {table}_next TO {table}",
            "DROP TABLE {table}_previous",
        ),
    ),
    "derby": Dialect(
        connector="org.apache.derby.jdbc.EmbeddedDriver",
        quote='"',
        generated_key="BIGINT NOT NULL GENERATED ALWAYS AS IDENTITY",
        long_text="CLOB",
        rename_table="RENAME TABLE {table}_next TO {bare_name}",
        counts_utf16_units=True,
    ),
}
STANDARD_SQL_DIALECT = Dialect(
    connector=None,
    quote='"',
    generated_key="BIGINT GENERATED ALWAYS AS IDENTITY",
    long_text="CLOB",
    rename_table="ALTER TABLE {table}_next RENAME TO {bare_name}",
)


@dataclass(frozen=True)
class Database:
    """A database client configured with a JDBC URL, credentials and a connection limit.

    `connector` is the JDBC driver class, optional for MySQL and Derby URLs. Unqualified table
    names resolve to `schema` if it is set, and otherwise to the connection's default schema.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    connector: str | None = None
    schema: str | None = None

    @property
    def dialect(self) -> Dialect:
        subprotocol = (
            self.url.removeprefix("jdbc:").partition(":")[0].replace("mariadb", "mysql")
        )
        return DIALECTS.get(subprotocol, STANDARD_SQL_DIALECT)

    def qualified(self, table: str) -> str:
        """Prefix an unqualified table name with the configured schema, if any."""
        return f"{self.schema}.{table}" if self.schema and "." not in table else table

    def quoted(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        quote = self.dialect.quote
        return quote + column.replace(quote, 2 * quote) + quote

    def execute(self, *statements: str) -> None:
        """Execute statements in a single transaction, where the database supports it."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    jdbc_statement.execute(sql)
            except Py4JJavaError:
                connection.rollback()
                raise
            connection.commit()

    def text_length(self, text: Column) -> Column:
        """Return a string's length in the units this database uses for column widths."""
        if self.dialect.counts_utf16_units:
            return octet_length(encode(text, "UTF-16BE")) / 2
        return length(text)

    def column_widths(self, table: str) -> dict[str, int]:
        """Return widths keyed by stored column name, or an empty dict if the table doesn't exist."""
        with self._connect() as connection:
            metadata, name = connection.getMetaData(), self.qualified(table)
            name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
            schema, _, name = name.rpartition(".")
            catalog = connection.getCatalog()
            if schema and not metadata.supportsSchemasInTableDefinitions():
                catalog, schema = schema, None
            pattern = name.replace("_", f"{metadata.getSearchStringEscape()}_")
            result_set = metadata.getColumns(
                catalog, schema or connection.getSchema(), pattern, "%"
            )
            with closing(result_set):
                rows = iter(result_set.next, False)
                return {
                    result_set.getString("COLUMN_NAME"): result_set.getInt(
                        "COLUMN_SIZE"
                    )
                    for _ in rows
                }

    def has_table(self, table: str) -> bool:
        """Return whether the table exists."""
        return bool(self.column_widths(table))

    def table_schema(self, table: str) -> StructType:
        """Return the table's Spark schema."""
        return self._reader().jdbc(self.url, self.qualified(table)).schema

    def count(self, table: str) -> int:
        """Return the table's row count, computed in the database."""
        return self._one_row(f"SELECT COUNT(*) n FROM {self.qualified(table)}")[0]

    def read(self, table: str) -> DataFrame:
        """Read a table in parallel partitions of similar size, lowercasing its column names.

        Projections and numeric and date filters are pushed down to the database. String filters
        aren't, because a database may ignore case and trailing spaces or reject long text.
        """
        name = self.qualified(table)
        columns = self._quoted_columns(table)
        if not columns:
            raise SchemaError(f"The database has no table {name}.")
        if _SLICE_COLUMN not in columns and {"year", "month"} <= columns.keys():
            boundaries = self._month_cuts(name, columns["year"], columns["month"])
        else:
            boundaries = self._range_cuts(
                name, columns.get(_SLICE_COLUMN) or [*columns.values()][0]
            )
        df = self._reader().jdbc(
            self.url, name, predicates=_build_partition_predicates(boundaries)
        )
        df = df.toDF(*(column.lower() for column in df.columns)).drop(_SLICE_COLUMN)
        # Spark only pushes down filters on bare columns, so a no-op concat prevents pushdown.
        string_columns = [
            name for name, data_type in df.dtypes if data_type == "string"
        ]
        return df.withColumns(
            {name: concat(named(name), lit("")) for name in string_columns}
        )

    def _range_cuts(self, table: str, column: str) -> list[str]:
        low, high = self._one_row(
            f"SELECT MIN({column}) lo, MAX({column}) hi FROM {table}"
        )
        if not isinstance(low, int):
            return []
        bounds = {
            low + (high - low) * n // self.connections
            for n in range(1, self.connections)
        }
        return [
            f"{column} IS NOT NULL AND {column} > {bound}" for bound in sorted(bounds)
        ]

    def _month_cuts(self, table: str, year: str, month: str) -> list[str]:
        """Build partition boundaries at year-month quantiles, as outlier years skew equal ranges."""
        query = f"SELECT {year} y, {month} m, COUNT(*) n FROM {table} GROUP BY {year}, {month}"
        counts_df = self._reader().jdbc(self.url, f"({query}) months")
        fractions = [n / self.connections for n in range(1, self.connections)]
        if not fractions or any(
            data_type == "string" for _, data_type in counts_df.dtypes
        ):
            return []
        month_index = col("y").cast("bigint") * 13 + least(
            greatest("m", lit(0)), lit(12)
        )
        quantiles = counts_df.agg(
            percentile(month_index, fractions, col("n").cast("bigint"))
        ).first()[0]
        return [
            f"{year} IS NOT NULL AND "
            f"({year} > {y} OR {year} = {y} AND {month} IS NOT NULL AND {month} > {m})"
            for y, m in sorted(
                {divmod(math.floor(quantile), 13) for quantile in quantiles or []}
            )
        ]

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace a table with `df`, which must be materialized because it is read more than once.

        The rows are loaded into a staging table, which is swapped in only if the row counts match.
        """
        self._load_side_table(table, _with_slice_column(df))
        self.execute(*self.swap_statements(table))

    def swap_statements(self, table: str) -> list[str]:
        """Return the SQL statements that atomically replace a table with its staging table."""
        names = {"table": self.qualified(table), "bare_name": table.rpartition(".")[2]}
        statements = [self.dialect.rename_table]
        if self.has_table(table):
            statements = self.dialect.swap_tables or ["DROP TABLE {table}", *statements]
        return [statement.format(**names) for statement in statements]

    def add(
        self, table: str, df: DataFrame, replacing_years: Collection[int | None] = ()
    ) -> None:
        """Insert materialized rows exactly once, in one transaction, without requiring a unique key.

        Rows are staged as in `replace`. Existing rows for `replacing_years` are deleted first.
        """
        name = self.qualified(table)
        columns = self._quoted_columns(table)
        df = _with_slice_column(df) if _SLICE_COLUMN in columns else df
        self._load_side_table(table, df)
        year_conditions = (
            "IS NULL" if year is None else f"= {year:d}" for year in replacing_years
        )
        target_columns = ", ".join(columns[column.lower()] for column in df.columns)
        source_columns = ", ".join(map(self.quoted, df.columns))
        self.execute(
            *(
                f"DELETE FROM {name} WHERE {columns['year']} {condition}"
                for condition in year_conditions
            ),
            f"INSERT INTO {name} ({target_columns}) SELECT {source_columns} FROM {name}_next",
            f"DROP TABLE {name}_next",
        )

    def _load_side_table(self, table: str, df: DataFrame) -> None:
        staging_table = f"{table}_next"
        expected_count = df.count()
        for _ in range(_WRITE_ATTEMPTS):
            self._write(staging_table, df, "overwrite")
            if (loaded_count := self.count(staging_table)) == expected_count:
                return
            log.warning(
                "%s got %d rows instead of %d",
                staging_table,
                loaded_count,
                expected_count,
            )
        raise RuntimeError(
            f"Could not load an exact copy for {table}; it was left as it was."
        )

    def append_missing(
        self, table: str, find_missing: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Append the rows that `find_missing` returns when given the table's current contents.

        The table must have a unique key, so that a retried task fails instead of inserting
        duplicates. The next attempt then inserts any rows that are still missing.
        """
        for attempt in range(1, _WRITE_ATTEMPTS + 1):
            missing_df = find_missing(self.read(table))
            # Hash-partition on all columns. Recomputing after executor loss finds fewer missing
            # rows, and round-robin partitioning would assign some to tasks that already finished.
            partitioned_df = missing_df.repartition(
                self.connections, *missing_df.columns
            )
            try:
                self._write(table, partitioned_df, "append")
                return
            except (Py4JJavaError, PySparkException):
                if attempt == _WRITE_ATTEMPTS:
                    raise
                log.warning("Appending to %s failed; trying the remaining rows", table)

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        write_options = {
            "numPartitions": self.connections,
            "batchsize": _INSERT_BATCH_ROWS,
        }
        df.write.options(**self._options(), **write_options).jdbc(
            self.url, self.qualified(table), mode
        )

    def _quoted_columns(self, table: str) -> dict[str, str]:
        return {
            column.lower(): self.quoted(column) for column in self.column_widths(table)
        }

    def _one_row(self, query: str) -> Row:
        return self._reader().jdbc(self.url, f"({query}) answer").first()

    def _reader(self) -> DataFrameReader:
        return self.spark.read.options(**self._options(), fetchsize=10_000)

    def _credentials(self) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        return {key: value for key, value in credentials.items() if value is not None}

    def _connector_class(self) -> str:
        if not (driver_class := self.connector or self.dialect.connector):
            raise ValueError(
                f"Name a connector class, or an address for {' or '.join(DIALECTS)}."
            )
        return driver_class

    def _options(self) -> dict[str, str]:
        return {"driver": self._connector_class()} | self._credentials()

    def _connect(self) -> closing:
        # Load the JDBC driver by class name, because DriverManager doesn't see jars from `--jars`.
        driver = getattr(self.spark._jvm, self._connector_class())()
        properties = self.spark._jvm.java.util.Properties()
        properties.update(self._credentials())
        return closing(driver.connect(self.url, properties))


def _with_slice_column(df: DataFrame) -> DataFrame:
    return df.withColumn(_SLICE_COLUMN, monotonically_increasing_id() % _SLICES)


def _build_partition_predicates(boundaries: list[str]) -> list[str]:
    """Build disjoint JDBC partition predicates that together cover all rows.

    Each boundary condition must imply the previous one and never evaluate to null.
    """
    return [
        f"({lower}) AND NOT ({upper})"
        for lower, upper in pairwise(["1 = 1", *boundaries, "1 = 0"])
    ]


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database configured by `spark.onblock.jdbc.*`, or None if `url` isn't set."""
    keys = ("url", "user", "password", "connector", "schema")
    settings = {key: spark.conf.get(f"spark.onblock.jdbc.{key}", None) for key in keys}
    return Database(spark, **settings) if settings["url"] else None


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database, falling back to an embedded one."""
    configured_db = get_configured_database(spark)
    with (
        nullcontext(configured_db) if configured_db else embedded_database(spark)
    ) as database:
        yield database


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database and drop it on exit.

    It needs no server but is visible only to this process, so it works only in local mode.
    """
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Executors can't reach an embedded database; give a JDBC address."
        )
    url = f"jdbc:derby:memory:onblock_{uuid.uuid4().hex}"
    Database(spark, f"{url};create=true").execute()
    try:
        yield Database(spark, url)
    finally:
        try:
            Database(spark, f"{url};drop=true").execute()
        except Py4JJavaError as exc:
            # Derby reports a successful drop as an exception.
            if exc.java_exception.getSQLState() != _DERBY_DROPPED_STATE:
                raise
