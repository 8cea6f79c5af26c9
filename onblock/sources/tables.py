"""Parquet table abstractions: full overwrite, monthly partition overwrite and per-batch append.

All assume a single writer at a time.
"""

import json
import posixpath
import secrets
import threading
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from onblock.functions.months import period
from onblock.sources import files
from onblock.sources.scratch import local_rows

# Spark readers ignore files and directories whose names start with an underscore.
SWAP_DIR = "_swap"
_GENERATION = "_GENERATION"
_PENDING = "_PENDING"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# A task buffers one row group per open file. Past this limit, it sorts the remaining rows.
_OPEN_FILES_PER_TASK = 64
_ROW_GROUP_BYTES = 16 << 20

# Per session: the number of active partitioned writes and the original config value to restore.
_active_writes: dict[SparkSession, tuple[int, str]] = {}
_active_writes_lock = threading.Lock()


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a job's output directory, returning an empty DataFrame before the first write."""
    files.make_folder(spark, path)
    return spark.read.schema(schema).parquet(path).to(schema.toNullable())


@contextmanager
def partitions_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers until the session's last such context exits.

    Wrap every partitioned write of unsorted rows in this context: the write fails if another
    thread restores the config between planning and execution.
    """
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    with _active_writes_lock:
        write_count, original_value = _active_writes.get(
            spark, (0, spark.conf.get(config_key))
        )
        spark.conf.set(config_key, _OPEN_FILES_PER_TASK)
        _active_writes[spark] = write_count + 1, original_value
    try:
        yield
    finally:
        with _active_writes_lock:
            write_count, original_value = _active_writes.pop(spark)
            if write_count > 1:
                _active_writes[spark] = write_count - 1, original_value
            else:
                spark.conf.set(config_key, original_value)


def _dynamic_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")


@dataclass(frozen=True)
class SwapTable:
    """A table at a fixed path that contains only its current rows.

    New data is written to a staging directory and swapped in by renaming directories. A failed
    write therefore leaves the table unchanged, and new data can be derived from the existing data.
    An interrupted swap is completed on the next access. The table may be partitioned by a single
    integer column.

    Nothing is ever deleted. Replaced data is retained in `_swap/TABLE/CHANGE_ID/previous`.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def open(self) -> str:
        """Complete any pending swap, create the table directory if needed, and return its path."""
        if pending := files.read_marker(self.spark, self._beside(_PENDING)):
            self._finish_swap(*json.loads(pending))
        if not files.exists(self.spark, self.path):
            files.write_marker(self.spark, f"{self.path}/{_GENERATION}", "0")
        return self.path

    def generation(self) -> int:
        """Return the number of times the table has been fully overwritten."""
        return int(files.read_marker(self.spark, f"{self.open()}/{_GENERATION}") or 0)

    def read(self) -> DataFrame:
        """Read the current data. Call this again after the table changes."""
        return read_parquet(self.spark, self.open(), self.schema)

    def stage(self, df: DataFrame) -> str:
        """Stage new data without publishing it, and return the change ID."""
        change_id, partitions = self._write_beside(df)
        if self.partition_by and not partitions.keys() - {None}:
            # Schema inference needs a file for the columns and a directory for the partition type.
            self._write_empty_partition(change_id, 0)
        return change_id

    def switch(self, change_id: str) -> None:
        """Publish staged data to readers."""
        marker_path = self._beside(change_id, "next", _GENERATION)
        files.write_marker(self.spark, marker_path, str(self.generation() + 1))
        self._swap(change_id, [""])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self.switch(self.stage(df))

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        writer = self._writer(df).mode("append")
        # A job commits all task output under its attempt ID. The default ID is always 0, which
        # would also commit leftover output from an earlier append that was killed.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        self._save(writer, self.open())

    def replace_partitions(
        self, df: DataFrame, to_clear: Collection[int] = ()
    ) -> set[int | None]:
        """Overwrite the partitions present in `df`, and truncate any others listed in `to_clear`.

        All other files are left untouched. Returns the values of the replaced partitions.
        """
        change_id, partitions = self._write_beside(df)
        for value in set(to_clear) - partitions.keys():
            partitions[value] = self._write_empty_partition(change_id, value)
        self._swap(change_id, list(partitions.values()))
        return set(partitions)

    def _beside(self, *segments: str) -> str:
        parent_dir, table_name = posixpath.split(self.path.rstrip("/"))
        return posixpath.join(parent_dir, SWAP_DIR, table_name, *segments)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.to(self.schema.toNullable()).write.partitionBy(*self.partition_by)

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        """Write with concurrent partition writers, so tasks don't buffer all rows for a sort."""
        if not self.partition_by:
            writer.parquet(path)
            return
        with partitions_side_by_side(self.spark):
            writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)

    def _write_beside(self, df: DataFrame) -> tuple[str, dict[int | None, str]]:
        """Write to staging, and return the change ID and directory names by partition value."""
        if not files.exists(self.spark, f"{self.open()}/{_GENERATION}"):
            raise FileExistsError(
                f"{self.path} was made by another program and isn't replaced."
            )
        change_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{secrets.token_hex(4)}"
        staging_dir = self._beside(change_id, "next")
        self._save(self._writer(df), staging_dir)
        names = files.list_folder(self.spark, staging_dir) if self.partition_by else []
        values = {name: name.partition("=")[2] for name in names if "=" in name}
        return change_id, {
            None if v == _NULL_PARTITION else int(v): n for n, v in values.items()
        }

    def _write_empty_partition(self, change_id: str, value: int) -> str:
        (column,) = self.partition_by
        empty_df = local_rows(self.spark, [], self.schema).drop(column)
        empty_df.write.parquet(self._beside(change_id, "next", f"{column}={value}"))
        return f"{column}={value}"

    def _swap(self, change_id: str, subdirs: list[str]) -> None:
        files.write_marker(
            self.spark, self._beside(_PENDING), json.dumps([change_id, subdirs])
        )
        self._finish_swap(change_id, subdirs)

    def _finish_swap(self, change_id: str, subdirs: list[str]) -> None:
        for subdir in subdirs:
            staged = self._beside(change_id, "next", subdir)
            live = posixpath.join(self.path, subdir)
            if files.exists(self.spark, staged):
                if files.exists(self.spark, live):
                    files.move(
                        self.spark, live, self._beside(change_id, "previous", subdir)
                    )
                files.move(self.spark, staged, live)
        files.write_marker(self.spark, self._beside(_PENDING), "")


def get_distinct_periods(df: DataFrame) -> list[int]:
    """Return the distinct periods in `df`, in ascending order."""
    return sorted(row[0] for row in df.select(period()).distinct().collect())


@dataclass(frozen=True)
class MonthPartitionedTable:
    """A table partitioned by reporting month, so updates rewrite only the affected months."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given periods without listing files in the others."""
        if periods is None:
            return read_parquet(self.spark, self.path, self.schema)
        partition_dirs = map(
            self._folder, sorted(self.stored_periods().intersection(periods))
        )
        return self.spark.read.schema(self.schema).parquet(*partition_dirs)

    def stored_periods(self) -> set[int]:
        """Return the periods that have a partition directory."""
        name_parts = (
            name.partition("=") for name in files.list_folder(self.spark, self.path)
        )
        return {int(value) for column, _, value in name_parts if column == "period"}

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        with partitions_side_by_side(self.spark):
            self._by_period(df).write.mode("append").partitionBy("period").parquet(
                self.path
            )

    def replace(self, periods: Collection[int], df: DataFrame) -> None:
        """Overwrite the given periods with `df`, truncating those that receive no rows.

        `df` must not read from this table, so that an interrupted call can be retried.
        """
        # Dynamic overwrite skips partitions with no new rows. A surviving old file identifies them.
        old_files = {
            month: f"{self._folder(month)}/{name}"
            for month in self.stored_periods().intersection(periods)
            if (name := self._any_file_of(month))
        }
        with partitions_side_by_side(self.spark):
            _dynamic_overwrite_writer(self._by_period(df)).partitionBy(
                "period"
            ).parquet(self.path)
        for month, file_path in old_files.items():
            if files.exists(self.spark, file_path):
                empty_df = df.select(*self.schema.names).limit(0)
                empty_df.write.mode("overwrite").parquet(self._folder(month))

    def rewrite(
        self, periods: Collection[int], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `transform` to the given periods and overwrite them with the result.

        The result is fully staged before any existing rows are removed. If the job stops during
        the overwrite, the next call completes that overwrite first, so no data is lost.
        """
        self.finish_rewrite()
        transform(self.read(periods)).write.mode("overwrite").parquet(self._pending)
        files.write_marker(
            self.spark, f"{self._pending}/_PERIODS", json.dumps(sorted(periods))
        )
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Complete any pending `rewrite` whose output has already been staged."""
        periods = files.read_marker(self.spark, f"{self._pending}/_PERIODS")
        if periods:
            self.replace(
                json.loads(periods),
                read_parquet(self.spark, self._pending, self.schema),
            )
            files.write_marker(self.spark, f"{self._pending}/_PERIODS", "")

    @property
    def _pending(self) -> str:
        return f"{self.path}/_pending/rows"

    def _folder(self, month: int) -> str:
        return f"{self.path}/period={month}"

    def _any_file_of(self, month: int) -> str | None:
        names = files.list_folder(self.spark, self._folder(month))
        return next((name for name in names if name.endswith(".parquet")), None)

    def _by_period(self, df: DataFrame) -> DataFrame:
        # Rebalancing coalesces a small month into one file and splits a large one across tasks.
        return df.select(*self.schema.names, period().alias("period")).hint(
            "rebalance", "period"
        )


@dataclass(frozen=True)
class BatchTable:
    """A streaming sink partitioned by batch ID. A retried batch overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: StructType

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to its partition."""
        writer = df.select(*self.schema.names).write.mode("overwrite")
        writer.parquet(f"{self.path}/batch={batch_id}")

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return read_parquet(self.spark, self.path, self.schema)
