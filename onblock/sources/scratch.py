"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from onblock.sources.files import make_temporary_folder

_STEP_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar(
    "step_removals", default=None
)


def _get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="onblock-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder path that all executors can access."""
    return f"{_get_shared_root(spark)}/onblock/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary Parquet files in the shared folder and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so the result is broadcast only if it really is small. By default, the
    files are kept until the application exits.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(spark, "step")
    cleanup = make_temporary_folder(spark, folder)
    if cleanup_stack := _STEP_CLEANUP_STACK.get():
        cleanup_stack.callback(cleanup)
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def short_lived_steps() -> Iterator[None]:
    """On exit, delete the temporary tables that `materialize` wrote within this context."""
    with ExitStack() as cleanup_stack:
        token = _STEP_CLEANUP_STACK.set(cleanup_stack)
        cleanup_stack.callback(_STEP_CLEANUP_STACK.reset, token)
        yield


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at query completion instead of at garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def materialize_last(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_df`, then delete the intermediate tables it materialized."""
    with ExitStack() as cleanup_stack:
        token = _STEP_CLEANUP_STACK.set(cleanup_stack)
        try:
            df = build_df()
        finally:
            _STEP_CLEANUP_STACK.reset(token)
        return materialize(df)


def local_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small or empty metadata DataFrame via Arrow, so reading it needs no Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
