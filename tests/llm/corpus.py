"""Build small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from onblock.sources.scratch import local_rows

# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = [
    "row",
    "hash",
    "size",
    "count",
    "kept",
    "host",
    "block",
    "score",
    "a.b`c",
]


def random_words(seed: int, length: int) -> list[str]:
    """Generate random words. Sequences from different seeds share no phrases."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(length)
    ]


def edited(
    words: list[str], positions: Iterable[int], suffix: object = ""
) -> list[str]:
    """Return a copy with the words at the given positions replaced."""
    positions = set(positions)
    return [
        f"new{i}x{suffix}" if i in positions else word for i, word in enumerate(words)
    ]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame, joining word lists into strings and appending CLASHING_COLUMNS."""
    joined = [
        [" ".join(cell) if isinstance(cell, list) else cell for cell in row]
        for row in rows
    ]
    extras = [lit("extra").alias(name) for name in CLASHING_COLUMNS]
    return (
        local_rows(spark, joined, StructType.fromDDL(schema))
        .select("*", *extras)
        .coalesce(2)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    rows_with_source = [(*row, "site")[:3] for row in rows]
    return table(spark, rows_with_source, "doc_id long, text string, source string")


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan runs Python on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "InPandas", "InArrow"))
