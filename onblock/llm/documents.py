"""Column expressions and row helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    lit,
    max_by,
    split,
    struct,
    to_json,
    transform,
    xxhash64,
)

from onblock.operators.skew import count_copies, replicate_rows
from onblock.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, WHITE_SPACE), "")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    The optimizer may inline a column into the lambda of an array function, where it would be
    recomputed for every element. It never inlines a lambda's own variable.
    """
    return transform(array(value), lambda x: func(x))[0]


def pack_row(columns: Iterable[str]) -> Column:
    """Pack columns into a `row` struct so their names can't collide with intermediate columns."""
    return struct(*(f"`{name.replace('`', '``')}`" for name in columns)).alias("row")


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the fields of `row`, then `extra_cols`, which replace any fields of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *extra_cols)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a non-null string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null IDs and deduplicate by `doc_id`, keeping the row whose text sorts last.

    The IDs are checked first, so texts are shuffled only if there are duplicates.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return docs_with_id
    row = pack_row(docs.columns)
    max_row = max_by(row, struct(text_or_empty(), to_json(row)))
    return docs_with_id.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def salt_duplicate_hashes(df: DataFrame, size_col: str, max_size: int) -> DataFrame:
    """Salt any `hash` shared by packed rows whose total size exceeds `max_size`.

    A content hash can't distinguish identical rows, so they are counted and then replicated with a
    copy index as the salt. Usually there are no such hot keys, and the input is returned unchanged.
    """
    totals = df.groupBy("hash").agg(
        count("*").alias("copies"), F.sum(size_col).alias("total")
    )
    hot_keys = totals.filter((col("copies") > 1) & (col("total") > max_size)).select(
        "hash"
    )
    if hot_keys.isEmpty():
        return df
    hot_keys = materialize(hot_keys)
    replicated = replicate_rows(count_copies(df.join(hot_keys, "hash", "left_semi")))
    salted = replicated.withColumn("hash", xxhash64("hash", to_json("row"), "copy"))
    return df.join(hot_keys, "hash", "left_anti").unionByName(salted.drop("copy"))
