"""Primary key, uniqueness and foreign key checks for a star schema stored as plain files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from onblock.functions.measures import total
from onblock.schemas import Dimension


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null `value` in the column with its number of `occurrences`."""
    return (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
        .select(col(column).cast("string").alias("value"), "occurrences")
    )


def summarize_uniqueness(
    df: DataFrame, column: str, duplicates: DataFrame
) -> DataFrame:
    """Summarize a column's `repeated_values` in one row. Nulls never violate uniqueness."""
    counts = df.agg(
        count("*").alias("rows"), count_if(col(column).isNull()).alias("nulls")
    )
    return counts.unionByName(duplicates, allowMissingColumns=True).agg(
        total("rows").alias("row_count"),
        total("nulls").alias("null_rows"),
        count("occurrences").alias("repeated_values"),
        total(col("occurrences") - 1).alias("surplus_rows"),
        (count("occurrences") == 0).alias("passed"),
    )


def orphaned_facts(
    facts: DataFrame, dim_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return facts whose non-null id is not in the dimension, labeled with the `foreign_key`."""
    orphans = facts.filter(col(dimension.id).isNotNull()).join(
        dim_df, dimension.id, "left_anti"
    )
    return orphans.select(lit(dimension.id).alias("foreign_key"), *facts.columns)


def check_foreign_key(
    facts: DataFrame, dim_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Summarize referential integrity in one row. Facts are aggregated by id before the join."""
    fact_ids = facts.groupBy(dimension.id).agg(
        count("*").alias("rows"), F.sum("arr_flights").alias("flights")
    )
    dim_ids = dim_df.select(dimension.id, lit(True).alias("is_known")).distinct()
    is_null = col(dimension.id).isNull()
    is_orphan = ~is_null & col("is_known").isNull()
    return fact_ids.join(dim_ids, dimension.id, "full").agg(
        lit(dimension.id).alias("foreign_key"),
        total("rows").alias("fact_rows"),
        total(when(is_null, col("rows"))).alias("null_rows"),
        total(when(is_orphan, col("rows"))).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_ids"),
        total(when(is_orphan, col("flights"))).alias("orphan_flights"),
        count_if(col("rows").isNull()).alias("unused_members"),
        (count_if(is_orphan) == 0).alias("passed"),
    )
