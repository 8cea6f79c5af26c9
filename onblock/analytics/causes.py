"""Delay attribution by cause and correlations between causes."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    lit,
    posexplode,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from onblock.functions.measures import or_zero, total
from onblock.schemas import CAUSE_MINUTE_COLUMNS, CAUSES

_DISRUPTION_COLUMNS = sorted(["arr_cancelled", "arr_diverted", *CAUSE_MINUTE_COLUMNS])


def delay_cause_breakdown(facts: DataFrame, *keys: str) -> DataFrame:
    """Return delayed flights, minutes and share per group and cause, flagging the leading cause."""
    cause_structs = [
        struct(
            lit(cause).alias("cause"),
            total(f"{cause}_ct").alias("delayed_flights"),
            total(f"{cause}_delay").alias("delay_minutes"),
        )
        for cause in CAUSES
    ]
    window = Window.partitionBy(*keys)
    minutes = col("delay_minutes")
    return (
        facts.groupBy(*keys)
        .agg(array(*cause_structs).alias("causes"))
        .select(*keys, posexplode("causes").alias("listed_at", "figures"))
        .select(*keys, "listed_at", "figures.*")
        .withColumns(
            {
                "minutes_share": try_divide(minutes, F.sum(minutes).over(window)),
                "minutes_per_flight": try_divide(minutes, "delayed_flights"),
                "is_leading": row_number().over(
                    window.orderBy(minutes.desc(), "listed_at")
                )
                == 1,
            }
        )
        .drop("listed_at")
    )


def disruption_correlations(facts: DataFrame) -> DataFrame:
    """Compute Pearson correlations between per-flight cancellations, diversions and cause minutes.

    Nulls are excluded pairwise. The correlation is null if either column is constant. This is
    detected by comparing min and max, since variance is subject to floating-point error.
    """
    pairs = list(combinations(_DISRUPTION_COLUMNS, 2))
    a, b = col("values.a"), col("values.b")
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    pearson = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    pair_structs = [
        struct(col(col_a).alias("a"), col(col_b).alias("b")) for col_a, col_b in pairs
    ]
    correlations = (
        facts.filter(col("arr_flights") > 0)
        .select(
            *(
                try_divide(column, "arr_flights").alias(column)
                for column in _DISRUPTION_COLUMNS
            )
        )
        .select(posexplode(array(*pair_structs)).alias("pair", "values"))
        .filter(a.isNotNull() & b.isNotNull())
        .groupBy("pair")
        .agg(
            count("*").alias("fact_rows"), when(both_vary, pearson).alias("correlation")
        )
    )
    pair_names = posexplode(lit([list(pair) for pair in pairs])).alias("pair", "names")
    return (
        facts.sparkSession.range(1, numPartitions=1)
        .select(pair_names)
        .join(correlations, "pair", "left")
        .select(
            col("names")[0].alias("column_a"),
            col("names")[1].alias("column_b"),
            or_zero("fact_rows").alias("fact_rows"),
            "correlation",
        )
    )
