"""Streaming jobs that upsert corrections so tables reflect the latest version of each report.

Both jobs retain withdrawals as tombstones, so a late-arriving older version cannot overwrite or
restore a report. The cost of a batch scales with its own size, not that of the affected months.
"""

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, inline, lit, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BooleanType, StructType

from onblock.operators.names import Lookups, with_standard_name
from onblock.operators.numbering import get_max_id
from onblock.operators.star import Members, build_new_members, to_fact_rows, with_codes
from onblock.operators.summary import CARRIER_MONTHS, add_to_carrier_months
from onblock.operators.versions import (
    TOTAL_COLUMNS,
    VERSION_ORDER,
    version_contribution,
    is_live,
    get_keyed_deliveries,
    latest_versions,
)
from onblock.schemas import (
    DIMENSIONS,
    FACT_TABLE,
    FACTS_SCHEMA,
    FEED_SCHEMA,
    MEASURES,
    MONTH_KEY,
    REPORT_KEY,
    Dimension,
    make_fields,
)
from onblock.session import run_concurrently
from onblock.shipping import ship_package
from onblock.sources.tables import SwapTable, get_distinct_periods
from onblock.streaming.job import StreamingJob
from onblock.streaming.state import MonthlyLog, overwrite_idempotently

_TOTAL_FIELDS = ", ".join(f"{name} long" for name in TOTAL_COLUMNS)
_DELTA_SCHEMA = f"year int, month int, carrier string, {_TOTAL_FIELDS}"
_VERSION_FIELDS = (
    f"month int, carrier string, filed_at long, delivery_id long, {_TOTAL_FIELDS}"
)

_FACT_KEY = [*MONTH_KEY, *(dimension.id for dimension in DIMENSIONS)]
# A live fact is identified by its source delivery.
_FACT_VERSION_SCHEMA = StructType(
    [FEED_SCHEMA[column] for column in VERSION_ORDER]
    + make_fields(BooleanType(), "live")
    + [field for field in FACTS_SCHEMA if field.name != "flight_id"]
)


def _deduplicate_chunks(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep each report's latest version per chunk, to limit shuffle skew from many corrections."""
    for chunk in chunks:
        yield chunk.sort_values(VERSION_ORDER).drop_duplicates(REPORT_KEY, keep="last")


def _update_state_and_emit_deltas(
    key: tuple[int, str], chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update the latest versions for one (year, airport) group and emit deltas to the totals."""
    latest = {
        tuple(row[:2]): tuple(row[2:]) for row in (state.get[0] if state.exists else ())
    }
    deltas = []
    for chunk in chunks:
        columns = (
            chunk[name].tolist()
            for name in ("month", "carrier", *VERSION_ORDER, *TOTAL_COLUMNS)
        )
        for row in zip(*columns, strict=True):
            report_key, version = row[:2], row[2:]
            stored = latest.get(report_key)
            if stored is None or version > stored:
                latest[report_key], old_totals = version, (
                    stored[2:] if stored else [0] * len(TOTAL_COLUMNS)
                )
                deltas.append(
                    (
                        key[0],
                        *report_key,
                        *(new - old for new, old in zip(version[2:], old_totals)),
                    )
                )
    if deltas:
        state.update(
            ([(*report_key, *version) for report_key, version in latest.items()],)
        )
        yield pd.DataFrame(deltas, columns=[*MONTH_KEY, "carrier", *TOTAL_COLUMNS])


class MonthlyPunctuality(StreamingJob):
    """Maintains flight counts and on-time performance per carrier and month from `feed_stream`.

    The state store holds the latest report versions, keyed by year and airport. Each batch applies
    the deltas for its own reports without reading any others.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.summary = SwapTable(spark, f"{folder}/summary", CARRIER_MONTHS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        ship_package(self.spark)
        versions = get_keyed_deliveries(stream_df).select(
            *REPORT_KEY, inline(array(version_contribution()))
        )
        input_df = versions.withColumn("filed_at", unix_micros("filed_at"))
        groups = input_df.mapInPandas(_deduplicate_chunks, input_df.schema).groupBy(
            "year", "airport"
        )
        state_schema = f"versions array<struct<{_VERSION_FIELDS}>>"
        return groups.applyInPandasWithState(
            _update_state_and_emit_deltas,
            _DELTA_SCHEMA,
            state_schema,
            "update",
            GroupStateTimeout.NoTimeout,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        overwrite_idempotently(
            self.summary, batch_id, add_to_carrier_months(self.summary.read(), batch_df)
        )

    def read(self) -> DataFrame:
        return self.summary.read()


class StreamingStarSchema(StreamingJob):
    """Maintains a star schema with one fact per live report in `feed_stream`.

    The fact table is merge-on-read: each batch appends its inserts, updates and deletes, and
    readers select the latest row per report. Periodically, a batch compacts the months it affects.
    """

    def __init__(self, spark: SparkSession, folder: str, lookups: Lookups) -> None:
        super().__init__(spark, folder)
        self.lookups = lookups
        deduplicate = partial(latest_versions, key=_FACT_KEY)
        self.facts = MonthlyLog(
            spark, f"{folder}/{FACT_TABLE}", _FACT_VERSION_SCHEMA, deduplicate
        )
        self.dimensions = {
            dim: SwapTable(spark, f"{folder}/{dim.table}", dim.schema)
            for dim in DIMENSIONS
        }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        live_flag = coalesce(is_live(), lit(False)).alias("live")
        return get_keyed_deliveries(stream_df).select(
            *REPORT_KEY, *VERSION_ORDER, live_flag, *MEASURES
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Write dimension members before the facts that reference them.
        run_concurrently(self.spark, partial(self._add_members, batch_df), DIMENSIONS)
        self.facts.add(
            to_fact_rows(batch_df, self.members()),
            batch_id,
            get_distinct_periods(batch_df),
        )

    def _add_members(self, batch_df: DataFrame, dimension: Dimension) -> None:
        existing_df = self.dimensions[dimension].read()
        codes_df = batch_df.select(dimension.code).distinct()
        unnamed_df = codes_df.withColumn(dimension.name, lit(None).cast("string"))
        named_df = with_standard_name(unnamed_df, self.lookups[dimension], dimension)
        new_df = build_new_members(
            named_df, existing_df, dimension, get_max_id(existing_df, dimension.id)
        )
        if not new_df.isEmpty():
            self.dimensions[dimension].append(new_df)

    def members(self) -> Members:
        """Read both dimension tables."""
        return {dimension: table.read() for dimension, table in self.dimensions.items()}

    def read(self) -> DataFrame:
        """Return the live facts joined to their dimensions."""
        live_facts = (
            self.facts.condense(self.facts.read())
            .where("live")
            .drop("live", "filed_at")
        )
        return with_codes(live_facts, self.members())
