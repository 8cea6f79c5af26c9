"""Incrementally apply new, corrected and withdrawn reports to the bronze, silver and gold layers.

Bronze keeps the latest version of every delivered report, including withdrawals, so late-arriving
versions are compared with those from all earlier runs. In each layer, rows matching the delivered
keys are then replaced with rows derived from the latest versions. Other rows are not cleaned again
or assigned new ids, and only the year partitions with deliveries are rewritten.

Every step is idempotent, so a run can safely be retried from the beginning.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from onblock.functions.months import in_years
from onblock.functions.text import standardized
from onblock.operators.cleaning import clean_reports
from onblock.operators.months import MonthSet
from onblock.operators.numbering import get_max_id
from onblock.operators.reshape import union_all
from onblock.operators.screening import bloom_anti_join
from onblock.operators.star import new_facts
from onblock.operators.versions import VERSION_ORDER, has_complete_key, latest_versions
from onblock.plans.gold import read_dimensions
from onblock.plans.maintenance import add_members
from onblock.plans.silver import read_lookups
from onblock.schemas import (
    CLEANED_TABLE,
    FACT_TABLE,
    MONTH_KEY,
    RAW_TABLE,
    REPORT_COLUMNS,
)
from onblock.sources.layers import VERSIONS_TABLE, Lakehouse, Layer
from onblock.sources.scratch import materialize, short_lived_steps

QUARANTINE_TABLE = "unkeyed_deliveries"

_MERGE_KEY = [*MONTH_KEY, "standard_carrier", "airport"]


def _with_standard_carrier(reports: DataFrame) -> DataFrame:
    return reports.withColumn("standard_carrier", standardized("carrier"))


def _read_stored_table(layer: Layer, table: str, template: DataFrame) -> DataFrame:
    if not layer.has_table(table):
        layer.publish({table: template.limit(0)})
    return layer.read(table)


@dataclass(frozen=True)
class _AffectedPartitions:
    """The months and years affected by a run's deliveries."""

    months: MonthSet
    years: list[int]

    def exchange(
        self,
        layer: Layer,
        table: str,
        keys: DataFrame,
        upserts: DataFrame,
        with_join_key: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Delete the rows matching `keys` and insert `upserts`."""
        existing = layer.read(table).filter(in_years(self.years))
        unmatched = bloom_anti_join(
            with_join_key(existing.filter(self.months.holds_row())), keys
        )
        parts = (existing.filter(self.months.lacks_row()), unmatched, upserts)
        layer.replace_years(
            table, union_all(df.to(existing.schema) for df in parts), self.years
        )


def apply_corrections(deliveries: DataFrame, lakehouse: Lakehouse) -> None:
    """Merge deliveries into all three layers, quarantining those with an incomplete key."""
    bronze, silver, gold = lakehouse
    invalid = deliveries.filter(~has_complete_key()).distinct()
    quarantined = _read_stored_table(bronze, QUARANTINE_TABLE, invalid)
    bronze.append(
        QUARANTINE_TABLE, invalid.join(quarantined, "delivery_id", "left_anti")
    )

    columns = [*VERSION_ORDER, "withdrawn", *REPORT_COLUMNS]
    incoming = _with_standard_carrier(
        deliveries.filter(has_complete_key()).select(*columns)
    )
    years = [row.year for row in incoming.select("year").distinct().collect()]
    if not years:
        return
    partitions = _AffectedPartitions(MonthSet.of(incoming), years)
    with short_lived_steps():
        existing = _read_stored_table(bronze, VERSIONS_TABLE, incoming).filter(
            partitions.months.holds_row()
        )
        matched = existing.join(
            incoming.select(*_MERGE_KEY).distinct(), _MERGE_KEY, "left_semi"
        )
        latest = materialize(latest_versions(incoming.unionByName(matched), _MERGE_KEY))
        keys, reports = (
            latest.select(*_MERGE_KEY),
            latest.filter("NOT withdrawn")[REPORT_COLUMNS],
        )
        partitions.exchange(bronze, VERSIONS_TABLE, keys, latest)
        partitions.exchange(bronze, RAW_TABLE, keys, reports, _with_standard_carrier)

        keys = keys.withColumnRenamed("standard_carrier", "carrier")
        cleaned = materialize(clean_reports(reports))
        partitions.exchange(silver, CLEANED_TABLE, keys, cleaned)

        add_members(gold, cleaned, read_lookups(silver))
        members = read_dimensions(gold)
        for dimension, dim_df in members.items():
            keys = keys.join(dim_df, dimension.code).drop(
                dimension.code, dimension.name
            )
        max_id = get_max_id(gold.read(FACT_TABLE), "flight_id")
        partitions.exchange(gold, FACT_TABLE, keys, new_facts(cleaned, members, max_id))
