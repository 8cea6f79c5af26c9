"""Clean the bronze tables and publish them to the silver layer."""

import logging

from pyspark.sql import DataFrame

from onblock.operators.cleaning import (
    clean_reports,
    clean_reports_strictly,
    conversion_losses,
    rejected_reports,
    standardize_text,
)
from onblock.operators.screening import screened_distinct
from onblock.schemas import (
    CLEANED_TABLE,
    DIMENSIONS,
    RAW_TABLE,
    REPORTS_SCHEMA,
    Dimension,
)
from onblock.sources.folder import TableSource
from onblock.sources.layers import Layer

log = logging.getLogger(__name__)

REJECTS_TABLE = "rejected_reports"
LOSSES_TABLE = "conversion_losses"


def read_lookups(silver: TableSource) -> dict[Dimension, DataFrame]:
    """Read both cleaned lookup tables."""
    return {
        dimension: silver.read(dimension.cleaned_lookup) for dimension in DIMENSIONS
    }


def clean(bronze: TableSource, silver: Layer, strict: bool = False) -> int:
    """Publish the cleaned reports and lookups, and return the number of cleaned reports.

    If the bronze schema differs from the declared one, also publish a table of type conversion losses.
    """
    raw = bronze.read(RAW_TABLE)
    clean_fn = clean_reports_strictly if strict else clean_reports
    tables = {CLEANED_TABLE: clean_fn(raw, screened_distinct)}
    for dimension in DIMENSIONS:
        tables[dimension.cleaned_lookup] = standardize_text(
            bronze.read(dimension.lookup)
        )
    if raw.schema.simpleString() != REPORTS_SCHEMA.simpleString() or silver.has_table(
        LOSSES_TABLE
    ):
        tables[LOSSES_TABLE] = conversion_losses(raw)
    silver.publish(tables)
    row_count = silver.read(CLEANED_TABLE).count()
    log.info("%s holds %d reports", silver.qualified_name(CLEANED_TABLE), row_count)
    return row_count


def quarantine_rejects(bronze: TableSource, silver: Layer) -> None:
    """Publish the raw rows dropped by non-strict cleaning, each with its rejection reason."""
    silver.publish({REJECTS_TABLE: rejected_reports(bronze.read(RAW_TABLE))})
