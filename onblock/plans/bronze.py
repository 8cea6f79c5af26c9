"""Bronze ingestion: typed but otherwise unchanged copies of the source data."""

from onblock.operators.field_types import parse_with_inferred_types
from onblock.operators.landing import DeliveredFiles, sifted_records
from onblock.schemas import DIMENSIONS, RAW_TABLE
from onblock.sources.csv_files import CsvFolder, read_splits
from onblock.sources.folder import TableSource
from onblock.sources.layers import Layer
from onblock.sources.scratch import short_lived_steps

LANDED_TABLE = "landed_reports"
QUARANTINE_TABLE = "quarantined_lines"


def report_files(inputs: CsvFolder) -> DeliveredFiles:
    """Read the report files in an input folder, each with its own header."""
    return DeliveredFiles.from_splits(
        read_splits(inputs.spark, inputs.location(RAW_TABLE))
    )


def ingest(inputs: CsvFolder, bronze: Layer) -> None:
    """Publish the reports and both lookups as the bronze layer.

    All three inputs are opened, which validates their headers, before anything is written.
    """
    if inputs.as_delivered:
        with short_lived_steps():
            ingest_as_delivered(report_files(inputs), inputs, bronze)
    else:
        bronze.publish({table: inputs.read(table) for table in bronze.declared_tables})


def ingest_as_delivered(
    files: DeliveredFiles, lookups: TableSource, bronze: Layer
) -> None:
    """Publish bronze with every delivered column and value, and quarantine malformed records."""
    tables = {
        dimension.lookup: lookups.read(dimension.lookup) for dimension in DIMENSIONS
    }
    with short_lived_steps():
        accepted, rejected = parse_with_inferred_types(files)
        bronze.publish({RAW_TABLE: accepted, QUARANTINE_TABLE: rejected, **tables})


def ingest_lines(files: DeliveredFiles, bronze: Layer) -> None:
    """Publish the records that match the declared schema as reports, and quarantine the rest."""
    with sifted_records(files) as (accepted, rejected):
        bronze.publish({LANDED_TABLE: accepted, QUARANTINE_TABLE: rejected})
