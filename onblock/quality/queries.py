"""Built-in data profiles and quality checks.

Checks write their details to the Parquet folder `violations` within `violations_path`, which
defaults to a location under `spark.checkpoint.dir`.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from onblock import inputs
from onblock.inputs import Source
from onblock.operators.reshape import union_dimensions, with_labels, union_all
from onblock.operators.star import with_codes
from onblock.quality import drift, keys, lookups, mirror, profile, reconciliation
from onblock.schemas import FOLDER_TABLES, LAYER_TABLES, RAW_TABLE, SchemaError
from onblock.sources.jdbc import get_configured_database
from onblock.sources.layers import Lakehouse
from onblock.sources.scratch import new_scratch_folder
from onblock.sources.tables import SwapTable

log = logging.getLogger(__name__)

_UNIQUE_COLUMNS = [
    ("prior_dim_carrier", "carrier_id"),
    ("prior_dim_carrier", "carrier"),
    ("prior_dim_airport", "airport_id"),
    ("prior_dim_airport", "airport"),
    ("prior_fact", "flight_id"),
]


def _store_violations(dfs: Iterable[DataFrame], path: str | None) -> DataFrame:
    violations = union_all(dfs)
    spark = violations.sparkSession
    folder = f"{path or new_scratch_folder(spark, 'check')}/violations"
    table = SwapTable(spark, folder, violations.schema)
    table.replace(violations)
    log.info("Violations are in %s", folder)
    return table.read()


def raw_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the reports, read as CSV: types, row count, missing values, ranges, sample codes."""
    csv_folder = inputs.export_as_csv(spark, source, [RAW_TABLE])
    return profile.profile_columns(csv_folder.read(RAW_TABLE))


def landing_profile(
    spark: SparkSession, source: Source, violations_path: str | None = None
) -> DataFrame:
    """Profile each landing file: absent, extra and mistyped columns, missing values and ranges."""
    profile_df = profile.profile_files(inputs.delivered_files(spark, source))
    _store_violations(
        [profile_df.select("file_name", "unprofiled_rows").distinct()], violations_path
    )
    return profile_df.drop("unprofiled_rows")


def feed_drift_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each feed measure's drift from the stored reports, per carrier and overall."""
    feed = inputs.table(spark, source, "report_feed")
    return drift.measure_feed_drift(inputs.raw_reports(spark, source), feed)


def mirror_audit(
    spark: SparkSession,
    source: Source,
    layer: str = "bronze",
    violations_path: str | None = None,
) -> DataFrame:
    """Return rows whose counts differ between a layer's Parquet tables and its database mirror."""
    database = get_configured_database(spark)
    if isinstance(source, Lakehouse):
        comparison = mirror.compare_layer(getattr(source, layer), database)
    elif (names := LAYER_TABLES[layer].keys()) <= FOLDER_TABLES.keys():
        folder = inputs.tables(spark, source)
        exported = {name: folder.read(f"mirror_{name}") for name in names}
        db_tables = (
            mirror.read_database_tables(database, names) if database else exported
        )
        comparison = mirror.compare_tables(
            {name: folder.read(name) for name in names}, db_tables
        )
    else:
        raise SchemaError(f"A data folder holds no {layer} layer.")
    _store_violations([comparison.verdicts], violations_path)
    return comparison.differences


def approx_distinct_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct values in every raw column."""
    return profile.estimate_distinct_values(inputs.raw_reports(spark, source))


def check_unique_keys(
    spark: SparkSession, source: Source, violations_path: str | None = None
) -> DataFrame:
    """Check that the ids and codes in the prior star schema are unique."""
    tables = inputs.tables(spark, source)
    duplicates = _store_violations(
        (
            with_labels(
                keys.repeated_values(tables.read(table), column),
                table_name=table,
                column_name=column,
            )
            for table, column in _UNIQUE_COLUMNS
        ),
        violations_path,
    )

    def summarize_column(table: str, column: str) -> DataFrame:
        column_duplicates = duplicates.filter(
            (col("table_name") == table) & (col("column_name") == column)
        )
        summary = keys.summarize_uniqueness(
            tables.read(table), column, column_duplicates
        )
        return with_labels(summary, table_name=table, column_name=column)

    return union_all(summarize_column(*constraint) for constraint in _UNIQUE_COLUMNS)


def check_fk_orphans(
    spark: SparkSession, source: Source, violations_path: str | None = None
) -> DataFrame:
    """Check that every carrier and airport id in the prior facts exists in its dimension."""
    facts = inputs.table(spark, source, "prior_fact")
    dim_tables = inputs.prior_members(spark, source).items()
    orphans = (keys.orphaned_facts(facts, dim_df, dim) for dim, dim_df in dim_tables)
    _store_violations(orphans, violations_path)
    summaries = (
        keys.check_foreign_key(facts, dim_df, dim) for dim, dim_df in dim_tables
    )
    return union_all(summaries)


def check_grain_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the (month, route) keys that still have multiple fact rows after cleaning."""
    return reconciliation.find_grain_conflicts(inputs.raw_reports(spark, source))


def lookup_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return lookup codes with multiple names and names with multiple codes."""
    cleaned_lookups = inputs.lookups(spark, source)
    return union_dimensions(
        "lookup", lambda dim: lookups.find_conflicts(cleaned_lookups[dim], dim)
    )


def lookup_unmatched_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Return report codes that have no name in the lookups, with row and flight totals."""
    reports = inputs.silver_reports(spark, source)
    return lookups.find_unmatched_codes(reports, inputs.lookups(spark, source))


def layer_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile monthly row counts between the bronze layer and the fact table."""
    return reconciliation.reconcile_layers(inputs.raw_reports(spark, source))


def fact_load_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the changes a reload of the reports would make in the prior facts' months."""
    prior_facts = inputs.table(spark, source, "prior_fact")
    old_facts = with_codes(prior_facts, inputs.prior_members(spark, source))
    return reconciliation.diff_loads(old_facts, inputs.facts_to_load(spark, source))
