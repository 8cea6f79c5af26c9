"""Predefined queries that run a batch job on a source and return its output.

Each run writes to its own directory under `spark.checkpoint.dir`.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, length, when

from onblock import inputs
from onblock.functions.measures import sum_aggregates, total
from onblock.functions.months import to_utc_date
from onblock.inputs import Source
from onblock.operators.numbering import get_max_id
from onblock.operators.reshape import union_dimensions
from onblock.operators.star import with_codes
from onblock.plans import (
    bronze,
    catalog,
    corrections,
    gold,
    load,
    maintenance,
    reports,
    silver,
)
from onblock.plans.layer_corrections import apply_corrections
from onblock.quality.audit import audit_star
from onblock.quality.schema import require_schema
from onblock.schemas import (
    BASE_FACTS_SCHEMA,
    CLEANED_TABLE,
    FACT_TABLE,
    FEED_SCHEMA,
    FRACTIONAL_REPORTS_SCHEMA,
    MEASURES,
    MONTH_KEY,
    RAW_TABLE,
    REPORT_COLUMNS,
    REPORT_KEY,
    ROUTE_KEY,
    Dimension,
)
from onblock.sources.folder import DataFolder
from onblock.sources.jdbc import session_database
from onblock.sources.layers import Lakehouse, Layer, create_scratch_lakehouse
from onblock.sources.scratch import materialize, new_scratch_folder
from onblock.sources.tables import SwapTable


def _load_prior_star(
    spark: SparkSession, source: Source, with_facts: bool = True
) -> Layer:
    """Create a scratch gold layer initialized from the source's prior tables."""
    star = create_scratch_lakehouse(spark).gold
    facts = inputs.table(spark, source, "prior_fact") if with_facts else None
    maintenance.import_star(star, inputs.prior_members(spark, source), facts)
    return star


def _control_totals() -> list[Column]:
    return [
        total("arr_flights").alias("total_flights"),
        total("arr_delay").alias("delay_minutes"),
    ]


def create_layer_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the input schemas, create the nine layer tables and return their columns."""
    lakehouse = create_scratch_lakehouse(spark)
    if not isinstance(source, Lakehouse):
        for table, expected_schema in lakehouse.bronze.declared_tables.items():
            require_schema(
                table, DataFolder(spark, source).stored_schema(table), expected_schema
            )
    catalog.create_layers(lakehouse)
    return catalog.list_columns(lakehouse)


def bronze_ingest(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest the reports and lookups from CSV and return the bronze reports."""
    layer = create_scratch_lakehouse(spark).bronze
    bronze.ingest(inputs.export_as_csv(spark, source), layer)
    return layer.read(RAW_TABLE)


def landing_ingest(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the delivered files and return the typed records, quarantining malformed ones."""
    layer = create_scratch_lakehouse(spark).bronze
    bronze.ingest_lines(inputs.delivered_files(spark, source), layer)
    return layer.read(bronze.LANDED_TABLE)


def silver_clean(spark: SparkSession, source: Source) -> DataFrame:
    """Clean the source tables and return the silver reports."""
    layer = create_scratch_lakehouse(spark).silver
    silver.clean(inputs.tables(spark, source), layer)
    return layer.read(CLEANED_TABLE)


def silver_rejects(spark: SparkSession, source: Source) -> DataFrame:
    """Quarantine the raw rows dropped by cleaning and return them with their rejection reasons."""
    layer = create_scratch_lakehouse(spark).silver
    silver.quarantine_rejects(inputs.tables(spark, source), layer)
    return layer.read(silver.REJECTS_TABLE)


def gold_star_build(spark: SparkSession, source: Source) -> DataFrame:
    """Build the star schema and return the fact table joined to its dimensions."""
    facts = gold.read_facts(inputs.build_gold_layer(spark, source))
    id_columns = ["flight_id", "carrier_id", "airport_id"]
    return facts.select(
        *id_columns, *REPORT_COLUMNS, "on_time_flag", "total_delay", "date"
    )


def gold_report_suite(spark: SparkSession, source: Source) -> DataFrame:
    """Run the nine punctuality SQL queries on the star schema and return long-format results."""
    star = inputs.star(spark, source)
    return reports.unpivot_results(
        reports.run_report_queries(star, reports.REPORT_QUERIES)
    )


def layers_full_run(spark: SparkSession, source: Source) -> DataFrame:
    """Run a full load from CSV and return control totals for all nine tables."""
    lakehouse = create_scratch_lakehouse(spark)
    load.load_layers(inputs.export_as_csv(spark, source), lakehouse)
    return catalog.compute_control_totals(lakehouse)


def layers_restart(spark: SparkSession, source: Source) -> DataFrame:
    """Stop a load midway, resume it, rerun it and return gold totals by carrier and year."""
    lakehouse = create_scratch_lakehouse(spark)
    stages = load.build_transform_stages(inputs.tables(spark, source), lakehouse)
    load.run_stages(stages, lakehouse, run_id="first", stop_after="dimensions")
    load.run_stages(stages, lakehouse, run_id="first")
    load.run_stages(stages, lakehouse, run_id="second")
    by_carrier_year = gold.read_facts(lakehouse.gold).groupBy("carrier", "year")
    return by_carrier_year.agg(
        count("*").alias("fact_rows"),
        count_distinct("flight_id").alias("flight_ids"),
        count_distinct("airport").alias("airports"),
        F.sum("arr_flights").alias("total_flights"),
        *sum_aggregates("total_delay"),
    )


def layers_as_delivered(spark: SparkSession, source: Source) -> DataFrame:
    """Load the delivered files, preserving all columns, values and decimals, and return the facts."""
    lakehouse = create_scratch_lakehouse(spark)
    files = inputs.delivered_files(spark, source)
    bronze.ingest_as_delivered(files, inputs.tables(spark, source), lakehouse.bronze)
    load.run_stages(load.build_transform_stages(lakehouse.bronze, lakehouse), lakehouse)
    return (
        gold.read_facts(lakehouse.gold)
        .to(FRACTIONAL_REPORTS_SCHEMA)
        .select(*REPORT_KEY, *MEASURES)
    )


def layers_apply_corrections(
    spark: SparkSession, source: Source, cutoff_date: str = "2006-08-01"
) -> DataFrame:
    """Load the layers, apply the feed in two batches split at `cutoff_date` and return the facts."""
    lakehouse = create_scratch_lakehouse(spark)
    tables = inputs.tables(spark, source)
    lakehouse.bronze.publish(
        {name: tables.read(name) for name in lakehouse.bronze.declared_tables}
    )
    load.run_stages(load.build_transform_stages(lakehouse.bronze, lakehouse), lakehouse)
    before_cutoff = to_utc_date("received_at") < date.fromisoformat(cutoff_date)
    for batch_filter in (before_cutoff, ~before_cutoff):
        apply_corrections(tables.read("report_feed").filter(batch_filter), lakehouse)
    facts = gold.read_facts(lakehouse.gold)
    return facts.select(
        "flight_id", *REPORT_KEY, *MEASURES, "on_time_flag", "total_delay"
    )


def database_overwrite_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Write the cleaned reports to a database twice, then read them back as monthly totals."""
    cleaned = inputs.silver_reports(spark, source)
    table = spark.conf.get("spark.onblock.jdbc.table", CLEANED_TABLE)
    with session_database(spark) as database:
        layer = replace(create_scratch_lakehouse(spark).silver, mirror=database)
        for _ in range(2):
            layer.publish({table: cleaned})
        totals = (
            database.read(table)
            .groupBy(*MONTH_KEY)
            .agg(
                count("*").alias("row_count"),
                count_distinct("airport").alias("airports"),
                total(length("airport_name")).alias("name_chars"),
                *_control_totals(),
            )
        )
        return materialize(totals)


def dim_incremental_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Append newly reported codes to the prior dimensions and return all members."""
    prior_members = inputs.prior_members(spark, source)
    star = _load_prior_star(spark, source, with_facts=False)
    cleaned = inputs.silver_names(spark, source)
    maintenance.add_members(star, cleaned, inputs.lookups(spark, source))

    def flag_new_members(dimension: Dimension) -> DataFrame:
        is_new = col("member_id") > get_max_id(prior_members[dimension], dimension.id)
        dim_df = star.read(dimension.table).toDF("member_id", "code", "name")
        return dim_df.withColumn("is_new", is_new)

    return union_dimensions("dimension", flag_new_members)


def dim_name_refresh(spark: SparkSession, source: Source) -> DataFrame:
    """Refresh the prior dimensions from the lookups and return each member's old and new name."""
    prior_members = inputs.prior_members(spark, source)
    star = _load_prior_star(spark, source, with_facts=False)
    maintenance.refresh_names(star, inputs.lookups(spark, source))

    def compare_names(dimension: Dimension) -> DataFrame:
        before = prior_members[dimension].toDF("member_id", "code", "old_name")
        after = (
            star.read(dimension.table).drop(dimension.code).toDF("member_id", "name")
        )
        changed = ~col("name").eqNullSafe(col("old_name"))
        return before.join(after, "member_id").withColumn("changed", changed)

    return union_dimensions("dimension", compare_names)


def fact_incremental_append(spark: SparkSession, source: Source) -> DataFrame:
    """Append missing reports to the prior fact table and return all facts."""
    star = _load_prior_star(spark, source)
    cleaned = materialize(inputs.silver_reports(spark, source))
    prior_max_id = maintenance.append_facts(
        star, cleaned, inputs.lookups(spark, source)
    )
    stored_id = when(col("flight_id") <= prior_max_id, col("flight_id")).alias(
        "stored_id"
    )
    facts = with_codes(star.read(FACT_TABLE), gold.read_dimensions(star), "left")
    return facts.select("flight_id", stored_id, *REPORT_KEY, "arr_flights", "arr_delay")


def gold_star_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit the prior star schema as stored and reconcile it against the silver reports."""
    facts = inputs.prior_facts(spark, source)
    members = inputs.prior_members(spark, source)
    return audit_star(facts, members, inputs.silver_reports(spark, source))


def fact_year_reload(spark: SparkSession, source: Source) -> DataFrame:
    """Reload every reported year in the prior fact table and return monthly totals."""
    star = _load_prior_star(spark, source)
    cleaned = materialize(inputs.silver_reports(spark, source))
    prior_max_id = maintenance.reload_years(
        star, cleaned, inputs.lookups(spark, source)
    )
    reloaded = (F.max("flight_id") > prior_max_id).alias("reloaded")
    by_month = star.read(FACT_TABLE).groupBy(*MONTH_KEY)
    return by_month.agg(reloaded, count("*").alias("fact_rows"), *_control_totals())


def fact_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Return the prior facts without orphans or duplicates, with original row counts in `copies`."""
    star = _load_prior_star(spark, source)
    repaired = maintenance.repair_facts(star, f"{star.location}/orphaned_facts")
    return repaired.select(*BASE_FACTS_SCHEMA.names, "copies")


def report_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the raw reports and return the result."""
    output_dir = new_scratch_folder(spark, "upsert")
    target = corrections.store_reports(
        inputs.raw_reports(spark, source), f"{output_dir}/reports"
    )
    feed = inputs.table(spark, source, "report_feed")
    corrections.merge_feed(
        target, feed, SwapTable(spark, f"{output_dir}/quarantine", FEED_SCHEMA)
    )
    return target.read()


def monthly_summary_refresh(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute the months affected by the feed and return the carrier-by-month summary."""
    raw = inputs.raw_reports(spark, source)
    summary = corrections.store_summary(raw, new_scratch_folder(spark, "summary"))
    corrections.refresh_summary(
        summary, raw, inputs.table(spark, source, "report_feed")
    )
    return summary.read()
