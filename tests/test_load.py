"""Tests for loading CSV files into the star schema: reruns, failures and restarts."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from onblock import inputs
from onblock.analytics import questions
from onblock.operators.star import new_facts
from onblock.plans import catalog, gold, load, reports, silver
from onblock.plans.bronze import QUARANTINE_TABLE
from onblock.quality.schema import require_schema
from onblock.schemas import (
    CARRIER,
    CARRIER_LOOKUP_SCHEMA,
    CLEANED_TABLE,
    DIMENSIONS,
    FACT_TABLE,
    MINUTE_COLUMNS,
    RAW_TABLE,
    SchemaError,
)
from onblock.sources.csv_files import CsvFolder, write_csv
from onblock.sources.folder import DataFolder
from onblock.sources.tables import SwapTable
from tests.comparison import assert_matches, assert_same_rows, expected
from tests.failures import INJECTED_FAILURE_MESSAGE, inject_task_failure, stopped_at
from tests.rows import make_df, report, values, write_data_dir


def _run_refining_stages(
    spark, lakehouse, data_dir: Path, raw_rows: list[dict]
) -> None:
    bronze = DataFolder(spark, write_data_dir(data_dir, {RAW_TABLE: raw_rows}))
    load.run_stages(load.build_transform_stages(bronze, lakehouse), lakehouse)


def test_recreating_catalog_preserves_tables_and_rows(spark, lakehouse):
    catalog.create_layers(lakehouse)
    columns_df = catalog.list_columns(lakehouse)
    lookup_table = lakehouse.bronze.qualified_name("carrier_lookup")
    spark.sql(f"INSERT INTO {lookup_table} VALUES ('AA', 'Alpha')")
    catalog.create_layers(lakehouse)
    assert values(spark.table(lookup_table), "carrier") == ["AA"]
    assert_same_rows(catalog.list_columns(lakehouse), columns_df)


def test_schema_mismatch_raises_schema_error():
    with pytest.raises(
        SchemaError, match="carrier_name is absent.*carrier_id is bigint"
    ):
        require_schema(
            "lookup", StructType(CARRIER.schema.fields[:2]), CARRIER_LOOKUP_SCHEMA
        )


def test_load_is_idempotent(spark, lakehouse, small_dir):
    csv_folder = inputs.export_as_csv(spark, small_dir)
    for _ in range(2):
        load.load_layers(csv_folder, lakehouse)
    assert_same_rows(
        catalog.compute_control_totals(lakehouse),
        expected("layers_full_run", small_dir),
    )
    assert_same_rows(
        catalog.list_columns(lakehouse), expected("create_layer_catalog", small_dir)
    )


def test_load_fails_before_writing_when_minute_column_is_missing(
    spark, lakehouse, small_dir
):
    csv_folder = inputs.export_as_csv(
        spark, small_dir, [dim.lookup for dim in DIMENSIONS]
    )
    incomplete_df = inputs.raw_reports(spark, small_dir).drop("nas_delay")
    write_csv(incomplete_df, f"{csv_folder.path}/raw_dataset.csv")
    with pytest.raises(SchemaError, match="nas_delay"):
        load.load_layers(csv_folder, lakehouse)
    assert not list(Path(lakehouse.gold.location).parent.rglob("*.parquet"))


def test_clean_returns_valid_row_count(spark, lakehouse, small_dir):
    valid_count = silver.clean(DataFolder(spark, small_dir), lakehouse.silver)
    for _ in range(2):
        silver.quarantine_rejects(DataFolder(spark, small_dir), lakehouse.silver)
    rejected_count = lakehouse.silver.read(silver.REJECTS_TABLE).count()
    assert valid_count + rejected_count == inputs.raw_reports(spark, small_dir).count()


def test_run_resumes_from_failed_fact_stage(spark, lakehouse, small_dir, tmp_path):
    _run_refining_stages(spark, lakehouse, tmp_path, [report(carrier="ZZ")])
    stages = load.build_transform_stages(DataFolder(spark, small_dir), lakehouse)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(
            gold, "new_facts", lambda *args: inject_task_failure(new_facts(*args))
        )
        load.run_stages(stages, lakehouse, run_id="nightly")

    assert values(gold.read_facts(lakehouse.gold), "carrier", "airport") == [
        ("ZZ", "XXX")
    ]
    expected_members = {
        dimension: dim_df.filter(f"{dimension.code} NOT IN ('ZZ', 'XXX')").toArrow()
        for dimension, dim_df in gold.read_dimensions(lakehouse.gold).items()
    }
    assert load.run_stages(stages, lakehouse, run_id="nightly") == ["facts"]
    assert load.run_stages(stages, lakehouse, run_id="nightly") == []
    assert load.run_stages(stages, lakehouse, run_id="next") == list(stages)
    assert_matches(
        gold.read_facts(lakehouse.gold), "gold_star_build_without_ids", small_dir
    )
    for dimension, dim_df in gold.read_dimensions(lakehouse.gold).items():
        assert_same_rows(dim_df, expected_members[dimension])


def test_rebuild_preserves_surrogate_keys_and_updates_names(spark, lakehouse, tmp_path):
    _run_refining_stages(
        spark, lakehouse, tmp_path, [report(carrier="MM", carrier_name="old")]
    )
    _run_refining_stages(
        spark, lakehouse, tmp_path, [report(carrier="MM", carrier_name="new"), report()]
    )
    members = values(lakehouse.gold.read(CARRIER.table), *CARRIER.schema.names)
    assert members == [(1, "MM", "NEW"), (2, "AA", "ALPHA AIR")]


def test_read_finds_table_missing_from_catalog(spark, lakehouse, tmp_path):
    _run_refining_stages(
        spark, lakehouse, tmp_path, [report(year=2001), report(year=None)]
    )
    unregistered_gold = replace(
        lakehouse.gold, database=f"{lakehouse.gold.database}_new"
    )
    assert_same_rows(
        unregistered_gold.read(FACT_TABLE), lakehouse.gold.read(FACT_TABLE)
    )


def test_catalog_is_recovered_from_one_directory_per_table(spark, lakehouse, tmp_path):
    _run_refining_stages(
        spark, lakehouse, tmp_path, [report(), report(carrier="OLD", year=1999)]
    )
    _run_refining_stages(
        spark, lakehouse, tmp_path, [report(year=None, carrier_name=None, airport=None)]
    )
    silver.quarantine_rejects(DataFolder(spark, str(tmp_path)), lakehouse.silver)
    root = Path(lakehouse.gold.location).parent
    mtimes_before = {file: file.stat().st_mtime_ns for file in root.rglob("*")}
    new_lakehouse = lakehouse._make(
        replace(layer, database=f"{layer.database}_new") for layer in lakehouse
    )
    assert catalog.recover_catalog(new_lakehouse) == catalog.recover_catalog(
        new_lakehouse
    )
    assert {file: file.stat().st_mtime_ns for file in root.rglob("*")} == mtimes_before
    assert silver.REJECTS_TABLE in new_lakehouse.silver.stored_tables()
    for layer in new_lakehouse:
        for table in layer.stored_tables():
            parquet_df = spark.read.parquet(layer.folder(table))
            assert_same_rows(
                spark.table(layer.qualified_name(table))[parquet_df.columns], parquet_df
            )
    assert values(
        new_lakehouse.gold.read(CARRIER.table), "carrier", "carrier_name"
    ) == [("AA", None)]


def _make_input_folder(
    spark, input_dir: Path, files: dict[str, list[str]], **options
) -> CsvFolder:
    """Write empty lookups and report CSVs, adding a fixed route and zero minutes to each record."""
    (input_dir / "carrier_lookup.csv").write_text("carrier,carrier_name\n")
    (input_dir / "airport_lookup.csv").write_text("name,iata_code,airport\n")
    (input_dir / "raw_dataset.csv").mkdir()
    for file_name, (header, *records) in files.items():
        lines = [",".join([header, "carrier", "airport", *MINUTE_COLUMNS])]
        lines += [f"{record},AA,XXX,0,0,0,0,0,0" for record in records]
        (input_dir / "raw_dataset.csv" / file_name).write_text("\n".join(lines))
    return CsvFolder(spark, str(input_dir), **options)


def test_fractional_counts_are_preserved_in_gold_and_never_truncated_on_append(
    spark, lakehouse, tmp_path
):
    files = {"1.csv": ["arr_flights,nas_ct,weather_ct", "9,0.25,0.75", "9,0.5,0.5"]}
    csv_folder = _make_input_folder(spark, tmp_path, files, fractional_counts=True)
    catalog.create_layers(lakehouse)
    with pytest.raises(SchemaError, match="no room for fractions"):
        lakehouse.bronze.append(RAW_TABLE, csv_folder.read(RAW_TABLE))
    load.load_layers(csv_folder, lakehouse)
    facts_df = lakehouse.gold.read(FACT_TABLE)
    assert values(facts_df, "nas_ct", "weather_ct") == [(0.25, 0.75), (0.5, 0.5)]


def test_as_delivered_load_has_no_silent_data_loss(spark, lakehouse, tmp_path):
    # The malformed records are synthetic.
    files = {
        "a[1].csv": [
            "arr_flights,nas_ct,Date",
            "10.7,0.50,007",
            "10.7,0.5,7",
            "3,n/a,",
            "1,x,y,z",
        ],
        "b.csv": [
            "date,nas_ct,arr_flights,a.b",
            "007,00.5,10.70,",
            "1,3000000000,3000000000,5",
        ],
    }
    load.load_layers(
        _make_input_folder(spark, tmp_path, files, as_delivered=True), lakehouse
    )
    bronze_layer, silver_layer, gold_layer = lakehouse
    dtypes = dict(bronze_layer.read(RAW_TABLE).dtypes)
    assert [dtypes[name] for name in ("arr_flights", "nas_ct", "a.b")] == [
        "double",
        "string",
        "int",
    ]
    assert values(
        bronze_layer.read(QUARANTINE_TABLE), "file_name", "line_no", "reason"
    ) == [("a[1].csv", 5, "wrong_field_count")]
    assert values(silver_layer.read(CLEANED_TABLE), "delivered_date") == [
        None,
        "007",
        "7",
    ]
    losses_df = silver_layer.read(silver.LOSSES_TABLE).filter(
        "cut_values + nulled_values > 0"
    )
    assert values(losses_df, *losses_df.columns) == [
        ("arr_flights", 2, 1),
        ("nas_ct", 0, 1),
    ]
    assert (
        values(gold_layer.read(FACT_TABLE), "arr_flights", "nas_ct")
        == [(3, None)] + [(10, 0.5)] * 2
    )


def test_catalog_never_points_to_partially_written_directory(spark, lakehouse):
    bronze = replace(
        lakehouse.bronze, location=f"{lakehouse.bronze.location}/it's a folder"
    )
    bronze.publish({RAW_TABLE: make_df(spark, [report(month=1)])})
    with stopped_at(SwapTable, "switch", after=True):
        bronze.publish({RAW_TABLE: make_df(spark, [report(month=2)])})
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        bronze.publish(
            {
                RAW_TABLE: inject_task_failure(
                    make_df(spark, [report()] * 20).repartition(2)
                )
            }
        )
    assert values(bronze.read(RAW_TABLE), "month") == [2]


def test_build_interrupted_before_catalog_update_can_be_retried(
    spark, lakehouse, tmp_path
):
    _run_refining_stages(spark, lakehouse, tmp_path, [report(carrier="MM")])
    raw_tables = {RAW_TABLE: [report(carrier="MM"), report()]}
    silver.clean(
        DataFolder(spark, write_data_dir(tmp_path, raw_tables)), lakehouse.silver
    )
    with stopped_at(SwapTable, "switch", after=True):
        gold.build_star(lakehouse.silver, lakehouse.gold)
    gold.build_star(lakehouse.silver, lakehouse.gold)
    facts_df = gold.read_facts(lakehouse.gold)
    assert values(facts_df, "carrier_id", "carrier") == [(1, "MM"), (2, "AA")]


def test_sql_and_dataframe_queries_match_on_stored_star_schema(spark, awkward_dir):
    gold_layer = inputs.build_gold_layer(spark, awkward_dir)
    custom_queries = {
        "members": "SELECT COUNT(*) FROM dim_carrier WHERE carrier = :code"
    }
    parameters = {"carrier": " bb", "first_year": 2004, "code": "AA"}
    results = reports.run_report_queries(
        gold_layer, reports.REPORT_QUERIES | custom_queries, parameters
    )
    facts_df = gold.read_facts(gold_layer)
    assert results["members"].first()[0] == 1
    assert not results["monthly_for_carrier"].isEmpty()
    assert_same_rows(
        results["monthly_for_carrier"], questions.carrier_by_month(facts_df, "Bb ")
    )
    assert_same_rows(
        results["yearly_delay_trend_null_safe"],
        questions.yearly_trend(facts_df, 2004, keep_known_causes=True),
    )


def test_sql_script_splits_only_on_semicolons_outside_quotes_and_comments():
    script = r"""
        -- The carriers' figures; all years
        use GOLD;
        SELECT 'a;\'--', "b;" /* it's; */AS `c;`;;
        SELECT /*+ REBALANCE */ 2 -- done;
    """
    assert reports.parse_sql_script(script, "own") == {
        "own_1": r"""SELECT 'a;\'--', "b;"  AS `c;`""",
        "own_2": "SELECT /*+ REBALANCE */ 2",
    }
    assert reports.parse_sql_script("SELECT 1;", "own") == {"own": "SELECT 1"}
