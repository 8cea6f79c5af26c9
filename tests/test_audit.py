"""Tests for the star schema audit: each kind of corruption must fail only its own rule."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from onblock.operators.star import with_derived_columns
from onblock.quality.audit import AuditError, audit_mirror, audit_star, require_passed
from onblock.quality.mirror import compare_layer
from onblock.quality.queries import check_fk_orphans
from onblock.schemas import AIRPORT, BASE_FACTS_SCHEMA, CARRIER, RAW_TABLE
from onblock.sources.jdbc import embedded_database
from tests.comparison import assert_same_rows, expected
from tests.rows import make_df, report, values

REPORTS = [report(), report(), report(month=None, nas_delay=None)]
FACTS = [
    {**row, "flight_id": flight_id, "carrier_id": 1, "airport_id": 1}
    for flight_id, row in enumerate(REPORTS)
]
CARRIERS = [{"carrier_id": 1, "carrier": "AA"}]


def _run_audit(spark, facts=FACTS, carriers=CARRIERS, **column_overrides) -> DataFrame:
    dimensions = {
        CARRIER: make_df(spark, carriers, CARRIER.schema),
        AIRPORT: make_df(spark, [{"airport_id": 1, "airport": "XXX"}], AIRPORT.schema),
    }
    facts_df = with_derived_columns(make_df(spark, facts, BASE_FACTS_SCHEMA))
    for column, value in column_overrides.items():
        facts_df = facts_df.withColumn(
            column, lit(value).cast(facts_df.schema[column].dataType)
        )
    return audit_star(
        facts_df, dimensions, make_df(spark, [*REPORTS, report(airport=None)])
    )


def _facts_with_older_row(**overrides: object) -> list[dict]:
    """Return FACTS plus one row, by default from a year that REPORTS does not cover."""
    return [*FACTS, {**FACTS[0], "flight_id": 9, "year": 1990, **overrides}]


@pytest.mark.parametrize(
    ("damage", "broken"),
    [
        ({"facts": _facts_with_older_row()}, {}),
        ({"facts": _facts_with_older_row(flight_id=0)}, {"unique_flight_id": 1}),
        ({"facts": _facts_with_older_row(carrier_id=None)}, {"known_carrier_id": 1}),
        ({"facts": _facts_with_older_row(airport_id=7)}, {"known_airport_id": 1}),
        ({"facts": _facts_with_older_row(year=2001)}, {"no_row_extra": 1}),
        ({"facts": FACTS[1:]}, {"no_row_missing": 1}),
        (
            {"carriers": [*CARRIERS, {"carrier_id": 2, "carrier": "AA"}]},
            {"unique_carrier": 1},
        ),
        ({"date": None}, {"derived_columns": 2}),
    ],
)
def test_corruption_fails_only_the_matching_rule(spark, damage, broken):
    failed_df = _run_audit(spark, **damage).filter("NOT passed")
    assert dict(values(failed_df, "rule", "violations")) == broken


def test_audit_error_reports_failed_rule(spark):
    require_passed(_run_audit(spark))
    with pytest.raises(
        AuditError, match="fact_flight_performance breaks no_row_missing in 3 rows"
    ):
        require_passed(_run_audit(spark, facts=[]))


def test_mirror_audit_detects_modified_rows(spark, lakehouse):
    with embedded_database(spark) as database:
        layer = replace(lakehouse.bronze, mirror=database)
        schemas = layer.declared_tables.items()
        layer.publish(
            {table: make_df(spark, REPORTS, schema) for table, schema in schemas}
        )
        require_passed(audit_mirror(layer))
        month = database.quoted("month")
        database.execute(f"UPDATE {RAW_TABLE} SET {month} = 2 WHERE {month} = 1")
        failed_df = audit_mirror(layer).filter("NOT passed")
        assert values(failed_df, "table_name", "rule", "violations") == [
            ("mirror.raw_dataset", "no_row_extra", 2),
            ("mirror.raw_dataset", "no_row_missing", 2),
        ]


def test_compare_layer_reports_differences_without_modifying_tables(spark, lakehouse):
    parquet_df = make_df(spark, [report(nas_ct=None, weather_ct=1), report(month=2)])
    database_df = make_df(
        spark, [report(nas_ct=1, weather_ct=None), report(month=2)]
    ).drop("arr_diverted")
    lakehouse.bronze.publish({RAW_TABLE: parquet_df, "extra": spark.range(0)})
    with embedded_database(spark) as database:
        database.replace(RAW_TABLE, database_df)
        summary_df, diff_df = compare_layer(lakehouse.bronze, database)
    assert values(summary_df, *summary_df.columns) == [
        ("extra", 0, 0, 0, ["database lacks the table"], False),
        (RAW_TABLE, 2, 2, 2, ["database lacks arr_diverted"], False),
    ]
    assert values(diff_df, "nas_ct", "parquet_rows") == [(None, 1), (1, 0)]
    assert lakehouse.bronze.stored_tables() == ["extra", RAW_TABLE]


@pytest.mark.parametrize(
    ("check", "statement"),
    [(check_fk_orphans, "orphaned_facts")],
)
def test_checks_write_expected_violations(
    spark, awkward_dir, tmp_path, check, statement
):
    check(spark, awkward_dir, str(tmp_path))
    violations_df = spark.read.parquet(f"{tmp_path}/violations")
    assert not violations_df.isEmpty()
    assert_same_rows(violations_df, expected(statement, awkward_dir))
