"""Tests for cleaning, derived columns and name resolution, using small, easily verified inputs."""

from datetime import date

import pytest
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructType

from onblock.operators import cleaning
from onblock.operators.names import resolve_code_names, with_standard_names
from onblock.schemas import (
    AIRPORT_LOOKUP_SCHEMA,
    CARRIER,
    CARRIER_LOOKUP_SCHEMA,
    MEASURES,
    MINUTE_COLUMNS,
    MONTH_KEY,
    RAW_TABLE,
    REPORT_COLUMNS,
    TEXT_COLUMNS,
    make_fields,
)
from onblock.sources.folder import DataFolder
from onblock.sources.scratch import local_rows
from tests.comparison import assert_same_rows
from tests.rows import make_df, report, values


@pytest.mark.parametrize("minute_type", [IntegerType(), DoubleType()])
def test_delay_fields(spark, minute_type):
    minutes = [
        (None, None, None, None, None, None),
        (-3, -1, 0, 0, 0, 0),
        (10, 5, 0, None, 0, 0),
        (15, 1, 2, 3, 4, 5),
        (20, None, 10, 5, None, 2),
    ]
    df = local_rows(
        spark, minutes, StructType(make_fields(minute_type, *MINUTE_COLUMNS))
    )
    assert values(
        cleaning.with_delay_fields(df), "arr_delay", "on_time_flag", "total_delay"
    ) == [
        (None, 0, 0),
        (-3, 1, -1),
        (10, 1, 5),
        (15, 0, 15),
        (20, 0, 17),
    ]


def test_deduplicates_before_normalizing_text_unless_strict(spark):
    raw_df = make_df(
        spark, [report(), report(), report(carrier=" aa"), report(airport="xxx ")]
    )
    assert values(cleaning.clean_reports(raw_df), "carrier", "airport") == [
        ("AA", "XXX"),
        ("AA", "XXX"),
        ("AA", "xxx "),
    ]
    assert values(cleaning.clean_reports_strictly(raw_df), "carrier", "airport") == [
        ("AA", "XXX")
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_keeps_invalid_year_or_month_with_null_date(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    rows = [report(month=month) for month in (None, 0, 12, 13, 123)]
    raw_df = make_df(spark, [*rows, report(year=98)])
    assert values(cleaning.clean_reports(raw_df), "date") == [None] * 5 + [
        date(2001, 12, 1)
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_casts_numeric_strings(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    rows = [
        {"arr_flights": flights, "arr_delay": "1.5"}
        for flights in ("7", "89.00", "n/a", "")
    ]
    raw_df = make_df(
        spark, rows, StructType(make_fields(StringType(), *REPORT_COLUMNS))
    )
    assert values(cleaning.clean_reports(raw_df), "arr_flights", "arr_delay") == [
        (7, 1.5),
        (89, 1.5),
    ]


def test_truncates_flight_counts_after_deduplication(spark):
    rows = [
        {"arr_flights": flights, "arr_delay": 1.0, "nas_ct": 0.5}
        for flights in (10.2, 10.7)
    ]
    schema = StructType(
        make_fields(StringType(), *TEXT_COLUMNS)
        + make_fields(DoubleType(), *MONTH_KEY, *MEASURES)
    )
    cleaned_df = cleaning.clean_reports(make_df(spark, rows * 2, schema))
    assert values(cleaned_df, "arr_flights", "nas_ct") == [(10, 0.5), (10, 0.5)]


def test_standardize_text_detects_string_columns_from_schema(spark):
    schema = StructType(
        make_fields(StringType(), "a.b", "c`d", "blank")
        + make_fields(IntegerType(), "n")
    )
    df = local_rows(spark, [(" straße\t ", "é  i", "  ", 3)], schema)
    assert tuple(cleaning.standardize_text(df).first()) == ("STRASSE\t", "É  I", "", 3)


def test_extra_copies_of_invalid_row_are_rejected_as_duplicates(spark):
    raw_df = make_df(
        spark,
        [report(arr_flights=-1, arr_delay=None)] * 3 + [report(arr_flights=0)] * 2,
    )
    assert values(cleaning.rejected_reports(raw_df), "arr_flights", "reason") == [
        (-1, "duplicate"),
        (-1, "duplicate"),
        (-1, "negative_flights"),
        (0, "duplicate"),
    ]


def test_strict_cleaning_is_idempotent(spark, awkward_dir):
    cleaned_df = cleaning.clean_reports_strictly(
        DataFolder(spark, awkward_dir).read(RAW_TABLE)
    )
    assert_same_rows(cleaning.clean_reports_strictly(cleaned_df), cleaned_df)


def test_duplicate_lookup_keys_do_not_cause_join_fanout(spark):
    carriers = local_rows(
        spark, [("AA", "ZED"), ("AA", "ABLE"), ("AA", None)], CARRIER_LOOKUP_SCHEMA
    )
    airports = local_rows(
        spark, [("ZZ", None, "XXX"), ("YY", "STRIP", None)], AIRPORT_LOOKUP_SCHEMA
    )
    reports = make_df(spark, [report(), report(carrier=None, airport=None)])
    enriched_df = with_standard_names(reports, carriers, airports)
    assert values(enriched_df, "carrier_name", "airport_name", "iso_country") == [
        ("ABLE", "Ex Field", "ZZ"),
        ("Alpha Air", "Ex Field", None),
    ]


def test_renamed_carrier_without_lookup_entry_resolves_to_one_row(spark):
    reports = make_df(
        spark, [report(carrier_name=name) for name in ("OLD", "NEW", None)]
    )
    resolved_df = resolve_code_names(
        reports, make_df(spark, [], CARRIER_LOOKUP_SCHEMA), CARRIER
    )
    assert values(resolved_df, "carrier", "carrier_name") == [("AA", "NEW")]
