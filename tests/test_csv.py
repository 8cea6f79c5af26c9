"""Tests for CSV I/O and raw line ingestion. The malformed input is synthetic test data."""

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, spark_partition_id, transform, when

from onblock.functions.fields import is_fully_parsed, split_fields, unquoted
from onblock.operators.field_types import infer_types
from onblock.operators.landing import DeliveredFiles
from onblock.plans.bronze import LANDED_TABLE, QUARANTINE_TABLE, ingest_lines
from onblock.schemas import (
    CARRIER_LOOKUP_SCHEMA,
    LANDING_LINES_SCHEMA,
    MINUTE_COLUMNS,
    REPORTS_SCHEMA,
    SchemaError,
)
from onblock.sources.csv_files import infer_csv, read_csv, write_csv
from onblock.sources.scratch import local_rows
from tests.comparison import assert_same_rows
from tests.rows import make_file_lines, make_df, values

EDGE_CASE_TEXT = st.none() | st.text("a ,\"\\\n\r\t#'é\0\U0001f6eb", max_size=8)


@pytest.mark.parametrize("multi_line", [True, False])
@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=100, max_size=200))
def test_csv_round_trip_preserves_text(spark, tmp_path_factory, multi_line, rows):
    if not multi_line:
        rows = [[text and "".join(text.splitlines()) for text in row] for row in rows]
    path = str(tmp_path_factory.mktemp("csv") / "export")
    write_csv(local_rows(spark, rows, CARRIER_LOOKUP_SCHEMA), path)
    expected_rows = [[text or None for text in row] for row in rows]
    assert_same_rows(
        read_csv(spark, path, CARRIER_LOOKUP_SCHEMA, multi_line=multi_line),
        local_rows(spark, expected_rows, CARRIER_LOOKUP_SCHEMA),
    )


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_matches_columns_by_name_and_keeps_extra_columns(
    spark, tmp_path, multi_line, line_end
):
    lines = [
        "\ufeffARR_DELAY,Note, arr_flights ,carrier",
        "1.5,x,89.00, aa",
        ",007,7,",
        "",
    ]
    csv_file = tmp_path / "reports.csv"
    csv_file.write_bytes(line_end.join(lines).encode())
    df = read_csv(spark, str(csv_file), REPORTS_SCHEMA, multi_line=multi_line)
    assert df.drop("note").schema == REPORTS_SCHEMA
    assert values(df, "arr_flights", "arr_delay", "carrier", "year", "note") == [
        (7, None, None, None, "007"),
        (89, 1.5, " aa", None, "x"),
    ]


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize(
    "record", ["0.4,A", "3000000000,A", "n/a,A", "1,Dallas, TX", "1234"]
)
def test_malformed_record_or_lossy_cast_raises(spark, tmp_path, record, multi_line):
    (tmp_path / "reports.csv").write_text(f"nas_ct,airport_name\n{record}\n")
    with pytest.raises(Exception, match="nas_ct is no int|MALFORMED"):
        read_csv(spark, str(tmp_path), REPORTS_SCHEMA, multi_line=multi_line).select(
            "nas_ct"
        ).collect()


def test_single_line_mode_splits_large_file_and_rejects_multiline_fields(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    csv_file = tmp_path / "carriers.csv"
    text = "carrier,carrier_name\n" + 'AA,"Alpha, Inc."\n' * 500
    csv_file.write_text(text)
    df = read_csv(spark, str(csv_file), CARRIER_LOOKUP_SCHEMA).withColumn(
        "task", spark_partition_id()
    )
    partition_ids, names = zip(*values(df, "task", "carrier_name"))
    assert len(set(partition_ids)) > 5 and names == ("Alpha, Inc.",) * 500
    csv_file.write_text(text + 'BB,"two\nlines, too"\n')
    with pytest.raises(Exception, match="set multi_line"):
        read_csv(spark, str(csv_file), CARRIER_LOOKUP_SCHEMA).collect()


def test_infers_types_without_schema(spark, tmp_path):
    (tmp_path / "any.csv").write_text("a,b,c\n1,2.5,x\n")
    assert dict(infer_csv(spark, str(tmp_path)).dtypes) == dict(
        a="int", b="double", c="string"
    )


def test_schema_error_reports_missing_required_column(spark, tmp_path):
    (tmp_path / "reports.csv").write_text(",".join(MINUTE_COLUMNS[:-1]) + "\n")
    with pytest.raises(SchemaError, match="late_aircraft_delay"):
        read_csv(spark, str(tmp_path), REPORTS_SCHEMA, required=MINUTE_COLUMNS)


def test_header_mismatch_between_files_raises(spark, tmp_path):
    (tmp_path / "1.csv").write_text("carrier,carrier_name\nAA,Alpha\n")
    (tmp_path / "2.csv").write_text("carrier_name,carrier\nBeta,BB\n")
    with pytest.raises(Py4JJavaError, match="header"):
        read_csv(spark, str(tmp_path), CARRIER_LOOKUP_SCHEMA).collect()


def _reference_split(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += "" if char == '"' else char
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "bare"
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_parser(spark):
    texts = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('a",', repeat=length)
    ]
    texts.append('"' + 'long"" ' * 50_000 + '",' + "," * 20_000)
    line = col("line_text")
    fields = split_fields(line)
    parsed_fields = when(is_fully_parsed(fields, line), transform(fields, unquoted))
    parsed_df = make_df(
        spark, make_file_lines("all", texts), LANDING_LINES_SCHEMA
    ).select(line, parsed_fields)
    assert dict(parsed_df.collect()) == {text: _reference_split(text) for text in texts}


def _make_delivered_files(spark, lines: list[dict]) -> DeliveredFiles:
    return DeliveredFiles.from_lines(make_df(spark, lines, LANDING_LINES_SCHEMA))


def test_quarantines_malformed_records_with_reason(spark, lakehouse):
    header = ",".join(["carrier", "arr_flights", *MINUTE_COLUMNS])
    records = ['" a,""b",007,1.50,,,,,', "", '"cut,1,,,,,,', "AA,1"]
    records += ["AA,1.0,,,,,,", "AA,1,1e3,,,,,"]
    lines = make_file_lines("good", [header, *records]) + make_file_lines(
        "bad", ["carrier", "AA"]
    )
    for _ in range(2):
        ingest_lines(_make_delivered_files(spark, lines), lakehouse.bronze)
    accepted_df, rejected_df = map(
        lakehouse.bronze.read, (LANDED_TABLE, QUARANTINE_TABLE)
    )
    assert values(accepted_df, "carrier", "arr_flights", "arr_delay") == [
        (' a,"b', 7, 1.5)
    ]
    assert values(rejected_df, "file_name", "line_no", "line_text", "reason") == [
        ("bad", 2, "AA", "header_lacks_required_column"),
        ("good", 4, records[2], "broken_quoting"),
        ("good", 5, records[3], "wrong_field_count"),
        ("good", 6, records[4], "bad_number:arr_flights"),
        ("good", 7, records[5], "bad_number:arr_delay"),
    ]


def test_type_inference_widens_to_fit_all_values(spark):
    lines = ["a,b,c,d,e,f", "1,1,1,1,1,", f"{-(2**31)},{2**31},{2**63},0.5, 1,", "x,x"]
    inferred_df = infer_types(
        _make_delivered_files(spark, make_file_lines("file", lines))
    )
    dtypes = [dtype for _, dtype in values(inferred_df, "position", "inferred_type")]
    assert dtypes == ["int", "bigint", "double", "double", "string", "string"]
