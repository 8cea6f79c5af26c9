"""Tests for the CLI and its settings file."""

import json
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from onblock import inputs
from onblock.cli import main
from onblock.schemas import FACT_TABLE, FEED_SCHEMA, LAYER_TABLES, RAW_TABLE
from onblock.settings import Settings, SettingsError
from onblock.sources.jdbc import embedded_database
from tests.comparison import assert_same_rows, expected
from tests.rows import make_delivery, make_df, report, values, write_data_dir

EXAMPLE_SETTINGS = Path(__file__).parent.parent / "settings.example.toml"


def _write_settings(base_dir: Path, sections: dict[str, dict]) -> str:
    """Write `sections` to a settings file and return its path. Layers default to `base_dir`."""
    for layer in ("bronze", "silver", "gold"):
        defaults = {
            "location": str(base_dir / layer),
            "database": f"db_{uuid.uuid4().hex}",
        }
        sections = {**sections, layer: defaults | sections.get(layer, {})}
    lines = [
        f"{name}.{key} = {json.dumps(value)}"
        for name, section in sections.items()
        for key, value in section.items()
    ]
    (base_dir / "settings.toml").write_text("\n".join(lines))
    return str(base_dir / "settings.toml")


@pytest.fixture(scope="module")
def run(spark, small_dir, tmp_path_factory):
    """Yield a function that runs a command on preloaded layers and optionally reads a result."""
    with embedded_database(spark) as warehouse:
        sections = {
            "input": {
                "path": inputs.export_as_csv(spark, small_dir).path,
                "multi_line": True,
            },
            "warehouse": {"jdbc_url": warehouse.url},
        }
        settings_path = _write_settings(tmp_path_factory.mktemp("cli"), sections)

        def run_command(*args: str, result: str | None = None):
            output_dir = tmp_path_factory.mktemp("output")
            main(["--settings", settings_path, "--output", str(output_dir), *args])
            return result and spark.read.parquet(f"{output_dir}/{result}")

        run_command("load", "--run-id", "first")
        yield run_command


def test_load_outputs_table_summary(run, small_dir):
    tables_df = run("load", "--run-id", "first", result="tables")
    assert_same_rows(tables_df, expected("layers_full_run", small_dir))


def test_individual_stages_are_idempotent(run, small_dir):
    for command in (
        "catalog",
        "ingest",
        "clean",
        "rejects",
        "transform",
        "dashboards",
        "recover",
    ):
        run(command)
    for mode in ("append", "refresh-names"):
        run("transform", "--mode", mode)
    tables_df = run("load", "--stop-after", "catalog", result="tables")
    assert_same_rows(tables_df, expected("layers_full_run", small_dir))


def test_audit_passes_after_load(run):
    assert set(values(run("audit", result="findings"), "violations")) == {0}


def test_stages_read_from_mirror_and_stale_gold_fails_audit(spark, tmp_path, capsys):
    with embedded_database(spark) as database:
        mirror_sections = dict.fromkeys(
            ["bronze", "silver"], {"mirror_jdbc_url": database.url}
        )
        settings_args = ["--settings", _write_settings(tmp_path, mirror_sections)]
        for table, schema in LAYER_TABLES["bronze"].items():
            database.replace(table, make_df(spark, [report(arr_flights=7)], schema))
        main([*settings_args, "clean", "--from-mirror"])
        main([*settings_args, "transform", "--from-mirror"])
        gold_layer = Settings.from_file(spark, settings_args[1]).layer("gold")
        assert values(gold_layer.read(FACT_TABLE), "arr_flights") == [7]

        database.replace(RAW_TABLE, make_df(spark, [report(arr_flights=8)]))
        main([*settings_args, "clean", "--from-mirror"])
        with pytest.raises(SystemExit) as exc_info:
            main([*settings_args, "audit"])
    assert exc_info.value.code == 1
    assert f"{FACT_TABLE} breaks no_row_missing" in capsys.readouterr().err


def test_merge_applies_feed_to_bronze_reports(spark, run, tmp_path):
    feed = [make_delivery(1, "2006-02-01", year=2006, arr_flights=7)]
    make_df(spark, feed, FEED_SCHEMA).write.parquet(f"{tmp_path}/feed")
    args = [f"{tmp_path}/feed", f"{tmp_path}/merged", "--since", "2006-01-01"]
    summary_df = run("merge", *args, result="summary")
    assert values(summary_df.filter("year = 2006"), "total_flights") == [7]
    assert not summary_df.filter("year = 2005").isEmpty()


def test_profiles_raw_report_file(run, small_dir):
    assert_same_rows(
        run("profile", result="profile"), expected("raw_profile", small_dir)
    )


def test_profile_reports_actual_file_schema(spark, tmp_path):
    # The mistyped values are synthetic test data.
    (tmp_path / "raw_dataset.csv").write_text(
        "carrier_ct,arr_delay,note\n0.5,n/a,x\n1,7,y\n"
    )
    settings_path = _write_settings(tmp_path, {"input": {"path": str(tmp_path)}})
    main(["--settings", settings_path, "--output", f"{tmp_path}/out", "profile"])
    profile_df, files_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}") for name in ("profile", "files")
    )
    assert values(profile_df, "column_name", "data_type", "max_value") == [
        ("arr_delay", "string", 7.0),
        ("carrier_ct", "double", None),
        ("note", "string", None),
    ]
    statuses = dict(values(files_df, "column_name", "status"))
    actual = [
        statuses[name] for name in ("arr_delay", "carrier_ct", "arr_diverted", "note")
    ]
    assert actual == ["mistyped", "mistyped", "absent", "extra"]


def test_custom_sql_results_match_between_gold_and_warehouse(run, tmp_path):
    sql_file = tmp_path / "recent.sql"
    sql_file.write_text(
        "SELECT airport_name, SUM(arr_flights) AS flights FROM fact_flight_performance "
        "JOIN dim_airport USING (airport_id) WHERE year >= :first_year GROUP BY ALL"
    )
    run("export")
    gold_df = run("report", "--first-year", "2005", str(sql_file), result="recent")
    warehouse_df = run(
        "report", "--warehouse", "--first-year", "2005", str(sql_file), result="recent"
    )
    assert not gold_df.isEmpty()
    assert_same_rows(warehouse_df, gold_df)


def test_stream_processes_all_available_files(spark, run, small_dir, tmp_path):
    inputs.table(spark, small_dir, "report_feed").repartition(2).write.parquet(
        f"{tmp_path}/inbox"
    )
    args = [f"{tmp_path}/inbox", f"{tmp_path}/job", "--files-per-batch", "1"]
    health_df = run("stream", "health", *args, result="health")
    assert (tmp_path / "job/progress/commits/1").exists()
    assert_same_rows(health_df, expected("stream_feed_health", small_dir))


@pytest.fixture(scope="module")
def loaded_dir(small_dir, tmp_path_factory) -> str:
    """Copy the input as ingested: empty strings become null, as CSV cannot distinguish them."""
    tables = {
        table: [
            {column: value for column, value in row.items() if value != ""}
            for row in pq.read_table(f"{small_dir}/{table}.parquet").to_pylist()
        ]
        for table in LAYER_TABLES["bronze"]
    }
    return write_data_dir(tmp_path_factory.mktemp("loaded"), tables)


@pytest.mark.parametrize(
    "name", ["otp_by_airport", "route_rolling_year", "layer_reconciliation"]
)
def test_query_on_stored_layers_matches_expected(run, loaded_dir, name):
    assert_same_rows(run("query", name, result=name), expected(name, loaded_dir))


def test_queries_use_stored_gold_as_prior_star_schema(run):
    assert run("query", "fact_load_diff", result="fact_load_diff").isEmpty()
    checks_df = run("query", "check_fk_orphans", result="check_fk_orphans")
    assert checks_df.filter("passed AND fact_rows > 0").count() == 2


def test_feed_query_requires_data_folder(run, capsys):
    with pytest.raises(SystemExit):
        run("query", "feed_as_of_history")
    assert "no report_feed" in capsys.readouterr().err


def test_query_accepts_parameters(run, small_dir):
    name = "yearly_delay_trend"
    trend_df = run("query", name, "first_year=2004", "--folder", small_dir, result=name)
    assert values(trend_df, "year") == [2004, 2005]


@pytest.mark.usefixtures("spark")
def test_prints_results_without_output_folder(small_dir, capsys):
    main(["query", "delayed_pct", "--folder", small_dir])
    assert "delayed_flight_percentage" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_output_does_not_overwrite_existing_folder(small_dir, tmp_path):
    existing_file = tmp_path / "delayed_pct" / "notes.txt"
    existing_file.parent.mkdir()
    existing_file.touch()
    with pytest.raises(AnalysisException, match="already exists"):
        main(["--output", str(tmp_path), "query", "delayed_pct", "--folder", small_dir])
    assert existing_file.exists()


@pytest.mark.usefixtures("spark")
def test_lists_queries_with_descriptions(capsys):
    main(["queries"])
    assert "otp_by_carrier: On-time performance" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_error_message_reports_missing_setting(capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["ingest"])
    assert exc_info.value.code == 1
    assert "`path` in section [input]" in capsys.readouterr().err


def test_example_settings_read_password_from_environment(spark, monkeypatch):
    settings = Settings.from_file(spark, EXAMPLE_SETTINGS)
    assert [layer.database for layer in settings.lakehouse] == [
        "bronze",
        "silver",
        "gold",
    ]
    monkeypatch.delenv("PUNCTUALITY_DB_PASSWORD", raising=False)
    with pytest.raises(SettingsError, match="PUNCTUALITY_DB_PASSWORD"):
        assert settings.warehouse
    # Dummy password for this test.
    monkeypatch.setenv("PUNCTUALITY_DB_PASSWORD", "sesame")
    assert settings.warehouse.password == "sesame"
