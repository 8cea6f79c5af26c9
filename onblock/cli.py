"""Run the punctuality jobs from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from onblock.operators.reshape import union_all
from onblock.plans import (
    bronze,
    catalog,
    corrections,
    database,
    gold,
    load,
    maintenance,
    reports,
    silver,
)
from onblock.plans.dashboards import publish_dashboards
from onblock.plans.layer_corrections import apply_corrections
from onblock.plans.takeover import continue_star
from onblock.quality import audit
from onblock.quality.mirror import compare_layer
from onblock.quality.profile import profile_columns, profile_files
from onblock.registry import discover_queries
from onblock.schemas import (
    CLEANED_TABLE,
    FACT_TABLE,
    FEED_SCHEMA,
    RAW_TABLE,
    SchemaError,
)
from onblock.session import create_session
from onblock.settings import Settings, SettingsError
from onblock.sources.csv_files import infer_csv
from onblock.sources.folder import TableSource
from onblock.sources.scratch import materialize
from onblock.streaming.current import StreamingStarSchema, MonthlyPunctuality
from onblock.streaming.inbox import feed_stream, landing_stream
from onblock.streaming.landing import LandingIngest
from onblock.streaming.monitoring import FeedHealth, OverdueReports
from onblock.streaming.silver import SilverCleaning

Options = argparse.Namespace
Results = Mapping[str, DataFrame]

_STREAMING_JOBS = {
    "landing": LandingIngest,
    "silver": SilverCleaning,
    "star": StreamingStarSchema,
    "punctuality": MonthlyPunctuality,
    "health": FeedHealth,
    "overdue": OverdueReports,
}


def _source(settings: Settings, options: Options, layer: str) -> TableSource:
    return settings.mirror(layer) if options.from_mirror else settings.layer(layer)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _load(settings: Settings, options: Options) -> Results:
    """Run all stages from the CSV input to the gold star schema."""
    lakehouse = settings.lakehouse
    load.load_layers(
        settings.inputs, lakehouse, options.run_id, options.stop_after, options.strict
    )
    return {"tables": catalog.compute_control_totals(lakehouse)}


def _catalog(settings: Settings, options: Options) -> Results:
    """Create the missing layer databases and tables."""
    catalog.create_layers(settings.lakehouse)
    return {"columns": catalog.list_columns(settings.lakehouse)}


def _recover(settings: Settings, options: Options) -> None:
    """Register every table that has a folder in one of the layers."""
    for layer, tables in catalog.recover_catalog(settings.lakehouse).items():
        print(f"{layer}: {', '.join(tables)}")


def _profile(settings: Settings, options: Options) -> Results:
    """Profile the input reports using their inferred schema, overall and per file."""
    inputs = settings.inputs
    file_profiles = profile_files(bronze.report_files(inputs))
    if inputs.as_delivered:
        return {"files": file_profiles}
    inferred_df = infer_csv(
        settings.spark, inputs.location(RAW_TABLE), inputs.multi_line
    )
    return {"profile": profile_columns(inferred_df), "files": file_profiles}


def _ingest(settings: Settings, options: Options) -> None:
    """Load the CSV input into bronze."""
    bronze.ingest(settings.inputs, settings.layer("bronze"))


def _clean(settings: Settings, options: Options) -> None:
    """Clean the bronze data and write it to silver."""
    silver.clean(
        _source(settings, options, "bronze"), settings.layer("silver"), options.strict
    )


def _rejects(settings: Settings, options: Options) -> None:
    """Write the bronze rows rejected during cleaning to a silver table."""
    silver.quarantine_rejects(settings.layer("bronze"), settings.layer("silver"))


def _transform(settings: Settings, options: Options) -> None:
    """Rebuild or incrementally update the gold star schema from silver."""
    source = _source(settings, options, "silver")
    gold_layer = settings.layer("gold")
    cleaned = source.read(CLEANED_TABLE)
    lookups = silver.read_lookups(source)
    match options.mode:
        case "rebuild":
            gold.build_star(source, gold_layer)
        case "append":
            maintenance.append_facts(gold_layer, cleaned, lookups)
        case "reload-years":
            maintenance.reload_years(gold_layer, cleaned, lookups)
        case "refresh-names":
            maintenance.refresh_names(gold_layer, lookups)


def _repair(settings: Settings, options: Options) -> None:
    """Merge duplicate gold facts and quarantine orphaned facts."""
    maintenance.repair_facts(settings.layer("gold"), options.quarantine)


def _audit(settings: Settings, options: Options) -> Results:
    """Check star schema keys, consistency with silver, and all mirrors; fail on any violation."""
    _, silver_layer, gold_layer = lakehouse = settings.lakehouse
    facts = gold_layer.read(FACT_TABLE)
    dimensions = gold.read_dimensions(gold_layer)
    star_findings = audit.audit_star(
        facts, dimensions, silver_layer.read(CLEANED_TABLE)
    )
    mirror_findings = [audit.audit_mirror(layer) for layer in lakehouse if layer.mirror]
    findings = materialize(union_all([star_findings, *mirror_findings]))
    audit.require_passed(findings)
    return {"findings": findings}


def _merge(settings: Settings, options: Options) -> Results:
    """Apply a feed of corrections to a copy of the bronze reports and to their monthly summary."""
    raw = settings.layer("bronze").read(RAW_TABLE)
    feed = settings.spark.read.schema(FEED_SCHEMA).parquet(options.feed)
    return {
        "summary": corrections.apply_feed(
            raw, feed, options.folder, options.since
        ).read()
    }


def _correct(settings: Settings, options: Options) -> None:
    """Apply new deliveries to the stored bronze, silver and gold layers."""
    deliveries = settings.spark.read.schema(FEED_SCHEMA).parquet(options.deliveries)
    apply_corrections(deliveries, settings.lakehouse)


def _compare(settings: Settings, options: Options) -> Results:
    """List all rows that differ between a layer and its mirror, with a status per table."""
    return compare_layer(settings.layer(options.layer))._asdict()


def _export(settings: Settings, options: Options) -> None:
    """Append silver data to the warehouse star schema, even if another program created it."""
    source = settings.layer("silver")
    warehouse = settings.warehouse
    cleaned = source.read(CLEANED_TABLE)
    lookups = silver.read_lookups(source)
    if database.is_foreign_star(warehouse):
        continue_star(warehouse, cleaned, lookups, source)
    else:
        database.append_to_star(warehouse, cleaned, lookups)


def _report(settings: Settings, options: Options) -> Results:
    """Run the nine standard report queries, or custom SQL, against the star schema."""
    source = settings.warehouse if options.warehouse else settings.layer("gold")
    queries = {}
    for file in options.sql:
        queries |= reports.parse_sql_script(file.read_text("utf-8"), file.stem)
    parameters = {"carrier": options.carrier, "first_year": options.first_year}
    return reports.run_report_queries(
        source, queries if options.sql else reports.REPORT_QUERIES, parameters
    )


def _dashboards(settings: Settings, options: Options) -> None:
    """Publish the dashboard datasets as gold tables."""
    publish_dashboards(settings.layer("gold"), settings.layer("gold"))


def _stream(settings: Settings, options: Options) -> Results:
    """Run or resume a streaming job."""
    job_args = (
        [silver.read_lookups(settings.layer("silver"))] if options.job == "star" else []
    )
    job = _STREAMING_JOBS[options.job](settings.spark, options.folder, *job_args)
    read_stream = landing_stream if options.job == "landing" else feed_stream
    source = read_stream(settings.spark, options.inbox, options.files_per_batch)
    job.start(source, options.interval).awaitTermination()
    return {options.job: job.read()}


def _queries(settings: Settings, options: Options) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _query(settings: Settings, options: Options) -> Results:
    """Run a built-in query on the stored layers, or on a folder of Parquet tables."""
    query = discover_queries()[options.name]
    query_params = dict(list(inspect.signature(query).parameters.items())[2:])
    arguments = {}
    for assignment in options.parameters:
        name, _, text = assignment.partition("=")
        if name not in query_params:
            raise SettingsError(
                f"{options.name} takes {', '.join(query_params) or 'no parameters'}."
            )
        arguments[name] = int(text) if query_params[name].annotation is int else text
    return {
        options.name: query(
            settings.spark, options.folder or settings.lakehouse, **arguments
        )
    }


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="onblock", description=__doc__)
    parser.add_argument(
        "--settings", type=Path, help="TOML file that locates input and layers"
    )
    parser.add_argument(
        "--output", help="write each result to a new Parquet folder in here"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to print of each result"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, action: Callable) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        return command

    load_parser = add_command("load", _load)
    load_parser.add_argument(
        "--run-id", help="give the same id again to resume a stopped run"
    )
    load_parser.add_argument(
        "--stop-after", choices=["catalog", "bronze", "silver", "dimensions"]
    )
    add_command("catalog", _catalog)
    add_command("recover", _recover)
    add_command("profile", _profile)
    add_command("ingest", _ingest)
    clean_parser = add_command("clean", _clean)
    add_command("rejects", _rejects)
    transform_parser = add_command("transform", _transform)
    modes = ["rebuild", "append", "reload-years", "refresh-names"]
    transform_parser.add_argument("--mode", choices=modes, default="rebuild")
    for command in (load_parser, clean_parser):
        command.add_argument(
            "--strict", action="store_true", help="clean by the stricter rules"
        )
    for command in (clean_parser, transform_parser):
        command.add_argument(
            "--from-mirror", action="store_true", help="read the database copy"
        )
    add_command("audit", _audit)
    add_command("repair", _repair).add_argument(
        "quarantine", help="folder for the orphaned facts"
    )
    add_command("compare", _compare).add_argument(
        "layer", choices=["bronze", "silver", "gold"]
    )
    add_command("correct", _correct).add_argument(
        "deliveries", help="Parquet folder with new deliveries"
    )
    add_command("export", _export)
    add_command("dashboards", _dashboards)

    merge_parser = add_command("merge", _merge)
    merge_parser.add_argument("feed", help="Parquet folder with all deliveries so far")
    merge_parser.add_argument(
        "folder", help="folder for the merged reports, summary and quarantine"
    )
    merge_parser.add_argument(
        "--since",
        type=_parse_timestamp,
        help="when the last merge began; UTC by default",
    )

    report_parser = add_command("report", _report)
    report_parser.add_argument("sql", nargs="*", type=Path, help="SQL scripts")
    report_parser.add_argument(
        "--warehouse", action="store_true", help="read the warehouse, not gold"
    )
    report_parser.add_argument("--carrier")
    report_parser.add_argument("--first-year", type=int)
    report_parser.set_defaults(**reports.DEFAULT_PARAMETERS)

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=_STREAMING_JOBS)
    stream_parser.add_argument("inbox", help="folder that the input arrives in")
    stream_parser.add_argument(
        "folder", help="folder for the job's tables and progress"
    )
    stream_parser.add_argument(
        "--interval", help='keep running, with batches every "5 minutes" or so'
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in steps"
    )

    add_command("queries", _queries)
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see `queries`"
    )
    query_parser.add_argument(
        "--folder", help="read this data folder instead of the layers"
    )
    query_parser.add_argument("parameters", nargs="*", metavar="PARAMETER=VALUE")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, exiting with a non-zero status on failure."""
    parser = _parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("onblock").setLevel(logging.INFO)
    spark = create_session("onblock")
    settings_path = options.settings
    settings = (
        Settings.from_file(spark, settings_path)
        if settings_path
        else Settings(spark, {})
    )
    try:
        results = options.action(settings, options) or {}
    except (SettingsError, SchemaError, audit.AuditError) as error:
        parser.exit(1, f"onblock: {error}\n")
    for name, df in results.items():
        if options.output:
            df.write.parquet(f"{options.output}/{name}")
        else:
            print(name)
            df.show(options.rows, truncate=60)
