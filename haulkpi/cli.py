"""Command-line interface: ``haulkpi --config FILE COMMAND``.

Each command runs one job and prints a JSON summary. The exit code is 1 if a sync stopped at a
failed window or a schema or feed failed validation, and 2 if the settings or paths are invalid.
"""

import argparse
import inspect
import json
import sys
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from haulkpi import files
from haulkpi.catalog import INPUT_TABLES, MODEL_TABLES, SCHEMAS
from haulkpi.config import ConfigError, Settings, select_feeds, load_settings
from haulkpi.functions.times import as_utc, format_iso_timestamp, format_run_timestamp
from haulkpi.jobs import schema_guard
from haulkpi.jobs.alerting import (
    post_digest,
    run_alerts,
    run_integration_alerts,
    run_utilization_alerts,
)
from haulkpi.jobs.daily import DailyResult, rebuild_period, run_daily
from haulkpi.jobs.modelling import run_models
from haulkpi.jobs.reporting import export_reports, post_report_notification
from haulkpi.jobs.sync import Source, SyncResult, recorded_source, run_sync
from haulkpi.operators.acceptance import check_feed_acceptance
from haulkpi.operators.incidents import LOW_UTILIZATION
from haulkpi.operators.relational import names_to_dataframe
from haulkpi.operators.responses import OK
from haulkpi.operators.windows import plan_windows
from haulkpi.plans import find_queries
from haulkpi.session import session_builder
from haulkpi.sources.live_api import Connection, introspect, create_live_source
from haulkpi.sources.tables import read_file, read_table
from haulkpi.sources.warehouse import Warehouse, generate_write_label
from haulkpi.streaming.deliveries import start_delivery_tracking
from haulkpi.streaming.ingest import start_ingest
from haulkpi.streaming.kpis import start_kpi_refresh
from haulkpi.streaming.open_balances import start_open_balances
from haulkpi.streaming.runner import read_stream
from haulkpi.streaming.shifts import start_shift_tracking
from haulkpi.streaming.yard_hours import start_yard_hours

# A command's printable summary and success flag.
CommandResult = tuple[dict, bool]

# Maximum number of schema issues to print. The full list is written to the output directory.
MAX_ISSUES_SHOWN = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    try:
        settings = load_settings(args.config)
        spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
        summary, succeeded = args.run(spark, settings, args)
    except (ConfigError, AnalysisException) as error:
        print(f"haulkpi: {error}", file=sys.stderr)
        return 2
    print(json.dumps(summary, indent=2, default=str))
    return 0 if succeeded else 1


def _sync(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> CommandResult:
    """Ingest the feeds into the raw log. Use --start to backfill."""
    result = run_sync(
        spark,
        settings,
        _build_source(spark, settings, args),
        end=args.end or args.run_at,
        start=args.start,
        entities=args.entities,
        run_at=args.run_at,
    )
    return _summarize_sync(result)


def _model(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> CommandResult:
    """Refresh the silver tables and marts from the raw log."""
    warehouse = Warehouse.open(spark, settings)
    run_models(
        warehouse, args.as_of or args.run_at.date(), args.full, settings.keep_current
    )
    return {name: warehouse.read(name).count() for name in MODEL_TABLES}, True


def _report(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> CommandResult:
    """Export the marts as CSV."""
    report_dirs = export_reports(
        Warehouse.open(spark, settings),
        settings.output_dir,
        args.run_at,
        settings.shared_dir,
    )
    post_report_notification(
        spark, report_dirs, settings.tenant, settings.output_dir, args.run_at
    )
    return {mart.name: report_dir for mart, report_dir in report_dirs.items()}, True


def _alerts(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> CommandResult:
    """Evaluate the alert rules, log the triggered alerts and post them to the outbox."""
    alerts = run_alerts(
        Warehouse.open(spark, settings), args.run_at, settings.thresholds
    )
    message = post_digest(
        alerts, settings.tenant, settings.output_dir, args.run_at
    ).first()
    return json.loads(message.payload) if message else {"alerts": []}, True


def _utilization_alerts(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> CommandResult:
    """Log alerts for days on which a yard's truck utilization was unusually low."""
    alerts = run_utilization_alerts(
        Warehouse.open(spark, settings), args.run_at, args.share
    )
    return dict(alerts.groupBy("name").count().collect()), True


def _integration_alerts(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> CommandResult:
    """Log alerts for failed extractions and schema checks in stored responses and snapshots."""
    warehouse = Warehouse.open(spark, settings)
    alerts = run_integration_alerts(
        warehouse, settings.feeds, args.run_at, settings.window, settings.paging
    )
    return dict(alerts.groupBy("name").count().collect()), True


def _feed_check(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> CommandResult:
    """Fail unless every feed is production-ready. Does not ingest rows or update checkpoints."""
    feeds = select_feeds(settings.feeds, args.entities)
    if args.recorded:
        responses = read_table(spark, args.recorded, "api_pages")
    else:
        entities = names_to_dataframe(spark, "entity", [feed.entity for feed in feeds])
        checkpoints = Warehouse.open(spark, settings).read("sync_state")
        end = args.end or args.run_at
        windows = plan_windows(entities, checkpoints, end, args.start, settings.window)
        responses = _build_source(spark, settings, args)(windows)
    results = sorted(check_feed_acceptance(responses, feeds).collect())
    return {"feeds": [row.asDict() for row in results]}, all(
        row.passed for row in results
    )


def _daily(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> CommandResult:
    """Run the daily pipeline: sync, model, report and alert."""
    result = run_daily(
        spark,
        settings,
        _build_source(spark, settings, args),
        run_at=args.run_at,
        start=args.start,
        end=args.end,
        entities=args.entities,
        rebuild=args.full,
    )
    return _summarize_daily(result)


def _recover(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> CommandResult:
    """Re-ingest a corrupted time range and run a full rebuild."""
    source = _build_source(spark, settings, args)
    return _summarize_daily(
        rebuild_period(
            spark, settings, source, start=args.start, end=args.end, run_at=args.run_at
        )
    )


def _schema_snapshot(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> CommandResult:
    """Store the API's schema as a baseline for later checks."""
    if args.recorded:
        snapshots = read_table(spark, args.recorded, "schema_snapshots")
    else:
        snapshots = introspect(
            spark, Connection.from_environment(settings.api), args.run_at
        )
    results = schema_guard.save_snapshots(snapshots, settings.output_dir)
    status_counts = dict(results.groupBy("status").count().collect())
    return status_counts, set(status_counts) <= {OK}


def _schema_check(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> CommandResult:
    """Fail if types or fields were removed since the baseline, or if no comparison is possible."""
    if args.recorded:
        snapshots = read_table(spark, args.recorded, "schema_snapshots")
    else:
        live_snapshot = introspect(
            spark, Connection.from_environment(settings.api), args.run_at
        )
        snapshots = schema_guard.with_stored_baseline(
            live_snapshot, settings.output_dir
        )
    result = schema_guard.check_snapshots(snapshots)
    first_issues = result.issues.orderBy("snapshot_id", "issue_no").take(
        MAX_ISSUES_SHOWN
    )
    summary = {
        "first_issues": [f"{row.snapshot_id}: {row.issue}" for row in first_issues],
        "uncompared": result.uncompared.count(),
        "details": result.write(settings.output_dir, args.run_at),
    }
    return summary, not first_issues and not summary["uncompared"]


def _stream(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> CommandResult:
    """Run a streaming job on files arriving in a directory."""
    start_job = {
        "ingest": partial(start_ingest, feeds=settings.feeds),
        "kpis": partial(start_kpi_refresh, thresholds=settings.thresholds),
        "balances": start_open_balances,
        "yard-hours": start_yard_hours,
        "deliveries": start_delivery_tracking,
        "shifts": start_shift_tracking,
    }[args.job]
    table = "api_pages" if args.job == "ingest" else "bronze_events"
    stream = read_stream(spark, table, args.folder, args.batch_bytes)
    query = start_job(stream, Warehouse.open(spark, settings), every=args.every)
    query.awaitTermination()
    return {
        "last_batch": query.lastProgress["batchId"] if query.lastProgress else None
    }, True


def _query(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> CommandResult:
    """Run a predefined query on the warehouse and write its result as Parquet."""
    query = find_queries()[args.name]
    query_params = inspect.signature(query).parameters
    overrides = dict(args.arguments)
    if unknown := overrides.keys() - query_params:
        raise ConfigError(f"{args.name} does not take: {', '.join(sorted(unknown))}")
    defaults = {
        "run_at": args.run_at,
        "as_of": args.run_at.date(),
        "tenant": settings.tenant,
        "thresholds": settings.thresholds,
        "paging": settings.paging,
    }
    kwargs = {
        name: value for name, value in defaults.items() if name in query_params
    } | overrides
    query_dir = f"{settings.output_dir}/queries/{args.name}"
    run_dir = f"{query_dir}/{files.make_unique_name(spark, format_run_timestamp(args.run_at), query_dir)}"
    query(spark, Warehouse.open(spark, settings), **kwargs).write.parquet(run_dir)
    return {"rows": spark.read.parquet(run_dir).count(), "folder": run_dir}, True


def _load(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> CommandResult:
    """Load Parquet or CSV data, such as unit factors or an older raw log, into an input table."""
    table = Warehouse.open(spark, settings).table(args.input)
    label = generate_write_label()
    # Always overwrite sync_state so that an entity cannot end up with two checkpoints.
    write = (
        table.replace if args.replace or args.input == "sync_state" else table.append
    )
    write(read_file(spark, args.input, args.path), label)
    return {"rows": table.read_labelled(label).count()}, True


def _status(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> CommandResult:
    """Show checkpoints, tables that lag behind the raw log, and obsolete directories."""
    warehouse = Warehouse.open(spark, settings)
    checkpoints = sorted(warehouse.read("sync_state").dropna().collect())
    tables = {
        name: table for name in SCHEMAS if (table := warehouse.table(name)).is_written()
    }
    summary = {
        "checkpoints": {
            entity: format_iso_timestamp(ts.astimezone(UTC))
            for entity, ts in checkpoints
        },
        "lagging": [name for name in MODEL_TABLES if not warehouse.is_up_to_date(name)],
        "writes": {name: table.write_count() for name, table in tables.items()},
        "obsolete": [
            path for table in tables.values() for path in table.obsolete_folders()
        ],
    }
    return summary, True


def _compact(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> CommandResult:
    """Compact a table's many small writes into a single write."""
    table = Warehouse.open(spark, settings).table(args.table)
    table.compact()
    return {"obsolete": table.obsolete_folders()}, True


def _build_source(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> Source:
    feeds = select_feeds(settings.feeds, getattr(args, "entities", None))
    if args.recorded:
        return recorded_source(read_table(spark, args.recorded, "api_pages"))
    connection = Connection.from_environment(settings.api)
    warehouse = Warehouse.open(spark, settings)
    archive = warehouse.table("api_pages") if settings.api.keep_responses else None
    return create_live_source(connection, feeds, settings.paging, archive)


def _summarize_sync(result: SyncResult) -> CommandResult:
    stops = [asdict(stop) for stop in result.stops]
    return {
        "sync": result.rows_landed,
        "stops": stops,
        "manifest": result.manifest,
    }, not stops


def _summarize_daily(result: DailyResult) -> CommandResult:
    summary, succeeded = _summarize_sync(result.sync)
    for stage, item, row_count in sorted(result.summary().collect()):
        summary.setdefault(stage, {})[item] = row_count
    return summary, succeeded


def iso_time(text: str) -> datetime:
    """Parse an ISO 8601 command-line argument into a UTC datetime."""
    return as_utc(datetime.fromisoformat(text))


def assignment(text: str) -> tuple[str, object]:
    """Parse a ``NAME=VALUE`` argument as TOML, e.g. ``days=7`` or ``last=2025-01-31``."""
    (pair,) = tomllib.loads(text).items()
    return pair


def _describe(query: Callable) -> str:
    param_names = list(inspect.signature(query).parameters)[2:]
    return f"{query.__name__}({', '.join(param_names)})\n    {query.__doc__.splitlines()[0]}"


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "--entity": {
            "action": "append",
            "dest": "entities",
            "help": "may repeat; default: all",
        },
        "--start": {"type": iso_time, "help": "default: each entity's checkpoint"},
        "--end": {"type": iso_time, "help": "default: the run time"},
        "--recorded": {
            "metavar": "DIR",
            "help": "read recorded responses, not the live API",
        },
        "--full": {
            "action": "store_true",
            "help": "rebuild the models from the whole raw log",
        },
        "--as-of": {
            "type": date.fromisoformat,
            "help": "the date to age receivables by",
        },
        "--every": {"help": "such as '5 minutes'; default: stop once caught up"},
        "--batch-bytes": {"type": int, "help": "default: 128 MiB per core"},
        "--set": {
            "action": "append",
            "type": assignment,
            "dest": "arguments",
            "default": [],
        },
        "--share": {
            "type": float,
            "default": LOW_UTILIZATION,
            "help": "of the usual trucks",
        },
        "--replace": {"action": "store_true", "help": "make the rows the whole table"},
        "name": {
            "choices": sorted(find_queries()),
            "metavar": "NAME",
            "help": "listed below",
        },
        "table": {
            "choices": sorted(SCHEMAS),
            "metavar": "TABLE",
            "help": "%(choices)s",
        },
        "input": {
            "choices": sorted(INPUT_TABLES),
            "metavar": "TABLE",
            "help": "%(choices)s",
        },
        "path": {"help": "Parquet, or CSV with a header if it ends in .csv"},
        "start": {"type": iso_time},
        "end": {"type": iso_time},
        "job": {
            "choices": (
                "ingest",
                "kpis",
                "balances",
                "yard-hours",
                "deliveries",
                "shifts",
            )
        },
        "folder": {
            "help": "where responses (for ingest) or raw rows arrive as Parquet files"
        },
    }
    commands = {
        "sync": (_sync, "--entity", "--start", "--end", "--recorded"),
        "model": (_model, "--as-of", "--full"),
        "report": (_report,),
        "alerts": (_alerts,),
        "utilization-alerts": (_utilization_alerts, "--share"),
        "integration-alerts": (_integration_alerts,),
        "feed-check": (_feed_check, "--entity", "--start", "--end", "--recorded"),
        "daily": (_daily, "--entity", "--start", "--end", "--recorded", "--full"),
        "recover": (_recover, "start", "end", "--recorded"),
        "schema-snapshot": (_schema_snapshot, "--recorded"),
        "schema-check": (_schema_check, "--recorded"),
        "stream": (_stream, "job", "folder", "--every", "--batch-bytes"),
        "query": (_query, "name", "--set"),
        "load": (_load, "input", "path", "--replace"),
        "status": (_status,),
        "compact": (_compact, "table"),
    }
    parser = argparse.ArgumentParser(
        "haulkpi", description="Times are ISO 8601, by default UTC."
    )
    parser.add_argument(
        "--config", required=True, help="the tenant's settings, a TOML file"
    )
    parser.add_argument(
        "--run-at", type=iso_time, default=datetime.now(UTC), help="default: now"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *option_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in option_names:
            subparser.add_argument(option, **options[option])
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(map(_describe, find_queries().values()))
    return parser
