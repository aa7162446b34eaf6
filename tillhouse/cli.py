"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import discover_queries
from tillhouse.incremental.keyed import MergeOnReadTables
from tillhouse.incremental.layers import merge_layers
from tillhouse.incremental.staging import merge_feed
from tillhouse.incremental.update import update
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.plans import load, quality
from tillhouse.plans.normalise import build_normalised
from tillhouse.plans.rebuild import TASK_NAMES, rebuild
from tillhouse.plans.star import build_star
from tillhouse.plans.summary import record_funnel, table_summary
from tillhouse.plans.unload import unload, unloaded_folder
from tillhouse.reports import dashboard
from tillhouse.reports.model import MODEL_VIEW, model_statement, register_model
from tillhouse.reports.parameters import DEFAULTS, Parameters
from tillhouse.schemas import (
    EXPORT_LINES,
    FACT_SALES,
    LAYER_TABLES,
    NDS_SALES,
    NORMALISED,
    QUALITY_LOG,
    STAGING,
    STAR,
    TILL_FEED,
)
from tillhouse.session import build_session
from tillhouse.sources.exports import stream_exports, export_scan_settings
from tillhouse.sources.inbox import stream_feed
from tillhouse.sources.tables import LayerTables
from tillhouse.sources.views import create_derived_view, create_views
from tillhouse.sources.warehouse import MissingTableError, Warehouse
from tillhouse.streaming.load import start_loading
from tillhouse.streaming.quality import start_quality_log
from tillhouse.streaming.refunds import start_matching
from tillhouse.streaming.replay import replay_exports, replay_feed
from tillhouse.streaming.routing import start_routing
from tillhouse.streaming.runner import StreamRunner
from tillhouse.streaming.spells import start_spells
from tillhouse.streaming.star import start_star
from tillhouse.streaming.totals import start_city_payment_totals, start_hourly_totals

# The streaming load reads CSV exports; all other streams read the till feed.
STREAMS = {
    "load": start_loading,
    "routing": start_routing,
    "star": start_star,
    "city-payment": start_city_payment_totals,
    "hourly": start_hourly_totals,
    "quality": start_quality_log,
    "spells": start_spells,
    "refunds": start_matching,
}

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return 1 on a constraint violation or a missing table."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        options.run(options)
    except (ConstraintViolation, MissingTableError) as error:
        print(f"tillhouse: {error}", file=sys.stderr)
        return 1
    return 0


def _rebuild(options: Options) -> None:
    """Rebuild all layers from CSV exports, or resume an interrupted rebuild."""
    warehouse = _open_warehouse(options)
    executed_tasks = rebuild(
        warehouse,
        options.exports,
        exchange_measures=options.exchange_measures,
        all_or_nothing=options.all_or_nothing,
        stop_on_failed_check=options.stop_on_failed_check,
        stop_after=options.stop_after,
        start_over=options.start_over,
    )
    if TASK_NAMES[-1] in executed_tasks:
        _print_rows(table_summary(warehouse.snapshot()), options)
        _print_rows(
            record_funnel(warehouse.snapshot()).orderBy("stage", "outcome"), options
        )


def _inspect(options: Options) -> None:
    """Report CSV exports that are invalid or share invoices with other files, without loading any."""
    with _open_warehouse(options).draft() as txn:
        load.inspect_exports(txn, options.exports)
    _print_rows(
        txn.read(load.FILE_REPORT)
        .filter("NOT is_sound OR shared_invoices > 0")
        .orderBy("file_name"),
        options,
    )


def _load(options: Options) -> None:
    """Reset all layers and load CSV exports into staging."""
    warehouse = _open_warehouse(options)
    with load.refusals_on_record(warehouse), warehouse.draft() as txn:
        load.reset_layers(txn)
        load.load_exports(txn, options.exports, options.all_or_nothing)
    _print_rows(
        txn.read(load.FILE_STATUSES).groupBy("status", "reason").count(), options
    )


def _normalise(options: Options) -> None:
    """Rebuild the normalised layer from staging."""
    with _open_warehouse(options).draft() as txn:
        build_normalised(txn, txn.read(STAGING.name), options.exchange_measures)


def _check(options: Options) -> None:
    """Run the data quality checks on a sales table and log the results."""
    with _open_warehouse(options).draft() as txn:
        check_results = quality.log_checks(txn, txn.read(options.table), options.table)
    _print_rows(check_results, options)
    if options.stop_on_failed_check:
        quality.require_passed(check_results)


def _star(options: Options) -> None:
    """Rebuild the star schema from the normalised layer."""
    with _open_warehouse(options).draft() as txn:
        build_star(txn, LayerTables(txn, NORMALISED))


def _dashboard(options: Options) -> None:
    """Compute the dashboard from the star schema and write each sheet to the table dashboard_<sheet>."""
    parameters = Parameters(month=options.month, customer_group=options.customer_group)
    with _open_warehouse(options).draft() as txn:
        star = LayerTables(txn, STAR)
        if options.sheet:
            sheets = {
                options.sheet: dashboard.SHEETS[options.sheet].compute_validated(
                    star, parameters
                )
            }
        else:
            sheets = dashboard.refresh(star, parameters)
        for name, sheet_df in sheets.items():
            txn.replace(f"dashboard_{name}", sheet_df)


def _merge_feed(options: Options) -> None:
    """Merge a Parquet directory of till feed records into staging."""
    with _open_warehouse(options).draft() as txn:
        merge_feed(
            txn,
            txn.read(STAGING.name),
            _read_feed(txn.spark, options.feed),
            options.strict,
        )


def _merge_staging(options: Options) -> None:
    """Merge staging into the normalised layer and star schema, preserving existing ids and historical sales."""
    merge_layers(_open_warehouse(options))


def _update(options: Options) -> None:
    """Apply till feed records to all three layers at once, rejecting those that violate a layer's constraints."""
    warehouse = _open_warehouse(options)
    outcomes = update(
        warehouse, [_read_feed(warehouse.spark, path) for path in options.feeds]
    )
    _print_rows(
        outcomes.groupBy(
            "staging_outcome", "normalised_outcome", "star_outcome"
        ).count(),
        options,
    )


def _unload(options: Options) -> None:
    """Export normalised sales as monthly CSV files and print the output directory."""
    with _open_warehouse(options).draft() as txn:
        unload(txn, LayerTables(txn, NORMALISED))
    print(unloaded_folder(txn))


def _stream(options: Options) -> None:
    """Run a streaming job on an inbox directory until it has caught up, or indefinitely with --interval."""
    warehouse = _open_warehouse(options)
    spark = warehouse.spark
    runner = StreamRunner(warehouse, options.interval)
    if options.job == "load":
        with export_scan_settings(spark):
            start_loading(
                runner, stream_exports(spark, options.inbox)
            ).awaitTermination()
    else:
        STREAMS[options.job](
            runner, stream_feed(spark, options.inbox)
        ).awaitTermination()


def _replay(options: Options) -> None:
    """Replay a Parquet archive of export lines or till feed records through a streaming job into a new warehouse."""
    warehouse = _open_warehouse(options)
    replay, table = (
        (replay_exports, EXPORT_LINES)
        if options.job == "load"
        else (replay_feed, TILL_FEED)
    )
    replay(
        STREAMS[options.job],
        warehouse.spark.read.schema(table.schema).parquet(options.archive),
        warehouse,
    )


def _views(options: Options) -> None:
    """Create catalog views over the layers, quality log and sales model. Requires an absolute warehouse path."""
    snapshot = _open_warehouse(options).snapshot(options.version)
    names = [
        table.name for table in (*LAYER_TABLES, QUALITY_LOG) if table.name in snapshot
    ]
    create_views(snapshot, options.database, names)
    if FACT_SALES.name in snapshot:
        create_derived_view(snapshot, options.database, MODEL_VIEW, model_statement)


def _compact(options: Options) -> None:
    """Compact the small data directories created by table appends."""
    with _open_warehouse(options).draft() as txn:
        txn.compact()


def _unused(options: Options) -> None:
    """List directories that recent versions no longer reference. Nothing is deleted."""
    for path in _open_warehouse(options).unused_folders(options.keep_versions):
        print(path)


def _show(options: Options) -> None:
    """List the tables of a warehouse, or print the first rows of one."""
    snapshot = _open_warehouse(options).snapshot(options.version)
    if options.table:
        _print_rows(MergeOnReadTables(snapshot).read(options.table), options)
    else:
        print(f"version {snapshot.version}", *snapshot.table_names, sep="\n")


def _sql(options: Options) -> None:
    """Run Spark SQL against the warehouse tables and, if the star schema exists, the sales_model view."""
    snapshot = _open_warehouse(options).snapshot(options.version)
    for name in snapshot.table_names:
        MergeOnReadTables(snapshot).read(name).createOrReplaceTempView(name)
    if FACT_SALES.name in snapshot:
        register_model(LayerTables(snapshot, STAR))
    _output_result(snapshot.spark.sql(options.statement), options)


def _query(options: Options) -> None:
    """Run a built-in query on a warehouse or a directory of extracts."""
    _output_result(
        discover_queries()[options.name](build_session(options.master), options.data),
        options,
    )


def _list(_: Options) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name:32}{query.__doc__}")


def _open_warehouse(options: Options) -> Warehouse:
    return Warehouse(build_session(options.master), options.warehouse)


def _read_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TILL_FEED.schema).parquet(path)


def _print_rows(df: DataFrame, options: Options) -> None:
    df.show(options.rows, truncate=False)


def _output_result(result: DataFrame, options: Options) -> None:
    if options.out:
        result.write.parquet(options.out)
    else:
        _print_rows(result, options)


# Keyword arguments passed to argparse's add_argument for each subcommand argument.
_ARGUMENTS = {
    "--warehouse": dict(required=True, help="location of the warehouse"),
    "--exports": dict(required=True, help="folder of CSV exports"),
    "--exchange-measures": dict(
        action="store_true", help="exchange income and margin, as the old load did"
    ),
    "--stop-on-failed-check": dict(
        action="store_true", help="exit with 1 after logging a FAIL"
    ),
    "--stop-after": dict(choices=TASK_NAMES, help="pause once this task has finished"),
    "--start-over": dict(action="store_true", help="forget a rebuild that stopped"),
    "--all-or-nothing": dict(
        action="store_true", help="load nothing if any file is refused"
    ),
    "--table": dict(default=NDS_SALES.name, help="the sales table to check"),
    "--month": dict(type=int, choices=DEFAULTS.allowed_months, default=DEFAULTS.month),
    "--customer-group": dict(
        choices=DEFAULTS.allowed_customer_groups, default=DEFAULTS.customer_group
    ),
    "--sheet": dict(choices=dashboard.SHEETS, help="compute this sheet alone"),
    "--feed": dict(required=True, help="Parquet folder of till deliveries"),
    "--strict": dict(
        action="store_true", help="merge nothing if a text is too long for staging"
    ),
    "--feeds": dict(
        required=True,
        nargs="+",
        help="Parquet folders of till deliveries; the first wins a tie",
    ),
    "job": dict(choices=STREAMS),
    "--inbox": dict(required=True, help="folder in which exports or deliveries arrive"),
    "--interval": dict(help='time between batches, such as "1 minute"'),
    "--archive": dict(
        required=True, help="Parquet folder of export lines or till deliveries"
    ),
    "--database": dict(required=True, help="an existing database of the Spark catalog"),
    "--keep-versions": dict(
        type=int, default=10, help="how many of the latest versions must stay readable"
    ),
    "table": dict(nargs="?"),
    "--version": dict(type=int, help="an earlier version of the warehouse"),
    "statement": dict(help="a query in Spark SQL"),
    "name": dict(
        choices=discover_queries(), metavar="name", help="a name that `list` prints"
    ),
    "--data": dict(
        required=True, help="a warehouse, or a folder of <table>.parquet extracts"
    ),
    "--out": dict(
        help="new Parquet folder for the result; without it, the first rows are printed"
    ),
}

_QUALITY_GATE_FLAGS = ("--all-or-nothing", "--stop-on-failed-check")

_COMMANDS = {
    "rebuild": (
        _rebuild,
        [
            "--warehouse",
            "--exports",
            "--exchange-measures",
            *_QUALITY_GATE_FLAGS,
            "--stop-after",
            "--start-over",
        ],
    ),
    "inspect": (_inspect, ["--warehouse", "--exports"]),
    "load": (_load, ["--warehouse", "--exports", "--all-or-nothing"]),
    "normalise": (_normalise, ["--warehouse", "--exchange-measures"]),
    "check": (_check, ["--warehouse", "--table", "--stop-on-failed-check"]),
    "star": (_star, ["--warehouse"]),
    "dashboard": (
        _dashboard,
        ["--warehouse", "--month", "--customer-group", "--sheet"],
    ),
    "merge-feed": (_merge_feed, ["--warehouse", "--feed", "--strict"]),
    "merge-staging": (_merge_staging, ["--warehouse"]),
    "update": (_update, ["--warehouse", "--feeds"]),
    "unload": (_unload, ["--warehouse"]),
    "stream": (_stream, ["job", "--warehouse", "--inbox", "--interval"]),
    "replay": (_replay, ["job", "--warehouse", "--archive"]),
    "views": (_views, ["--warehouse", "--database", "--version"]),
    "compact": (_compact, ["--warehouse"]),
    "unused": (_unused, ["--warehouse", "--keep-versions"]),
    "show": (_show, ["table", "--warehouse", "--version"]),
    "sql": (_sql, ["statement", "--warehouse", "--version", "--out"]),
    "query": (_query, ["name", "--data", "--out"]),
    "list": (_list, []),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail sales warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
