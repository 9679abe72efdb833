"""Download, load and analyse sensor network reports."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.errors import SetupError, StationflowError
from stationflow.operators import integrity, requests
from stationflow.plans import dashboard, download, load, refresh
from stationflow.queries import OUTPUT_FOLDER_CONF
from stationflow.queries.registry import QUERIES
from stationflow.session import build_session
from stationflow.sources import documents
from stationflow.sources.layout import PERIODS, Layout
from stationflow.sources.table_folder import TableFolder
from stationflow.sources.tables import Tables
from stationflow.sources.transport import HttpTransport, ReplayTransport, Transport
from stationflow.sources.warehouse import Warehouse
from stationflow.streaming import watching

EXIT_FAILURE = 1

_OPTIONS = {
    "--settings": {
        "nargs": "+",
        "metavar": "FILE",
        "help": "run settings as JSON; each file is one run, in order",
    },
    "--roster": {
        "metavar": "FILE",
        "help": "the monitor codes to request for each station, as JSON",
    },
    "--catalog": {
        "nargs": "+",
        "default": [],
        "metavar": "FILE",
        "help": "labels and units as JSON; later files win",
    },
    "--service-url": {
        "metavar": "URL",
        "help": "the report service; by default host and base_url of the settings",
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "the most requests in flight at once",
    },
    "--replies": {
        "metavar": "PARQUET",
        "help": "replay these recorded replies instead of calling the service",
    },
    "--reports": {"metavar": "FOLDER", "help": "the folder of report files"},
    "--warehouse": {"metavar": "FOLDER", "help": "the warehouse"},
    "--period": {
        "choices": PERIODS,
        "default": "day",
        "help": "a new warehouse keeps its facts per period",
    },
    "--shards": {
        "type": int,
        "default": 1,
        "help": "and splits each period's sensors so many ways",
    },
    "--full-names": {
        "action": "store_true",
        "help": "a new warehouse stores whole station names, not first words",
    },
    "--report-type": {
        "help": "what the reports hold; by default that of the settings, or Average"
    },
    "--granularity-minutes": {
        "type": int,
        "help": "the reports' time step; by default that of the settings, or 60",
    },
    "--loaded-at": {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "help": "the load time; by default now",
    },
    "--interval": {
        "help": "keep watching at this interval, such as '5 minutes'; by default stop when caught up"
    },
    "--tables": {
        "metavar": "FOLDER",
        "help": "a folder of <table>.parquet, or a warehouse",
    },
    "--output": {"metavar": "FOLDER", "help": "where to write"},
    "--keep": {
        "metavar": "FOLDER",
        "help": "keep the models and tables that the query's job writes here",
    },
    "--station": {"help": "a station name; by default the first"},
    "--monitor": {"help": "a monitor label; by default the first"},
    "--since": {
        "type": date.fromisoformat,
        "default": date.min,
        "metavar": "DATE",
        "help": "the first day to read",
    },
    "--until": {
        "type": date.fromisoformat,
        "default": date.max,
        "metavar": "DATE",
        "help": "the last day to read",
    },
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "one of those that the command 'queries' lists",
    },
    "folder": {"help": "a warehouse or a job's output"},
}

# Row format for each panel printed by the 'series' command, in display order.
_PANEL_TEMPLATES = {
    "no_data": "No data for this selection.",
    "statistics": "{caption:<16}{shown:>12}",
    "histogram": "{low:>12.2f} to {high:>12.2f}{n:>10}",
    "box": "{caption:<10}{whisker_low:>12.2f} |{low:>12.2f}{value:>12.2f}{high:>12.2f} |{whisker_high:>12.2f}{n:>10}",
    "outlier": "{measured_at}{value:>14}",
    "line": "{measured_at}{value:>14}",
}


def _show(df: DataFrame) -> None:
    df.show(truncate=False)


def _build_transport(
    spark: SparkSession, options: Namespace, runs: DataFrame
) -> Transport:
    if options.replies:
        return ReplayTransport(spark.read.parquet(options.replies))
    urls = {
        options.service_url or run.service_url
        for run in runs.select("service_url").collect()
    }
    if len(urls) != 1 or None in urls:
        raise SetupError(
            "Give --service-url, or the same host and base_url in every settings file."
        )
    return HttpTransport(urls.pop(), options.connections)


def _build_download_args(spark: SparkSession, options: Namespace) -> dict:
    runs = documents.read_runs(spark, options.settings)
    rosters = documents.read_documents(spark, [options.roster], "roster_id")
    return {
        "runs": runs,
        "roster_files": rosters,
        "transport": _build_transport(spark, options, runs),
    }


def _open_writable_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    layout = Layout(options.period, options.shards)
    return Warehouse(
        spark, options.warehouse, layout=layout, full_names=options.full_names
    )


def _build_load_args(spark: SparkSession, options: Namespace) -> dict:
    catalogs = documents.read_documents(
        spark, options.catalog, "catalog_id", optional=True
    )
    return {
        "catalog_files": catalogs,
        "warehouse": _open_writable_warehouse(spark, options),
    }


def _resolve_report_metadata(spark: SparkSession, options: Namespace) -> dict:
    settings = requests.RUN_DEFAULTS
    if options.settings:
        settings = requests.resolve_runs(
            documents.read_runs(spark, options.settings[-1:])
        ).first()
    return {
        name: getattr(options, name) or settings[name]
        for name in ("report_type", "granularity_minutes")
    }


def _get_exit_code(spark: SparkSession, output_dir: str) -> int:
    logs = download.open_download_logs(spark, output_dir)
    status = logs.read("run_status")
    unwritten = logs.read("unwritten_files")
    _show(status.orderBy("run_id"))
    for failures in (logs.read("failed_requests"), unwritten):
        if not failures.isEmpty():
            failures.show(truncate=120)
    return (
        0
        if status.filter("status != 'ok'").isEmpty() and unwritten.isEmpty()
        else EXIT_FAILURE
    )


def _download(spark: SparkSession, options: Namespace) -> int:
    """Download reports to <output>/reports. Fails unless every run downloads all of its stations."""
    download.download_reports(
        **_build_download_args(spark, options),
        output=options.output,
        keep_overwritten=True,
    )
    return _get_exit_code(spark, options.output)


def _run_load(spark: SparkSession, options: Namespace) -> None:
    """Load a directory of reports into the warehouse, creating the warehouse if it does not exist."""
    job_args = _build_load_args(spark, options) | _resolve_report_metadata(
        spark, options
    )
    _show(load.load_folder(options.reports, loaded_at=options.loaded_at, **job_args))


def _run_watch(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load reports added or overwritten since the last run."""
    job_args = _build_load_args(spark, options) | _resolve_report_metadata(
        spark, options
    )
    watching.start_folder_ingestion(
        options.reports, interval=options.interval, **job_args
    ).awaitTermination()


def _run_dashboard(spark: SparkSession, options: Namespace) -> None:
    """Publish the dashboard metrics for every series."""
    network = Warehouse(spark, options.warehouse).read_days(
        options.since, options.until
    )
    _show(dashboard.publish_dashboard(network, options.output).read("totals"))


def _run_refresh(spark: SparkSession, options: Namespace) -> int:
    """Download reports, load them and refresh the dashboard metrics in a single job."""
    job_args = _build_download_args(spark, options) | _build_load_args(spark, options)
    metrics = refresh.full_refresh(
        output=options.output, loaded_at=options.loaded_at or datetime.now(), **job_args
    )
    _show(metrics.read("totals"))
    return _get_exit_code(spark, options.output)


def _run_import(spark: SparkSession, options: Namespace) -> None:
    """Validate the keys of existing Parquet tables and import them as the warehouse's contents."""
    warehouse = _open_writable_warehouse(spark, options)
    warehouse.take_in(Tables(spark, options.tables).network)
    _show(
        integrity.control_totals(warehouse.read()).orderBy(
            "month_start", ascending=False
        )
    )


def _run_series(spark: SparkSession, options: Namespace) -> None:
    """Print or write the statistics, histogram, weekday box plots and data points for one station and monitor."""
    network = Warehouse(spark, options.warehouse).read_days(
        options.since, options.until
    )
    panels = dashboard.serve_selection(network, options.station, options.monitor)
    if options.output:
        panels.write.parquet(options.output)
        return
    sorted_df = panels.fillna("").orderBy(
        F.array_position(F.lit(list(_PANEL_TEMPLATES)), F.col("panel")), "item_no"
    )
    for index, (panel, rows) in enumerate(
        groupby(sorted_df.toLocalIterator(), lambda row: row.panel)
    ):
        if index:
            print(f"\n{panel}")
        for row in rows:
            print(_PANEL_TEMPLATES[panel].format(**row.asDict()))


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query and print its first rows, or write the full result to a new Parquet directory."""
    if options.keep:
        spark = spark.newSession()
        spark.conf.set(OUTPUT_FOLDER_CONF, options.keep)
    result = QUERIES[options.name](spark, options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _run_unused(spark: SparkSession, options: Namespace) -> None:
    """List the superseded subdirectories that a retention job may delete."""
    for path in TableFolder(spark, options.folder).unused_paths():
        print(path)


_DATE_RANGE_OPTIONS = ["--since", "--until"]
_FETCH_OPTIONS = ["--service-url", "--connections", "--replies"]
_LAYOUT_OPTIONS = ["--period", "--shards", "--full-names"]
_LOAD_OPTIONS = [
    *_LAYOUT_OPTIONS,
    "--catalog",
    "--settings",
    "--report-type",
    "--granularity-minutes",
]

# Command name -> (handler, required options, other accepted arguments).
_COMMANDS = {
    "download": (_download, ["--settings", "--roster", "--output"], _FETCH_OPTIONS),
    "load": (_run_load, ["--reports", "--warehouse"], [*_LOAD_OPTIONS, "--loaded-at"]),
    "watch": (_run_watch, ["--reports", "--warehouse"], [*_LOAD_OPTIONS, "--interval"]),
    "dashboard": (_run_dashboard, ["--warehouse", "--output"], _DATE_RANGE_OPTIONS),
    "refresh": (
        _run_refresh,
        ["--settings", "--roster", "--warehouse", "--output"],
        [*_FETCH_OPTIONS, *_LAYOUT_OPTIONS, "--catalog", "--loaded-at"],
    ),
    "import": (_run_import, ["--tables", "--warehouse"], _LAYOUT_OPTIONS),
    "series": (
        _run_series,
        ["--warehouse"],
        ["--station", "--monitor", *_DATE_RANGE_OPTIONS, "--output"],
    ),
    "query": (_run_query, ["--tables"], ["name", "--output", "--keep"]),
    "unused": (_run_unused, [], ["folder"]),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stationflow", description=__doc__)
    parser.add_argument(
        "--master",
        help="the Spark master; by default that of spark-submit, or this machine",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, required_options, other_options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required_options:
            subparser.add_argument(option, required=True, **_OPTIONS[option])
        for option in other_options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name:<28}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        return options.run(build_session(options.master), options) or 0
    except StationflowError as error:
        print(f"error: {error}", file=sys.stderr)
        return EXIT_FAILURE
