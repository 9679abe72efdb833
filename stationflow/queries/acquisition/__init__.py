"""Queries for rosters, the catalogue, requests and downloads. Recorded responses replace the live report service."""

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import configuration, requests
from stationflow.plans import download, inputs
from stationflow.schema import REQUEST_KEY
from stationflow.sources import report_folder
from stationflow.sources.scratch import materialize, new_scratch_path
from stationflow.sources.table_folder import TableFolder
from stationflow.sources.tables import Tables
from stationflow.sources.transport import ReplayTransport


def _read_runs_and_roster(tables: Tables) -> tuple[DataFrame, DataFrame]:
    return tables["download_runs"], configuration.parse_station_roster(
        tables["roster_files"]
    )


def _download(spark: SparkSession, data_dir: str) -> TableFolder:
    tables = Tables(spark, data_dir)
    transport = ReplayTransport(tables["service_replies"])
    output = new_scratch_path(spark, "downloads")
    return download.download_reports(
        tables["download_runs"], tables["roster_files"], transport, output
    )


def station_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations in each roster and the monitor codes to request for them."""
    return inputs.read_roster(Tables(spark, data_dir)["roster_files"])


def monitor_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current label and unit of each monitor code in the catalogue."""
    return inputs.read_catalog(Tables(spark, data_dir)["catalog_files"])


def config_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which monitor codes are requested, catalogued, registered and have data, and flag stale stored labels."""
    tables = Tables(spark, data_dir)
    return configuration.reconcile_config(
        configuration.parse_station_roster(tables["roster_files"]),
        configuration.parse_monitor_catalog(tables["catalog_files"]),
        tables["monitors"],
        tables["measurements"],
    )


def selected_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations in each run that can be fetched using its roster."""
    fetchable = requests.get_fetchable_stations(
        *_read_runs_and_roster(Tables(spark, data_dir))
    )
    return fetchable.select(*REQUEST_KEY, "station_name", "n_monitors")


def unknown_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations in each run that cannot be fetched using its roster."""
    return requests.unknown_stations(*_read_runs_and_roster(Tables(spark, data_dir)))


def request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's monitor codes, time range in ticks, granularity, report type and pagination."""
    manifest = requests.build_request_manifest(
        *_read_runs_and_roster(Tables(spark, data_dir))
    )
    return manifest.drop("max_attempts", "sleep_seconds", "file_name", "parameters")


def request_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the query string of each request, one row per parameter."""
    manifest = requests.build_request_manifest(
        *_read_runs_and_roster(Tables(spark, data_dir))
    )
    return manifest.selectExpr(*REQUEST_KEY, "explode(parameters) AS (parameter, text)")


def report_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each request after retries, without writing report files."""
    tables = Tables(spark, data_dir)
    manifest = requests.build_request_manifest(*_read_runs_and_roster(tables))
    return ReplayTransport(tables["service_replies"]).fetch(manifest).drop("failures")


def download_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each run downloaded all its stations and, if not, its first failure."""
    tables = Tables(spark, data_dir)
    runs = tables["download_runs"]
    roster = materialize(configuration.parse_station_roster(tables["roster_files"]))
    downloads = ReplayTransport(tables["service_replies"]).fetch(
        requests.build_request_manifest(runs, roster)
    )
    return requests.run_status(runs, roster, downloads)


def download_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the download job and return its log of all requests."""
    return _download(spark, data_dir).read("downloads").drop("failures")


def request_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the download job and return its log of failed attempts and their causes."""
    return _download(spark, data_dir).read("failed_tries")


def report_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fetched reports to a landing folder and return its contents."""
    folder = new_scratch_path(spark, "reports")
    report_folder.write_reports(
        download.get_landed_files(report_fetch(spark, data_dir)), folder
    )
    return report_folder.read_reports(spark, folder).select("file_name", "body")


def backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour ranges that were never loaded for each station."""
    return requests.find_backfill_ranges(Tables(spark, data_dir)["measurements"])


def backfill_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new download runs that would backfill the hours that were never loaded."""
    tables = Tables(spark, data_dir)
    runs, roster = _read_runs_and_roster(tables)
    last_run_id = runs.selectExpr("greatest(max(run_id), 0)").first()[0]
    return requests.build_backfill_runs(tables["measurements"], roster, last_run_id)
