"""The download job: fetches the reports specified by run settings and rosters into a folder of report files."""

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import configuration, reports, requests
from stationflow.schema import REQUEST_KEY
from stationflow.sources import report_folder
from stationflow.sources.scratch import materialize, scratch_scope
from stationflow.sources.table_folder import TableFolder
from stationflow.sources.transport import Transport


def get_reports_folder(output: str) -> str:
    """Return the path of the report folder under ``output``."""
    return f"{output}/reports"


def open_download_logs(spark: SparkSession, output: str) -> TableFolder:
    """Open the download job's log tables under ``output``."""
    return TableFolder(spark, f"{output}/records")


def get_landed_files(downloads: DataFrame) -> DataFrame:
    """Return the files that land in the report folder: saved downloads deduplicated by name, keeping the latest run."""
    return reports.deduplicate_readings(
        downloads.filter("saved"), key=["file_name"], order=["run_id"], payload=["body"]
    )


def _land_reports(
    downloads: DataFrame, folder: str, keep_overwritten: bool
) -> DataFrame:
    latest = get_landed_files(downloads)
    if not keep_overwritten:
        return report_folder.write_reports(latest, folder)
    # Archive the overwritten versions first, so that a folder watcher never sees an older version after a newer one.
    overwritten = downloads.filter("saved").join(
        latest, ["file_name", "run_id"], "left_anti"
    )
    return report_folder.archive_overwritten(overwritten, folder).unionByName(
        report_folder.write_reports(latest, folder)
    )


def download_reports(
    runs: DataFrame,
    roster_files: DataFrame,
    transport: Transport,
    output: str,
    keep_overwritten: bool = False,
) -> TableFolder:
    """Send each fetchable request once and write the raw responses to :func:`get_reports_folder`.

    If several runs share a file name, the latest run's response is kept. ``keep_overwritten`` archives the others for
    the job that watches the folder. Returns the job's log tables, stored in ``<output>/records``:

    * ``invalid_runs``, ``unknown_stations`` and ``unreadable_rosters``, written before anything is fetched;
    * ``downloads``, the outcome and response body of each request, which all later steps read;
    * ``failed_tries``, ``failed_requests`` (with the last error), ``unwritten_files`` (with the write error) and
      ``run_status``.
    """
    logs = open_download_logs(runs.sparkSession, output)
    with scratch_scope(runs.sparkSession):
        roster = materialize(configuration.parse_station_roster(roster_files))
        logs.commit(
            {
                "invalid_runs": requests.resolve_runs(runs)
                .filter("NOT valid")
                .select(runs.columns),
                "unknown_stations": requests.unknown_stations(runs, roster),
                "unreadable_rosters": configuration.find_malformed_documents(
                    roster_files
                ),
            }
        )
        logs.commit(
            {
                "downloads": transport.fetch(
                    requests.build_request_manifest(runs, roster)
                )
            }
        )
        downloads = logs.read("downloads")
        failed_attempts = requests.get_failed_attempts(downloads)
        last_errors = failed_attempts.filter("gave_up").selectExpr(
            *REQUEST_KEY, "coalesce(message, cause) AS error"
        )
        failed_requests = downloads.filter("NOT saved").select(
            *REQUEST_KEY, "attempts", "status_code"
        )
        logs.commit(
            {
                "unwritten_files": lambda: _land_reports(
                    downloads, get_reports_folder(output), keep_overwritten
                ),
                "failed_tries": failed_attempts,
                "failed_requests": failed_requests.join(
                    last_errors, REQUEST_KEY, "left"
                ),
                "run_status": lambda: requests.run_status(runs, roster, downloads),
            }
        )
    return logs
