"""Download planning: build service requests from run settings and rosters, and report the status of each run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions import file_names, wall_time
from stationflow.operators import hourly
from stationflow.schema import AVERAGE_REPORT_TYPE, HOURLY_GRANULARITY, REQUEST_KEY
from stationflow.sources.scratch import materialize
from stationflow.toolkit.hours import find_hour_gaps
from stationflow.toolkit.ranking import assign_ids

# Default values for settings that a run omits.
RUN_DEFAULTS = {
    "granularity_minutes": HOURLY_GRANULARITY,
    "report_type": AVERAGE_REPORT_TYPE,
    "take": 0,
    "page_size": 0,
    "max_attempts": 3,
    "sleep_seconds": 2,
}


def resolve_runs(runs: DataFrame) -> DataFrame:
    """Fill in defaults, add the tick bounds, and flag runs as ``valid`` if they have a station list and both times parse."""
    tick_bounds = {
        "from_ticks": wall_time.to_ticks(wall_time.parse_setting_time("time_from")),
        "to_ticks": wall_time.to_ticks(wall_time.parse_setting_time("time_to")),
    }
    is_valid = F.expr(
        "station_ids IS NOT NULL AND from_ticks IS NOT NULL AND to_ticks IS NOT NULL"
    )
    return (
        runs.fillna(RUN_DEFAULTS).withColumns(tick_bounds).withColumn("valid", is_valid)
    )


def _get_requested_stations(runs: DataFrame, roster: DataFrame) -> DataFrame:
    """Return one row per run and distinct station id, with its first ``list_pos``, roster entry and any ``problem``."""
    requested_stations = (
        runs.selectExpr(
            "run_id", "roster_id", "posexplode(station_ids) AS (list_pos, station_id)"
        )
        .groupBy("run_id", "roster_id", "station_id")
        .agg(F.min("list_pos").alias("list_pos"))
    )
    problem = F.when(F.isnull("station_name"), "not_in_roster").when(
        F.isnull("monitors"), "no_monitors"
    )
    return requested_stations.join(
        roster, ["roster_id", "station_id"], "left"
    ).withColumn("problem", problem)


def get_fetchable_stations(runs: DataFrame, roster: DataFrame) -> DataFrame:
    """Return each run's distinct stations that have monitors in its roster, with the run settings and roster entry."""
    requested_stations = runs.selectExpr(
        "*", "explode(array_distinct(station_ids)) AS station_id"
    ).drop("station_ids")
    return requested_stations.join(
        roster.filter("monitors IS NOT NULL"), ["roster_id", "station_id"]
    )


def unknown_stations(runs: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the requested stations that cannot be fetched, with the reason: ``not_in_roster`` or ``no_monitors``."""
    unfetchable = _get_requested_stations(runs, roster).filter(
        "problem IS NOT NULL AND station_id IS NOT NULL"
    )
    return unfetchable.select(*REQUEST_KEY, "list_pos", "problem")


def query_parameters() -> Column:
    """Build a request's query parameters as a map. The service defines the names and constants; lists are JSON-encoded."""
    parameters = {
        "ListStationId": "to_json(array(station_id))",
        "ListMonitorIds": "to_json(monitor_ids)",
        "FDate": "from_ticks",
        "TDate": "to_ticks",
        "TB": "to_json(array(string(granularity_minutes)))",
        "ToTB": "granularity_minutes",
        "ReportType": "report_type",
        "first": "true",
        "take": "take",
        "skip": "skip",
        "page": "page",
        "pageSize": "page_size",
        "ListStationsNames": "IF(station_name IS NULL, NULL, to_json(array(station_name)))",
    }
    map_entries = ", ".join(
        f"'{name}', string({value})" for name, value in parameters.items()
    )
    return F.expr(f"map_filter(map({map_entries}), (name, value) -> value IS NOT NULL)")


def build_request_manifest(runs: DataFrame, roster: DataFrame) -> DataFrame:
    """Build one request per valid run and fetchable station, with query parameters, retry settings and output file name."""
    requests = get_fetchable_stations(
        resolve_runs(runs).filter("valid"), roster
    ).select(
        *REQUEST_KEY,
        F.expr("nullif(station_name, '') AS station_name"),
        F.expr("monitors AS monitor_ids"),
        "from_ticks",
        "to_ticks",
        "granularity_minutes",
        "report_type",
        "take",
        "page_size",
        F.expr("0 AS skip"),
        F.expr("1 AS page"),
        "max_attempts",
        "sleep_seconds",
        file_names.report_file_name(
            "station_id", "station_name", "time_from", "time_to"
        ).alias("file_name"),
    )
    return requests.withColumn("parameters", query_parameters())


def get_failed_attempts(downloads: DataFrame) -> DataFrame:
    """Return one row per failed download attempt, with the HTTP response as ``message``, or a ``cause`` if none arrived.

    ``recovered`` is true if a later attempt succeeded, and ``gave_up`` is true if this was the last attempt allowed.
    """
    downloads_with_failures = downloads.withColumn(
        "n_failed", F.expr("attempts - int(saved)")
    ).filter("n_failed > 0")
    failed_attempts = downloads_with_failures.selectExpr(
        "*", "explode(sequence(1, n_failed)) AS attempt"
    )
    return failed_attempts.withColumn(
        "failure", F.expr("failures[attempt]")
    ).selectExpr(
        *REQUEST_KEY,
        "attempt",
        "failure.status_code",
        "concat('HTTP ', failure.status_code, ': ', coalesce(failure.body, '')) AS message",
        "IF(failure.status_code IS NULL, coalesce(failure.cause, 'No answer is on record.'), NULL) AS cause",
        "saved AS recovered",
        "attempt = attempts AS gave_up",
    )


def run_status(runs: DataFrame, roster: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return each run's status: ``ok``, ``bad_settings``, or the failure reason of the first listed station that failed.

    ``stations_passed`` counts the list elements before that station.
    """
    download_results = downloads.select(*REQUEST_KEY, "saved")
    first_failures = (
        _get_requested_stations(runs, roster)
        .join(download_results, REQUEST_KEY, "left")
        .withColumn(
            "problem", F.expr("coalesce(problem, IF(saved, NULL, 'fetch_failed'))")
        )
        .filter("problem IS NOT NULL")
        .groupBy("run_id")
        .agg(F.min(F.struct("list_pos", "station_id", "problem")).alias("failure"))
    )
    return (
        resolve_runs(runs)
        .join(first_failures, "run_id", "left")
        .selectExpr(
            "run_id",
            "IF(valid, coalesce(failure.problem, 'ok'), 'bad_settings') AS status",
            "IF(valid, failure.station_id, NULL) AS failed_station_id",
            "IF(valid, coalesce(failure.list_pos, size(station_ids)), 0) AS stations_passed",
        )
    )


def find_backfill_ranges(measurements: DataFrame) -> DataFrame:
    """Find the time ranges to backfill: gaps between a station's loaded hours in which it has no hourly rows.

    A row with a null value counts as loaded, since the service did respond for that hour.
    """
    gaps = find_hour_gaps(hourly.hourly_slots(measurements), ["station_id"])
    ranges = gaps.select(
        "station_id",
        wall_time.from_epoch_hour("first_hour").alias("time_from"),
        wall_time.from_epoch_hour("last_hour").alias("time_to"),
        "n_hours",
    )
    tick_bounds = {
        "from_ticks": wall_time.to_ticks("time_from"),
        "to_ticks": wall_time.to_ticks("time_to"),
    }
    return ranges.withColumns(tick_bounds)


def build_backfill_runs(
    measurements: DataFrame,
    roster: DataFrame,
    last_run_id: int,
    max_hours: int = 31 * 24,
) -> DataFrame:
    """Build download job runs for the ranges of :func:`find_backfill_ranges`, with ids starting after ``last_run_id``.

    Each range is split into runs of at most ``max_hours``, since a report is parsed by a single task. Each run uses the
    latest roster with monitors for its station. If there is none, ``roster_id`` is null, so the download reports the
    station as unknown.
    """
    latest_rosters = (
        roster.filter("n_monitors > 0")
        .groupBy("station_id")
        .agg(F.max("roster_id").alias("roster_id"))
    )
    chunks = find_hour_gaps(
        hourly.hourly_slots(measurements), ["station_id"]
    ).selectExpr(
        "station_id",
        "last_hour",
        f"explode(sequence(first_hour, last_hour, {max_hours})) AS start",
    )
    chunks = chunks.withColumn(
        "end", F.least(F.col("start") + (max_hours - 1), F.col("last_hour"))
    )
    runs = assign_ids(
        materialize(chunks), "run_id", ["station_id", "start"], last_run_id
    )
    return runs.join(latest_rosters, "station_id", "left").select(
        "run_id",
        "roster_id",
        F.array("station_id").alias("station_ids"),
        wall_time.format_setting_time(wall_time.from_epoch_hour("start")).alias(
            "time_from"
        ),
        wall_time.format_setting_time(wall_time.from_epoch_hour("end")).alias(
            "time_to"
        ),
        *[F.lit(default).alias(name) for name, default in RUN_DEFAULTS.items()],
    )
