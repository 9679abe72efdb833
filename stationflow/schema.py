"""Table schemas and grouping keys for the sensor network.

A station has monitors. Each monitor has its own code and a label, such as ``PM2.5``, that is shared across stations.
All timestamps are wall-clock times without a time zone.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

SCHEMAS = {
    "measurements": (
        "id BIGINT, station_id BIGINT, monitor_code STRING, measured_at TIMESTAMP_NTZ, value DOUBLE, "
        "report_type STRING, granularity_minutes INT, created_at TIMESTAMP_NTZ"
    ),
    "stations": "station_id BIGINT, station_name STRING, created_at TIMESTAMP_NTZ",
    "monitors": "monitor_id BIGINT, monitor_code STRING, monitor_name STRING, unit STRING",
    "report_files": "file_name STRING, body STRING, landed_at TIMESTAMP_NTZ",
    "catalog_files": "catalog_id BIGINT, body STRING",
    "roster_files": "roster_id BIGINT, body STRING",
    "download_runs": (
        "run_id BIGINT, roster_id BIGINT, station_ids ARRAY<BIGINT>, time_from STRING, time_to STRING, "
        "granularity_minutes INT, report_type STRING, take INT, page_size INT, max_attempts INT, sleep_seconds INT"
    ),
    "service_replies": "run_id BIGINT, station_id BIGINT, attempt INT, status_code INT, body STRING",
    "series_picks": "pick_id BIGINT, station_name STRING, monitor_name STRING, picked_at TIMESTAMP_NTZ",
}

# Identifies one instrument at one station.
SENSOR_KEY = ["station_id", "monitor_code"]
# Identifies a dashboard series. Stations with the same name, and monitors with the same label, are grouped together.
SERIES_KEY = ["station_name", "monitor_name"]
READING_KEY = [*SENSOR_KEY, "measured_at"]
FACT_KEY = [*READING_KEY, "report_type"]
SENSOR_DAY_KEY = [*SENSOR_KEY, "reading_date"]
REQUEST_KEY = ["run_id", "station_id"]

# Reports default to hourly averages unless their settings specify otherwise.
AVERAGE_REPORT_TYPE = "Average"
HOURLY_GRANULARITY = 60


class Network(NamedTuple):
    """The fact table and its two dimension tables."""

    measurements: DataFrame
    stations: DataFrame
    monitors: DataFrame
