"""Queries for each stage of parsing raw reports into readings, plus ingestion audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions import file_names, numbers
from stationflow.operators import reports
from stationflow.schema import FACT_KEY
from stationflow.sources.report_sizes import estimate_readings
from stationflow.sources.scratch import new_scratch_path
from stationflow.sources.tables import Tables

_ROW_KEY = ["file_name", "row_pos"]


def _read_decoded_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.decode_reports(Tables(spark, data_dir).reports)


def report_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the report files eligible for loading, with their size in bytes."""
    files = Tables(spark, data_dir)["report_files"].filter(
        file_names.is_report_file("file_name")
    )
    return files.selectExpr(
        "file_name", "landed_at", "bigint(octet_length(body)) AS n_bytes"
    )


def report_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the station ID and names from each valid report file name."""
    return (
        reports.identify_report_files(Tables(spark, data_dir)["report_files"])
        .filter("station_id IS NOT NULL")
        .select(
            "file_name",
            "station_id",
            file_names.short_station_name("file_name").alias("station_name"),
            file_names.full_station_name("file_name").alias("full_name"),
        )
    )


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide-format rows of all parseable reports, including footer rows."""
    return reports.wide_rows(_read_decoded_reports(spark, data_dir)).select(
        *_ROW_KEY, "time_text", F.size("cells").alias("n_keys")
    )


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide-format rows whose timestamp matches the expected format."""
    return reports.filter_valid_rows(report_rows(spark, data_dir))


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide-format rows with a valid timestamp, rolling hour 24 over to the next day."""
    return reports.normalize_timestamps(report_rows(spark, data_dir))


def unpivot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the valid rows to one row per monitor, flagging cells that hold a missing-value marker."""
    cells = reports.extract_readings(_read_decoded_reports(spark, data_dir))
    return cells.select(
        *_ROW_KEY,
        "monitor_code",
        "measured_at",
        numbers.is_missing_marker("cell").alias("blank")
    )


def report_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all report readings with their cleaned values."""
    readings = reports.extract_readings(_read_decoded_reports(spark, data_dir))
    return readings.select(
        *_ROW_KEY, "monitor_code", "station_id", "measured_at", "value"
    )


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by sensor and timestamp, and label them as hourly averages."""
    n_rows = estimate_readings(Tables(spark, data_dir)["report_files"])
    latest = reports.with_report_metadata(
        reports.deduplicate_readings(report_readings(spark, data_dir), n_rows=n_rows)
    )
    return latest.select(*FACT_KEY, "granularity_minutes", "value", *_ROW_KEY)
