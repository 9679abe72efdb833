"""Rollups and sketch-based approximate aggregations of the fact table."""

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import approximate, reports, rollups, series
from stationflow.plans import daily_table
from stationflow.queries import read_facts_and_monitors, create_output_folder
from stationflow.sources.tables import Tables


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the daily rollup table."""
    folder = create_output_folder(spark, "daily")
    return daily_table.build_daily_table(
        Tables(spark, data_dir)["measurements"], folder
    )


def daily_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily rollup table, refresh it incrementally from the reports, and return the affected days."""
    tables = Tables(spark, data_dir)
    folder = create_output_folder(spark, "daily")
    daily_table.build_daily_table(tables["measurements"], folder)
    readings = reports.with_report_metadata(reports.parse_readings(tables.reports))
    return daily_table.refresh_daily_table(tables["measurements"], readings, folder)


def station_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot measurements to one row per station and hour, with one column per measured quantity."""
    return rollups.station_hour_matrix(*read_facts_and_monitors(spark, data_dir))


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 8-hour and 24-hour means for each sensor."""
    return rollups.rolling_means(Tables(spark, data_dir)["measurements"])


def approx_series_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate quartiles and 98th percentile of each series."""
    return approximate.series_quantiles(
        series.series_points(Tables(spark, data_dir).network)
    )


def approx_network_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of active stations and monitors per day and trailing week."""
    return approximate.network_activity(Tables(spark, data_dir)["measurements"])


def merged_label_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sketch per monitor label and day, then merge the stored sketches into monthly and all-time percentiles."""
    tables = Tables(spark, data_dir)
    folder = create_output_folder(spark, "sketches")
    folder.commit(
        {
            "label_sketches": approximate.daily_label_sketches(
                tables["measurements"], tables["monitors"]
            )
        }
    )
    return approximate.merge_label_sketches(folder.read("label_sketches"))
