"""Hourly views of the fact table, used as the input to most analyses."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions import numbers, wall_time
from stationflow.schema import AVERAGE_REPORT_TYPE, HOURLY_GRANULARITY, READING_KEY

FINE_PARTICLES = "PM2.5"
COARSE_PARTICLES = "PM10"


def _filter_on_the_hour(measurements: DataFrame) -> DataFrame:
    averages = measurements.filter(
        f"report_type = '{AVERAGE_REPORT_TYPE}' AND granularity_minutes = {HOURLY_GRANULARITY}"
    )
    with_hour_start = averages.select(
        *READING_KEY,
        "value",
        wall_time.start_of_hour("measured_at").alias("whole_hour"),
    )
    return with_hour_start.filter("measured_at = whole_hour").drop("whole_hour")


def _with_epoch_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("hour", wall_time.to_epoch_hour("measured_at"))


def hourly_slots(measurements: DataFrame) -> DataFrame:
    """Return the hourly averages timestamped on the hour, regardless of ``value``, with their epoch ``hour``."""
    return _with_epoch_hour(_filter_on_the_hour(measurements))


def hourly_readings(measurements: DataFrame) -> DataFrame:
    """Return the hourly slots that have a finite value."""
    return hourly_slots(measurements.filter(numbers.is_finite("value")))


def labelled_readings(
    measurements: DataFrame, monitors: DataFrame, labels: Iterable[str] | None = None
) -> DataFrame:
    """Return hourly readings with their ``monitor_name``, filtered to ``labels`` (by default, all non-null labels)."""
    label_col = F.col("monitor_name")
    selected_monitors = monitors.filter(
        label_col.isNotNull() if labels is None else label_col.isin(*labels)
    ).select("monitor_code", label_col)
    return _with_epoch_hour(
        _filter_on_the_hour(measurements.filter(numbers.is_finite("value"))).join(
            selected_monitors, "monitor_code"
        )
    )


def concentrations(
    measurements: DataFrame,
    monitors: DataFrame,
    labels: Iterable[str] = (FINE_PARTICLES,),
) -> DataFrame:
    """Return labelled readings of non-negative quantities, dropping negative values (the service's error codes)."""
    return labelled_readings(measurements, monitors, labels).filter("value >= 0")


def station_levels(readings: DataFrame) -> DataFrame:
    """Average ``value`` per station, label and hour, across the station's monitors with that label."""
    return readings.groupBy("station_id", "monitor_name", "hour").agg(
        F.avg("value").alias("value")
    )


def pivot_station_levels(readings: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot station levels to one row per station and hour. ``columns`` maps each output column to its label."""
    label_col = F.col("monitor_name")
    value_col = F.col("value")
    level_aggs = [
        F.avg(F.when(label_col == label, value_col)).alias(name)
        for name, label in columns.items()
    ]
    pivoted = readings.groupBy("station_id", "hour").agg(*level_aggs)
    return pivoted.select(
        "station_id",
        wall_time.from_epoch_hour("hour").alias("measured_at"),
        "hour",
        *columns,
    )
