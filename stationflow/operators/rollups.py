"""Aggregations of hourly readings for analysis: daily rollups, rolling means and a pivot by quantity."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions import wall_time
from stationflow.operators import hourly
from stationflow.schema import READING_KEY, SENSOR_KEY
from stationflow.toolkit.hours import build_sliced_window

# Maps each column of the analysis table to its monitor label.
MATRIX_COLUMNS = {
    "pm25": "PM2.5",
    "pm10": "PM10",
    "o3": "O3",
    "no2": "NO2",
    "co": "CO",
    "so2": "SO2",
    "air_temp": "Air Temp",
    "humidity": "Humidity",
    "wind_speed": "Wind Speed",
    "rain": "Rain",
}

# Maps each rolling window length in hours to the minimum number of readings required for a mean.
ROLLING_WINDOW_MIN_READINGS = {8: 6, 24: 18}


def daily_rollup(measurements: DataFrame) -> DataFrame:
    """Aggregate hourly readings per sensor and day: count, mean, min, max and the earliest time of the max."""
    return (
        hourly.hourly_readings(measurements)
        .groupBy(*SENSOR_KEY, wall_time.date_of("measured_at").alias("reading_date"))
        .agg(
            F.count("*").alias("n_hours"),
            F.avg("value").alias("mean"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.expr("min(struct(-value, measured_at)).measured_at").alias("peak_at"),
        )
    )


def station_hour_matrix(
    measurements: DataFrame,
    monitors: DataFrame,
    columns: Mapping[str, str] = MATRIX_COLUMNS,
) -> DataFrame:
    """Pivot hourly readings to one row per station and hour, with one column for the mean level of each quantity."""
    readings = hourly.labelled_readings(measurements, monitors, columns.values())
    return hourly.pivot_station_levels(readings, columns).drop("hour")


def rolling_means(
    measurements: DataFrame,
    min_readings_by_window: Mapping[int, int] = ROLLING_WINDOW_MIN_READINGS,
) -> DataFrame:
    """Add the count and mean of each trailing window to every hourly reading. Windows are time-based, not row-based."""
    readings, hour_window = build_sliced_window(
        hourly.hourly_readings(measurements),
        SENSOR_KEY,
        back=max(min_readings_by_window) - 1,
    )
    window_cols, output_exprs = {}, []
    for hours, min_readings in min_readings_by_window.items():
        window = hour_window.rangeBetween(1 - hours, 0)
        count_col = f"n_{hours}h"
        mean_col = f"mean_{hours}h"
        window_cols |= {
            count_col: F.count("*").over(window),
            mean_col: F.avg("value").over(window),
        }
        output_exprs += [
            count_col,
            f"IF({count_col} >= {min_readings}, {mean_col}, NULL) AS {mean_col}",
        ]
    return (
        readings.withColumns(window_cols)
        .filter("own")
        .selectExpr(*READING_KEY, "value", *output_exprs)
    )
