"""Data quality checks on the stored tables: orphan records, silently mixed series, completeness and delivery delays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions import numbers, wall_time
from stationflow.operators import hourly, reports, series
from stationflow.schema import SENSOR_KEY, SERIES_KEY, Network
from stationflow.sources.scratch import materialize
from stationflow.toolkit.skew import with_join_hint, skew_safe_join

# Columns whose values can be mixed within a series, keyed by the name of their distinct count column.
_DISTINCT_COUNT_COLUMNS = {
    "n_stations": "station_id",
    "n_codes": "monitor_code",
    "n_units": "unit",
    "n_report_types": "report_type",
    "n_granularities": "granularity_minutes",
}


def _with_orphan_flags(sensors: DataFrame, network: Network) -> DataFrame:
    return (
        sensors.join(
            network.stations.selectExpr("station_id", "true AS has_station"),
            "station_id",
            "left",
        )
        .join(
            network.monitors.selectExpr("monitor_code", "true AS has_monitor"),
            "monitor_code",
            "left",
        )
        .selectExpr(
            *sensors.columns,
            "has_station IS NULL AS no_station",
            "has_monitor IS NULL AS no_monitor",
        )
    )


def control_totals(network: Network) -> DataFrame:
    """Compute monthly control totals for reconciling copies of the tables.

    ``n_linked`` counts the facts that have both a matching station and a matching monitor.
    """
    per_sensor = network.measurements.groupBy(
        *SENSOR_KEY, wall_time.month_of("measured_at").alias("month_start")
    ).agg(
        F.count("*").alias("facts"),
        F.count("value").alias("filled"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.min("measured_at").alias("first_at"),
        F.max("measured_at").alias("last_at"),
    )
    return (
        _with_orphan_flags(per_sensor, network)
        .groupBy("month_start")
        .agg(
            F.sum("facts").alias("n_facts"),
            F.sum("filled").alias("n_values"),
            F.count_distinct("station_id").alias("n_stations"),
            F.count_distinct("monitor_code").alias("n_monitors"),
            F.expr("sum(IF(no_station OR no_monitor, 0, facts))").alias("n_linked"),
            F.min("min_id").alias("min_id"),
            F.max("max_id").alias("max_id"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )


def find_integrity_violations(network: Network) -> DataFrame:
    """Find sensors with a missing station or monitor, another station's code, only nulls, or any non-finite value."""
    per_sensor = network.measurements.groupBy(*SENSOR_KEY).agg(
        F.count("*").alias("n_facts"),
        F.count("value").alias("n_values"),
        F.count_if(~numbers.is_finite("value")).alias("n_non_finite"),
    )
    expected_prefix = F.format_string(f"{reports.MONITOR_PREFIX}%s_", "station_id")
    return (
        _with_orphan_flags(per_sensor, network)
        .withColumn("foreign_code", ~F.col("monitor_code").startswith(expected_prefix))
        .filter(
            "no_station OR no_monitor OR foreign_code OR n_values = 0 OR n_non_finite > 0"
        )
    )


def find_mixed_series(network: Network) -> DataFrame:
    """Find series that mix stations, monitors, units, report types or granularities. Null counts as a distinct value.

    ``n_shared_instants`` is the number of timestamps at which such a series has more than one point.
    """
    feed_counts = (
        series.filter_finite_readings(network.measurements)
        .groupBy(*SENSOR_KEY, "report_type", "granularity_minutes")
        .count()
    )
    distinct_counts = [
        F.count_distinct(F.struct(column)).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    ]
    per_series = (
        series.filter_named_series(feed_counts, network)
        .groupBy(*SERIES_KEY)
        .agg(F.sum("count").alias("n"), *distinct_counts)
    )
    mixed_series = with_join_hint(
        materialize(per_series.filter(F.greatest(*_DISTINCT_COUNT_COLUMNS) > 1))
    )
    duplicate_timestamp_counts = (
        skew_safe_join(
            series.series_points(network), mixed_series, SERIES_KEY, "left_semi"
        )
        .groupBy(*SERIES_KEY, "measured_at")
        .count()
        .groupBy(*SERIES_KEY)
        .agg(F.count_if(F.col("count") > 1).alias("n_shared_instants"))
    )
    return mixed_series.join(duplicate_timestamp_counts, SERIES_KEY)


def monthly_completeness(measurements: DataFrame) -> DataFrame:
    """Count expected, reported and valid hours per sensor and month, from the sensor's first hourly slot to its last.

    Months in that range with no slots also get a row. ``capture`` is the ratio of valid to expected hours.
    """
    monthly_counts = (
        hourly.hourly_slots(measurements)
        .groupBy(*SENSOR_KEY, wall_time.month_of("measured_at").alias("month"))
        .agg(
            F.count("*").alias("slots"),
            F.count_if(numbers.is_finite("value")).alias("usable"),
            F.min("measured_at").alias("first_at"),
            F.max("measured_at").alias("last_at"),
        )
    )
    sensor_window = Window.partitionBy(*SENSOR_KEY)
    next_reported_month = F.coalesce(
        F.lead("month").over(sensor_window.orderBy("month")), F.add_months("month", 1)
    )
    all_months = monthly_counts.withColumns(
        {
            "service_start": wall_time.to_epoch_hour(
                F.min("first_at").over(sensor_window)
            ),
            "service_end": wall_time.to_epoch_hour(F.max("last_at").over(sensor_window))
            + 1,
            "until": F.add_months(next_reported_month, -1),
        }
    ).selectExpr(
        "*", "explode(sequence(0, int(months_between(until, month)))) AS later"
    )
    hour_counts = all_months.selectExpr(
        *SENSOR_KEY,
        "add_months(month, later) AS month_start",
        "bigint(least(unix_date(add_months(month, later + 1)) * 24, service_end)"
        " - greatest(unix_date(add_months(month, later)) * 24, service_start)) AS expected_hours",
        "IF(later = 0, slots, 0) AS reported_hours",
        "IF(later = 0, usable, 0) AS valid_hours",
    )
    return hour_counts.withColumn("capture", F.expr("valid_hours / expected_hours"))


def delivery_delays(measurements: DataFrame, late_after_hours: int = 48) -> DataFrame:
    """Summarize the delay from measurement to last write, and count late-arriving facts, per station and month.

    This shows how long a month's figures keep changing, and which stations lag or are often corrected.
    """
    delay = wall_time.hours_between("measured_at", "created_at")
    return (
        measurements.withColumn("delay", delay)
        .groupBy("station_id", wall_time.month_of("measured_at").alias("month_start"))
        .agg(
            F.count("*").alias("n_facts"),
            F.count_if(F.col("delay") > late_after_hours).alias("n_late"),
            F.avg("delay").alias("mean_delay_hours"),
            F.max("delay").alias("max_delay_hours"),
            F.max("created_at").alias("last_written_at"),
        )
    )
