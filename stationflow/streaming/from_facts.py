"""Streaming jobs over fact streams joined to static dimensions.

Series totals and latest conditions are streaming aggregations with one state entry per sensor, which Spark checkpoints
with the stream's progress. Episodes accumulate over time, so they are stored in tables partitioned by day, and a
micro-batch overwrites only the partitions it changes. In both cases, a restart neither loses nor duplicates rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationflow.functions import numbers, wall_time
from stationflow.operators import hourly, series
from stationflow.schema import AVERAGE_REPORT_TYPE, SENSOR_KEY, SERIES_KEY, Network
from stationflow.sources.scratch import materialize, persisted
from stationflow.sources.table_folder import PartitionedRows, TableFolder
from stationflow.streaming import runner
from stationflow.toolkit.skew import skew_safe_join


def _start_snapshot_sink(
    state: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output: TableFolder,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that overwrites a table after each micro-batch with ``transform`` applied to the full state."""

    def overwrite_table(snapshot: DataFrame, _batch_id: int) -> None:
        with persisted(snapshot):
            output.commit({name: transform(snapshot)})

    return runner.start(state, overwrite_table, output.root, "complete", interval)


def start_series_totals(
    network: Network, output: TableFolder, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``series_totals``: each series' count, mean, sample standard deviation, min, max and time range.

    State is kept per sensor and rolled up on output, which avoids joining facts on station, a potential hot key.
    """
    per_sensor = series.filter_finite_readings(network.measurements).groupBy(
        *SENSOR_KEY
    )
    moments = per_sensor.agg(
        *series.sensor_agg_exprs(), F.var_pop("value").alias("variance")
    )

    def roll_up_to_series(sensors: DataFrame) -> DataFrame:
        sensors = series.filter_named_series(sensors, network)
        totals = sensors.groupBy(*SERIES_KEY).agg(*series.series_agg_exprs())
        std = F.expr(
            "sqrt(try_divide(sum(points * (variance + pow(total / points - mean, 2))), n - 1)) AS std"
        )
        with_std = (
            skew_safe_join(sensors, totals, SERIES_KEY)
            .groupBy(*totals.columns)
            .agg(std)
        )
        return with_std.select(
            *SERIES_KEY,
            "n",
            "mean",
            "std",
            "min_value",
            "max_value",
            "first_at",
            "last_at",
        )

    return _start_snapshot_sink(
        moments, roll_up_to_series, output, "series_totals", interval
    )


def start_latest_conditions(
    measurements: DataFrame,
    monitors: DataFrame,
    output: TableFolder,
    silent_after_hours: int = 24,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``latest_conditions``: each sensor's latest finite average and a ``silent`` flag for stale sensors.

    Staleness is measured against the latest event time across all sensors, not against processing time.
    """
    valid_measured_at = F.when(numbers.is_finite("value"), F.col("measured_at"))
    latest_readings = (
        measurements.filter(F.col("report_type") == AVERAGE_REPORT_TYPE)
        .groupBy(*SENSOR_KEY)
        .agg(
            F.max(valid_measured_at).alias("latest_at"),
            F.max_by("value", valid_measured_at).alias("latest_value"),
            F.max("measured_at").alias("heard_at"),
        )
    )

    def build_latest_conditions(sensors: DataFrame) -> DataFrame:
        cutoff = sensors.selectExpr(
            f"max(heard_at) - INTERVAL {silent_after_hours} HOURS"
        ).scalar()
        is_silent = F.coalesce(F.col("latest_at") < cutoff, F.lit(True)).alias("silent")
        enriched = sensors.join(monitors, "monitor_code", "left")
        return enriched.select(
            *SENSOR_KEY, "monitor_name", "latest_at", "latest_value", is_silent
        )

    return _start_snapshot_sink(
        latest_readings, build_latest_conditions, output, "latest_conditions", interval
    )


def _merge_intervals(intervals: DataFrame, max_step_hours: int) -> DataFrame:
    """Merge each station's intervals of exceedance ``hours`` that overlap or are at most ``max_step_hours`` apart.

    If a merged interval includes a new one, ``changed_ends`` lists its end hour and those of the stored intervals
    merged into it.
    """
    window = Window.partitionBy("station_id").orderBy(F.array_min("hours"), "is_new")
    previous_max_end = F.max(F.array_max("hours")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "is_first", F.array_min("hours") - previous_max_end > max_step_hours
    )
    end_hours = "array_append(collect_set(array_max(hours)) FILTER (WHERE NOT is_new), max(array_max(hours)))"
    return (
        flagged.withColumn("stretch_no", F.count_if("is_first").over(window))
        .groupBy("station_id", "stretch_no")
        .agg(
            F.expr("array_distinct(flatten(collect_list(hours)))").alias("hours"),
            F.max("peak").alias("peak"),
            F.expr(f"IF(any(is_new), {end_hours}, array())").alias("changed_ends"),
        )
        .drop("stretch_no")
    )


def start_pollution_episodes(
    measurements: DataFrame,
    monitors: DataFrame,
    output: TableFolder,
    limit: float = 35,
    max_step_hours: int = 2,
    min_high_hours: int = 3,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``pollution_episodes``: each station's intervals with fine particulate matter above ``limit``.

    Exceedance hours at most ``max_step_hours`` apart belong to the same episode, so a late reading can merge two
    episodes. Ongoing episodes are included. ``high_stretches`` also stores intervals that are still too short to
    qualify. Both tables are partitioned by end date, so a micro-batch skips partitions too old for it to affect.
    """
    exceedances = hourly.concentrations(measurements, monitors).filter(
        F.col("value") > limit
    )

    def hour_to_date(hour_expr: str) -> Column:
        return wall_time.date_of(wall_time.from_epoch_hour(F.expr(hour_expr)))

    def merge_batch(readings: DataFrame, _batch_id: int) -> None:
        hourly_peaks = readings.groupBy("station_id", "hour").agg(
            F.max("value").alias("peak")
        )
        incoming = hourly_peaks.select(
            "station_id", F.array("hour").alias("hours"), "peak"
        )
        min_day = readings.select(
            hour_to_date(f"min(hour) - {max_step_hours}").cast("string")
        ).first()[0]
        stored_days = (
            output.parts("high_stretches")
            if min_day and "high_stretches" in output
            else []
        )
        existing = output.read_or_empty(
            "high_stretches", incoming, [day for day in stored_days if day >= min_day]
        )
        combined = existing.withColumn("is_new", F.lit(False)).unionByName(
            incoming.withColumn("is_new", F.lit(True))
        )
        merged = materialize(_merge_intervals(combined, max_step_hours))

        changed_days = (
            merged.selectExpr("explode(changed_ends) AS hour")
            .select(hour_to_date("hour").cast("string"))
            .distinct()
        )
        days = [day for (day,) in changed_days.collect()]
        end_day = hour_to_date("array_max(hours)")
        intervals = (
            merged.filter(end_day.cast("string").isin(days))
            .drop("changed_ends")
            .repartition(end_day)
        )
        episodes = intervals.filter(F.size("hours") >= min_high_hours).select(
            "station_id",
            wall_time.from_epoch_hour(F.array_min("hours")).alias("started_at"),
            wall_time.from_epoch_hour(F.array_max("hours")).alias("ended_at"),
            F.size("hours").cast("bigint").alias("high_hours"),
            "peak",
        )
        output.commit(
            {
                "high_stretches": PartitionedRows(intervals, end_day, days),
                "pollution_episodes": PartitionedRows(
                    episodes, wall_time.date_of("ended_at"), days
                ),
            }
        )

    return runner.start_updating(
        exceedances.select("station_id", "hour", "value"), merge_batch, output, interval
    )
