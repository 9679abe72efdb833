"""Sensor data quality checks: gaps, stuck values, spikes, and agreement between co-located sensors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions import numbers, wall_time
from stationflow.functions.numbers import TOLERANCE
from stationflow.operators import hourly
from stationflow.schema import READING_KEY, SENSOR_KEY
from stationflow.sources.scratch import materialize
from stationflow.toolkit import quantiles
from stationflow.toolkit.clipping import sigma_clip
from stationflow.toolkit.hours import (
    find_hour_gaps,
    find_hour_runs,
    build_sliced_window,
)
from stationflow.toolkit.skew import join_group_stats, split_by_size

_MIN_CONSENSUS_READINGS = 3


def find_sensor_gaps(measurements: DataFrame) -> DataFrame:
    """Find gaps between each sensor's hourly readings. ``blank_hours`` counts hours reported without a finite value."""
    return find_hour_gaps(
        hourly.hourly_slots(measurements), SENSOR_KEY, filled=numbers.is_finite("value")
    ).select(
        *SENSOR_KEY,
        wall_time.from_epoch_hour("first_hour").alias("gap_start"),
        wall_time.from_epoch_hour("last_hour").alias("gap_end"),
        F.col("n_hours").alias("missing_hours"),
        F.col("unfilled_hours").alias("blank_hours"),
    )


def fill_short_gaps(measurements: DataFrame, max_hours: int = 3) -> DataFrame:
    """Linearly interpolate each missing hour in gaps of at most ``max_hours``. Longer gaps are skipped entirely."""
    readings, hour_window = build_sliced_window(
        hourly.hourly_readings(measurements), SENSOR_KEY, back=max_hours + 1
    )
    gap_columns = {
        "before": F.lag("value").over(hour_window),
        "gap_hours": F.col("hour") - F.lag("hour").over(hour_window) - 1,
    }
    missing_hours = (
        readings.withColumns(gap_columns)
        .filter(f"own AND gap_hours BETWEEN 1 AND {max_hours}")
        .selectExpr("*", "explode(sequence(1, gap_hours)) AS step")
    )
    return missing_hours.select(
        *SENSOR_KEY,
        wall_time.from_epoch_hour(F.expr("hour - gap_hours - 1 + step")).alias(
            "measured_at"
        ),
        F.expr("before + (value - before) * step / (gap_hours + 1) AS value"),
        "gap_hours",
    )


def find_stuck_runs(measurements: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of consecutive hours with a constant sensor value. Ignores 0, which is normal for rain and light."""
    runs = find_hour_runs(
        hourly.hourly_readings(measurements).filter("value != 0"),
        [*SENSOR_KEY, "value"],
        min_hours,
    )
    return runs.select(
        *SENSOR_KEY,
        wall_time.from_epoch_hour("first_hour").alias("run_start"),
        wall_time.from_epoch_hour("last_hour").alias("run_end"),
        F.expr("bigint(last_hour - first_hour + 1) AS n_hours"),
        "value",
    )


def _median_of_sorted(array_col: str) -> Column:
    return F.expr(
        f"({array_col}[shiftright(n_window - 1, 1)] + {array_col}[shiftright(n_window, 1)]) / 2"
    )


def detect_spikes(
    measurements: DataFrame, half_window_hours: int = 12, n_mads: float = 8
) -> DataFrame:
    """Return readings more than ``n_mads`` median absolute deviations (MADs) from the rolling median (Hampel filter).

    The window extends ``half_window_hours`` in each direction. It must be more than half full and have a nonzero MAD.
    """
    readings, hour_window = build_sliced_window(
        hourly.hourly_readings(measurements),
        SENSOR_KEY,
        back=half_window_hours,
        ahead=half_window_hours,
    )
    return (
        readings.withColumn(
            "nearby",
            F.collect_list("value").over(
                hour_window.rangeBetween(-half_window_hours, half_window_hours)
            ),
        )
        .filter(f"own AND size(nearby) > {half_window_hours}")
        .selectExpr(
            "*",
            "size(nearby) AS n_window",
            "explode(array(sort_array(nearby))) AS ascending",
        )
        .withColumn("local_median", _median_of_sorted("ascending"))
        # Half of the values lie within one MAD of the median, so at least one of the two quartiles does too. This lower
        # bound on the MAD filters out most readings before their absolute deviations are sorted.
        .filter(
            f"abs(value - local_median) > {n_mads} * least("
            "local_median - ascending[shiftright(n_window, 2)], "
            "ascending[n_window - 1 - shiftright(n_window, 2)] - local_median)"
        )
        .selectExpr(
            "*",
            "explode(array(sort_array(transform(ascending, x -> abs(x - local_median))))) AS distances",
        )
        .withColumn("local_mad", _median_of_sorted("distances"))
        .filter(
            f"local_mad > {TOLERANCE} AND abs(value - local_median) > {n_mads} * local_mad + {TOLERANCE}"
        )
        .selectExpr(
            *READING_KEY,
            "value",
            "bigint(n_window) AS n_window",
            "local_median",
            "local_mad",
        )
    )


def compute_clipped_baselines(
    measurements: DataFrame, n_sigmas: float = 3
) -> DataFrame:
    """Compute each sensor's baseline level and spread by sigma clipping its hourly readings until convergence."""
    readings_by_size = split_by_size(
        hourly.hourly_readings(measurements), census=measurements.select(*SENSOR_KEY)
    )
    return sigma_clip(readings_by_size, SENSOR_KEY, n_sigmas)


def check_particle_consistency(
    measurements: DataFrame, monitors: DataFrame
) -> DataFrame:
    """Per station and day, count hours where fine particles exceed the coarse fraction and compute the fine share.

    The coarse fraction includes the fine one, so such hours are inconsistent.
    """
    fractions = {"fine": hourly.FINE_PARTICLES, "coarse": hourly.COARSE_PARTICLES}
    return (
        hourly.pivot_station_levels(
            hourly.labelled_readings(measurements, monitors, fractions.values()),
            fractions,
        )
        .filter("fine >= 0 AND coarse >= 0")
        .groupBy("station_id", wall_time.date_of("measured_at").alias("reading_date"))
        .agg(
            F.count("*").alias("paired_hours"),
            F.expr(f"count_if(fine - coarse > {TOLERANCE})").alias("inverted_hours"),
            F.expr("try_divide(sum(fine), sum(coarse))").alias("fine_share"),
        )
    )


def with_consensus(readings: DataFrame) -> DataFrame:
    """Add the median per station, label and hour as ``consensus``, dropping groups of fewer than three readings."""
    group_key = ["station_id", "monitor_name"]
    # Prefilter, since most stations have one monitor per label. A day can only contain a qualifying hour if its reading
    # count exceeds its distinct hour count by at least two.
    extra_readings = F.expr(
        "count(*) - bit_count(bit_or(shiftleft(1, pmod(hour, 24))))"
    ).alias("surplus")
    daily_counts = readings.groupBy(*group_key, F.expr("hour - pmod(hour, 24)")).agg(
        extra_readings
    )
    candidate_keys = (
        daily_counts.filter(F.col("surplus") >= _MIN_CONSENSUS_READINGS - 1)
        .select(*group_key)
        .distinct()
    )
    colocated = materialize(
        join_group_stats(readings, candidate_keys, group_key, "left_semi")
    )
    with_median = quantiles.with_quantiles(
        colocated,
        [*group_key, "hour"],
        {"consensus": quantiles.MEDIAN},
        carry=["monitor_code", "measured_at"],
    )
    return with_median.filter(F.col("n") >= _MIN_CONSENSUS_READINGS).drop("n")


def compute_colocated_agreement(
    measurements: DataFrame, monitors: DataFrame
) -> DataFrame:
    """Compute the bias, MAE and RMSE of each co-located sensor against its group's consensus."""
    colocated = with_consensus(hourly.labelled_readings(measurements, monitors))
    errors = colocated.withColumn("error", F.expr("value - consensus"))
    return errors.groupBy(*SENSOR_KEY, "monitor_name").agg(
        F.count("*").alias("n_hours"),
        F.avg("error").alias("bias"),
        F.expr("avg(abs(error))").alias("mae"),
        F.expr("sqrt(avg(error * error))").alias("rmse"),
    )
