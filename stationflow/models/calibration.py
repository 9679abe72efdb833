"""Calibration of low-cost PM2.5 sensors against the consensus of co-located sensors.

Optical sensors differ in gain and offset, and overestimate in humid air because particles swell. Each sensor's response
is therefore fitted as a linear function of the consensus with a humidity-dependent slope, and the correction inverts
that fit. Regressing the consensus on the sensor instead would mistake sensor noise for low gain and flatten later peaks.

Inverting a low gain also amplifies noise, so each correction is scaled by the ``strength`` with the lowest training
error. The candidates include zero, meaning no correction.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions import wall_time
from stationflow.models import linear
from stationflow.operators import hourly, sensor_checks
from stationflow.schema import SENSOR_KEY
from stationflow.sources.scratch import materialize
from stationflow.sources.table_folder import TableFolder
from stationflow.toolkit.skew import with_join_hint, skew_safe_join

_HUMIDITY_LABEL = "Humidity"
# In percent. Also the default for hours with no humidity reading.
_REFERENCE_HUMIDITY = 65
# Floor on the gain, to limit noise amplification for nearly unresponsive sensors.
_MIN_GAIN = 0.2
_CORRECTION_STRENGTHS = [0, 0.2, 0.4, 0.6, 0.8, 1]


def with_excess_humidity(
    readings: DataFrame, measurements: DataFrame, monitors: DataFrame
) -> DataFrame:
    """Add ``dampness``: the station's hourly humidity minus the reference humidity, as a fraction."""
    levels = hourly.station_levels(
        hourly.concentrations(measurements, monitors, [_HUMIDITY_LABEL]).filter(
            "value <= 100"
        )
    )
    join_keys = ["station_id", "hour"]
    joined = skew_safe_join(
        readings, levels.selectExpr(*join_keys, "value AS humidity"), join_keys, "left"
    )
    return joined.withColumn(
        "dampness", F.expr(f"coalesce(humidity - {_REFERENCE_HUMIDITY}, 0) / 100")
    )


def get_colocated_readings(measurements: DataFrame, monitors: DataFrame) -> DataFrame:
    """Return the PM2.5 readings that have a ``consensus``, as input for :func:`train` and :func:`apply`."""
    readings = sensor_checks.with_consensus(
        hourly.concentrations(measurements, monitors)
    )
    return materialize(with_excess_humidity(readings, measurements, monitors))


def train(
    readings: DataFrame, until: datetime, model: TableFolder, min_readings: int = 48
) -> None:
    """Fit and save ``corrections`` for sensors with at least ``min_readings`` co-located readings before ``until``."""
    hourly_means = (
        readings.filter(F.col("measured_at") < wall_time.literal(until))
        .groupBy(*SENSOR_KEY, "hour")
        .agg(
            F.count("*").alias("n"),
            *[F.avg(name).alias(name) for name in ["value", "consensus", "dampness"]],
        )
        .withColumn("damp_consensus", F.expr("consensus * dampness"))
    )
    coefficients = linear.fit_per_group(
        hourly_means, SENSOR_KEY, ["consensus", "damp_consensus"], F.col("value")
    ).selectExpr(
        *SENSOR_KEY,
        "intercept AS offset",
        "weight_consensus AS gain",
        "weight_damp_consensus AS damp_gain",
    )
    mae_exprs = [
        f"struct(avg(abs({_correction_expr(strength)} - consensus)), {strength}D AS strength)"
        for strength in _CORRECTION_STRENGTHS
    ]
    corrections = (
        hourly_means.join(coefficients, SENSOR_KEY)
        .groupBy(*coefficients.columns)
        .agg(
            F.expr(f"least({', '.join(mae_exprs)}).strength AS strength"),
            F.sum("n").alias("n_readings"),
        )
    )
    model.commit(
        {"corrections": corrections.filter(F.col("n_readings") >= min_readings)}
    )


def _correction_expr(strength: float | str) -> str:
    inverted = f"greatest((value - offset) / greatest(gain + damp_gain * dampness, {_MIN_GAIN}), 0)"
    return f"value + {strength} * ({inverted} - value)"


def apply(readings: DataFrame, model: TableFolder) -> DataFrame:
    """Add ``calibrated`` to the output of :func:`with_excess_humidity`, dropping sensors that have no correction."""
    corrections = with_join_hint(model.read("corrections"))
    return readings.join(corrections, SENSOR_KEY).selectExpr(
        *readings.columns, f"{_correction_expr('strength')} AS calibrated"
    )
