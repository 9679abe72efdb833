"""A virtual sensor that estimates a station's PM2.5 from its other instruments, to cover outages of any length.

A single network-wide regression is fitted on log-scale deviations from each station's own means. Missing instruments
are imputed with zero deviation, so the same weights apply to every station.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions import wall_time
from stationflow.models import linear
from stationflow.operators import hourly
from stationflow.operators.rollups import MATRIX_COLUMNS
from stationflow.sources.scratch import materialize
from stationflow.sources.table_folder import TableFolder
from stationflow.toolkit import quantiles
from stationflow.toolkit.hours import build_sliced_window
from stationflow.toolkit.skew import with_join_hint

_INPUTS = ["pm10", "no2", "co", "humidity", "wind_speed"]
_FEATURES = [f"{name}_departure" for name in _INPUTS]
# A PM10 level that exceeds both adjacent hours by this factor is treated as a sensor glitch.
_OUTLIER_FACTOR = 3


def _pivot_hourly_levels(measurements: DataFrame, monitors: DataFrame) -> DataFrame:
    columns = {name: MATRIX_COLUMNS[name] for name in ["pm25", *_INPUTS]}
    return hourly.pivot_station_levels(
        hourly.concentrations(measurements, monitors, columns.values()), columns
    )


def _compute_station_baselines(levels: DataFrame) -> DataFrame:
    """Return each station's median PM2.5 as ``baseline`` and mean log level per instrument, over hours with PM2.5."""
    measured = levels.filter("pm25 IS NOT NULL")
    log_mean_exprs = [
        F.avg(F.log1p(name)).alias(f"{name}_norm") for name in ["pm25", *_INPUTS]
    ]
    means = measured.groupBy("station_id").agg(*log_mean_exprs)
    pm25_values = measured.selectExpr("station_id", "pm25 AS value")
    medians = quantiles.describe(
        pm25_values, ["station_id"], {"baseline": quantiles.MEDIAN}
    )
    return materialize(
        means.join(medians.select("station_id", "baseline"), "station_id")
    )


def _with_features(levels: DataFrame, baselines: DataFrame) -> DataFrame:
    sliced, window = build_sliced_window(
        levels.filter("pm10 IS NOT NULL"), ["station_id"], back=1, ahead=1
    )
    adjacent_max = F.greatest(
        *[F.max("pm10").over(window.rangeBetween(offset, offset)) for offset in (-1, 1)]
    )
    despiked_pm10 = F.when(
        F.col("pm10") > _OUTLIER_FACTOR * (adjacent_max + 1), adjacent_max
    ).otherwise(F.col("pm10"))
    deviations = [
        f"coalesce(log1p({name}) - {name}_norm, 0) AS {name}_departure"
        for name in _INPUTS
    ]
    cleaned = sliced.withColumn("pm10", despiked_pm10).filter("own")
    return cleaned.join(with_join_hint(baselines), "station_id").selectExpr(
        "*", *deviations
    )


def train(
    measurements: DataFrame, monitors: DataFrame, until: datetime, model: TableFolder
) -> None:
    """Fit the model on measurements before ``until`` and save ``station_norms`` and ``weights``."""
    levels = materialize(
        _pivot_hourly_levels(
            measurements.filter(F.col("measured_at") < wall_time.literal(until)),
            monitors,
        )
    )
    baselines = _compute_station_baselines(levels)
    examples = _with_features(levels, baselines).filter("pm25 IS NOT NULL")
    weights = linear.fit_regression(
        examples, _FEATURES, F.expr("log1p(pm25) - pm25_norm")
    )
    model.commit({"station_norms": baselines, "weights": weights})


def estimate(
    measurements: DataFrame, monitors: DataFrame, model: TableFolder, since: datetime
) -> DataFrame:
    """Return a PM2.5 ``estimate`` for each hour with a PM10 level from ``since`` onwards, at stations seen in training.

    ``actual`` is the measured level, if any. It is included for comparison only and never affects the estimate.
    """
    levels = _pivot_hourly_levels(
        measurements.filter(F.col("measured_at") >= wall_time.literal(since)), monitors
    )
    log_estimate = F.col("pm25_norm") + linear.linear_score(model.read("weights"))
    return _with_features(levels, model.read("station_norms")).select(
        "station_id",
        "measured_at",
        F.col("pm25").alias("actual"),
        "baseline",
        F.greatest(F.expm1(log_estimate), F.lit(0.0)).alias("estimate"),
    )
