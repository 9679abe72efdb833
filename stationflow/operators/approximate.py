"""Approximate aggregates from bounded-size, mergeable sketches, for histories too large to rank or count exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions import wall_time
from stationflow.operators import hourly, series
from stationflow.schema import SERIES_KEY

_SERIES_QUANTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75, "p98": 0.98}
_LABEL_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}


def series_quantiles(points: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Return each series' exact count, min and max, and quantiles with a rank error of at most ``n / accuracy``."""
    summary = points.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n"),
        F.min("value").alias("min_value"),
        F.percentile_approx("value", list(_SERIES_QUANTILES.values()), accuracy).alias(
            "estimates"
        ),
        F.max("value").alias("max_value"),
    )
    estimates = [
        f"estimates[{index}] AS {name}" for index, name in enumerate(_SERIES_QUANTILES)
    ]
    return summary.selectExpr(*SERIES_KEY, "n", "min_value", *estimates, "max_value")


def network_activity(measurements: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the distinct stations and monitors reporting on each day with data and in its trailing seven days.

    Weekly counts are unions of the daily HyperLogLog sketches, whose standard error is 0.8 percent at the default size.
    """
    daily_sketches = (
        series.filter_non_null_readings(measurements)
        .groupBy(wall_time.date_of("measured_at").alias("day"))
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("station_id", sketch_bits).alias("stations"),
            # Hash the code first, because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("monitor_code"), sketch_bits).alias("monitors"),
        )
    )
    return (
        daily_sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(F.expr("date_add(day, age) AS reading_date"))
        .agg(
            F.expr("max(IF(age = 0, n, NULL))").alias("n_values"),
            F.expr("max(IF(age = 0, hll_sketch_estimate(stations), NULL))").alias(
                "stations_day"
            ),
            F.expr("max(IF(age = 0, hll_sketch_estimate(monitors), NULL))").alias(
                "monitors_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("stations_week"),
            F.hll_sketch_estimate(F.hll_union_agg("monitors")).alias("monitors_week"),
        )
        .filter("n_values IS NOT NULL")
    )


def daily_label_sketches(
    measurements: DataFrame, monitors: DataFrame, sketch_size: int = 800
) -> DataFrame:
    """Build one KLL sketch of hourly readings per label and date, each at most about 20 KB regardless of input size."""
    return (
        hourly.labelled_readings(measurements, monitors)
        .groupBy("monitor_name", wall_time.date_of("measured_at").alias("reading_date"))
        .agg(
            F.count("*").alias("n"),
            F.kll_sketch_agg_double("value", sketch_size).alias("sketch"),
        )
    )


def merge_label_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the output of :func:`daily_label_sketches` into monthly and all-time (``all``) percentiles per label."""
    periods = F.explode(F.array(wall_time.format_month("reading_date"), F.lit("all")))
    merged = (
        sketches.withColumn("period", periods)
        .groupBy("monitor_name", "period")
        .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    )
    estimates = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(p))
        for name, p in _LABEL_PERCENTILES.items()
    }
    return merged.withColumns(estimates).drop("sketch")
