"""Machine learning queries that train a model, save it, and run inference with the saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions import wall_time
from stationflow.models import calibration, daily_cycles, outlook, virtual_sensor
from stationflow.operators import configuration, hourly
from stationflow.queries import (
    HOLDOUT_START,
    read_facts_and_monitors,
    create_output_folder,
)
from stationflow.schema import READING_KEY
from stationflow.sources.scratch import materialize
from stationflow.sources.tables import Tables


def _read_fine_particles(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.concentrations(*read_facts_and_monitors(spark, data_dir))


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 24-hour-ahead PM2.5 forecasts and actual values for the holdout period."""
    readings = materialize(_read_fine_particles(spark, data_dir))
    model_folder = create_output_folder(spark, "model")
    outlook.train_forecast(readings, HOLDOUT_START, model_folder)
    return outlook.forecast(readings, model_folder, HOLDOUT_START).filter(
        "actual IS NOT NULL"
    )


def limit_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six-hour-ahead PM2.5 exceedance probabilities and actual outcomes for the holdout period."""
    readings = materialize(_read_fine_particles(spark, data_dir))
    model_folder = create_output_folder(spark, "model")
    outlook.train_exceedance_classifier(readings, HOLDOUT_START, model_folder)
    return outlook.predict_exceedance(readings, model_folder, HOLDOUT_START).filter(
        "exceeded IS NOT NULL"
    )


def estimate_missing_particles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's PM2.5 concentration from its other sensors for the holdout period."""
    (measurements, monitors), model_folder = read_facts_and_monitors(
        spark, data_dir
    ), create_output_folder(spark, "model")
    virtual_sensor.train(measurements, monitors, HOLDOUT_START, model_folder)
    return virtual_sensor.estimate(measurements, monitors, model_folder, HOLDOUT_START)


def sensor_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw, consensus and calibrated values of colocated sensors for the holdout period."""
    readings = calibration.get_colocated_readings(
        *read_facts_and_monitors(spark, data_dir)
    )
    model_folder = create_output_folder(spark, "model")
    calibration.train(readings, HOLDOUT_START, model_folder)
    holdout_df = readings.filter(
        F.col("measured_at") >= wall_time.literal(HOLDOUT_START)
    )
    return calibration.apply(holdout_df, model_folder).select(
        *READING_KEY, "value", "consensus", "calibrated"
    )


def daily_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites into four types by their daily PM2.5 cycle."""
    return daily_cycles.cluster_site_types(
        _read_fine_particles(spark, data_dir), create_output_folder(spark, "model")
    )


def similar_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each PM2.5 sensor, find the five sensors at other stations with the most similar daily cycle."""
    return daily_cycles.similar_sensors(_read_fine_particles(spark, data_dir))
