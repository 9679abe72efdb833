"""Data quality and sensor health queries."""

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import integrity, sensor_checks
from stationflow.queries import read_facts_and_monitors
from stationflow.sources.tables import Tables


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors with orphaned, misattributed, null or non-finite measurements."""
    return integrity.find_integrity_violations(Tables(spark, data_dir).network)


def pooled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that combine data from multiple sources."""
    return integrity.find_mixed_series(Tables(spark, data_dir).network)


def monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data completeness per sensor and month."""
    return integrity.monthly_completeness(Tables(spark, data_dir)["measurements"])


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion latency per station and month."""
    return integrity.delivery_delays(Tables(spark, data_dir)["measurements"])


def sensor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each sensor's time series."""
    return sensor_checks.find_sensor_gaps(Tables(spark, data_dir)["measurements"])


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate hourly values for gaps of up to three hours."""
    return sensor_checks.fill_short_gaps(Tables(spark, data_dir)["measurements"])


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs where a sensor reports the same value for at least six hours."""
    return sensor_checks.find_stuck_runs(Tables(spark, data_dir)["measurements"])


def sensor_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings that are outliers relative to the surrounding hours."""
    return sensor_checks.detect_spikes(Tables(spark, data_dir)["measurements"])


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's baseline level and spread with outlier clipping."""
    return sensor_checks.compute_clipped_baselines(
        Tables(spark, data_dir)["measurements"]
    )


def particle_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that fine and coarse particle readings are consistent per station and day."""
    return sensor_checks.check_particle_consistency(
        *read_facts_and_monitors(spark, data_dir)
    )


def colocated_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each colocated sensor's error relative to its station's consensus."""
    return sensor_checks.compute_colocated_agreement(
        *read_facts_and_monitors(spark, data_dir)
    )
