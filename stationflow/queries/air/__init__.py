"""Air quality queries: limits, rankings, wind, trends and relationships between stations."""

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import configuration, relationships
from stationflow.queries import read_facts_and_monitors
from stationflow.sources.tables import Tables


def quantity_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise correlations between the quantities measured at each station."""
    return relationships.quantity_correlations(
        *read_facts_and_monitors(spark, data_dir)
    )


def sensor_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a robust estimate of each sensor's long-term trend."""
    return relationships.sensor_trends(Tables(spark, data_dir)["measurements"])


def redundant_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of neighbouring stations with correlated fine-particle levels."""
    roster = configuration.parse_station_roster(Tables(spark, data_dir)["roster_files"])
    return relationships.redundant_station_groups(
        *read_facts_and_monitors(spark, data_dir), roster
    )


def station_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's fine-particle level, adjusted for network-wide day effects."""
    return relationships.station_day_effects(*read_facts_and_monitors(spark, data_dir))
