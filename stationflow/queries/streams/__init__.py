"""Streaming queries that replay historical data in micro-batches. Each returns its final output table."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.plans import download
from stationflow.queries import LOAD_TIME, create_output_folder
from stationflow.schema import FACT_KEY, READING_KEY, Network
from stationflow.sources.scratch import new_scratch_path
from stationflow.sources.tables import Tables
from stationflow.sources.transport import ReplayTransport
from stationflow.streaming import from_facts, watching


def _read_fact_stream(tables: Tables) -> DataFrame:
    return tables.replay("measurements", [*FACT_KEY, "granularity_minutes", "value"])


def stream_series_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running statistics for each series."""
    tables = Tables(spark, data_dir)
    output = create_output_folder(spark, "stream")
    network = Network(_read_fact_stream(tables), tables["stations"], tables["monitors"])
    from_facts.start_series_totals(network, output).awaitTermination()
    return output.read("series_totals")


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each sensor."""
    tables = Tables(spark, data_dir)
    output = create_output_folder(spark, "stream")
    from_facts.start_latest_conditions(
        _read_fact_stream(tables), tables["monitors"], output
    ).awaitTermination()
    return output.read("latest_conditions")


def stream_pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect episodes of high PM2.5 concentration per station."""
    tables = Tables(spark, data_dir)
    output = create_output_folder(spark, "stream")
    from_facts.start_pollution_episodes(
        _read_fact_stream(tables), tables["monitors"], output
    ).awaitTermination()
    return output.read("pollution_episodes")
