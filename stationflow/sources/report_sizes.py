"""Partition sizing based on report text length, since on-disk size is a poor predictor of the number of readings."""

from pyspark.sql import DataFrame

from stationflow.toolkit.parallel import repartition_small_scan
from stationflow.toolkit.skew import estimate_num_partitions

# Approximate size of a monitor code and its value, including quotes and separators.
_BYTES_PER_READING = 20


def estimate_readings(files: DataFrame) -> int:
    """Estimate the number of readings in the reports without parsing them."""
    return (
        files.selectExpr("coalesce(sum(octet_length(body)), 0)").first()[0]
        // _BYTES_PER_READING
    )


def repartition_reports(files: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition reports across all cores, adding partitions as needed to limit the readings per task."""
    return repartition_small_scan(
        files,
        *unique_key,
        at_least=estimate_num_partitions(files.sparkSession, estimate_readings(files))
    )
