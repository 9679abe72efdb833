"""SparkSession defaults tuned for these jobs. The library also works with any caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep hash aggregation for per-series and per-day sketches; the default falls back to sorting at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # 1 MB of rows can produce a year of daily files, so avoid coalescing the write into one task while cores are idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # List years of daily partitions with a few dozen tasks instead of one task per partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # One load generates more classes than the default codegen cache holds, so streams would recompile every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("stationflow").config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
