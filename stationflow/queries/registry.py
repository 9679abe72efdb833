"""Registry of built-in queries, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stationflow.queries import (
    acquisition,
    air,
    dashboard,
    ingestion,
    learned,
    loading,
    quality,
    streams,
    summaries,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        acquisition,
        ingestion,
        loading,
        dashboard,
        quality,
        air,
        summaries,
        learned,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
