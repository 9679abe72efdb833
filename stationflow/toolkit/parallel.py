"""Helpers for running Spark actions concurrently and increasing scan parallelism."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    If any action fails, the first failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def run_once(func: Callable[[], Any]) -> Callable[[], Any]:
    """Memoize ``func`` across threads: the first caller runs it and the others block until the result is ready."""
    lock, cached_func = Lock(), cache(func)

    def wrapper() -> Any:
        with lock:
            return cached_func()

    return wrapper


def repartition_small_scan(
    df: DataFrame, *unique_key: str, at_least: int = 0
) -> DataFrame:
    """Repartition a scan only if it has fewer partitions than the default parallelism or ``at_least``.

    Documents compress so well that a single input split can take minutes to parse.
    """
    n_partitions = max(df.sparkSession.sparkContext.defaultParallelism, at_least)
    return (
        df.repartition(n_partitions, *unique_key)
        if df.rdd.getNumPartitions() < n_partitions
        else df
    )
