"""Time series for charts: full resolution, downsampled into time buckets, or randomly sampled."""

from collections.abc import Callable
from functools import partial
from math import sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.operators.series import SeriesIndex
from stationflow.schema import SERIES_KEY
from stationflow.toolkit.ranking import rank_by_instant, rank_in_one_task


def build_time_series(index: SeriesIndex, in_order: bool = False) -> DataFrame:
    """Return all line chart points, ranked by time as ``point_rank``, with no gap filling, smoothing or merging.

    With ``in_order``, each series is sorted by time within one partition, or across consecutive ones if it is large.
    """
    sort_columns = [*SERIES_KEY, "measured_at", "id"]

    def rank_points(rank_fn: Callable[..., DataFrame], points: DataFrame) -> DataFrame:
        columns = "id", "series_no", "point_rank", "measured_at", "value"
        return index.named(
            rank_fn(points, "point_rank", ["series_no"]).select(*columns)
        )

    def rank_large_series(large_points: DataFrame) -> DataFrame:
        points = rank_points(rank_by_instant, large_points)
        return points.repartitionByRange(*sort_columns) if in_order else points

    points = index.by_size().process(
        partial(rank_points, rank_in_one_task), rank_large_series
    )
    return points.sortWithinPartitions(*sort_columns) if in_order else points


def downsample(index: SeriesIndex, n_buckets: int = 200) -> DataFrame:
    """Aggregate each series into at most ``n_buckets`` equal time buckets, keeping each min and max with its time."""
    points = index.points.selectExpr(
        "*", "measured_at - first_at AS elapsed", "last_at - first_at AS span"
    )
    # All arithmetic is in whole microseconds. Only spans of many centuries overflow an interval and need decimals.
    bucket_expr = f"""CASE
        WHEN first_at = last_at THEN 0
        ELSE coalesce(
            try_multiply(elapsed, {n_buckets}) DIV span,
            (CAST(elapsed AS DECIMAL(20, 6)) * {n_buckets}) DIV CAST(span AS DECIMAL(20, 6))
        )
    END"""
    bucket_stats = points.groupBy(
        "series_no", F.expr(f"int(least({bucket_expr}, {n_buckets - 1})) AS bucket_no")
    ).agg(
        F.count("*").alias("n"),
        F.min("measured_at").alias("first_at"),
        F.max("measured_at").alias("last_at"),
        F.min("value").alias("min_value"),
        F.expr("min(struct(value, measured_at)).measured_at").alias("min_at"),
        F.max("value").alias("max_value"),
        F.expr("min(struct(-value, measured_at)).measured_at").alias("max_at"),
    )
    return index.named(bucket_stats)


def sample(index: SeriesIndex, sample_size: int = 200, seed: int = 0) -> DataFrame:
    """Sample up to ``sample_size`` points per series, uniformly and without replacement.

    Selects the points with the smallest hashes of ``id`` and ``seed``, so the result is independent of row order and
    partitioning. Hashes above a threshold are filtered out before the shuffle (Meng, 2013), leaving a few hundred
    candidates per series regardless of its size. By the Chernoff bound, the probability that too few remain is below
    ``exp(-50)``.
    """
    expected_candidates = sample_size + 50 + sqrt(2500 + 100 * sample_size)
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) / 2.0**53
    series_window = Window.partitionBy("series_no")
    sampled = (
        index.points.filter(uniform_hash * F.col("n") <= expected_candidates)
        .withColumn(
            "ticket", F.row_number().over(series_window.orderBy(uniform_hash, "id"))
        )
        .filter(F.col("ticket") <= sample_size)
        .withColumn("draw_no", F.row_number().over(series_window.orderBy("id")))
    )
    return index.named(
        sampled.selectExpr(
            "series_no", "draw_no", "n AS series_n", "id", "measured_at", "value"
        )
    )
