"""Exact quantiles for groups of any size.

Groups known to be small are collected and sorted as a single array. Larger groups are aggregated to counts per distinct
value and split into narrow value buckets. The bucket totals locate each requested rank, so only the buckets that
contain one need to be sorted.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.sources.scratch import materialize
from stationflow.toolkit.ranking import exclusive_cumsum
from stationflow.toolkit.skew import BySize, join_group_stats, split_by_size

# Maps a group's size to a zero-based position in its sorted values. Fractional positions are interpolated
# linearly.
QuantilePosition = Callable[[Column], Column]

# Buckets have equal width on a log scale, each spanning about 0.1 percent of its values' magnitude.
_BUCKETS_PER_LOG_UNIT = 1024


def interpolated_position(p: float) -> QuantilePosition:
    """Use standard linear interpolation, definition 7 of Hyndman and Fan (1996). ``p=0.5`` gives the median."""
    return lambda n: (n - 1) * p


def nearest_position(p: float) -> QuantilePosition:
    """Round the interpolated position to the nearest index, so the quantile is always an observed value."""
    return lambda n: F.floor((n - 1) * p + 0.5)


def midpoint_position(p: float) -> QuantilePosition:
    """Use the box plot convention, definition 5 of Hyndman and Fan (1996)."""
    return lambda n: F.least(F.greatest(n * p - 0.5, F.lit(0.0)), n - 1)


MEDIAN = interpolated_position(0.5)


def describe(
    data: DataFrame | BySize,
    keys: Sequence[str],
    quantiles: Mapping[str, QuantilePosition],
) -> DataFrame:
    """Compute summary statistics of ``value`` for each group.

    Returns ``n``, ``mean``, sample ``std``, ``min_value``, ``max_value`` and the named quantiles. Values must be finite
    and keys non-null. Passing data that is already split by size avoids a counting pass.
    """
    return _ensure_split_by_size(data, keys).process(
        lambda small: _describe_sorted(small, keys, quantiles),
        lambda large: _describe_bucketed(large, keys, quantiles),
    )


def with_quantiles(
    data: DataFrame | BySize,
    keys: Sequence[str],
    quantiles: Mapping[str, QuantilePosition],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each row's keys, ``value`` and ``carry`` columns with its group's ``n`` and quantiles.

    The quantiles are computed as in :func:`describe`.
    """
    stat_columns = [*keys, "n", *quantiles]

    def process_small_groups(small: DataFrame) -> DataFrame:
        members = F.collect_list(F.struct("value", *carry)).alias("members")
        return _describe_sorted(small, keys, quantiles, members).select(
            *stat_columns, F.inline("members")
        )

    def process_large_groups(large: DataFrame) -> DataFrame:
        stats = _describe_bucketed(large, keys, quantiles)
        return join_group_stats(
            large.select(*keys, "value", *carry), stats.select(*stat_columns), keys
        )

    return _ensure_split_by_size(data, keys).process(
        process_small_groups, process_large_groups
    )


def _ensure_split_by_size(data: DataFrame | BySize, keys: Sequence[str]) -> BySize:
    # collect_list gains nothing from map-side aggregation, so repartition first and build each list only once.
    return (
        data if isinstance(data, BySize) else split_by_size(data, data.select(*keys))
    ).gathered(keys)


def _quantile_columns(
    quantiles: Mapping[str, QuantilePosition], value_at: Callable[[Column], Column]
) -> list[Column]:
    """Build the quantile columns for a group of ``n`` values, using ``value_at`` to look up integer positions."""
    columns = []
    for name, position_fn in quantiles.items():
        position = position_fn(F.col("n"))
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        fraction = position - F.floor(position)
        interpolated = F.when(fraction == 0.5, lower / 2 + upper / 2).otherwise(
            lower + (upper - lower) * fraction
        )
        columns.append(interpolated.alias(name))
    return columns


def _describe_sorted(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, QuantilePosition],
    *extra_aggs: Column
) -> DataFrame:
    stats = df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sort_array(F.collect_list("value")).alias("ascending"),
        *extra_aggs,
    )
    quantile_columns = _quantile_columns(
        quantiles, lambda position: F.col("ascending")[position.cast("int")]
    )
    return stats.select("*", *quantile_columns).drop("ascending")


def _describe_bucketed(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, QuantilePosition]
) -> DataFrame:
    value = F.col("value")
    frequency = F.col("copies")
    n = F.col("n")
    bucket_keys = [*keys, "band"]
    counts = materialize(df.groupBy(*keys, "value").agg(F.count("*").alias("copies")))
    counts = counts.withColumn(
        "band", F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    )

    group_window = Window.partitionBy(*keys)
    buckets = (
        counts.groupBy(*bucket_keys)
        .agg(
            F.sum(frequency).alias("band_size"),
            F.sum(value * frequency).alias("band_sum"),
        )
        .select(
            *bucket_keys,
            "band_size",
            exclusive_cumsum("band_size", keys, ["band"]).alias("band_start"),
            F.sum("band_size").over(group_window).alias("n"),
            (
                F.sum("band_sum").over(group_window)
                / F.sum("band_size").over(group_window)
            ).alias("mean"),
        )
    )
    bucketed = counts.join(buckets, bucket_keys)
    moments = bucketed.groupBy(*keys, "n").agg(
        F.max("mean").alias("mean"),
        F.sqrt(
            F.try_divide(F.sum(frequency * (value - F.col("mean")) ** 2), n - 1)
        ).alias("std"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )

    start = F.col("band_start")
    end = F.col("band_start") + F.col("band_size")
    has_quantile = reduce(
        or_,
        [(pos_fn(n) > start - 1) & (pos_fn(n) < end) for pos_fn in quantiles.values()],
    )
    ranked = bucketed.filter(has_quantile).withColumn(
        "first", start + exclusive_cumsum("copies", bucket_keys, ["value"])
    )

    def value_at(position: Column) -> Column:
        return F.max(
            F.when((position - F.col("first")).between(0, frequency - 1), value)
        )

    return moments.join(
        ranked.groupBy(*keys, "n").agg(*_quantile_columns(quantiles, value_at)),
        [*keys, "n"],
    )
