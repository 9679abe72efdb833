"""Bounded, reproducible training samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.toolkit.skew import join_group_stats

_BUCKETS_PER_DOUBLING = 16


def sample_per_class(
    df: DataFrame, label_col: str, value_col: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct values per non-null label: all of a small class, otherwise the lowest hashes.

    To avoid sorting each class, hashes are counted in about a thousand log-scale buckets and whole buckets are
    selected. The sample of a large class therefore falls a few percent short of the limit.
    """
    value_hash = F.shiftrightunsigned(F.xxhash64(value_col), 1)
    bucket = F.floor(_BUCKETS_PER_DOUBLING * F.log2(value_hash + 1.0))
    histogram = (
        df.select(label_col, value_hash.alias("lot"), bucket.alias("tier"))
        .distinct()
        .groupBy(label_col, "tier")
        .count()
    )
    within_limit = (
        F.sum("count").over(Window.partitionBy(label_col).orderBy("tier")) <= limit
    )
    eligible_buckets = histogram.select(
        label_col, F.when(within_limit, F.col("tier")).alias("tier")
    )
    cutoffs = eligible_buckets.groupBy(label_col).agg(F.max("tier").alias("last_tier"))
    sampled = join_group_stats(
        df.select(label_col, value_col), cutoffs, [label_col]
    ).filter(bucket <= F.col("last_tier"))
    return sampled.select(label_col, value_col).distinct()
