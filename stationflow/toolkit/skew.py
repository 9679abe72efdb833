"""Data skew handling: size checks that choose the aggregation and join strategy."""

from collections.abc import Callable, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.sources.scratch import materialize

# Session config keys and their defaults: the maximum rows of one group in a single task, the maximum rows to
# broadcast, and the target number of rows for a task to sort.
MAX_GROUP_ROWS_CONF = "spark.stationflow.maxGroupRows"
MAX_BROADCAST_ROWS_CONF = "spark.stationflow.maxBroadcastRows"
MAX_TASK_ROWS_CONF = "spark.stationflow.maxTaskRows"
_CONF_DEFAULTS = {
    MAX_GROUP_ROWS_CONF: 1_000_000,
    MAX_BROADCAST_ROWS_CONF: 1_000_000,
    MAX_TASK_ROWS_CONF: 1_000_000,
}

# Up to this many rows, processing them in one task is faster than splitting them.
_SMALL_INPUT_ROWS = 20_000


class BySize(NamedTuple):
    """Rows split by group size: ``small`` groups fit in one task and ``large`` groups do not.

    ``large`` is None if there are no large groups. ``n_rows`` is the total row count or an upper bound on it, if known.
    """

    small: DataFrame
    large: DataFrame | None
    n_rows: int = 0

    def gathered(self, keys: Sequence[str]) -> "BySize":
        """Repartition the small groups by ``keys``, using enough partitions for each one to fit in memory."""
        spark = self.small.sparkSession
        n_partitions = ceil(
            self.n_rows
            / max(_get_int_conf(spark, MAX_GROUP_ROWS_CONF), _SMALL_INPUT_ROWS)
        )
        partition_args = (
            [n_partitions]
            if n_partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
            else []
        )
        return self._replace(small=self.small.repartition(*partition_args, *keys))

    def process(
        self,
        process_small: Callable[[DataFrame], DataFrame],
        process_large: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply two equivalent transformations to the small and large groups respectively, and union the results."""
        result = process_small(self.small)
        return (
            result
            if self.large is None
            else result.unionByName(process_large(self.large))
        )


def _get_int_conf(spark: SparkSession, key: str) -> int:
    return int(spark.conf.get(key, str(_CONF_DEFAULTS[key])))


def get_group_row_limit(spark: SparkSession, total_rows: int) -> int:
    """Return the row count above which a group is split, to avoid memory pressure and straggler tasks."""
    rows_per_core = total_rows // spark.sparkContext.defaultParallelism
    return min(
        max(rows_per_core, _SMALL_INPUT_ROWS), _get_int_conf(spark, MAX_GROUP_ROWS_CONF)
    )


def get_task_row_limit(spark: SparkSession) -> int:
    """Return the target number of rows for a task to sort."""
    return _get_int_conf(spark, MAX_TASK_ROWS_CONF)


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count that satisfies :func:`get_task_row_limit`, rounded up to a multiple of the cores."""
    n_cores = spark.sparkContext.defaultParallelism
    return ceil(n_rows / (get_task_row_limit(spark) * n_cores)) * n_cores


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by ``keys``, scaling the number of partitions with the estimated row count ``n_rows``.

    Spark sizes partitions by compressed bytes, but sensor rows are tens of times larger in memory. Input that fits in
    one task is returned unchanged.
    """
    spark = df.sparkSession
    return (
        df.repartition(estimate_num_partitions(spark, n_rows), *keys)
        if n_rows > get_task_row_limit(spark)
        else df
    )


def with_join_hint(stored_df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a sort-merge join hint to a materialized table if it has too many rows to broadcast.

    Spark already checks the size on disk, but sensor tables compress about 100x, so the row count is checked too.
    Pass a known upper bound as ``n_rows`` to skip the count.
    """
    n_rows = stored_df.count() if n_rows is None else n_rows
    return (
        stored_df
        if n_rows <= _get_int_conf(stored_df.sparkSession, MAX_BROADCAST_ROWS_CONF)
        else stored_df.hint("merge")
    )


def skew_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split skewed keys across tasks.

    Spark skips the skew join optimization when a join shares its partitioning with an upstream or downstream
    aggregation on the same keys. Adding a hash of the keys as an extra join key prevents that sharing.
    """
    key_hash = F.hash(*keys)
    left, right = (df.withColumn("key_hash", key_hash) for df in (left_df, right_df))
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")


def join_group_stats(
    df: DataFrame, stats_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group statistics onto ``df``, using a broadcast join if they are small and a skew join otherwise."""
    return skew_safe_join(df, with_join_hint(materialize(stats_df)), keys, how)


def split_by_size(df: DataFrame, census: DataFrame, limit: int | None = None) -> BySize:
    """Split ``df`` into small and large groups at ``limit`` rows, which defaults to :func:`get_group_row_limit`.

    Group sizes are counted from ``census``, whose columns are the grouping keys and must be non-null. It is usually
    ``df.select(keys)``, but any cheaper DataFrame works if it has at least as many rows for every potentially large
    group.
    """
    keys = census.columns
    group_sizes = census.groupBy(*keys).count()
    max_size, total = group_sizes.selectExpr(
        "coalesce(max(count), 0)", "coalesce(sum(count), 0)"
    ).first()
    limit = limit or get_group_row_limit(df.sparkSession, total)
    if max_size <= limit:
        return BySize(df, None, total)
    hot_keys = with_join_hint(
        materialize(group_sizes.filter(F.col("count") > limit).select(*keys)),
        n_rows=total // limit,
    )
    return BySize(
        *(
            skew_safe_join(df, hot_keys, keys, how)
            for how in ("left_anti", "left_semi")
        ),
        total,
    )
