"""Ranks and row numbers that avoid running a window over an entire table or skewed group.

Rows are split into blocks. One window computes positions within each block, a second computes offsets from the much
smaller table of block totals, and the two are added together.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions import wall_time
from stationflow.sources.scratch import materialize
from stationflow.toolkit.skew import BySize, join_group_stats, repartition_by_row_count

_NUM_ID_BLOCKS = 16_384


def exclusive_cumsum(
    weight_col: str, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Return the cumulative sum of ``weight_col`` within each window partition, excluding the current row."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(weight_col).over(window) - F.col(weight_col)


def _with_row_offsets(
    blocked_df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n_rows: int
) -> DataFrame:
    """Replace ``block`` and ``weight`` with ``rows_before``, the total weight of the preceding rows in the group."""
    block_keys = [*keys, "block"]
    totals = blocked_df.groupBy(*block_keys).agg(F.sum("weight").alias("weight"))
    offsets = totals.select(
        *block_keys, exclusive_cumsum("weight", keys, ["block"]).alias("offset")
    )
    rows_before = F.col("offset") + exclusive_cumsum("weight", block_keys, order_by)
    offset_df = (
        repartition_by_row_count(blocked_df, block_keys, n_rows)
        .join(offsets, block_keys)
        .withColumn("rows_before", rows_before)
    )
    return offset_df.drop("block", "weight", "offset")


def _number_blocked_rows(
    blocked_df: DataFrame,
    name: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    after: int = 0,
    n_rows: int = 0,
) -> DataFrame:
    offset_df = _with_row_offsets(blocked_df, keys, order_by, n_rows)
    return offset_df.withColumn(name, F.col("rows_before") + (after + 1)).drop(
        "rows_before"
    )


def assign_ids(
    rows: DataFrame,
    name: str,
    key: Sequence[str],
    after: int,
    cluster_by: Sequence[Column | str] = (),
    n_rows: int = 0,
) -> DataFrame:
    """Assign consecutive IDs starting at ``after + 1`` to rows that are unique by ``key``.

    IDs depend only on the keys, never on partitioning, so they are deterministic across task retries and reruns. Rows
    with the same ``cluster_by`` values stay together. Pass an upper bound as ``n_rows`` to keep tasks small.
    """
    block = F.pmod(F.xxhash64(*(cluster_by or key)), F.lit(_NUM_ID_BLOCKS))
    return _number_blocked_rows(
        rows.withColumns({"block": block, "weight": F.lit(1)}),
        name,
        [],
        key,
        after,
        n_rows,
    )


def with_row_number(
    rows: DataFrame, name: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a ``row_number`` partitioned by ``keys``, for groups of any size."""
    # Range boundaries are sampled, so materialize the blocks to ensure both downstream steps see the same ones.
    blocked_df = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "block", F.spark_partition_id()
        )
    )
    return _number_blocked_rows(
        blocked_df.withColumn("weight", F.lit(1)), name, keys, order_by
    )


def with_row_number_by_size(
    groups: BySize, name: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the same row numbers as :func:`with_row_number`, using a plain window for the small groups."""
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("bigint")
    )
    return groups.process(
        lambda small: small.withColumn(name, row_number),
        lambda large: with_row_number(large, name, keys, order_by),
    )


def rank_by_instant(rows: DataFrame, name: str, keys: Sequence[str] = ()) -> DataFrame:
    """Add each row's ``rank`` by ``measured_at`` within its group, or across the table if ``keys`` is empty.

    Only the per-timestamp counts are sorted, not the rows themselves.
    """
    join_keys = [*keys, "measured_at"]
    counts = rows.groupBy(*join_keys).agg(
        F.count("*").alias("weight"), wall_time.date_of("measured_at").alias("block")
    )
    return join_group_stats(
        rows,
        _number_blocked_rows(materialize(counts), name, keys, ["measured_at"]),
        join_keys,
    )


def rank_in_one_task(rows: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """Add the same rank as :func:`rank_by_instant`, using a plain window. Only for groups known to be small."""
    return rows.withColumn(
        name,
        F.rank().over(Window.partitionBy(*keys).orderBy("measured_at")).cast("bigint"),
    )
