"""Tiled computation of correlation matrices over packed histories.

Only pairs that meet the thresholds are emitted as rows. Large groups are hash-partitioned into bands, and each pair of
bands forms a tile, so a task holds at most about twice ``members_per_band`` histories.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.numbers import TOLERANCE
from stationflow.sources.scratch import materialize
from stationflow.toolkit.histories import flatten_list_column
from stationflow.toolkit.skew import skew_safe_join


def _histories_to_matrix(histories: pa.Table) -> np.ndarray:
    """Build a matrix with one row per history and one column per distinct slot, using NaN for missing means."""
    slots, lengths = flatten_list_column(histories["slots"])
    distinct_slots, column_indices = np.unique(slots, return_inverse=True)
    matrix = np.full((len(lengths), len(distinct_slots)), np.nan)
    matrix[np.repeat(np.arange(len(lengths)), lengths), column_indices] = (
        flatten_list_column(histories["means"])[0]
    )
    return matrix


def _correlate_one_to_many(
    reference: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the common slot counts and the correlations over those slots (NaN if either side is constant on them)."""
    common = ~np.isnan(others) & ~np.isnan(reference)
    n_common = common.sum(axis=1)

    def subtract_mean(values: np.ndarray) -> np.ndarray:
        values = np.broadcast_to(values, common.shape)
        span = values.max(axis=1, where=common, initial=-np.inf) - values.min(
            axis=1, where=common, initial=np.inf
        )
        mean = np.where(
            span >= TOLERANCE, values.sum(axis=1, where=common) / n_common, np.nan
        )
        return np.where(common, values - mean[:, None], 0)

    with np.errstate(all="ignore"):
        x = subtract_mean(reference)
        y = subtract_mean(others)
        correlation = (
            (x * y).sum(axis=1) / np.linalg.norm(x, axis=1) / np.linalg.norm(y, axis=1)
        )
    return n_common, np.clip(correlation, -1, 1)


def collect_first_groups(
    memberships: DataFrame, group_col: str, member_col: str, limit: int = 64
) -> DataFrame:
    """Collect each member's first ``limit`` groups, by ascending group key, into ``first_groups``."""
    rank = F.dense_rank().over(Window.partitionBy(member_col).orderBy(group_col))
    first_memberships = memberships.select(
        member_col, group_col, rank.alias("place")
    ).where(F.col("place") <= limit)
    return first_memberships.groupBy(member_col).agg(
        F.collect_set(group_col).alias("first_groups")
    )


def _shares_earlier_group(tile: pa.Table, group_col: str) -> np.ndarray:
    """Return a boolean matrix of the member pairs known to share a group that sorts before this tile's group."""
    if "first_groups" not in tile.column_names:
        return np.zeros((tile.num_rows, tile.num_rows), bool)
    groups, lengths = flatten_list_column(tile["first_groups"])
    distinct_groups, column_indices = np.unique(groups, return_inverse=True)
    in_earlier_group = np.zeros((len(lengths), len(distinct_groups)), np.float32)
    in_earlier_group[np.repeat(np.arange(len(lengths)), lengths), column_indices] = (
        groups < tile[group_col][0].as_py()
    )
    return in_earlier_group @ in_earlier_group.T > 0


def pairwise_correlations(
    histories: DataFrame,
    group_col: str,
    member_col: str,
    min_common: int,
    min_correlation: float | None = None,
    members_per_band: int = 64,
) -> DataFrame:
    """Compute Pearson correlations between the members of each group.

    Returns the group, members ``a`` and ``b`` (``a < b``), ``n_common`` and ``correlation``. Each pair uses only the
    slots both members have. The correlation is null if either member is constant over those slots.

    If groups overlap, join the output of :func:`collect_first_groups` to the histories. Each pair is then computed in
    its first shared group, and is duplicated only if that group falls outside either member's ``limit``.
    """

    def correlate_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(member_col)
        matrix = _histories_to_matrix(tile)
        band = tile["band"].to_numpy()
        is_duplicate = _shares_earlier_group(tile, group_col)
        is_diagonal_tile = tile["low_band"][0] == tile["high_band"][0]
        pairs = []
        for a in range(len(matrix)):
            b = (
                a
                + 1
                + np.flatnonzero(
                    (is_diagonal_tile | (band[a + 1 :] != band[a]))
                    & ~is_duplicate[a, a + 1 :]
                )
            )
            n_common, correlation = _correlate_one_to_many(matrix[a], matrix[b])
            keep = (n_common >= min_common) & (
                min_correlation is None or correlation >= min_correlation
            )
            pairs.append(
                (np.full(keep.sum(), a), b[keep], n_common[keep], correlation[keep])
            )
        a, b, n_common, correlation = (np.concatenate(column) for column in zip(*pairs))
        columns = [
            tile[group_col].take(a),
            tile[member_col].take(a),
            tile[member_col].take(b),
        ]
        return pa.table(
            [*columns, n_common, pa.array(correlation, from_pandas=True)],
            output_columns,
        )

    output_template = histories.selectExpr(
        group_col,
        f"{member_col} AS a",
        f"{member_col} AS b",
        "0L AS n_common",
        "double(NULL) AS correlation",
    )
    output_columns = output_template.columns
    histories = materialize(histories)
    band_counts = histories.groupBy(group_col).agg(
        F.expr(f"int(ceil(count(*) / {members_per_band})) AS n_bands")
    )
    tiles = (
        skew_safe_join(histories, band_counts, [group_col])
        .selectExpr(
            "*",
            f"pmod(hash({member_col}), n_bands) AS band",
            "explode(sequence(0, n_bands - 1)) AS other_band",
        )
        .selectExpr(
            "*",
            "least(band, other_band) AS low_band",
            "greatest(band, other_band) AS high_band",
        )
    )
    return tiles.groupBy(group_col, "low_band", "high_band").applyInArrow(
        correlate_tile, output_template.schema
    )
