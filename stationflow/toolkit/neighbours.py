"""Approximate nearest-neighbour search across owners, using an inverted-file (IVF) index.

Each vector is assigned to the cell of its nearest landmark (the cell centre) and probes its closest few cells. The
probe count is tuned on the data: a query sample sized for the target recall is searched exactly, and the smallest
count that reaches that recall is used. The number of landmarks scales with the square root of the vector count, with
no cap. Large cells are split into chunks ("packs"), so a task only compares two packs at a time.
"""

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stationflow.sources.scratch import materialize
from stationflow.toolkit.skew import skew_safe_join
from stationflow.toolkit.vectors import (
    as_matrix,
    top_k_smallest_indices,
    squared_distances,
)

_LANDMARKS_PER_SQRT_N = 2
_ROWS_PER_BATCH = 256

_VECTOR_KEY = ["owner", "name"]
_MATCHES_SCHEMA = pa.schema(
    [
        ("owner", pa.int64()),
        ("name", pa.string()),
        ("other_owner", pa.int64()),
        ("other_name", pa.string()),
        ("distance", pa.float64()),
    ]
)


def _sample_by_hash(df: DataFrame, sample_size: int, salt: int) -> pa.Table:
    return (
        df.orderBy(F.xxhash64(F.lit(salt), "owner", "name"))
        .limit(sample_size)
        .toArrow()
    )


def _sample_landmarks(vectors: DataFrame, n_vectors: int) -> np.ndarray:
    """Sample at most one vector per owner, so that any ``k + 1`` cells contain at least ``k`` candidates."""
    sort_key = F.struct(F.xxhash64("owner", "name"), "name", "vector")
    one_per_owner = (
        vectors.groupBy("owner")
        .agg(F.min(sort_key).alias("lot"))
        .select("owner", "lot.name", "lot.vector")
    )
    n_landmarks = ceil(_LANDMARKS_PER_SQRT_N * sqrt(n_vectors))
    return np.unique(
        as_matrix(_sample_by_hash(one_per_owner, n_landmarks, salt=1)["vector"]).round(
            6
        ),
        axis=0,
    )


def _knn_excluding_same_owner(
    queries: pa.Table, targets: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, target indices and distances for each query's ``k`` nearest targets of other owners."""
    query_matrix = as_matrix(queries["vector"])
    target_matrix = as_matrix(targets["vector"])
    sq_dists = squared_distances(query_matrix, target_matrix)
    sq_dists[queries["owner"].to_numpy()[:, None] == targets["owner"].to_numpy()] = (
        np.inf
    )
    nearest = top_k_smallest_indices(sq_dists, k)
    query_idx, neighbour_idx = np.nonzero(
        np.isfinite(np.take_along_axis(sq_dists, nearest, axis=1))
    )
    target_idx = nearest[query_idx, neighbour_idx]
    return (
        query_idx,
        target_idx,
        np.linalg.norm(query_matrix[query_idx] - target_matrix[target_idx], axis=1),
    )


def _estimate_num_probes(
    vectors: DataFrame, landmarks: np.ndarray, k: int, recall: float
) -> int:
    # Size the sample so that two standard errors of the measured recall equal half the allowed miss rate.
    sample = _sample_by_hash(vectors, ceil(16 * recall / (1 - recall)), salt=2)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_idx, target_idx, distances = _knn_excluding_same_owner(
                sample, pa.table(batch), k
            )
            yield pa.record_batch(
                [query_idx, distances, batch["vector"].take(target_idx)],
                ["seeker", "distance", "vector"],
            )

    candidates = vectors.mapInArrow(
        brute_force_search, "seeker BIGINT, distance DOUBLE, vector ARRAY<DOUBLE>"
    )
    rank = F.row_number().over(
        Window.partitionBy("seeker").orderBy("distance", "vector")
    )
    ground_truth = (
        candidates.withColumn("place", rank).where(F.col("place") <= k).toArrow()
    )
    landmark_sq_dists = squared_distances(as_matrix(sample["vector"]), landmarks)
    required_probes = []
    for query_idx, neighbour in zip(
        ground_truth["seeker"].to_numpy(), ground_truth["vector"].to_numpy()
    ):
        neighbour_cell = ((landmarks - neighbour) ** 2).sum(axis=1).argmin()
        required_probes.append(
            (
                landmark_sq_dists[query_idx]
                <= landmark_sq_dists[query_idx, neighbour_cell]
            ).sum()
        )
    return max(int(np.quantile(required_probes or [0], recall, method="higher")), k + 1)


def _assign_cells(
    vectors: DataFrame, landmarks: np.ndarray, n_probes: int
) -> DataFrame:
    """Add a ``cells`` column with the indices of the ``n_probes`` nearest landmarks, closest first."""

    def find_nearest_cells(column: pa.Array) -> pa.Array:
        cells = []
        for start in range(0, len(column), _ROWS_PER_BATCH):
            sq_dists = squared_distances(
                as_matrix(column.slice(start, _ROWS_PER_BATCH)), landmarks
            )
            top_k = top_k_smallest_indices(sq_dists, n_probes)
            cells.extend(
                np.take_along_axis(
                    top_k,
                    np.take_along_axis(sq_dists, top_k, axis=1).argsort(axis=1),
                    axis=1,
                )
            )
        return pa.array(cells, pa.list_(pa.int64()))

    return vectors.withColumn(
        "cells", F.arrow_udf(find_nearest_cells, "array<bigint>")("vector")
    )


def _pack_cell_entries(entries: DataFrame, pack_size: int) -> DataFrame:
    """Split each cell's entries into packs of about ``pack_size``.

    An owner with more than ``pack_size`` entries in a cell gets dedicated packs, with ``sole`` set to that owner.
    """
    large_owners = (
        entries.groupBy("cell", "owner").count().where(F.col("count") > pack_size)
    )
    tagged = skew_safe_join(
        entries,
        large_owners.selectExpr("cell", "owner", "owner AS sole"),
        ["cell", "owner"],
        "left",
    )
    tagged = tagged.withColumn("shelf", F.struct("cell", "sole"))
    pack_counts = tagged.groupBy("shelf").agg(
        F.ceil(F.count("*") / pack_size).alias("n_packs")
    )
    return (
        skew_safe_join(tagged, pack_counts, ["shelf"])
        .groupBy("cell", "sole", F.expr("pmod(xxhash64(owner, name), n_packs) AS pack"))
        .agg(F.collect_list(F.struct("owner", "name", "vector")).alias("members"))
    )


def nearest_neighbours(
    vectors: DataFrame, k: int, recall: float = 0.97, pack_size: int = 2048
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each ``(owner, name, vector)`` row among other owners.

    Each match has a 1-based rank ``place``, ``other_owner``, ``other_name`` and the exact ``distance``. A vector gets
    fewer than ``k`` matches only if there are not enough candidates. The fraction of matches that are true nearest
    neighbours is about ``recall``. Owners must be integers and names must be strings.
    """
    if not 0 < recall < 1:
        raise ValueError("recall must lie between 0 and 1")
    vectors = materialize(vectors.select("owner", "name", "vector"))
    landmarks, n_probes = np.empty((0, 0)), 0
    if n_vectors := vectors.count():
        landmarks = _sample_landmarks(vectors, n_vectors)
        n_probes = _estimate_num_probes(vectors, landmarks, k, recall)
    indexed = materialize(_assign_cells(vectors, landmarks, n_probes))
    query_packs = _pack_cell_entries(
        indexed.withColumn("cell", F.explode("cells")), pack_size
    ).alias("seekers")
    target_packs = _pack_cell_entries(
        indexed.withColumn("cell", F.col("cells")[0]), pack_size
    ).alias("targets")
    pack_pairs = (
        query_packs.join(target_packs.hint("merge"), "cell")
        .where("(seekers.sole = targets.sole) IS NOT TRUE")
        .repartition(
            "cell", "seekers.sole", "seekers.pack", "targets.sole", "targets.pack"
        )
        .selectExpr("seekers.members AS seekers", "targets.members AS targets")
    )

    def search_pack_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(batch["seekers"], batch["targets"]):
                queries, targets = (
                    pa.Table.from_struct_array(pack.values) for pack in pair
                )
                query_idx, target_idx, distances = _knn_excluding_same_owner(
                    queries, targets, k
                )
                key_columns = [
                    *queries.select(_VECTOR_KEY).take(query_idx).columns,
                    *targets.select(_VECTOR_KEY).take(target_idx).columns,
                ]
                yield from pa.table(
                    [*key_columns, distances], schema=_MATCHES_SCHEMA
                ).to_batches()

    matches = pack_pairs.mapInArrow(
        search_pack_pairs, from_arrow_schema(_MATCHES_SCHEMA)
    )
    distance_window = Window.partitionBy("owner", "name").orderBy(
        "distance", "other_owner", "other_name"
    )
    ranked = matches.withColumn("place", F.row_number().over(distance_window))
    return ranked.where(F.col("place") <= k).select(
        "owner", "name", "place", "other_owner", "other_name", "distance"
    )
