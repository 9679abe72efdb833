"""Deterministic k-means that runs multiple initialisations together, each over the full dataset.

Initial centres are sampled as in k-means++, using pseudo-random numbers hashed from each row's key. Unlike with MLlib's
initialisation, the clusters therefore do not depend on input order or partitioning. A single aggregation performs one
Lloyd iteration for all initialisations, and the one with the lowest cost is selected.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.errors import ConvergenceError
from stationflow.toolkit.vectors import as_matrix, distances_to_centres

_NUM_INITS = 48
_MAX_ITERATIONS = 300
# An initialisation has converged when at most this fraction of rows would be reassigned to another cluster.
_CONVERGENCE_FRACTION = 0.001
# Prune an initialisation if, at its latest rate of improvement, it needs more iterations than this to match the best.
_CATCH_UP_ITERATIONS = 5


class ClusteringResult(NamedTuple):
    """The input ``rows`` with ``cluster_no`` and ``distance`` columns, and the cluster means as ``centres``."""

    rows: DataFrame
    centres: np.ndarray


def _squared_distances_to_centres(
    points: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    return np.stack([((points - centre) ** 2).sum(axis=1) for centre in centres])


def _sample_next_seeds(
    df: DataFrame,
    key: Sequence[str],
    vector_col: str,
    seeds: list[np.ndarray],
    seed: int,
) -> np.ndarray:
    """Sample the next seed for each initialisation, weighted by squared distance to its nearest existing seed.

    Initialisations with no distinct vector left to sample are omitted.
    """

    def sample_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, sampling_keys = as_matrix(batch[vector_col]), -np.log(
                as_matrix(batch["lots"])
            )
            if seeds:
                weights = np.column_stack(
                    [
                        _squared_distances_to_centres(points, init_seeds).min(axis=0)
                        for init_seeds in zip(*seeds)
                    ]
                )
                # A vector's low-order bits may vary between runs, so detect duplicates at single precision.
                is_distinct = weights > 1e-14 * (points**2).sum(axis=1, keepdims=True)
                sampling_keys = np.divide(
                    sampling_keys,
                    weights,
                    out=np.full(weights.shape, np.inf),
                    where=is_distinct,
                )
            batch_samples = batch[vector_col].take(sampling_keys.argmin(axis=0))
            yield pa.record_batch(
                {
                    "start": np.arange(_NUM_INITS),
                    "wait": sampling_keys.min(axis=0),
                    "vector": batch_samples,
                }
            )

    salt = F.lit([seed, len(seeds)])
    hashes = F.transform(
        F.expr(f"sequence(1, {_NUM_INITS})"),
        lambda init_id: F.xxhash64(salt, init_id, *key),
    )
    uniform_draws = F.transform(
        hashes, lambda hash_value: (F.shiftrightunsigned(hash_value, 12) + 0.5) / 2**52
    ).alias("lots")
    candidates = df.select(vector_col, uniform_draws).mapInArrow(
        sample_batch, "start BIGINT, wait DOUBLE, vector ARRAY<DOUBLE>"
    )
    samples = (
        candidates.filter(F.col("wait") < np.inf)
        .groupBy("start")
        .agg(F.min_by("vector", "wait"))
        .collect()
    )
    return np.array([point for _, point in sorted(samples)])


def _run_lloyd_iteration(
    df: DataFrame, vector_col: str, centres: np.ndarray, previous_centres: np.ndarray
) -> np.ndarray:
    """Return the row count, cost, number of reassigned rows and vector sum per initialisation and cluster."""
    n_inits, k, _ = centres.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, sums = as_matrix(batch[vector_col]), []
            for current, previous in zip(centres, previous_centres):
                squared_distances = _squared_distances_to_centres(points, current)
                cluster = squared_distances.argmin(axis=0)
                metrics = (
                    np.ones(len(points)),
                    squared_distances.min(axis=0),
                    cluster
                    != _squared_distances_to_centres(points, previous).argmin(axis=0),
                )
                sums.append(
                    (cluster == np.arange(k)[:, None])
                    @ np.column_stack([*metrics, points])
                )
            indices = np.indices(np.shape(sums)).reshape(3, -1)
            yield pa.record_batch(
                [*indices, np.ravel(sums)], ["start", "cluster", "figure", "sum"]
            )

    sums = df.select(vector_col).mapInArrow(
        compute_partial_sums, "start BIGINT, cluster BIGINT, figure BIGINT, sum DOUBLE"
    )
    totals = sorted(sums.groupBy("start", "cluster", "figure").sum("sum").collect())
    return np.array([total for *_, total in totals]).reshape(n_inits, k, -1)


def _select_best_init(
    df: DataFrame, vector_col: str, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate to convergence and return the best initialisation's assignment centres and resulting cluster means.

    Initialisations that produce an empty cluster are discarded.
    """
    previous_centres = centres
    previous_costs = np.full(len(centres), np.inf)
    for _ in range(_MAX_ITERATIONS):
        sums = _run_lloyd_iteration(df, vector_col, centres, previous_centres)
        n_rows, costs, n_reassigned = sums[:, :, :3].sum(axis=1).T
        active = np.flatnonzero(sums[:, :, 0].all(axis=1))
        if not len(active):
            break
        # Many initialisations reach the same clusters, so use a tolerance to keep rounding error from breaking ties.
        best = active[np.argmax(costs[active] <= costs[active].min() * (1 + 1e-9))]
        can_beat_best = costs - _CATCH_UP_ITERATIONS * (previous_costs - costs) < costs[
            best
        ] * (1 - 1e-9)
        active = np.union1d(active[can_beat_best[active]], best)
        if (
            np.isfinite(previous_costs[best])
            and (n_reassigned <= _CONVERGENCE_FRACTION * n_rows)[active].all()
        ):
            return previous_centres[best], centres[best]
        previous_centres = centres[active]
        centres = sums[active, :, 3:] / sums[active, :, :1]
        previous_costs = costs[active]
    raise ConvergenceError(
        f"No start of k-means settled on non-empty clusters within {_MAX_ITERATIONS} passes."
    )


def k_means(
    df: DataFrame, key: Sequence[str], vector_col: str, k: int, seed: int = 0
) -> ClusteringResult:
    """Group rows into ``k`` non-empty clusters, or one per distinct vector if there are fewer than ``k``.

    The input is scanned multiple times.
    """
    seeds: list[np.ndarray] = []
    while (
        len(seeds) < k
        and len(next_seeds := _sample_next_seeds(df, key, vector_col, seeds, seed))
        == _NUM_INITS
    ):
        seeds.append(next_seeds)
    if not seeds:
        return ClusteringResult(
            df.withColumns({"cluster_no": F.lit(0), "distance": F.lit(0.0)}),
            np.empty((0, 0)),
        )
    assignment_centres, means = _select_best_init(
        df, vector_col, np.stack(seeds, axis=1)
    )
    order = np.lexsort(means.round(9).T[::-1])

    def assign_clusters(vectors: pa.Array) -> pa.Array:
        return pa.array(
            np.argsort(order)[
                _squared_distances_to_centres(
                    as_matrix(vectors), assignment_centres
                ).argmin(axis=0)
            ],
            pa.int32(),
        )

    assigned = df.withColumn(
        "cluster_no", F.arrow_udf(assign_clusters, "INT")(vector_col)
    )
    distance = distances_to_centres(vector_col, means[order])[F.col("cluster_no")]
    return ClusteringResult(assigned.withColumn("distance", distance), means[order])
