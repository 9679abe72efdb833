"""Least-squares fit of the two-way fixed effects model ``mean = key level + slot effect`` on an unbalanced panel.

The number of keys grows with the data, but the number of time slots only grows with the date range. The key levels are
therefore eliminated on the executors, leaving one equation per slot (the Schur complement, a graph Laplacian). Only
that reduced system is solved on the driver.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.errors import ConvergenceError
from stationflow.sources.scratch import materialize
from stationflow.toolkit.components import connected_components, label_components
from stationflow.toolkit.histories import flatten_list_column

_HISTORIES_PER_BATCH = 1024


def _multiply_laplacian(
    histories: DataFrame, slots: np.ndarray, vector: np.ndarray | None = None
) -> np.ndarray:
    """Multiply the Laplacian by ``vector`` in one pass over the histories.

    Returns the product as a single row, or the full matrix if ``vector`` is None.
    """

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        factor = np.eye(len(slots)) if vector is None else vector[None, :]
        product = np.zeros_like(factor)
        for batch in batches:
            for start in range(0, batch.num_rows, _HISTORIES_PER_BATCH):
                flat_slots, lengths = flatten_list_column(
                    batch["slots"].slice(start, _HISTORIES_PER_BATCH)
                )
                incidence = np.zeros((len(lengths), len(slots)))
                incidence[
                    np.repeat(np.arange(len(lengths)), lengths),
                    np.searchsorted(slots, flat_slots),
                ] = 1
                product += (
                    factor * incidence.sum(axis=0)
                    - (factor @ incidence.T / lengths) @ incidence
                )
        yield pa.record_batch(
            [np.arange(len(product)), pa.array(list(product))], ["row", "entries"]
        )

    partial_products = histories.select("slots").mapInArrow(
        multiply_partition, "row BIGINT, entries ARRAY<DOUBLE>"
    )
    rows = dict(
        partial_products.groupBy("row")
        .agg(Summarizer.sum(array_to_vector("entries")))
        .collect()
    )
    return np.array([rows[i].toArray() for i in range(len(rows))])


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / diagonal
    sq_norm = residual @ direction
    tolerance = sq_norm * 1e-26
    # In exact arithmetic this would converge in at most one iteration per equation.
    for _ in range(3 * len(rhs) + 10):
        if sq_norm <= tolerance:
            return solution
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        sq_norm, prev_sq_norm = residual @ (residual / diagonal), sq_norm
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    raise ConvergenceError("The effects of the slots did not converge.")


def _solve_directly(
    histories: DataFrame, slots: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    laplacian = _multiply_laplacian(histories, slots)
    labels = label_components(len(slots), *np.nonzero(laplacian))
    return np.linalg.solve(laplacian + (labels[:, None] == labels), rhs)


def _solve_iteratively(
    histories: DataFrame, slots: np.ndarray, rhs: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    edges = histories.selectExpr(
        "bigint(slots[0]) AS a", "explode(CAST(slots AS ARRAY<BIGINT>)) AS b"
    ).distinct()
    component_by_slot = dict(
        connected_components(materialize(edges)).select("node", "component").collect()
    )
    _, labels, sizes = np.unique(
        [component_by_slot[slot] for slot in slots],
        return_inverse=True,
        return_counts=True,
    )

    def matvec(vector: np.ndarray) -> np.ndarray:
        return (
            _multiply_laplacian(histories, slots, vector)[0]
            + (np.bincount(labels, vector) / sizes)[labels]
        )

    return _conjugate_gradients(matvec, rhs, counts)


def adjust_for_slots(histories: DataFrame, max_direct_slots: int = 2048) -> DataFrame:
    """Add each history's ``raw_mean`` and ``adjusted_mean``, its level after removing the slot effects.

    Effects sum to zero within each connected component of slots. Both solvers enforce this by adding each component's
    sum to its equations, which also makes the system non-singular. With more than ``max_direct_slots`` slots, a
    matrix-free iterative solver is used.
    """
    raw_mean = F.expr("aggregate(means, 0D, (sum, mean) -> sum + mean) / size(means)")
    histories = materialize(histories.withColumn("raw_mean", raw_mean))
    observations = histories.selectExpr(
        "raw_mean", "inline(arrays_zip(slots, means)) AS (slot, mean)"
    )
    slot_stats = sorted(
        observations.groupBy("slot")
        .agg(F.expr("sum(mean - raw_mean)"), F.count("*"))
        .collect()
    )
    if not slot_stats:
        return histories.withColumn("adjusted_mean", F.col("raw_mean"))
    slots, residual_sums, counts = (np.array(column) for column in zip(*slot_stats))
    if len(slots) <= max_direct_slots:
        effects = _solve_directly(histories, slots, residual_sums)
    else:
        effects = _solve_iteratively(histories, slots, residual_sums, counts)

    def mean_effect(slot_lists: pa.Array) -> pa.Array:
        flat_slots, lengths = flatten_list_column(slot_lists)
        totals = np.add.reduceat(
            effects[np.searchsorted(slots, flat_slots)], np.cumsum(lengths) - lengths
        )
        return pa.array(totals / lengths)

    return histories.withColumn(
        "adjusted_mean", F.col("raw_mean") - F.arrow_udf(mean_effect, "double")("slots")
    )
