"""Euclidean distance helpers for Spark columns and for NumPy matrices within a task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stationflow.toolkit.histories import flatten_list_column


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    elements, lengths = flatten_list_column(vectors)
    return elements.reshape(len(lengths), -1)


def squared_distances(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product, after centring both inputs on the target mean."""
    centre = targets.mean(axis=0)
    queries = queries - centre
    targets = targets - centre
    return np.maximum(
        (queries**2).sum(axis=1)[:, None]
        - 2 * queries @ targets.T
        + (targets**2).sum(axis=1),
        0,
    )


def top_k_smallest_indices(distances: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` smallest entries (or all, if fewer), in no particular order."""
    k = min(k, distances.shape[1])
    return np.argpartition(distances, k - 1, axis=1)[:, :k]


def distances_to_centres(vector_col: str, centres: np.ndarray) -> Column:
    """Return an array column of the distances from ``vector_col`` to each of a small, fixed set of centres."""

    def distance_sql(centre: np.ndarray) -> str:
        return (
            "sqrt("
            + " + ".join(
                f"pow({vector_col}[{i}] - {x!r}D, 2)"
                for i, x in enumerate(centre.tolist())
            )
            + ")"
        )

    return F.expr(f"array({', '.join(distance_sql(centre) for centre in centres)})")
