"""Theil-Sen estimator: the exact median of all pairwise slopes, computed without exploding the pairs into rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stationflow.toolkit.histories import split_list_column

# Up to this many points, enumerating all slopes (at most 4 MB) is faster than bisection.
_MAX_BRUTE_FORCE_POINTS = 1024


def _count_inversions(values: np.ndarray) -> int:
    """Count the pairs ``i < j`` with ``values[j] <= values[i]``, using a bottom-up merge count."""
    size = len(values)
    indices = np.arange(size)
    rank = np.empty(size, dtype=np.int64)
    rank[np.lexsort((-indices, values))] = indices
    count, width = 0, 1
    while width < size:
        pair_ids = indices // (2 * width)
        sort_keys = pair_ids * size + rank
        is_right = (indices // width) % 2 == 1
        left_keys = np.sort(sort_keys[~is_right])
        count += int(
            (
                (pair_ids[is_right] + 1) * width
                - np.searchsorted(left_keys, sort_keys[is_right])
            ).sum()
        )
        width *= 2
    return count


def _nth_slope(x: np.ndarray, y: np.ndarray, rank: int) -> float:
    """Find the pairwise slope with the given zero-based ``rank`` by bisection.

    A pair's slope is at most ``t`` exactly when ``y - t * x`` does not increase between its two points.
    """
    adjacent_slopes = np.diff(y) / np.diff(x)
    low = adjacent_slopes.min()
    high = adjacent_slopes.max()
    tolerance = np.spacing(np.median(np.abs(y)) + 1) / x[-1]
    while high - low > tolerance and low < (mid := low / 2 + high / 2) < high:
        low, high = (low, mid) if _count_inversions(y - mid * x) > rank else (mid, high)
    return high


def theil_sen(x: np.ndarray, y: np.ndarray) -> float:
    """Return the median pairwise slope, or NaN for fewer than two points. ``x`` must be strictly increasing."""
    if len(x) < 2:
        return np.nan
    x = (x - x[0]).astype(float)
    if len(x) <= _MAX_BRUTE_FORCE_POINTS:
        i, j = np.triu_indices(len(x), 1)
        return float(np.median((y[j] - y[i]) / (x[j] - x[i])))
    n_slopes = len(x) * (len(x) - 1) // 2
    return float(
        np.mean(
            [_nth_slope(x, y, rank) for rank in {(n_slopes - 1) // 2, n_slopes // 2}]
        )
    )


def median_slope(slots_col: str, means_col: str) -> Column:
    """Apply :func:`theil_sen` to each history, stored as a pair of array columns."""

    def compute_slopes(xs: pa.Array, ys: pa.Array) -> pa.Array:
        return pa.array(
            [
                theil_sen(x, y)
                for x, y in zip(split_list_column(xs), split_list_column(ys))
            ],
            pa.float64(),
        )

    return F.arrow_udf(compute_slopes, "double")(slots_col, means_col)
