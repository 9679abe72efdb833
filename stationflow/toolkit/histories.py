"""Pack each key's time series into two parallel arrays, for statistics that need the full history at once."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLOTS_PER_CHUNK = 16


def pack_histories(df: DataFrame, keys: Sequence[str], slot: Column) -> DataFrame:
    """Return each key's sorted ``slots`` (hour or day indices) and the ``means`` of ``value`` per slot.

    Rows are averaged per slot first, so array length is bounded by the time range rather than the row count. Adjacent
    slots are pivoted into one row, which keeps the shuffle small even when each slot has a single value.
    """
    slot_means = ", ".join(
        f"avg(IF(place = {offset}, value, NULL))" for offset in range(_SLOTS_PER_CHUNK)
    )
    cells = "flatten(transform(chunks, c -> transform(c.means, (mean, at) -> struct(c.start + at AS slot, mean))))"
    return (
        df.withColumns({"slot": slot, "place": F.pmod(slot, F.lit(_SLOTS_PER_CHUNK))})
        .groupBy(*keys, F.expr("slot - place AS start"))
        .agg(F.expr(f"array({slot_means}) AS means"))
        .repartition(*keys)
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(struct(start, means))) AS chunks"))
        .selectExpr(*keys, f"filter({cells}, cell -> cell.mean IS NOT NULL) AS cells")
        .selectExpr(*keys, "cells.slot AS slots", "cells.mean AS means")
    )


def flatten_list_column(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements of an Arrow list column and the length of each list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return (
        lists.flatten().to_numpy(zero_copy_only=False),
        lists.value_lengths().to_numpy(),
    )


def split_list_column(lists: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Split an Arrow list column into one NumPy array per row."""
    elements, lengths = flatten_list_column(lists)
    return np.split(elements, np.cumsum(lengths))[:-1]
