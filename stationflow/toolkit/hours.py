"""Gaps-and-islands detection and sliding windows over an integer ``hour`` column.

Runs and gaps are computed on bitmasks of 64 hours each. The masks are aggregated before the shuffle, so even a hot key,
such as a station with thousands of monitors, sends at most 138 small rows per year to the task that sorts them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stationflow.toolkit.ranking import exclusive_cumsum

_MASK_START_EXPR = "hour - (hour & 63) AS mask_start"
_HOUR_BIT_EXPR = "shiftleft(1L, hour & 63)"

# Explode a mask into its runs of set bits, given as low and high bit positions.
_MASK_RUNS_EXPR = """inline(zip_with(
    filter(sequence(0, 63), i -> getbit(mask & ~shiftleft(mask, 1), i) = 1),
    filter(sequence(0, 63), i -> getbit(mask & ~shiftrightunsigned(mask, 1), i) = 1),
    (low, high) -> named_struct('low', low, 'high', high)
))"""

# Sliding windows are partitioned into slices of 2 ** 12 hours, nearly half a year.
_SLICE_BITS = 12


def _masks_to_runs(masks: DataFrame) -> DataFrame:
    bounds = {
        "first_hour": F.expr("mask_start + low"),
        "last_hour": F.expr("mask_start + high"),
    }
    return masks.selectExpr("*", _MASK_RUNS_EXPR).withColumns(bounds)


def find_hour_runs(df: DataFrame, keys: Sequence[str], min_hours: int = 1) -> DataFrame:
    """Return ``first_hour`` and ``last_hour`` of each key's maximal runs of ``min_hours`` or more consecutive hours."""
    masks = df.groupBy(*keys, F.expr(_MASK_START_EXPR)).agg(
        F.expr(f"bit_or({_HOUR_BIT_EXPR}) AS mask")
    )
    # Keep only masks with a long enough run, or a run that may continue into an adjacent mask.
    long_run_bits = " & ".join(
        f"shiftrightunsigned(mask, {shift})" for shift in range(min(min_hours, 64))
    )
    masks = masks.filter(
        f"({long_run_bits}) != 0 OR getbit(mask, 0) = 1 OR getbit(mask, 63) = 1"
    )
    # Segments of the same run are preceded by the same number of missing hours, which serves as the run ID.
    segments = _masks_to_runs(masks).withColumn("length", F.expr("high - low + 1"))
    run_id = F.col("first_hour") - exclusive_cumsum("length", keys, ["first_hour"])
    return (
        segments.withColumn("run", run_id)
        .groupBy(*keys, "run")
        .agg(
            F.min("first_hour").alias("first_hour"),
            F.max("last_hour").alias("last_hour"),
        )
        .filter(F.expr("last_hour - first_hour + 1") >= min_hours)
        .drop("run")
    )


def find_hour_gaps(
    df: DataFrame, keys: Sequence[str], filled: Column | None = None
) -> DataFrame:
    """Find each key's maximal gaps between hours that have a row matching ``filled`` (by default, any row).

    Returns ``first_hour``, ``last_hour``, ``n_hours`` and ``unfilled_hours``, the number of hours in the gap that have
    only non-matching rows.
    """
    hour_bit = F.expr(_HOUR_BIT_EXPR)
    masks = df.groupBy(*keys, F.expr(_MASK_START_EXPR)).agg(
        F.bit_or(
            hour_bit if filled is None else F.when(filled, hour_bit).otherwise(0)
        ).alias("mask"),
        F.bit_or(hour_bit).alias("seen"),
    )
    masks = masks.selectExpr(
        "*", "seen & ~mask AS unfilled", "bit_count(seen & ~mask) AS n_unfilled"
    )
    masks = masks.withColumn(
        "in_earlier_masks", exclusive_cumsum("n_unfilled", keys, ["mask_start"])
    )
    cumulative_unfilled = F.expr(
        "in_earlier_masks + bit_count(unfilled & ~shiftleft(-1L, low))"
    )
    window = Window.partitionBy(*keys).orderBy("first_hour")
    gaps = _masks_to_runs(masks).select(
        *keys,
        (F.lag("last_hour").over(window) + 1).alias("gap_start"),
        (F.col("first_hour") - 1).alias("gap_end"),
        (cumulative_unfilled - F.lag(cumulative_unfilled).over(window)).alias(
            "unfilled_hours"
        ),
    )
    return gaps.filter("gap_start <= gap_end").selectExpr(
        *keys,
        "gap_start AS first_hour",
        "gap_end AS last_hour",
        "bigint(gap_end - gap_start + 1) AS n_hours",
        "unfilled_hours",
    )


def build_sliced_window(
    df: DataFrame, keys: Sequence[str], back: int, ahead: int = 0
) -> tuple[DataFrame, WindowSpec]:
    """Return sliced rows and a window spec for frames of up to ``back`` preceding and ``ahead`` following hours.

    Each key's history is partitioned into time slices so that no single task sorts all of it. Rows near a boundary are
    replicated into the adjacent slices that need them. After applying the window, filter on ``own`` to drop the copies.
    """
    slice_ids = f"explode(sequence(shiftright(hour - {ahead}, {_SLICE_BITS}), shiftright(hour + {back}, {_SLICE_BITS})))"
    is_original = F.expr(f"slice = shiftright(hour, {_SLICE_BITS})")
    slices = df.selectExpr("*", f"{slice_ids} AS slice").withColumn("own", is_original)
    return slices, Window.partitionBy(*keys, "slice").orderBy("hour")
