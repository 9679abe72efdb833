"""Sigma clipping: iteratively remove values far from their group's mean until no outliers remain."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stationflow.functions.numbers import TOLERANCE
from stationflow.sources.scratch import materialize
from stationflow.toolkit.histories import split_list_column
from stationflow.toolkit.skew import BySize, with_join_hint, skew_safe_join

_CLIP_RESULT_TYPE = pa.struct(
    [
        ("n", pa.int64()),
        ("n_kept", pa.int64()),
        ("n_rounds", pa.int32()),
        ("baseline", pa.float64()),
        ("spread", pa.float64()),
        ("kept_min", pa.float64()),
        ("kept_max", pa.float64()),
    ]
)


def sigma_clip(groups: BySize, keys: Sequence[str], n_sigma: float) -> DataFrame:
    """Sigma-clip each group and return the iteration count and statistics of the retained values.

    The statistics are count, mean, population standard deviation, min and max. Each small group runs all its
    iterations in a single task. Large groups are iterated together as distributed Spark jobs.
    """
    if n_sigma < 1:
        raise ValueError(
            "with less than one deviation, clipping can discard every value"
        )
    return groups.gathered(keys).process(
        lambda small: _clip_small_groups(small, keys, n_sigma),
        lambda large: _clip_large_groups(large, keys, n_sigma),
    )


def _clip_small_groups(df: DataFrame, keys: Sequence[str], n_sigma: float) -> DataFrame:
    def clip_group(values: np.ndarray) -> tuple:
        inliers, n_iterations = np.sort(values), 0
        while (
            is_outlier := np.abs(inliers - inliers.mean())
            > n_sigma * inliers.std() + TOLERANCE
        ).any():
            inliers = inliers[~is_outlier]
            n_iterations = n_iterations + 1
        return (
            len(values),
            len(inliers),
            n_iterations,
            inliers.mean(),
            inliers.std(),
            inliers[0],
            inliers[-1],
        )

    def clip_batch(groups: pa.Array) -> pa.Array:
        return pa.array(
            [clip_group(values) for values in split_list_column(groups)],
            _CLIP_RESULT_TYPE,
        )

    groups = df.groupBy(*keys).agg(F.collect_list("value").alias("values"))
    clip_result = F.arrow_udf(clip_batch, from_arrow_type(_CLIP_RESULT_TYPE))("values")
    return groups.select(*keys, clip_result.alias("outcome")).select(*keys, "outcome.*")


def _clip_large_groups(df: DataFrame, keys: Sequence[str], n_sigma: float) -> DataFrame:
    """Clip groups using counts per distinct value, iterating only over groups that have not converged."""
    threshold = f"{n_sigma} * spread + {TOLERANCE}"
    is_converged = F.expr(
        f"kept_max - baseline <= {threshold} AND baseline - kept_min <= {threshold}"
    )
    counts = materialize(df.groupBy(*keys, "value").agg(F.count("*").alias("copies")))
    sizes = counts.groupBy(*keys).agg(F.sum("copies").alias("n"))
    converged = []
    while not converged or not counts.isEmpty():
        means = counts.groupBy(*keys).agg(
            F.expr("sum(value * copies) / sum(copies)").alias("baseline")
        )
        stats = materialize(
            skew_safe_join(counts, means, keys)
            .groupBy(*keys)
            .agg(
                F.sum("copies").alias("n_kept"),
                F.max("baseline").alias("baseline"),
                F.expr(
                    "sqrt(sum(copies * pow(value - baseline, 2)) / sum(copies))"
                ).alias("spread"),
                F.min("value").alias("kept_min"),
                F.max("value").alias("kept_max"),
            )
        )
        converged.append(
            stats.where(is_converged).withColumn("n_rounds", F.lit(len(converged)))
        )
        unconverged = skew_safe_join(
            counts, with_join_hint(stats.where(~is_converged)), keys
        )
        counts = materialize(
            unconverged.where(f"abs(value - baseline) <= {threshold}").select(
                counts.columns
            )
        )
    return sizes.join(reduce(DataFrame.unionByName, converged), list(keys))
