"""Distribution statistics for each series: summary statistics, histograms, box plots and weekly profiles."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions import numbers, wall_time
from stationflow.operators.series import SeriesIndex
from stationflow.schema import SERIES_KEY
from stationflow.sources.scratch import materialize
from stationflow.toolkit import quantiles

# Dashboard captions: the statistics table rows in display order, and the weekdays starting from Monday.
STATISTIC_CAPTIONS = {
    "n": "Conteo",
    "mean": "Promedio",
    "std": "Desv. Estandar",
    "min_value": "Minimo",
    "q25": "25%",
    "median": "Mediana",
    "q75": "75%",
    "max_value": "Maximo",
}
WEEKDAY_NAMES = [
    "Lunes",
    "Martes",
    "Miercoles",
    "Jueves",
    "Viernes",
    "Sabado",
    "Domingo",
]

_DEFAULT_BINS = 30
_BOX_KEY = ["series_no", "weekday_num"]
_BOX_QUARTILES = {
    "q1": quantiles.midpoint_position(0.25),
    "median": quantiles.MEDIAN,
    "q3": quantiles.midpoint_position(0.75),
}
_WHISKER_LENGTH_EXPR = f"1.5D * (q3 - q1) + {numbers.TOLERANCE}"


def describe(index: SeriesIndex) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max, median and quartiles of each series.

    The quartiles are observed values, not interpolated ones.
    """
    quantile_positions = {
        "q25": quantiles.nearest_position(0.25),
        "median": quantiles.MEDIAN,
        "q75": quantiles.nearest_position(0.75),
    }
    stats = quantiles.describe(index.by_size(), ["series_no"], quantile_positions)
    return index.named(stats.select("series_no", *STATISTIC_CAPTIONS))


def stats_table(stats: DataFrame) -> DataFrame:
    """Format the output of :func:`describe` as eight captioned text rows per series."""
    rows = [
        F.struct(
            F.lit(row_no).alias("row_no"),
            F.lit(caption).alias("statistic"),
            (
                F.col(name).cast("string")
                if name == "n"
                else numbers.two_decimals(name)
            ).alias("shown"),
        )
        for row_no, (name, caption) in enumerate(STATISTIC_CAPTIONS.items(), start=1)
    ]
    return stats.select(*SERIES_KEY, F.inline(F.array(*rows)))


def _bin_index(bins: int) -> Column:
    bin_expr = f"floor((value - min_value) * {bins} / (max_value - min_value))"
    return F.expr(f"IF(max_value = min_value, 0, int(least({bin_expr}, {bins - 1})))")


def _with_bin_edges(counts: DataFrame, bins: int, *keys: str) -> DataFrame:
    edge_expr = f"min_value + (max_value - min_value) * ({{}}) / {bins} AS {{}}".format
    return counts.selectExpr(
        *keys,
        "bin_no",
        edge_expr("bin_no", "bin_low"),
        edge_expr("bin_no + 1", "bin_high"),
        "n",
    )


def histogram(index: SeriesIndex, bins: int = _DEFAULT_BINS) -> DataFrame:
    """Count the points in ``bins`` equal-width bins between each series' min and max. Empty bins are omitted."""
    counts = index.points.groupBy("series_no", _bin_index(bins).alias("bin_no")).agg(
        F.count("*").alias("n"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
    return index.named(_with_bin_edges(counts, bins, "series_no"))


def _with_box_stats(
    index: SeriesIndex, *passthrough_cols: str, **derived_cols: Column
) -> DataFrame:
    """Add to each point the quartiles of its series and weekday, and its outlier ``side`` (null for non-outliers)."""
    by_weekday = index.by_size(
        weekday_num=wall_time.weekday_of("measured_at"), **derived_cols
    )
    side_expr = f"CASE WHEN q1 - value > {_WHISKER_LENGTH_EXPR} THEN 'low' WHEN value - q3 > {_WHISKER_LENGTH_EXPR} THEN 'high' END"
    return quantiles.with_quantiles(
        by_weekday, _BOX_KEY, _BOX_QUARTILES, [*passthrough_cols, *derived_cols]
    ).withColumn("side", F.expr(side_expr))


def _aggregate_boxes(
    index: SeriesIndex, points_with_stats: DataFrame, weekday_names: Sequence[str]
) -> DataFrame:
    boxes = points_with_stats.groupBy(*_BOX_KEY).agg(
        F.lit(list(weekday_names))[F.col("weekday_num")].alias("weekday_name"),
        *[F.max(name).alias(name) for name in ["n", *_BOX_QUARTILES]],
        F.expr("min(IF(side IS NULL, least(value, q1), q1))").alias("whisker_low"),
        F.expr("max(IF(side IS NULL, greatest(value, q3), q3))").alias("whisker_high"),
        F.count("side").alias("n_outliers"),
    )
    return index.named(boxes)


def _select_outliers(index: SeriesIndex, points_with_stats: DataFrame) -> DataFrame:
    return index.named(
        points_with_stats.filter("side IS NOT NULL").select(
            "id", *_BOX_KEY, "measured_at", "value", "side"
        )
    )


def weekday_box(
    index: SeriesIndex, weekday_names: Sequence[str] = WEEKDAY_NAMES
) -> DataFrame:
    """Compute box plot statistics per series and weekday. Whiskers extend to the most extreme non-outlier points."""
    return _aggregate_boxes(index, _with_box_stats(index), weekday_names)


def weekday_outliers(index: SeriesIndex) -> DataFrame:
    """Return the points more than 1.5 * IQR outside the quartiles of their series and weekday."""
    return _select_outliers(index, _with_box_stats(index, "id", "measured_at"))


class Charts(NamedTuple):
    histograms: DataFrame
    boxes: DataFrame
    outliers: DataFrame


def charts(index: SeriesIndex) -> Charts:
    """Compute :func:`histogram`, :func:`weekday_box` and :func:`weekday_outliers` in a single pass over the points.

    The pass keeps every outlier and pre-aggregates the other points to a count, min and max per weekday and bin.
    """
    outlier_cols = [
        F.expr(f"IF(side IS NULL, NULL, {name}) AS {name}")
        for name in ("id", "measured_at")
    ]
    pre_aggregated = materialize(
        _with_box_stats(index, "id", "measured_at", bin_no=_bin_index(_DEFAULT_BINS))
        .groupBy(*_BOX_KEY, "n", *_BOX_QUARTILES, "bin_no", "side", *outlier_cols)
        .agg(
            F.count("*").alias("n_points"),
            F.min("value").alias("value"),
            F.max("value").alias("other_end"),
        )
    )
    counts = pre_aggregated.groupBy("series_no", "bin_no").agg(
        F.sum("n_points").alias("n")
    )
    histograms = _with_bin_edges(
        counts.join(index.overview.drop("n"), "series_no"), _DEFAULT_BINS, *SERIES_KEY
    )
    bin_extremes = pre_aggregated.withColumn(
        "value", F.explode(F.array_distinct(F.array("value", "other_end")))
    )
    return Charts(
        histograms,
        _aggregate_boxes(index, bin_extremes, WEEKDAY_NAMES),
        _select_outliers(index, pre_aggregated),
    )


def weekly_profile(index: SeriesIndex) -> DataFrame:
    """Compute the count, mean and median per series, weekday and hour of day."""
    time_cols = {
        "weekday_num": wall_time.weekday_of("measured_at"),
        "hour_of_day": F.hour("measured_at"),
    }
    keys = ["series_no", *time_cols]
    profile = quantiles.describe(
        index.by_size_of_cells(**time_cols), keys, {"median": quantiles.MEDIAN}
    )
    return index.named(profile.select(*keys, "n", "mean", "median"))
