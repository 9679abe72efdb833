"""Build a single table of all dashboard panel data for each selection (one station name and one monitor label)."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.operators import distributions
from stationflow.operators.series import SeriesIndex
from stationflow.schema import SERIES_KEY, Network
from stationflow.sources.scratch import materialize
from stationflow.toolkit.parallel import run_concurrently
from stationflow.toolkit.ranking import with_row_number_by_size
from stationflow.toolkit.skew import join_group_stats

# Placeholder text for the dashboard's charts and table when a selection has no data.
NO_DATA = {"caption": "No hay datos para esta combinacion", "shown": "Sin datos"}

_PANEL_COLUMNS = [
    *["pick_id", *SERIES_KEY, "unit", "panel", "item_no", "caption", "measured_at"],
    *["value", "n", "low", "high", "whisker_low", "whisker_high", "shown"],
]


def _build_line_panel(index: SeriesIndex) -> DataFrame:
    numbered = with_row_number_by_size(
        index.by_size(), "item_no", ["series_no"], ["measured_at", "id"]
    )
    return materialize(
        index.named(
            numbered.select("id", "series_no", "item_no", "measured_at", "value")
        )
    )


def build_selection_panels(network: Network, picks: DataFrame) -> DataFrame:
    """Return one row per distinct selection in ``picks``, ``panel`` and ``item_no``, with its minimum ``pick_id``.

    * ``line``: every point, numbered in time order. ``outlier`` repeats the points beyond the whiskers.
    * ``histogram``: ``n`` points in the bin from ``low`` to ``high``.
    * ``box``: per weekday from Monday, the median as ``value``, the quartiles as ``low`` and ``high``, and whiskers.
    * ``statistics``: each ``caption`` with its formatted value as ``shown``.
    * ``no_data``: a single placeholder row for a selection with no matching series.
    """
    selections = materialize(
        picks.groupBy(*SERIES_KEY).agg(F.min("pick_id").alias("pick_id"))
    )
    index = SeriesIndex(network, selections)
    line_panel, charts, stats = run_concurrently(
        picks.sparkSession,
        *(
            partial(step, index)
            for step in (
                _build_line_panel,
                distributions.charts,
                distributions.describe,
            )
        )
    )
    box_renames = {
        "weekday_num": "item_no",
        "weekday_name": "caption",
        "median": "value",
        "q1": "low",
        "q3": "high",
    }
    histogram_renames = {"bin_no": "item_no", "bin_low": "low", "bin_high": "high"}
    stats_renames = {"row_no": "item_no", "statistic": "caption"}
    panels = {
        "line": line_panel,
        "outlier": line_panel.join(charts.outliers, "id", "left_semi"),
        "histogram": charts.histograms.withColumnsRenamed(histogram_renames),
        "box": charts.boxes.withColumnsRenamed(box_renames),
        "statistics": distributions.stats_table(stats).withColumnsRenamed(
            stats_renames
        ),
    }
    panel_rows = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            panel_df.withColumn("panel", F.lit(panel))
            for panel, panel_df in panels.items()
        ),
    )
    with_data = join_group_stats(
        panel_rows,
        selections.join(index.overview.select(*SERIES_KEY, "unit"), SERIES_KEY),
        SERIES_KEY,
    )
    placeholder_cols = {
        name: F.lit(value)
        for name, value in {"panel": "no_data", "item_no": 0, **NO_DATA}.items()
    }
    without_data = selections.join(index.overview, SERIES_KEY, "left_anti").withColumns(
        placeholder_cols
    )
    return with_data.unionByName(without_data, allowMissingColumns=True).select(
        _PANEL_COLUMNS
    )
