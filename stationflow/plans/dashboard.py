"""The dashboard job: computes all dashboard metrics and chart data, for all series or for one selection."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.errors import MissingDataError
from stationflow.functions import numbers
from stationflow.operators import distributions, overview, selections, series, timelines
from stationflow.schema import SENSOR_KEY, SERIES_KEY, Network
from stationflow.sources.scratch import materialize, scratch_scope
from stationflow.sources.table_folder import TableFolder
from stationflow.toolkit.parallel import run_once

_NO_VALUES_MESSAGE = (
    "The measurements table holds no value to show. Load reports first."
)


def publish_dashboard(network: Network, output: str) -> TableFolder:
    """Write the panel tables to ``output``, atomically replacing any previous version. The network is not modified.

    The tables are ``totals``, ``cards``, ``start_state``, ``choices``, ``series``, ``points`` (each series sorted by
    time when the files are read in name order), ``histograms``, ``weekday_boxes``, ``weekday_outliers`` and
    ``statistics``. The facts are scanned for the sensor summaries, the points, the three charts and the statistics.
    """
    panels = TableFolder(network.measurements.sparkSession, output)
    with scratch_scope(panels.spark):
        non_null_readings = series.filter_non_null_readings(network.measurements)
        summaries = materialize(
            series.sensor_summaries(
                non_null_readings, also_by=[numbers.is_finite("value").alias("finite")]
            )
        )
        if summaries.isEmpty():
            raise MissingDataError(_NO_VALUES_MESSAGE)
        sensors = summaries.selectExpr(
            *SENSOR_KEY, "points AS n", "earliest AS first_date", "latest AS last_date"
        )
        totals = overview.network_kpis(sensors)
        get_index = run_once(
            lambda: series.SeriesIndex(
                network,
                sensors=series.filter_named_series(summaries.filter("finite"), network),
            )
        )
        get_charts = run_once(lambda: distributions.charts(get_index()))
        panels.commit(
            {
                "histograms": lambda: get_charts().histograms,
                "weekday_boxes": lambda: get_charts().boxes,
                "weekday_outliers": lambda: get_charts().outliers,
                "points": lambda: timelines.build_time_series(
                    get_index(), in_order=True
                ),
                "statistics": lambda: distributions.stats_table(
                    distributions.describe(get_index())
                ),
                "totals": totals,
                "cards": overview.kpi_cards(totals),
                "start_state": overview.observation_summary(sensors, network),
                "choices": lambda: overview.selector_options(sensors, network),
                "series": lambda: get_index().overview.drop("series_no"),
            }
        )
    return panels


def serve_selection(
    network: Network, station_name: str | None = None, monitor_name: str | None = None
) -> DataFrame:
    """Return the panels for one selection, ordered by ``panel`` and ``item_no``.

    See :func:`~stationflow.operators.selections.build_selection_panels`. An omitted name defaults to the first option
    in its selector. A selection with no data does not raise an error.
    """
    if series.filter_non_null_readings(network.measurements).isEmpty():
        raise MissingDataError(_NO_VALUES_MESSAGE)
    if station_name is None or monitor_name is None:
        defaults = overview.observation_summary(
            overview.summarize_sensors(network.measurements), network
        ).first()
        station_name = (
            defaults.default_station if station_name is None else station_name
        )
        monitor_name = (
            defaults.default_monitor if monitor_name is None else monitor_name
        )
    name_columns = (F.lit(name).cast("string") for name in (station_name, monitor_name))
    selection = (
        network.measurements.sparkSession.range(1, numPartitions=1)
        .select("id", *name_columns)
        .toDF("pick_id", *SERIES_KEY)
    )
    panels = selections.build_selection_panels(
        series.filter_to_series(network, station_name, monitor_name), selection
    )
    return materialize(panels).orderBy("panel", "item_no")


def build_published_index(panels: TableFolder) -> DataFrame:
    """Return one row per published series, with its row counts in the histogram, box plot and outlier tables."""
    panel_by_count_column = {
        "n_bins": "histograms",
        "n_boxes": "weekday_boxes",
        "n_outliers": "weekday_outliers",
    }
    panel_dfs = [
        panels.read(panel).select(*SERIES_KEY, F.lit(panel).alias("panel"))
        for panel in panel_by_count_column.values()
    ]
    counts = (
        reduce(DataFrame.unionByName, panel_dfs)
        .groupBy(*SERIES_KEY)
        .agg(
            *[
                F.count_if(F.col("panel") == panel).alias(name)
                for name, panel in panel_by_count_column.items()
            ]
        )
    )
    return (
        panels.read("series")
        .select(*SERIES_KEY, "unit", "n", "mean", "first_at", "last_at")
        .join(counts, SERIES_KEY)
    )
