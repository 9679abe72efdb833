"""Join facts to their user-facing station and monitor names, and group them into series.

An *observation* is a fact with a non-null value. A *series* is all finite observations with the same station name and
monitor label. The dimension tables grow with the network, so they have no broadcast hint: Spark picks the join
strategy from their size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions import numbers
from stationflow.schema import SENSOR_KEY, SERIES_KEY, Network
from stationflow.sources.scratch import materialize
from stationflow.toolkit.ranking import rank_by_instant
from stationflow.toolkit.skew import (
    BySize,
    get_group_row_limit,
    with_join_hint,
    skew_safe_join,
    split_by_size,
)

_OBSERVATION_COLUMNS = [
    "measured_at",
    "value",
    "station_id",
    "station_name",
    "monitor_code",
    "monitor_name",
    "unit",
]


def filter_non_null_readings(measurements: DataFrame) -> DataFrame:
    """Return the facts with a non-null value, including NaN and infinities."""
    return measurements.filter("value IS NOT NULL")


def filter_finite_readings(measurements: DataFrame) -> DataFrame:
    """Return the facts with a finite value, which are the ones usable for statistics."""
    return measurements.filter(numbers.is_finite("value"))


def with_series_names(rows: DataFrame, network: Network) -> DataFrame:
    """Left join ``station_name``, ``monitor_name`` and ``unit`` on the sensor key. Unmatched rows get nulls."""
    stations = network.stations.select("station_id", "station_name")
    monitors = network.monitors.select("monitor_code", "monitor_name", "unit")
    return rows.join(stations, "station_id", "left").join(
        monitors, "monitor_code", "left"
    )


def filter_named_series(rows: DataFrame, network: Network) -> DataFrame:
    """Apply :func:`with_series_names` and keep only the rows that have both a station name and a monitor name."""
    return with_series_names(rows, network).filter(
        "station_name IS NOT NULL AND monitor_name IS NOT NULL"
    )


def get_observations(network: Network) -> DataFrame:
    """Return all observations with their names and unit, unordered."""
    observations = with_series_names(
        filter_non_null_readings(network.measurements), network
    )
    return observations.select("id", *_OBSERVATION_COLUMNS)


def rank_observations_by_time(network: Network) -> DataFrame:
    """Return all observations in ascending time order. Rows with the same timestamp share a ``time_rank``."""
    ranked = with_series_names(
        rank_by_instant(filter_non_null_readings(network.measurements), "time_rank"),
        network,
    )
    # Adding id to the sort key spreads the rows of a skewed timestamp across several tasks.
    return ranked.select("id", "time_rank", *_OBSERVATION_COLUMNS).orderBy(
        "measured_at", "id"
    )


def series_points(network: Network) -> DataFrame:
    """Return the data points of all series."""
    return filter_named_series(filter_finite_readings(network.measurements), network)


def filter_to_series(network: Network, station_name: str, monitor_name: str) -> Network:
    """Filter the network to one selection. The matching station id range is pushed down to the fact table scan."""
    stations = network.stations.filter(F.col("station_name") == station_name)
    monitors = network.monitors.filter(F.col("monitor_name") == monitor_name)
    min_id, max_id = stations.selectExpr("min(station_id)", "max(station_id)").first()
    return Network(
        network.measurements.filter(F.col("station_id").between(min_id, max_id)),
        stations,
        monitors,
    )


def sensor_agg_exprs() -> list[Column]:
    """Return the per-sensor partial aggregates that :func:`series_agg_exprs` rolls up to series level."""
    return [
        F.count("*").alias("points"),
        F.sum("value").alias("total"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        F.min("measured_at").alias("earliest"),
        F.max("measured_at").alias("latest"),
    ]


def series_agg_exprs() -> list[Column]:
    """Return the aggregates that roll sensor summaries up to a series' count, mean, value range and time range."""
    return [
        F.sum("points").alias("n"),
        F.expr("sum(total) / sum(points)").alias("mean"),
        F.min("lowest").alias("min_value"),
        F.max("highest").alias("max_value"),
        F.min("earliest").alias("first_at"),
        F.max("latest").alias("last_at"),
    ]


def sensor_summaries(
    readings: DataFrame, *extra_aggs: Column, also_by: Sequence[Column] = ()
) -> DataFrame:
    """Compute :func:`sensor_agg_exprs` and the minimum fact id for each sensor."""
    return readings.groupBy(*SENSOR_KEY, *also_by).agg(
        *sensor_agg_exprs(), F.min("id").alias("first_id"), *extra_aggs
    )


def summarize_named_sensors(network: Network, *extra_aggs: Column) -> DataFrame:
    """Summarize the points of each sensor that belongs to a series. Facts are aggregated before any join."""
    return filter_named_series(
        sensor_summaries(filter_finite_readings(network.measurements), *extra_aggs),
        network,
    )


def overview(sensors: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`summarize_named_sensors` to one row per series.

    ``unit`` is the unit of the series' earliest point, or ``''``. ``series_no`` is its minimum fact id, used as a
    compact surrogate key for the station and monitor names.
    """
    return sensors.groupBy(*SERIES_KEY).agg(
        F.min("first_id").alias("series_no"),
        F.expr("coalesce(min_by(unit, struct(earliest, monitor_code)), '')").alias(
            "unit"
        ),
        *series_agg_exprs(),
    )


def resolve_selections(selections: DataFrame, network: Network) -> DataFrame:
    """Look up the series overview for each distinct selection. Unmatched selections get ``has_data = false``."""
    distinct_selections = selections.select("pick_id", *SERIES_KEY).distinct()
    resolved = skew_safe_join(
        distinct_selections,
        overview(summarize_named_sensors(network)),
        SERIES_KEY,
        "left",
    )
    return resolved.selectExpr(
        "pick_id",
        *SERIES_KEY,
        "n IS NOT NULL AS has_data",
        "coalesce(n, 0) AS n",
        "first_at",
        "last_at",
        "unit",
    )


class SeriesIndex:
    """Summary statistics for all series in a network, or the selected ones, computed once and shared by all charts.

    Each sensor is enriched with its series' :func:`overview`. Points get those columns from a single join on the sensor
    key, which has no hot key however large a station or series is, and are shuffled by ``series_no`` instead of by name.
    Pass ``sensors`` to reuse an existing result of :func:`summarize_named_sensors`.
    """

    def __init__(
        self,
        network: Network,
        selections: DataFrame | None = None,
        sensors: DataFrame | None = None,
    ):
        sensors = summarize_named_sensors(network) if sensors is None else sensors
        if selections is not None:
            sensors = sensors.join(
                selections.select(*SERIES_KEY).distinct(), SERIES_KEY, "left_semi"
            )
        # Both sides of this join use every sensor aggregate, so Spark computes them once and reuses the shuffle.
        series_stats = overview(sensors)
        enriched_sensors = materialize(
            skew_safe_join(sensors.drop("unit"), series_stats, SERIES_KEY)
        )
        n_sensors, n_points, max_series_size = enriched_sensors.selectExpr(
            "count(*)", "sum(points)", "max(n)"
        ).first()
        enriched_sensors = with_join_hint(enriched_sensors, n_sensors)

        self.overview = enriched_sensors.filter("first_id = series_no").select(
            series_stats.columns
        )
        self.points = filter_finite_readings(network.measurements).join(
            enriched_sensors, SENSOR_KEY
        )
        self._largest = max_series_size or 0
        self._n_points = n_points or 0
        self._limit = get_group_row_limit(enriched_sensors.sparkSession, self._n_points)

    def by_size(self, **extra_columns: Column) -> BySize:
        """Add ``extra_columns`` to the points and split them by series size, without another pass over the data."""
        points = self.points.withColumns(extra_columns)
        is_large = F.col("n") > self._limit
        if self._largest <= self._limit:
            return BySize(points, None, self._n_points)
        return BySize(points.filter(~is_large), points.filter(is_large), self._n_points)

    def by_size_of_cells(self, **group_columns: Column) -> BySize:
        """Split the points by group size, grouping by series and ``group_columns``.

        Intended for high-cardinality groupings, where few groups, if any, are large.
        """
        points = self.points.withColumns(group_columns)
        large_points = self.by_size(**group_columns).large
        if large_points is None:
            return BySize(points, None, self._n_points)
        return split_by_size(
            points, large_points.select("series_no", *group_columns), self._limit
        )._replace(n_rows=self._n_points)

    def named(self, rows: DataFrame) -> DataFrame:
        """Replace ``series_no`` with the station and monitor names, at the same column position."""
        position = rows.columns.index("series_no")
        names = self.overview.select("series_no", *SERIES_KEY)
        return rows.join(names, "series_no").select(
            *rows.columns[:position], *SERIES_KEY, *rows.columns[position + 1 :]
        )
