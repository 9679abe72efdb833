"""Trend and correlation analyses: over time, between a station's quantities, and between stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions import wall_time
from stationflow.operators import hourly, series
from stationflow.schema import AVERAGE_REPORT_TYPE, SENSOR_KEY
from stationflow.sources.scratch import materialize
from stationflow.toolkit.components import connected_components
from stationflow.toolkit.correlation import pairwise_correlations, collect_first_groups
from stationflow.toolkit.histories import pack_histories
from stationflow.toolkit.skew import skew_safe_join
from stationflow.toolkit.slopes import median_slope
from stationflow.toolkit.two_way import adjust_for_slots


def _build_daily_histories(readings: DataFrame, keys: list[str]) -> DataFrame:
    return pack_histories(
        readings, keys, slot=F.unix_date(wall_time.date_of("measured_at"))
    )


def sensor_trends(measurements: DataFrame, min_days: int = 7) -> DataFrame:
    """Compute the Theil-Sen slope of each sensor's daily means, which is robust to spikes and error codes."""
    averages = series.filter_finite_readings(measurements).filter(
        F.col("report_type") == AVERAGE_REPORT_TYPE
    )
    return (
        _build_daily_histories(averages, SENSOR_KEY)
        .filter(F.size("slots") >= min_days)
        .select(
            *SENSOR_KEY,
            F.expr("bigint(size(slots)) AS n_days"),
            F.expr("date_from_unix_date(array_min(slots)) AS first_day"),
            F.expr("date_from_unix_date(array_max(slots)) AS last_day"),
            median_slope("slots", "means").alias("slope_per_day"),
        )
    )


def quantity_correlations(
    measurements: DataFrame, monitors: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Compute the Pearson correlation of each pair of quantities at a station, over the hours where both have data."""
    readings = hourly.labelled_readings(measurements, monitors)
    histories = pack_histories(
        readings, ["station_id", "monitor_name"], slot=F.col("hour")
    )
    pairs = pairwise_correlations(
        histories, "station_id", "monitor_name", min_common=min_hours
    )
    return pairs.selectExpr(
        "station_id",
        "a AS label_a",
        "b AS label_b",
        "n_common AS n_hours",
        "correlation",
    )


def redundant_station_groups(
    measurements: DataFrame,
    monitors: DataFrame,
    roster: DataFrame,
    min_days: int = 7,
    min_correlation: float = 0.8,
) -> DataFrame:
    """Group stations with redundant measurements, identifying each group by its minimum station id.

    Two stations share an edge if a roster lists both and their daily PM2.5 means are correlated. The groups are the
    connected components of that graph.
    """
    histories = materialize(
        _build_daily_histories(
            hourly.concentrations(measurements, monitors), ["station_id"]
        )
    )
    memberships = roster.select("roster_id", "station_id")
    histories_with_rosters = histories.join(
        collect_first_groups(memberships, "roster_id", "station_id"), "station_id"
    )
    member_histories = skew_safe_join(
        memberships, histories_with_rosters, ["station_id"]
    )
    pairs = pairwise_correlations(
        member_histories, "roster_id", "station_id", min_days, min_correlation
    )
    edges = materialize(pairs.select("a", "b").distinct())
    components = connected_components(edges).selectExpr(
        "node AS station_id", "component", "size"
    )
    degrees = (
        edges.selectExpr("explode(array(a, b)) AS station_id")
        .groupBy("station_id")
        .count()
    )
    return (
        histories.join(components, "station_id", "left")
        .join(degrees, "station_id", "left")
        .selectExpr(
            "station_id",
            "coalesce(component, station_id) AS group_id",
            "coalesce(size, 1) AS group_size",
            "coalesce(count, 0) AS n_links",
        )
    )


def station_day_effects(measurements: DataFrame, monitors: DataFrame) -> DataFrame:
    """Compute each station's mean PM2.5 level, adjusted for network-wide day effects.

    The adjustment makes stations comparable even if they reported on different days.
    """
    histories = _build_daily_histories(
        hourly.concentrations(measurements, monitors), ["station_id"]
    )
    adjusted = adjust_for_slots(histories)
    return adjusted.selectExpr(
        "station_id", "bigint(size(slots)) AS n_days", "raw_mean", "adjusted_mean"
    )
