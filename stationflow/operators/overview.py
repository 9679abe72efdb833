"""Network-wide totals and the dashboard's selector options, all derived from :func:`summarize_sensors`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions import wall_time
from stationflow.operators import series
from stationflow.schema import SENSOR_KEY, SERIES_KEY, Network
from stationflow.toolkit.ranking import with_row_number

# Captions of the dashboard's KPI cards, from left to right.
CARD_CAPTIONS = {
    "total_measurements": "Mediciones totales",
    "total_stations": "Estaciones",
    "total_monitors": "Monitores",
    "days_of_data": "Dias de datos",
}


def summarize_sensors(measurements: DataFrame, *extra_group_cols: Column) -> DataFrame:
    """Compute the count and time range of each sensor's non-null observations."""
    return (
        series.filter_non_null_readings(measurements)
        .groupBy(*SENSOR_KEY, *extra_group_cols)
        .agg(
            F.count("*").alias("n"),
            F.min("measured_at").alias("first_date"),
            F.max("measured_at").alias("last_date"),
        )
    )


def _time_range_aggs() -> list[Column]:
    return [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]


def _total_aggs() -> list[Column]:
    return [
        F.expr("coalesce(sum(n), 0)").alias("total_measurements"),
        F.count_distinct("station_id").alias("total_stations"),
        F.count_distinct("monitor_code").alias("total_monitors"),
        *_time_range_aggs(),
    ]


def network_kpis(sensors: DataFrame) -> DataFrame:
    """Return one row of KPIs: observation, distinct station id and monitor code counts, time range and whole days."""
    totals = sensors.agg(*_total_aggs())
    return totals.withColumn(
        "days_of_data", wall_time.whole_days_between("first_date", "last_date")
    )


def kpi_cards(kpis: DataFrame) -> DataFrame:
    """Format the :func:`network_kpis` row as the dashboard's four cards. Only the first uses thousands separators."""
    cards = [
        F.struct(
            F.lit(card_no).alias("card_no"),
            F.lit(caption).alias("caption"),
            (
                F.format_number(name, 0) if card_no == 1 else F.col(name).cast("string")
            ).alias("shown"),
        )
        for card_no, (name, caption) in enumerate(CARD_CAPTIONS.items(), start=1)
    ]
    return kpis.select(F.inline(F.array(*cards)))


def kpi_drilldown(measurements: DataFrame, monitors: DataFrame) -> DataFrame:
    """Compute totals per label and month, per label, per month and overall. A missing label falls back to the code."""
    monthly = summarize_sensors(
        measurements, wall_time.month_of("measured_at").alias("month")
    )
    labelled = monthly.join(monitors, "monitor_code", "left").withColumns(
        {
            "label": F.coalesce("monitor_name", "monitor_code"),
            "period": wall_time.format_month("month"),
        }
    )
    grain = F.expr(
        "array('label_month', 'label', 'month', 'all')[int(grouping_id())]"
    ).alias("grain")
    cube = (
        labelled.cube("label", "period")
        .agg(grain, *_total_aggs())
        .fillna("", ["label", "period"])
    )
    return cube.select("grain", *cube.drop("grain").columns)


def observation_summary(sensors: DataFrame, network: Network) -> DataFrame:
    """Return one row for the dashboard's initial view: totals by name, the time range and the default selection.

    The default station and label are chosen independently, each first in its list, so ``default_points`` may be 0.
    """
    per_pair = (
        series.with_series_names(sensors, network)
        .groupBy(*SERIES_KEY)
        .agg(F.sum("n").alias("n"), *_time_range_aggs())
    )
    summary = per_pair.agg(
        F.expr("coalesce(sum(n), 0)").alias("n_observations"),
        F.count_distinct("station_name").alias("n_station_names"),
        F.count_distinct("monitor_name").alias("n_monitor_names"),
        *_time_range_aggs(),
        F.min("station_name").alias("default_station"),
        F.min("monitor_name").alias("default_monitor"),
        F.min(
            F.when(
                F.isnotnull("station_name") & F.isnotnull("monitor_name"),
                F.struct(*SERIES_KEY, "n"),
            )
        ).alias("pair"),
    )
    # If the default station and monitor occur together, they are the minimum non-null pair, so only that one is checked.
    default_points = F.expr(
        "IF(pair.station_name = default_station AND pair.monitor_name = default_monitor, pair.n, 0)"
    )
    return summary.withColumn("default_points", default_points).drop("pair")


def selector_options(sensors: DataFrame, network: Network) -> DataFrame:
    """List the station names and monitor labels that have data, numbered in code point order within each ``kind``."""
    options = (
        series.with_series_names(sensors, network)
        .selectExpr(
            "stack(2, 'station', station_name, 'monitor', monitor_name) AS (kind, choice)"
        )
        .filter("choice IS NOT NULL")
        .distinct()
    )
    return with_row_number(options, "list_pos", ["kind"], ["choice"])
