"""Tests for dashboard metrics and panels, using examples small enough to verify by hand."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stationflow.errors import MissingDataError
from stationflow.operators import distributions, overview, series, timelines
from stationflow.plans import dashboard
from stationflow.sources.table_folder import TableFolder
from stationflow.toolkit.skew import MAX_GROUP_ROWS_CONF
from tests.building import (
    at_hour,
    make_fact_rows,
    make_df,
    make_hourly_readings,
    network,
    collect_sorted,
)

VALUES = {"a": [5], "b": [1, 2, 3], "c": [1, 2, 3, 4], "d": [1, 2, 3, 4, 5, 6, 7, 100]}


def _make_single_station_network(spark, values_by_code: dict[str, list]):
    readings = [
        row
        for code, values in values_by_code.items()
        for row in make_hourly_readings(1, code, values)
    ]
    return network(
        spark, readings, {1: "Park"}, {code: code for code in values_by_code}
    )


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_summary_table_and_box_plot_use_different_quartile_methods(request, session):
    index = series.SeriesIndex(
        _make_single_station_network(request.getfixturevalue(session), VALUES)
    )
    assert collect_sorted(
        distributions.describe(index),
        "monitor_name",
        "mean",
        "round(std, 6)",
        "q25",
        "median",
        "q75",
    ) == [
        ("a", 5, None, 5, 5, 5),
        ("b", 2, 1, 2, 2, 3),
        ("c", 2.5, 1.290994, 2, 2.5, 3),
        ("d", 16, 34, 3, 4.5, 6),
    ]
    box_plot_df = distributions.weekday_box(index)
    assert collect_sorted(
        box_plot_df,
        "monitor_name",
        "weekday_name",
        "q1",
        "q3",
        "whisker_low",
        "whisker_high",
        "n_outliers",
    ) == [
        ("a", "Lunes", 5, 5, 5, 5, 0),
        ("b", "Lunes", 1.25, 2.75, 1, 3, 0),
        ("c", "Lunes", 1.5, 3.5, 1, 4, 0),
        ("d", "Lunes", 2.5, 6.5, 1, 7, 1),
    ]


def test_histogram_puts_maximum_in_last_bin_and_constant_series_in_first(spark):
    index = series.SeriesIndex(
        _make_single_station_network(spark, {"a": [0, 1, 15, 30], "b": [7, 7]})
    )
    bins = collect_sorted(distributions.histogram(index), "monitor_name", "bin_no", "n")
    assert bins == [("a", 0, 1), ("a", 1, 1), ("a", 15, 1), ("a", 29, 1), ("b", 0, 2)]


def test_days_of_data_counts_full_24_hour_periods_not_calendar_days(spark):
    readings = [
        (1, "a", datetime(2024, 1, 1, 23), 1.0),
        (1, "a", datetime(2024, 1, 3, 1), 1.0),
    ]
    sensors_df = overview.summarize_sensors(
        make_df(spark, "measurements", make_fact_rows(readings))
    )
    assert collect_sorted(overview.network_kpis(sensors_df), "days_of_data") == [(1,)]


def test_observations_are_ranked_and_sorted_by_time(spark):
    readings = [
        (station_id, "a", at_hour(hour), 1.0)
        for station_id, hour in enumerate([50, 3, 3, 26, 1])
    ]
    ranked_rows = series.rank_observations_by_time(
        network(spark, readings, {}, {})
    ).collect()
    assert [(row.time_rank, row.measured_at) for row in ranked_rows] == list(
        zip([1, 2, 2, 4, 5], map(at_hour, [1, 3, 3, 26, 50]))
    )


def test_sample_is_uniform_and_depends_only_on_seed(spark):
    tables = _make_single_station_network(
        spark, {f"m{n}": range(1000) for n in range(10)}
    )
    sampled_rows = collect_sorted(
        timelines.sample(series.SeriesIndex(tables)), "id", "value"
    )
    repartitioned = tables._replace(
        measurements=tables.measurements.repartition(5, "value")
    )

    assert (
        len(sampled_rows) == 2000
        and 0.45 < sum(value < 500 for _, value in sampled_rows) / 2000 < 0.55
    )
    assert (
        collect_sorted(
            timelines.sample(series.SeriesIndex(repartitioned)), "id", "value"
        )
        == sampled_rows
    )
    assert (
        collect_sorted(
            timelines.sample(series.SeriesIndex(tables), seed=1), "id", "value"
        )
        != sampled_rows
    )


def test_republishing_overwrites_every_panel(spark, tmp_path):
    dashboard.publish_dashboard(
        _make_single_station_network(spark, VALUES), str(tmp_path)
    )
    dashboard.publish_dashboard(
        _make_single_station_network(spark, {"c": [4, 3, 2, 1]}), str(tmp_path)
    )

    panels = TableFolder(spark, str(tmp_path))
    formatted_stats = [
        text for _, text in collect_sorted(panels.read("statistics"), "row_no", "shown")
    ]
    assert formatted_stats == [
        "4",
        "2.50",
        "1.29",
        "1.00",
        "2.00",
        "2.50",
        "3.00",
        "4.00",
    ]
    assert [point.value for point in panels.read("points").collect()] == [4, 3, 2, 1]
    assert collect_sorted(panels.read("choices")) == [
        ("monitor", "c", 1),
        ("station", "Park", 1),
    ]
    assert collect_sorted(
        dashboard.build_published_index(panels),
        "monitor_name",
        "n_bins",
        "n_boxes",
        "n_outliers",
    ) == [("c", 4, 1, 0)]


def test_skewed_series_split_across_tasks_is_published_in_time_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_CONF, 50)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    tables = _make_single_station_network(
        session, {"large": range(500), "small": range(40)}
    )
    repartitioned = tables._replace(
        measurements=tables.measurements.repartition(4, "value")
    )

    [points_dir] = dashboard.publish_dashboard(repartitioned, str(tmp_path)).paths(
        "points"
    )

    rows_by_file = [
        pq.read_table(path).to_pylist()
        for path in sorted(Path(points_dir).glob("*.parquet"))
    ]
    points = [
        (point["monitor_name"], point["point_rank"])
        for rows in rows_by_file
        for point in rows
    ]
    assert len(rows_by_file) > 2 and points == [("small", n + 1) for n in range(40)] + [
        ("large", n + 1) for n in range(500)
    ]


def test_selection_returns_all_panels_in_order(spark):
    tables = _make_single_station_network(spark, {"d": VALUES["d"][::-1], "e": [1]})
    panel_rows = [
        (row.panel, row.item_no, row.value)
        for row in dashboard.serve_selection(tables).collect()
    ]
    assert panel_rows == [
        ("box", 0, 4.5),
        *[("histogram", bin_no, None) for bin_no in (0, 1, 29)],
        *[("line", n, value) for n, value in enumerate(VALUES["d"][::-1], start=1)],
        ("outlier", 1, 100),
        *[("statistics", n, None) for n in range(1, 9)],
    ]
    assert collect_sorted(
        dashboard.serve_selection(tables, "Nowhere"), "panel", "monitor_name"
    ) == [("no_data", "d")]


def test_publishing_only_null_values_raises_missing_data_error(spark, tmp_path):
    with pytest.raises(MissingDataError, match="holds no value"):
        dashboard.publish_dashboard(
            _make_single_station_network(spark, {"a": [None]}), str(tmp_path)
        )
