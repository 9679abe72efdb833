"""Boundary tests for queries, using synthetic readings and hand-computed expected results."""

import json
import math
from datetime import date, datetime

import pytest

from stationflow.queries.registry import QUERIES
from tests.building import (
    STORED_AT,
    at_hour,
    make_fact_rows,
    make_hourly_readings,
    monitors,
    collect_sorted,
    write_tables,
)

LABELS = {
    "f": "PM2.5",
    "g": "PM2.5",
    "c": "PM10",
    "n": "NO2",
    "o": "O3",
    "s": "Wind Speed",
    "d": "Wind Direction",
}


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(
        query_name: str, readings: list[tuple], *columns: str, **other_tables
    ) -> list[tuple]:
        tables = {
            "measurements": make_fact_rows(readings),
            "monitors": monitors(LABELS),
            "stations": [(1, "Park", STORED_AT)],
        }
        return collect_sorted(
            QUERIES[query_name](
                spark, write_tables(tmp_path, **tables, **other_tables)
            ),
            *columns
        )

    return run_query


def _make_daily_readings(code: str, *values_by_day: list[float]) -> list[tuple]:
    return [
        row
        for day, values in enumerate(values_by_day)
        for row in make_hourly_readings(1, code, values, at_hour(24 * day))
    ]


def test_spike_requires_more_than_eight_deviations_and_at_least_thirteen_readings(
    answer,
):
    baseline = [9, 10, 11] * 4
    readings = [
        *make_hourly_readings(1, "f", [*baseline, 18]),
        *make_hourly_readings(2, "f", [*baseline, 18.5]),
        *make_hourly_readings(3, "f", [*baseline[1:], 99]),
    ]
    assert answer("sensor_spikes", readings) == [(2, "f", at_hour(12), 18.5, 13, 10, 1)]


def test_interpolates_three_hour_gaps_but_not_four_hour_gaps(answer):
    readings = make_hourly_readings(
        1, "f", [None, 0, None, math.nan, None, 8, None, None, None, None, 1, None]
    )
    assert answer(
        "fill_short_gaps", readings, "hour(measured_at)", "value", "gap_hours"
    ) == [(2, 2, 3), (3, 4, 3), (4, 6, 3)]


def test_completeness_counts_empty_leap_february_in_full_between_partial_months(answer):
    readings = [
        *make_hourly_readings(1, "f", [1, None], datetime(2024, 1, 31, 20)),
        (1, "f", datetime(2024, 3, 1), 1),
    ]
    columns = "month(month_start)", "expected_hours", "reported_hours", "capture"
    assert answer("monthly_completeness", readings, *columns) == [
        (1, 4, 2, 0.25),
        (2, 29 * 24, 0, 0),
        (3, 1, 1, 1),
    ]


def test_buckets_include_lower_bound_and_last_bucket_includes_upper_bound(answer):
    readings = [
        (1, "f", at_hour(hour), value)
        for hour, value in {0: 5, 1: 5, 2: 1, 398: 7, 400: 3}.items()
    ]
    assert answer(
        "chart_downsample", readings, "bucket_no", "n", "min_at", "max_at"
    ) == [
        (0, 2, at_hour(0), at_hour(0)),
        (1, 1, at_hour(2), at_hour(2)),
        (199, 2, at_hour(400), at_hour(398)),
    ]


def test_delivery_delay_of_exactly_two_days_is_not_late(answer):
    readings = [(1, "f", at_hour(-delay, STORED_AT), 1) for delay in (2.5, 48, 48.5)]
    assert answer("delivery_delays", readings) == [
        (1, date(2023, 5, 1), 3, 1, 33, 48.5, STORED_AT)
    ]
