"""Tests for column expressions. All cell values and file names are synthetic."""

import random
from datetime import date, datetime

import pytest

from stationflow.functions import file_names, numbers, wall_time
from tests.building import make_df


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, cases: dict, input_type: str = "STRING") -> None:
        input_df = make_df(spark, f"x {input_type}", [(case,) for case in cases])
        assert dict(input_df.select("x", column_fn("x")).collect()) == cases

    return assert_outputs


def test_parse_report_time_rolls_over_hour_24_and_rejects_invalid_input(check):
    valid = {
        "02-03-2024 05:00": datetime(2024, 3, 2, 5),
        "10-03-2024 02:30": datetime(2024, 3, 10, 2, 30),
        "28-02-2024 24:00": datetime(2024, 2, 29),
        "31-12-2023 24:30": datetime(2024, 1, 1, 0, 30),
        "01-01-0001 00:00": datetime(1, 1, 1),
        "31-12-9999 23:59": datetime(9999, 12, 31, 23, 59),
    }
    out_of_range = [
        "29-02-2023 01:00",
        "01-01-2024 25:00",
        "01-01-2024 01:60",
        "31-12-0000 24:00",
        "31-12-9999 24:00",
    ]
    malformed = [
        "1-01-2024 01:00",
        "2024-01-01 01:00",
        "01-01-2024 01:00:00",
        "01-01-2024 01:00\n",
        "٠١-01-2024 01:00",
        "",
    ]
    cases = {text: str(timestamp) for text, timestamp in valid.items()} | dict.fromkeys(
        [*out_of_range, *malformed, None]
    )
    check(lambda x: wall_time.parse_report_time(x).cast("string"), cases)


def test_setting_times_convert_to_ticks(check):
    expected_ticks = {
        "2023-01-01 01:00": 638081316000000000,
        "2024-03-10 02:30": 638456346000000000,
        "0001-01-01 00:00": 0,
    }
    invalid = [
        "2024-02-30 00:00",
        "2024-01-01 24:00",
        "0000-01-01 00:00",
        "2024-1-1 01:00",
        "2024-01-01T01:00",
        None,
    ]
    check(
        lambda x: wall_time.to_ticks(wall_time.parse_setting_time(x)),
        expected_ticks | dict.fromkeys(invalid),
    )


def test_epoch_hours_ignore_daylight_saving_and_work_before_1970(check):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 59),
        datetime(1969, 12, 31, 23, 30),
    ]
    cases = {timestamp: timestamp.replace(minute=0) for timestamp in timestamps}
    check(
        lambda x: wall_time.from_epoch_hour(wall_time.to_epoch_hour(x)),
        cases,
        "TIMESTAMP_NTZ",
    )
    check(wall_time.month_of, {datetime(2024, 3, 1): date(2024, 3, 1)}, "TIMESTAMP_NTZ")


def test_start_of_hour_truncates_minutes_seconds_and_microseconds(check):
    hours = [datetime(1969, 3, 10, 2), datetime(2024, 3, 10, 2)]
    offsets = [{}, {"microsecond": 1}, {"second": 1}, {"minute": 59}]
    check(
        wall_time.start_of_hour,
        {hour.replace(**offset): hour for hour in hours for offset in offsets},
        "TIMESTAMP_NTZ",
    )


def test_parse_decimal_accepts_only_finite_decimal_numbers(check):
    valid = {
        "1.5": 1.5,
        " 1.5\t": 1.5,
        "\u00a02": 2.0,
        "-3": -3.0,
        "1e3": 1000.0,
        "+.5": 0.5,
        "7.": 7.0,
        "1E-999": 0.0,
    }
    invalid = [
        *numbers.MISSING_VALUE_MARKERS,
        "12,5",
        "3d",
        "0x1p3",
        "nan",
        "inf",
        "1e999",
        "-1e999",
        "1_000",
        "true",
        ".",
        "1e",
        "1 2",
    ]
    check(numbers.parse_decimal, valid | dict.fromkeys([*invalid, None]))


def test_two_decimals_matches_python_float_formatting(check):
    rng = random.Random(3)
    values = [
        2.675,
        0.125,
        -0.001,
        1e-30,
        1234567.891,
        *(n / 1000 for n in range(-1995, 2000, 10)),
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-4, 12) for _ in range(2000)]
    values += [
        1e15 + 0.125,
        9.9e37,
        1.7e308,
        *(rng.uniform(-1, 1) * 10.0**exponent for exponent in range(13, 309)),
    ]
    check(numbers.two_decimals, {value: f"{value:.2f}" for value in values}, "DOUBLE")


def test_extracts_station_ids_and_names_from_file_names(check):
    date_range = "2024-01-01_01-00_to_2024-01-31_00-00"
    cases = {
        f"4_Park_{date_range}.json": (4, "Park", "Park"),
        f"26_Mobile_East_{date_range}.json": (26, "Mobile", "Mobile East"),
        f"26_Mobile_East_{date_range} (1).json": (26, "Mobile", "Mobile"),
        f"4__{date_range}.json": (4, "", ""),
        "007_Hill.json.json": (7, "Hill.json", "Hill.json"),
        f"{'9' * 19}_Long.json": (None, "Long", "Long"),
        "4.json": (None, None, None),
    }
    for index, column_fn in enumerate(
        [
            file_names.station_id_of,
            file_names.short_station_name,
            file_names.full_station_name,
        ]
    ):
        check(
            column_fn,
            {file_name: expected[index] for file_name, expected in cases.items()},
        )
