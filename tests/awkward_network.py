"""Test data for a small station network covering edge cases. All names, documents and corrupt text are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta

from tests.building import STORED_AT, at_hour, make_fact_rows

_START = datetime(2024, 2, 24)
_NUM_HOURS = 17 * 24

_STATION_NAMES = {
    1: "Alto",
    2: "Alto",
    3: "",
    4: None,
    5: "Ñandú",
    6: "alto ",
    7: "𝒜stral",
    8: "ﬁeld",
    99: "Idle",
}
_LABELS = {
    1: [
        "PM2.5",
        "PM2.5",
        "PM2.5",
        "PM2.5",
        "PM10",
        "Wind Speed",
        "Wind Speed",
        "Wind Direction",
        "Humidity",
    ],
    2: ["PM2.5", "PM10", "NO2", "Pump Flow", "pm2.5", None],
    3: ["PM2.5", "Wind Speed", "Wind Direction", "Rain"],
    4: ["PM2.5", "CO"],
    5: ["PM2.5", "PM10", "Air Temp", ""],
    6: ["PM2.5"],
    7: ["O3"],
    8: ["SO2"],
    -9: ["PM2.5"],
}
_GAINS = {"S_1_9": 0.5, "S_1_10": 2}
_RAW_CELL_VALUES = [
    1.5,
    "2.5",
    " 7. ",
    "+.5",
    "1e2",
    -3,
    0,
    None,
    "",
    "-",
    "----",
    "N/A",
    "NaN",
    "n/a",
    "17,4",
    "3d",
    True,
    [4],
    {"a": 1},
]


def _generate_value(
    rng: random.Random, label: str | None, hour: int, gain: float
) -> float | None:
    if rng.random() < 0.06:
        return rng.choice(
            [None, None, math.nan, math.inf, -math.inf, -999.0, 0.0, 400.0]
        )
    if label == "Wind Direction":
        return rng.choice([0.0, 22.5, 337.5, 360.0, 361.0, rng.uniform(0, 360)])
    if label in ("Pump Flow", "Rain") or 60 <= hour % 150 < 70:
        return 0.0 if label == "Rain" else 16.5
    baseline = 1.0 if label == "Wind Speed" else 30 + 25 * math.sin(hour / 40)
    return round(gain * baseline * rng.uniform(0.3, 1.5), 3)


def _generate_readings(rng: random.Random) -> list[tuple]:
    readings = []
    for station_id, labels in _LABELS.items():
        hours = [
            hour
            for hour in range(_NUM_HOURS)
            if not 100 + 9 * station_id <= hour < 110 + 20 * station_id
        ]
        for number, label in enumerate(labels, start=8):
            code = f"S_{station_id}_{number}"
            # Give co-located sensors different gains so that calibration has something to correct.
            gain = _GAINS.get(code, 1)
            for hour in hours:
                if rng.random() < 0.95:
                    readings.append(
                        (
                            station_id,
                            code,
                            at_hour(hour, _START),
                            _generate_value(rng, label, hour, gain),
                        )
                    )
    return readings + [
        (1, "S_1_8", at_hour(3, _START), 80.0, "Peak", 60),
        (1, "S_1_8", at_hour(3, _START), 81.0, "average", 60),
        (1, "S_1_8", at_hour(3.25, _START), 82.0, "Average", 15),
        (
            1,
            "S_1_8",
            at_hour(4, _START) + timedelta(microseconds=1),
            83.0,
            "Average",
            60,
        ),
        (1, "S_1_8", at_hour(-48, _START), 84.0, "Average", None),
        (2, "S_1_8", at_hour(5, _START), 85.0),
        (7, "S_7_8", datetime(1969, 12, 31, 22), 1.0),
        (7, "S_7_8", datetime(1970, 1, 1, 1), 4.0),
        (8, "S_8_8", datetime(1, 1, 1, 0, 30), 2.0, "Peak", 60),
        (8, "S_8_8", datetime(9999, 12, 31, 23, 59), 3.0, "Peak", 60),
        (8, "", at_hour(0, _START), 5.0),
        (8, "S_8_lone", at_hour(0, _START), -0.001),
        (8, "S_8_empty", at_hour(0, _START), None),
    ]


def _generate_report(
    rng: random.Random, station_id: int, first_day: datetime
) -> list[dict]:
    codes = [f"S_{station_id}_{number}" for number in (8, 9, 77)]
    times = [
        f"{first_day + timedelta(days=day):%d-%m-%Y} {hour:02d}:00"
        for day in range(2)
        for hour in range(25)
    ]
    times += [
        "30-02-2024 01:00",
        "01-03-2024 25:00",
        "1-03-2024 01:00",
        "01-03-2024 01:30",
        None,
        45000,
    ]
    times += ["Num", "Minimum", "Maximum", "Num", "x Avg"]
    return [
        {
            "datetime": time,
            "note": "x",
            **{
                code: rng.choice(_RAW_CELL_VALUES)
                for code in codes
                if rng.random() < 0.9
            },
        }
        for time in times
    ]


def _generate_report_files(rng: random.Random) -> list[tuple]:
    def make_body(
        station_id: int, day: datetime, envelope_key: str | None = None
    ) -> str:
        rows = _generate_report(rng, station_id, day)
        return json.dumps({"page": 1, envelope_key: rows} if envelope_key else rows)

    time_range = "2024-02-28_00-00_to_2024-03-01_00-00"
    bodies = {
        f"1_Bajo_Old_Town_{time_range}.json": make_body(
            1, datetime(2024, 2, 28), "Data"
        ),
        f"1_Alto_{time_range} (1).json": make_body(1, datetime(2024, 2, 29)),
        f"001_Zero_{time_range}.json": make_body(1, datetime(2024, 3, 9), "records"),
        f"3__{time_range}.json": make_body(3, datetime(2023, 12, 30), "Records"),
        "4_.json": make_body(4, datetime(2024, 3, 30), "data"),
        "12_Nuevo.json": make_body(12, datetime(2024, 3, 9)),
        "12_Void.json": "[]",
        "2_Erased.json": json.dumps(
            [
                {"datetime": f"25-02-2024 {hour:02d}:00", "S_2_8": None}
                for hour in range(24)
            ]
        ),
        "5_Cut.json": make_body(5, datetime(2024, 3, 1))[:-9],
        "5_Mixed.json": '[{"datetime": "01-03-2024 01:00", "S_5_8": 1}, null]',
        "5_Upper.JSON": make_body(5, datetime(2024, 3, 1)),
        "nameless.json": make_body(5, datetime(2024, 3, 1)),
    }
    return [(name, text, at_hour(n)) for n, (name, text) in enumerate(bodies.items())]


def _generate_download_tables(rng: random.Random) -> dict[str, list]:
    time_range = {"time_from": "2024-03-10 02:30", "time_to": "2024-03-11 00:00"}
    roster = {
        str(n): {
            "name": f"Site {n}: Año",
            "monitors": [f"S_{n}_8", f"S_{n}_8", "S_0_0"],
        }
        for n in (1, 2, 3)
    }
    runs = [
        {"run_id": 1, "roster_id": 1, "station_ids": [1, 2, 1, 3], **time_range},
        {
            "run_id": 2,
            "roster_id": 1,
            "station_ids": [1, 4, None, 5, 404],
            "max_attempts": 5,
            "granularity_minutes": 1440,
            **time_range,
        },
        {
            "run_id": 3,
            "roster_id": 1,
            "station_ids": [2, 3],
            "report_type": "Peak",
            "max_attempts": 1,
            "take": 5,
            **time_range,
        },
        {
            "run_id": 4,
            "roster_id": 1,
            "station_ids": [1],
            "max_attempts": 0,
            **time_range,
        },
        {"run_id": 5, "roster_id": 1, "station_ids": [], **time_range},
        {"run_id": 6, "roster_id": 1, "station_ids": None, **time_range},
        {"run_id": 7, "roster_id": None, "station_ids": [1], **time_range},
        {"run_id": 8, "roster_id": 3, "station_ids": [None, 1], **time_range},
        {
            "run_id": 9,
            "roster_id": 1,
            "station_ids": [1, 404],
            **time_range,
            "time_to": "2024-03-10 24:00",
        },
        {
            "run_id": 10,
            "roster_id": 1,
            "station_ids": [3],
            "time_from": "0001-01-01 00:00",
            "time_to": "9999-12-31 23:59",
        },
    ]
    responses = [
        (
            run_id,
            station_id,
            attempt,
            status,
            rng.choice(
                [
                    None,
                    *[
                        json.dumps(
                            _generate_report(rng, station_id, datetime(2024, 3, 10))
                        )
                    ]
                    * 5,
                ]
            ),
        )
        for run_id in range(1, 11)
        for station_id in range(1, 5)
        for attempt in range(6)
        if (status := rng.choice([200, 200, 299, 300, 500, None, "unrecorded"]))
        != "unrecorded"
    ]
    rosters = [
        json.dumps(
            {
                **roster,
                "4": {"monitors": []},
                "5": {"name": None, "monitors": "S_5_8"},
                "07": {},
                "x": {},
                "8": 1,
            }
        ),
        json.dumps({"5": {}, "6": {"monitors": [None, "S_6_8"]}}),
        '{"1": {"monitors": [',
        "[]",
        None,
    ]
    return {
        "download_runs": runs,
        "service_replies": responses + responses[::7],
        "roster_files": list(enumerate(rosters, start=1)),
    }


def tables() -> dict[str, list]:
    """Generate the rows for every table, keyed by table name."""
    rng = random.Random(11)
    labels_by_code = {
        f"S_{station}_{n}": label
        for station, labels in _LABELS.items()
        for n, label in enumerate(labels, start=8)
    }
    labels_by_code |= {"S_8_lone": "Lone", "S_8_empty": "Empty", "S_99_1": "Unused"}
    catalogs = [
        {
            "1": {
                "codes": {
                    "S_1_8": {"label": "Old", "unit": "old"},
                    "S_1_9": {"label": "PM2.5"},
                    "S_3_8": {"unit": None},
                }
            }
        },
        {
            "1": {"codes": {"S_1_8": {"label": "First"}}},
            "2": {"codes": {"S_1_8": {"label": "PM2.5", "unit": "µg/m³"}}},
        },
        {
            "3": {"name": "No codes"},
            "4": {"codes": {"S_4_8": {"label": None}, "S_4_9": 5}},
            "5": [],
        },
    ]
    series_picks = [
        ("Alto", "PM2.5"),
        ("Alto", "PM2.5"),
        ("", "Rain"),
        ("Alto", "CO"),
        (None, "PM2.5"),
        ("ALTO", "PM2.5"),
        ("Ñandú", ""),
    ]
    return {
        "measurements": make_fact_rows(_generate_readings(rng)),
        "stations": [
            (station_id, name, STORED_AT) for station_id, name in _STATION_NAMES.items()
        ],
        "monitors": [
            (3 * n, code, label, rng.choice(["µg/m³", "", None]))
            for n, (code, label) in enumerate(labels_by_code.items())
        ],
        "report_files": _generate_report_files(rng),
        "catalog_files": list(
            enumerate(
                [
                    *(json.dumps({"stations": catalog}) for catalog in catalogs),
                    "{}",
                    '{"stations"',
                    None,
                ]
            )
        ),
        "series_picks": [(n, *pick, STORED_AT) for n, pick in enumerate(series_picks)]
        * 2,
        **_generate_download_tables(rng),
    }
