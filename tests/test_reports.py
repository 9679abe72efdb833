"""Tests for parsing and auditing reports. All documents, valid or corrupt, are synthetic."""

import json
import random
from datetime import datetime

from stationflow.operators import reports
from tests.building import report_files, collect_sorted

REPORT_ROW_JSON = '{"datetime": "01-01-2024 01:00", "S_1_1": 5}'


def test_duplicate_json_keys_keep_last_value(spark):
    body = '[{"datetime": "Avg", "S_1": 1, "S_2": 2, "S_1": 3, "S_2": null, "datetime": "01-01-2024 01:00"}]'
    readings_df = reports.parse_readings(report_files(spark, {"1_A.json": body}))
    assert collect_sorted(readings_df, "monitor_code", "value") == [
        ("S_1", 3.0),
        ("S_2", None),
    ]
