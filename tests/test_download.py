"""Tests for planning, fetching and writing downloads. The service is stubbed and all responses are synthetic."""

import json
from collections import Counter
from email import message_from_string
from io import BytesIO
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest

from stationflow.errors import MissingDataError
from stationflow.operators import configuration, requests
from stationflow.plans import download
from stationflow.sources import report_folder
from stationflow.sources.scratch import materialize
from stationflow.sources.transport import HttpTransport, ReplayTransport, http_get
from tests.building import at_hour, make_fact_rows, make_df, collect_sorted

URL = "https://reports.example/get"
TIME_RANGE = {"time_from": "2023-01-01 01:00", "time_to": "2025-11-25 00:00"}
DATE_RANGE_IN_FILENAMES = "2023-01-01_01-00_to_2025-11-25_00-00"
# HTTP status of each attempt, by station ID; None simulates a connection error.
STATUS_SEQUENCES = {
    1: [200],
    2: [500, None, 204],
    3: [404, 404, 404, 200],
    4: [503, 503, None],
}


@pytest.fixture
def rosters(spark):
    entries = {
        "1": {"name": "Peña Alta", "monitors": ["S_1_1", "S_1_2"]},
        **{str(n): {"monitors": []} for n in (2, 3, 4)},
    }
    return make_df(spark, "roster_files", [(1, json.dumps(entries))])


def _build_download_runs(spark, *station_lists, **settings):
    rows = [
        {"run_id": run_id, "roster_id": 1, "station_ids": ids, **TIME_RANGE, **settings}
        for run_id, ids in enumerate(station_lists, 1)
    ]
    return make_df(spark, "download_runs", rows)


def _read_files(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in folder.iterdir()}


def test_http_transport_sends_all_query_parameters(spark, rosters):
    manifest_df = requests.build_request_manifest(
        _build_download_runs(spark, [1, 2]), configuration.parse_station_roster(rosters)
    )
    echo_transport = HttpTransport(URL, get=lambda url, _timeout: (200, url))
    named_station_params, unnamed_station_params = (
        dict(parse_qsl(urlsplit(url).query))
        for _, url in collect_sorted(
            echo_transport.fetch(manifest_df), "station_id", "body"
        )
    )
    assert named_station_params == {
        "ListStationId": "[1]",
        "ListMonitorIds": '["S_1_1","S_1_2"]',
        "FDate": "638081316000000000",
        "TDate": "638996256000000000",
        "TB": '["60"]',
        "ToTB": "60",
        "ReportType": "Average",
        "first": "true",
        "take": "0",
        "skip": "0",
        "page": "1",
        "pageSize": "0",
        "ListStationsNames": '["Peña Alta"]',
    }
    assert set(named_station_params) - set(unnamed_station_params) == {
        "ListStationsNames"
    }


def test_http_and_replay_transports_have_same_retry_behavior(spark, rosters, tmp_path):
    manifest_df = requests.build_request_manifest(
        _build_download_runs(spark, list(STATUS_SEQUENCES)),
        configuration.parse_station_roster(rosters),
    )
    attempt_counts = Counter()
    sleep_log_path = tmp_path / "waits"

    def fake_get(url, _timeout):
        station_id = json.loads(dict(parse_qsl(urlsplit(url).query))["ListStationId"])[
            0
        ]
        attempt_counts[station_id] += 1
        if (
            status := STATUS_SEQUENCES[station_id][attempt_counts[station_id] - 1]
        ) is None:
            raise ConnectionResetError
        return status, "report" if status == 200 else None

    def fake_sleep(seconds):
        with sleep_log_path.open("a") as log:
            log.write(f"{seconds} ")

    responses = [
        (1, station_id, attempt, status, "report" if status == 200 else None)
        for station_id, statuses in STATUS_SEQUENCES.items()
        for attempt, status in enumerate(statuses, start=1)
    ]
    expected = [
        (1, 1, 1, 200, True, f"1_Peña_Alta_{DATE_RANGE_IN_FILENAMES}.json", "report"),
        (1, 2, 3, 204, True, f"2__{DATE_RANGE_IN_FILENAMES}.json", ""),
        (1, 3, 3, 404, False, None, None),
        (1, 4, 3, None, False, None, None),
    ]
    http_df = materialize(
        HttpTransport(URL, connections=2, get=fake_get, sleep=fake_sleep).fetch(
            manifest_df
        )
    )
    replay_df = ReplayTransport(make_df(spark, "service_replies", responses * 2)).fetch(
        manifest_df
    )
    assert (
        collect_sorted(http_df.drop("failures"))
        == collect_sorted(replay_df.drop("failures"))
        == expected
    )
    assert sleep_log_path.read_text().split() == ["2"] * 6
    http_failures, replay_failures = (
        collect_sorted(requests.get_failed_attempts(df).drop("cause"))
        for df in (http_df, replay_df)
    )
    assert http_failures == replay_failures and len(http_failures) == 8
    assert http_failures[:2] == [
        (1, 2, 1, 500, "HTTP 500: ", True, False),
        (1, 2, 2, None, None, True, False),
    ]


def test_request_and_file_name_errors_are_recorded_without_failing_job(spark, tmp_path):
    errors = {2: TimeoutError("timed out"), 3: LookupError("no such thing")}
    entries = {
        str(n): {"name": "x" * (230 if n == 4 else 1), "monitors": []}
        for n in (1, 2, 3, 4)
    }

    def fake_get(url, _timeout):
        station_id = json.loads(dict(parse_qsl(urlsplit(url).query))["ListStationId"])[
            0
        ]
        if station_id in errors:
            raise errors[station_id]
        return 200, "report"

    runs_df = _build_download_runs(spark, [1, 2, 3, 4], max_attempts=1)
    rosters_df = make_df(spark, "roster_files", [(1, json.dumps(entries))])
    audit_tables = download.download_reports(
        runs_df,
        rosters_df,
        HttpTransport(URL, connections=1, get=fake_get),
        str(tmp_path),
    )

    assert _read_files(tmp_path / "reports") == {
        f"1_x_{DATE_RANGE_IN_FILENAMES}.json": b"report"
    }
    assert collect_sorted(
        audit_tables.read("failed_requests"), "station_id", "error"
    ) == [(2, "TimeoutError: timed out"), (3, "LookupError: no such thing")]
    assert collect_sorted(
        audit_tables.read("unwritten_files"),
        "left(file_name, 3)",
        "error LIKE '%too long%'",
    ) == [("4_x", True)]


@pytest.mark.parametrize(
    ("named", "used"), [("latin-1", "latin-1"), ("utf8mb4", "utf-8")]
)
def test_http_error_body_is_decoded_with_declared_charset_or_utf8_fallback(
    monkeypatch, named, used
):
    def raise_http_error(url, timeout):
        headers = message_from_string(f"Content-Type: text/html; charset={named}")
        raise HTTPError(url, 503, "busy", headers, BytesIO("mañana".encode(used)))

    monkeypatch.setattr("urllib.request.urlopen", raise_http_error)
    assert http_get(URL, 1) == (503, "mañana")


def test_download_writes_latest_body_and_records_failures(spark, rosters, tmp_path):
    runs_df = _build_download_runs(spark, [1], [1, 3, 99])
    transport = ReplayTransport(
        make_df(
            spark,
            "service_replies",
            [(1, 1, 1, 200, "old"), (2, 1, 2, 200, "señal\r\n")],
        )
    )

    for _ in range(2):
        audit_tables = download.download_reports(
            runs_df, rosters, transport, str(tmp_path)
        )
        assert _read_files(tmp_path / "reports") == {
            f"1_Peña_Alta_{DATE_RANGE_IN_FILENAMES}.json": "señal\r\n".encode()
        }
    assert collect_sorted(audit_tables.read("unknown_stations")) == [
        (2, 99, 2, "not_in_roster")
    ]
    assert collect_sorted(audit_tables.read("failed_requests")) == [
        (2, 3, 3, None, "No answer is on record.")
    ]
    assert collect_sorted(audit_tables.read("run_status")) == [
        (1, "ok", None, 1),
        (2, "fetch_failed", 3, 1),
    ]


def test_backfill_runs_request_exactly_the_missing_hours(spark, rosters):
    measurements_df = make_df(
        spark,
        "measurements",
        make_fact_rows([(1, "S_1_1", at_hour(hour), None) for hour in (0, 6)]),
    )
    roster_df = configuration.parse_station_roster(rosters)
    manifest_df = requests.build_request_manifest(
        requests.build_backfill_runs(
            measurements_df, roster_df, last_run_id=7, max_hours=3
        ),
        roster_df,
    )
    assert collect_sorted(manifest_df, "run_id") == [(8,), (9,)]
    assert collect_sorted(manifest_df, "file_name") == [
        ("1_Peña_Alta_2024-01-01_01-00_to_2024-01-01_03-00.json",),
        ("1_Peña_Alta_2024-01-01_04-00_to_2024-01-01_05-00.json",),
    ]


def test_report_files_round_trip_without_path_traversal(spark, tmp_path):
    report_files = [
        ("1_../../out.json", "a"),
        ("2_Año + 50% [x] (1).json", "b\nc"),
        ("3_a:b.json", ""),
        ("4_.json", "{}"),
    ]
    folder = tmp_path / "new folder" / "reports"
    report_folder.write_reports(
        make_df(
            spark, "file_name STRING, body STRING", [*report_files, ("5_x.part", "d")]
        ),
        str(folder),
    )
    (folder / "nested").mkdir()
    (folder / "nested" / "6_x.json").write_text("e")

    assert [path.name for path in tmp_path.iterdir()] == ["new folder"]
    assert (
        collect_sorted(
            report_folder.read_reports(spark, str(folder)), "file_name", "body"
        )
        == report_files
    )


def test_read_reports_accepts_empty_folder_and_raises_on_missing_folder(
    spark, tmp_path
):
    assert report_folder.read_reports(spark, str(tmp_path)).isEmpty()
    with pytest.raises(MissingDataError):
        report_folder.read_reports(spark, str(tmp_path / "missing"))
