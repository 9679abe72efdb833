"""End-to-end CLI tests, from settings files to dashboard output. The station network and service responses are synthetic."""

import json

import pytest

from stationflow.cli import main
from stationflow.queries.registry import QUERIES
from stationflow.sources.table_folder import TableFolder
from tests.building import (
    make_fact_rows,
    make_hourly_readings,
    monitors,
    collect_sorted,
    write_tables,
)

FETCH_ARGS = (
    "--settings settings.json --roster roster.json --replies service_replies.parquet"
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that resolves file name arguments and arguments ending in ``/`` against ``tmp_path``."""
    config_files = {
        "settings.json": {
            "stations": [13],
            "time": {
                "from": "2024-01-01 01:00",
                "to": "2024-01-02 00:00",
                "granularity_minutes": 30,
            },
            "report": {"type": "Peak"},
            "retry": {"max_attempts": 4},
        },
        "unknown.json": {
            "stations": [99],
            "time": {"from": "2024-01-01 01:00", "to": "2024-01-02 00:00"},
        },
        "roster.json": {"13": {"name": "North Bridge", "monitors": ["S_13_1"]}},
        "catalog.json": {
            "stations": {
                "13": {"codes": {"S_13_1": {"label": "PM10", "unit": "µg/m³"}}}
            }
        },
    }
    for name, config in config_files.items():
        (tmp_path / name).write_text(json.dumps(config, indent=2))
    report = [
        {"datetime": f"01-01-2024 0{hour}:00", "S_13_1": hour} for hour in range(1, 5)
    ]
    write_tables(
        tmp_path, service_replies=[(1, 13, 4, 200, json.dumps({"Data": report}))]
    )

    def run_command(line: str) -> tuple[int, str]:
        status = main(
            [
                str(tmp_path / arg) if arg.endswith((".json", ".parquet", "/")) else arg
                for arg in line.split()
            ]
        )
        return status, "".join(capsys.readouterr())

    return run_command


def test_download_load_and_dashboard_end_to_end(spark, run, tmp_path):
    assert run(f"download {FETCH_ARGS} --output out/")[0] == 0
    assert (
        run(
            "load --reports out/reports/ --warehouse store/ --catalog catalog.json --settings settings.json"
        )[0]
        == 0
    )
    assert run("dashboard --warehouse store/ --output panels/")[0] == 0

    statistics, histogram, box_plot, line_chart = run(
        "series --warehouse store/ --until 2024-01-01"
    )[1].split("\n\n")
    assert "1.29" in statistics and histogram.count(" to ") == 4 and "Lunes" in box_plot
    assert [point.split()[-1] for point in line_chart.splitlines()[1:]] == [
        "1.0",
        "2.0",
        "3.0",
        "4.0",
    ]
    assert run("series --warehouse store/ --station North --monitor CO") == (
        0,
        "No data for this selection.\n",
    )
    assert run("query network_kpis --tables store/ --output totals/")[0] == 0
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "totals")), "total_measurements"
    ) == [(4,)]


def test_watch_resumes_after_refresh_runs_full_pipeline(run):
    assert (
        run(
            f"refresh {FETCH_ARGS} --catalog absent.json --warehouse store/ --output out/"
        )[0]
        == 0
    )
    assert run("watch --reports out/reports/ --warehouse store/")[0] == 0
    assert run("series --warehouse store/ --station North --monitor S_13_1")[1].split()[
        :2
    ] == ["Conteo", "8"]
    assert "measurements" in run("unused store/")[1]


def test_watch_upserts_redownloaded_report(spark, run, tmp_path):
    stored_rows = []
    for value in (5, 9):
        report = json.dumps([{"datetime": "01-01-2024 01:00", "S_13_1": value}])
        write_tables(tmp_path, service_replies=[(1, 13, 1, 200, report)])
        assert run(f"download {FETCH_ARGS} --output out/")[0] == 0
        assert run("watch --reports out/reports/ --warehouse store/")[0] == 0
        stored_rows += collect_sorted(
            TableFolder(spark, str(tmp_path / "store")).read("measurements"),
            "id",
            "value",
        )
    assert stored_rows == [(1, 5), (1, 9)]


def test_query_keep_option_saves_model(spark, run, tmp_path):
    write_tables(
        tmp_path,
        measurements=make_fact_rows(make_hourly_readings(1, "a", range(24))),
        monitors=monitors({"a": "PM2.5"}),
    )
    assert run("query daily_shape_clusters --tables ./ --keep kept/")[0] == 0
    assert (
        TableFolder(spark, str(tmp_path / "kept" / "model")).read("centres").count()
        == 1
    )


def test_import_partitions_existing_tables_by_requested_period(spark, run, tmp_path):
    write_tables(
        tmp_path,
        measurements=make_fact_rows(make_hourly_readings(1, "S_1", [1.0] * 48)),
    )
    status, output = run("import --tables ./ --warehouse store/ --period day")
    assert status == 0 and "|2024-01-01 |48 " in output
    assert len(TableFolder(spark, str(tmp_path / "store")).paths("measurements")) == 2


def test_lists_every_query_with_description(run):
    lines = [line.split(maxsplit=1) for line in run("queries")[1].splitlines()]
    assert [name for name, description in lines if description.endswith(".")] == list(
        QUERIES
    )


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        (
            f"download {FETCH_ARGS} --settings unknown.json --output out/",
            "not_in_roster",
        ),
        (
            "download --settings settings.json --roster roster.json --output out/",
            "--service-url",
        ),
        ("load --reports absent/ --warehouse store/", "does not exist"),
        ("dashboard --warehouse absent/ --output panels/", "no measurements table"),
    ],
)
def test_failures_print_error_and_exit_with_status_one(run, line, complaint):
    status, output = run(line)
    assert status == 1 and complaint in output
