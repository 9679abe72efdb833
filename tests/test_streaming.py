"""Tests for the streaming jobs under late data, crashes and restarts. All reports and readings are synthetic."""

import json
import math
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from stationflow.schema import SCHEMAS
from stationflow.sources.table_folder import TableFolder
from stationflow.streaming import from_facts
from tests.building import at_hour, make_fact_rows, make_df, network, collect_sorted


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Crash a stream after it writes a batch but before Spark checkpoints it, then restart and run it to completion."""
    original_commit = TableFolder.commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise OSError("stopped")

    def run(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(TableFolder, "commit", commit_then_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def _write_report(
    inbox, file_name: str, values_by_hour: dict[int, float | None]
) -> None:
    (inbox / file_name).write_text(
        json.dumps(
            [
                {"datetime": f"01-01-2024 {hour:02d}:00", "S_1": value}
                for hour, value in values_by_hour.items()
            ]
        )
    )


@pytest.fixture
def in_two_deliveries(spark, inbox, output, run_with_a_stop):
    """Stream two batches and return the output after each, with a restart in between and a crash during the second."""

    def run(
        start_query, table: str, first_batch: list, second_batch: list
    ) -> list[list[tuple]]:
        static_network = network(spark, [], {1: "Park"}, {"a": "PM2.5", "b": "PM2.5"})
        streaming_network = static_network._replace(
            measurements=spark.readStream.schema(SCHEMAS["measurements"]).parquet(
                str(inbox)
            )
        )
        results = []
        for readings, run_query in [
            (first_batch, lambda start: start().awaitTermination()),
            (second_batch, run_with_a_stop),
        ]:
            make_df(spark, "measurements", make_fact_rows(readings)).write.mode(
                "append"
            ).parquet(str(inbox))
            run_query(
                lambda: start_query(streaming_network, TableFolder(spark, output))
            )
            results.append(collect_sorted(TableFolder(spark, output).read(table)))
        return results

    return run


def test_series_totals_count_each_row_exactly_once(in_two_deliveries):
    old_timestamp = datetime(2001, 1, 1)
    late_batch = [
        (1, "b", old_timestamp, 3.0),
        (1, "b", at_hour(1), 5.0),
        (1, "b", at_hour(2), math.nan),
    ]
    assert in_two_deliveries(
        from_facts.start_series_totals,
        "series_totals",
        [(1, "a", at_hour(0), 1.0)],
        late_batch,
    ) == [
        [("Park", "PM2.5", 1, 1, None, 1, 1, at_hour(0), at_hour(0))],
        [("Park", "PM2.5", 3, 3, 2, 1, 5, old_timestamp, at_hour(1))],
    ]


def test_sensor_is_flagged_stale_when_network_event_time_advances(in_two_deliveries):
    def start_query(streaming_network, folder):
        return from_facts.start_latest_conditions(
            streaming_network.measurements, streaming_network.monitors, folder
        )

    first_batch = [(1, "a", at_hour(5), 1.0), (1, "b", at_hour(6), 2.0)]
    second_batch = [(1, "a", at_hour(4), 9.0), (1, "c", at_hour(30), None)]
    assert in_two_deliveries(
        start_query, "latest_conditions", first_batch, second_batch
    ) == [
        [
            (1, "a", "PM2.5", at_hour(5), 1, False),
            (1, "b", "PM2.5", at_hour(6), 2, False),
        ],
        [
            (1, "a", "PM2.5", at_hour(5), 1, True),
            (1, "b", "PM2.5", at_hour(6), 2, False),
            (1, "c", None, None, None, True),
        ],
    ]


def test_late_reading_merges_adjacent_episodes(in_two_deliveries):
    def start_query(streaming_network, folder):
        return from_facts.start_pollution_episodes(
            streaming_network.measurements, streaming_network.monitors, folder
        )

    first_batch = [(1, "a", at_hour(hour), 40.0) for hour in (0, 1, 3, 7, 8, 9, 12, 13)]
    second_batch = [
        (1, "b", at_hour(5), 90.0),
        (1, "b", at_hour(8), 50.0),
        (1, "b", at_hour(11), 35.0),
    ]
    assert in_two_deliveries(
        start_query, "pollution_episodes", first_batch, second_batch
    ) == [
        [(1, at_hour(0), at_hour(3), 3, 40), (1, at_hour(7), at_hour(9), 3, 40)],
        [(1, at_hour(0), at_hour(9), 7, 90)],
    ]


def test_batch_rewrites_only_date_partitions_with_changed_episodes(
    spark, in_two_deliveries, output
):
    def start_query(streaming_network, folder):
        return from_facts.start_pollution_episodes(
            streaming_network.measurements, streaming_network.monitors, folder
        )

    first_batch = [
        (1, "a", at_hour(hour), 40.0) for hour in (0, 1, 2, 45, 46, 47, 100, 101, 102)
    ]
    _, final_episodes = in_two_deliveries(
        start_query, "pollution_episodes", first_batch, [(1, "a", at_hour(49), 50.0)]
    )

    assert [episode[2:] for episode in final_episodes] == [
        (at_hour(2), 3, 40),
        (at_hour(49), 4, 50),
        (at_hour(102), 3, 40),
    ]
    partition_paths = TableFolder(spark, output).parts("pollution_episodes")
    assert {day: "/00000001-" in path for day, path in partition_paths.items()} == {
        "2024-01-01": True,
        "2024-01-03": False,
        "2024-01-05": True,
    }
