"""Tests that task count grows with the input while task size stays bounded. All reports and readings are synthetic."""

import json
import re
from random import Random

import pytest
from pyspark.sql import functions as F
from stationflow.operators import reports
from stationflow.queries import ingestion
from stationflow.sources.table_folder import PartitionedRows, TableFolder
from tests.building import (
    START,
    make_hourly_readings,
    network,
    report_files,
    collect_sorted,
    write_tables,
)

MAX_ROWS_PER_TASK = 200
N_SENSORS = 200


@pytest.fixture(scope="module")
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.stationflow.maxTaskRows", MAX_ROWS_PER_TASK)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return session


def _build_daily_report(value: float, n_sensors: int = N_SENSORS) -> list[dict]:
    sensor_values = {f"S_{n}": value for n in range(n_sensors)}
    return [
        {"datetime": f"01-01-2024 {hour:02d}:00", **sensor_values} for hour in range(24)
    ]


def _build_daily_readings() -> list[tuple]:
    return [
        reading
        for n in range(N_SENSORS)
        for reading in make_hourly_readings(1, f"S_{n}", [1.0] * 24)
    ]


def _get_max_group_size(df, group_key_fn) -> int:
    return max(row["count"] for row in df.groupBy(group_key_fn()).count().collect())


def test_deduplicating_large_input_sorts_only_once(small_tasks, capsys):
    readings_df = reports.with_report_metadata(
        reports.parse_readings(
            report_files(small_tasks, {"1_A.json": _build_daily_report(1)})
        )
    )

    latest_df = reports.deduplicate_facts(readings_df, n_rows=24 * N_SENSORS)

    latest_df.explain()
    assert capsys.readouterr().out.count("Sort [") == 1
    assert collect_sorted(latest_df) == collect_sorted(
        reports.deduplicate_facts(readings_df)
    )


def test_large_partition_is_split_by_max_records_per_file(spark, tmp_path):
    folder = TableFolder(spark, str(tmp_path))

    folder.commit(
        {
            "numbers": PartitionedRows(
                spark.range(500_000, numPartitions=1), F.lit("all"), order=["id"]
            )
        }
    )

    assert _get_max_group_size(folder.read("numbers"), F.input_file_name) == 200_000
    assert folder.read("numbers").distinct().count() == 500_000


def test_parsing_and_deduplication_tasks_are_sized_by_report_length(
    small_tasks, tmp_path
):
    bodies = {
        name: json.dumps(_build_daily_report(value, 1))
        for name, value in [("A", 1), ("B", 2)]
    }
    files = [
        (f"{n}_{name}.json", body, START)
        for n in range(N_SENSORS)
        for name, body in bodies.items()
    ]
    folder = write_tables(tmp_path, report_files=files)

    latest_df = ingestion.latest_reading(small_tasks, folder)

    assert (
        _get_max_group_size(
            ingestion.report_readings(small_tasks, folder), F.spark_partition_id
        )
        <= 2 * MAX_ROWS_PER_TASK
    )
    assert _get_max_group_size(latest_df, F.spark_partition_id) <= MAX_ROWS_PER_TASK
    assert collect_sorted(latest_df, "value") == [(2.0,)] * (24 * N_SENSORS)
