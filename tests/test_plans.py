"""Tests for physical plan properties that checking query results would not catch."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from stationflow.operators import reports, series
from stationflow.plans import dashboard
from stationflow.queries.registry import QUERIES
from stationflow.sources.tables import Tables


@pytest.fixture
def sample(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_parsing_has_no_shuffle_or_python_udf_and_is_not_duplicated_by_filters(
    spark, sample, plan_of
):
    readings_df = reports.parse_readings(Tables(spark, sample)["report_files"])
    plan = plan_of(
        readings_df.filter("value > 0 AND measured_at > TIMESTAMP_NTZ '2024-01-01'")
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    # One from_json call for a top-level array, one for an envelope object, and one for the rows in either.
    assert plan.count("from_json(") == 3


def test_fact_scan_uses_predicate_pushdown_and_column_pruning(spark, sample, plan_of):
    plan = plan_of(QUERIES["rolling_means"](spark, sample))
    assert (
        "EqualTo(report_type,Average)" in plan
        and "GreaterThan(value,-Infinity)" in plan
    )
    assert "ReadSchema: struct<station_id" in plan and "created_at" not in plan


def test_series_index_scans_fact_table_once(spark, sample, plan_of, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(series, "materialize", lambda df: captured_dfs.append(df) or df)
    series.SeriesIndex(Tables(spark, sample).network)
    captured_dfs[0].collect()
    final_plan = plan_of(captured_dfs[0], "simple").partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^]]*measured_at", final_plan)) == 1


def test_dashboard_job_scans_fact_table_four_times(
    spark, sample, monkeypatch, tmp_path
):
    fact_scan_flags = []
    original_save = DataFrameWriter.save

    def spy_save(writer, path):
        fact_scan_flags.append(
            any("measurements" in input_file for input_file in writer._df.inputFiles())
        )
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    dashboard.publish_dashboard(Tables(spark, sample).network, str(tmp_path))
    assert sum(fact_scan_flags) == 4


@pytest.mark.parametrize(
    "name",
    [
        "observation_summary",
        "series_describe",
        "quantity_correlations",
        "similar_sensors",
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_join(spark, sample, plan_of, name):
    assert not re.search("Cartesian|NestedLoop", plan_of(QUERIES[name](spark, sample)))
