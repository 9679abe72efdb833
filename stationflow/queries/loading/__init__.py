"""Merge and end-to-end load queries. Each writes to a new warehouse and reads the result back."""

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import configuration, integrity, reports
from stationflow.plans import refresh
from stationflow.queries import LOAD_TIME, create_output_folder
from stationflow.schema import FACT_KEY
from stationflow.sources.scratch import materialize, new_scratch_path
from stationflow.sources.tables import Tables
from stationflow.sources.transport import ReplayTransport


def _write_and_read_back(name: str, df: DataFrame) -> DataFrame:
    folder = create_output_folder(df.sparkSession, name)
    folder.commit({name: df})
    return folder.read(name)


def _read_download_inputs(
    tables: Tables,
) -> tuple[DataFrame, DataFrame, DataFrame, ReplayTransport]:
    transport = ReplayTransport(tables["service_replies"])
    return (
        tables["download_runs"],
        tables["roster_files"],
        tables["catalog_files"],
        transport,
    )


def reports_to_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics for each series directly from the raw reports."""
    tables = Tables(spark, data_dir)
    return refresh.compute_statistics_from_reports(
        tables.reports, tables["catalog_files"]
    )
