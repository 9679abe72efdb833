"""Multi-stage jobs that download reports, load them and compute dashboard metrics."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions import wall_time
from stationflow.operators import (
    configuration,
    distributions,
    merge,
    overview,
    reports,
    requests,
    series,
)
from stationflow.plans import download, load
from stationflow.schema import SERIES_KEY, Network
from stationflow.sources.report_sizes import estimate_readings, repartition_reports
from stationflow.sources.scratch import materialize
from stationflow.sources.table_folder import TableFolder
from stationflow.sources.transport import Transport
from stationflow.sources.warehouse import Warehouse


def download_and_load(
    runs: DataFrame,
    roster_files: DataFrame,
    catalog_files: DataFrame,
    transport: Transport,
    warehouse: Warehouse,
    output: str,
    loaded_at: datetime,
) -> TableFolder:
    """Download reports into ``output`` and load them, each tagged with its run's report type and granularity.

    All runs are upserted in a single merge where the highest ``run_id`` takes precedence, which is equivalent to loading
    them sequentially. The load reads from the download logs rather than the report folder, where a later run may have
    overwritten an earlier run's file. Returns the download logs.
    """
    logs = download.download_reports(runs, roster_files, transport, output)
    saved_reports = repartition_reports(
        logs.read("downloads").filter("saved"), "run_id", "file_name"
    )
    run_metadata = requests.resolve_runs(runs).select(
        "run_id", "report_type", "granularity_minutes"
    )
    enriched_reports = saved_reports.join(run_metadata, "run_id", "left")
    load.Load(
        warehouse, load.Catalog(catalog_files), loaded_at, load.load_name_at(loaded_at)
    ).merge_reports(enriched_reports)
    return logs


def full_refresh(
    runs: DataFrame,
    roster_files: DataFrame,
    catalog_files: DataFrame,
    transport: Transport,
    warehouse: Warehouse,
    output: str,
    loaded_at: datetime,
) -> TableFolder:
    """Run :func:`download_and_load`, then write ``totals`` and ``series_statistics`` to ``<output>/figures``.

    ``n_downloaded`` counts the points of each series written by this refresh, whether or not their values changed.
    """
    download_and_load(
        runs, roster_files, catalog_files, transport, warehouse, output, loaded_at
    )
    network = warehouse.read()
    is_downloaded = F.isnotnull("source_run") & (
        F.col("created_at") == wall_time.literal(loaded_at)
    )
    sensors = series.summarize_named_sensors(
        network, F.count_if(is_downloaded).alias("downloaded")
    )
    count_agg, *other_aggs = series.series_agg_exprs()
    statistics = sensors.groupBy(*SERIES_KEY).agg(
        count_agg, F.sum("downloaded").alias("n_downloaded"), *other_aggs
    )
    metrics_folder = TableFolder(warehouse.spark, f"{output}/figures")
    totals = overview.network_kpis(overview.summarize_sensors(network.measurements))
    metrics_folder.commit({"totals": totals, "series_statistics": statistics})
    return metrics_folder


def compute_statistics_from_reports(
    files: DataFrame, catalog_files: DataFrame
) -> DataFrame:
    """Compute descriptive statistics per series directly from raw reports, matching the result of an initial load."""
    latest = reports.deduplicate_readings(
        reports.parse_readings(files), n_rows=estimate_readings(files)
    )
    facts = materialize(latest.withColumn("id", F.monotonically_increasing_id()))
    monitors = merge.label_monitors(
        merge.discover_monitors(facts),
        configuration.parse_monitor_catalog(catalog_files),
    )
    return distributions.describe(
        series.SeriesIndex(Network(facts, merge.name_stations(facts), monitors))
    )
