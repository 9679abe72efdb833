"""Streaming ingestion from a download folder whose files may be overwritten.

The result is equivalent to reloading the whole folder after every change: current file versions take precedence over
overwritten ones, then the greatest file name wins. A repeated download therefore updates values but never deletes
facts. If a new version omits a reading, another file's reading is used instead. Two state tables make that lookup
possible without rereading files:

* ``reported``, partitioned like the facts: per fact key and file name, the reading from the last version that had one;
* ``folder_files``: per file name, the commit that ingested its current version, and that version's monitors and dates.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationflow.functions import file_names, wall_time
from stationflow.operators import reports
from stationflow.operators.merge import TouchedDays
from stationflow.plans import load
from stationflow.schema import (
    AVERAGE_REPORT_TYPE,
    FACT_KEY,
    HOURLY_GRANULARITY,
    READING_KEY,
    SENSOR_KEY,
)
from stationflow.sources import report_folder
from stationflow.sources.records import batch_name
from stationflow.sources.report_sizes import repartition_reports
from stationflow.sources.scratch import materialize, persisted
from stationflow.sources.warehouse import Warehouse
from stationflow.streaming import runner
from stationflow.toolkit.parallel import run_concurrently
from stationflow.toolkit.skew import skew_safe_join

# Columns that sort readings with the same file name in write order.
_RECENCY_ORDER = ["commit_no", "was_in_folder", "run_id", "row_pos"]


def _with_in_folder_flag(reported: DataFrame, folder_files: DataFrame) -> DataFrame:
    current_versions = folder_files.selectExpr("file_name", "commit_no AS present_no")
    in_folder = F.expr("was_in_folder AND commit_no <=> present_no")
    return skew_safe_join(reported, current_versions, ["file_name"], "left").withColumn(
        "in_folder", in_folder
    )


def _summarize_report_files(
    decoded: DataFrame, readings: DataFrame, commit_no: int
) -> DataFrame:
    coverage = (
        readings.filter("was_in_folder")
        .groupBy("file_name")
        .agg(
            F.collect_set("monitor_code").alias("codes"),
            F.collect_set(wall_time.date_of("measured_at")).alias("dates"),
        )
    )
    current_files = decoded.filter("run_id IS NULL").select(
        "file_name", F.lit(commit_no).alias("commit_no")
    )
    return current_files.join(coverage, "file_name", "left")


def _get_covered_sensor_days(folder_files: DataFrame) -> DataFrame:
    """Return one row, timestamped at midnight, for each sensor and day these files may have readings for."""
    station_id = file_names.station_id_of("file_name").alias("station_id")
    sensors = folder_files.select(
        station_id, F.explode("codes").alias("monitor_code"), "dates"
    )
    return sensors.selectExpr(
        *SENSOR_KEY, "explode(CAST(dates AS ARRAY<TIMESTAMP_NTZ>)) AS measured_at"
    )


def _ingest_batch(decoded: DataFrame, load_step: load.Load) -> None:
    tables = load_step.warehouse.folder
    layout = load_step.warehouse.layout
    commit_no = tables.version + 1
    readings = reports.extract_readings(decoded)
    readings = readings.withColumns(
        {"commit_no": F.lit(commit_no), "was_in_folder": F.isnull("run_id")}
    )
    dedup_key = [*FACT_KEY, "file_name"]
    readings = materialize(
        reports.deduplicate_readings(
            readings, dedup_key, _RECENCY_ORDER, reports.FACT_PAYLOAD, readings.count()
        )
    )

    incoming_files = _summarize_report_files(decoded, readings, commit_no)
    existing_files = tables.read_or_empty("folder_files", incoming_files)
    overwritten_files = existing_files.join(
        decoded.filter("run_id IS NULL"), "file_name", "left_semi"
    )
    folder_files, affected_days = run_concurrently(
        tables.spark,
        lambda: materialize(
            existing_files.join(incoming_files, "file_name", "left_anti").unionByName(
                incoming_files
            )
        ),
        lambda: TouchedDays(
            readings.select(*READING_KEY).unionByName(
                _get_covered_sensor_days(overwritten_files)
            )
        ),
    )

    partitions = affected_days.parts(layout)
    existing_readings = tables.read_or_empty("reported", readings, partitions)
    combined = affected_days.near(existing_readings).unionByName(readings)
    candidates = materialize(
        reports.deduplicate_readings(
            combined,
            dedup_key,
            _RECENCY_ORDER,
            reports.FACT_PAYLOAD,
            affected_days.n_rivals,
        )
    )
    resolved = (
        _with_in_folder_flag(candidates, folder_files)
        .groupBy(*FACT_KEY)
        .agg(
            F.max(
                F.struct("in_folder", "file_name", "run_id", *reports.FACT_PAYLOAD)
            ).alias("winner"),
            F.max(F.greatest("commit_no", "present_no")).alias("last_change"),
        )
    )
    upserts = resolved.filter(F.col("last_change") == commit_no).select(
        *FACT_KEY, "winner.*"
    )
    reported = layout.cut_evenly(
        affected_days.far(existing_readings).unionByName(candidates),
        "measured_at",
        partitions,
    )
    without_run_id = decoded.withColumn("run_id", F.lit(None).cast("bigint"))
    load_step.commit(
        without_run_id,
        upserts,
        affected_days,
        reported=reported,
        folder_files=folder_files,
    )


def start_folder_ingestion(
    folder: str,
    catalog_files: DataFrame,
    warehouse: Warehouse,
    report_type: str = AVERAGE_REPORT_TYPE,
    granularity_minutes: int = HOURLY_GRANULARITY,
    clock: Callable[[], datetime] = datetime.now,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally load new and overwritten files, recording each file version's outcome under its micro-batch."""
    files = report_folder.stream_reports(warehouse.spark, folder, with_overwritten=True)
    report_stream = reports.with_report_metadata(
        files.withColumnRenamed("overwritten_run", "run_id"),
        report_type,
        granularity_minutes,
    )
    catalog = load.Catalog(catalog_files).parsed_once()

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        load_step = load.Load(
            warehouse,
            catalog,
            clock(),
            batch_name(batch_id),
            keep_later_files=["stations"],
        )
        with persisted(
            load.decode_for_load(repartition_reports(batch, "file_name", "run_id"))
        ) as decoded:
            _ingest_batch(decoded, load_step)

    return runner.start_updating(report_stream, merge_batch, warehouse.folder, interval)


def watched_facts(warehouse: Warehouse) -> DataFrame:
    """Read facts ingested from the watched folder, with ``in_folder`` true if the source file version is current."""
    reported = _with_in_folder_flag(
        warehouse.folder.read("reported"), warehouse.folder.read("folder_files")
    )
    sources = reported.selectExpr(*FACT_KEY, "file_name AS source_file", "in_folder")
    return warehouse.read().measurements.join(
        sources.hint("merge"), [*FACT_KEY, "source_file"]
    )
