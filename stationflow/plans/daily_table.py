"""The per-sensor daily rollup table: built once from the facts, then refreshed incrementally for each load."""

from dataclasses import asdict

from pyspark.sql import DataFrame

from stationflow.operators import reports, rollups
from stationflow.operators.merge import TouchedDays
from stationflow.schema import FACT_KEY, SENSOR_DAY_KEY
from stationflow.sources.layout import Layout
from stationflow.sources.scratch import materialize
from stationflow.sources.table_folder import TableFolder

TABLE_NAME = "daily"


def build_daily_table(
    measurements: DataFrame, folder: TableFolder, layout: Layout = Layout()
) -> DataFrame:
    """Write the daily table, overwriting any existing one, and return the written table."""
    folder.commit(
        {TABLE_NAME: layout.cut(rollups.daily_rollup(measurements), "reading_date")},
        {"layout": asdict(layout)},
    )
    return folder.read(TABLE_NAME)


def refresh_daily_table(
    measurements: DataFrame, readings: DataFrame, folder: TableFolder
) -> DataFrame:
    """Recompute the sensor days affected by a load and return their old and new hour counts and means.

    ``readings`` are the load's readings with their load metadata. ``measurements`` may be from before or after that
    load. Days with no remaining readings are deleted, and partitions with no affected day are not rewritten.
    """

    def select_metrics(daily: DataFrame, prefix: str) -> DataFrame:
        return daily.selectExpr(
            *SENSOR_DAY_KEY, f"n_hours AS {prefix}_hours", f"mean AS {prefix}_mean"
        )

    readings = materialize(
        readings.select(*FACT_KEY, *reports.FILE_ORDER, *reports.FACT_PAYLOAD)
    )
    updates = materialize(
        reports.deduplicate_facts(readings, n_rows=readings.count()).drop(
            *reports.FILE_ORDER
        )
    )
    affected = TouchedDays(updates)
    layout = Layout(**folder.notes["layout"])
    partitions = affected.parts(layout)
    existing_daily = folder.read(TABLE_NAME, partitions)
    unchanged_facts = affected.within(measurements).join(
        updates.hint("merge"), FACT_KEY, "left_anti"
    )
    recomputed_daily = rollups.daily_rollup(
        unchanged_facts.unionByName(updates, allowMissingColumns=True)
    )
    refreshed_daily = existing_daily.join(
        affected.days, SENSOR_DAY_KEY, "left_anti"
    ).unionByName(recomputed_daily)
    folder.commit(
        {TABLE_NAME: layout.cut(refreshed_daily, "reading_date", replaces=partitions)}
    )
    return (
        affected.days.join(
            select_metrics(existing_daily, "old"), SENSOR_DAY_KEY, "left"
        )
        .join(
            select_metrics(folder.read(TABLE_NAME, partitions), "new"),
            SENSOR_DAY_KEY,
            "left",
        )
        .fillna(0, ["old_hours", "new_hours"])
    )
