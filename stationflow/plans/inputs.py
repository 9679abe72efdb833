"""Read rosters and catalogues for a job. Malformed documents are logged and skipped instead of failing the job."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.operators import configuration

logger = logging.getLogger(__name__)


def _log_unreadable_documents(documents: DataFrame, id_column: str) -> None:
    counts_by_reason = (
        configuration.find_malformed_documents(documents)
        .groupBy("reason")
        .agg(F.count("*"), F.min(id_column))
    )
    for reason, count, first_id in counts_by_reason.collect():
        logger.warning(
            "Skipping %d unreadable documents (%s), the first with %s %d",
            count,
            reason,
            id_column,
            first_id,
        )


def read_roster(roster_files: DataFrame) -> DataFrame:
    """Parse the station roster, logging a warning for malformed documents."""
    _log_unreadable_documents(roster_files, "roster_id")
    return configuration.parse_station_roster(roster_files)


def read_catalog(catalog_files: DataFrame) -> DataFrame:
    """Parse the monitor catalogue, logging a warning for malformed documents."""
    _log_unreadable_documents(catalog_files, "catalog_id")
    return configuration.parse_monitor_catalog(catalog_files)
