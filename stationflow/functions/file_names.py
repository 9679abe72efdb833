"""Build and parse report file names: ``<station id>_<station name>_<from>_to_<to>.json``.

A report's body does not identify its station, so the file name is the only link between the two.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationflow.functions import ColumnOrName, as_column

REPORT_SUFFIX = ".json"

_STATION_ID_PATTERN = r"\A([0-9]{1,18})_"
_TIME_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}"
_STATION_NAME_PATTERN = rf"(?s)\A[^_]*(?:_(.*))?_{_TIME_PATTERN}_to_{_TIME_PATTERN}\z"


def report_file_name(
    station_id: ColumnOrName,
    station_name: ColumnOrName,
    time_from: ColumnOrName,
    time_to: ColumnOrName,
) -> Column:
    """Build the file name for a downloaded report. Spaces become ``_`` and colons in the timestamps become ``-``."""
    name = F.format_string(
        f"%s_%s_%s_to_%s{REPORT_SUFFIX}",
        station_id,
        F.coalesce(station_name, F.lit("")),
        F.translate(time_from, ":", "-"),
        F.translate(time_to, ":", "-"),
    )
    return F.translate(name, " ", "_")


def is_report_file(file_name: ColumnOrName) -> Column:
    """Check whether a file has the report suffix (case-sensitive) and is therefore eligible for loading."""
    return as_column(file_name).endswith(REPORT_SUFFIX)


def station_id_of(file_name: ColumnOrName) -> Column:
    """Extract the leading station id from a file name, or return null if there is none."""
    return F.nullif(
        F.regexp_extract(file_name, _STATION_ID_PATTERN, 1), F.lit("")
    ).cast("bigint")


def _stem(file_name: ColumnOrName) -> Column:
    return F.left(file_name, F.length(file_name) - len(REPORT_SUFFIX))


def short_station_name(file_name: ColumnOrName) -> Column:
    """Extract the first word of the station name, which is the value stored in the station table."""
    return F.get(F.split(_stem(file_name), "_"), 1)


def full_station_name(file_name: ColumnOrName) -> Column:
    """Extract the name between the id and time range, restoring spaces. Without a range, return the first word."""
    stem = _stem(file_name)
    full_name = F.translate(F.regexp_extract(stem, _STATION_NAME_PATTERN, 1), "_", " ")
    return F.when(stem.rlike(_STATION_NAME_PATTERN), full_name).otherwise(
        short_station_name(file_name)
    )
