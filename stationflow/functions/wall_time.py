"""Arithmetic on timezone-naive timestamps, where every day has 24 hours.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert a ``TIMESTAMP_NTZ`` through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. The functions in this module avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationflow.functions import ColumnOrName, as_column

_EPOCH = datetime(1970, 1, 1)

# The report service represents time as 100-nanosecond ticks since 0001-01-01.
_TICKS_EPOCH = datetime(1, 1, 1)
_TICKS_PER_SECOND = 10_000_000

# Timestamps are formatted as DD-MM-YYYY HH:MM in report rows and YYYY-MM-DD HH:MM in run settings.
_REPORT_TIME_PATTERN = r"\A[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}\z"
_SETTING_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"


def literal(timestamp: datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal. ``lit`` would apply the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat(' ')}'")


def date_of(time: ColumnOrName) -> Column:
    """Return the calendar date. Midnight belongs to the day it starts."""
    return as_column(time).cast("date")


def month_of(time: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(date_of(time), "month")


def format_month(time: ColumnOrName) -> Column:
    """Format a timestamp or date as YYYY-MM."""
    return F.substring_index(date_of(time).cast("string"), "-", 2)


def weekday_of(time: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(date_of(time))


def start_of_hour(time: ColumnOrName) -> Column:
    """Truncate to the hour using integer arithmetic. This is a time window, so it is only valid in a projection."""
    return F.window(time, "1 hour")["start"]


def to_epoch_hour(time: ColumnOrName) -> Column:
    """Convert a timestamp to hours since the Unix epoch, so that hour ranges can use integer arithmetic."""
    return F.unix_date(date_of(time)) * 24 + F.hour(time)


def from_epoch_hour(epoch_hour: ColumnOrName) -> Column:
    """Return the timestamp at which an epoch hour starts. Inverse of :func:`to_epoch_hour`."""
    return literal(_EPOCH) + F.expr("INTERVAL 1 HOUR") * as_column(epoch_hour)


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count complete 24-hour periods, unlike ``datediff``, which counts date boundaries."""
    return F.extract(F.lit("day"), as_column(end) - as_column(start)).cast("bigint")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the hours elapsed between two timestamps, with second precision."""
    return (as_column(end) - as_column(start)).cast("bigint") / 3600


def to_ticks(time: ColumnOrName) -> Column:
    """Convert a timestamp to report service ticks, with second precision."""
    return (as_column(time) - literal(_TICKS_EPOCH)).cast("bigint") * _TICKS_PER_SECOND


def matches_report_time_format(text: ColumnOrName) -> Column:
    """Check whether the text matches the DD-MM-YYYY HH:MM pattern, without validating the date or time."""
    return as_column(text).rlike(_REPORT_TIME_PATTERN)


def parse_report_time(text: ColumnOrName) -> Column:
    """Parse DD-MM-YYYY HH:MM, where 24:MM is 00:MM the next day. Return null if invalid or outside years 1 to 9999."""
    day, month, year, hour, minute = (
        F.substring(text, start, length).try_cast("int")
        for start, length in [(1, 2), (4, 2), (7, 4), (12, 2), (15, 2)]
    )
    zero = F.lit(0)
    time = (
        F.try_make_timestamp_ntz(year, month, day, zero, minute, zero)
        + F.expr("INTERVAL 1 HOUR") * hour
    )
    return F.when(
        matches_report_time_format(text)
        & (hour <= 24)
        & (year >= 1)
        & (time <= literal(datetime.max)),
        time,
    )


def parse_setting_time(text: ColumnOrName) -> Column:
    """Strictly parse YYYY-MM-DD HH:MM. Return null if the timestamp is invalid or before year 1."""
    text = as_column(text)
    return F.when(
        text.rlike(_SETTING_TIME_PATTERN) & ~text.startswith("0000"),
        text.try_cast("timestamp_ntz"),
    )


def format_setting_time(time: ColumnOrName) -> Column:
    """Format a timestamp as YYYY-MM-DD HH:MM. Inverse of :func:`parse_setting_time`."""
    return F.substring_index(as_column(time).cast("string"), ":", 2)
