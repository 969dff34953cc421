"""Column expressions for wall-clock arithmetic, ISO weeks, service days and GTFS times.

Differences use interval arithmetic because ``timestampdiff`` and ``date_trunc`` first convert
``TIMESTAMP_NTZ`` values to the session time zone, which shifts them around DST transitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_add, expr, from_utc_timestamp, unix_seconds

LAST_EPOCH_SECOND = 253_402_300_799
SECONDS_PER_DAY = 86_400
SERVICE_DAY_START_HOUR = 4

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_SECOND = "INTERVAL '1' SECOND"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def _valid_epoch_sql(epoch_seconds: str) -> str:
    return (
        f"if({epoch_seconds} BETWEEN 0 AND {LAST_EPOCH_SECOND}, {epoch_seconds}, NULL)"
    )


def _microseconds_between_sql(start: str, end: str) -> str:
    return f"((({end}) - ({start})) DIV {_MICROSECOND})"


def epoch_to_timestamp(epoch_seconds: str) -> Column:
    """Convert epoch seconds to a timestamp; null outside the years 1970 to 9999."""
    return expr(f"timestamp_seconds({_valid_epoch_sql(epoch_seconds)})")


def epoch_to_local_time(epoch_seconds: str, time_zone: str) -> Column:
    """Convert epoch seconds to local time in ``time_zone``; null outside the years 1970 to 9999."""
    # Unlike ``convert_timezone``, this resolves the time zone once instead of per row.
    local_seconds = unix_seconds(
        from_utc_timestamp(epoch_to_timestamp(epoch_seconds), time_zone)
    )
    return expr(_EPOCH) + expr(_SECOND) * local_seconds


def utc_time(timestamp: str) -> Column:
    """Convert a timestamp to ``TIMESTAMP_NTZ`` in UTC with microsecond precision."""
    return expr(f"{_EPOCH} + {_MICROSECOND} * unix_micros({timestamp})")


def has_time(timestamp: str = "timestamp") -> Column:
    """Return false for missing timestamps, which are stored with the sentinel date 1969-12-31."""
    return expr(f"{timestamp} >= {_EPOCH}")


def seconds_between(start: str, end: str) -> Column:
    """Return the wall-clock difference in fractional seconds."""
    return expr(f"{_microseconds_between_sql(start, end)} / 1e6")


def whole_seconds_between(start: str, end: str) -> Column:
    """Return the wall-clock difference truncated to whole seconds."""
    return expr(f"(({end}) - ({start})) DIV {_SECOND}")


def floor_time(timestamp: str, seconds: int) -> Column:
    """Round ``timestamp`` down to a wall-clock multiple of ``seconds``."""
    offset_micros = (
        f"pmod({_microseconds_between_sql(_EPOCH, timestamp)}, {seconds * 1_000_000})"
    )
    return expr(f"{timestamp} - {_MICROSECOND} * {offset_micros}")


def ceil_time(timestamp: str, seconds: int) -> Column:
    """Round ``timestamp`` up to a wall-clock multiple of ``seconds``."""
    offset_micros = (
        f"pmod({_microseconds_between_sql(timestamp, _EPOCH)}, {seconds * 1_000_000})"
    )
    return expr(f"{timestamp} + {_MICROSECOND} * {offset_micros}")


def service_date(timestamp: str = "timestamp") -> Column:
    """Return the service date, which rolls over at 04:00."""
    return expr(f"CAST({timestamp} - INTERVAL {SERVICE_DAY_START_HOUR} HOURS AS date)")


def second_of_day(timestamp: str) -> Column:
    """Return whole seconds since midnight."""
    return expr(
        f"hour({timestamp}) * 3600 + minute({timestamp}) * 60 + second({timestamp})"
    )


def nearest_day_offset(seconds: str) -> Column:
    """Wrap a time-of-day difference in seconds into [-12 hours, 12 hours)."""
    half_day = SECONDS_PER_DAY // 2
    return expr(f"pmod(({seconds}) + {half_day}, {SECONDS_PER_DAY}) - {half_day}")


def nearest_occurrence(seconds: str, timestamp: str) -> Column:
    """Return the occurrence of a scheduled time within [-12 hours, 12 hours) of ``timestamp``."""
    day_micros = SECONDS_PER_DAY * 1_000_000
    offset_micros = (
        f"({seconds}) * 1000000L - {_microseconds_between_sql(_EPOCH, timestamp)}"
    )
    return expr(
        f"{timestamp} + {_MICROSECOND} * (pmod({offset_micros} + {day_micros // 2}, {day_micros}) - {day_micros // 2})"
    )


def timetable_seconds(time_str: str) -> Column:
    """Parse ``H:MM:SS`` or ``HH:MM:SS`` to seconds, else null. Overnight hours can exceed 23."""
    return expr(
        rf"""CASE WHEN {time_str} RLIKE r'^[0-9][0-9]?:[0-5][0-9]:[0-5][0-9]\z' THEN
                 try_cast(substring_index({time_str}, ':', 1) AS int) * 3600
                 + try_cast(substr({time_str}, -5, 2) AS int) * 60
                 + try_cast(substr({time_str}, -2) AS int)
             END"""
    )


def week_start(timestamp: str = "timestamp") -> Column:
    """Return the date of the Monday that starts the week."""
    return expr(f"trunc(CAST({timestamp} AS date), 'week')")


def iso_year(timestamp: str = "timestamp") -> Column:
    """Return the ISO week-numbering year, which can differ from the calendar year near New Year."""
    return expr(f"extract(YEAROFWEEK FROM CAST({timestamp} AS date))")


def iso_week(timestamp: str = "timestamp") -> Column:
    """Return the ISO week number."""
    return expr(f"weekofyear(CAST({timestamp} AS date))")


def week_bucket(timestamp: str = "timestamp") -> list[Column]:
    """Return ``week_start``, ``week_end`` (exclusive), ``iso_year`` and ``iso_week`` columns."""
    start_date = week_start(timestamp)
    return [
        start_date.alias("week_start"),
        date_add(start_date, 7).alias("week_end"),
        iso_year(timestamp).alias("iso_year"),
        iso_week(timestamp).alias("iso_week"),
    ]
