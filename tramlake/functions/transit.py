"""GTFS codes and naming conventions for the realtime feed, schedule and archive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, format_string, lit, regexp_extract

# Display names of the GTFS route types.
ROUTE_TYPE_NAMES = {
    0: "Tram/Light Rail",
    1: "Subway/Metro",
    2: "Rail",
    3: "Bus",
    4: "Ferry",
    5: "Cable Car",
    6: "Gondola",
    7: "Funicular",
}
UNKNOWN_ROUTE_TYPE = "Unknown"

# Weekly hot-table partition names and archive object keys, as used by operations staff.
WEEK_NAME_FORMAT = "vehicles_partition_%d_w%d"
ARCHIVE_KEY_FORMAT = "vehicle_records/%d/%d.parquet"
ARCHIVE_YEAR_FORMAT = "vehicle_records/%d/"

# GTFS-Realtime codes. Occupancy codes above FULL do not indicate passenger load.
STOPPED_AT = 1
STANDING_ROOM_ONLY = 3
FULL = 5

MAX_PLAUSIBLE_SPEED = 50
"""Maximum valid speed in metres per second. Higher values are faulty readings."""


def route_type_name(route_type: str = "route_type") -> Column:
    """Map a GTFS route type to its display name."""
    cases = " ".join(
        f"WHEN {code} THEN '{name}'" for code, name in ROUTE_TYPE_NAMES.items()
    )
    return expr(f"CASE {route_type} {cases} ELSE '{UNKNOWN_ROUTE_TYPE}' END")


def active_flag(trip_id: str) -> Column:
    """Return whether a vehicle is in service (has a non-empty trip ID). Never null."""
    return expr(f"coalesce({trip_id} <> '', false)")


def plausible_speed(speed: str = "speed_mph") -> Column:
    """Return the speed if it is between 0 and ``MAX_PLAUSIBLE_SPEED``, else null."""
    return expr(f"if({speed} BETWEEN 0 AND {MAX_PLAUSIBLE_SPEED}, {speed}, NULL)")


def scheduled_trip_id(agency: str, trip_id: str = "trip_id") -> Column:
    """Prefix a feed trip ID with the agency to match the schedule; null for a null or empty ID."""
    return concat(lit(f"{agency}:"), expr(f"nullif({trip_id}, '')"))


def week_label(year: str = "iso_year", week: str = "iso_week") -> list[Column]:
    """Return ``week_name`` and ``archive_key``. Not zero-padded, so never sort or compare them."""
    return [
        format_string(WEEK_NAME_FORMAT, year, week).alias("week_name"),
        format_string(ARCHIVE_KEY_FORMAT, year, week).alias("archive_key"),
    ]


def parse_archive_key(path: str = "path") -> list[Column]:
    """Extract ``key_year`` and ``key_week`` from a ``/YEAR/WEEK.parquet`` suffix, else nulls."""
    pattern = r"/([0-9]{4})/([0-9]{1,2})\.parquet\z"
    return [
        regexp_extract(path, pattern, 1).try_cast("int").alias("key_year"),
        regexp_extract(path, pattern, 2).try_cast("int").alias("key_week"),
    ]
