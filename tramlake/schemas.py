"""Schemas and keys for the tables that the library reads and writes."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]
"""Column names mapped to Spark SQL types, in column order."""

HOME_AGENCY = "SF"
HOME_TIME_ZONE = "America/Los_Angeles"

# One row per position report. ``timestamp`` is local wall-clock time. Despite its name,
# ``speed_mph`` holds the feed's raw speed in metres per second.
POSITIONS: Schema = {
    "id": "bigint",
    "vehicle_id": "string",
    "route_id": "string",
    "lat": "double",
    "lon": "double",
    "bearing": "double",
    "speed_mph": "double",
    "timestamp": "timestamp_ntz",
    "active": "boolean",
    "trip_id": "string",
    "direction_id": "smallint",
    "current_stop_sequence": "int",
    "current_status": "smallint",
    "stop_id": "int",
    "occupancy": "smallint",
}
POSITION_KEY = ["id", "timestamp"]
REPORT_COLUMNS = [name for name in POSITIONS if name != "id"]

# Ingested rows add lineage columns and the absolute event time, which disambiguates the repeated
# hour when daylight saving time ends. These columns are null for imported history.
STORED_POSITIONS: Schema = {
    "poll_id": "bigint",
    "entity_index": "int",
    **POSITIONS,
    "event_time": "timestamp",
    "polled_at": "timestamp",
}

FEED_POLLS: Schema = {
    "poll_id": "bigint",
    "feed": "string",
    "polled_at": "timestamp",
    "payload": "binary",
}

VEHICLE_POSITION_TYPE = (
    "struct<trip:struct<trip_id:string,route_id:string,direction_id:bigint>,"
    "position:struct<latitude:float,longitude:float,bearing:float,speed:float>,"
    "vehicle:struct<id:string>,timestamp:bigint,stop_id:string,"
    "current_stop_sequence:bigint,current_status:int,occupancy_status:int>"
)

FEED_ENTITIES: Schema = {
    "poll_id": "bigint",
    "entity_index": "int",
    "polled_at": "timestamp",
    "id": "string",
    "is_deleted": "boolean",
    "vehicle": VEHICLE_POSITION_TYPE,
}

ARCHIVE_FILES: Schema = {
    "path": "string",
    "modified_at": "timestamp",
    "content": "binary",
}

SCHEDULE_ZIPS: Schema = {
    "zip_id": "bigint",
    "publisher": "string",
    "fetched_at": "timestamp",
    "content": "binary",
}

ROUTES: Schema = {
    "route_id": "string",
    "agency_id": "string",
    "route_short_name": "string",
    "route_long_name": "string",
    "route_desc": "string",
    "route_type": "int",
    "route_url": "string",
    "route_color": "string",
    "route_text_color": "string",
    "route_sort_order": "int",
    "stops": "array<string>",
}

STOPS: Schema = {
    "stop_id": "string",
    "name": "string",
    "lat": "double",
    "lon": "double",
}

TRIPS: Schema = {
    "trip_id": "string",
    "route_id": "string",
    "shape_id": "string",
    "direction_id": "int",
}

TRIPS_WITH_SERVICE: Schema = {**TRIPS, "service_id": "string"}

STOP_TIMES: Schema = {
    "trip_id": "string",
    "stop_id": "string",
    "stop_sequence": "int",
    "arrival_time": "string",
    "departure_time": "string",
}

SHAPE_POINTS: Schema = {
    "shape_id": "string",
    "shape_pt_lat": "double",
    "shape_pt_lon": "double",
    "shape_pt_sequence": "int",
    "shape_dist_traveled": "double",
}

SHAPES: Schema = {
    "shape_id": "string",
    "points": "array<struct<lon:double,lat:double>>",
    "route_line": "string",
    "total_distance": "double",
}

WEEKDAYS = [
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
]
CALENDAR: Schema = {
    "service_id": "string",
    **dict.fromkeys(WEEKDAYS, "int"),
    "start_date": "date",
    "end_date": "date",
}
CALENDAR_DATES: Schema = {
    "service_id": "string",
    "date": "date",
    "exception_type": "int",
}

SCHEDULE_TABLES: Mapping[str, Schema] = {
    "routes": ROUTES,
    "stops": STOPS,
    "trips": TRIPS_WITH_SERVICE,
    "stop_times": STOP_TIMES,
    "shapes": SHAPES,
}

# A schedule record that violates a foreign key constraint.
ORPHANS: Schema = {
    "relation": "string",
    "missing_key": "string",
    "trip_id": "string",
    "stop_sequence": "int",
}

# A downloaded release, with its table names and any rejection reasons.
RELEASES: Schema = {
    "publisher": "string",
    "zip_id": "bigint",
    "fetched_at": "timestamp",
    "table_names": "array<string>",
    "refused_because": "array<string>",
}

# The columns read from each schedule table's source GTFS file.
SCHEDULE_FILES: Mapping[str, Schema] = {
    "routes": {
        name: data_type for name, data_type in ROUTES.items() if name != "stops"
    },
    "stops": {
        "stop_id": "string",
        "stop_name": "string",
        "stop_lat": "double",
        "stop_lon": "double",
    },
    "trips": TRIPS_WITH_SERVICE,
    "stop_times": STOP_TIMES,
    "shapes": SHAPE_POINTS,
}

# The input tables that the named queries expect in a data directory.
INPUT_TABLES: Mapping[str, Schema] = {
    "vehicles": POSITIONS,
    "vehicle_archive": POSITIONS,
    "feed_polls": FEED_POLLS,
    "feed_entities": FEED_ENTITIES,
    "archive_files": ARCHIVE_FILES,
    "schedule_zips": SCHEDULE_ZIPS,
    "routes": ROUTES,
    "stops": STOPS,
    "trips": {**TRIPS_WITH_SERVICE, "trip_headsign": "string"},
    "stop_times": {**STOP_TIMES, "timepoint": "int"},
    "shape_points": SHAPE_POINTS,
    "old_shape_points": SHAPE_POINTS,
    "calendar": CALENDAR,
    "calendar_dates": CALENDAR_DATES,
}


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
