"""Queries that load, validate and analyze the static schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tramlake.jobs import schedule as schedule_jobs
from tramlake.operators import (
    integrity,
    journeys,
    network,
    releases,
    schedule,
    timetable,
)
from tramlake.runtime import materialize, scratch_path
from tramlake.schemas import HOME_AGENCY, TRIPS
from tramlake.sources import schedule_zip
from tramlake.sources.inputs import read_table, read_tables
from tramlake.sources.schedules import PublishedSchedules
from tramlake.sources.tables import open_schedule, replace_table

EXAMPLE_ORIGIN = "10001"
EXAMPLE_START_SECONDS = 7 * 3600


def _read_release_records(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    zips = read_table(spark, data_dir, "schedule_zips")
    records = schedule_zip.unpack_schedules(
        zips, [schedule.get_table_file_name(table_name)]
    )
    return schedule.file_records(
        schedule.with_typed_fields(records, [table_name]), table_name
    )


def _write_and_read_back(df: DataFrame, target_path: str | None) -> DataFrame:
    return replace_table(
        df, target_path or scratch_path(df.sparkSession, "loaded")
    ).read()


def _read_tables_by_name(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return dict(zip(names, read_tables(spark, data_dir, *names)))


def _refresh_schedules(
    spark: SparkSession, data_dir: str, prefix: str
) -> PublishedSchedules:
    zips, positions = read_tables(spark, data_dir, "schedule_zips", "vehicles")
    return schedule_jobs.refresh_schedule(
        zips, positions, scratch_path(spark, "schedule"), prefix
    )


def unpack_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the CSV records from all releases, flagging unreadable ZIP files."""
    return schedule_zip.unpack_schedules(read_table(spark, data_dir, "schedule_zips"))


def load_routes(
    spark: SparkSession, data_dir: str, target_path: str | None = None
) -> DataFrame:
    """Overwrite the target table with every release's typed routes and read it back."""
    raw = _read_release_records(spark, data_dir, "routes")
    return _write_and_read_back(
        schedule.load_routes(raw, scope=["zip_id"]), target_path
    )


def load_stops(
    spark: SparkSession, data_dir: str, target_path: str | None = None
) -> DataFrame:
    """Overwrite the target table with every release's observed stops and read it back."""
    raw = _read_release_records(spark, data_dir, "stops")
    positions = read_table(spark, data_dir, "vehicles")
    return _write_and_read_back(
        schedule.load_stops(raw, positions, scope=["zip_id"]), target_path
    )


def load_trips(
    spark: SparkSession,
    data_dir: str,
    prefix: str = HOME_AGENCY,
    target_path: str | None = None,
) -> DataFrame:
    """Overwrite the target with one agency's trips from the regional file and read it back."""
    raw = read_table(spark, data_dir, "trips")
    return _write_and_read_back(
        schedule.load_trips(raw, prefix).select(*TRIPS), target_path
    )


def load_stop_times(
    spark: SparkSession,
    data_dir: str,
    prefix: str = HOME_AGENCY,
    target_path: str | None = None,
) -> DataFrame:
    """Overwrite the target table with one agency's stop times and read it back."""
    raw = read_table(spark, data_dir, "stop_times")
    return _write_and_read_back(schedule.load_stop_times(raw, prefix), target_path)


def load_shapes(
    spark: SparkSession,
    data_dir: str,
    prefix: str = HOME_AGENCY,
    target_path: str | None = None,
) -> DataFrame:
    """Overwrite the target table with one agency's shapes as polylines and read it back."""
    raw = read_table(spark, data_dir, "shape_points")
    return _write_and_read_back(schedule.load_shapes(raw, prefix), target_path)


def refresh_schedule(
    spark: SparkSession, data_dir: str, prefix: str = HOME_AGENCY
) -> DataFrame:
    """Build every publisher's schedule from its releases and return the status of its tables."""
    return schedule_jobs.schedule_status(_refresh_schedules(spark, data_dir, prefix))


def refresh_route_lookups(
    spark: SparkSession, data_dir: str, prefix: str = HOME_AGENCY
) -> DataFrame:
    """Refresh every publisher's schedule and return each route's stops from the stored tables."""
    published = _refresh_schedules(spark, data_dir, prefix)
    tables = map(published.read, ["routes", "trips", "stop_times", "stops"])
    return network.route_stops(*tables, scope=["publisher"])


def refresh_route_lines(
    spark: SparkSession, data_dir: str, prefix: str = HOME_AGENCY
) -> DataFrame:
    """Refresh every publisher's schedule and return route polylines from the stored tables."""
    tables = map(
        _refresh_schedules(spark, data_dir, prefix).read, ["routes", "trips", "shapes"]
    )
    return network.route_lines(*tables, scope=["publisher"])


def update_route_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stop lists in a stored copy of the routes table and read it back."""
    routes, positions = read_tables(spark, data_dir, "routes", "vehicles")
    schedule_path = scratch_path(spark, "schedule")
    open_schedule(spark, schedule_path).replace({"routes": routes})
    return schedule_jobs.update_route_stops(schedule_path, positions)


def schedule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additions, removals and changes between a publisher's consecutive releases."""
    zips = read_table(spark, data_dir, "schedule_zips")
    records = schedule_zip.unpack_with_headers(zips, releases.CHANGE_KEYS)
    return releases.schedule_changes(zips, materialize(records, "schedule-records"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null primary keys in the regional schedule."""
    tables = _read_tables_by_name(
        spark, data_dir, "trips", "stop_times", "shape_points"
    )
    return integrity.duplicate_keys(tables)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records in the regional schedule that violate a foreign key constraint."""
    tables = _read_tables_by_name(
        spark, data_dir, "routes", "stops", "trips", "stop_times"
    )
    return integrity.orphan_rows(tables)


def schedule_preflight(
    spark: SparkSession, data_dir: str, prefix: str = HOME_AGENCY
) -> DataFrame:
    """Dry-run an agency's regional schedule load, counting rows and key violations per table."""
    raw = _read_tables_by_name(
        spark, data_dir, "routes", "stops", "trips", "stop_times", "shape_points"
    )
    positions = read_table(spark, data_dir, "vehicles")
    tables = {
        "routes": raw["routes"],
        "stops": schedule.keep_observed_stops(raw["stops"], positions),
        "trips": schedule.load_trips(raw["trips"], prefix),
        "stop_times": schedule.load_stop_times(raw["stop_times"], prefix),
        "shapes": schedule.load_shapes(raw["shape_points"], prefix),
    }
    return integrity.schedule_preflight(tables)


def interpolate_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stop times, interpolating missing values between two timed stops."""
    stop_times = timetable.timed_calls(read_table(spark, data_dir, "stop_times"))
    return stop_times.withColumnRenamed("due", "arrival_seconds")


def scheduled_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled departures per stop, service and hour."""
    return timetable.scheduled_frequency(
        *read_tables(spark, data_dir, "stop_times", "trips")
    )


def trip_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each route's distinct stop sequences by trip count."""
    return timetable.trip_patterns(*read_tables(spark, data_dir, "stop_times", "trips"))


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the scheduled network."""
    return journeys.network_components(read_table(spark, data_dir, "stop_times"))


def fewest_rides(
    spark: SparkSession, data_dir: str, origin: str = EXAMPLE_ORIGIN
) -> DataFrame:
    """Compute the minimum number of rides from ``origin`` to each reachable stop."""
    return journeys.fewest_rides(read_table(spark, data_dir, "stop_times"), origin)


def earliest_arrival(
    spark: SparkSession,
    data_dir: str,
    origin: str = EXAMPLE_ORIGIN,
    start_seconds: int = EXAMPLE_START_SECONDS,
) -> DataFrame:
    """Compute the earliest arrival at each stop when leaving ``origin`` at ``start_seconds``."""
    stop_times = read_table(spark, data_dir, "stop_times")
    return journeys.earliest_arrival(stop_times, origin, start_seconds)
