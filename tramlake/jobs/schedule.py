"""Jobs that refresh one large regional schedule or the schedules of many publishers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tramlake.operators import coverage
from tramlake.operators.integrity import PRIMARY_KEYS, key_violations, orphan_rows
from tramlake.operators.releases import refresh_report, validate_releases, table_sources
from tramlake.operators.schedule import (
    file_records,
    load_schedule,
    get_table_file_name,
    with_typed_fields,
)
from tramlake.runtime import materialize, run_concurrently
from tramlake.schemas import HOME_AGENCY, SCHEDULE_TABLES
from tramlake.sources.schedule_csv import read_schedule_csv
from tramlake.sources.schedule_zip import unpack_with_headers
from tramlake.sources.schedules import PublishedSchedules, filter_by_source_release
from tramlake.sources.tables import open_schedule

_MAX_REPORTED_KEYS = 5


class InvalidReleaseError(ValueError):
    """A release has null or duplicate primary keys. The published schedule is unchanged."""


def load_release(
    release_dir: str, positions: DataFrame, target_path: str, prefix: str = HOME_AGENCY
) -> dict[str, int]:
    """Replace one publisher's schedule with an extracted release of any size.

    Tables whose files are missing are left unchanged. Returns the row count loaded per table.
    """
    spark = positions.sparkSession
    raw_tables = {
        name: read_schedule_csv(spark, release_dir, name) for name in SCHEDULE_TABLES
    }
    files = {
        name: records for name, records in raw_tables.items() if records is not None
    }
    if not files:
        return {}
    parsed = load_schedule(files, positions, prefix)
    loaded = {name: materialize(df, name) for name, df in parsed.items()}
    if loaded.keys() & PRIMARY_KEYS and (
        violations := key_violations(loaded).take(_MAX_REPORTED_KEYS)
    ):
        raise InvalidReleaseError(
            f"{release_dir} has faulty keys, such as {violations}"
        )

    schedule = open_schedule(spark, target_path)
    unchanged = {
        name: schedule.read(name) for name in SCHEDULE_TABLES if name not in loaded
    }
    return schedule.replace({**loaded, "orphans": orphan_rows(unchanged | loaded)})


def refresh_schedule(
    zips: DataFrame, positions: DataFrame, target_path: str, prefix: str = HOME_AGENCY
) -> PublishedSchedules:
    """Incrementally load new releases and publish every publisher's resulting tables.

    An entire release is rejected if it is unreadable or has a null or duplicate key. Each table
    comes from the publisher's latest accepted release that contains it. Foreign key violations
    are reported but are not fatal. All tables are published atomically, so a failed run keeps
    the previous schedule, and a run without new releases is a no-op. Only the tables that new
    releases supply are written, and only their publishers are revalidated.
    """
    spark = zips.sparkSession
    schedules = PublishedSchedules(spark, target_path)
    is_initial_load = schedules.is_empty()
    if not is_initial_load:
        zips = zips.join(schedules.read("releases"), "zip_id", "left_anti")
        if zips.isEmpty():
            return schedules

    unpacked = unpack_with_headers(
        zips, [get_table_file_name(name) for name in SCHEDULE_TABLES]
    )
    tasks = [
        partial(materialize, with_typed_fields(unpacked), "schedule-records"),
        partial(materialize, positions.select("stop_id").distinct(), "named-stops"),
    ]
    records, referenced_stops = run_concurrently(spark, tasks)
    files = {name: file_records(records, name) for name in SCHEDULE_TABLES}
    loaded = load_schedule(files, referenced_stops, prefix, scope=["zip_id"])
    releases = materialize(
        validate_releases(zips, records, loaded), "schedule-releases"
    )
    all_releases = (
        releases
        if is_initial_load
        else releases.unionByName(schedules.read("releases"))
    )

    # Store each publisher's orphan rows under one of the releases that triggered the check.
    rechecked = releases.groupBy("publisher").agg(expr("max(zip_id) AS zip_id"))
    sources = table_sources(all_releases).unionByName(
        rechecked.selectExpr("*", "'orphans' AS table_name")
    )
    if not is_initial_load:
        orphan_sources = schedules.read("sources").filter("table_name = 'orphans'")
        sources = sources.unionByName(
            orphan_sources.join(rechecked, "publisher", "left_anti")
        )
    sources = materialize(sources, "schedule-sources")

    updates = {
        name: filter_by_source_release(df, sources, name) for name, df in loaded.items()
    }
    merged = dict(updates)
    for name in () if is_initial_load else updates:
        unchanged = filter_by_source_release(schedules.read(name), sources, name)
        merged[name] = updates[name].unionByName(
            unchanged.join(releases, "publisher", "left_semi")
        )
    orphans = orphan_rows(merged, scope=["publisher"], unique_keys=True)
    orphans = orphans.join(sources.filter("table_name = 'orphans'"), "publisher")
    schedules.extend({**updates, "releases": releases, "orphans": orphans}, sources)
    return schedules


def schedule_status(schedules: PublishedSchedules) -> DataFrame:
    """Report the source release, stored row count and rejected releases per publisher and table."""
    tables = {name: schedules.read(name) for name in SCHEDULE_TABLES}
    return refresh_report(schedules.read("releases"), schedules.read("sources"), tables)


def update_route_stops(schedule_path: str, positions: DataFrame) -> DataFrame:
    """Refresh each stored route's stop list from position reports and return the updated routes."""
    schedule = open_schedule(positions.sparkSession, schedule_path)
    schedule.replace(
        {"routes": coverage.update_route_stops(schedule.read("routes"), positions)}
    )
    return schedule.read("routes")
