"""Sliding-window vehicle counts and average speed per route, updated as late data arrives.

Distinct vehicle counts are not additive across batches. The job therefore also stores partial
aggregates per route, vehicle and five-minute slot, and recomputes affected windows from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from tramlake.functions.clock import floor_time, has_time
from tramlake.functions.text import non_empty
from tramlake.functions.transit import plausible_speed
from tramlake.operators.joins import join_summary
from tramlake.operators.ordering import last_per_group
from tramlake.schemas import Schema
from tramlake.sources.tables import MergeOnReadTable, WeeklyTable
from tramlake.sources.versions import Batch
from tramlake.streaming.runner import start_batches, collect_week_starts

SLIDE_SECONDS = 300
WINDOW_SECONDS = 900

ROUTE_WINDOWS: Schema = {
    "route_id": "string",
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
    "route_long_name": "string",
    "reports": "bigint",
    "vehicle_count": "bigint",
    "avg_speed": "double",
}
_SLOT_AGGREGATES: Schema = {
    "route_id": "string",
    "slot": "timestamp_ntz",
    "vehicle_id": "string",
    "reports": "bigint",
    "speed_sum": "double",
    "speeds": "bigint",
}
_WINDOW_KEY = ["route_id", "window_start"]
_OVERLAP = f"INTERVAL {WINDOW_SECONDS - SLIDE_SECONDS} SECONDS"


def _latest_revisions(windows: DataFrame) -> DataFrame:
    """Return each window's latest revision, using ``reports`` as it increases with every update."""
    return last_per_group(windows, _WINDOW_KEY, ["reports"])


def route_windows_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the route windows table, partitioned by the week of ``window_start``."""
    return MergeOnReadTable(
        spark, path, ROUTE_WINDOWS, "window_start", _latest_revisions
    )


def _aggregate_by_slot(reports: DataFrame) -> DataFrame:
    return reports.groupBy("route_id", "slot", "vehicle_id").agg(
        expr("count(*) AS reports"),
        expr("sum(speed) AS speed_sum"),
        expr("count(speed) AS speeds"),
    )


def _explode_windows(slots: DataFrame) -> DataFrame:
    window_starts = ", ".join(
        f"slot - INTERVAL {offset} SECONDS"
        for offset in range(0, WINDOW_SECONDS, SLIDE_SECONDS)
    )
    return slots.selectExpr("*", f"explode(array({window_starts})) AS window_start")


def _aggregate_windows(windowed_slots: DataFrame, routes: DataFrame) -> DataFrame:
    return (
        windowed_slots.groupBy(*_WINDOW_KEY)
        .agg(
            expr(f"window_start + INTERVAL {WINDOW_SECONDS} SECONDS AS window_end"),
            expr("sum(reports) AS reports"),
            expr("count(DISTINCT vehicle_id) AS vehicle_count"),
            expr("try_divide(sum(speed_sum), sum(speeds)) AS avg_speed"),
        )
        .join(routes.select("route_id", "route_long_name"), "route_id", "left")
    )


def upsert_route_windows(
    reports: DataFrame, routes: DataFrame, table_path: str, batch: Batch
) -> None:
    """Append a batch's slot aggregates and upsert the affected windows in one atomic commit."""
    spark = reports.sparkSession
    window_table = route_windows_table(spark, table_path)
    slot_table = WeeklyTable(
        spark, table_path, _SLOT_AGGREGATES, "slot", name="tallies"
    )
    if window_table.includes(batch):
        return
    slot_folders = slot_table.stage(_aggregate_by_slot(reports)).folders
    new_slots = slot_table.scan(slot_folders)
    weeks = collect_week_starts(new_slots, f"slot - {_OVERLAP}", f"slot + {_OVERLAP}")
    is_recent = col("slot") >= new_slots.selectExpr(f"min(slot) - {_OVERLAP}").scalar()

    affected_windows = _explode_windows(new_slots).select(*_WINDOW_KEY).distinct()
    existing_slots = _explode_windows(slot_table.scan_weeks(weeks).filter(is_recent))
    affected_slots = join_summary(
        existing_slots, affected_windows, _WINDOW_KEY, "left_semi"
    )
    updates = _aggregate_windows(
        _explode_windows(new_slots).unionByName(affected_slots), routes
    )
    window_table.publish(slot_folders + window_table.stage(updates).folders, (), batch)
    slot_table.merge_appends()
    window_table.merge_appends()


def stream_route_windows(
    reports: DataFrame,
    routes: DataFrame,
    table_path: str,
    checkpoint_path: str,
    once: bool = False,
) -> StreamingQuery:
    """Maintain report counts, vehicle counts and average speed per route and 15-minute window."""
    slotted_reports = reports.filter(has_time() & non_empty("route_id")).select(
        "route_id",
        floor_time("timestamp", SLIDE_SECONDS).alias("slot"),
        "vehicle_id",
        plausible_speed().alias("speed"),
    )

    def upsert(batch_df: DataFrame, batch: Batch) -> None:
        upsert_route_windows(batch_df, routes, table_path, batch)

    return start_batches(slotted_reports, upsert, checkpoint_path, once)
