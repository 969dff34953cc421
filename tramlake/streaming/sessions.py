"""Sessionization of each vehicle's reports by inactivity gap.

A late row can extend a session or merge two. Distinct trip counts are not additive in that case,
so the job also stores trip segments: one row per session and trip. Both tables are append-only
changelogs: each batch writes retractions (negative deltas) for the rows it changes and positive
deltas for their replacements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from tramlake.functions.clock import floor_time, has_time
from tramlake.functions.text import non_empty
from tramlake.operators.joins import join_summary
from tramlake.operators.tiers import get_week_start
from tramlake.schemas import Schema
from tramlake.sources.tables import MergeOnReadTable
from tramlake.sources.versions import Batch
from tramlake.streaming.runner import start_batches

SESSION_GAP_SECONDS = 600

_SESSION_BASE: Schema = {
    "vehicle_id": "string",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "reports": "bigint",
    "active_reports": "bigint",
}
SESSIONS: Schema = {**_SESSION_BASE, "trip_count": "bigint"}
_TRIP_SEGMENTS: Schema = {**_SESSION_BASE, "trip_id": "string"}
_STORED_TRIP_SEGMENTS: Schema = {**_TRIP_SEGMENTS, "trip_count": "bigint"}
_SESSION_GAP = f"INTERVAL {SESSION_GAP_SECONDS} SECONDS"
_SESSION_KEY = ["vehicle_id", "started_at", "ended_at"]


def _get_count_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name in ("reports", "active_reports", "trip_count")
        if name in df.columns
    ]


def _sum_deltas(entries: DataFrame) -> DataFrame:
    """Sum the deltas for each session or segment, dropping fully retracted rows."""
    count_columns = _get_count_columns(entries)
    sums = (F.sum(name).alias(name) for name in count_columns)
    return (
        entries.groupBy(*entries.drop(*count_columns).columns)
        .agg(*sums)
        .filter("reports <> 0")
    )


def _to_retractions(segments: DataFrame) -> DataFrame:
    return segments.withColumns(
        {name: -col(name) for name in _get_count_columns(segments)}
    )


def sessions_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the sessions table, partitioned by the week of ``ended_at``."""
    return MergeOnReadTable(spark, path, SESSIONS, "ended_at", _sum_deltas)


def _build_slot_segments(reports: DataFrame) -> DataFrame:
    """Pre-aggregate reports by vehicle, time slot and trip.

    The slot length equals the session gap, so a vehicle's reports in one slot share a session.
    """
    return (
        reports.groupBy(
            "vehicle_id", floor_time("timestamp", SESSION_GAP_SECONDS), "trip_id"
        )
        .agg(
            expr("min(timestamp) AS started_at"),
            expr("max(timestamp) AS ended_at"),
            expr("count(*) AS reports"),
            expr("count_if(active) AS active_reports"),
        )
        .select(*_TRIP_SEGMENTS)
    )


def _sessionize_segments(segments: DataFrame) -> DataFrame:
    """Assign session boundaries to each segment, then aggregate by session and trip.

    The window functions run on at most one row per vehicle and slot, so the sort size is
    bounded by the time range rather than by a vehicle's report volume.
    """
    slotted_segments = segments.withColumn(
        "slot", floor_time("started_at", SESSION_GAP_SECONDS)
    )
    window_spec = "PARTITION BY vehicle_id ORDER BY slot"
    prev_end = f"max(last) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    session_bounds = (
        slotted_segments.groupBy("vehicle_id", "slot")
        .agg(expr("min(started_at) AS first"), expr("max(ended_at) AS last"))
        .selectExpr("*", f"first - {prev_end} > {_SESSION_GAP} AS after_silence")
        .selectExpr("*", f"count_if(after_silence) OVER ({window_spec}) AS session")
        .selectExpr(
            "vehicle_id",
            "slot",
            "min(first) OVER (PARTITION BY vehicle_id, session) AS started_at",
            "max(last) OVER (PARTITION BY vehicle_id, session) AS ended_at",
        )
    )
    return (
        slotted_segments.drop("started_at", "ended_at")
        .join(session_bounds, ["vehicle_id", "slot"])
        .groupBy(*_SESSION_KEY, "trip_id")
        .agg(
            expr("sum(reports) AS reports"),
            expr("sum(active_reports) AS active_reports"),
        )
    )


def _find_affected_segments(reports: DataFrame, table: MergeOnReadTable) -> DataFrame:
    """Return the stored segments of sessions that the new reports could extend or merge."""
    folders = table.folders()
    since = (
        reports.selectExpr(f"min(timestamp) - {_SESSION_GAP}").first()[0]
        if folders
        else None
    )
    if since is None:
        return table.differences([])
    recent = [
        folder
        for folder in folders
        if table.week_of(folder) >= get_week_start(since.date())
    ]
    existing = table.differences(recent).filter(f"ended_at >= TIMESTAMP_NTZ '{since}'")
    vehicle_ranges = reports.groupBy(col("vehicle_id").alias("heard")).agg(
        expr(f"min(timestamp) - {_SESSION_GAP} AS since"),
        expr(f"max(timestamp) + {_SESSION_GAP} AS until"),
    )
    overlaps_range = expr(
        "vehicle_id = heard AND ended_at >= since AND started_at <= until"
    )
    return _sum_deltas(
        join_summary(existing, vehicle_ranges, overlaps_range, "left_semi")
    )


def upsert_sessions(reports: DataFrame, table_path: str, batch: Batch) -> None:
    """Retract and replace the segments and sessions affected by a batch in one atomic commit."""
    spark = reports.sparkSession
    session_table = sessions_table(spark, table_path)
    segment_table = MergeOnReadTable(
        spark, table_path, _STORED_TRIP_SEGMENTS, "ended_at", _sum_deltas, name="spells"
    )
    if session_table.includes(batch):
        return
    old = _find_affected_segments(reports, segment_table)
    new = _sessionize_segments(
        _build_slot_segments(reports).unionByName(old.select(*_TRIP_SEGMENTS))
    )
    new = new.withColumn("trip_count", expr("bigint(trip_id IS NOT NULL)"))
    segment_folders = segment_table.stage(
        _sum_deltas(new.unionByName(_to_retractions(old)))
    ).folders
    session_deltas = _sum_deltas(
        segment_table.differences(segment_folders).drop("trip_id")
    )
    session_table.publish(
        segment_folders + session_table.stage(session_deltas).folders, (), batch
    )
    segment_table.merge_appends()
    session_table.merge_appends()


def stream_vehicle_sessions(
    reports: DataFrame, table_path: str, checkpoint_path: str, once: bool = False
) -> StreamingQuery:
    """Maintain a table of vehicle sessions with report counts and distinct trip counts."""
    valid_reports = reports.filter(has_time() & non_empty("vehicle_id")).selectExpr(
        "vehicle_id", "timestamp", "active", "nullif(trip_id, '') AS trip_id"
    )

    def upsert(batch_df: DataFrame, batch: Batch) -> None:
        upsert_sessions(batch_df, table_path, batch)

    return start_batches(valid_reports, upsert, checkpoint_path, once)
