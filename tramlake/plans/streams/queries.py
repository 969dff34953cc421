"""Queries that replay stored data through the streaming jobs, restarting between batches."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tramlake.jobs.ingest import quarantine_table
from tramlake.operators.positions import late_arrivals
from tramlake.runtime import scratch_path
from tramlake.schemas import POSITION_KEY, POSITIONS
from tramlake.sources.inputs import read_table
from tramlake.sources.tables import hot_table
from tramlake.streaming import ingest, reports, route_windows, sessions
from tramlake.streaming.runner import replay


def _replay_polls(spark: SparkSession, data_dir: str) -> str:
    table_path = scratch_path(spark, "positions")
    job = partial(ingest.stream_positions, table_path=table_path)
    replay(read_table(spark, data_dir, "feed_polls"), ["poll_id"], job)
    return table_path


def _replay_reports(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    columns: Collection[str] = POSITIONS,
) -> str:
    table_path = scratch_path(spark, "stream-results")
    required_columns = [
        name for name in POSITIONS if name in columns or name in POSITION_KEY
    ]
    history = read_table(spark, data_dir, "vehicles").select(*required_columns)
    replay(history, POSITION_KEY, partial(job, table_path=table_path))
    return table_path


def stream_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions table built by streaming ingestion of the feed polls."""
    return hot_table(spark, _replay_polls(spark, data_dir)).read().drop("polled_at")


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polls and positions rejected by streaming ingestion, with rejection reasons."""
    quarantine = quarantine_table(spark, _replay_polls(spark, data_dir))
    return quarantine.read().drop("source", "polled_at", "content")


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly partitions of streamed positions, with counts of late-arriving rows."""
    return late_arrivals(hot_table(spark, _replay_polls(spark, data_dir)).read())


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's latest position from a stream of out-of-order reports."""
    parallelism = spark.sparkContext.defaultParallelism
    job = partial(reports.stream_latest_positions, state_partitions=parallelism)
    table_path = _replay_reports(spark, data_dir, job)
    return reports.latest_positions_table(spark, table_path).read()


def stream_dedupe_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed reports that were delivered more than once."""
    table_path = _replay_reports(spark, data_dir, reports.stream_dedupe_reports)
    return reports.distinct_reports_table(spark, table_path).read().drop("week_start")


def stream_stop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stop visits and their dwell times from streamed reports."""
    job = partial(
        reports.stream_stop_visits, stops=read_table(spark, data_dir, "stops")
    )
    columns = [
        "vehicle_id",
        "trip_id",
        "current_stop_sequence",
        "current_status",
        "stop_id",
    ]
    table_path = _replay_reports(spark, data_dir, job, columns)
    return reports.stop_visits_table(spark, table_path).read().drop("week_start")


def stream_route_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vehicles and speed per route over sliding fifteen-minute windows."""
    job = partial(
        route_windows.stream_route_windows, routes=read_table(spark, data_dir, "routes")
    )
    table_path = _replay_reports(
        spark, data_dir, job, ["vehicle_id", "route_id", "speed_mph"]
    )
    return (
        route_windows.route_windows_table(spark, table_path).read().drop("week_start")
    )


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed reports into periods of activity per vehicle."""
    job = sessions.stream_vehicle_sessions
    table_path = _replay_reports(
        spark, data_dir, job, ["vehicle_id", "active", "trip_id"]
    )
    return sessions.sessions_table(spark, table_path).read().drop("week_start")
