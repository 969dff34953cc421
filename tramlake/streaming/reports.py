"""Streaming jobs that maintain latest positions, deduplicated reports and stop visits.

Reports can arrive weeks late and must not be dropped, which rules out watermarks. Without them
Spark's state store would grow unbounded, so it is used only where state is bounded by fleet size.
The other jobs append only each micro-batch's changes to their own tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tramlake.functions.clock import whole_seconds_between
from tramlake.functions.transit import STOPPED_AT
from tramlake.operators.fleet import with_next_stop
from tramlake.operators.joins import join_summary
from tramlake.operators.runs import RUN_KEY, run_reports
from tramlake.runtime import shuffle_partitions_at_most
from tramlake.schemas import POSITIONS, REPORT_COLUMNS, Schema
from tramlake.sources.tables import MergeOnReadTable, StoredTable, WeeklyTable
from tramlake.sources.versions import Batch
from tramlake.streaming.runner import start_batches, find_affected_folders

STOP_VISITS: Schema = {
    "vehicle_id": "string",
    "trip_id": "string",
    "service_date": "date",
    "stop_sequence": "int",
    "stop_id": "int",
    "stop_name": "string",
    "arrived_at": "timestamp_ntz",
    "last_seen": "timestamp_ntz",
    "dwell_seconds": "bigint",
}
_VISIT_KEY = [*RUN_KEY, "stop_sequence", "stop_id"]


def latest_positions_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of each vehicle's latest position and total ``reports`` count."""
    return StoredTable(spark, path, {**POSITIONS, "reports": "bigint"})


def upsert_latest_positions(updates: DataFrame, table_path: str, batch: Batch) -> None:
    """Upsert ``updates`` into the latest positions table by ``vehicle_id``."""
    table = latest_positions_table(updates.sparkSession, table_path)
    updates.persist()
    try:
        # Always materialize the batch, even on replay, or the streaming state will not advance.
        if updates.count():
            unchanged = table.read().join(updates, "vehicle_id", "left_anti")
            table.replace(updates.unionByName(unchanged).hint("rebalance"), batch)
    finally:
        updates.unpersist()


def stream_latest_positions(
    reports: DataFrame,
    table_path: str,
    checkpoint_path: str,
    once: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain each vehicle's latest position, using one row of state per vehicle.

    Spark fixes the state partition count on the first run, defaulting to the session's shuffle
    partitions. ``state_partitions`` caps it, since every partition is checkpointed on each batch.
    """
    latest_expr = f"max_by(struct({', '.join(POSITIONS)}), (timestamp, id)) AS newest"
    updates = (
        reports.groupBy("vehicle_id")
        .agg(expr(latest_expr), expr("count(*) AS reports"))
        .select("newest.*", "reports")
    )

    def upsert(batch_df: DataFrame, batch: Batch) -> None:
        upsert_latest_positions(batch_df, table_path, batch)

    start = partial(
        start_batches, updates, upsert, checkpoint_path, once, output_mode="update"
    )
    if state_partitions is None:
        return start()
    with shuffle_partitions_at_most(reports.sparkSession, state_partitions):
        return start()


def distinct_reports_table(spark: SparkSession, path: str) -> WeeklyTable:
    """Return the table of deduplicated reports, which excludes delivery IDs."""
    return WeeklyTable(spark, path, {name: POSITIONS[name] for name in REPORT_COLUMNS})


def append_new_reports(reports: DataFrame, table_path: str, batch: Batch) -> None:
    """Deduplicate and append reports, checking only stored rows with matching timestamps."""
    table = distinct_reports_table(reports.sparkSession, table_path)
    combined = reports.selectExpr(*REPORT_COLUMNS, "false AS is_stored")
    if folders := find_affected_folders(table, reports, "timestamp"):
        timestamps = reports.select("timestamp").distinct()
        existing = join_summary(
            table.scan(folders), timestamps, "timestamp", "left_semi"
        )
        combined = combined.unionByName(
            existing.selectExpr(*REPORT_COLUMNS, "true AS is_stored")
        )
    deduped = combined.groupBy(*REPORT_COLUMNS).agg(
        expr("bool_or(is_stored) AS seen_before")
    )
    table.append(deduped.filter("NOT seen_before"), batch)
    table.merge_appends()


def stream_dedupe_reports(
    reports: DataFrame, table_path: str, checkpoint_path: str, once: bool = False
) -> StreamingQuery:
    """Deduplicate a stream of reports into a table, regardless of how late duplicates arrive."""

    def append(batch_df: DataFrame, batch: Batch) -> None:
        append_new_reports(batch_df, table_path, batch)

    return start_batches(reports, append, checkpoint_path, once)


def _aggregate_visits(sightings: DataFrame) -> DataFrame:
    """Aggregate to one row per visit, with its arrival, last-seen and dwell times."""
    return sightings.groupBy(*_VISIT_KEY).agg(
        expr("max_by(stop_name, last_seen) AS stop_name"),
        expr("min(arrived_at) AS arrived_at"),
        expr("max(last_seen) AS last_seen"),
        whole_seconds_between("min(arrived_at)", "max(last_seen)").alias(
            "dwell_seconds"
        ),
    )


def stop_visits_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the stop visits table, partitioned by the week of ``service_date``."""
    return MergeOnReadTable(spark, path, STOP_VISITS, "service_date", _aggregate_visits)


def upsert_stop_visits(
    sightings: DataFrame, stops: DataFrame, table_path: str, batch: Batch
) -> None:
    """Upsert stop visits by appending the batch's partial aggregates, which are merged on read."""
    table = stop_visits_table(sightings.sparkSession, table_path)
    enriched = with_next_stop(sightings, stops).withColumnRenamed(
        "next_stop_name", "stop_name"
    )
    table.append(_aggregate_visits(enriched), batch)
    table.merge_appends()


def stream_stop_visits(
    reports: DataFrame,
    stops: DataFrame,
    table_path: str,
    checkpoint_path: str,
    once: bool = False,
) -> StreamingQuery:
    """Maintain a table of stop visits and their observed dwell times."""
    is_at_stop = (
        f"current_status = {STOPPED_AT}"
        " AND current_stop_sequence IS NOT NULL AND stop_id IS NOT NULL"
    )
    stop_reports = run_reports(reports.filter(is_at_stop)).selectExpr(
        *RUN_KEY,
        "current_stop_sequence AS stop_sequence",
        "stop_id",
        "timestamp AS arrived_at",
        "timestamp AS last_seen",
    )

    def upsert(batch_df: DataFrame, batch: Batch) -> None:
        upsert_stop_visits(batch_df, stops, table_path, batch)

    return start_batches(stop_reports, upsert, checkpoint_path, once)
