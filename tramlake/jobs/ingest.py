"""Load positions into the hot table from landed polls, a decoded backlog or historical data."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr

from tramlake.functions.clock import utc_time, week_start
from tramlake.operators import fleet
from tramlake.operators.ordering import with_row_number
from tramlake.operators.positions import (
    REJECT_KEY,
    REJECTS,
    accepted_positions,
    validate_entities,
    validate_feeds,
    rejected_positions,
)
from tramlake.runtime import run_concurrently, repartition_if_small
from tramlake.schemas import HOME_TIME_ZONE, POSITION_KEY, Schema
from tramlake.sources.feed import decode_feeds
from tramlake.sources.json_lines import export_json
from tramlake.sources.tables import (
    StagedWrite,
    StoredTable,
    WeeklyTable,
    hot_table,
    partition_of,
)
from tramlake.sources.versions import Batch, ConflictError, current_version

log = logging.getLogger(__name__)

# Live polls, backlog polls and raw files are numbered independently, so each has its own id space.
LIVE_SOURCE = 0
BACKLOG_SOURCE = 1
FILE_SOURCE = 2

_LANDED_FILES_SCHEMA: Schema = {
    "landed_at": "timestamp_ntz",
    "path": "string",
    "poll_id": "bigint",
}
_FILE_KEY = ["landed_at", "path"]
_POLL_COUNTER = "polls"


class IngestResult(NamedTuple):
    """Row counts appended to the position and quarantine tables; both 0 for a replayed batch."""

    written: int
    rejected: int


def quarantine_table(spark: SparkSession, table_path: str) -> StoredTable:
    """Return the table of polls and positions rejected from ``table_path``, with the reasons."""
    return StoredTable(spark, f"{table_path}/quarantine", REJECTS, rising_key="poll_id")


def _as_batch(batch_id: Batch | str) -> Batch:
    return Batch(batch_id) if isinstance(batch_id, str) else batch_id


def _drop_existing_keys(
    staged: StagedWrite, table: StoredTable, key: Sequence[str]
) -> StagedWrite:
    """Drop rows whose keys already exist in the table, restaging only in that rare case.

    Keys increase with each poll, so the minimum new key prunes nearly all folders and row groups.
    """
    partitions = {partition_of(folder) for folder in staged.folders}
    candidate_folders = table.folders_reaching(staged.lowest)
    folders = [
        folder for folder in candidate_folders if partition_of(folder) in partitions
    ]
    if not folders:
        return staged
    new = table.scan(staged.folders).alias("new")
    stored = (
        table.scan(folders)
        .filter(col(table.rising_key) >= staged.lowest)
        .alias("stored")
    )
    join_condition = expr(" AND ".join(f"new.{name} <=> stored.{name}" for name in key))
    if not stored.join(new, join_condition, "left_semi").count():
        return staged
    return table.stage(new.join(stored, join_condition, "left_anti"))


def _append_new_rows(
    rows: DataFrame, table: StoredTable, key: Sequence[str], batch: Batch
) -> int:
    if table.includes(batch):
        return 0
    staged = _drop_existing_keys(table.stage(rows), table, key)
    if not table.publish(staged.folders, (), batch):
        return 0
    table.merge_appends()
    return staged.row_count


def append_positions(
    positions: DataFrame, table_path: str, batch_id: Batch | str
) -> int:
    """Append rows to weekly partitions by event time and return the number of new rows.

    Replayed batches and rows whose keys already exist are skipped. Appends are compacted as they
    accumulate, so the cost per batch stays constant throughout the week.
    """
    table = hot_table(positions.sparkSession, table_path)
    return _append_new_rows(positions, table, POSITION_KEY, _as_batch(batch_id))


def _is_replay(spark: SparkSession, table_path: str, batch: Batch) -> bool:
    tables = hot_table(spark, table_path), quarantine_table(spark, table_path)
    return all(table.includes(batch) for table in tables)


def _write_positions_and_quarantine(
    valid: DataFrame, invalid: DataFrame, table_path: str, batch: Batch
) -> IngestResult:
    """Write both tables. Each tracks the batch separately, so a replay repairs a partial write."""
    spark = valid.sparkSession
    quarantine = quarantine_table(spark, table_path)
    writes = [
        partial(append_positions, valid, table_path, batch),
        partial(
            _append_new_rows, invalid.hint("rebalance"), quarantine, REJECT_KEY, batch
        ),
    ]
    written, rejected = run_concurrently(spark, writes)
    log.info(
        "wrote %d positions to %s and quarantined %d", written, table_path, rejected
    )
    return IngestResult(written, rejected)


def _deduplicate_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate by poll id. Duplicates are rare, so check first to avoid shuffling payloads."""
    duplicate_ids = polls.groupBy("poll_id").count().filter("count > 1")
    return polls if duplicate_ids.isEmpty() else polls.dropDuplicates(["poll_id"])


def ingest_positions(
    polls: DataFrame,
    table_path: str,
    batch_id: Batch | str,
    time_zone: str = HOME_TIME_ZONE,
    source: int = LIVE_SOURCE,
) -> IngestResult:
    """Decode polls, append their positions and quarantine malformed or invalid records."""
    batch = _as_batch(batch_id)
    if _is_replay(polls.sparkSession, table_path, batch):
        return IngestResult(0, 0)
    feeds = decode_feeds(repartition_if_small(_deduplicate_polls(polls)))
    validated = validate_feeds(feeds, time_zone, source).persist()
    try:
        return _write_positions_and_quarantine(
            accepted_positions(validated),
            rejected_positions(validated),
            table_path,
            batch,
        )
    finally:
        validated.unpersist()


def _assign_poll_ids(files: DataFrame, table_path: str) -> DataFrame:
    """Assign sequential poll ids to new files in landing order; known files keep their ids."""
    registry = WeeklyTable(
        files.sparkSession, f"{table_path}/landed", _LANDED_FILES_SCHEMA, "landed_at"
    )
    last_poll_id = current_version(registry.root).batches.get(_POLL_COUNTER, 0)
    weeks = files.agg(collect_set(week_start("landed_at"))).first()[0]
    new = (
        files.select(*_FILE_KEY)
        .distinct()
        .join(registry.scan_weeks(weeks), _FILE_KEY, "anti")
    )
    numbered = with_row_number(
        new, [], _FILE_KEY, "poll_id", bounded_by=files.select(*_FILE_KEY)
    )
    staged = registry.stage(
        numbered.withColumn("poll_id", col("poll_id") + last_poll_id)
    )
    counter = Batch(_POLL_COUNTER, last_poll_id + staged.row_count)
    if staged.row_count and not registry.publish(staged.folders, (), counter):
        raise ConflictError(f"another job is numbering the files of {table_path}")
    registry.merge_appends()
    return registry.scan_weeks(weeks)


def ingest_files(
    files: DataFrame,
    table_path: str,
    batch_id: Batch | str,
    time_zone: str = HOME_TIME_ZONE,
) -> IngestResult:
    """Ingest ``binaryFile`` rows of responses that were saved as ``FEED/NAME``.

    A file registry stored with the table assigns poll ids, so position ids increase with landing
    time and are stable across redeliveries. Only one job at a time may load a table this way.
    """
    landed = files.withColumn("landed_at", utc_time("modificationTime"))
    polls = landed.join(_assign_poll_ids(landed, table_path), _FILE_KEY).selectExpr(
        "poll_id",
        "split_part(path, '/', -2) AS feed",
        "modificationTime AS polled_at",
        "content AS payload",
    )
    return ingest_positions(polls, table_path, batch_id, time_zone, FILE_SOURCE)


def backfill_positions(
    entities: DataFrame,
    table_path: str,
    batch_id: Batch | str,
    time_zone: str = HOME_TIME_ZONE,
    source: int = BACKLOG_SOURCE,
) -> IngestResult:
    """Deduplicate and append a backlog of decoded entities."""
    batch = _as_batch(batch_id)
    if _is_replay(entities.sparkSession, table_path, batch):
        return IngestResult(0, 0)
    validated = validate_entities(repartition_if_small(entities), time_zone, source)
    valid = accepted_positions(validated)
    invalid = rejected_positions(validated)
    return _write_positions_and_quarantine(
        valid.distinct(), invalid.distinct(), table_path, batch
    )


def publish_live_map(
    table_path: str, stops: DataFrame, routes: DataFrame, export_path: str
) -> DataFrame:
    """Export the current vehicles as JSON and return them. Only the latest week is read."""
    recent = hot_table(stops.sparkSession, table_path).newest_week()
    vehicles = fleet.current_vehicles(recent, stops, routes)
    export_json(vehicles, export_path)
    return vehicles
