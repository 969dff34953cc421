"""Weekly partition lifecycle: compact closed weeks, archive expired ones and restore on demand."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import col, expr

from tramlake.functions import clock
from tramlake.operators.feed_health import (
    SIZE_STATISTICS,
    TIME_COVERAGE,
    describe_snapshots,
    rows_per_timestamp,
)
from tramlake.operators.tiers import (
    RETENTION_WEEKS,
    first_retained_week,
    history_between,
    get_week_start,
)
from tramlake.schemas import POSITION_KEY, POSITIONS, STORED_POSITIONS
from tramlake.sources.tables import StagedWrite, WeeklyTable, cold_archive, hot_table
from tramlake.sources.versions import ConflictError

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20
# One task sorts each file, and rows take about ten times their stored size in memory.
TARGET_FILE_ROWS = 2_000_000
_MAX_CONFLICT_RETRIES = 2


class VerificationError(RuntimeError):
    """Staged rows failed checksum verification. Nothing was published."""


class ArchiveResult(NamedTuple):
    """The number of weeks and rows moved by one archive run."""

    weeks_exported: int
    rows_exported: int


def _checksum() -> list[Column]:
    """Return aggregates for the row count and an order-independent digest of all values."""
    values = ", ".join(f"{name}, {name} IS NULL" for name in STORED_POSITIONS)
    return [
        expr("count(*) AS row_count"),
        expr(f"bit_xor(xxhash64({values})) AS digest"),
    ]


def _week_checksums(positions: DataFrame) -> set[tuple[date, int, int]]:
    return set(
        map(tuple, positions.groupBy(clock.week_start()).agg(*_checksum()).collect())
    )


def _stage_and_verify(
    df: DataFrame,
    table: WeeklyTable,
    stage: Callable[[DataFrame], StagedWrite],
    *metrics: Column,
) -> tuple[StagedWrite, dict[str, int]]:
    """Stage ``df``, verify its checksum on read-back, and return the write and its ``metrics``.

    The checksum is observed during the write. A task retried after executor loss double-counts
    its rows, so on a mismatch the checksums are recomputed per week before raising an error.
    """
    observation = Observation()
    staged = stage(df.observe(observation, *_checksum(), *metrics))
    staged_checksum = table.scan(staged.folders).agg(*_checksum()).first().asDict()
    if staged_checksum.items() <= observation.get.items():
        return staged, observation.get
    actual = _week_checksums(table.scan(staged.folders))
    expected = _week_checksums(df)
    if weeks := sorted({str(week) for week, *_ in actual ^ expected}):
        raise VerificationError(
            f"rows changed on the way in the weeks of {', '.join(weeks)}"
        )
    return staged, df.agg(*_checksum(), *metrics).first().asDict()


def expired_weeks(
    hot: WeeklyTable, as_of: date, retention_weeks: int = RETENTION_WEEKS
) -> list[date]:
    """Return the start dates (Mondays) of the table's weeks that are past retention on ``as_of``."""
    return [
        week
        for week in hot.weeks()
        if week < first_retained_week(as_of, retention_weeks)
    ]


def _move_weeks(
    hot: WeeklyTable, archive: WeeklyTable, weeks: Sequence[date]
) -> ArchiveResult:
    if not weeks:
        return ArchiveResult(0, 0)
    hot_folders = hot.week_folders(weeks)
    archive_folders = archive.week_folders(weeks)
    exported = hot.scan(hot_folders).selectExpr(*STORED_POSITIONS, "true AS is_hot")
    archived = archive.scan(archive_folders).selectExpr(
        *STORED_POSITIONS, "false AS is_hot"
    )
    merged = exported.unionByName(archived.join(exported, POSITION_KEY, "left_anti"))

    moved_count = expr("count_if(is_hot) AS moved")
    staged, metrics = _stage_and_verify(merged, archive, archive.stage, moved_count)
    archive.publish(add=staged.folders, drop=archive_folders)
    hot.publish(drop=hot_folders)
    log.info(
        "archived %d weeks with %d rows of %s",
        len(weeks),
        metrics["moved"],
        hot.root.path,
    )
    return ArchiveResult(len(weeks), metrics["moved"])


def archive_expired_weeks(
    spark: SparkSession,
    hot_path: str,
    archive_path: str,
    as_of: date,
    retention_weeks: int = RETENTION_WEEKS,
) -> ArchiveResult:
    """Move every expired week from the hot table into the archive.

    Hot rows are upserted into the archive on ``(id, timestamp)``. The merged weeks are read
    back, verified and published before the exported folders are dropped from the hot table.
    Rows that arrive during the run are left for the next one, and a run that fails at any step
    is safe to rerun. The job retries automatically if ingestion concurrently compacts the
    folders being moved.
    """
    hot = hot_table(spark, hot_path)
    archive = cold_archive(spark, archive_path)
    for _ in range(_MAX_CONFLICT_RETRIES):
        with suppress(ConflictError):
            return _move_weeks(hot, archive, expired_weeks(hot, as_of, retention_weeks))
    return _move_weeks(hot, archive, expired_weeks(hot, as_of, retention_weeks))


def profile_stored_archive(
    spark: SparkSession, archive_path: str, iso_year: int | None = None
) -> DataFrame:
    """Profile archive volume, time coverage and snapshot sizes for one ISO year or every year.

    Only published folders of the requested year are scanned. Years without files are omitted
    from the result.
    """
    archive = cold_archive(spark, archive_path)
    weeks = [
        week for week in archive.weeks() if iso_year in (None, week.isocalendar().year)
    ]
    folders = archive.week_folders(weeks)
    volume_aggs = [expr("count(DISTINCT iso_week) AS weeks"), expr("count(*) AS files")]
    sizes = rows_per_timestamp(archive.scan(folders)).withColumn(
        "iso_year", clock.iso_year()
    )
    return (
        archive.data_files(folders)
        .groupBy("iso_year")
        .agg(*volume_aggs)
        .join(describe_snapshots(sizes, "iso_year"), "iso_year")
        .selectExpr(
            "iso_year",
            "weeks",
            "files",
            "total_rows",
            *TIME_COVERAGE,
            "snapshots AS unique_timestamps",
            *SIZE_STATISTICS,
        )
    )


def weekly_file_stats(table: WeeklyTable, folders: list[str]) -> DataFrame:
    """Return the number of data ``files`` and ``bytes`` per week, using only the file listing."""
    size_aggs = [expr("count(*) AS files"), expr("sum(length) AS bytes")]
    return table.data_files(folders).groupBy("week_start").agg(*size_aggs)


def _target_file_count(week: Row, file_bytes: int, file_rows: int) -> int:
    """Return a file count meeting both limits; always reduce it below half of ``file_bytes``."""
    file_count = max(
        math.ceil(week.bytes / file_bytes), math.ceil(week.rows / file_rows)
    )
    return (
        min(file_count, week.files - 1) if 2 * week.bytes < file_bytes else file_count
    )


def compact_closed_weeks(
    spark: SparkSession,
    hot_path: str,
    as_of: date,
    file_bytes: int = TARGET_FILE_BYTES,
    file_rows: int = TARGET_FILE_ROWS,
) -> list[date]:
    """Compact fragmented weeks before the week of ``as_of`` into fewer, time-sorted files.

    Each file holds about ``file_bytes`` or ``file_rows``, whichever limit is reached first. The
    new files are verified before they atomically replace the old ones. Returns the weeks that
    were rewritten.
    """
    hot = hot_table(spark, hot_path)
    closed = hot.week_folders(
        [week for week in hot.weeks() if week < get_week_start(as_of)]
    )
    counts = hot.scan(closed).groupBy("week_start").agg(expr("count(*) AS rows"))
    target_counts = {
        week.week_start: file_count
        for week in weekly_file_stats(hot, closed)
        .filter("files > 1")
        .join(counts, "week_start")
        .collect()
        if (file_count := _target_file_count(week, file_bytes, file_rows)) < week.files
    }
    if not target_counts:
        return []
    folders = [folder for folder in closed if hot.week_of(folder) in target_counts]
    stage = partial(hot.stage_in_files, files=target_counts, key=POSITION_KEY)
    staged, _ = _stage_and_verify(hot.scan(folders), hot, stage)
    hot.publish(add=staged.folders, drop=folders)
    return sorted(target_counts)


def compaction_report(
    spark: SparkSession, hot_path: str, folders_before: list[str], as_of: date
) -> DataFrame:
    """Report each week's stored row statistics and its file counts before and after compaction."""
    hot = hot_table(spark, hot_path)
    before = weekly_file_stats(hot, folders_before).selectExpr(
        "week_start", "files AS files_before"
    )
    after = weekly_file_stats(hot, hot.folders()).selectExpr(
        "week_start", "files AS files_after"
    )
    row_stats = (
        hot.read()
        .groupBy("week_start")
        .agg(
            (col("week_start") < get_week_start(as_of)).alias("closed"),
            expr("count(*) AS row_count"),
            expr("count(DISTINCT vehicle_id) AS vehicle_count"),
            expr("min(timestamp) AS first_timestamp"),
            expr("max(timestamp) AS last_timestamp"),
        )
    )
    return row_stats.join(before, "week_start", "left").join(after, "week_start")


def restore_weeks(
    hot: DataFrame, archive: DataFrame, weeks: Sequence[date], target_path: str
) -> WeeklyTable:
    """Copy consecutive weeks, identified by their Mondays, from both tiers to a working table.

    Existing partitions for these weeks are overwritten, so the restore is idempotent.
    """
    target = WeeklyTable(hot.sparkSession, target_path, {**POSITIONS, "tier": "string"})
    history = history_between(hot, archive, weeks[0], weeks[-1] + timedelta(weeks=1))
    target.rewrite(target.week_folders(weeks), history)
    return target
