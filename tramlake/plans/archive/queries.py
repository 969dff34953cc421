"""Queries for retention, the cold archive and legacy export files."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tramlake.jobs import exports as export_jobs
from tramlake.jobs import retention
from tramlake.operators import exports, tiers
from tramlake.runtime import run_concurrently, scratch_path
from tramlake.sources.inputs import read_table, read_tables, read_weeks
from tramlake.sources.tables import WeeklyTable, cold_archive, hot_table

EXAMPLE_AS_OF = date(2026, 1, 21)
EXAMPLE_FIRST_WEEK = date.fromisocalendar(2025, 50, 1)
EXAMPLE_LAST_WEEK = date.fromisocalendar(2026, 1, 1)
EXAMPLE_YEAR = 2025


def _create_tier_tables(
    spark: SparkSession, data_dir: str
) -> tuple[WeeklyTable, WeeklyTable]:
    hot_rows, archived_rows = read_tables(
        spark, data_dir, "vehicles", "vehicle_archive"
    )
    hot = hot_table(spark, scratch_path(spark, "positions"))
    archive = cold_archive(spark, scratch_path(spark, "archive"))
    run_concurrently(
        spark, [partial(hot.append, hot_rows), partial(archive.append, archived_rows)]
    )
    return hot, archive


def week_catalog(
    spark: SparkSession,
    data_dir: str,
    as_of: date = EXAMPLE_AS_OF,
    retention_weeks: int = tiers.RETENTION_WEEKS,
) -> DataFrame:
    """List the hot table's weeks with their bounds, labels, row counts and expiry status."""
    return tiers.week_catalog(
        read_table(spark, data_dir, "vehicles"), as_of, retention_weeks
    )


def archive_expired_weeks(
    spark: SparkSession,
    data_dir: str,
    as_of: date = EXAMPLE_AS_OF,
    retention_weeks: int = tiers.RETENTION_WEEKS,
) -> DataFrame:
    """Archive expired weeks using scratch copies of both tiers and report weekly row counts."""
    hot, archive = _create_tier_tables(spark, data_dir)
    hot_before = hot.read()
    retention.archive_expired_weeks(
        spark, hot.root.path, archive.root.path, as_of, retention_weeks
    )
    return tiers.build_archive_report(
        hot_before, hot.read(), archive.read(), as_of, retention_weeks
    )


def archive_and_profile(
    spark: SparkSession,
    data_dir: str,
    as_of: date = EXAMPLE_AS_OF,
    retention_weeks: int = tiers.RETENTION_WEEKS,
    iso_year: int | None = None,
) -> DataFrame:
    """Archive expired weeks using scratch copies of both tiers and profile each archived year."""
    hot, archive = _create_tier_tables(spark, data_dir)
    retention.archive_expired_weeks(
        spark, hot.root.path, archive.root.path, as_of, retention_weeks
    )
    return retention.profile_stored_archive(spark, archive.root.path, iso_year)


def reconcile_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per week, whether every hot row has an identical copy in the archive."""
    return tiers.reconcile_archive(
        *read_tables(spark, data_dir, "vehicles", "vehicle_archive")
    )


def restore_archived_weeks(
    spark: SparkSession,
    data_dir: str,
    first_week: date = EXAMPLE_FIRST_WEEK,
    last_week: date = EXAMPLE_LAST_WEEK,
) -> DataFrame:
    """Restore a range of weeks from both tiers into a scratch table and read it back."""
    weeks = tiers.week_starts_between(first_week, last_week)
    hot = read_weeks(spark, data_dir, "vehicles", weeks)
    archive = read_weeks(spark, data_dir, "vehicle_archive", weeks)
    restored = retention.restore_weeks(
        hot, archive, weeks, scratch_path(spark, "restored-weeks")
    )
    return restored.read().drop("week_start")


def archive_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export file's size, row count and columns, flagging empty or unreadable files."""
    return exports.archive_file_stats(read_table(spark, data_dir, "archive_files"))


def archive_file_samples(
    spark: SparkSession, data_dir: str, rows: int = exports.PREVIEW_ROWS
) -> DataFrame:
    """Preview the first rows of each export file."""
    return exports.archive_file_samples(
        read_table(spark, data_dir, "archive_files"), rows
    )


def profile_archive(
    spark: SparkSession, data_dir: str, year: int = EXAMPLE_YEAR
) -> DataFrame:
    """Profile data volume, time coverage and snapshot sizes for one year of exports."""
    files = read_table(spark, data_dir, "archive_files")
    return export_jobs.profile_archive(
        files, year, scratch_path(spark, "skipped-objects")
    ).rows


def union_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite all exports as one table with a unified schema and read it back."""
    files = read_table(spark, data_dir, "archive_files")
    target_path = scratch_path(spark, "unified-exports")
    return export_jobs.union_archives(
        files, target_path, f"{target_path}/skipped-objects"
    ).rows
