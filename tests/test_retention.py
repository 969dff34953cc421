"""Tests that archiving, compacting and restoring weekly partitions never lose or duplicate rows."""

from datetime import date

import pytest

from tests.builders import make_dataframe, make_position
from tests.compare import assert_matches_sql, assert_same_rows, collect_records
from tramlake.jobs import retention
from tramlake.operators.tiers import week_starts_between, week_catalog
from tramlake.plans.archive import queries
from tramlake.plans.catalog import read_sibling_sql
from tramlake.sources.tables import (
    IsoWeekTable,
    StoredTable,
    WeeklyTable,
    cold_archive,
    hot_table,
)

AS_OF = date(2026, 1, 21)


@pytest.fixture
def tiers(spark, tmp_path):
    """Return a hot table with two expired weeks and an archive with a stale version of one row."""
    hot = hot_table(spark, f"{tmp_path}/hot")
    archive = cold_archive(spark, f"{tmp_path}/cold")
    hot_rows = [
        make_position("timeless", "1969-12-31 16:00"),
        make_position("corrected", "2026-01-04 23:59:59", id=7),
        make_position("recent", "2026-01-05 00:00"),
    ]
    archived_rows = [
        make_position("outdated", "2026-01-04 23:59:59", id=7),
        make_position("same id", "2026-01-03 10:00", id=7),
        make_position("other week", "2025-11-03 10:00"),
    ]
    hot.append(make_dataframe(spark, "vehicles", hot_rows))
    archive.append(make_dataframe(spark, "vehicles", archived_rows))
    return hot, archive


def run_archive(hot, archive):
    return retention.archive_expired_weeks(
        hot.spark, hot.root.path, archive.root.path, AS_OF
    )


def read_vehicle_ids(table):
    return sorted(row.vehicle_id for row in table.read().collect())


def assert_archived(hot, archive):
    assert read_vehicle_ids(hot) == ["recent"]
    assert read_vehicle_ids(archive) == [
        "corrected",
        "other week",
        "same id",
        "timeless",
    ]


def stop_job(*_arguments, **_options):
    raise InterruptedError


def test_expired_weeks_are_upserted_into_archive_idempotently(tiers):
    hot, archive = tiers
    unaffected_folders = archive.week_folders([date(2025, 11, 3)])
    assert run_archive(hot, archive) == (2, 2)
    assert run_archive(hot, archive) == (0, 0)
    assert_archived(hot, archive)
    assert archive.week_folders([date(2025, 11, 3)]) == unaffected_folders


def test_rerun_recovers_from_failure_between_export_and_drop(tiers, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(WeeklyTable, "publish", stop_job)
        patch.setattr(IsoWeekTable, "publish", StoredTable.publish)
        with pytest.raises(InterruptedError):
            run_archive(*tiers)
    assert all("corrected" in read_vehicle_ids(table) for table in tiers)
    run_archive(*tiers)
    assert_archived(*tiers)


def test_row_appended_during_export_stays_in_hot_table(spark, tiers, monkeypatch):
    hot, archive = tiers

    def publish_with_concurrent_append(table, **changes):
        hot.append(
            make_dataframe(
                spark, "vehicles", [make_position("late", "2026-01-01 10:00")]
            )
        )
        return StoredTable.publish(table, **changes)

    monkeypatch.setattr(IsoWeekTable, "publish", publish_with_concurrent_append)
    run_archive(hot, archive)
    assert read_vehicle_ids(hot) == ["late", "recent"]


def test_nothing_is_dropped_when_archive_verification_fails(tiers, monkeypatch):
    def stage_altered_rows(table, df):
        return StoredTable.stage(table, df.replace("corrected", "altered"))

    monkeypatch.setattr(IsoWeekTable, "stage", stage_altered_rows)
    folders_before = [table.folders() for table in tiers]
    with pytest.raises(retention.VerificationError, match="2025-12-29"):
        run_archive(*tiers)
    assert [table.folders() for table in tiers] == folders_before


def test_weeks_expire_in_chronological_not_lexicographic_order(spark):
    rows = [
        make_position("v", str(date.fromisocalendar(2025, week, 3)))
        for week in range(1, 11)
    ]
    catalog = week_catalog(make_dataframe(spark, "vehicles", rows), date(2025, 3, 5))
    assert sorted(row.iso_week for row in catalog.filter("expired").collect()) == [
        *range(1, 8)
    ]


def test_restore_is_idempotent_and_preserves_other_weeks(tiers, tmp_path):
    def restore(day):
        sources = (table.read() for table in tiers)
        return retention.restore_weeks(
            *sources, week_starts_between(day, day), f"{tmp_path}/work"
        )

    restore(date(2025, 11, 5))
    restore(date(2026, 1, 1))
    assert_same_rows(
        restore(date(2026, 1, 1)).read().select("vehicle_id", "tier"),
        [("corrected", "both"), ("same id", "archive"), ("other week", "archive")],
    )


@pytest.fixture
def fragmented(spark, tmp_path):
    """Return a hot table built from four appends, each spanning a closed week and the open week."""
    hot = hot_table(spark, str(tmp_path))
    for _ in range(4):
        rows = [
            make_position("v", f"2026-01-{day} 10:00")
            for day in (13, 20)
            for _ in range(25)
        ]
        hot.append(make_dataframe(spark, "vehicles", rows))
    return hot


def files_per_week(table):
    file_stats = retention.weekly_file_stats(table, table.folders()).orderBy(
        "week_start"
    )
    return [row.files for row in file_stats.collect()]


def test_compaction_merges_closed_weeks_only(spark, fragmented):
    rows_before = collect_records(fragmented.read())
    path = fragmented.root.path
    assert retention.compact_closed_weeks(spark, path, AS_OF) == [date(2026, 1, 12)]
    assert retention.compact_closed_weeks(spark, path, AS_OF) == []
    assert files_per_week(fragmented) == [1, 4]
    assert_same_rows(fragmented.read(), rows_before)


def test_large_week_is_compacted_into_several_files(spark, fragmented):
    closed_folders = fragmented.week_folders([date(2026, 1, 12)])
    week_bytes = retention.weekly_file_stats(fragmented, closed_folders).first().bytes
    retention.compact_closed_weeks(
        spark, fragmented.root.path, AS_OF, file_bytes=week_bytes // 2 + 1
    )
    assert files_per_week(fragmented) == [2, 4]


def test_compaction_splits_highly_compressible_week_by_row_count(spark, fragmented):
    rows_before = collect_records(fragmented.read())
    retention.compact_closed_weeks(spark, fragmented.root.path, AS_OF, file_rows=50)
    assert files_per_week(fragmented) == [2, 4]
    assert_same_rows(fragmented.read(), rows_before)


def test_compaction_reduces_file_count_of_small_week_regardless_of_row_count(
    spark, fragmented
):
    retention.compact_closed_weeks(spark, fragmented.root.path, AS_OF, file_rows=1)
    assert files_per_week(fragmented) == [3, 4]


def test_interrupted_compaction_leaves_table_unchanged(spark, fragmented, monkeypatch):
    monkeypatch.setattr(WeeklyTable, "publish", stop_job)
    with pytest.raises(InterruptedError):
        retention.compact_closed_weeks(spark, fragmented.root.path, AS_OF)
    assert files_per_week(fragmented) == [4, 4]
    assert fragmented.read().count() == 200


def test_archiving_retries_after_concurrent_folder_merge(spark, tmp_path, monkeypatch):
    hot = hot_table(spark, f"{tmp_path}/hot")
    archive = cold_archive(spark, f"{tmp_path}/cold")
    for vehicle_id in "ab":
        hot.append(
            make_dataframe(spark, "vehicles", [make_position(vehicle_id, "2025-12-30")])
        )

    def merge_and_publish(table, **changes):
        hot.merge_appends(folders_per_merge=2)
        return StoredTable.publish(table, **changes)

    monkeypatch.setattr(IsoWeekTable, "publish", merge_and_publish)
    assert retention.archive_expired_weeks(
        spark, hot.root.path, archive.root.path, AS_OF
    ) == (1, 2)
    assert not hot.folders()
    profile = retention.profile_stored_archive(spark, archive.root.path, 2026)
    assert_same_rows(
        profile.select("iso_year", "weeks", "files", "total_rows"), [(2026, 1, 1, 2)]
    )
    assert retention.profile_stored_archive(spark, archive.root.path, 2025).isEmpty()


def test_archive_profile_counts_each_row_once(spark, data_dir):
    profile = (
        queries.archive_and_profile(spark, data_dir)
        .filter("files >= weeks")
        .drop("files")
    )
    assert_matches_sql(profile, read_sibling_sql(queries, "archived_years"), data_dir)
