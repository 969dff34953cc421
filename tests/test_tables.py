"""Tests for atomic writes, partitioning and compaction of stored tables."""

from datetime import date
from pathlib import Path

import pytest

from tests.builders import make_dataframe, make_position
from tests.compare import assert_same_rows
from tramlake.sources.tables import StoredTable, TableSet, cold_archive, hot_table
from tramlake.sources.versions import (
    Batch,
    ConflictError,
    current_version,
    find_unreferenced_paths,
)

NUMBER_SCHEMA = {"n": "int"}


def make_numbers_df(spark, *values):
    return make_dataframe(spark, NUMBER_SCHEMA, [(value,) for value in values])


def make_failing_df(spark):
    return spark.range(9).selectExpr(
        "int(if(id = 8, raise_error('lost input'), id)) AS n"
    )


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), NUMBER_SCHEMA)


def test_new_table_is_empty_but_has_schema(spark, tmp_path):
    df = hot_table(spark, str(tmp_path / "absent")).read()
    assert df.isEmpty() and df.columns[-1] == "week_start"


def test_replace_preserves_reader_snapshots_and_old_files(spark, table, tmp_path):
    assert table.replace(make_numbers_df(spark, 1, 2)) == 2
    snapshot_df, (old_folder,) = table.read(), table.folders()
    assert table.replace(snapshot_df.selectExpr("n + 10 AS n")) == 2
    assert_same_rows(table.read(), [(11,), (12,)])
    assert_same_rows(snapshot_df, [(1,), (2,)])
    assert find_unreferenced_paths(spark, str(tmp_path)) == [str(tmp_path / old_folder)]


def test_failed_write_preserves_existing_rows(spark, table):
    table.replace(make_numbers_df(spark, 1))
    with pytest.raises(Exception, match="lost input"):
        table.replace(make_failing_df(spark))
    assert_same_rows(table.read(), [(1,)])


def test_append_is_idempotent_per_writer_and_batch(spark, table):
    batches = [
        Batch("a", 0),
        Batch("a", 1),
        Batch("a", 0),
        Batch("a", 1),
        Batch("b", 0),
    ]
    assert [table.append(make_numbers_df(spark, 1), batch) for batch in batches] == [
        1,
        1,
        0,
        0,
        1,
    ]


def test_rewrite_preserves_concurrent_append_and_rejects_conflicting_rewrite(
    spark, table
):
    table.append(make_numbers_df(spark, 1))
    snapshot_folders = table.folders()
    table.append(make_numbers_df(spark, 2))
    table.rewrite(snapshot_folders, make_numbers_df(spark, 10))
    with pytest.raises(ConflictError):
        table.rewrite(snapshot_folders, make_numbers_df(spark, 100))
    assert_same_rows(table.read(), [(2,), (10,)])


def test_partitions_by_iso_week_across_year_boundary(spark, tmp_path):
    days = ["2025-12-28 23:59:59", "2025-12-31", "2027-01-01"]
    archive = cold_archive(spark, str(tmp_path))
    archive.append(
        make_dataframe(spark, "vehicles", [make_position("v", day) for day in days])
    )
    assert archive.weeks() == [
        date(2025, 12, 22),
        date(2025, 12, 29),
        date(2026, 12, 28),
    ]
    (path,) = archive.scan_weeks([date(2026, 12, 28)]).inputFiles()
    assert Path(path).match("iso_year=2026/iso_week=53/*.snappy.parquet")


def test_current_version_returns_latest_commit(table):
    for version in range(1, 20):
        table.publish(batch=Batch("stream", version))
        assert current_version(table.root).number == version


def test_compaction_skips_partitions_below_folder_threshold(spark, tmp_path):
    table = hot_table(spark, str(tmp_path))
    for day in ["2026-01-05"] * 3 + ["2026-01-12"] * 2:
        table.append(make_dataframe(spark, "vehicles", [make_position("v", day)]))
    original_df = table.read()
    table.merge_appends(folders_per_merge=3)
    assert [len(table.week_folders([week])) for week in table.weeks()] == [1, 2]
    assert_same_rows(table.read(), original_df)


def test_compaction_is_tiered_and_tracks_max_key_per_folder(spark, tmp_path):
    table = hot_table(spark, str(tmp_path))
    for key in range(1, 8):
        table.append(
            make_dataframe(
                spark, "vehicles", [make_position("v", "2026-01-05", id=key)]
            )
        )
        table.merge_appends(folders_per_merge=2)
    row_counts = sorted(table.scan([folder]).count() for folder in table.folders())
    assert row_counts == [1, 2, 4]
    assert [len(table.folders_reaching(key)) for key in (4, 5, 7, 8)] == [3, 2, 1, 0]


def test_table_set_commits_atomically(spark, tmp_path):
    def open_table_set():
        return TableSet(spark, str(tmp_path), {"a": NUMBER_SCHEMA, "b": NUMBER_SCHEMA})

    assert open_table_set().replace(
        {"a": make_numbers_df(spark, 1), "b": make_numbers_df(spark, 2)}
    ) == {"a": 1, "b": 1}
    with pytest.raises(Exception, match="lost input"):
        open_table_set().replace(
            {"a": make_numbers_df(spark, 3), "b": make_failing_df(spark)}
        )
    open_table_set().replace({"b": make_numbers_df(spark)})
    assert_same_rows(open_table_set().read("a"), [(1,)])
    assert open_table_set().read("b").isEmpty()
