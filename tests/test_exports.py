"""Tests for reading exported Parquet files with schema drift."""

import io
import math
from datetime import datetime

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import POLLED_AT, at, make_dataframe, make_parquet
from tests.compare import assert_same_rows, collect_records, read_table_records
from tramlake.jobs.exports import profile_archive, union_archives
from tramlake.operators.exports import archive_file_samples, archive_file_stats
from tramlake.plans.archive import queries
from tramlake.schemas import POSITIONS
from tramlake.sources.archive_objects import (
    object_rows,
    object_summaries,
    open_objects,
    read_archive,
)

FOLDER = "store/vehicle_records/2025"


def make_archive_files_df(spark, **contents):
    rows = [
        (f"{FOLDER}/{name}.parquet", POLLED_AT, data) for name, data in contents.items()
    ]
    return make_dataframe(spark, "archive_files", rows)


def corrupt_page_header(content: bytes) -> bytes:
    """Overwrite the first page header with invalid bytes, leaving the footer intact."""
    return content[:4] + b"\xff" * 12 + content[16:]


def convert_value(value, dtype):
    if dtype == "timestamp_ntz" and value is not None:
        timestamp = pd.to_datetime(value, errors="coerce")
        return None if pd.isna(timestamp) else timestamp.floor("us").to_pydatetime()
    if dtype.endswith("int") and isinstance(value, float):
        return int(value) if value.is_integer() else None
    return value


@pytest.fixture(scope="module")
def sample_objects(sample_dir):
    """Return each sample ``.parquet`` file with its ``columns`` and converted ``rows``."""
    archive_files = read_table_records(sample_dir, "archive_files")
    parquet_files = [
        file for file in archive_files if file["path"].endswith(".parquet")
    ]
    for file in parquet_files:
        try:
            table = pq.ParquetFile(io.BytesIO(file["content"])).read(use_threads=False)
        except pa.ArrowInvalid:
            file.update(columns=None, rows=None)
            continue
        rows = [
            {
                name: convert_value(record.get(name), dtype)
                for name, dtype in POSITIONS.items()
            }
            for record in table.to_pylist()
        ]
        file.update(columns=table.column_names, rows=rows)
    return parquet_files


def test_sample_file_stats_match_reference(spark, sample_dir, sample_objects):
    expected = [
        (
            (file["path"], len(file["content"]) / 1024, "unreadable", None, None)
            if file["rows"] is None
            else (
                file["path"],
                len(file["content"]) / 1024,
                "ok" if file["rows"] else "empty",
                len(file["rows"]),
                file["columns"],
            )
        )
        for file in sample_objects
    ]
    stats_df = queries.archive_file_stats(spark, sample_dir)
    assert_same_rows(stats_df.drop("key_year", "key_week"), expected)


def test_sample_union_and_previews_match_reference(spark, sample_dir, sample_objects):
    expected = [
        (
            file["path"],
            index,
            *row.values(),
            *(timestamp.isocalendar()[:2] if timestamp else (None, None)),
        )
        for file in sample_objects
        for index, row in enumerate(file["rows"] or [])
        for timestamp in [row["timestamp"]]
    ]
    assert_same_rows(queries.union_archives(spark, sample_dir), expected)
    expected_previews = [row[:10] for row in expected if row[1] < 2]
    assert_same_rows(queries.archive_file_samples(spark, sample_dir), expected_previews)


def test_sample_profile_matches_pandas(spark, sample_dir, sample_objects):
    rows_per_file = [
        file["rows"]
        for file in sample_objects
        if "vehicle_records/2025/" in file["path"]
    ]
    timestamps = [row["timestamp"] for rows in rows_per_file for row in rows or []]
    earliest = min(filter(None, timestamps))
    latest = max(filter(None, timestamps))
    count, mean, stddev, minimum, *quartiles, maximum = (
        pd.Series(timestamps).value_counts().describe()
    )
    volume = (
        len(rows_per_file),
        rows_per_file.count(None),
        rows_per_file.count([]),
        len(timestamps),
    )
    coverage = earliest, latest, int((latest - earliest).total_seconds()), int(count)
    expected = (
        *volume,
        *coverage,
        mean,
        stddev,
        int(minimum),
        *quartiles,
        int(maximum),
    )
    assert_same_rows(queries.profile_archive(spark, sample_dir), [expected])


def test_drifted_types_are_cast_or_set_to_null(spark, tmp_path):
    nanos = pa.array([-1, 1_999, None], pa.timestamp("ns"))
    files_df = make_archive_files_df(
        spark,
        a=make_parquet(
            timestamp=nanos,
            stop_id=[7.0, 7.5, math.nan],
            id=[2**62 + 1, None, -(2**63)],
        ),
        b=make_parquet(
            timestamp=["2025-10-05T02:10:00.1234567", "2025", "now"],
            stop_id=[2**31 - 1, 2**31, None],
            id=[2.0**63, math.inf, 3.0],
            vehicle_id=pa.array([" 01", "", None]).dictionary_encode(),
        ),
        c=make_parquet(unrelated=[1], id=pa.nulls(1)),
        d=make_parquet(unrelated=[1]),
        e=corrupt_page_header(make_parquet(id=[1, 2])),
    )
    union_df, skipped_df = union_archives(
        files_df, f"{tmp_path}/rows", f"{tmp_path}/skipped"
    )
    assert_same_rows(
        union_df.select(
            "row_index", "id", "vehicle_id", "timestamp", "stop_id", "iso_week"
        ),
        [
            (0, 2**62 + 1, None, at("1969-12-31 23:59:59.999999"), 7, 1),
            (1, None, None, at("1970-01-01 00:00:00.000001"), None, 1),
            (2, -(2**63), None, None, None, None),
            (0, None, " 01", at("2025-10-05 02:10:00.123456"), 2**31 - 1, 40),
            (1, None, "", None, None, None),
            (2, 3, None, None, None, None),
        ]
        + [(0, None, None, None, None, None)] * 2,
    )
    assert_same_rows(skipped_df, [(f"{FOLDER}/e.parquet", "unreadable")])


def test_nulls_only_uncastable_values_and_skips_files_with_invalid_utf8(
    spark, tmp_path
):
    # Deliberately reinterpret invalid UTF-8 bytes as a string array.
    invalid_utf8 = pa.array([b"\xff"]).view(pa.string())
    partly_castable = make_parquet(
        stop_id=["007", "A1"], active=[0.0, math.nan], route_id=[math.nan, 40.0]
    )
    files_df = make_archive_files_df(
        spark, a=partly_castable, b=make_parquet(vehicle_id=invalid_utf8)
    )
    union_df, skipped_df = union_archives(
        files_df, f"{tmp_path}/rows", f"{tmp_path}/skipped"
    )
    expected = [(7, False, None), (None, None, "40")]
    assert_same_rows(union_df.select("stop_id", "active", "route_id"), expected)
    assert_same_rows(skipped_df, [(f"{FOLDER}/b.parquet", "unreadable")])


def test_preview_handles_multiple_row_groups_and_short_files(spark):
    files_df = make_archive_files_df(
        spark, a=make_parquet(id=[5, 6, 7]), b=make_parquet(id=[9])
    )
    previews_df = archive_file_samples(files_df)
    assert_same_rows(previews_df.select("row_index", "id"), [(0, 5), (1, 6), (0, 9)])


def test_profile_uses_first_time_column_of_each_file(spark, tmp_path):
    noon = datetime(2025, 3, 1, 12)
    files_df = make_archive_files_df(
        spark,
        a=make_parquet(
            seenTIME=[noon.isoformat(), "unknown"], timestamp=[at("2020-01-01")] * 2
        ),
        b=make_parquet(timestamp=[noon]),
        c=make_parquet(id=[1]),
        d=make_parquet(id=[]),
        e=b"",
    )
    profile_df, skipped_df = profile_archive(files_df, 2025, str(tmp_path))
    assert_same_rows(
        profile_df, [(5, 1, 1, 4, noon, noon, 0, 1, 2.0, None, 2, 2.0, 2.0, 2.0, 2)]
    )
    assert sorted(row["status"] for row in collect_records(skipped_df)) == [
        "empty",
        "unreadable",
    ]


def test_profile_of_year_without_files_returns_one_row_of_zeros_and_nulls(
    spark, tmp_path
):
    profile_df, _ = profile_archive(
        make_archive_files_df(spark, a=make_parquet(id=[1])), 2024, str(tmp_path)
    )
    assert_same_rows(profile_df, [(0, 0, 0, 0, None, None, None, 0, *[None] * 7)])


def test_discovers_files_in_nested_directories(spark, tmp_path):
    for name in (
        "2025/7.parquet",
        "2025/7 copy.parquet",
        "2025/8.parquet.tmp",
        "2024/7.parquet",
    ):
        path = tmp_path / "vehicle_records" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(make_parquet(id=[1]))
    stats_df = archive_file_stats(read_archive(spark, str(tmp_path), 2025))
    expected = [(2025, 7, 1), (None, None, 1)]
    assert_same_rows(stats_df.select("key_year", "key_week", "row_count"), expected)


def test_file_is_split_across_tasks_and_skipped_if_any_split_fails(spark, tmp_path):
    content = make_parquet(id=list(range(20)))
    (tmp_path / "sound 100%.parquet").write_bytes(content)
    (tmp_path / "damaged.parquet").write_bytes(corrupt_page_header(content))
    (tmp_path / "cut off.parquet").write_bytes(content[:-9])
    parsed_df = open_objects(read_archive(spark, str(tmp_path)), ["id"], piece_bytes=1)
    assert_same_rows(
        object_rows(parsed_df).select("row_index", "id"), [(n, n) for n in range(20)]
    )
    statuses_df = object_summaries(parsed_df).select("status", "row_count")
    assert_same_rows(
        statuses_df, [("ok", 20), ("unreadable", None), ("unreadable", None)]
    )
    partitions_df = parsed_df.selectExpr("path", "spark_partition_id()").where(
        "path LIKE '%sound%'"
    )
    assert partitions_df.distinct().count() > 1
