"""Inventory, preview and profile of exported archive objects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tramlake.functions.transit import parse_archive_key
from tramlake.operators.feed_health import (
    SIZE_STATISTICS,
    TIME_COVERAGE,
    describe_snapshots,
)
from tramlake.runtime import materialize
from tramlake.schemas import POSITIONS
from tramlake.sources.archive_objects import (
    OBJECT_SUMMARY,
    object_rows,
    object_summaries,
    open_objects,
    filter_parquet_objects,
)

PREVIEW_ROWS = 2
# Columns present in all exports, including the oldest.
PREVIEW_COLUMNS = list(POSITIONS)[:8]


def archive_file_stats(objects: DataFrame) -> DataFrame:
    """Return the size, status, row count and columns of each object with a Parquet file name."""
    summaries = object_summaries(
        open_objects(filter_parquet_objects(objects), columns=[], head=0)
    )
    return summaries.select(
        "path",
        *parse_archive_key(),
        expr("size_bytes / 1024 AS size_kb"),
        "status",
        "row_count",
        "column_names",
    )


def archive_file_samples(objects: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` rows of each readable object."""
    contents = open_objects(
        filter_parquet_objects(objects), PREVIEW_COLUMNS, head=num_rows
    )
    previews = object_rows(materialize(contents, "previews"))
    return previews.withColumn("row_index", expr("int(row_index)"))


def aggregate_objects(objects: DataFrame, year: int | None = None) -> DataFrame:
    """Compute each object's summary and row ``count`` per timestamp in a single pass."""
    contents = open_objects(
        filter_parquet_objects(objects, year), ["timestamp"], any_time_column=True
    )
    return contents.groupBy(*OBJECT_SUMMARY, "timestamp").count()


def profile_object_aggregates(aggregates: DataFrame) -> DataFrame:
    """Summarize volume, time coverage and snapshot sizes in one row, even for empty input."""
    timestamp_counts = object_rows(aggregates).filter("timestamp IS NOT NULL")
    volume = object_summaries(aggregates).selectExpr("""struct(count(*) AS files,
                  count_if(status = 'unreadable') AS unreadable_files,
                  count_if(status = 'empty') AS empty_files,
                  coalesce(sum(row_count), 0) AS total_rows)""")
    return (
        describe_snapshots(
            timestamp_counts.groupBy("timestamp").agg(expr("sum(count) AS row_count"))
        )
        .withColumn("volume", volume.scalar())
        .selectExpr(
            "volume.*",
            *TIME_COVERAGE,
            "snapshots AS unique_timestamps",
            *SIZE_STATISTICS,
        )
    )
