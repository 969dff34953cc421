"""Jobs that profile legacy export objects or unify them under a single schema."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from tramlake.operators.exports import profile_object_aggregates, aggregate_objects
from tramlake.runtime import materialize
from tramlake.schemas import POSITIONS, Schema
from tramlake.sources.archive_objects import (
    object_rows,
    object_summaries,
    open_objects,
    filter_parquet_objects,
)
from tramlake.sources.tables import IsoWeekTable, StoredTable

UNIFIED_EXPORTS_SCHEMA: Schema = {"path": "string", "row_index": "bigint", **POSITIONS}
SKIPPED_OBJECTS_SCHEMA: Schema = {"path": "string", "status": "string"}


class ExportResult(NamedTuple):
    """A job's output rows and the stored report of the objects it skipped."""

    rows: DataFrame
    skipped_objects: DataFrame


def profile_archive(
    objects: DataFrame, year: int | None, report_path: str
) -> ExportResult:
    """Profile one year of exports; empty and unreadable objects are listed at ``report_path``."""
    aggregates = materialize(aggregate_objects(objects, year), "archive-tallies")
    report = StoredTable(objects.sparkSession, report_path, SKIPPED_OBJECTS_SCHEMA)
    report.replace(object_summaries(aggregates).filter("status <> 'ok'"))
    return ExportResult(profile_object_aggregates(aggregates), report.read())


def union_archives(
    objects: DataFrame, target_path: str, report_path: str
) -> ExportResult:
    """Rewrite all exports as one table, partitioned by the ISO week of each row's event time.

    Unreadable objects are listed at ``report_path``.
    """
    target = IsoWeekTable(objects.sparkSession, target_path, UNIFIED_EXPORTS_SCHEMA)
    report = StoredTable(objects.sparkSession, report_path, SKIPPED_OBJECTS_SCHEMA)
    parsed = open_objects(filter_parquet_objects(objects)).persist()
    try:
        report.replace(object_summaries(parsed).filter("status = 'unreadable'"))
        target.replace(object_rows(parsed))
    finally:
        parsed.unpersist()
    return ExportResult(target.read(), report.read())
