"""Read input tables from a data folder.

A table is read from ``NAME.parquet``, a file or a folder. The data folder may also hold the tables
that the jobs maintain. Stored ``vehicles`` and ``vehicle_archive`` tables take precedence over the
files they were imported from, and a stored ``schedule`` is the fallback for missing schedule files.
A multi-publisher schedule requires selecting a publisher, because ids are scoped per publisher.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tramlake.operators.schedule import explode_shape_points
from tramlake.schemas import INPUT_TABLES, POSITIONS, to_ddl
from tramlake.sources.files import Folder
from tramlake.sources.schedules import PublishedSchedules
from tramlake.sources.tables import WeeklyTable, cold_archive, hot_table, open_schedule
from tramlake.sources.versions import VERSIONS_FOLDER

_HISTORY_TABLES = {"vehicles": hot_table, "vehicle_archive": cold_archive}
_STORED_TABLE_NAMES = {
    "routes": "routes",
    "stops": "stops",
    "trips": "trips",
    "stop_times": "stop_times",
    "shape_points": "shapes",
}


def _is_stored(folder: Folder, name: str) -> bool:
    return folder.exists(f"{name}/{VERSIONS_FOLDER}")


def _open_history_table(
    spark: SparkSession, data_dir: str, name: str
) -> WeeklyTable | None:
    folder = Folder(spark, data_dir)
    # If the hot table is stored, a missing archive is treated as empty: no rows have expired yet.
    default_to_stored = _is_stored(folder, "vehicles") and not folder.exists(
        f"{name}.parquet"
    )
    if default_to_stored or _is_stored(folder, name):
        return _HISTORY_TABLES[name](spark, folder.path_of(name))
    return None


def _read_stored_schedule_table(
    spark: SparkSession, data_dir: str, name: str, publisher: str | None
) -> DataFrame | None:
    folder = Folder(spark, data_dir)
    stored_name = _STORED_TABLE_NAMES[name]
    default_to_stored = not folder.exists(f"{name}.parquet") and _is_stored(
        folder, "schedule"
    )
    if publisher is None and not default_to_stored:
        return None
    schedules = PublishedSchedules(spark, folder.path_of("schedule"))
    if schedules.is_empty() and publisher is not None:
        raise ValueError(
            f"no publishers' schedules are stored in {schedules.root.path}"
        )
    if publisher is not None:
        df = schedules.of_publisher(stored_name, publisher)
    elif schedules.is_empty():
        df = open_schedule(spark, schedules.root.path).read(stored_name)
    else:
        raise ValueError(f"choose one of the publishers in {schedules.root.path}")
    return explode_shape_points(df) if name == "shape_points" else df


def read_table(
    spark: SparkSession, data_dir: str, name: str, publisher: str | None = None
) -> DataFrame:
    """Read an input table with its declared schema. ``publisher`` filters schedule tables only."""
    schema_ddl = to_ddl(INPUT_TABLES[name])
    if name in _HISTORY_TABLES and (
        history := _open_history_table(spark, data_dir, name)
    ):
        return history.read().select(*POSITIONS)
    if name in _STORED_TABLE_NAMES and (
        stored_df := _read_stored_schedule_table(spark, data_dir, name, publisher)
    ):
        return stored_df.to(StructType.fromDDL(schema_ddl))
    return spark.read.schema(schema_ddl).parquet(f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, *names: str, publisher: str | None = None
) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name, publisher) for name in names]


def read_recent_positions(
    spark: SparkSession, data_dir: str, weeks: int = 1
) -> DataFrame:
    """Read ``vehicles``, pruning to the latest ``weeks`` weekly partitions where possible."""
    if history := _open_history_table(spark, data_dir, "vehicles"):
        return history.scan_weeks(history.weeks()[-weeks:])
    return read_table(spark, data_dir, "vehicles")


def read_weeks(
    spark: SparkSession, data_dir: str, name: str, weeks: Collection[date]
) -> DataFrame:
    """Read a position table, pruning to the given weekly partitions where possible."""
    history = _open_history_table(spark, data_dir, name)
    return history.scan_weeks(weeks) if history else read_table(spark, data_dir, name)
