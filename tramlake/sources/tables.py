"""Versioned Snappy Parquet tables, updated by staging files and publishing them atomically."""

from __future__ import annotations

import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from datetime import date
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit

from tramlake.functions import clock
from tramlake.runtime import run_concurrently
from tramlake.schemas import (
    ORPHANS,
    ROUTES,
    SCHEDULE_TABLES,
    STORED_POSITIONS,
    Schema,
    to_ddl,
)
from tramlake.sources.files import Folder
from tramlake.sources.versions import (
    DATA_FOLDER,
    Batch,
    ConflictError,
    Version,
    current_version,
    publish,
)

log = logging.getLogger(__name__)

FOLDERS_PER_COMPACTION = 8

_TIER_AND_PARTITION = re.compile(r"/write=(?:tier(\d+)-)?[^/]*(.*)")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class StagedWrite(NamedTuple):
    """The folders, row count and minimum ``rising_key`` value of an unpublished write."""

    folders: list[str]
    row_count: int
    lowest: int | None = None


def partition_of(folder: str) -> str:
    """Return the partition suffix of a folder path, or an empty string if unpartitioned."""
    return _TIER_AND_PARTITION.search(folder)[2]


class StoredTable:
    """A versioned table with an explicit schema. Reads are empty until data is published.

    Tables with a ``name`` can share the same path and version history.
    ``rising_key`` names an integer column whose maximum is recorded for each folder, so lookups
    of recent keys can skip old folders.
    """

    partition_schema: Schema = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        name: str = "",
        rising_key: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, path)
        self.schema = schema
        self.rising_key = rising_key
        self._data = f"{DATA_FOLDER}/{name}" if name else DATA_FOLDER
        self._highest_staged: dict[str, int] = {}

    def folders(self, version: Version | None = None) -> list[str]:
        """Return the table's folders in ``version``, which defaults to the latest version."""
        all_folders = (version or current_version(self.root)).folders
        return [
            folder
            for folder in all_folders
            if folder.startswith(f"{self._data}/write=")
        ]

    def folders_reaching(self, key: int | None) -> list[str]:
        """Return the published folders that may contain ``rising_key`` values >= ``key``."""
        version = current_version(self.root)
        folders = self.folders(version)
        return [
            name
            for name in folders
            if key is None or version.highest.get(name, key) >= key
        ]

    def includes(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` has already been published."""
        return batch is not None and current_version(self.root).includes(batch)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later changes do not affect the returned DataFrame."""
        return self.scan(self.folders())

    def scan(self, folders: Collection[str]) -> DataFrame:
        """Read the given folders, whether published or only staged."""
        schema_ddl = to_ddl({**self.schema, **self.partition_schema})
        reader = self.spark.read.format("parquet").schema(schema_ddl)
        return self._load(reader, folders).drop("write")

    def data_files(self, folders: Collection[str]) -> DataFrame:
        """Return the ``path``, ``length`` and partition values of each data file in ``folders``."""
        return self._load(self.spark.read.format("binaryFile"), folders).select(
            "path",
            "length",
            *(
                (col(name) if folders else lit(None)).cast(data_type).alias(name)
                for name, data_type in self.partition_schema.items()
            ),
        )

    def stage(self, df: DataFrame) -> StagedWrite:
        """Write ``df`` to a new folder without publishing it.

        Only columns in the table schema are written. Missing columns are read back as null.
        """
        return self._write(self._distribute(self._own_columns(df)))

    def publish(
        self,
        add: Collection[str] = (),
        drop: Collection[str] = (),
        batch: Batch | None = None,
    ) -> bool:
        """Atomically commit a version that adds staged folders and drops existing ones."""
        return publish(self.root, add, drop, batch, self._highest_staged)

    def rewrite(
        self, folders: Collection[str], df: DataFrame, batch: Batch | None = None
    ) -> int:
        """Replace ``folders`` with ``df``. Return the written row count, or 0 for a replay."""
        if self.includes(batch):
            return 0
        staged = self.stage(df)
        return staged.row_count if self.publish(staged.folders, folders, batch) else 0

    def append(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Append ``df``. Return the written row count, or 0 for a replay."""
        return self.rewrite((), df, batch)

    def replace(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Overwrite the table with ``df``, which may read from it. Return the written row count."""
        return self.rewrite(self.folders(), df, batch)

    def merge_appends(self, folders_per_merge: int = FOLDERS_PER_COMPACTION) -> None:
        """Compact each partition's same-tier folders once there are at least ``folders_per_merge``.

        The output is one folder in the next tier, so read and write amplification grow only
        logarithmically with the number of appends. A compaction is abandoned if another job
        changes the same folders first.
        """
        compaction_groups = defaultdict(list)
        for folder in self.folders():
            compaction_groups[_TIER_AND_PARTITION.search(folder).groups("0")].append(
                folder
            )
        for (tier, _), folders in compaction_groups.items():
            if len(folders) >= folders_per_merge:
                compacted = self._write(self._merged(folders), f"tier{int(tier) + 1}-")
                with suppress(ConflictError):
                    self.publish(compacted.folders, folders)

    def _merged(self, folders: Collection[str]) -> DataFrame:
        df = self._own_columns(self.scan(folders))
        return self._distribute(df) if self.partition_schema else df.hint("rebalance")

    def _load(self, reader: DataFrameReader, folders: Collection[str]) -> DataFrame:
        if not folders:
            return reader.load([]).limit(0)
        paths = [self.root.path_of(folder) for folder in folders]
        return reader.option("basePath", self.root.path_of(self._data)).load(paths)

    def _own_columns(self, df: DataFrame) -> DataFrame:
        input_columns = set(df.columns)
        return df.selectExpr(
            *(f"`{name}`" for name in self.schema if name in input_columns)
        )

    def _write(self, df: DataFrame, prefix: str = "w") -> StagedWrite:
        observation = Observation()
        folder = f"{self._data}/write={prefix}{uuid.uuid4().hex}"
        key = self.rising_key or "int(NULL)"
        metric_exprs = [
            "count(*) AS row_count",
            f"min({key}) AS lowest",
            f"max({key}) AS highest",
        ]
        self._sort(df.observe(observation, *map(expr, metric_exprs))).write.parquet(
            self.root.path_of(folder),
            partitionBy=list(self.partition_schema),
            compression="snappy",
        )
        metrics = observation.get
        folders = self._leaves(folder) if metrics["row_count"] else []
        if metrics["highest"] is not None:
            self._highest_staged |= dict.fromkeys(folders, metrics["highest"])
        return StagedWrite(folders, metrics["row_count"], metrics["lowest"])

    def _leaves(self, folder: str) -> list[str]:
        level = [folder]
        for _ in self.partition_schema:
            level = [
                f"{parent}/{name}"
                for parent in level
                for name in self.root.children(parent)
            ]
        return level

    def _distribute(self, df: DataFrame) -> DataFrame:
        return df

    def _sort(self, df: DataFrame) -> DataFrame:
        return df


class WeeklyTable(StoredTable):
    """A table partitioned by ``week_start``, the Monday of each row's event-time week."""

    partition_schema: Schema = {"week_start": "date"}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        time_column: str = "timestamp",
        name: str = "",
        rising_key: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, name, rising_key)
        self.time_column = time_column

    def weeks(self) -> list[date]:
        """Return the start dates of non-empty weeks, oldest first, using only metadata."""
        return sorted({self.week_of(folder) for folder in self.folders()} - {None})

    def week_of(self, folder: str) -> date | None:
        """Return a folder's week start date, or ``None`` for the null partition."""
        partition = dict(part.split("=") for part in folder.split("/") if "=" in part)
        return (
            None
            if _NULL_PARTITION in partition.values()
            else self._parse_week(partition)
        )

    def week_folders(self, weeks: Collection[date]) -> list[str]:
        """Return the published folders for the weeks starting on the given Mondays."""
        target_weeks = set(weeks)
        return [
            folder for folder in self.folders() if self.week_of(folder) in target_weeks
        ]

    def scan_weeks(self, weeks: Collection[date]) -> DataFrame:
        """Read the given weeks, pruning other partitions before file listing."""
        return self.scan(self.week_folders(weeks))

    def newest_week(self) -> DataFrame:
        """Read only the latest week, which is sufficient for current-state queries."""
        return self.scan_weeks(self.weeks()[-1:])

    def stage_in_files(
        self, df: DataFrame, files: Mapping[date, int], key: Sequence[str]
    ) -> StagedWrite:
        """Stage ``df`` with the given number of files per week, hash-partitioned by ``key``."""
        partition_offsets = accumulate(files.values(), initial=0)
        cases = " ".join(
            f"WHEN DATE '{week}' THEN {offset} + pmod(hash({', '.join(key)}), {file_count})"
            for (week, file_count), offset in zip(files.items(), partition_offsets)
        )
        week_df = self._own_columns(df).withColumn(
            "_week", clock.week_start(self.time_column)
        )
        output_df = week_df.repartitionById(
            sum(files.values()), expr(f"CASE _week {cases} END")
        )
        return self._write(
            output_df.drop("_week").withColumns(self._partition_values())
        )

    def _partition_values(self) -> dict[str, Column]:
        return {"week_start": clock.week_start(self.time_column)}

    def _parse_week(self, partition: Mapping[str, str]) -> date:
        return date.fromisoformat(partition["week_start"])

    def _distribute(self, df: DataFrame) -> DataFrame:
        """Rebalance by day to coalesce small days into one task and split skewed days."""
        day_df = df.withColumn("_day", expr(f"CAST({self.time_column} AS date)"))
        return (
            day_df.hint("rebalance", "_day")
            .drop("_day")
            .withColumns(self._partition_values())
        )

    def _sort(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self.partition_schema, self.time_column)


class IsoWeekTable(WeeklyTable):
    """A weekly table partitioned by ``iso_year`` and ``iso_week``."""

    partition_schema: Schema = {"iso_year": "int", "iso_week": "int"}

    def _partition_values(self) -> dict[str, Column]:
        return {
            "iso_year": clock.iso_year(self.time_column),
            "iso_week": clock.iso_week(self.time_column),
        }

    def _parse_week(self, partition: Mapping[str, str]) -> date:
        return date.fromisocalendar(
            int(partition["iso_year"]), int(partition["iso_week"]), 1
        )


class MergeOnReadTable(WeeklyTable):
    """A weekly table that appends updates as deltas to keep writes small.

    ``fold`` merges the stored rows for each key. It runs on every read and during compaction,
    so it must produce the same result when some of its input has already been merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        time_column: str,
        fold: Callable[[DataFrame], DataFrame],
        name: str = "",
    ) -> None:
        super().__init__(spark, path, schema, time_column, name)
        self.fold = fold

    def differences(self, folders: Collection[str]) -> DataFrame:
        """Read the raw deltas in ``folders`` without merging them."""
        return self._own_columns(super().scan(folders))

    def scan(self, folders: Collection[str]) -> DataFrame:
        """Read ``folders`` and merge the deltas for each key."""
        merged_df = self._own_columns(self.fold(self.differences(folders)))
        return merged_df.withColumns(self._partition_values())


class TableSet:
    """Related tables that are published atomically and read from the same snapshot."""

    def __init__(
        self, spark: SparkSession, path: str, schemas: Mapping[str, Schema]
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, path)
        self._tables = {
            name: StoredTable(spark, path, schemas[name], name) for name in schemas
        }
        self._version = current_version(self.root)

    def folders(self, name: str) -> list[str]:
        """Return a table's folders as of the version this instance opened or last published."""
        return self._tables[name].folders(self._version)

    def read(self, name: str) -> DataFrame:
        """Read the named table."""
        return self._tables[name].scan(self.folders(name))

    def replace(
        self, dfs: Mapping[str, DataFrame], append_to: Collection[str] = ()
    ) -> dict[str, int]:
        """Atomically overwrite or ``append_to`` the named tables. Return the written row counts."""
        write_tasks = (
            partial(self._tables[name].stage, df) for name, df in dfs.items()
        )
        staged = run_concurrently(self.spark, write_tasks)
        to_add = [folder for write in staged for folder in write.folders]
        to_drop = [
            folder
            for name in dfs
            if name not in append_to
            for folder in self.folders(name)
        ]
        publish(self.root, add=to_add, drop=to_drop)
        self._version = current_version(self.root)
        row_counts = {name: write.row_count for name, write in zip(dfs, staged)}
        log.info("loaded %s into %s", row_counts, self.root.path)
        return row_counts


def hot_table(spark: SparkSession, path: str) -> WeeklyTable:
    """Return the table of recent positions that ingestion appends to."""
    return WeeklyTable(spark, path, STORED_POSITIONS, rising_key="id")


def cold_archive(spark: SparkSession, path: str) -> IsoWeekTable:
    """Return the position archive for weeks that have expired from the hot table."""
    return IsoWeekTable(spark, path, STORED_POSITIONS)


def open_schedule(spark: SparkSession, path: str) -> TableSet:
    """Open a publisher's five schedule tables and the associated ``orphans`` table."""
    routes_schema = {**ROUTES, "updated": "boolean"}
    return TableSet(
        spark, path, {**SCHEDULE_TABLES, "routes": routes_schema, "orphans": ORPHANS}
    )


def schema_of(df: DataFrame) -> Schema:
    """Return a DataFrame's schema as a mapping of column names to types."""
    return dict(df.dtypes)


def replace_table(df: DataFrame, path: str) -> StoredTable:
    """Atomically overwrite the table at ``path`` with ``df``; a failure leaves it unchanged."""
    table = StoredTable(df.sparkSession, path, schema_of(df))
    row_count = table.replace(df)
    log.info("loaded %d rows into %s", row_count, path)
    return table
