"""Schedule storage for multiple publishers.

A refresh appends only to the tables that its new releases supply, and overwrites the small
``sources`` table that tracks the current release for each publisher and table. Superseded rows are
filtered out on read, and dropped by compaction once a table has accumulated enough folders.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tramlake.schemas import ORPHANS, RELEASES, SCHEDULE_TABLES, Schema
from tramlake.sources.tables import TableSet

REFRESHES_PER_REWRITE = 24

_LINEAGE_SCHEMA: Schema = {"publisher": "string", "zip_id": "bigint"}
_TABLES_WITH_LINEAGE = {**SCHEDULE_TABLES, "orphans": ORPHANS}


def filter_by_source_release(
    rows: DataFrame, sources: DataFrame, table: str
) -> DataFrame:
    """Keep rows whose ``zip_id`` is a source of ``table``, adding that release's ``publisher``."""
    current_sources = sources.filter(col("table_name") == table).select(
        *_LINEAGE_SCHEMA
    )
    return rows.drop("publisher").join(current_sources, "zip_id")


class PublishedSchedules(TableSet):
    """Every publisher's schedule tables and ``orphans``, and the log of ``releases``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schemas = {
            name: {**_LINEAGE_SCHEMA, **schema}
            for name, schema in _TABLES_WITH_LINEAGE.items()
        }
        sources_schema = {**_LINEAGE_SCHEMA, "table_name": "string"}
        super().__init__(
            spark, path, {**schemas, "releases": RELEASES, "sources": sources_schema}
        )

    def is_empty(self) -> bool:
        """Return ``True`` if no release has been ingested."""
        return not self.folders("releases")

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows. The first version has no superseded rows to filter out."""
        stored_df = super().read(name)
        if name not in _TABLES_WITH_LINEAGE or self._version.number == 1:
            return stored_df
        return filter_by_source_release(
            stored_df, super().read("sources"), name
        ).select(stored_df.columns)

    def of_publisher(self, name: str, publisher: str) -> DataFrame:
        """Read one publisher's current rows from a table, dropping the lineage columns."""
        return (
            self.read(name).filter(col("publisher") == publisher).drop(*_LINEAGE_SCHEMA)
        )

    def extend(
        self, new_rows_by_table: Mapping[str, DataFrame], sources: DataFrame
    ) -> None:
        """Append rows to tables and overwrite ``sources`` in a single commit."""
        dfs_by_table = {"sources": sources}
        append_tables = []
        for name, new_df in new_rows_by_table.items():
            if len(self.folders(name)) < REFRESHES_PER_REWRITE:
                dfs_by_table[name] = new_df
                append_tables.append(name)
            else:
                stored_df = super().read(name)
                current_df = (
                    filter_by_source_release(stored_df, sources, name)
                    if name in _TABLES_WITH_LINEAGE
                    else stored_df
                )
                dfs_by_table[name] = current_df.unionByName(
                    new_df.select(stored_df.columns)
                ).hint("rebalance")
        self.replace(dfs_by_table, append_to=append_tables)
