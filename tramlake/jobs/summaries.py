"""Small summary tables that are retained after their source rows expire."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tramlake.operators.estimates import FLEET_SKETCHES, fleet_sketches, merge_sketches
from tramlake.operators.fleet import merge_latest
from tramlake.schemas import POSITIONS
from tramlake.sources.tables import StoredTable


def merge_latest_positions(reports: DataFrame, table_path: str) -> DataFrame:
    """Upsert reports into the last-known-position table and return the updated table.

    ``action`` records what the latest merge did to each vehicle's row.
    """
    table = StoredTable(
        reports.sparkSession, table_path, {**POSITIONS, "action": "string"}
    )
    table.replace(merge_latest(table.read(), reports))
    return table.read()


def store_fleet_sketches(positions: DataFrame, table_path: str) -> DataFrame:
    """Merge positions into the stored per-route, per-week sketches and return the updated table.

    Sketches count distinct values, so the merge is idempotent.
    """
    table = StoredTable(positions.sparkSession, table_path, FLEET_SKETCHES)
    sketches = fleet_sketches(positions)
    if table.folders():
        sketches = merge_sketches(
            sketches.unionByName(table.read()), "route_id", "week_start"
        )
    table.replace(sketches)
    return table.read()
