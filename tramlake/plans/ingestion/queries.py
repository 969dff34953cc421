"""Queries that decode, validate, store and export positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tramlake.functions.clock import iso_week, iso_year
from tramlake.jobs import ingest, summaries
from tramlake.operators import positions
from tramlake.runtime import scratch_path, repartition_if_small
from tramlake.schemas import HOME_TIME_ZONE, POSITIONS
from tramlake.sources import feed, json_lines
from tramlake.sources.inputs import read_table, read_tables
from tramlake.sources.jdbc import Database, jdbc_transfer
from tramlake.sources.tables import hot_table


def ingest_positions(
    spark: SparkSession, data_dir: str, time_zone: str = HOME_TIME_ZONE
) -> DataFrame:
    """Ingest the landed polls into a new table partitioned by week and read it back."""
    table_path = scratch_path(spark, "positions")
    polls = read_table(spark, data_dir, "feed_polls")
    ingest.ingest_positions(polls, table_path, "landed-polls", time_zone)
    return hot_table(spark, table_path).read().drop("polled_at")


def ingest_report(
    spark: SparkSession, data_dir: str, time_zone: str = HOME_TIME_ZONE
) -> DataFrame:
    """Report ingestion outcomes for each poll: written, skipped, rejected or unreadable."""
    feeds = feed.decode_feeds(
        repartition_if_small(read_table(spark, data_dir, "feed_polls"))
    )
    return positions.ingest_report(feeds, time_zone)


def decode_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the landed polls into a backlog with one row of raw fields per vehicle position."""
    polls = repartition_if_small(read_table(spark, data_dir, "feed_polls"))
    return positions.vehicle_entities(feed.decode_feeds(polls))


def flatten_positions(
    spark: SparkSession, data_dir: str, time_zone: str = HOME_TIME_ZONE
) -> DataFrame:
    """Flatten the decoded backlog into position columns without validation."""
    return positions.flatten_positions(
        read_table(spark, data_dir, "feed_entities"), time_zone
    )


def conform_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the decoded backlog to the target table's types, adding ids and rejection reasons."""
    entities = read_table(spark, data_dir, "feed_entities")
    validated = positions.validate_entities(entities, source=ingest.BACKLOG_SOURCE)
    return validated.selectExpr(
        "poll_id",
        "entity_index",
        "id",
        "vehicle_id",
        "stop_id",
        "direction_id",
        "current_stop_sequence",
        "current_status",
        "occupancy",
        "reject_reason",
    ).distinct()


def backfill_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the backlog to a copy of the history, replay it, and report weekly row counts."""
    history, backlog = read_tables(spark, data_dir, "vehicles", "feed_entities")
    table = hot_table(spark, scratch_path(spark, "positions"))
    table.append(history)
    for _attempt in ("first", "replay"):
        ingest.backfill_positions(backlog, table.root.path, "backlog")
    return (
        table.read()
        .groupBy("week_start")
        .agg(
            iso_year("week_start").alias("iso_year"),
            iso_week("week_start").alias("iso_week"),
            expr("count_if(poll_id IS NULL) AS rows_before"),
            expr("count(poll_id) AS rows_added"),
            expr("count(*) AS rows_after"),
            expr("count(DISTINCT vehicle_id) AS vehicles_after"),
        )
    )


def refresh_live_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed polls into a copy of the history, then publish the live map."""
    history, polls, stops, routes = read_tables(
        spark, data_dir, "vehicles", "feed_polls", "stops", "routes"
    )
    table_path = scratch_path(spark, "positions")
    hot_table(spark, table_path).append(history)
    ingest.ingest_positions(polls, table_path, "landed-polls")
    return ingest.publish_live_map(
        table_path, stops, routes, scratch_path(spark, "live-map")
    )


def merge_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a latest-position table from the archive, then upsert the hot history into it."""
    archive, hot = read_tables(spark, data_dir, "vehicle_archive", "vehicles")
    table_path = scratch_path(spark, "latest-positions")
    summaries.merge_latest_positions(archive, table_path)
    return summaries.merge_latest_positions(hot, table_path)


def database_transfer(
    spark: SparkSession, data_dir: str, table: str = "vehicles"
) -> DataFrame:
    """Write the history to the configured JDBC database and read it back."""
    history = read_table(spark, data_dir, "vehicles")
    return jdbc_transfer(history, Database.from_settings(spark), table)


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as JSON Lines and read each line back with its key counts."""
    export_path = scratch_path(spark, "json-export")
    json_lines.export_json(
        repartition_if_small(read_table(spark, data_dir, "vehicles")), export_path
    )
    return json_lines.audit_json_export(spark, export_path, POSITIONS)
