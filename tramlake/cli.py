"""Command-line interface with a subcommand for each job and one for running named queries."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tramlake.jobs import exports, ingest, retention, schedule, summaries
from tramlake.operators.tiers import RETENTION_WEEKS, week_starts_between
from tramlake.plans.catalog import discover_queries
from tramlake.runtime import build_session
from tramlake.schemas import (
    HOME_AGENCY,
    HOME_TIME_ZONE,
    INPUT_TABLES,
    POSITIONS,
    to_ddl,
)
from tramlake.sources.archive_objects import read_archive
from tramlake.sources.inputs import read_table, read_tables
from tramlake.sources.jdbc import URL_SETTING, Database, write_positions
from tramlake.sources.json_lines import export_json
from tramlake.sources.schedule_zip import read_schedule_zips
from tramlake.sources.tables import cold_archive, hot_table
from tramlake.sources.versions import find_unreferenced_paths
from tramlake.streaming import reports, route_windows, sessions
from tramlake.streaming.ingest import landed_polls, stream_positions
from tramlake.streaming.runner import landed

Summary = dict[str, object]

_COMMANDS: dict[str, Callable[..., Summary | DataFrame]] = {}
_CONVERTERS = {"str": str, "int": int, "float": float, "date": date.fromisoformat}
_MAX_DISPLAY_ROWS = 50


def _command(function: Callable) -> Callable:
    """Register a function as a subcommand; its parameters after ``spark`` become CLI options."""
    _COMMANDS[function.__name__.strip("_").replace("_", "-")] = function
    return function


def _read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(to_ddl(INPUT_TABLES[table])).parquet(path)


@_command
def _import_history(
    spark: SparkSession, source: str, table: str, batch_id: str
) -> Summary:
    """Append existing position rows from Parquet to the hot table."""
    history_df = _read_parquet(spark, source, "vehicles")
    return {"written": ingest.append_positions(history_df, table, batch_id)}


@_command
def _ingest(
    spark: SparkSession,
    source: str,
    table: str,
    batch_id: str,
    time_zone: str = HOME_TIME_ZONE,
    raw_files: bool = False,
) -> Summary:
    """Ingest feed polls from Parquet or from raw files with one response each."""
    if raw_files:
        files_df = spark.read.load(source, "binaryFile", recursiveFileLookup=True)
        return ingest.ingest_files(files_df, table, batch_id, time_zone)._asdict()
    polls_df = _read_parquet(spark, source, "feed_polls")
    return ingest.ingest_positions(polls_df, table, batch_id, time_zone)._asdict()


@_command
def _backfill(
    spark: SparkSession,
    source: str,
    table: str,
    batch_id: str,
    time_zone: str = HOME_TIME_ZONE,
) -> Summary:
    """Backfill the hot table from decoded feed entities."""
    entities_df = _read_parquet(spark, source, "feed_entities")
    return ingest.backfill_positions(entities_df, table, batch_id, time_zone)._asdict()


@_command
def _stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    time_zone: str = HOME_TIME_ZONE,
    raw_files: bool = False,
    once: bool = False,
) -> Summary:
    """Stream polls from a landing directory, triggering every 60 seconds or once."""
    polls_df = landed_polls(spark, source, raw_files)
    query = stream_positions(polls_df, table, checkpoint, once, time_zone)
    query.awaitTermination()
    return {"batches": len(query.recentProgress)}


@_command
def _monitor(
    spark: SparkSession,
    kind: str,
    source: str,
    table: str,
    checkpoint: str,
    data_dir: str | None = None,
    once: bool = False,
) -> Summary:
    """Update a table from streaming reports: latest, distinct, sessions, visits or windows."""
    jobs = {
        "latest": (reports.stream_latest_positions, None),
        "distinct": (reports.stream_dedupe_reports, None),
        "sessions": (sessions.stream_vehicle_sessions, None),
        "visits": (reports.stream_stop_visits, "stops"),
        "windows": (route_windows.stream_route_windows, "routes"),
    }
    if kind not in jobs:
        raise SystemExit(f"--kind must be one of {', '.join(jobs)}")
    job, lookup_table = jobs[kind]
    if lookup_table and not data_dir:
        raise SystemExit(
            f"--kind {kind} needs --data-dir, a data folder with {lookup_table}"
        )
    lookup_dfs = [read_table(spark, data_dir, lookup_table)] if lookup_table else []
    query = job(landed(spark, source, POSITIONS), *lookup_dfs, table, checkpoint, once)
    query.awaitTermination()
    return {"batches": len(query.recentProgress)}


@_command
def _publish_map(
    spark: SparkSession, table: str, data_dir: str, target: str
) -> Summary:
    """Export current vehicles as JSON lines, with stop and route names from a data folder."""
    lookup_dfs = read_tables(spark, data_dir, "stops", "routes")
    return {"rows": ingest.publish_live_map(table, *lookup_dfs, target).count()}


@_command
def _merge_latest(spark: SparkSession, table: str, target: str) -> DataFrame:
    """Upsert the hot table's reports into a last-known-position table."""
    merged_df = summaries.merge_latest_positions(hot_table(spark, table).read(), target)
    return merged_df.groupBy("action").count()


@_command
def _refresh_schedule(
    spark: SparkSession,
    source: str,
    table: str,
    target: str,
    prefix: str = HOME_AGENCY,
    raw_files: bool = False,
) -> DataFrame:
    """Publish new schedule releases from zips stored in Parquet or PUBLISHER/NAME.zip files."""
    if raw_files:
        zips_df = read_schedule_zips(spark, source)
    else:
        zips_df = _read_parquet(spark, source, "schedule_zips")
    published = schedule.refresh_schedule(
        zips_df, hot_table(spark, table).read(), target, prefix
    )
    return schedule.schedule_status(published)


@_command
def _load_release(
    spark: SparkSession, source: str, table: str, target: str, prefix: str = HOME_AGENCY
) -> Summary:
    """Replace the five schedule tables from one large, extracted release."""
    return schedule.load_release(source, hot_table(spark, table).read(), target, prefix)


@_command
def _update_route_stops(spark: SparkSession, table: str, target: str) -> Summary:
    """Refresh the routes' stop lists in a loaded release from the hot table's reports."""
    routes_df = schedule.update_route_stops(target, hot_table(spark, table).read())
    return {"routes_updated": routes_df.filter("updated").count()}


@_command
def _compact(spark: SparkSession, table: str, as_of: date) -> Summary:
    """Compact the hot table's partitions for completed weeks."""
    return {"weeks_compacted": retention.compact_closed_weeks(spark, table, as_of)}


@_command
def _archive(
    spark: SparkSession,
    table: str,
    archive: str,
    as_of: date,
    weeks: int = RETENTION_WEEKS,
) -> Summary:
    """Move expired weekly partitions from the hot table to the archive."""
    return retention.archive_expired_weeks(
        spark, table, archive, as_of, weeks
    )._asdict()


@_command
def _profile_archive(
    spark: SparkSession, archive: str, year: int | None = None
) -> DataFrame:
    """Profile the archive command's output by ISO year, optionally for a single year."""
    return retention.profile_stored_archive(spark, archive, year)


@_command
def _restore(
    spark: SparkSession,
    table: str,
    archive: str,
    first_week: date,
    last_week: date,
    target: str,
) -> Summary:
    """Copy a range of weeks from the hot table and the archive to a working table."""
    weeks = week_starts_between(first_week, last_week)
    hot_df = hot_table(spark, table).scan_weeks(weeks)
    cold_df = cold_archive(spark, archive).scan_weeks(weeks)
    return {"weeks": retention.restore_weeks(hot_df, cold_df, weeks, target).weeks()}


@_command
def _unlisted(spark: SparkSession, table: str) -> Summary:
    """List the folders that a stored table no longer references."""
    return {"unlisted": find_unreferenced_paths(spark, table)}


@_command
def _profile_exports(
    spark: SparkSession, source: str, report: str, year: int | None = None
) -> DataFrame:
    """Profile the Parquet objects under a folder, and list the empty and unreadable ones."""
    return exports.profile_archive(read_archive(spark, source), year, report).rows


@_command
def _unify_exports(
    spark: SparkSession, source: str, target: str, report: str
) -> Summary:
    """Union the Parquet objects under a folder into one table with a common schema."""
    result = exports.union_archives(read_archive(spark, source), target, report)
    return {"rows": result.rows.count(), "unreadable": result.skipped_objects.count()}


@_command
def _export_history(spark: SparkSession, table: str, target: str) -> Summary:
    """Export the hot table as JSON lines."""
    return {
        "path": export_json(hot_table(spark, table).read().select(*POSITIONS), target)
    }


@_command
def _transfer(spark: SparkSession, table: str, name: str = "vehicles") -> Summary:
    """Copy the hot table to the JDBC database configured in the Spark session."""
    if not spark.conf.get(URL_SETTING, None):
        raise SystemExit(f"set {URL_SETTING} to the database's JDBC URL")
    write_positions(hot_table(spark, table).read(), Database.from_settings(spark), name)
    return {"table": name}


@_command
def _query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    parameters: str = "{}",
    output: str | None = None,
) -> Summary | DataFrame:
    """Run a named query with a JSON object of parameters; show the rows or export JSON lines."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(f"--name must be one of {', '.join(sorted(queries))}")
    query_params = inspect.signature(queries[name]).parameters
    kwargs = {
        key: _get_converter(query_params[key])(value)
        for key, value in json.loads(parameters).items()
    }
    result_df = queries[name](spark, data_dir, **kwargs)
    return {"path": export_json(result_df, output)} if output else result_df


def _get_converter(parameter: inspect.Parameter) -> Callable:
    return _CONVERTERS[parameter.annotation.removesuffix(" | None")]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tramlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            option = f"--{parameter.name.replace('_', '-')}"
            if parameter.annotation == "bool":
                subparser.add_argument(option, action="store_true")
            elif parameter.default is parameter.empty:
                subparser.add_argument(
                    option, type=_get_converter(parameter), required=True
                )
            else:
                subparser.add_argument(
                    option, type=_get_converter(parameter), default=parameter.default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its JSON summary or the first rows of its DataFrame."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tramlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    result = _COMMANDS[options.pop("command")](spark, **options)
    if isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    else:
        print(json.dumps(result, default=str))
