"""Streaming results match batch results regardless of micro-batching, restarts and replays."""

from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    make_arrow_table,
    at,
    entity,
    make_dataframe,
    payload,
    poll,
    make_position,
)
from tests.compare import assert_same_rows
from tramlake.jobs.ingest import ingest_positions, quarantine_table
from tramlake.schemas import INPUT_TABLES
from tramlake.sources.inputs import read_table
from tramlake.sources.tables import StoredTable, hot_table
from tramlake.streaming import reports, route_windows, sessions
from tramlake.streaming.ingest import landed_polls, stream_positions
from tramlake.streaming.runner import landed, replay


class StreamHarness:
    """Write files to a landing directory and restart a streaming job to process each one."""

    def __init__(self, spark, base_dir, job, table="vehicles"):
        self.spark = spark
        self.folder = base_dir
        self.job = job
        self.table = table
        self.output = str(base_dir / "output")
        self._files = count()
        (base_dir / "landing").mkdir()

    def deliver(self, *rows):
        file_path = self.folder / "landing" / f"{next(self._files)}.parquet"
        pq.write_table(make_arrow_table(self.table, rows), file_path)
        self.catch_up()

    def catch_up(self):
        source_df = landed(
            self.spark, str(self.folder / "landing"), INPUT_TABLES[self.table]
        )
        checkpoint = str(self.folder / "progress")
        query = self.job(
            source_df, table_path=self.output, checkpoint_path=checkpoint, once=True
        )
        query.awaitTermination()

    def deliver_with_crash(self, *rows):
        """Fail the job right after a table commit, then restart it so Spark replays the batch."""
        original_publish = StoredTable.publish

        def publish_then_fail(*args):
            original_publish(*args)
            raise InterruptedError("lost the machine")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(StoredTable, "publish", publish_then_fail)
            with pytest.raises(StreamingQueryException, match="lost the machine"):
                self.deliver(*rows)
        self.catch_up()


def test_streaming_ingestion_matches_batch_ingestion(spark, sample_dir, tmp_path):
    polls_df = read_table(spark, sample_dir, "feed_polls")
    ingest_positions(polls_df, f"{tmp_path}/batch", "all")
    replay(
        polls_df,
        ["poll_id"],
        partial(stream_positions, table_path=f"{tmp_path}/stream"),
    )
    for table in (hot_table, quarantine_table):
        assert_same_rows(
            *(table(spark, f"{tmp_path}/{mode}").read() for mode in ("stream", "batch"))
        )


def test_ingestion_recovers_from_crash_and_deduplicates_polls(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, stream_positions, "feed_polls")
    valid = poll(1, payload(entity("a")))
    # The HTML error page is synthetic test data.
    partly_valid = poll(2, payload(entity("b"), entity(None)))
    malformed = poll(3, b"<html>")
    stream.deliver_with_crash(valid, valid, partly_valid)
    stream.deliver(valid, partly_valid, malformed)
    stream.deliver(malformed)
    assert_same_rows(
        hot_table(spark, stream.output).read().select("vehicle_id"), [("a",), ("b",)]
    )
    quarantined_df = (
        quarantine_table(spark, stream.output).read().select("poll_id", "reason")
    )
    assert_same_rows(quarantined_df, [(2, "missing_vehicle"), (3, "malformed_payload")])


def test_continuous_ingestion_reads_raw_response_files(spark, tmp_path):
    (tmp_path / "landing" / "feed").mkdir(parents=True)
    (tmp_path / "landing" / "feed" / "0800.pb").write_bytes(
        payload(entity("a"), entity("b"))
    )
    polls_df = landed_polls(spark, f"{tmp_path}/landing", raw_files=True)
    query = stream_positions(polls_df, f"{tmp_path}/hot", f"{tmp_path}/progress")
    try:
        while not query.lastProgress:
            assert not query.awaitTermination(0.5)
    finally:
        query.stop()
    assert hot_table(spark, f"{tmp_path}/hot").read().count() == 2


def test_latest_position_is_not_overwritten_by_late_rows_and_counts_reports_once(
    spark, tmp_path
):
    stream = StreamHarness(spark, tmp_path, reports.stream_latest_positions)
    stream.deliver_with_crash(
        make_position("a", "2026-01-20"), make_position("b", "2026-01-20", route_id="7")
    )
    stream.deliver(make_position("a", "2026-01-01", route_id="late"))
    latest_df = reports.latest_positions_table(spark, stream.output).read()
    assert_same_rows(latest_df.select("route_id", "reports"), [(None, 2), ("7", 1)])


def test_deduplicates_reports_across_batches(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, reports.stream_dedupe_reports)
    stream.deliver_with_crash(
        make_position("a", "1969-12-31 16:00"), make_position("a", "1969-12-31 16:00")
    )
    stream.deliver(
        make_position("a", "1969-12-31 16:00"),
        make_position("a", "1969-12-31 16:00", route_id=""),
    )
    distinct_df = reports.distinct_reports_table(spark, stream.output).read()
    assert_same_rows(distinct_df.select("route_id"), [(None,), ("",)])


def test_late_report_extends_stop_dwell_time(spark, tmp_path):
    job = partial(
        reports.stream_stop_visits,
        stops=make_dataframe(spark, "stops", [("7", "Pier")]),
    )
    stop_fields = dict(
        trip_id="t", current_status=1, current_stop_sequence=1, stop_id=7
    )
    stream = StreamHarness(spark, tmp_path, job)
    stream.deliver(make_position("a", "2026-01-19 00:00:30", **stop_fields))
    stream.deliver_with_crash(make_position("a", "2026-01-18 23:59:00", **stop_fields))
    visits_df = reports.stop_visits_table(spark, stream.output).read()
    assert_same_rows(visits_df.select("stop_name", "dwell_seconds"), [("Pier", 90)])


def test_late_rows_update_windows_across_week_boundary(spark, tmp_path):
    job = partial(
        route_windows.stream_route_windows, routes=make_dataframe(spark, "routes", [])
    )
    stream = StreamHarness(spark, tmp_path, job)
    stream.deliver(make_position("a", "2026-01-19 00:01", route_id="7", speed_mph=2))
    stream.deliver_with_crash(
        make_position("a", "2026-01-18 23:51", route_id="7", speed_mph=4)
    )
    windows_df = route_windows.route_windows_table(spark, stream.output).read()
    assert_same_rows(
        windows_df.selectExpr(
            "minute(window_start)", "reports", "vehicle_count", "avg_speed"
        ),
        [
            (40, 1, 1, 4.0),
            (45, 1, 1, 4.0),
            (50, 2, 1, 3.0),
            (55, 1, 1, 2.0),
            (0, 1, 1, 2.0),
        ],
    )


def test_late_rows_merge_and_extend_sessions_across_week_boundary(spark, tmp_path):
    def make_reports(*times):
        return [make_position("a", f"2026-01-{time}", trip_id="t") for time in times]

    stream = StreamHarness(spark, tmp_path, sessions.stream_vehicle_sessions)
    stream.deliver(*make_reports("18 23:35", "18 23:45", "19 00:05", "19 00:15:01"))
    stream.deliver_with_crash(*make_reports("18 23:55"))
    stream.deliver(*make_reports("18 23:25"))
    assert_same_rows(
        sessions.sessions_table(spark, stream.output).read().drop("week_start"),
        [
            ("a", at("2026-01-18 23:25"), at("2026-01-19 00:05"), 5, 0, 1),
            ("a", at("2026-01-19 00:15:01"), at("2026-01-19 00:15:01"), 1, 0, 1),
        ],
    )


@pytest.mark.parametrize(
    ("kind", "most_rows"), [("visits", 1), ("windows", 4), ("sessions", 4)]
)
def test_rows_written_scale_with_batch_size_not_partition_size(
    spark, tmp_path, kind, most_rows
):
    jobs = {
        "visits": partial(
            reports.stream_stop_visits, stops=make_dataframe(spark, "stops", [])
        ),
        "windows": partial(
            route_windows.stream_route_windows,
            routes=make_dataframe(spark, "routes", []),
        ),
        "sessions": sessions.stream_vehicle_sessions,
    }

    def make_stopped_position(vehicle, time):
        stop_fields = dict(current_status=1, current_stop_sequence=1, stop_id=7)
        return make_position(
            vehicle, f"2026-01-20 {time}", route_id=vehicle, trip_id="t", **stop_fields
        )

    def count_rows_on_disk():
        files = (tmp_path / "output").rglob("*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    stream = StreamHarness(spark, tmp_path, jobs[kind])
    stream.deliver(
        *(make_stopped_position(str(vehicle), "08:00") for vehicle in range(200))
    )
    initial_count = count_rows_on_disk()
    stream.deliver(make_stopped_position("7", "08:01"))
    assert (
        initial_count >= 200 and 0 < count_rows_on_disk() - initial_count <= most_rows
    )
