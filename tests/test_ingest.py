"""Tests for decoding polls, validating positions and appending them to the hot table."""

import os
import re
import struct
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pytest

from tests.builders import (
    POLLED_AT,
    POLLED_EPOCH,
    at,
    entity,
    make_dataframe,
    payload,
    poll,
    make_position,
)
from tests.compare import assert_same_rows, collect_records, read_table_records
from tramlake.jobs.ingest import (
    backfill_positions,
    ingest_files,
    ingest_positions,
    publish_live_map,
    quarantine_table,
)
from tramlake.operators.feed_health import feed_freshness, position_quality_daily
from tramlake.operators.positions import (
    assign_position_ids,
    ingest_report,
    late_arrivals,
)
from tramlake.plans.ingestion import queries
from tramlake.schemas import HOME_TIME_ZONE
from tramlake.sources.feed import decode_feeds
from tramlake.sources.inputs import read_table
from tramlake.sources.tables import FOLDERS_PER_COMPACTION, hot_table

# Synthetic malformed payloads.
ERROR_PAGE = b"<html><body>503 Service Unavailable</body></html>"
TRUNCATED_PAYLOAD = payload(entity("first"), entity("second"))[:-3]
NESTED_FIELDS = {1: {}, 2: {3: {}, 4: {1: {}, 2: {}, 8: {}}, 5: {}}}


def decode_protobuf(data: bytes, nested_fields: dict) -> dict[int, list]:
    """Decode protobuf wire format independently of the library's decoder."""
    stream, fields = iter(data), {}

    def read_varint(byte):
        return byte if byte < 128 else byte - 128 + (read_varint(next(stream)) << 7)

    for first_byte in stream:
        field_number, wire_type = divmod(read_varint(first_byte), 8)
        if wire_type == 0:
            value = read_varint(next(stream))
        else:
            size = (
                read_varint(next(stream)) if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            )
            value = bytes([next(stream) for _ in range(size)])
        value = (
            decode_protobuf(value, nested_fields[field_number])
            if field_number in nested_fields
            else value
        )
        fields.setdefault(field_number, []).append(value)
    return fields


def expected_position(fields: dict) -> dict | str:
    """Return the expected stored columns for a vehicle position, or its rejection reason."""
    message = {field_number: values[-1] for field_number, values in fields.items()}

    def get_field(parent, field_number, default):
        return (
            message[parent].get(field_number, [default])[-1]
            if parent in message
            else None
        )

    def to_str(value):
        return None if value is None else value.decode()

    def to_float(value):
        return None if value is None else struct.unpack("<f", value)[0]

    vehicle = to_str(get_field(8, 1, b""))
    route = to_str(get_field(1, 5, b""))
    trip = to_str(get_field(1, 1, b""))
    stop = to_str(message.get(7))
    direction = get_field(1, 6, 0)
    epoch = message.get(5, 0)
    if vehicle is None:
        return "missing_vehicle"
    if max(len(identifier or "") for identifier in (vehicle, route, trip)) > 50:
        return "too_long"
    if stop is not None and not (
        re.fullmatch(" *[+-]?[0-9]+ *", stop) and abs(int(stop)) < 2**31
    ):
        return "bad_stop_id"
    if (direction or 0) >= 2**15 or message.get(3, 0) >= 2**31 or epoch > 253402300799:
        return "out_of_range"
    local_time = datetime.fromtimestamp(epoch, ZoneInfo(HOME_TIME_ZONE)).replace(
        tzinfo=None
    )
    return {
        "vehicle_id": vehicle,
        "route_id": route,
        "lat": to_float(get_field(2, 1, bytes(4))),
        "lon": to_float(get_field(2, 2, bytes(4))),
        "bearing": to_float(get_field(2, 3, None)),
        "speed_mph": to_float(get_field(2, 5, None)),
        "timestamp": local_time,
        "active": bool(trip),
        "trip_id": trip,
        "direction_id": direction,
        "current_stop_sequence": message.get(3),
        "current_status": message[4] if message.get(4) in range(3) else None,
        "stop_id": None if stop is None else int(stop),
        "occupancy": message[9] if message.get(9) in range(9) else None,
        "event_time": datetime.fromtimestamp(epoch, UTC),
        "week_start": local_time.date() - timedelta(local_time.weekday()),
    }


@pytest.fixture(scope="module")
def outcomes(sample_dir):
    """Map each sample poll ID to its entities' expected outcomes, or None if the poll is malformed."""
    outcomes_by_poll = {}
    for row in read_table_records(sample_dir, "feed_polls"):
        try:
            entities = decode_protobuf(row["payload"], NESTED_FIELDS).get(2, [])
        except (StopIteration, KeyError):
            outcomes_by_poll[row["poll_id"]] = None
            continue
        outcomes_by_poll[row["poll_id"]] = [
            expected_position(e[4][-1]) if 4 in e else None for e in entities
        ]
    return outcomes_by_poll


def accepted_rows(outcomes):
    return [
        {"poll_id": poll_id, "entity_index": index, **outcome}
        for poll_id, entities in outcomes.items()
        for index, outcome in enumerate(entities or [])
        if isinstance(outcome, dict)
    ]


def ingest(spark, path, *payloads, batch_id="batch", **options):
    polls = make_dataframe(
        spark, "feed_polls", [poll(*poll_args) for poll_args in enumerate(payloads)]
    )
    return ingest_positions(polls, str(path), batch_id, **options)


def stored(spark, path):
    return collect_records(
        hot_table(spark, str(path)).read().orderBy("poll_id", "entity_index")
    )


def test_ingested_sample_polls_match_reference_decoder(spark, sample_dir, outcomes):
    positions = queries.ingest_positions(spark, sample_dir)
    assert_same_rows(positions.drop("id"), accepted_rows(outcomes))
    assert positions.select("id", "timestamp").distinct().count() == len(
        accepted_rows(outcomes)
    )


def test_report_accounts_for_every_sample_poll(spark, sample_dir, outcomes):
    expected = []
    for poll_id, entities in outcomes.items():
        type_counts = Counter(type(outcome) for outcome in entities or [])
        weeks = {
            outcome["week_start"]
            for outcome in entities or []
            if isinstance(outcome, dict)
        }
        status = "loaded" if type_counts[str] + type_counts[dict] else "empty"
        counts = (
            type_counts.total(),
            type_counts[type(None)],
            type_counts[str],
            type_counts[dict],
            len(weeks),
        )
        expected.append((poll_id, "malformed" if entities is None else status, *counts))
    assert_same_rows(queries.ingest_report(spark, sample_dir).drop("feed"), expected)


def test_refresh_live_map_returns_latest_accepted_positions(
    spark, sample_dir, outcomes
):
    short_name_counts = Counter(
        row["route_short_name"] for row in read_table_records(sample_dir, "routes")
    )
    del short_name_counts[None]
    positions = accepted_rows(outcomes) + read_table_records(sample_dir, "vehicles")
    latest_timestamp = max(position["timestamp"] for position in positions)
    expected = [
        (latest_timestamp, position["vehicle_id"], position["stop_id"])
        for position in positions
        if position["timestamp"] == latest_timestamp
        for _ in range(short_name_counts[position["route_id"]] or 1)
    ]
    live_map = queries.refresh_live_map(spark, sample_dir)
    assert_same_rows(
        live_map.select("timestamp", "vehicle_id", "next_stop_id"), expected
    )


def test_conform_positions_reports_first_rejection_reason_and_keeps_valid_values(
    spark, data_dir
):
    def try_cast_int(value, bits):
        return (
            value
            if value is None or -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
            else None
        )

    expected = set()
    for row in read_table_records(data_dir, "feed_entities"):
        if (message := row["vehicle"]) is None:
            continue
        trip = message["trip"] or {}
        raw_stop = message["stop_id"]
        vehicle = message["vehicle"] and (message["vehicle"]["id"] or "")
        is_numeric = re.fullmatch(" *[+-]?[0-9]+ *", raw_stop or "")
        stop = try_cast_int(int(raw_stop), 32) if is_numeric else None
        raw_values = [
            (trip["direction_id"] or 0) if trip else None,
            message["current_stop_sequence"],
            message["current_status"],
            message["occupancy_status"],
        ]
        cast_values = [*map(try_cast_int, raw_values, [16, 32, 16, 16])]
        identifiers = vehicle, trip.get("trip_id"), trip.get("route_id")
        has_valid_timestamp = 0 <= (message["timestamp"] or 0) <= 253402300799
        violations = {
            "missing_vehicle": vehicle is None,
            "too_long": any(len(identifier or "") > 50 for identifier in identifiers),
            "bad_stop_id": raw_stop is not None and stop is None,
            "out_of_range": cast_values != raw_values or not has_valid_timestamp,
        }
        reason = next(
            (rule for rule, is_violated in violations.items() if is_violated), None
        )
        expected.add(
            (row["poll_id"], row["entity_index"], vehicle, stop, *cast_values, reason)
        )

    conformed = collect_records(queries.conform_positions(spark, data_dir))
    assert len({row.pop("id") for row in conformed} - {None}) == len(expected)
    assert_same_rows(conformed, expected)


def test_missing_fields_use_feed_defaults(spark, tmp_path):
    entities = [
        entity("", epoch=None),
        entity(trip={}, position={}, status=3, occupancy=9),
        entity(trip={1: "t"}, position={1: 37.7749, 5: 0.0}, status=0, stop_id=" 007 "),
        entity(b"\xffbus"),
    ]
    assert ingest(spark, tmp_path, payload(*entities)) == (4, 0)
    minimal, defaulted, populated, invalid_utf8 = stored(spark, tmp_path)
    assert (minimal["vehicle_id"], minimal["trip_id"], minimal["lat"]) == (
        "",
        None,
        None,
    )
    assert (minimal["timestamp"], minimal["week_start"]) == (
        at("1969-12-31 16:00"),
        date(1969, 12, 29),
    )
    assert (defaulted["trip_id"], defaulted["route_id"], defaulted["direction_id"]) == (
        "",
        "",
        0,
    )
    assert (defaulted["lat"], defaulted["speed_mph"], defaulted["active"]) == (
        0,
        None,
        False,
    )
    assert (defaulted["current_status"], defaulted["occupancy"]) == (None, None)
    assert (populated["lat"], populated["speed_mph"], populated["active"]) == (
        37.774898529052734,
        0,
        True,
    )
    assert (populated["current_status"], populated["stop_id"]) == (0, 7)
    assert invalid_utf8["vehicle_id"] == "\ufffdbus"


def test_ambiguous_dst_timestamps_differ_only_in_event_time(spark, tmp_path):
    ingest(spark, tmp_path, payload(entity(epoch=1762072200), entity(epoch=1762075800)))
    first, second = stored(spark, tmp_path)
    assert first["timestamp"] == second["timestamp"] == at("2025-11-02 01:30")
    assert second["event_time"].timestamp() - first["event_time"].timestamp() == 3600


def test_invalid_polls_and_entities_are_quarantined_and_valid_rows_are_loaded(
    spark, tmp_path
):
    mixed_payload = payload(
        {1: "alert only", 5: {}},
        entity(None, stop_id="A12"),
        entity("x" * 51, stop_id="A12"),
        entity(stop_id="", sequence=2**31),
        entity(epoch=2**63 + 5),
        entity("é" * 50),
    )
    assert ingest(spark, tmp_path, mixed_payload, ERROR_PAGE, TRUNCATED_PAYLOAD) == (
        1,
        6,
    )
    assert [row["entity_index"] for row in stored(spark, tmp_path)] == [5]
    quarantined = quarantine_table(spark, str(tmp_path)).read()
    assert_same_rows(
        quarantined.drop("source", "polled_at", "content"),
        [
            (0, 1, "missing_vehicle", None, "A12"),
            (0, 2, "too_long", "x" * 51, "A12"),
            (0, 3, "bad_stop_id", "v", ""),
            (0, 4, "out_of_range", "v", None),
            (1, None, "malformed_payload", None, None),
            (2, None, "malformed_payload", None, None),
        ],
    )
    assert quarantined.filter("poll_id = 1").first().content == ERROR_PAGE


def test_report_distinguishes_empty_and_malformed_polls(spark):
    payloads = [
        b"",
        payload(),
        payload({5: {}}),
        TRUNCATED_PAYLOAD,
        payload(entity(None), entity(), {}),
    ]
    polls = make_dataframe(
        spark, "feed_polls", [poll(*poll_args) for poll_args in enumerate(payloads)]
    )
    assert_same_rows(
        ingest_report(decode_feeds(polls)).drop("feed"),
        [
            (0, "empty", 0, 0, 0, 0, 0),
            (1, "empty", 0, 0, 0, 0, 0),
            (2, "empty", 1, 1, 0, 0, 0),
            (3, "malformed", 0, 0, 0, 0, 0),
            (4, "loaded", 3, 1, 1, 1, 1),
        ],
    )


def test_decoded_sample_polls_can_be_backfilled(spark, sample_dir, outcomes, tmp_path):
    backfill_positions(
        queries.decode_feeds(spark, sample_dir), str(tmp_path), "backlog"
    )
    positions = hot_table(spark, str(tmp_path)).read()
    assert_same_rows(positions.drop("id", "polled_at"), accepted_rows(outcomes))


def test_feed_freshness_detects_stale_feed(spark):
    stale_payload = payload(
        entity(epoch=POLLED_EPOCH - 400), entity(epoch=POLLED_EPOCH * 1000), {}
    )
    payloads = [
        stale_payload,
        stale_payload,
        payload(entity(epoch=POLLED_EPOCH - 10)),
        payload(),
        ERROR_PAGE,
    ]
    polls = make_dataframe(
        spark, "feed_polls", [poll(*poll_args) for poll_args in enumerate(payloads)]
    )
    expected = "test-feed", POLLED_AT, 5, 1, 2, 2, 270.0, 400
    assert_same_rows(feed_freshness(decode_feeds(polls)), [expected])


def test_empty_feed_writes_nothing(spark, tmp_path):
    assert ingest(spark, tmp_path, b"", payload()) == (0, 0)
    assert hot_table(spark, str(tmp_path)).weeks() == []


def test_replay_and_redelivery_are_idempotent_but_repeated_reports_are_appended(
    spark, tmp_path
):
    content = payload(entity(), entity())
    assert ingest(spark, tmp_path, content, time_zone="UTC").written == 2
    initial_rows = stored(spark, tmp_path)
    assert initial_rows[0]["timestamp"] == POLLED_AT.replace(tzinfo=None)
    assert ingest(spark, tmp_path, content, time_zone="UTC").written == 0
    assert (
        ingest(
            spark, tmp_path, content, content, batch_id="next", time_zone="UTC"
        ).written
        == 2
    )
    assert stored(spark, tmp_path)[:2] == initial_rows


def test_late_rows_are_partitioned_by_event_week(spark, tmp_path):
    ages = [0, 300, 301, 30 * 86400]
    ingest(
        spark, tmp_path, payload(*(entity(epoch=POLLED_EPOCH - age) for age in ages))
    )
    this_week = date(2026, 1, 19)
    old_week = date(2025, 12, 22)
    assert_same_rows(
        late_arrivals(hot_table(spark, str(tmp_path)).read()),
        [
            (
                this_week,
                this_week,
                3,
                1,
                at("2026-01-22 11:54:59"),
                at("2026-01-22 12:00"),
            ),
            (old_week, this_week, 1, 1, at("2025-12-23 12:00"), at("2025-12-23 12:00")),
        ],
    )


def test_backfill_and_live_polls_with_same_poll_id_get_distinct_position_ids(
    spark, tmp_path
):
    ingest(spark, tmp_path, payload(entity()))
    message = {"vehicle": {"id": "v"}, "timestamp": POLLED_EPOCH}
    duplicate_rows = [
        (0, 0, POLLED_AT, "e", False, message),
        (0, 1, POLLED_AT, "e", False, {}),
    ] * 2
    assert backfill_positions(
        make_dataframe(spark, "feed_entities", duplicate_rows), str(tmp_path), "old"
    ) == (1, 1)
    assert len({row["id"] for row in stored(spark, tmp_path)}) == 2


def test_ids_increase_in_arrival_order_and_stay_unique_for_out_of_range_keys(spark):
    in_range_keys = [(0, 0), (0, 2**20 - 1), (1, 0), (2**38 - 1, 5)]
    out_of_range_keys = [(2**38, 0), (-1, 0), (0, 2**20), (2**63 - 1, 0)]
    keys = make_dataframe(
        spark,
        {"poll_id": "bigint", "entity_index": "int"},
        in_range_keys + out_of_range_keys,
    )
    ids = [row["id"] for row in collect_records(assign_position_ids(keys, source=15))]
    assert len(set(ids)) == len(ids)
    assert ids[:4] == sorted(ids[:4]) and ids[0] > 2**62 and max(ids[4:]) < 0


def test_live_map_reads_only_latest_week_partition(spark, tmp_path):
    history = [
        make_position("old", "2026-01-05 10:00"),
        make_position("new", "2026-01-12 10:00"),
    ]
    hot_table(spark, str(tmp_path / "hot")).append(
        make_dataframe(spark, "vehicles", history)
    )
    lookups = make_dataframe(spark, "stops", []), make_dataframe(spark, "routes", [])
    live_map = publish_live_map(str(tmp_path / "hot"), *lookups, str(tmp_path / "map"))
    assert all("2026-01-12" in path for path in live_map.inputFiles())
    exported = "".join(path.read_text() for path in tmp_path.glob("map/current/*.json"))
    assert (
        '{"timestamp":"2026-01-12T10:00:00","vehicle_id":"new","route_id":null'
        in exported
    )
    assert len(exported.splitlines()) == 1


def test_all_quarantined_rows_preserve_raw_feed_ids(spark, sample_dir, tmp_path):
    larger_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    expected = []
    for row in read_table_records(larger_sample_dir, "feed_polls"):
        try:
            entities = decode_protobuf(row["payload"], NESTED_FIELDS).get(2, [])
        except (StopIteration, KeyError):
            expected.append((row["poll_id"], None, "malformed_payload", None, None))
            continue
        for index, message in (
            (index, e[4][-1]) for index, e in enumerate(entities) if 4 in e
        ):
            if isinstance(reason := expected_position(message), str):
                raw_ids = message.get(8, [{}])[-1].get(1), message.get(7)
                decoded_ids = (values and values[-1].decode() for values in raw_ids)
                expected.append((row["poll_id"], index, reason, *decoded_ids))
    ingest_positions(
        read_table(spark, larger_sample_dir, "feed_polls"), str(tmp_path), "all"
    )
    quarantined = quarantine_table(spark, str(tmp_path)).read()
    assert_same_rows(quarantined.drop("source", "polled_at", "content"), expected)


def test_file_poll_ids_follow_modification_time_and_are_stable_on_redelivery(
    spark, tmp_path
):
    def write_and_ingest(minutes):
        for minute in minutes:
            file = tmp_path / "feed" / f"{59 - minute}.pb"
            epoch = POLLED_EPOCH + 60 * minute
            file.write_bytes(payload(entity("v", epoch)))
            os.utime(file, (epoch, epoch))
        files = spark.read.load(str(tmp_path / "feed"), "binaryFile")
        return ingest_files(files, str(tmp_path / "hot"), str(minutes)).written

    (tmp_path / "feed").mkdir()
    assert [
        write_and_ingest(minutes) for minutes in (range(40), range(40, 60), [])
    ] == [40, 20, 0]
    positions = hot_table(spark, str(tmp_path / "hot")).read()
    assert [row.poll_id for row in positions.orderBy("timestamp").collect()] == [
        *range(1, 61)
    ]
    quality = position_quality_daily(
        positions,
        make_dataframe(spark, "stops", []),
        make_dataframe(spark, "trips", []),
    )
    assert_same_rows(quality.select("row_count", "late_rows"), [(60, 0)])


def test_hot_and_quarantine_tables_deduplicate_after_compaction(spark, tmp_path):
    def ingest_poll(poll_id, batch_id):
        polls = make_dataframe(
            spark, "feed_polls", [poll(poll_id, payload(entity("v"), entity(None)))]
        )
        return ingest_positions(polls, str(tmp_path), batch_id)

    for index in range(FOLDERS_PER_COMPACTION):
        assert ingest_poll(index, str(index)) == (1, 1)
    assert ingest_poll(3, "again") == (0, 0)
    for table in (
        hot_table(spark, str(tmp_path)),
        quarantine_table(spark, str(tmp_path)),
    ):
        assert (len(table.folders()), table.read().count()) == (
            1,
            FOLDERS_PER_COMPACTION,
        )
