"""Synthetic edge-case tables with many ties, boundary values, hot keys and invalid values."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

from tests.builders import POLLED_AT, at

_BASE_TIMESTAMPS = [
    "1969-12-31 16:00:00",
    "1970-01-01 00:00:00",
    "2025-10-05 02:10:00",
    "2025-12-08 00:00:00",
    "2025-12-28 23:55:00",
    "2025-12-31 23:58:00",
    "2026-01-05 00:00:00",
    "2026-01-12 03:55:00",
]
_OFFSET_SECONDS = [
    -600,
    -300,
    -0.000001,
    0,
    0,
    0,
    0.5,
    1,
    60,
    180,
    180.5,
    240,
    300,
    301,
    600,
    1201,
    4801,
]
_LATEST_TIMESTAMPS = ["2026-01-21 08:30:00"] * 3 + [
    "2026-01-21 08:29:00",
    "2026-01-21 08:28:59.5",
]
_VEHICLES = ["hot"] * 6 + [
    "",
    "a",
    "A",
    "a ",
    "01",
    "1",
    "é",
    "e\u0301",
    "😀",
    "～",
    'q"\n\\',
]
_ROUTES = ["40"] * 4 + [None, "", "7", "40 ", "SF:12", "2R", "none"]
_TRIPS = ["t1"] * 3 + [None, "", "t2", "t3", "t4", "T1"]
_STOPS = [7, 7, 8, 9, 10, 100, -1, 10001, None]
_CENTRES = [(37.5, -122.25)] * 4 + [
    (0, 0),
    (89.9995, 10),
    (-16.5, 179.9995),
    (-16.5, -179.9995),
]
_EDGE_CASE_FLOATS = [None, math.nan, math.inf, -math.inf, -0.0, 0.0, 1e300, 5e-324]
_MALFORMED_TIMES = [
    None,
    "",
    "8:5",
    "07:60:00",
    "07:00:00\n",
    " 7:00:00",
    "107:00:00",
    "٠٧:00:00",
]


def _random_coordinates(rng: random.Random) -> tuple[float | None, float | None]:
    lat, lon = rng.choice(_CENTRES)
    if rng.random() < 0.1:
        return rng.choice([lat, *_EDGE_CASE_FLOATS]), rng.choice(_EDGE_CASE_FLOATS)
    jitter = rng.choice([0, 0.0002, 0.0002, 0.002, 0.002, 0.02])
    return lat + rng.uniform(-jitter, jitter), lon + rng.uniform(-jitter, jitter)


def _random_position(rng: random.Random) -> dict:
    lat, lon = _random_coordinates(rng)
    timestamp = at(rng.choice(_BASE_TIMESTAMPS)) + timedelta(
        seconds=rng.choice(_OFFSET_SECONDS)
    )
    return {
        "id": rng.choice([rng.randrange(400), rng.randrange(-(2**62), 2**62)]),
        "vehicle_id": rng.choice(_VEHICLES),
        "route_id": rng.choice(_ROUTES),
        "lat": lat,
        "lon": lon,
        "bearing": rng.choice([90.0, 0.1 + 0.2, None]),
        "speed_mph": rng.choice(
            [rng.uniform(0, 50), 5.0, 50.0, -1.0, rng.choice(_EDGE_CASE_FLOATS)]
        ),
        "timestamp": (
            at(rng.choice(_LATEST_TIMESTAMPS)) if rng.random() < 0.015 else timestamp
        ),
        "active": rng.choice([True, True, False, False, None]),
        "trip_id": rng.choice(_TRIPS),
        "direction_id": rng.choice([0, 0, 1, None]),
        "current_stop_sequence": rng.choice([None, -1, *range(1, 8)]),
        "current_status": rng.choice([1, 1, 1, 0, 2, None]),
        "stop_id": rng.choice(_STOPS),
        "occupancy": rng.choice([None, -1, *range(9)]),
    }


def _deduplicate_by_key(rows: list[dict]) -> list[dict]:
    return list({(row["id"], row["timestamp"]): row for row in rows}.values())


def _random_entity(rng: random.Random, index: int) -> dict:
    def maybe_null(value):
        return None if rng.random() < 0.15 else value

    def random_text():
        return maybe_null(rng.choice(["x"] * 9 + ["", "é" * 50, "😀" * 50, "x" * 51]))

    stop_ids = ["7"] * 9 + [
        "007",
        " +8 ",
        "-9",
        "",
        "A1",
        "1.0",
        "7\n",
        "\t7",
        "٣",
        "2147483648",
    ]
    epochs = [1762072200, 1762075800, 1741514400, 1767225600] * 3 + [
        -1,
        253402300799,
        2**62,
    ]
    trip = {
        "trip_id": random_text(),
        "route_id": random_text(),
        "direction_id": rng.choice([0, 1, None, 2**15]),
    }
    vehicle = {
        "trip": maybe_null(trip),
        "position": maybe_null(
            {"latitude": maybe_null(37.7749), "speed": maybe_null(0.0)}
        ),
        "vehicle": maybe_null({"id": random_text()}),
        "timestamp": maybe_null(rng.choice(epochs)),
        "stop_id": maybe_null(rng.choice(stop_ids)),
        "current_stop_sequence": maybe_null(rng.choice([1] * 9 + [2**31 - 1, 2**31])),
        "current_status": maybe_null(rng.choice([1] * 9 + [40000])),
        "occupancy_status": maybe_null(rng.choice([3] * 9 + [-32769])),
    }
    poll_id = [1, 2, -3, 2**50][index % 4]
    return dict(
        poll_id=poll_id,
        entity_index=index,
        polled_at=POLLED_AT,
        vehicle=maybe_null(vehicle),
    )


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every input table except those that hold binary objects."""
    rng = random.Random(seed)
    stop_ids = [
        "7",
        "007",
        "8",
        "9",
        "10",
        "10001",
        "A1",
        "😀",
        "～",
        "",
        *map(str, range(200, 260)),
    ]
    trip_ids = [
        None,
        "",
        "SF:",
        "SF:t1",
        "SF:t2",
        "SF:t3",
        "SFX:t1",
        "sf:t1",
        "7",
        "QA:1",
        "QA:2",
    ]
    shape_ids = [None, "SF:s1", "SF:s2", "SF:s3", "QA:s1"]
    route_names = {
        "40": "40",
        "QA:40": "40",
        "SF:12": "12",
        "SF:7": "7",
        "2R": None,
        "": "none",
    }

    def random_time():
        hour = rng.choice(["0", "00", "6", "7", "07", "08", "23", "24", "27"])
        return rng.choice(
            [f"{hour}:{rng.randrange(0, 60, 5):02}:00"] * 24 + _MALFORMED_TIMES
        )

    def random_stop_time():
        stop_id = rng.choice([None, "unknown", *stop_ids[:12]])
        sequence = rng.choice([None, *range(1, 8)])
        return (
            rng.choice(trip_ids),
            stop_id,
            sequence,
            random_time(),
            random_time(),
            rng.choice([1, None]),
        )

    def random_trip():
        column_choices = [
            trip_ids,
            [None, "gone", *route_names],
            shape_ids,
            [0, 1, None],
            ["daily", None],
        ]
        return tuple(map(rng.choice, column_choices))

    def random_shape_point():
        distance = rng.choice([rng.uniform(0, 9000), None, math.nan])
        return (
            rng.choice(shape_ids),
            *_random_coordinates(rng),
            rng.choice([None, *range(-2, 99)]),
            distance,
        )

    hot_rows = [_random_position(rng) for _ in range(1500)]
    hot_rows = _deduplicate_by_key(
        hot_rows + [row | {"id": row["id"] + 1} for row in hot_rows[:80]]
    )
    archive_rows = [_random_position(rng) for _ in range(400)] + hot_rows[:40]
    archive_rows += [
        row | {"vehicle_id": "retired", "route_id": ""} for row in hot_rows[40:60]
    ]
    entities = [_random_entity(rng, index) for index in range(400)]
    stop_times = [random_stop_time() for _ in range(110)]
    return {
        "vehicles": hot_rows,
        "vehicle_archive": _deduplicate_by_key(archive_rows),
        "feed_entities": entities + entities[:30],
        "routes": [
            (
                route_id,
                rng.choice(["SF", "SF", "QA"]),
                name,
                f"Line {name}",
                None,
                index - 1,
            )
            for index, (route_id, name) in enumerate(route_names.items())
        ],
        "stops": [
            (stop_id, rng.choice([None, *_VEHICLES]), *_random_coordinates(rng))
            for stop_id in stop_ids
        ],
        "trips": [random_trip() for _ in range(24)] * 2,
        "stop_times": stop_times + stop_times[:10],
        "shape_points": [random_shape_point() for _ in range(500)]
        + [("SF:lone", 1e-5, 2.0, 1, None)],
        "calendar": [
            ("daily", 1, 1, 1, 0, 1, 1, 1, date(2025, 10, 1), date(2026, 1, 20))
        ],
        "calendar_dates": [
            ("daily", date(2026, 1, 21), 1),
            ("daily", date(2026, 1, 5), 2),
        ],
    }
