"""Tests for unpacking, loading, validating and diffing schedule releases."""

import csv
import io
import math
import random
import zipfile
from collections import defaultdict
from itertools import pairwise

import pytest

from tests.builders import (
    make_dataframe,
    make_release,
    make_position,
    write_input_tables,
    make_zip,
)
from tests.compare import assert_same_rows, collect_records, read_table_records
from tramlake.jobs import schedule as jobs
from tramlake.operators import schedule
from tramlake.operators.releases import CHANGE_KEYS, schedule_changes
from tramlake.plans.live import queries as live
from tramlake.plans.maps import queries as maps
from tramlake.plans.schedule import queries
from tramlake.schemas import SCHEDULE_FILES
from tramlake.sources import schedules
from tramlake.sources.schedule_csv import read_schedule_csv
from tramlake.sources.schedule_zip import unpack_schedules, unpack_with_headers
from tramlake.sources.tables import open_schedule

FILES = {
    "routes": "route_id,route_color\nR,005000\n",
    "stops": "stop_id,stop_name,stop_lat\n1,One,37.5\n2,Two,x\n",
    "trips": "trip_id,route_id\nSF:t,R\nQA:t,R\nQA:t,R\n",
    "stop_times": "trip_id,stop_id,stop_sequence\nSF:t,1,1\nSF:t,2,2\n",
    "shapes": "shape_id,shape_pt_lat,shape_pt_lon,shape_pt_sequence\nSF:s,1,2,10\nSF:s,3,4,9\n",
}


def number(dtype, text):
    try:
        value = dtype(text)
    except (TypeError, ValueError):
        return None
    return value if math.isfinite(value) and abs(value) < 2**31 else None


@pytest.fixture(scope="module")
def sample_releases(sample_dir):
    """Return the sample zips, oldest first, with ``files`` parsed by the standard library."""
    zips = read_table_records(sample_dir, "schedule_zips")
    for row in zips:
        row["files"] = None
        if zipfile.is_zipfile(io.BytesIO(row["content"])):
            archive = zipfile.ZipFile(io.BytesIO(row["content"]))
            texts = {
                name: archive.read(name).decode("utf-8-sig")
                for name in archive.namelist()
            }
            row["files"] = {
                name: [
                    {column: value or None for column, value in record.items()}
                    for record in csv.DictReader(io.StringIO(text, newline=""))
                ]
                for name, text in texts.items()
            }
    return sorted(zips, key=lambda row: (row["fetched_at"], row["zip_id"]))


@pytest.fixture(scope="module")
def observed(sample_dir):
    return {
        str(row["stop_id"]) for row in read_table_records(sample_dir, "vehicles")
    } - {"None"}


def member_records(releases, member):
    return [
        (row["zip_id"], r)
        for row in releases
        for r in (row["files"] or {}).get(member, [])
    ]


def test_unpacked_sample_zips_match_stdlib_parser(spark, sample_dir, sample_releases):
    expected = []
    for row in sample_releases:
        if row["files"] is None:
            expected.append((row["zip_id"], None, None, None, True))
        for member, rows in (row["files"] or {}).items():
            for record_no, record in enumerate(rows, start=1):
                expected.append(
                    (row["zip_id"], member, record_no, [*record.items()], False)
                )
    assert_same_rows(queries.unpack_schedules(spark, sample_dir), expected)


def test_sample_routes_and_stops_are_cast_by_column_name(
    spark, sample_dir, sample_releases, observed
):
    def cast_record(record, table):
        parsers = {"int": int, "double": float}
        return [
            (
                number(parsers[dtype], record.get(name))
                if dtype in parsers
                else record.get(name)
            )
            for name, dtype in SCHEDULE_FILES[table].items()
        ]

    routes = [
        (zip_id, *cast_record(record, "routes"), None)
        for zip_id, record in member_records(sample_releases, "routes.txt")
    ]
    stops = [
        (zip_id, *cast_record(record, "stops"))
        for zip_id, record in member_records(sample_releases, "stops.txt")
        if record["stop_id"] in observed
    ]
    assert_same_rows(queries.load_routes(spark, sample_dir), routes)
    assert_same_rows(queries.load_stops(spark, sample_dir), stops)


def loaded_keys(table, rows, observed):
    """Return the primary keys of the rows that a release loads into a table."""
    key_column = CHANGE_KEYS[f"{table}.txt"]
    if table == "stops":
        rows = [row for row in rows if row[key_column] in observed]
    elif table != "routes":
        rows = [row for row in rows if (row[key_column] or "").startswith("SF")]
    if table == "stop_times":
        return [(row[key_column], number(int, row["stop_sequence"])) for row in rows]
    keys = [(row[key_column],) for row in rows]
    return list(set(keys)) if table == "shapes" else keys


def are_sound(keys):
    return len({key for key in keys if None not in key}) == len(keys)


def test_sample_refresh_matches_applying_releases_sequentially(
    spark, sample_dir, sample_releases, observed
):
    tables = {}
    rejected_counts = {row["publisher"]: 0 for row in sample_releases}
    for row in sample_releases:
        keys_by_table = {
            table: loaded_keys(table, row["files"][f"{table}.txt"], observed)
            for table in SCHEDULE_FILES
            if f"{table}.txt" in (row["files"] or {})
        }
        if row["files"] and all(map(are_sound, keys_by_table.values())):
            for table, keys in keys_by_table.items():
                tables[row["publisher"], table] = row["zip_id"], len(keys)
        else:
            rejected_counts[row["publisher"]] += 1
    expected = [
        (publisher, table, *tables.get((publisher, table), (None, 0)), rejected_count)
        for publisher, rejected_count in rejected_counts.items()
        for table in SCHEDULE_FILES
    ]
    assert_same_rows(queries.refresh_schedule(spark, sample_dir), expected)


@pytest.fixture(scope="module")
def final_files(sample_releases, observed):
    """Return each publisher's files after applying its valid releases in order."""
    published = defaultdict(lambda: defaultdict(list))
    for row in sample_releases:
        files = {name[:-4]: rows for name, rows in (row["files"] or {}).items()}
        tables = files.keys() & SCHEDULE_FILES
        if all(
            are_sound(loaded_keys(table, files[table], observed)) for table in tables
        ):
            published[row["publisher"]].update(files)
    return published


def home_agency_trips(files, route):
    route_trips = [
        trip for trip in files["trips"] if trip.get("route_id") == route["route_id"]
    ]
    return [trip for trip in route_trips if (trip["trip_id"] or "").startswith("SF")]


def test_sample_route_lookups_are_built_per_publisher(
    spark, sample_dir, final_files, observed
):
    lookups = defaultdict(set)
    for publisher, files in final_files.items():
        stops = {
            stop["stop_id"]: stop
            for stop in files["stops"]
            if stop["stop_id"] in observed
        }
        for route in files["routes"]:
            trip_ids = {trip["trip_id"] for trip in home_agency_trips(files, route)}
            stop_ids = {
                row["stop_id"]
                for row in files["stop_times"]
                if row["trip_id"] in trip_ids
            }
            for term in {route["route_id"], route.get("route_short_name")} - {None}:
                names = {
                    (stops[key].get("stop_name"), key)
                    for key in stop_ids & stops.keys()
                }
                lookups[publisher, term] |= {
                    (name is None, name, key) for name, key in names
                }
    expected = [
        (*lookup_key, key, name, position)
        for lookup_key, route_stops in lookups.items()
        for position, (_, name, key) in enumerate(sorted(route_stops), start=1)
    ]
    assert expected
    assert_same_rows(
        queries.refresh_route_lookups(spark, sample_dir).drop("lat", "lon"), expected
    )


def test_sample_route_lines_are_built_per_publisher(spark, sample_dir, final_files):
    def build_expected_line(files, shape_id):
        is_loaded = (shape_id or "").startswith("SF")
        rows = [
            row for row in files["shapes"] if is_loaded and row["shape_id"] == shape_id
        ]
        dtypes = {
            "shape_pt_sequence": int,
            "shape_pt_lon": float,
            "shape_pt_lat": float,
        }
        points = [
            [number(dtype, row.get(name)) for name, dtype in dtypes.items()]
            for row in rows
        ]
        distances = {number(float, row.get("shape_dist_traveled")) for row in rows} - {
            None
        }
        valid_points = sorted(point for point in points if None not in point)
        return [point[1:] for point in valid_points], max(distances, default=None)

    expected = []
    for publisher, files in final_files.items():
        for route in files["routes"]:
            services_by_shape = defaultdict(list)
            for trip in home_agency_trips(files, route):
                services_by_shape[trip.get("shape_id")].append(trip.get("service_id"))
            for shape_id, services in services_by_shape.items():
                usage = len(services), sorted(set(services) - {None})
                key = publisher, route["route_id"], shape_id
                expected.append((*key, *usage, *build_expected_line(files, shape_id)))
    assert expected
    assert_same_rows(queries.refresh_route_lines(spark, sample_dir), expected)


def test_sample_changes_match_set_based_diff(spark, sample_dir, sample_releases):
    histories = defaultdict(list)
    for row in sample_releases:
        for member in CHANGE_KEYS.keys() & (row["files"] or {}):
            records_by_key = defaultdict(set)
            for record in row["files"][member]:
                fields = frozenset(
                    field for field in record.items() if field[1] is not None
                )
                records_by_key[record[CHANGE_KEYS[member]]].add(fields)
            histories[row["publisher"], member].append((row["zip_id"], records_by_key))
    expected = []
    for (publisher, member), history in histories.items():
        for (old_id, old), (new_id, new) in pairwise(history):
            for key in (old.keys() | new.keys()) - {None}:
                change = (
                    "added"
                    if key not in old
                    else "removed" if key not in new else "changed"
                )
                if old.get(key) != new.get(key):
                    expected.append((publisher, new_id, old_id, member, key, change))
    assert_same_rows(queries.schedule_changes(spark, sample_dir), expected)


def test_shapes_load_as_ordered_linestrings_without_scientific_notation(
    spark, data_dir
):
    expected = defaultdict(lambda: ([], []))
    for record in read_table_records(data_dir, "shape_points"):
        shape_id, lat, lon, sequence, distance = record.values()
        if (shape_id or "").startswith("SF"):
            points, distances = expected[shape_id]
            if (
                None not in (lat, lon, sequence)
                and math.isfinite(lat)
                and math.isfinite(lon)
            ):
                points.append((sequence, lon, lat))
            if distance is not None and not math.isnan(distance):
                distances.append(distance)

    shapes = collect_records(queries.load_shapes(spark, data_dir))
    assert len(shapes) == len(expected)
    for shape in shapes:
        points, distances = expected[shape["shape_id"]]
        coords = [coord for point in sorted(points) for coord in point[1:]]
        assert [
            coord for point in shape["points"] for coord in point.values()
        ] == coords
        assert shape["total_distance"] == max(distances, default=None)
        if len(points) < 2:
            assert shape["route_line"] is None
            continue
        text = shape["route_line"].removeprefix("LINESTRING(").removesuffix(")")
        assert set(text) <= set("0123456789-., ")
        assert [*map(float, text.replace(",", "").split())] == pytest.approx(
            coords, abs=1e-9
        )


def test_load_overwrites_previous_output_and_logs_row_count(spark, tmp_path, caplog):
    data_dir = write_input_tables(
        tmp_path, trips=[("SF:1",), ("SFX:1",), ("sf:1",), ("QA:1",), (None,)]
    )
    caplog.set_level("INFO", "tramlake")
    queries.load_trips(spark, data_dir, "QA", f"{tmp_path}/loaded")
    loaded_df = queries.load_trips(spark, data_dir, "SF", f"{tmp_path}/loaded")
    assert_same_rows(loaded_df.select("trip_id"), [("SF:1",), ("SFX:1",)])
    assert "loaded 2 rows" in caplog.text


def test_unpacking_preserves_raw_field_values(spark):
    text = '\ufeffa,b,c\r\n" x,""y""\r\nz",NA,007\r\n\r\n"", \r\n1,2,3,4'
    # Deliberately corrupt one byte of the second zip member so that its checksum fails.
    corrupt_zip = make_zip(routes="a\n1\n", stops="a\nintact\n").replace(
        b"intact", b"intacT"
    )
    zips = [
        make_release(1, 1, make_zip(notes=text, bare="a,b\n", blank="")),
        make_release(2, 1, corrupt_zip),
    ]
    assert_same_rows(
        unpack_schedules(
            make_dataframe(spark, "schedule_zips", [*zips, make_release(3, 1, b"")])
        ),
        [
            (
                1,
                "notes.txt",
                1,
                [("a", ' x,"y"\r\nz'), ("b", "NA"), ("c", "007")],
                False,
            ),
            (1, "notes.txt", 2, [("a", None), ("b", " "), ("c", None)], False),
            (1, "notes.txt", 3, [("a", "1"), ("b", "2"), ("c", "3")], False),
            (2, None, None, None, True),
            (3, None, None, None, True),
        ],
    )


@pytest.mark.parametrize(
    "odd_row", [b"", b"short\n", b"1,2,3,long\n", b"\xff,not UTF-8\n"]
)
def test_large_zip_member_preserves_record_order_with_malformed_row(spark, odd_row):
    rows = "".join(f'{stop},"Bay\n{stop}"\n' for stop in range(70_000)).encode()
    # odd_row is deliberately malformed.
    text = b"stop_id,stop_name\n" + rows + odd_row + b"last,\n"
    zips = make_dataframe(
        spark, "schedule_zips", [make_release(1, 1, make_zip(stops=text))]
    )
    actual_df = unpack_schedules(zips).selectExpr(
        "record_no", "map_values(record) AS fields"
    )
    expected = csv.reader(io.StringIO(text.decode(errors="replace"), newline=""))
    padded_rows = [[field or None for field in (row + [""])[:2]] for row in expected]
    assert actual_df.toArrow().sort_by("record_no").to_pydict() == {
        "record_no": list(range(1, len(padded_rows))),
        "fields": padded_rows[1:],
    }


def test_changes_ignore_csv_formatting_and_skip_releases_missing_the_file(spark):
    versions = [
        make_zip(routes="route_id,x,y\nsame,1,\nedit,a,\ngone,1,\n,9,\n"),
        make_zip(agency="agency_id\n"),
        make_zip(routes='x,route_id\nA,edit\n"1",same\n1,same\n1,new\n'),
        make_zip(routes="route_id\n"),
    ]
    zips = make_dataframe(
        spark,
        "schedule_zips",
        [make_release(9 - n, n + 1, z) for n, z in enumerate(versions)],
    )
    changes = schedule_changes(zips, unpack_with_headers(zips, CHANGE_KEYS))
    assert_same_rows(
        changes.drop("publisher", "member"),
        [(7, 9, "edit", "changed"), (7, 9, "gone", "removed"), (7, 9, "new", "added")]
        + [(6, 7, key, "removed") for key in ("edit", "same", "new")],
    )


def test_stops_are_not_filtered_until_a_stop_is_observed(spark):
    stops = make_dataframe(spark, "stops", [("7",), ("007",), (None,)])

    def get_retained_stop_ids(stop_id):
        positions = make_dataframe(
            spark, "vehicles", [make_position("v", "2026-01-01", stop_id=stop_id)]
        )
        return {
            row.stop_id
            for row in schedule.keep_observed_stops(stops, positions).collect()
        }

    assert get_retained_stop_ids(None) == {"7", "007", None}
    assert get_retained_stop_ids(7) == {"7"}


def test_refresh_is_incremental_and_idempotent(spark, tmp_path):
    positions = make_dataframe(
        spark, "vehicles", [make_position("v", "2026-01-01", stop_id=1)]
    )

    def refresh(*zips):
        return jobs.refresh_schedule(
            make_dataframe(spark, "schedule_zips", zips), positions, str(tmp_path)
        )

    refresh(make_release(1, 2, make_zip(**FILES)))
    next_batch = [
        make_release(2, 3, make_zip(routes="route_id\n")),
        make_release(
            3,
            4,
            make_zip(shapes="", stop_times="trip_id,stop_sequence\nSF:t,1\nSF:t,01\n"),
        ),
        make_release(4, 1, make_zip(trips="trip_id\nSF:older\nSF:trips\n")),
        # Simulate an unreadable download.
        make_release(5, 5, b"not a zip", publisher="other"),
    ]
    published = refresh(*next_batch)
    assert_same_rows(
        jobs.schedule_status(published),
        [("p", "routes", 2, 0, 1), ("p", "stop_times", 1, 2, 1)]
        + [("p", table, 1, 1, 1) for table in ("stops", "trips", "shapes")]
        + [("other", table, None, 0, 1) for table in SCHEDULE_FILES],
    )
    assert_same_rows(
        published.read("releases").selectExpr("zip_id", "explode(refused_because)"),
        [(3, "stop_times: repeated_key"), (5, "unreadable")],
    )
    assert_same_rows(
        published.read("orphans").select("relation", "missing_key"),
        [("trips.route_id", "R"), ("stop_times.stop_id", "2")],
    )
    files = set(tmp_path.rglob("*"))
    refresh(*next_batch)
    assert set(tmp_path.rglob("*")) == files


def test_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    folder = tmp_path / "stop_times.txt"
    folder.mkdir()
    (folder / "a.csv").write_bytes(
        '\ufeffstop_id,trip_id\r\n007," é,""x"" "\r\n,\r\n'.encode()
    )
    (folder / "b.csv").write_text(
        'trip_id,x,stop_sequence,stop_id\n#t\\,1, 5 ,""\nt,1,five,NA\n'
    )
    (folder / "c.csv").write_text("")
    stop_times = read_schedule_csv(spark, str(tmp_path), "stop_times")
    assert_same_rows(
        stop_times.drop("departure_time"),
        [
            (' é,"x" ', "007", None, None),
            (None, None, None, None),
            ("#t\\", None, 5, None),
            ("t", "NA", None, None),
        ],
    )
    assert read_schedule_csv(spark, str(tmp_path), "shapes") is None


@pytest.mark.parametrize("block_bytes", [300, 1 << 27])
@pytest.mark.parametrize(
    "breaks", [[], ["a\nb", "\r\n", 'x"\n\n \n",y', "c\rd", "long\n" * 200]]
)
def test_csv_parsing_is_independent_of_line_endings_and_input_splits(
    spark, tmp_path, block_bytes, breaks
):
    rng = random.Random(3)
    text = "\r\n \nstop_id,stop_name\r\n"
    expected = []
    for stop in range(150):
        name = rng.choice(["A, B", '5" Street', "stop_name", " é ", *breaks])
        is_unquoted = name in ('5" Street', " é ")
        field = name if is_unquoted else '"' + name.replace('"', '""') + '"'
        text += f"{stop},{field}" + rng.choice(["\n", "\r\n", "\r", "\n\n", "\n  \r\n"])
        expected.append((str(stop), name, None, None))
    (tmp_path / "stops.txt").write_bytes(f"{text}stop_id,stop_name".encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    stops = read_schedule_csv(session, str(tmp_path), "stops")
    assert_same_rows(stops, [*expected, ("stop_id", "stop_name", None, None)])


def test_load_release_overwrites_only_included_tables_and_rejects_invalid_data(
    spark, tmp_path
):
    target = str(tmp_path / "schedule")
    empty_positions = make_dataframe(spark, "vehicles", [])

    def load(name, **files):
        (tmp_path / name).mkdir()
        for table, text in files.items():
            (tmp_path / name / f"{table}.txt").write_text(text)
        return jobs.load_release(str(tmp_path / name), empty_positions, target)

    row_counts = {
        "routes": 1,
        "stops": 2,
        "trips": 1,
        "stop_times": 2,
        "shapes": 1,
        "orphans": 0,
    }
    assert load("full", **FILES) == row_counts
    single_stop_csv = 'stop_id,stop_name\n1,"Two\nlines"\n'
    assert load("partial", stops=single_stop_csv) == {"stops": 1, "orphans": 1}
    with pytest.raises(jobs.InvalidReleaseError, match="repeated_key"):
        load("faulty", routes="route_id\nR\nR\n", stops="stop_id\n")
    published = open_schedule(spark, target)
    assert published.read("stops").first().name == "Two\nlines"
    assert published.read("routes").first().route_color == "005000"
    assert published.read("shapes").first().route_line == "LINESTRING(4.0 3.0, 2.0 1.0)"


@pytest.mark.parametrize("refreshes_per_rewrite", [24, 1])
def test_release_does_not_affect_other_publishers(
    spark, tmp_path, monkeypatch, refreshes_per_rewrite
):
    def refresh(*zips):
        empty_positions = make_dataframe(spark, "vehicles", [])
        target = f"{tmp_path}/schedule"
        return jobs.refresh_schedule(
            make_dataframe(spark, "schedule_zips", zips), empty_positions, target
        )

    monkeypatch.setattr(schedules, "REFRESHES_PER_REWRITE", refreshes_per_rewrite)
    other_zip = make_zip(**FILES | {"stops": "stop_id,stop_name\n1,Uno\n"})
    first = refresh(
        make_release(1, 1, make_zip(**FILES)),
        make_release(2, 1, other_zip, publisher="q"),
    )
    second = refresh(make_release(3, 2, make_zip(stops="stop_id,stop_name\n2,Deux\n")))
    assert (
        second.folders("stop_times") == first.folders("stop_times")
        or refreshes_per_rewrite == 1
    )
    assert len(second.folders("stops")) == (1 if refreshes_per_rewrite == 1 else 2)
    orphans = second.read("orphans").select("publisher", "missing_key")
    assert_same_rows(orphans, [("p", "1"), ("q", "2")])

    for publisher, name in [("p", "Deux"), ("q", "Uno")]:
        stops = live.route_stops(spark, str(tmp_path), "R", publisher)
        assert_same_rows(stops.select("name"), [(name,)])
    lines = maps.simplify_shapes(spark, str(tmp_path), publisher="q")
    assert_same_rows(lines, [("SF:s", 2, [(4.0, 3.0), (2.0, 1.0)])])
    with pytest.raises(ValueError, match="choose one of the publishers"):
        live.route_stops(spark, str(tmp_path))
