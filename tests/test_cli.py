"""End-to-end tests for daily operational workflows run through the CLI."""

import json

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_arrow_table,
    entity,
    payload,
    make_position,
    write_input_tables,
    make_zip,
)
from tramlake.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_command(command, *extra_args):
        main([*command.split(), *extra_args])
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout.startswith("{") else stdout

    return run_command


def test_ingests_archives_and_restores_positions(run, tmp_path):
    write_input_tables(tmp_path)
    pq.write_table(
        make_arrow_table("vehicles", [make_position("old", "2025-12-01")]),
        tmp_path / "history",
    )
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "poll.pb").write_bytes(payload(entity("new"), entity(None)))
    table_arg = f"--table {tmp_path}/vehicles"
    archive_arg = f"--archive {tmp_path}/vehicle_archive"

    assert run(
        f"import-history --source {tmp_path}/history {table_arg} --batch-id 1"
    ) == {"written": 1}
    ingest_result = run(
        f"ingest --raw-files --source {tmp_path}/landing {table_arg} --batch-id 2"
    )
    assert ingest_result == {"written": 1, "rejected": 1}
    assert run(f"compact {table_arg} --as-of 2026-01-22") == {"weeks_compacted": []}
    assert (
        run(f"archive {table_arg} {archive_arg} --as-of 2026-01-22")["weeks_exported"]
        == 1
    )
    assert len(run(f"unlisted {table_arg}")["unlisted"]) == 1
    week_args = "--first-week 2025-11-01 --last-week 2026-01-01"
    assert run(
        f"restore {table_arg} {archive_arg} {week_args} --target {tmp_path}/work"
    )["weeks"] == ["2025-12-01"]

    query_command = f"query --name vehicle_details --data-dir {tmp_path} --parameters"
    assert "2026-01-22 12:00:00" in run(query_command, '{"vehicle_id": "new"}')
    assert "2025-12-01" not in run(query_command, '{"vehicle_id": "old"}')


def test_refreshes_schedule_from_zip_files(run, tmp_path):
    (tmp_path / "zips" / "harbour").mkdir(parents=True)
    (tmp_path / "zips" / "harbour" / "winter.zip").write_bytes(
        make_zip(routes="route_id\n7\n")
    )
    options = (
        f"--source {tmp_path}/zips --table {tmp_path}/hot --target {tmp_path}/schedules"
    )
    assert run(f"refresh-schedule --raw-files {options}").count("harbour") == 5


def test_serves_map_from_streamed_feed_and_loaded_release(run, tmp_path):
    files = {
        "release/routes.txt": b"route_id,route_short_name,route_long_name\nSF:7,7,Harbour Line\n",
        "release/stops.txt": b"stop_id,stop_name\n1,Pier\n2,Never Visited\n",
        "landing/poll.pb": payload(entity(trip={5: "7"}, stop_id="1")),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    table_arg = f"--table {tmp_path}/vehicles"
    schedule_arg = f"--target {tmp_path}/schedule"

    run(
        f"stream --once --raw-files --source {tmp_path}/landing {table_arg} --checkpoint {tmp_path}/at"
    )
    assert (
        run(f"load-release --source {tmp_path}/release {table_arg} {schedule_arg}")[
            "stops"
        ]
        == 1
    )
    assert run(f"update-route-stops {table_arg} {schedule_arg}") == {
        "routes_updated": 0
    }
    assert run(
        f"publish-map {table_arg} --data-dir {tmp_path} --target {tmp_path}/map"
    ) == {"rows": 1}
    assert "inserted" in run(f"merge-latest {table_arg} --target {tmp_path}/latest")
    assert run(f"export-history {table_arg} --target {tmp_path}/json")["path"].endswith(
        "/current"
    )
    output = run(f"query --name current_vehicles --data-dir {tmp_path}")
    assert "Pier" in output and "Harbour Line" in output
    assert "coverage" in run(f"query --name trip_coverage --data-dir {tmp_path}")


def test_monitors_landed_reports_and_unifies_legacy_exports(run, tmp_path):
    write_input_tables(tmp_path)
    (tmp_path / "old").mkdir()
    positions = make_arrow_table(
        "vehicles", [make_position("v", "2025-12-01 08:00", route_id="7")]
    )
    pq.write_table(positions, tmp_path / "old" / "49.parquet")
    source_arg = f"--source {tmp_path}/old"
    report_arg = f"--report {tmp_path}/skipped"

    assert "2025-12-01 08:00:00" in run(f"profile-exports {source_arg} {report_arg}")
    assert (
        run(f"unify-exports {source_arg} --target {tmp_path}/unified {report_arg}")[
            "rows"
        ]
        == 1
    )
    stream_args = (
        f"{source_arg} --table {tmp_path}/windows --checkpoint {tmp_path}/at --once"
    )
    assert run(f"monitor --kind windows {stream_args} --data-dir {tmp_path}") == {
        "batches": 1
    }


def test_unknown_query_error_lists_available_queries(run, tmp_path):
    with pytest.raises(SystemExit, match="current_vehicles"):
        run(f"query --name nothing --data-dir {tmp_path}")
