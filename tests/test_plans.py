"""Tests for each named query's execution plan and its behaviour on empty tables."""

import re

import pytest

from tests.builders import write_input_tables
from tests.concurrency import submit_for_selected_tests
from tramlake.plans.catalog import discover_queries

# On empty input, summary queries still return rows and graph searches still return their origin.
EMPTY_INPUT_ROW_COUNTS = {
    "system_stats": 1,
    "profile_archive": 1,
    "schedule_preflight": 5,
    "fewest_rides": 1,
    "earliest_arrival": 1,
}
FORBIDDEN_PLAN_PATTERNS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "strategy=broadcast",
]


@pytest.fixture(scope="module")
def empty_runs(request, spark, tmp_path_factory):
    queries = discover_queries()
    empty_dir = write_input_tables(tmp_path_factory.mktemp("empty"))

    def run_query(name):
        result = queries[name](spark, empty_dir)
        return result, result.collect()

    yield from submit_for_selected_tests(request, run_query)


@pytest.mark.parametrize("name", discover_queries())
def test_query_has_scalable_plan_and_handles_empty_tables(empty_runs, capsys, name):
    result, rows = empty_runs[name].result()
    result.explain("extended")
    plan = capsys.readouterr().out
    assert not [pattern for pattern in FORBIDDEN_PLAN_PATTERNS if pattern in plan]
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    ("name", "pushed_down"),
    [
        ("current_vehicles_on_route", "EqualTo(route_id,40)"),
        ("observed_headways", "EqualTo(current_status,1)"),
        ("feed_outages", "LessThan(timestamp,"),
        ("week_catalog", "ReadSchema: struct<timestamp:timestamp_ntz>"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, capsys, name, pushed_down
):
    discover_queries()[name](spark, sample_dir).explain("formatted")
    assert pushed_down in capsys.readouterr().out


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_quality_scans_position_history_three_times(spark, sample_dir):
    plan = get_executed_plan(
        discover_queries()["position_quality_daily"](spark, sample_dir)
    )
    assert len(re.findall(r"FileScan parquet \[[^]]*vehicle_id", plan)) == 3


def test_vehicle_lookup_prunes_unused_columns(spark, sample_dir):
    assert "current_status" not in get_executed_plan(
        discover_queries()["vehicle_details"](spark, sample_dir)
    )


def test_route_stops_avoids_shuffling_all_stop_times(spark, sample_dir):
    plan = get_executed_plan(discover_queries()["route_stops"](spark, sample_dir, "40"))
    assert not re.search(r"hashpartitioning\(trip_id#\d+, stop_id", plan)


def test_vehicle_bunching_shuffles_once_by_area(spark, sample_dir):
    plan = get_executed_plan(discover_queries()["vehicle_bunching"](spark, sample_dir))
    assert re.findall(r"hashpartitioning\([^)]*(area|spot)#", plan) == ["area"]


def test_trip_runs_joins_timetable_once_and_pushes_down_agency_filter(
    spark, sample_dir, capsys
):
    runs = discover_queries()["trip_runs"](spark, sample_dir)
    assert len(re.findall(r"Join .*schedule_trip#", get_executed_plan(runs))) == 1
    assert "count(distinct" not in get_executed_plan(runs)
    runs.explain("formatted")
    assert "StringStartsWith(trip_id,SF:)" in capsys.readouterr().out


def test_jobs_avoid_cross_joins_and_row_wise_python_udfs(spark, sample_dir):
    """Read executed plans from Spark's SQL status store, which also records the writes inside a job."""
    list_executions = spark._jsparkSession.sharedState().statusStore().executionsList
    for name in (
        "ingest_positions",
        "refresh_schedule",
        "archive_expired_weeks",
        "union_archives",
    ):
        spark.sparkContext.setJobDescription("job under test")
        discover_queries()[name](spark, sample_dir)
    spark.sparkContext.setJobDescription(None)
    jvm_executions = list_executions()
    executions = [jvm_executions.apply(index) for index in range(jvm_executions.size())]
    job_executions = [
        execution
        for execution in executions
        if execution.description() == "job under test"
    ]
    plans = [execution.physicalPlanDescription() for execution in job_executions]
    assert sum("InsertIntoHadoopFsRelationCommand" in plan for plan in plans) >= 15
    assert not [
        pattern
        for plan in plans
        for pattern in FORBIDDEN_PLAN_PATTERNS
        if pattern in plan
    ]
