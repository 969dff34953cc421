"""Tests that approximate aggregates stay within their stated error bounds."""

import pytest

from tests.builders import make_dataframe, make_position
from tests.compare import collect_records, run_sql
from tramlake.jobs.summaries import store_fleet_sketches
from tramlake.operators.estimates import fleet_counts
from tramlake.plans.catalog import read_sibling_sql
from tramlake.plans.service import queries

EXACT_FLEET_COUNTS_SQL = read_sibling_sql(queries, "exact_fleet_counts")
RUNNING_SPEEDS_SQL = read_sibling_sql(queries, "running_speeds")


def index_by_first_two_columns(rows):
    return {values[:2]: values[2:] for values in (tuple(row.values()) for row in rows)}


def test_approx_fleet_counts_are_within_tolerance(spark, data_dir):
    exact = index_by_first_two_columns(
        run_sql(EXACT_FLEET_COUNTS_SQL, data_dir).to_pylist()
    )
    estimated = index_by_first_two_columns(
        collect_records(queries.approx_fleet_counts(spark, data_dir))
    )
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.05)


def test_stored_sketches_count_the_union_of_overlapping_loads(spark, tmp_path):
    def load_batch(day, vehicle_ids):
        rows = [
            make_position(str(vehicle_id), day, route_id="7")
            for vehicle_id in vehicle_ids
        ]
        return store_fleet_sketches(
            make_dataframe(spark, "vehicles", rows), str(tmp_path)
        )

    load_batch("2026-01-05", range(20_000))
    load_batch("2026-01-05", range(20_000))
    counts_df = fleet_counts(load_batch("2026-01-12", range(10_000, 40_000)))
    counts_by_week = dict(
        counts_df.selectExpr("day(week_start)", "vehicle_estimate").collect()
    )
    assert counts_by_week == pytest.approx(
        {5: 20_000, 12: 30_000, None: 40_000}, rel=0.03
    )


def test_approx_speed_quantiles_are_within_rank_error(spark, data_dir):
    exact = index_by_first_two_columns(
        run_sql(RUNNING_SPEEDS_SQL, data_dir).to_pylist()
    )
    estimated = index_by_first_two_columns(
        collect_records(queries.approx_speed_quantiles(spark, data_dir))
    )
    assert estimated.keys() == exact.keys()
    for key, (speeds,) in exact.items():
        report_count, *quantiles = estimated[key]
        assert report_count == len(speeds)
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            assert (
                sum(speed < value for speed in speeds)
                <= (probability + 0.01) * report_count + 1
            )
            assert (
                sum(speed <= value for speed in speeds)
                >= (probability - 0.01) * report_count - 1
            )
