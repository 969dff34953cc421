"""Classify a run's route using only its GPS positions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from tramlake.functions.geo import valid_coordinates
from tramlake.functions.text import non_empty
from tramlake.operators.runs import RUN_KEY, run_reports
from tramlake.runtime import materialize

MIN_RUN_REPORTS = 5

# Fine cells distinguish parallel streets; coarse cells help routes with few training runs.
_CELLS_PER_DEGREE = (256, 1024)
# Smoothing: the probability of a report in a given cell where its route was never observed.
_OUTLIER_PROBABILITY = 0.0005
_CELL_KEY = ["size", "x", "y"]


def _get_labelled_runs(reports: DataFrame) -> DataFrame:
    return (
        reports.groupBy(*RUN_KEY)
        .agg(
            expr("min_by(route_id, (timestamp, id)) AS route_id"),
            expr("count(DISTINCT timestamp) AS reports"),
        )
        .filter(f"reports >= {MIN_RUN_REPORTS}")
        .drop("reports")
    )


def _explode_grid_cells(reports: DataFrame, *keep_cols: str) -> DataFrame:
    cells = ", ".join(
        f"({size}, floor(lon * {size}), floor(lat * {size}))"
        for size in _CELLS_PER_DEGREE
    )
    return reports.selectExpr(
        *keep_cols, f"inline(array({cells})) AS ({', '.join(_CELL_KEY)})"
    )


def _compute_cell_weights(labelled_reports: DataFrame) -> DataFrame:
    """Compute a log-likelihood ratio weight for each observed (grid cell, route) pair."""
    counts = (
        _explode_grid_cells(labelled_reports, "route_id")
        .groupBy(*_CELL_KEY, "route_id")
        .count()
    )
    totals = counts.groupBy("route_id", "size").agg(expr("sum(count) AS total"))
    weight = f"ln(1 + count / total / {_OUTLIER_PROBABILITY}D)"
    # Integer weights make the sum order-independent, which keeps ties deterministic.
    return counts.join(totals, ["route_id", "size"]).selectExpr(
        *_CELL_KEY, "route_id", f"bigint(1e6 * {weight}) AS weight"
    )


def classify_run_routes(positions: DataFrame, cutoff: date) -> DataFrame:
    """Train on runs before ``cutoff`` and predict the route of each later run.

    Uses multinomial naive Bayes over grid cells with uniform priors. The model is a sparse table
    joined to the reports, so a run is scored only against routes it shares a cell with. A run with
    no matching cells falls back to the most common route, or null if there are no training runs.
    """
    is_training = col("service_date") < cutoff
    reports = run_reports(positions.filter(non_empty("route_id") & valid_coordinates()))
    runs = materialize(_get_labelled_runs(reports), "labelled-runs")
    points = reports.select(*RUN_KEY, "lat", "lon")

    model = materialize(
        _compute_cell_weights(points.join(runs, RUN_KEY).filter(is_training)),
        "route-cells",
    )
    predictions = (
        _explode_grid_cells(points.filter(~is_training), *RUN_KEY)
        .groupBy(*RUN_KEY, *_CELL_KEY)
        .count()
        .join(model, _CELL_KEY)
        .groupBy(*RUN_KEY, "route_id")
        .agg(expr("sum(count * weight) AS score"))
        .groupBy(*RUN_KEY)
        .agg(expr("min_by(route_id, (-score, route_id)) AS best_route"))
    )
    route_counts = runs.filter(is_training).groupBy("route_id").count()
    most_common = route_counts.selectExpr(
        "min_by(route_id, (-count, route_id))"
    ).scalar()
    return (
        runs.filter(~is_training)
        .join(predictions, RUN_KEY, "left")
        .select(
            *RUN_KEY,
            "route_id",
            coalesce("best_route", most_common).alias("predicted_route_id"),
        )
    )
