"""Predict a vehicle's travel time from one stop to a later one."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tramlake.functions.clock import whole_seconds_between
from tramlake.models.features import (
    fit_linear_score,
    split_by_time,
    with_target_effects,
)
from tramlake.operators.runs import arrivals, with_next_arrival, with_scheduled_time
from tramlake.schemas import HOME_AGENCY

MAX_HOP_SECONDS = 3600

_EFFECTS = {
    "route_pace": ("log_pace", ["route_id"]),
    "hour_pace": ("log_pace", ["weekend", "hour"]),
    "gap_length": ("label", ["sequence_gap"]),
    "hop_length": ("label", ["stop_sequence", "to_sequence"]),
}
_FEATURES = [
    "planned IS NULL",
    "ln(planned)",
    "pow(ln(planned), 2)",
    *_EFFECTS,
    "if(planned IS NULL, gap_length, 0)",
    "if(planned IS NULL, hop_length, 0)",
]


def _build_hops(positions: DataFrame, stop_times: DataFrame, agency: str) -> DataFrame:
    stop_arrivals = with_scheduled_time(
        arrivals(positions, "route_id"), stop_times, agency
    )
    planned = "next.scheduled_seconds - scheduled_seconds"
    durations = {
        "actual_seconds": whole_seconds_between("timestamp", "next.timestamp"),
        "planned": expr(
            f"if({planned} BETWEEN 1 AND {MAX_HOP_SECONDS}, {planned}, NULL)"
        ),
    }
    return (
        with_next_arrival(stop_arrivals, "scheduled_seconds")
        .withColumns(durations)
        .filter(f"actual_seconds BETWEEN 1 AND {MAX_HOP_SECONDS}")
        .selectExpr(
            "*",
            "ln(actual_seconds) AS label",
            "ln(actual_seconds / planned) AS log_pace",
        )
    )


def predict_travel_times(
    positions: DataFrame, stop_times: DataFrame, cutoff: date, agency: str = HOME_AGENCY
) -> DataFrame:
    """Train on hops before ``cutoff`` and predict the duration of each later hop in seconds.

    The model is log-linear: it scales the scheduled duration by the historical pace for the route
    and hour. If the scheduled duration is missing, it falls back to the typical duration for that
    step in the stop sequence. Predictions are null if there is no training data.
    """
    examples, training_count = split_by_time(
        _build_hops(positions, stop_times, agency), cutoff
    )
    output_cols = ["id", "timestamp", "to_sequence", "actual_seconds"]
    if not training_count:
        return examples.selectExpr(*output_cols, "double(NULL) AS predicted_seconds")

    featurized = with_target_effects(examples, _EFFECTS)
    regression = LinearRegression(solver="normal", regParam=1e-4)
    log_seconds = fit_linear_score(regression, featurized, _FEATURES)
    prediction = f"least(exp({log_seconds}), {MAX_HOP_SECONDS}) AS predicted_seconds"
    return featurized.filter("NOT training").selectExpr(*output_cols, prediction)
