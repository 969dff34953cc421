"""Predict whether a vehicle will be crowded when it reaches a later stop."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from tramlake.functions.transit import FULL, STANDING_ROOM_ONLY
from tramlake.models.features import (
    fit_linear_score,
    split_by_time,
    with_target_effects,
)
from tramlake.operators.runs import arrivals, with_next_arrival

_EFFECTS = {
    "stop_change": ("load_change", ["stop_id", "direction_id"]),
    "hop_change": ("load_change", ["stop_sequence", "to_sequence"]),
    "sequence_load": ("next_load", ["to_sequence"]),
    "route_load": ("next_load", ["route_id"]),
    "hour_load": ("next_load", ["weekend", "hour", "direction_id"]),
}
_FEATURES = [
    *(f"load = {code}" for code in range(FULL + 1)),
    "ln(sequence_gap)",
    "load * ln(sequence_gap)",
    *_EFFECTS,
]


def _build_hops(positions: DataFrame) -> DataFrame:
    stop_arrivals = arrivals(
        positions, "route_id", "direction_id", "stop_id", "occupancy"
    )
    load_expr = f"if(occupancy BETWEEN 0 AND {FULL}, occupancy, NULL)"
    return (
        with_next_arrival(stop_arrivals, "occupancy")
        .filter(f"next.timestamp > timestamp AND next.occupancy BETWEEN 0 AND {FULL}")
        .selectExpr(
            "*",
            f"{load_expr} AS load",
            "next.occupancy AS next_load",
            f"next.occupancy - {load_expr} AS load_change",
            f"next.occupancy >= {STANDING_ROOM_ONLY} AS crowded",
            f"double(next.occupancy >= {STANDING_ROOM_ONLY}) AS label",
        )
    )


def predict_crowding(positions: DataFrame, cutoff: date) -> DataFrame:
    """Train on hops before ``cutoff`` and predict the crowding probability of each later hop.

    The logistic regression uses the current occupancy, the historical occupancy change after this
    stop, and the historical occupancy by route and hour. ``probability`` is null if there is no
    training data.
    """
    examples, training_count = split_by_time(_build_hops(positions), cutoff)
    output_cols = ["id", "timestamp", "crowded"]
    if not training_count:
        return examples.selectExpr(*output_cols, "double(NULL) AS probability")

    featurized = with_target_effects(examples, _EFFECTS)
    regression = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=30, tol=1e-3
    )
    log_odds = fit_linear_score(regression, featurized, _FEATURES)
    probability = f"1 / (1 + exp(-({log_odds}))) AS probability"
    return featurized.filter("NOT training").selectExpr(*output_cols, probability)
