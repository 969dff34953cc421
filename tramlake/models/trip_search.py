"""Score the trips of one bounded search partition against the stretches routed to it.

On a busy line every stretch matches many trips. These pairs are scored and aggregated in the task
that generates them, so only a summary of each stretch is shuffled.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa

from tramlake.functions.clock import SECONDS_PER_DAY
from tramlake.runtime import register_pickle_by_value
from tramlake.schemas import Schema

# Scores are log-likelihoods. A score decreases by the timing deviation divided by the scale, and
# by PENALTY for each piece of strong evidence against the trip.
PUNCTUAL_SCALE_SECONDS = 60
LATE_SCALE_SECONDS = 300
PENALTY = 4

STRETCH_KEY = ["vehicle_id", "service_date", "stretch"]
# Each row is the best of a group of candidates for one stretch. ``weight`` is the group's total
# likelihood divided by that of its best candidate.
CANDIDATES_SCHEMA: Schema = {
    "vehicle_id": "string",
    "service_date": "date",
    "stretch": "bigint",
    "trip_id": "string",
    "first_due": "bigint",
    "last_due": "bigint",
    "score": "double",
    "weight": "double",
}

_HALF_DAY_SECONDS = SECONDS_PER_DAY // 2
# Any timetable time in seconds fits in this many bits, so three can be packed into one sort key.
_BITS = 20
_UNSEEN_SENTINEL = np.iinfo(np.int64).max


def _wrapped_delay(observed: np.ndarray, scheduled: np.ndarray) -> np.ndarray:
    return (
        observed - scheduled + _HALF_DAY_SECONDS
    ) % SECONDS_PER_DAY - _HALF_DAY_SECONDS


class _CallIndex:
    """Sorted index of calls by location and time of day, duplicated for midnight wraparound."""

    def __init__(self, trips: pa.Table, band: tuple[int, int]) -> None:
        locations, due_times = (
            trips[name].combine_chunks() for name in ("places", "dues")
        )
        self.size = len(trips)
        self.band = (
            max(band[0], -_HALF_DAY_SECONDS),
            min(band[1], _HALF_DAY_SECONDS - 1),
        )
        self.places, location_idx = np.unique(
            locations.flatten().to_numpy(), return_inverse=True
        )
        due = due_times.flatten().to_numpy().astype(np.int64)
        sort_keys = location_idx * 2 * SECONDS_PER_DAY + due % SECONDS_PER_DAY
        sort_keys = np.concatenate([sort_keys, sort_keys + SECONDS_PER_DAY])
        order = sort_keys.argsort()
        self.moments = sort_keys[order]
        self.due = np.tile(due, 2)[order]
        self.trip = np.tile(due_times.value_parent_indices().to_numpy(), 2)[order]

    def meet(self, locations: list[int], seconds: list[int]) -> tuple[np.ndarray, ...]:
        """Match observations to scheduled calls within the delay band.

        Return per-trip arrays of the match count, the observed and scheduled times of the first
        match, and the latest scheduled time matched. On a loop route, the first observation is
        matched to the call closest in time.
        """
        min_delay, max_delay = self.band
        range_starts = self.places.searchsorted(locations) * 2 * SECONDS_PER_DAY
        range_starts += (np.array(seconds) - max_delay) % SECONDS_PER_DAY
        bounds = self.moments.searchsorted(
            [range_starts, range_starts + max_delay - min_delay + 1]
        ).tolist()
        hits, last_due = np.zeros((2, self.size), np.int64)
        first_match = np.full(self.size, _UNSEEN_SENTINEL)
        for second, start, end in zip(seconds, *bounds):
            trip_idx = self.trip[start:end]
            due = self.due[start:end]
            distance = np.abs(4 * _wrapped_delay(second, due) + 1)
            np.add.at(hits, trip_idx, 1)
            np.minimum.at(
                first_match, trip_idx, (second << _BITS | distance) << _BITS | due
            )
            np.maximum.at(last_due, trip_idx, due)
        return hits, first_match >> 2 * _BITS, first_match & (1 << _BITS) - 1, last_due


def _score_candidates(
    stretch: dict,
    residual: np.ndarray,
    match_ratio: np.ndarray,
    assignment_penalty: np.ndarray,
) -> np.ndarray:
    """Compute candidate log-likelihoods from the stretch's own features, before layover scoring."""
    on_time_cost = np.abs(residual) / PUNCTUAL_SCALE_SECONDS
    late_cost = np.abs(residual) / LATE_SCALE_SECONDS + (
        0 if stretch["hurried"] else PENALTY
    )
    timing_cost = np.where(
        residual < 0, on_time_cost, np.minimum(on_time_cost, late_cost)
    )
    return -timing_cost - PENALTY * (
        sum(stretch["doubts"], 2 * (1 - match_ratio)) + assignment_penalty
    )


def _summarize_group_scores(
    score: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's argmax (first on ties) and its total likelihood relative to the best."""
    order = np.lexsort([-score, groups])
    groups, score = groups[order], score[order]
    is_group_start = np.concatenate([[True], groups[1:] != groups[:-1]])
    group_idx = is_group_start.cumsum() - 1
    return order[is_group_start], np.bincount(
        group_idx, np.exp(score - score[is_group_start][group_idx])
    )


def search_trips(
    stretches: pa.Table, trips: pa.Table, delay_band: tuple[int, int], start_delay: int
) -> pa.Table:
    """Return the best of the ``trips`` that match at least half of a stretch's observations.

    The result follows ``CANDIDATES_SCHEMA``, with one row per matched stretch. If ``follows_match``
    is set, layover scoring is deferred, so the stretch gets one row per distinct ``first_due``.
    """
    trips = trips.sort_by("trip_id")
    call_index = _CallIndex(trips, delay_band)
    idx_by_id = {
        trip_id: idx for idx, trip_id in enumerate(trips["trip_id"].to_pylist())
    }
    reported_days = trips["taken_days"].combine_chunks()
    reported_trips = reported_days.value_parent_indices().to_numpy()
    days = reported_days.flatten().to_numpy()
    results = defaultdict(list)
    for row_idx, stretch in enumerate(
        stretches.drop_columns(["search", *STRETCH_KEY]).to_pylist()
    ):
        hits, first_seen, first_due, last_due = call_index.meet(
            stretch["places"], stretch["seconds"]
        )
        candidates = np.flatnonzero(2 * hits >= stretch["sightings"])
        if not len(candidates):
            continue
        assignment_penalty = np.zeros(len(trips))
        assignment_penalty[reported_trips[days == stretch["day"]]] = 1
        assignment_penalty[
            [
                idx_by_id[trip_id]
                for trip_id in stretch["adjoining"]
                if trip_id in idx_by_id
            ]
        ] = -1
        due = first_due[candidates]
        match_ratio = np.minimum(hits[candidates] / stretch["sightings"], 1)
        residual = _wrapped_delay(first_seen[candidates], due) - start_delay
        score = _score_candidates(
            stretch, residual, match_ratio, assignment_penalty[candidates]
        )
        if stretch["usual_due"] is not None:
            layover_deviation = (
                np.abs(due - stretch["usual_due"]) / PUNCTUAL_SCALE_SECONDS
            )
            score -= np.minimum(layover_deviation, PENALTY)
        best, weight = _summarize_group_scores(score, due * stretch["follows_match"])
        results["row"].append(np.full(len(best), row_idx))
        results["trip"].append(candidates[best])
        results["first_due"].append(due[best])
        results["last_due"].append(last_due[candidates[best]])
        results["score"].append(score[best])
        results["weight"].append(weight)

    def concat_results(name: str, dtype: type = np.int64) -> np.ndarray:
        return np.concatenate([np.empty(0, dtype), *results[name]])

    key_cols = stretches.select(STRETCH_KEY).take(concat_results("row")).columns
    trip_cols = [
        trips["trip_id"].take(concat_results("trip")),
        concat_results("first_due"),
        concat_results("last_due"),
    ]
    score_cols = [concat_results("score", float), concat_results("weight", float)]
    return pa.table([*key_cols, *trip_cols, *score_cols], names=list(CANDIDATES_SCHEMA))


register_pickle_by_value(__name__)
