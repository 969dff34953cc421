"""Detect PII using weak supervision (Ratner et al., 2016). No Python runs on executors.

Patterns extract candidate spans. Regex, gazetteer and context labeling functions vote on each span
or abstain. Expectation-maximisation uses their agreement to estimate each function's reliability
and the probability that each candidate is PII. These soft labels train the span classifier, which
also uses features that no labeling function votes on.

All features are categorical with low cardinality. Training therefore needs only the corpus-wide
count of each feature combination, a table whose size does not depend on the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    flatten,
    inline,
    least,
    length,
    lit,
    log2,
    lower,
    map_from_arrays,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tramlake.llm.learning import fit_logistic, logistic
from tramlake.llm.personal_kinds import NON_PII_CUES, PII_KINDS, PiiKind
from tramlake.runtime import materialize

LABELING_FUNCTIONS = (
    "structure",
    "layout",
    "known_value",
    "harmless_value",
    "cue",
    "impersonal_cue",
)
_FEATURES = ("kind", "length", "alphabet", "lead", *LABELING_FUNCTIONS)
_CONTEXT_CHARACTERS = 32
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20
_NO_VOTE_PROBABILITY = 0.05
_EM_STEPS = 100
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class SpanClassifier:
    """Labeling function reliabilities and the log-odds weight of each ``feature=value`` pair."""

    reliabilities: dict[str, float]
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the probability that a row of :func:`candidate_spans` is PII."""
        weights = map_from_arrays(
            lit(list(self.weights)).cast("array<string>"),
            lit(list(self.weights.values())).cast("array<double>"),
        )
        feature_keys = (concat_ws("=", lit(feature), feature) for feature in _FEATURES)
        logit = sum(
            coalesce(try_element_at(weights, key), lit(0.0)) for key in feature_keys
        )
        return 1 / (1 + exp(-logit))


def _find_matches(kind: PiiKind, passes_prefilter: Column) -> Column:
    """Return the matches in ``text``, each with the length and suffix of the preceding gap.

    Wrapping a value in an array binds it to a lambda variable, so it is computed only once.
    """

    def build_match_structs(matches: Column) -> Column:
        pairs = arrays_zip(
            matches.alias("value"), split("text", kind.pattern).alias("gap")
        )
        return transform(
            F.slice(pairs, 1, size(matches)),
            lambda pair, index: struct(
                lit(kind.name).alias("kind"),
                index.alias("number"),
                pair["value"].alias("value"),
                length(pair["gap"]).alias("gap"),
                right(pair["gap"], lit(_CONTEXT_CHARACTERS)).alias("before"),
            ),
        )

    matches = when(passes_prefilter, regexp_extract_all("text", lit(kind.pattern), 0))
    return flatten(
        transform(
            F.filter(array(matches), lambda values: size(values) > 0),
            build_match_structs,
        )
    )


def _dispatch_by_kind(rule: Callable[[PiiKind], Column | bool | None]) -> Column:
    return coalesce(*(when(col("kind") == kind.name, rule(kind)) for kind in PII_KINDS))


def _labeler_vote_columns() -> dict[str, Column]:
    """Return each labeling function's vote: 1 for PII, -1 for non-PII, 0 to abstain."""
    value = col("value")
    left_context = lower("before")

    def has_preceding_cue(cues: str, max_gap_words: int) -> Column:
        gap_pattern = rf"(\P{{L}}+\p{{L}}+){{0,{max_gap_words}}}"
        return left_context.rlike(rf"(?<!\p{{L}})({cues}){gap_pattern}\P{{L}}*$")

    is_valid = _dispatch_by_kind(lambda kind: kind.check and kind.check(value))
    return {
        "structure": coalesce(is_valid.cast("int") * 2 - 1, lit(0)),
        "layout": _dispatch_by_kind(lambda kind: value.rlike(kind.typical)).cast("int"),
        "known_value": _dispatch_by_kind(lambda kind: value.rlike(kind.known)).cast(
            "int"
        ),
        "harmless_value": -_dispatch_by_kind(
            lambda kind: value.rlike(kind.harmless)
        ).cast("int"),
        "cue": _dispatch_by_kind(lambda kind: has_preceding_cue(kind.cues, 2)).cast(
            "int"
        ),
        "impersonal_cue": -has_preceding_cue("|".join(NON_PII_CUES), 1).cast("int"),
    }


def _surface_feature_columns() -> dict[str, Column]:
    value = col("value")
    left_context = col("before")
    return {
        "length": least(log2(length(value)).cast("int"), lit(6)),
        "alphabet": value.rlike("[0-9]").cast("int")
        + 2 * value.rlike(r"\p{L}").cast("int"),
        "lead": when(left_context.rlike(r"""[:=]\s*["']?$"""), "field")
        .when(left_context.rlike(r"(^|[.!?\n])\s*$"), "sentence")
        .otherwise("word"),
    }


def candidate_spans(documents: DataFrame) -> DataFrame:
    """Return all leftmost, non-overlapping matches per PII kind, with offsets, votes and features."""
    prefilter_columns = {kind.needs: f"may_hold_{kind.name}" for kind in PII_KINDS}
    flagged = documents.select(
        "doc_id",
        "text",
        xxhash64("text").alias("edition"),
        *(
            col("text").rlike(pattern).alias(name)
            for pattern, name in prefilter_columns.items()
        ),
    )
    matches = concat(
        *(_find_matches(kind, col(prefilter_columns[kind.needs])) for kind in PII_KINDS)
    )
    cumulative_window = Window.partitionBy("doc_id", "edition", "kind").orderBy(
        "number"
    )
    end_offset = F.sum(col("gap") + length("value")).over(cumulative_window)
    return (
        flagged.select("doc_id", "edition", inline(matches))
        .distinct()
        .withColumn("end", end_offset)
        .withColumns(
            {
                "start": col("end") - length("value"),
                **_labeler_vote_columns(),
                **_surface_feature_columns(),
            }
        )
        .select("doc_id", "start", "end", "value", *_FEATURES)
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeling function's accuracy and each row's probability of being PII.

    Row ``i`` of ``votes`` was observed ``counts[i]`` times. A weak prior stabilises the estimates
    for labeling functions that rarely overlap with others.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_EM_STEPS):
        probabilities = logistic(votes @ np.log(reliabilities / (1 - reliabilities)))
        correct_votes = (counts * probabilities) @ (votes > 0) + (
            counts * (1 - probabilities)
        ) @ (votes < 0)
        total_votes = counts @ (votes != 0)
        reliabilities = (correct_votes + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            total_votes + _PRIOR_VOTES
        )
        reliabilities = reliabilities.clip(0.55, 0.99)
    return reliabilities, np.where(
        votes.any(axis=1), probabilities, _NO_VOTE_PROBABILITY
    )


def train_span_classifier(candidates: DataFrame) -> SpanClassifier:
    """Estimate reliabilities from all candidates, then fit a classifier to the soft labels."""
    combinations = sorted(candidates.groupBy(*_FEATURES).count().collect())
    counts = np.array([row["count"] for row in combinations])
    votes = np.array(
        [[row[name] for name in LABELING_FUNCTIONS] for row in combinations]
    )
    reliabilities, soft_labels = estimate_reliabilities(
        votes.reshape(-1, len(LABELING_FUNCTIONS)), counts
    )

    feature_keys = [
        f"{feature}={row[feature]}" for row in combinations for feature in _FEATURES
    ]
    feature_names, column_indices = np.unique(feature_keys, return_inverse=True)
    feature_matrix = np.zeros((len(combinations), len(feature_names)))
    feature_matrix[np.arange(len(feature_keys)) // len(_FEATURES), column_indices] = 1
    weights = fit_logistic(feature_matrix, soft_labels, counts, _L2_PENALTY)
    return SpanClassifier(
        dict(zip(LABELING_FUNCTIONS, reliabilities.tolist())),
        dict(zip(feature_names.tolist(), weights.tolist())),
    )


def detect_pii_spans(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Detect PII in the full ``text`` of each document, returning one row per span.

    Returns ``doc_id``, ``kind``, ``start`` and exclusive ``end`` as zero-based code-point offsets,
    ``value``, ``probability`` and ``certain``. Valid emails, IP addresses, card numbers and
    international phone numbers are marked ``certain`` and always reported; the classifier selects
    spans of other kinds. Spans of different kinds may overlap. Null and empty texts have no spans,
    and duplicate rows count once. Empty input returns no rows, and other columns are ignored.
    """
    candidates = materialize(candidate_spans(documents), "candidate-spans")
    probability = train_span_classifier(candidates).probability()
    is_certain = col("kind").isin([kind.name for kind in PII_KINDS if kind.certain])
    return (
        candidates.withColumns({"probability": probability, "certain": is_certain})
        .filter(
            when(is_certain, col("structure") >= 0).otherwise(probability >= threshold)
        )
        .select("doc_id", "kind", "start", "end", "value", "probability", "certain")
    )
