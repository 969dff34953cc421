"""Score document quality from text features and host- and path-level priors.

A classifier scores the text. Hierarchical empirical Bayes then replaces the classifier's base
rate with a prior for the document's path: each path is shrunk towards its host, and each host
towards the corpus mean, with strengths estimated from the variance between hosts and paths. The
prior has little effect on confident predictions and mostly decides borderline ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
)

from tramlake.llm.characters import (
    Chunk,
    chunks,
    group_starts,
    lower_code,
    runs,
    span_hashes,
)
from tramlake.llm.learning import MAX_EXAMPLES, fit_logistic, with_sampled_labels
from tramlake.llm.urls import extract_host, extract_section
from tramlake.runtime import materialize

SIGNALS = (
    "log_words",
    "word_length",
    "short_words",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "line_breaks",
    "repeated_words",
    "repeated_phrases",
    "repeated_lines",
)
PUNCTUATION = ".,;:?'\"()-"
_KNOT_QUANTILES = (0, 0.02, 0.1, 0.5, 0.9, 0.95, 0.98, 1)
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e6
_PROBABILITY_EPSILON = 1e-3


def _duplicate_span_ratio(
    chunk: Chunk, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return, for each text, the fraction of the given spans that duplicate an earlier span."""
    text_indices = chunk.owners(starts)
    in_bounds = ends < chunk.ends[text_indices]
    text_indices = text_indices[in_bounds]
    hashes = span_hashes(codes, starts[in_bounds], ends[in_bounds])
    keys = np.sort(text_indices << 48 | (hashes >> np.uint64(16)).astype(np.int64))
    span_counts = np.bincount(text_indices, minlength=len(chunk))
    distinct_counts = np.bincount(keys[group_starts(keys)] >> 48, minlength=len(chunk))
    return (span_counts - distinct_counts) / np.maximum(span_counts, 1)


def _is_symbol(character: str) -> bool:
    return not (character.isalnum() or character.isspace() or character in PUNCTUATION)


def _compute_signals(chunk: Chunk) -> np.ndarray:
    """Compute one row of ``SIGNALS`` per text."""
    codes = chunk.translate(lower_code, np.uint64)
    non_whitespace = ~chunk.translate(str.isspace, bool)
    starts, ends = runs(non_whitespace)
    text_indices = chunk.owners(starts)
    non_newline = codes != ord("\n")
    word_counts = np.maximum(np.bincount(text_indices, minlength=len(chunk)), 1)
    char_counts = np.maximum(chunk.count(non_whitespace), 1)
    char_predicates = (str.isupper, str.isdigit, PUNCTUATION.__contains__, _is_symbol)
    return np.column_stack(
        [
            np.log(word_counts),
            np.log(char_counts / word_counts),
            np.bincount(text_indices, ends - starts <= 3, len(chunk)) / word_counts,
            *(
                chunk.count(chunk.translate(predicate, bool)) / char_counts
                for predicate in char_predicates
            ),
            (chunk.count(~non_newline) - 1) / word_counts,
            _duplicate_span_ratio(chunk, codes, starts, ends),
            _duplicate_span_ratio(chunk, codes, starts[:-2], ends[2:]),
            _duplicate_span_ratio(chunk, codes, *runs(non_newline)),
        ]
    )


def text_signals(text: Column | str) -> Column:
    """Compute ``SIGNALS`` over the full text as an array column. Null is treated as empty."""

    @arrow_udf("array<double>")
    def extract_signals(texts: pa.Array) -> pa.Array:
        signals = np.vstack(
            [np.empty((0, len(SIGNALS))), *map(_compute_signals, chunks(texts))]
        )
        offsets = np.arange(len(signals) + 1, dtype=np.int32) * len(SIGNALS)
        return pa.ListArray.from_arrays(offsets, signals.ravel())

    return extract_signals(text)


def _to_signal_matrix(signals: pa.Array) -> np.ndarray:
    return signals.flatten().to_numpy().reshape(-1, len(SIGNALS))


def _piecewise_linear_basis(signals: np.ndarray, knots: list[np.ndarray]) -> np.ndarray:
    """Build a design matrix with an intercept and one 0-to-1 ramp per signal and knot interval."""
    ramps = [
        ((values[:, None] - signal_knots[:-1]) / np.diff(signal_knots)).clip(0, 1)
        for values, signal_knots in zip(signals.T, knots)
    ]
    return np.column_stack([np.ones(len(signals)), *ramps])


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression that is piecewise linear in each signal."""

    knots: list[np.ndarray]
    weights: np.ndarray
    base_rate: float

    def log_odds(self, signals: Column | str) -> Column:
        """Return the log odds that a text with these signals is high quality."""

        @arrow_udf("double")
        def predict_log_odds(rows: pa.Array) -> pa.Array:
            return pa.array(
                _piecewise_linear_basis(_to_signal_matrix(rows), self.knots)
                @ self.weights
            )

        return predict_log_odds(signals)


def train_text_classifier(
    features: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> TextClassifier:
    """Train on at most ``max_examples`` documents to predict ``labels.quality`` from ``signals``."""
    examples = with_sampled_labels(features, labels, "quality", max_examples)
    examples = examples.select("doc_id", "signals", "label").distinct()
    sample = examples.orderBy("doc_id", "signals").limit(max_examples).toArrow()
    signals = _to_signal_matrix(sample["signals"].combine_chunks())
    targets = sample["label"].to_numpy()
    knot_sample = signals if len(signals) else np.zeros((1, len(SIGNALS)))
    knots = [
        np.unique(np.quantile(values, _KNOT_QUANTILES)) for values in knot_sample.T
    ]
    weights = fit_logistic(_piecewise_linear_basis(signals, knots), targets, ridge=0.1)
    return TextClassifier(knots, weights, float(targets.sum() + 1) / (len(targets) + 2))


def _estimate_prior_strength(
    noise: float, between: float, surplus_groups: int, weight: float
) -> float:
    """Estimate the weight of the parent mean, as a document pseudo-count, using one-way ANOVA."""
    true_variance = (between - surplus_groups * noise) / weight if weight > 0 else 0
    if true_variance <= 0:
        return _STRONGEST_PRIOR
    return min(max(noise / true_variance, _WEAKEST_PRIOR), _STRONGEST_PRIOR)


def _estimate_hyperparameters(
    host_stats: DataFrame,
) -> tuple[float | None, float, float]:
    """Estimate the corpus mean and the shrinkage strengths for hosts and paths."""
    sums = host_stats.selectExpr(
        "count(*) AS hosts",
        "sum(paths) AS paths",
        "sum(host_size) AS size",
        "sum(host_good) AS good",
        "sum(squares) AS squares",
        "sum(path_fit) AS path_fit",
        "sum(host_good * host_good / host_size) AS host_fit",
        "sum(path_weight / host_size) AS path_weight",
        "sum(double(host_size) * host_size) AS host_weight",
    ).first()
    if not sums.hosts:
        return None, _STRONGEST_PRIOR, _STRONGEST_PRIOR
    mean = sums.good / sums.size
    host_strength = _estimate_prior_strength(
        noise=(sums.squares - sums.host_fit) / max(sums.size - sums.hosts, 1),
        between=sums.host_fit - mean * sums.good,
        surplus_groups=sums.hosts - 1,
        weight=sums.size - sums.host_weight / sums.size,
    )
    path_strength = _estimate_prior_strength(
        noise=(sums.squares - sums.path_fit) / max(sums.size - sums.paths, 1),
        between=sums.path_fit - sums.host_fit,
        surplus_groups=sums.paths - sums.hosts,
        weight=sums.size - sums.path_weight,
    )
    return mean, host_strength, path_strength


def with_site_priors(text_scores: DataFrame, fallback: float) -> DataFrame:
    """Add ``host_prior`` and ``path_prior`` to rows of ``host``, ``path`` and ``good`` (0 to 1).

    Both are leave-one-out posterior means, so that a row does not reinforce its own score.
    Rows with a null host get the mean over rows that have a host, or ``fallback`` if none do.
    """
    path_stats = (
        text_scores.filter("host IS NOT NULL")
        .groupBy("host", "path")
        .agg(
            expr("count(*) AS path_size"),
            expr("sum(good) AS path_good"),
            expr("sum(good * good) AS squares"),
        )
    )
    path_stats = materialize(path_stats, "path-quality")
    host_stats = path_stats.groupBy("host").agg(
        expr("count(*) AS paths"),
        expr("sum(path_size) AS host_size"),
        expr("sum(path_good) AS host_good"),
        expr("sum(squares) AS squares"),
        expr("sum(path_good * path_good / path_size) AS path_fit"),
        expr("sum(double(path_size) * path_size) AS path_weight"),
    )
    host_stats = materialize(host_stats, "host-quality")
    mean, host_strength, path_strength = _estimate_hyperparameters(host_stats)

    def posterior_mean(level: str, prior: Column, strength: float) -> Column:
        other_sum = col(f"{level}_good") - col("good")
        other_count = col(f"{level}_size") - 1
        return coalesce(
            (other_sum + prior * strength) / (other_count + strength), prior
        )

    corpus_prior = lit(fallback if mean is None else mean)
    return (
        text_scores.join(
            host_stats.select("host", "host_size", "host_good"), "host", "left"
        )
        .join(path_stats.drop("squares"), ["host", "path"], "left")
        .withColumn("host_prior", posterior_mean("host", corpus_prior, host_strength))
        .withColumn(
            "path_prior", posterior_mean("path", col("host_prior"), path_strength)
        )
        .select(*text_scores.columns, "host_prior", "path_prior")
    )


def _logit(probability: Column) -> Column:
    clipped = greatest(
        least(probability, lit(1 - _PROBABILITY_EPSILON)), lit(_PROBABILITY_EPSILON)
    )
    return log(clipped / (1 - clipped))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column | None = None,
    path: Column | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return ``doc_id``, ``text_score``, ``host_prior``, ``path_prior`` and ``score`` per row.

    ``host`` and ``path`` default to the host and first directory of the ``url`` column. The
    classifier is trained on at most ``max_examples`` documents labeled in ``labels.quality``; the
    priors are estimated from its predictions on all documents.

    Null text is treated as empty, a null path as the host's root, and a null host gets the corpus
    prior. Duplicate rows are each scored and counted. Without labels every score is 0.5. Text is
    not truncated, other columns are ignored, and empty input returns no rows.
    """
    host = extract_host("url") if host is None else host
    path = extract_section("url") if path is None else path
    features = documents.select(
        "doc_id",
        host.cast("string").alias("host"),
        coalesce(path.cast("string"), lit("")).alias("path"),
        text_signals("text").alias("signals"),
    )
    features = materialize(features, "text-signals")
    classifier = train_text_classifier(features, labels, max_examples)
    predictions = features.withColumn("log_odds", classifier.log_odds("signals")).drop(
        "signals"
    )
    text_scores = predictions.withColumn("good", _sigmoid(col("log_odds")))
    prior_shift = _logit(col("path_prior")) - _logit(lit(classifier.base_rate))
    return with_site_priors(text_scores, classifier.base_rate).select(
        "doc_id",
        col("good").alias("text_score"),
        "host_prior",
        "path_prior",
        _sigmoid(col("log_odds") + prior_shift).alias("score"),
    )
