"""Shared classifier utilities: bounded label sampling and logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tramlake.runtime import materialize

MAX_EXAMPLES = 50_000
_MAX_NEWTON_STEPS = 50
_CONVERGENCE_TOLERANCE = 1e-5


def with_sampled_labels(
    df: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Join ``df`` to a sample of at most ``max_examples`` documents, adding a binary ``label``.

    Documents are sampled by a hash of ``doc_id``. Only the sample is broadcast, so ``df`` is not
    shuffled. Null labels and ids are ignored, and conflicting labels resolve to 1.
    """
    sample = (
        labels.filter(col("doc_id").isNotNull() & col(label_column).isNotNull())
        .groupBy("doc_id")
        .agg(F.max((col(label_column).cast("int") > 0).cast("int")).alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return df.join(broadcast(materialize(sample, "label-sample")), "doc_id")


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray | float = 1.0,
    ridge: float = 1.0,
) -> np.ndarray:
    """Fit an L2-regularised logistic regression and return its weights.

    Uses Newton's method with backtracking line search. ``targets`` may be probabilities, and
    ``counts`` gives the sample weight of each row.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = counts * (np.logaddexp(0, logits) - targets * logits)
        return log_loss.sum() + ridge * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = logistic(features @ weights)
        gradient = features.T @ (counts * (probabilities - targets)) + ridge * weights
        hessian = features.T * (counts * probabilities * (1 - probabilities)) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if np.abs(step).max(initial=0) < _CONVERGENCE_TOLERANCE:
            break
    return weights
