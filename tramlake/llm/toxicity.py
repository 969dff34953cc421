"""Score toxicity on deobfuscated text.

Spark selects the words and word stems in the labelled texts that are associated with toxic
documents. A sparse logistic regression is then fitted on those terms. Weights are non-negative, so
benign words never offset a toxic one. Term counts are normalized by the square root of the text
length, so a single word does not flag a long document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, sqrt, xxhash64

from tramlake.llm.characters import Chunk, chunks, runs, span_hashes
from tramlake.llm.deobfuscation import SpellingModel, fit_spelling_model
from tramlake.llm.frames import pack_columns
from tramlake.llm.learning import MAX_EXAMPLES, logistic, with_sampled_labels

MAX_TERMS = 4096
_STEM_LENGTHS = (4, 5, 7)
_MIN_TOXIC_DOCUMENTS = 2
_MIN_LIFT = 2.0
_TYPICAL_SHORT_TEXT_LENGTH = 50
_L1_PENALTY = 0.3
_FITTING_STEPS = 500


def _extract_terms(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of each word and stem, and each text's length scale factor."""
    starts, ends = runs(chunk.translate(str.isalpha, bool))
    rows = chunk.owners(starts)
    stem_indices = [np.flatnonzero(ends - starts >= length) for length in _STEM_LENGTHS]
    word_indices = np.concatenate([np.arange(len(starts)), *stem_indices])
    stem_ends = (
        starts[indices] + length for indices, length in zip(stem_indices, _STEM_LENGTHS)
    )
    hashes = span_hashes(
        chunk.codes, starts[word_indices], np.concatenate([ends, *stem_ends])
    )
    hashes[len(starts) :] += np.uint64(1)
    word_counts = np.bincount(rows, minlength=len(chunk))
    scales = np.sqrt(
        2 * _TYPICAL_SHORT_TEXT_LENGTH / (word_counts + _TYPICAL_SHORT_TEXT_LENGTH)
    )
    return rows[word_indices], hashes.view(np.int64), scales


def _build_sparse_features(
    chunk: Chunk, lexicon: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the sparse document-term matrix for ``lexicon`` as COO (rows, columns, values)."""
    rows, hashes, scales = _extract_terms(chunk)
    columns = pc.index_in(hashes, pa.array(lexicon)).fill_null(-1).to_numpy()
    in_lexicon = columns >= 0
    width = max(len(lexicon), 1)
    flat_idx, counts = np.unique(
        rows[in_lexicon] * width + columns[in_lexicon], return_counts=True
    )
    return flat_idx // width, flat_idx % width, counts * scales[flat_idx // width]


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression over hashed terms, with a spelling model for deobfuscation."""

    spelling: SpellingModel
    lexicon: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, chunk: Chunk) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, columns, values = _build_sparse_features(
            self.spelling.restore(chunk), self.lexicon
        )
        return logistic(
            self.bias + np.bincount(rows, values * self.weights[columns], len(chunk))
        )


def _count_terms(
    batches: Iterator[pa.RecordBatch], spelling: SpellingModel
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["label"].to_numpy()
        for chunk in chunks(batch["text"]):
            rows, hashes, _ = _extract_terms(spelling.restore(chunk))
            terms = pa.table(
                [hashes, rows, labels[chunk.first_row + rows]], ["term", "t", "y"]
            )
            deduplicated = terms.group_by(
                terms.column_names, use_threads=False
            ).aggregate([])
            by_term = deduplicated.group_by("term", use_threads=False)
            counts = by_term.aggregate([("y", "sum"), ("y", "count")])
            yield from counts.rename_columns(
                {"y_sum": "toxic", "y_count": "texts"}
            ).to_batches()


def _select_terms(
    examples: DataFrame, spelling: SpellingModel, max_terms: int
) -> np.ndarray:
    """Select the terms whose toxic rate has the highest z-score against the base rate."""
    base_rate = examples.agg(avg("label")).first()[0] or 0.0
    toxic_count = col("toxic")
    doc_count = col("texts")
    top_terms = (
        examples.mapInArrow(
            partial(_count_terms, spelling=spelling),
            "term long, toxic long, texts long",
        )
        .groupBy("term")
        .agg(F.sum(toxic_count).alias("toxic"), F.sum(doc_count).alias("texts"))
        .filter(toxic_count >= _MIN_TOXIC_DOCUMENTS)
        .filter(
            toxic_count * (1 - base_rate)
            >= (doc_count - toxic_count) * base_rate * _MIN_LIFT
        )
        .orderBy(
            ((toxic_count - doc_count * base_rate) / sqrt(doc_count)).desc(), "term"
        )
        .limit(max_terms)
    )
    return top_terms.toArrow()["term"].to_numpy()


def _featurize_batches(
    batches: Iterator[pa.RecordBatch], spelling: SpellingModel, lexicon: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch["text"]):
            rows, columns, values = _build_sparse_features(
                spelling.restore(chunk), lexicon
            )
            offsets = np.searchsorted(rows, np.arange(len(chunk) + 1)).astype(np.int32)
            passthrough = batch.slice(chunk.first_row, len(chunk)).drop_columns("text")
            term_ids = pa.ListArray.from_arrays(offsets, columns.astype(np.int32))
            term_values = pa.ListArray.from_arrays(offsets, values.astype(np.float32))
            yield passthrough.append_column("terms", term_ids).append_column(
                "amounts", term_values
            )


def _fit_nonnegative_lasso(
    examples: pa.Table, n_terms: int
) -> tuple[np.ndarray, float]:
    """Fit a non-negative lasso logistic regression by accelerated projected gradient descent."""
    labels = examples["label"].to_numpy()
    rows = pc.list_parent_indices(examples["terms"].combine_chunks()).to_numpy()
    columns, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("terms", "amounts")
    )
    # Append a constant column for the bias term.
    rows = np.r_[rows, np.arange(len(labels))]
    columns = np.r_[columns, np.full(len(labels), n_terms)]
    values = np.r_[values, np.ones(len(labels))]
    curvature = (
        np.bincount(columns, values * np.bincount(rows, values)[rows], n_terms + 1) / 4
        + 1
    )
    penalty = np.r_[np.full(n_terms, _L1_PENALTY), 0]
    lower_bound = np.r_[np.zeros(n_terms), -np.inf]

    weights = np.r_[
        np.zeros(n_terms), np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 1))
    ]
    lookahead = weights
    for step in range(_FITTING_STEPS):
        errors = (
            logistic(np.bincount(rows, values * lookahead[columns], len(labels)))
            - labels
        )
        gradient = np.bincount(columns, values * errors[rows], n_terms + 1) + penalty
        prev_weights = weights
        weights = np.maximum(lookahead - gradient / curvature, lower_bound)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights[:-1], float(weights[-1])


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a spelling model on all ``documents`` and a toxicity classifier on ``labels.toxic``.

    The classifier is fitted on at most ``max_examples`` labelled texts and ``max_terms`` terms;
    exact duplicates count once in the fit. Without labels, every text scores below 0.5.
    """
    texts = documents.select("doc_id", "text")
    spelling = fit_spelling_model(texts)
    examples = with_sampled_labels(texts, labels, "toxic", max_examples).drop("doc_id")
    lexicon = _select_terms(examples, spelling, max_terms)
    featurized = examples.select(
        xxhash64("text").alias("digest"), "label", "text"
    ).mapInArrow(
        partial(_featurize_batches, spelling=spelling, lexicon=lexicon),
        "digest long, label int, terms array<int>, amounts array<float>",
    )
    sample = (
        featurized.distinct().orderBy("digest", "label").limit(max_examples).toArrow()
    )
    weights, bias = _fit_nonnegative_lasso(sample, len(lexicon))
    return ToxicityModel(spelling, lexicon[weights > 0], weights[weights > 0], bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the whole ``text`` is toxic.

    The score depends only on the row's text, so duplicate rows get the same score. Null and empty
    texts score the same as a text with no toxic terms. Other columns are preserved, and empty input
    returns an empty DataFrame.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([np.empty(0), *map(model.scores, chunks(texts))])
        )

    return documents.withColumn("score", score("text"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    scored = score_toxicity(pack_columns(documents, "text"), model)
    return scored.filter(col("score") < threshold).select("row.*")
