"""Identify languages by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three letters, lowercased and with word boundary
markers. Each text is assigned the language whose profile has the smallest out-of-place distance
from its own. Frequency ties are broken by code point order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, row_number

from tramlake.llm.characters import Chunk, chunks, group_starts, lower_code, shift_array
from tramlake.llm.frames import pack_columns, unpack_columns

UNDETERMINED = "und"
MAX_LANGUAGES = 500
_MAX_NGRAM_LENGTH = 3
_BITS_PER_CHARACTER = 21
_WORD_BOUNDARY = 1


class _NgramCounts:
    """N-gram counts for each group of a chunk's texts, sorted by group and n-gram.

    Each key packs the group and the characters' indices in a chunk-local alphabet, zero-padded for
    shorter n-grams. Only the longest n-grams are sorted; shorter ones are aggregated by prefix.
    """

    def __init__(self, chunk: Chunk, group_ids: np.ndarray) -> None:
        alphabet = map(chr, chunk.alphabet.tolist())
        letters = sorted(
            {lower_code(character) for character in alphabet if character.isalpha()}
        )
        self._codes = np.array([0, ord(" "), *letters])
        self._bits = len(self._codes).bit_length()
        symbol_ids = {
            code: index for index, code in enumerate(letters, _WORD_BOUNDARY + 1)
        }
        symbols = chunk.translate(
            lambda c: symbol_ids[lower_code(c)] if c.isalpha() else _WORD_BOUNDARY, int
        )

        # Each text starts with the preceding boundary; n-grams stop at a word's closing boundary.
        first, second = np.roll(symbols, 1), symbols
        third = np.where(second > _WORD_BOUNDARY, shift_array(symbols, -1), 0)
        keys = np.repeat(group_ids.astype(np.int64), np.diff(chunk.ends, prepend=0))
        for component in (first, second, third):
            keys = keys << self._bits | component
        keys = np.sort(keys[(first > _WORD_BOUNDARY) | (second > _WORD_BOUNDARY)])
        starts = group_starts(keys)
        counts = np.diff(starts, append=len(keys))
        self.keys, self.counts = self._with_prefixes(keys[starts], counts)
        self.groups = self.keys >> _MAX_NGRAM_LENGTH * self._bits

    def _with_prefixes(
        self, keys: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        prefix_counts = []
        for suffix_len in range(_MAX_NGRAM_LENGTH):
            prefixes = keys >> suffix_len * self._bits
            starts = group_starts(prefixes)
            prefixes = prefixes[starts]
            sums = np.add.reduceat(counts, starts)
            min_last_symbol = (
                _WORD_BOUNDARY + 1
                if suffix_len == _MAX_NGRAM_LENGTH - 1
                else _WORD_BOUNDARY
            )
            is_valid = prefixes & ((1 << self._bits) - 1) >= min_last_symbol
            prefix_counts.append(
                (prefixes[is_valid] << suffix_len * self._bits, sums[is_valid])
            )
        keys, counts = map(np.concatenate, zip(*prefix_counts))
        order = np.argsort(keys, kind="stable")
        return keys[order], counts[order]

    def grams(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the n-grams at ``rows`` as packed code points, comparable across chunks."""
        keys = self.keys[rows]
        mask = (1 << self._bits) - 1
        return sum(
            self._codes[keys >> position * self._bits & mask]
            << position * _BITS_PER_CHARACTER
            for position in range(_MAX_NGRAM_LENGTH)
        )

    def most_frequent(self, top_k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and zero-based ranks of each group's ``top_k`` n-grams."""
        order = np.argsort((self.groups << 32) - self.counts, kind="stable")
        starts = group_starts(self.groups)
        ranks = np.arange(len(order)) - np.repeat(
            starts, np.diff(starts, append=len(order))
        )
        return order[ranks < top_k], ranks[ranks < top_k]


@dataclass(frozen=True)
class LanguageProfiles:
    """Language profiles as parallel arrays of n-gram, language index and rank, sorted by n-gram."""

    languages: list[str]
    size: int
    grams: np.ndarray
    language_numbers: np.ndarray
    ranks: np.ndarray

    def closeness(self, chunk: Chunk, text_profile_size: int) -> np.ndarray:
        """Return 1 minus the normalized out-of-place distance for each text and language.

        An n-gram missing from a language's profile gets the maximum penalty, the profile size.
        Texts with no letters get NaN.
        """
        counts = _NgramCounts(chunk, np.arange(len(chunk)))
        rows, ranks = counts.most_frequent(min(text_profile_size, self.size))
        text_ids = counts.groups[rows]
        ngrams = counts.grams(rows)
        starts, ends = (
            np.searchsorted(self.grams, ngrams, side) for side in ("left", "right")
        )
        ngram_idx = np.repeat(np.arange(len(rows)), ends - starts)
        profile_idx = (
            np.arange(len(ngram_idx)) + (ends - np.cumsum(ends - starts))[ngram_idx]
        )
        scores = np.zeros((len(chunk), len(self.languages)))
        similarity = self.size - np.abs(self.ranks[profile_idx] - ranks[ngram_idx])
        np.add.at(
            scores,
            (text_ids[ngram_idx], self.language_numbers[profile_idx]),
            similarity.astype(float),
        )
        max_scores = self.size * np.bincount(text_ids, minlength=len(chunk))
        return scores / np.where(max_scores, max_scores, np.nan)[:, None]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        languages = batch["lang"].dictionary_encode()
        language_ids = languages.indices.to_numpy()
        tables = []
        for chunk in chunks(batch["text"]):
            counts = _NgramCounts(chunk, language_ids[chunk.first_row :][: len(chunk)])
            tables.append(
                pa.table(
                    [counts.groups, counts.grams(), counts.counts], ["l", "g", "n"]
                )
            )
        sums = pa.concat_tables(tables).group_by(["l", "g"], use_threads=False)
        sums = sums.aggregate([("n", "sum")])
        columns = [languages.dictionary.take(sums["l"]), sums["g"], sums["n_sum"]]
        yield from pa.table(columns, ["lang", "gram", "occurrences"]).to_batches()


def fit_language_profiles(
    examples: DataFrame, profile_size: int = 1000
) -> LanguageProfiles:
    """Rank the ``profile_size`` most frequent n-grams per ``lang``, using each full ``text``.

    Rows with a null in either column are skipped, and duplicate rows each count. Raises ValueError
    beyond ``MAX_LANGUAGES`` full profiles, which bounds the data collected and broadcast.
    """
    by_frequency = Window.partitionBy("lang").orderBy(desc("occurrences"), "gram")
    ranked = (
        examples.select("lang", "text")
        .dropna()
        .mapInArrow(_count_ngrams, "lang string, gram long, occurrences long")
        .groupBy("lang", "gram")
        .agg(F.sum("occurrences").alias("occurrences"))
        .select("gram", "lang", row_number().over(by_frequency).alias("rank"))
        .filter(col("rank") <= profile_size)
        .limit(MAX_LANGUAGES * profile_size + 1)
        .toArrow()
        .sort_by("gram")
    )
    if len(ranked) > MAX_LANGUAGES * profile_size:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} different values")
    languages, language_ids = np.unique(ranked["lang"].to_numpy(), return_inverse=True)
    ngrams = ranked["gram"].to_numpy()
    ranks = ranked["rank"].to_numpy() - 1
    return LanguageProfiles(
        languages.tolist(), profile_size, ngrams, language_ids, ranks
    )


def identify_languages(
    documents: DataFrame, profiles: LanguageProfiles, text_profile_size: int = 300
) -> DataFrame:
    """Classify each full ``text`` independently, adding ``lang_pred`` and a ``score`` from 0 to 1.

    Ties go to the first language in code point order. Null texts and texts with no letters get
    ``und`` with score 0, as do all texts if ``profiles`` is empty. All rows are preserved, and
    existing columns with either name are replaced. Empty input returns no rows.
    """

    @arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        language_ids = np.full(len(texts), len(profiles.languages))
        scores = np.zeros(len(texts))
        for chunk in chunks(texts) if profiles.languages else ():
            similarity = profiles.closeness(chunk, text_profile_size)
            scored_rows = np.flatnonzero(~np.isnan(similarity[:, 0]))
            language_ids[chunk.first_row + scored_rows] = similarity[
                scored_rows
            ].argmax(axis=1)
            scores[chunk.first_row + scored_rows] = similarity[scored_rows].max(axis=1)
        labels = pa.array([*profiles.languages, UNDETERMINED]).take(language_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    scored = pack_columns(documents, identify("text").alias("verdict"))
    return unpack_columns(
        scored, {name: col("verdict")[name] for name in ("lang_pred", "score")}
    )
