"""Undo leetspeak, letter spacing and repetition with a noisy channel model.

Each character may decode to itself, to a letter it resembles, or to nothing. These candidates form
a lattice, each with a channel cost, and the Viterbi algorithm finds the path that minimizes the
combined channel and character language model cost. All paths converge a few characters after an
ambiguous one, so only those segments are decoded, thousands at a time.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tramlake.llm.characters import (
    Chunk,
    chunks,
    group_starts,
    lower_code,
    runs,
    shift_array,
)

# Leetspeak characters and the letters they can replace.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "€": "e",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
# Homoglyphs treated as ordinary punctuation at the end of a word.
TRAILING_PUNCTUATION = "!|+*"
# Characters used to space out the letters of a word.
SEPARATORS = " .-_~/"

# Channel costs, as negative log-odds (natural log).
_HOMOGLYPH_COST = 1.5
_PUNCTUATION_IN_WORD_COST = 3.0
_PUNCTUATION_AFTER_WORD_COST = 1.5
_DROP_ELONGATED_COST = 0.2
_DROP_DOUBLED_COST = 5.0
_KEEP_SPACING_COST = 1.5
_DROP_INNER_SEPARATOR_COST = 3.0

_SYMBOLS, _HISTORY = 32, 3
_NUM_CONTEXTS = _SYMBOLS**_HISTORY
_BACKOFF_WEIGHT = 0.02
_STEPS_PER_SEGMENT = 256
_NO_SYMBOL = -1
_LETTER, _SIGN, _CLOSING, _SPACER, _INVISIBLE, _DIGIT = (1 << bit for bit in range(6))


def _encode_character(character: str) -> int:
    """Encode Latin letters as 1-26, ignoring accents, other letters as 27-31 and the rest as 0."""
    if not character.isalpha():
        return 0
    base = lower_code(unicodedata.normalize("NFD", character)[0])
    return base - ord("a") + 1 if ord("a") <= base <= ord("z") else 27 + base % 5


def _character_flags(character: str) -> int:
    return (
        _LETTER * character.isalpha()
        | _SIGN * (character in HOMOGLYPHS)
        | _CLOSING * (character in TRAILING_PUNCTUATION)
        | _SPACER * (character in SEPARATORS)
        | _INVISIBLE * (unicodedata.category(character) == "Cf")
        | _DIGIT * character.isdigit()
    )


def _encode_contexts(symbols: np.ndarray) -> np.ndarray:
    """For each position, pack up to three preceding letters of the same word into one integer."""
    previous = shift_array(symbols, 1)
    contexts, in_word = previous, previous > 0
    for _ in range(_HISTORY - 1):
        contexts = (shift_array(contexts, 1) * _SYMBOLS + previous) * in_word
    return contexts


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_CONTEXTS * _SYMBOLS, np.int64)
    for batch in batches:
        for chunk in chunks(batch["text"]):
            symbols = chunk.translate(_encode_character, np.int16)
            np.add.at(
                counts,
                _encode_contexts(symbols).astype(np.intp) * _SYMBOLS + symbols,
                1,
            )
    ngram_ids = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"sequence": ngram_ids, "occurrences": counts[ngram_ids]})


def _interpolate_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return probabilities along the last axis, interpolated with the lower-order model."""
    lower_order = (
        _interpolate_probabilities(counts.sum(axis=0))
        if counts.ndim > 1
        else 1 / _SYMBOLS
    )
    totals = counts.sum(axis=-1, keepdims=True)
    pseudocounts = 1 + _BACKOFF_WEIGHT * totals
    return (counts + pseudocounts * lower_order) / (totals + pseudocounts)


def _normalize_chunk(chunk: Chunk) -> Chunk:
    """Lowercase the text, drop invisible characters and cap elongated runs at three characters."""
    codes = chunk.translate(lower_code, np.intp)
    flags = chunk.translate(_character_flags, np.uint8)
    repeats = (
        (codes == shift_array(codes, 1))
        & (flags & (_LETTER | _SIGN) > 0)
        & (flags < _DIGIT)
    )
    excess_repeats = repeats & shift_array(repeats, 1) & shift_array(repeats, 2)
    return chunk.without(excess_repeats | (flags & _INVISIBLE > 0), codes)


class _Lattice:
    """Decoding candidates for a chunk's ambiguous positions and the characters just after them.

    Row ``i`` of ``codes``, ``symbols`` and ``costs`` holds the candidates for ``places[i]``: keep,
    delete, and each homoglyph substitution. Invalid candidates have infinite cost.
    """

    def __init__(self, chunk: Chunk) -> None:
        flags = chunk.translate(_character_flags, np.uint8)
        letter = flags & _LETTER > 0
        separator = flags & _SPACER > 0
        wordlike = flags & (_LETTER | _SIGN) > 0
        isolated = wordlike & ~shift_array(wordlike, 1) & ~shift_array(wordlike, -1)
        gap = separator & shift_array(isolated, 1) & shift_array(isolated, -1)
        spacing = gap & (shift_array(gap, 2) | shift_array(gap, -2))
        inner_sep = (
            separator
            & (chunk.codes != ord(" "))
            & shift_array(letter, 1)
            & shift_array(letter, -1)
        )
        in_word = self._stretches_with(wordlike | spacing, letter)
        continues = shift_array((flags & (_LETTER | _DIGIT) > 0) | spacing, -1)
        homoglyph = (
            in_word & (flags & _SIGN > 0) & (continues | (flags & _CLOSING == 0))
        )
        repeat = (letter | homoglyph) & (chunk.codes == shift_array(chunk.codes, 1))
        elongated = repeat & (shift_array(repeat, 1) | shift_array(repeat, -1))
        spacing &= in_word

        needs_decoding = homoglyph | repeat | spacing | inner_sep
        for _ in range(_HISTORY):
            needs_decoding |= shift_array(needs_decoding & (in_word | inner_sep), 1)
        self.places = pos = np.flatnonzero(needs_decoding)
        observed = chunk.translate(_encode_character, np.int16)
        self.contexts = _encode_contexts(observed)[pos].astype(np.intp)

        max_candidates = 2 + max(map(len, HOMOGLYPHS.values()))
        self.codes = np.full((len(pos), max_candidates), _NO_SYMBOL, np.int32)
        self.symbols = np.zeros((len(pos), max_candidates), np.int16)
        self.costs = np.full((len(pos), max_candidates), np.inf, np.float32)
        self.codes[:, 0], self.symbols[:, 0] = chunk.codes[pos], observed[pos]
        self.costs[:, 0] = np.select(
            [
                spacing[pos],
                homoglyph[pos] & (continues[pos] | (flags[pos] & _DIGIT > 0)),
                homoglyph[pos],
            ],
            [
                _KEEP_SPACING_COST,
                _PUNCTUATION_IN_WORD_COST,
                _PUNCTUATION_AFTER_WORD_COST,
            ],
        )
        self.costs[:, 1] = np.select(
            [spacing[pos], elongated[pos], inner_sep[pos], repeat[pos]],
            [0, _DROP_ELONGATED_COST, _DROP_INNER_SEPARATOR_COST, _DROP_DOUBLED_COST],
            np.inf,
        )
        self._add_look_alikes(np.flatnonzero(homoglyph[pos]))

    @staticmethod
    def _stretches_with(run_mask: np.ndarray, required: np.ndarray) -> np.ndarray:
        """Restrict ``run_mask`` to runs that contain at least one ``required`` character."""
        starts, ends = runs(run_mask & ~required)
        excluded = ~required[starts - 1] & ~required[ends]
        deltas = np.zeros(len(run_mask), np.int8)
        deltas[starts[excluded]], deltas[ends[excluded]] = 1, -1
        return run_mask & (deltas.cumsum(dtype=np.int8) == 0)

    def _add_look_alikes(self, homoglyph_rows: np.ndarray) -> None:
        observed = self.codes[homoglyph_rows, 0]
        for code in np.unique(observed).tolist():
            rows, letters = homoglyph_rows[observed == code], HOMOGLYPHS[chr(code)]
            columns = slice(2, 2 + len(letters))
            self.codes[rows, columns] = [ord(letter) for letter in letters]
            self.symbols[rows, columns] = [
                _encode_character(letter) for letter in letters
            ]
            self.costs[rows, columns] = _HOMOGLYPH_COST

    def stretch_ends(self) -> np.ndarray:
        """Return a mask of each segment's last position, splitting segments that are too long."""
        starts = group_starts(self.places - np.arange(len(self.places)))
        lengths = np.diff(starts, append=len(self.places))
        steps_left = np.repeat(starts + lengths - 1, lengths) - np.arange(
            len(self.places)
        )
        return steps_left % _STEPS_PER_SEGMENT == 0


@dataclass(frozen=True)
class SpellingModel:
    """A character 4-gram model (4 MB) with the cost of each letter or word end in each context."""

    costs: np.ndarray

    def restore(self, chunk: Chunk) -> Chunk:
        """Return the most likely deobfuscated spelling of each text, in lowercase."""
        normalized = _normalize_chunk(chunk)
        lattice = _Lattice(normalized)
        codes = normalized.codes.copy()
        codes[lattice.places] = self._best_path(lattice)
        return normalized.without(codes == _NO_SYMBOL, codes)

    def _best_path(self, lattice: _Lattice) -> np.ndarray:
        """Run Viterbi over all segments at once, keeping the lowest-cost path to each context."""
        is_last = lattice.stretch_ends()
        rows = np.flatnonzero(np.roll(is_last, 1))
        contexts = lattice.contexts[rows]
        costs = np.zeros(len(rows))
        paths = np.arange(len(rows))
        trellis = []
        while len(rows):
            source, candidate = np.nonzero(lattice.costs[rows] < np.inf)
            rows, contexts = rows[source], contexts[source]
            codes = lattice.codes[rows, candidate]
            symbols = lattice.symbols[rows, candidate]
            emits_symbol = codes != _NO_SYMBOL
            costs = costs[source] + lattice.costs[rows, candidate]
            costs += emits_symbol * self.costs[contexts, symbols]
            next_contexts = (
                (contexts * _SYMBOLS + symbols) % _NUM_CONTEXTS * (symbols > 0)
            )
            contexts = np.where(emits_symbol, next_contexts, contexts) * ~is_last[rows]
            states = rows * _NUM_CONTEXTS + contexts
            order = np.lexsort((costs, states))
            best = order[group_starts(states[order])]
            trellis.append((rows[best], codes[best], paths[source[best]]))
            paths = np.flatnonzero(~is_last[rows[best]])
            rows = rows[best[paths]] + 1
            contexts = contexts[best[paths]]
            costs = costs[best[paths]]

        decoded = np.empty(len(is_last), np.intp)
        predecessors = np.empty(0, np.intp)
        for rows, codes, backpointers in reversed(trellis):
            on_path = np.r_[predecessors, np.flatnonzero(is_last[rows])]
            decoded[rows[on_path]], predecessors = codes[on_path], backpointers[on_path]
        return decoded


def fit_spelling_model(documents: DataFrame) -> SpellingModel:
    """Fit a character n-gram model on each full ``text``, collecting at most 32^4 counts."""
    ngram_counts = (
        documents.select("text")
        .mapInArrow(_count_ngrams, "sequence long, occurrences long")
        .groupBy("sequence")
        .agg(F.sum("occurrences").alias("occurrences"))
        .toArrow()
    )
    counts = np.zeros((_SYMBOLS,) * (_HISTORY + 1))
    counts.flat[ngram_counts["sequence"].to_numpy()] = ngram_counts[
        "occurrences"
    ].to_numpy()
    costs = (
        -np.log(_interpolate_probabilities(counts))
        .astype(np.float32)
        .reshape(_NUM_CONTEXTS, _SYMBOLS)
    )
    costs[0, 0] = 0
    return SpellingModel(costs)


def deobfuscate_texts(documents: DataFrame, spelling: SpellingModel) -> DataFrame:
    """Add or replace ``restored_text``, the decoded ``text`` in lowercase; null becomes empty."""

    @arrow_udf("string")
    def restore(texts: pa.Array) -> pa.Array:
        restored = (spelling.restore(chunk).texts() for chunk in chunks(texts))
        return pa.array(
            [text for chunk_texts in restored for text in chunk_texts], pa.string()
        )

    return documents.withColumn("restored_text", restore("text"))
