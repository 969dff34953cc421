"""Represent texts as arrays of code points for vectorized batch processing with NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

MAX_CHUNK_CHARACTERS = 1 << 17
MAX_CHUNK_TEXTS = 1 << 11

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_HASH_BASE, -1, 1 << 64)


class Chunk:
    """Concatenated texts, each terminated by a newline that the ``ends`` offsets include."""

    def __init__(self, codes: np.ndarray, ends: np.ndarray, first_row: int = 0) -> None:
        self.codes = codes
        self.ends = ends
        self.first_row = first_row
        self.alphabet = np.flatnonzero(np.bincount(codes))

    @classmethod
    def of(cls, texts: list[str], first_row: int = 0) -> Chunk:
        """Build a chunk from one or more texts."""
        encoded = "\n".join([*texts, ""]).encode("utf-32-le")
        ends = np.cumsum([len(text) + 1 for text in texts])
        return cls(np.frombuffer(encoded, np.uint32).astype(np.intp), ends, first_row)

    def __len__(self) -> int:
        return len(self.ends)

    def translate(self, rule: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map every character through ``rule``, which is called once per distinct character."""
        lookup = np.zeros(self.alphabet[-1] + 1, dtype)
        lookup[self.alphabet] = [rule(chr(code)) for code in self.alphabet.tolist()]
        return lookup.take(self.codes)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each character position. Positions must be ascending."""
        counts = np.diff(np.searchsorted(positions, self.ends), prepend=0)
        return np.repeat(np.arange(len(self)), counts)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` in each text."""
        return np.add.reduceat(mask, np.r_[0, self.ends[:-1]], dtype=np.int32)

    def without(self, drop_mask: np.ndarray, codes: np.ndarray) -> Chunk:
        """Rebuild the chunk from ``codes``, removing the characters selected by ``drop_mask``."""
        ends = self.ends - np.searchsorted(np.flatnonzero(drop_mask), self.ends)
        return Chunk(codes[~drop_mask], ends, self.first_row)

    def texts(self) -> list[str]:
        """Decode the chunk back into strings."""
        joined = self.codes.astype("<u4").tobytes().decode("utf-32-le")
        return [
            joined[start : end - 1] for start, end in pairwise([0, *self.ends.tolist()])
        ]


def chunks(texts: pa.Array) -> Iterator[Chunk]:
    """Batch a column into chunks that fit the CPU cache, never splitting a text.

    Nulls are treated as empty strings, and invalid UTF-8 bytes become replacement characters.
    """
    buffer: list[str] = []
    first_row = char_count = 0
    for raw in texts.cast(pa.large_binary()).to_pylist():
        buffer.append(raw.decode(errors="replace") if raw else "")
        char_count += len(buffer[-1])
        if char_count >= MAX_CHUNK_CHARACTERS or len(buffer) == MAX_CHUNK_TEXTS:
            yield Chunk.of(buffer, first_row)
            buffer, first_row, char_count = [], first_row + len(buffer), 0
    if buffer:
        yield Chunk.of(buffer, first_row)


def lower_code(character: str) -> int:
    """Return the first code point of the character's lowercase form."""
    return ord(character.lower()[0])


def shift_array(values: np.ndarray, offset: int) -> np.ndarray:
    """Shift values right by ``offset`` (left if negative), padding with zeros."""
    shifted = np.zeros_like(values)
    if offset > 0:
        shifted[offset:] = values[:-offset]
    else:
        shifted[:offset] = values[-offset:]
    return shifted


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def group_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * np.uint64(_HASH_BASE)
    return mixed ^ (mixed >> np.uint64(29))


def span_hashes(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a position-independent unsigned 64-bit polynomial hash for each span."""
    powers, inverse_powers = (
        np.full(len(symbols), base, np.uint64).cumprod()
        for base in (_HASH_BASE, _INVERSE_BASE)
    )
    powers *= symbols.astype(np.uint64, copy=False)
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(powers, out=prefix_sums[1:])
    return mix_bits((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])
