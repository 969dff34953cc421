"""Detect benchmark items in documents, even when their numbers, names and units were changed.

Texts are converted to templates, with typed placeholders for those slots. Sliding windows over the
templates are joined on their hash, and matches at the same offset form an alignment. An alignment
counts only if its slots are substituted consistently: each value in the item maps to one value in
the document, and distinct names stay distinct. Verbatim window matches always count.

A slot-only window would match any table, so it is extended to the nearest literal token on either
side. An item with no literal tokens is matched on its whole template.

Document windows are prefiltered map-side with a Bloom filter of the benchmark, so the join shuffles
little more than the true matches. The filter is at most 8 MB and has no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, xxhash64

from tramlake.llm.characters import Chunk, chunks, lower_code, shift_array, span_hashes
from tramlake.llm.frames import build_bloom_filter, bloom_filter_size, exclude_documents
from tramlake.runtime import materialize

# English numerals, and units of measure in the singular.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen "
    "sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety "
    "hundred thousand million billion dozen"
).split()
UNIT_WORDS = (
    "mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre "
    "inch inches foot feet ft yard mile "
    "mg g kg milligram gram kilogram ounce oz pound lb ton tonne "
    "ml liter litre milliliter gallon pint quart cup second minute hour day week month year "
    "cent dollar euro yen rupee percent degree celsius fahrenheit watt volt joule mph kph"
).split()

_LITERAL, _NUMBER, _UNIT, _NAME = range(4)
_LETTER, _DIGIT, _DECIMAL_MARK = 1, 2, 3
_BLOOM_SIZE_FACTOR = 32
_WINDOW_SCHEMA = "start int, tokens int, kinds array<tinyint>, words array<long>, window long, verbatim boolean"


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds for deciding that a document contains a benchmark item.

    Consistent windows must cover ``min_tokens`` item tokens, or ``min_share`` of a short item.
    Items shorter than a window must match in full; those under ``shortest_item`` are ignored.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.8
    min_consistency: float = 0.9
    shortest_item: int = 5


def _character_class(character: str) -> int:
    if character.isalnum():
        return _DIGIT if character.isdigit() else _LETTER
    return _DECIMAL_MARK * (character in ".,")


def _tokenize(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, case-insensitive hash and inferred kind of each word and number."""
    classes = chunk.translate(_character_class, np.int8)
    marks = np.flatnonzero(classes == _DECIMAL_MARK)
    classes[marks] = _DIGIT * (
        (classes[marks - 1] == _DIGIT) & (classes[marks + 1] == _DIGIT)
    )
    boundaries = np.flatnonzero(classes != shift_array(classes, 1))
    start_indices = np.flatnonzero(classes[boundaries])
    starts = boundaries[start_indices]
    ends = boundaries[start_indices + 1]
    is_upper = chunk.translate(str.isupper, bool)
    is_name = is_upper[starts] & ~is_upper[starts + 1] & (ends - starts > 1)
    kinds = np.select([classes[starts] == _DIGIT, is_name], [_NUMBER, _NAME], _LITERAL)
    hashes = span_hashes(chunk.translate(lower_code, np.uint64), starts, ends)
    return starts, hashes, kinds.astype(np.int8)


def _build_slot_lookup() -> tuple[pa.Array, np.ndarray]:
    kinds = {unit + suffix: _UNIT for unit in UNIT_WORDS for suffix in ("", "s")}
    kinds |= dict.fromkeys(NUMBER_WORDS, _NUMBER)
    return pa.array(_tokenize(Chunk.of(list(kinds)))[1]), np.array(list(kinds.values()))


class _Windows(NamedTuple):
    """Windows of ``length`` tokens, with the hashes used as their join keys."""

    starts: np.ndarray
    hashes: np.ndarray
    length: int
    verbatim: bool = False

    def only(self, mask: np.ndarray) -> _Windows:
        return self._replace(starts=self.starts[mask], hashes=self.hashes[mask])


class _Templates:
    """The tokens of a chunk's texts, each classified as a literal or a typed slot."""

    def __init__(self, chunk: Chunk, slot_lookup: tuple[pa.Array, np.ndarray]) -> None:
        starts, self.words, self.kinds = _tokenize(chunk)
        lookup_indices = (
            pc.index_in(self.words, slot_lookup[0]).fill_null(-1).to_numpy()
        )
        self.kinds[lookup_indices >= 0] = slot_lookup[1][
            lookup_indices[lookup_indices >= 0]
        ]
        self.owners = chunk.owners(starts)
        self.first_row = chunk.first_row
        self.sizes = np.bincount(self.owners, minlength=len(chunk))
        is_literal = self.kinds == _LITERAL
        self.template = np.where(is_literal, self.words, self.kinds.astype(np.uint64))
        self.literals = np.flatnonzero(is_literal)
        self.slots = np.flatnonzero(~is_literal)
        self.literals_before = np.r_[0, np.cumsum(is_literal)]

    def windows(self, length: int) -> Iterator[_Windows]:
        """Yield every window verbatim, and also as a template if it contains a slot."""
        starts = np.flatnonzero(
            self.owners[length - 1 :] == self.owners[: 1 - length or None]
        )
        yield _Windows(
            starts, span_hashes(self.words, starts, starts + length), length, True
        )
        n_literals = (
            self.literals_before[starts + length] - self.literals_before[starts]
        )
        mixed = starts[(n_literals > 0) & (n_literals < length)]
        slot_only = starts[n_literals == 0]
        yield _Windows(mixed, span_hashes(self.template, mixed, mixed + length), length)
        if len(slot_only) and len(self.literals):
            next_literals = self.literals_before[slot_only]
            yield self._anchored(slot_only, next_literals - 1, length)
            yield self._anchored(slot_only, next_literals, length)

    def _anchored(
        self, starts: np.ndarray, literal_indices: np.ndarray, length: int
    ) -> _Windows:
        """Hash each window extended to its anchor literal, if both are in the same text."""
        anchors = self.literals.take(literal_indices, mode="clip")
        in_bounds = (literal_indices >= 0) & (literal_indices < len(self.literals))
        has_anchor = in_bounds & (self.owners[anchors] == self.owners[starts])
        span = np.minimum(starts, anchors), np.maximum(starts + length, anchors + 1)
        # Windows of different lengths can extend to the same span, but must not share a join key.
        hashes = span_hashes(self.template, *span) ^ np.uint64(length)
        return _Windows(starts, hashes, length).only(has_anchor)

    def slot_stretches(self, length: int) -> Iterator[_Windows]:
        """Yield template windows of ``length`` consecutive slots.

        Runs of a single slot kind are skipped: they are plain lists, distinguishable only by value.
        """
        starts = self.slots[: 1 - length or None]
        lasts = self.slots[length - 1 :]
        starts = starts[
            (lasts - starts < length) & (self.owners[starts] == self.owners[lasts])
        ]
        if len(starts):
            kind_changes = np.cumsum(self.kinds != shift_array(self.kinds, 1))
            starts = starts[kind_changes[starts] < kind_changes[starts + length - 1]]
            yield _Windows(
                starts, span_hashes(self.template, starts, starts + length), length
            )

    def describe(
        self, keys: pa.RecordBatch, starts: np.ndarray, length: int
    ) -> dict[str, pa.Array]:
        """Build Arrow columns with each window's source text keys, position and tokens."""
        text_ids = self.owners[starts]
        token_indices = (starts[:, None] + np.arange(length)).ravel()
        offsets = np.arange(len(starts) + 1, dtype=np.int32) * length
        return {
            **dict(
                zip(keys.column_names, keys.take(self.first_row + text_ids).columns)
            ),
            "start": pa.array(
                starts - (self.sizes.cumsum() - self.sizes)[text_ids], pa.int32()
            ),
            "tokens": pa.array(self.sizes[text_ids], pa.int32()),
            "kinds": pa.ListArray.from_arrays(offsets, self.kinds[token_indices]),
            "words": pa.ListArray.from_arrays(
                offsets, self.words[token_indices].view(np.int64)
            ),
        }


def _bloom_might_contain(hashes: np.ndarray, sieve: np.ndarray) -> np.ndarray:
    bits = sieve.take((hashes.view(np.int64) >> 6) & (len(sieve) - 1))
    return (bits >> (hashes & 63)) & 1 > 0


def _item_windows(templates: _Templates, rule: OverlapRule) -> Iterator[_Windows]:
    """Yield the longest windows that fit each item, and the whole template of slot-only items."""
    sizes = templates.sizes
    text_ids = templates.owners
    min_length = min(rule.shortest_item, rule.window)
    for length in range(min_length, rule.window + 1):
        for windows in templates.windows(length):
            yield windows.only(
                np.minimum(sizes[text_ids[windows.starts]], rule.window) == length
            )
    is_slot_only = np.bincount(text_ids[templates.slots], minlength=len(sizes)) == sizes
    for length in np.unique(sizes[is_slot_only & (sizes >= min_length)]).tolist():
        for windows in templates.slot_stretches(length):
            yield windows.only(sizes[text_ids[windows.starts]] == length)


def _document_windows(
    templates: _Templates,
    lengths: Sequence[int],
    bare_lengths: Sequence[int],
    sieve: Broadcast,
) -> Iterator[_Windows]:
    """Yield the windows, and slot runs as long as a slot-only item, that pass the Bloom filter."""
    for extract, sizes in (templates.windows, lengths), (
        templates.slot_stretches,
        bare_lengths,
    ):
        for length in sizes:
            for windows in extract(length):
                yield windows.only(_bloom_might_contain(windows.hashes, sieve.value))


def _extract_window_batches(
    batches: Iterator[pa.RecordBatch],
    choose: Callable[[_Templates], Iterator[_Windows]],
) -> Iterator[pa.RecordBatch]:
    slot_lookup = _build_slot_lookup()
    for batch in batches:
        keys = batch.drop_columns("text")
        for templates in (
            _Templates(chunk, slot_lookup) for chunk in chunks(batch["text"])
        ):
            for starts, hashes, length, verbatim in choose(templates):
                if len(starts):
                    columns = templates.describe(keys, starts, length)
                    columns["window"] = pa.array(hashes.view(np.int64))
                    columns["verbatim"] = pa.repeat(verbatim, len(starts))
                    yield pa.record_batch(columns)


def _extract_windows(
    df: DataFrame, choose: Callable[[_Templates], Iterator[_Windows]]
) -> DataFrame:
    key_schema = ", ".join(f"{name} {dtype}" for name, dtype in df.drop("text").dtypes)
    return df.mapInArrow(
        partial(_extract_window_batches, choose=choose),
        f"{key_schema}, {_WINDOW_SCHEMA}",
    )


def _join_matching_windows(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    items = benchmark.select(
        "item_id", xxhash64("text").alias("edition"), "text"
    ).distinct()
    item_windows = materialize(
        _extract_windows(items, partial(_item_windows, rule=rule)), "benchmark-windows"
    )
    is_slot_only_item = (
        f"NOT verbatim AND size(words) = tokens AND array_min(kinds) > {_LITERAL}"
    )
    window_count, lengths, slot_lengths = item_windows.selectExpr(
        "count(*)",
        "collect_set(size(words)) FILTER (WHERE verbatim)",
        f"collect_set(tokens) FILTER (WHERE {is_slot_only_item})",
    ).first()
    bitset = np.zeros(bloom_filter_size(window_count * _BLOOM_SIZE_FACTOR), np.uint64)
    bloom_table = build_bloom_filter(item_windows, "window", len(bitset)).toArrow()
    bitset[bloom_table["word"].to_numpy()] = (
        bloom_table["bits"].to_numpy().view(np.uint64)
    )
    bloom = documents.sparkSession.sparkContext.broadcast(bitset)
    selector = partial(
        _document_windows, lengths=lengths, bare_lengths=slot_lengths, sieve=bloom
    )
    document_windows = _extract_windows(documents.select("doc_id", "text"), selector)
    return document_windows.alias("given").join(item_windows.alias("asked"), "window")


def benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return a (``doc_id``, ``item_id``) row for each benchmark ``text`` found in a document.

    ``matched_tokens`` is how many of the ``item_tokens`` matched. ``reparameterised`` is true if
    any matched slot has a different value in the document.
    """
    group_keys = ["doc_id", "item_id", "edition", "item_tokens"]
    paired_tokens = _join_matching_windows(documents, benchmark, rule).selectExpr(
        "doc_id",
        "item_id",
        "edition",
        "asked.tokens AS item_tokens",
        "given.start - asked.start AS offset",
        "asked.verbatim",
        "inline(arrays_zip(sequence(asked.start, asked.start + size(asked.words) - 1), "
        "asked.kinds, asked.words, given.words)) AS (place, kind, old, new)",
    )

    def count_distinct(expr: str, condition: str) -> str:
        return f"size(collect_set({expr}) FILTER (WHERE {condition}))"

    is_slot = f"kind <> {_LITERAL}"
    is_name = f"kind = {_NAME}"
    split_values = (
        f"{count_distinct('(old, new)', is_slot)} - {count_distinct('old', is_slot)}"
    )
    merged_names = (
        f"{count_distinct('(old, new)', is_name)} - {count_distinct('new', is_name)}"
    )
    conflict_rate = f"({split_values} + {merged_names}) / greatest({count_distinct('place', is_slot)}, 1)"
    alignments = paired_tokens.groupBy(*group_keys, "offset").agg(
        (1 - F.expr(conflict_rate) >= rule.min_consistency).alias("consistent"),
        F.expr("sort_array(collect_set(place)) AS places"),
        F.expr(
            "sort_array(collect_set(place) FILTER (WHERE verbatim)) AS verbatim_places"
        ),
        F.expr("bool_or(old <> new) AS changed"),
    )
    matched_positions = "flatten(collect_set(if(consistent, places, verbatim_places)))"
    required_tokens = least(lit(rule.min_tokens), col("item_tokens") * rule.min_share)
    return (
        alignments.groupBy(*group_keys)
        .agg(
            F.expr(f"size(array_distinct({matched_positions})) AS matched_tokens"),
            F.expr("bool_or(consistent AND changed) AS reparameterised"),
        )
        .filter(col("matched_tokens") >= required_tokens)
        .drop("edition")
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return a ``contaminated`` flag and a count of matched ``items`` per distinct ``doc_id``.

    ``item_id`` is the longest match, with ties going to the highest id. Matching ignores case and
    punctuation, and texts are never truncated. Null and empty texts on either side match nothing,
    and duplicate rows count once. An empty benchmark leaves every document clean, an empty
    ``documents`` returns no rows, and other columns are ignored.
    """
    overlaps = benchmark_overlaps(documents, benchmark, rule)
    return (
        overlaps.unionByName(documents.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.expr("count(matched_tokens) > 0 AS contaminated"),
            F.expr("count(matched_tokens) AS items"),
            F.expr("max(struct(matched_tokens, item_id)).item_id AS item_id"),
            F.expr("coalesce(max(matched_tokens), 0) AS matched_tokens"),
            F.expr("coalesce(bool_or(reparameterised), false) AS reparameterised"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    contaminated_ids = (
        benchmark_overlaps(documents, benchmark, rule).select("doc_id").distinct()
    )
    return exclude_documents(documents, materialize(contaminated_ids, "contaminated"))
