"""Group near-duplicate documents by SimHash fingerprints and multi-index hashing.

If two fingerprints differ in at most ``d`` bits, one of their ``m`` segments differs in at most
``d // m`` (Norouzi, Punjani and Fleet, 2012). Each segment is indexed under every value in a
Hamming ball of half that radius, so such segments share at least one hash bucket. Candidate pairs
are verified on all 64 bits.

Fingerprints are deduplicated before the search, skewed buckets are tiled across tasks, and each
task emits a spanning forest of its matches rather than every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    expr,
    lit,
    split,
    translate,
    xxhash64,
)

from tramlake.llm.frames import WHITESPACE_PATTERN, exclude_documents
from tramlake.llm.union_find import find
from tramlake.operators.components import component_roots, spanning_edges
from tramlake.runtime import SHUFFLE_PARTITIONS_SETTING, materialize

FINGERPRINTS_PER_BLOCK = 2048
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Compute a 64-bit ``fingerprint`` per ``doc_id`` from the bits set in over half its shingles.

    Shingles are XXH64 hashes of ASCII-lowercased word n-grams. Text shorter than ``shingle_words``
    forms one shingle, and null or blank text has fingerprint zero. Shingles from rows with the
    same id are aggregated together.
    """
    lowercased = translate("text", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    words = array_remove(split(coalesce(lowercased, lit("")), WHITESPACE_PATTERN), "")
    starts = f"sequence(0, greatest(size(words) - {shingle_words}, 0))"
    shingle = ", ".join(
        f"get(words, start + {offset})" for offset in range(shingle_words)
    )
    hashes = (
        documents.select("doc_id", words.alias("words"))
        .selectExpr("*", f"explode({starts}) AS start")
        .selectExpr(
            "doc_id",
            f"if(size(words) = 0, 0, xxhash64(concat_ws(' ', {shingle}))) AS h",
        )
    )
    # Each sum counts two bit positions at once by packing two 32-bit counters into a long.
    bit_sums = [
        expr(f"sum(shiftright(h, {bit}) & 4294967297) AS t{bit}") for bit in range(32)
    ]
    bit_exprs = [
        f"if(2 * {count_expr} > shingles, shiftleft(1L, {bit + offset}), 0L)"
        for bit in range(32)
        for offset, count_expr in (
            (0, f"(t{bit} & 4294967295)"),
            (32, f"shiftright(t{bit}, 32)"),
        )
    ]
    bit_counts = hashes.groupBy("doc_id").agg(expr("count(*) AS shingles"), *bit_sums)
    fingerprint_expr = (
        f"aggregate(array({', '.join(bit_exprs)}), 0L, (so_far, bit) -> so_far | bit)"
    )
    return bit_counts.selectExpr("doc_id", f"{fingerprint_expr} AS fingerprint")


def distinct_fingerprints(doc_fingerprints: DataFrame) -> DataFrame:
    """Deduplicate fingerprints and spread them over all shuffle partitions, regardless of size.

    The search explodes each into dozens of rows. The partition key is a separate hash because
    Spark skips a shuffle on the same key as the previous one, then coalesces its small partitions.
    """
    num_partitions = int(
        doc_fingerprints.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING)
    )
    return (
        doc_fingerprints.select("fingerprint")
        .distinct()
        .repartition(num_partitions, xxhash64("fingerprint"))
    )


def _explode_segments(unique_fingerprints: DataFrame, num_segments: int) -> DataFrame:
    bit_ranges = pairwise(64 * i // num_segments for i in range(num_segments + 1))
    segment_exprs = (
        f"shiftrightunsigned(shiftleft(fingerprint, {start}), {64 - end + start})"
        for start, end in bit_ranges
    )
    return unique_fingerprints.selectExpr(
        "*", f"posexplode(array({', '.join(segment_exprs)})) AS (segment, bits)"
    )


def _hamming_ball_masks(num_segments: int, max_distance: int) -> list[int]:
    """Return the XOR masks that map a segment to every value it is indexed under."""
    width = -(-64 // num_segments)
    radius = (max_distance // num_segments + 1) // 2
    return [
        sum(1 << bit for bit in flipped_bits)
        for num_flips in range(radius + 1)
        for flipped_bits in combinations(range(width), num_flips)
    ]


def _explode_hamming_ball(segments: DataFrame, masks: list[int]) -> DataFrame:
    """Explode each segment into one row per hash bucket (``entry``) in its Hamming ball."""
    flips = f"explode(array({', '.join(f'{mask}L' for mask in masks)})) AS flip"
    bucket_key = expr("xxhash64(segment, bits ^ flip)")
    return segments.selectExpr("*", flips).withColumn("entry", bucket_key)


def _assign_tiles(segments: DataFrame, masks: list[int], block_size: int) -> DataFrame:
    """Assign fingerprints to tiles of bounded size so that any two in a bucket share a tile.

    Only frequent segment values are counted; rare values add at most one block to a bucket in total.
    """
    counts = segments.groupBy("segment", "bits").count()
    frequent_segments = counts.filter(col("count") * len(masks) > block_size)
    num_blocks = expr(f"ceil(sum(count) / {block_size}) AS blocks")
    skewed_buckets = (
        _explode_hamming_ball(frequent_segments, masks)
        .groupBy("entry")
        .agg(num_blocks)
        .filter("blocks > 1")
    )
    return (
        _explode_hamming_ball(segments, masks)
        .join(materialize(skewed_buckets, "crowded-entries"), "entry", "left")
        .fillna({"blocks": 1})
        .selectExpr("*", "pmod(xxhash64(fingerprint), blocks) AS own")
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS other")
        .selectExpr(
            "xxhash64(entry, least(own, other), greatest(own, other)) AS tile",
            "fingerprint",
        )
    )


def _find_matching_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's fingerprint pairs within ``max_distance``. Input must be sorted by tile."""
    tiles = hashes = np.empty(0, np.int64)
    for batch in filter(len, batches):
        num_buffered = len(tiles)
        tiles = np.r_[tiles, batch["tile"].to_numpy()]
        hashes = np.r_[hashes, batch["fingerprint"].to_numpy()]
        tile_start = np.searchsorted(tiles, tiles)
        indices = np.arange(num_buffered, len(tiles))
        lag = 1
        while len(indices := indices[indices - lag >= tile_start[indices]]):
            left = hashes[indices]
            right = hashes[indices - lag]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            if is_match.any():
                yield pa.record_batch({"node": left[is_match], "root": right[is_match]})
            lag += 1
        tiles = tiles[tile_start[-1] :]
        hashes = hashes[tile_start[-1] :]


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    return spanning_edges(_find_matching_pairs(batches, max_distance))


def fingerprint_components(
    doc_fingerprints: DataFrame,
    max_distance: int = 4,
    num_segments: int = 2,
    block_size: int = FINGERPRINTS_PER_BLOCK,
) -> DataFrame:
    """Add ``component_id``, the connected component's minimum id, to (``doc_id``, ``fingerprint``).

    The result is exact for any ``num_segments``; fewer segments mean larger Hamming balls and fewer
    false-positive candidates. A task compares about two ``block_size`` blocks at a time.
    """
    if num_segments < 2:
        raise ValueError("multi-index hashing needs at least two segments")
    doc_fingerprints = materialize(
        doc_fingerprints.select("doc_id", "fingerprint"), "fingerprints"
    )
    unique_fingerprints = distinct_fingerprints(doc_fingerprints)
    tiles = _assign_tiles(
        _explode_segments(unique_fingerprints, num_segments),
        _hamming_ball_masks(num_segments, max_distance),
        block_size,
    )
    edges = (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_find_spanning_edges, max_distance=max_distance),
            "node long, root long",
        )
    )
    with_roots = find(doc_fingerprints, component_roots(edges), "fingerprint", "root")
    component_ids = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    labeled = with_roots.join(component_ids.hint("rebalance"), "root")
    return labeled.select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return one row per distinct ``doc_id`` with its ``fingerprint`` and ``component_id``.

    Text is not truncated. Null and blank texts have fingerprint zero and are matched like any
    other. Duplicate rows produce one row, and null ids are ignored when choosing ``component_id``.
    """
    return fingerprint_components(fingerprints(documents, shingle_words), max_distance)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep rows with the minimum ``doc_id`` per near-duplicate group, preserving all columns."""
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    return exclude_documents(documents, groups.filter("NOT doc_id <=> component_id"))
