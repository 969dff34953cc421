"""Tests for SimHash fingerprints and connected components against brute-force references."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.builders import make_dataframe
from tests.compare import assert_same_rows, collect_records, read_table_records
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    reference_connected_components,
    prose,
    table,
)
from tramlake.llm import queries
from tramlake.llm.simhash import (
    distinct_fingerprints,
    drop_near_duplicates,
    fingerprint_components,
    fingerprints,
)
from tramlake.runtime import SHUFFLE_PARTITIONS_SETTING


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        f"{xxh64_intdigest(b' '.join(words[i : i + 4]), 42):064b}"
        for i in shingle_starts
    ]
    return sum(
        (2 * bits.count("1") > len(bits)) << 63 - i
        for i, bits in enumerate(zip(*hashes))
    )


def signed(fingerprint):
    return fingerprint - (fingerprint >> 63 << 64)


def reference_components(simhashes, max_distance=4):
    pairs = combinations(simhashes, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (simhashes[a] ^ simhashes[b]).bit_count() <= max_distance
    ]
    return reference_connected_components(simhashes, edges)


def test_edge_case_fingerprints_match_reference(spark):
    texts = [None, "", " \t\n", "One", "É É\xa0x", " a\x0bB c ", "a b c d e", "a " * 9]
    texts.append(prose(1, 50_000))
    expected = [
        (doc_id, signed(reference_fingerprint(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(fingerprints(documents(spark, texts)), expected)


@pytest.mark.parametrize(
    ("distance", "segments", "block_size"), [(4, 2, 2048), (4, 2, 3), (7, 3, 9)]
)
def test_components_are_exact_across_segment_and_block_settings(
    spark, distance, segments, block_size
):
    rng = random.Random(distance)
    values = [0, 0, 2**64 - 1, 2**63]
    for _ in range(300):
        flipped_bits = rng.sample(range(64), rng.randint(0, distance + 2))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    schema = {"doc_id": "bigint", "fingerprint": "bigint"}
    fingerprints_df = make_dataframe(spark, schema, enumerate(map(signed, values)))
    components_df = fingerprint_components(
        fingerprints_df, distance, segments, block_size
    ).drop("fingerprint")
    assert_same_rows(
        components_df, reference_components(dict(enumerate(values)), distance).items()
    )


def test_small_fingerprint_set_uses_all_shuffle_partitions(spark):
    distinct_df = distinct_fingerprints(
        spark.range(3000).selectExpr("id % 1000 AS fingerprint")
    )
    partition_counts = (
        distinct_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert len(partition_counts) == int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    assert sum(row["count"] for row in partition_counts) == 1000


def test_deduplication_keeps_all_rows_and_columns_of_min_id_per_group(spark):
    text = prose(1, 2000)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (8, None),
        (9, ""),
    ]
    deduplicated = collect_records(
        drop_near_duplicates(table(spark, "documents", rows))
    )
    assert sorted(row["doc_id"] for row in deduplicated) == [
        3,
        3,
        8,
    ] and preserves_conflicting_columns(deduplicated)


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = read_table_records(sample_dir, "documents")
    simhashes = {row["doc_id"]: reference_fingerprint(row["text"]) for row in rows}
    roots = reference_components(simhashes)
    expected = [
        (doc_id, f"{simhashes[doc_id]:016x}", roots[doc_id]) for doc_id in simhashes
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)
