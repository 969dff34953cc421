"""Test that deduplication keeps one line per connected component, matching an all-pairs search."""

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations
from statistics import median
from string import ascii_letters

from xxhash import xxh64_intdigest

from tests.builders import make_dataframe
from tests.compare import assert_same_rows, collect_records
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    reference_connected_components,
    prose,
    table,
)
from tramlake.llm import line_dedup
from tramlake.llm.line_dedup import (
    LineSimilarity,
    remove_duplicate_lines,
    repeated_lines,
)
from tramlake.llm.union_find import build_union_find_forest


def shingles(line):
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def jaccard(left, right):
    return len(left & right) / len(left | right)


def apply_random_edits(rng, line, num_edits):
    chars = list(line)
    for index in rng.sample(range(1, len(line) - 1), num_edits):
        chars[index] = rng.choice("XYZé")
    return "".join(chars)


def brute_force_dedup(texts):
    lines_by_doc = [text.split("\n") for text in texts]
    lines = {
        (n, i): line
        for n, doc_lines in enumerate(lines_by_doc)
        for i, line in enumerate(doc_lines)
    }
    shingle_sets = {key: shingles(line) for key, line in lines.items()}
    edges = [
        pair
        for pair in combinations(shingle_sets, 2)
        if jaccard(*map(shingle_sets.get, pair)) >= 0.8
    ]
    roots = sorted(set(reference_connected_components(lines, edges).values()))
    return [
        (n, "\n".join(lines[key] for key in roots if key[0] == n))
        for n in range(len(texts))
    ]


def reference_bands(line):
    hashes = [
        xxh64_intdigest(shingle.encode("utf-16-be"), 42) for shingle in shingles(line)
    ]
    multipliers = (
        int.from_bytes(sha256(str(row).encode()).digest()) % 2**31 | 1
        for row in range(60)
    )
    signature = [
        min(hash_value * multiplier % 2**31 for hash_value in hashes)
        for multiplier in multipliers
    ]
    return [(start, *signature[start : start + 5]) for start in range(0, 60, 5)]


def test_clusters_and_chains_match_brute_force_in_large_buckets(spark, monkeypatch):
    rng, lines = random.Random(1), []
    for cluster_id in range(6):
        line = prose(cluster_id, 30)
        lines += [line] * 3 + [
            apply_random_edits(rng, line, rng.randint(1, 5)) for _ in range(15)
        ]
        for _ in range(12):
            lines.append(line := apply_random_edits(rng, line, 2))
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    monkeypatch.setattr(line_dedup, "_TURN_GROWTH", 6)
    deduplicated_df = remove_duplicate_lines(
        documents(spark, texts), LineSimilarity(bands=10, rows=1)
    )
    assert_same_rows(deduplicated_df.select("doc_id", "text"), brute_force_dedup(texts))


def test_default_bands_have_high_recall_at_threshold_and_no_false_positives(spark):
    rng = random.Random(2)
    originals = [prose(seed, rng.randint(12, 80)) for seed in range(1500)]
    variants = [
        apply_random_edits(rng, line, max(round(len(line) / 80), 1))
        for line in originals
    ]
    similarities = [
        jaccard(shingles(a), shingles(b)) for a, b in zip(originals, variants)
    ]
    similar_ids = {
        doc_id for doc_id, similarity in enumerate(similarities) if similarity >= 0.8
    }
    removed = collect_records(
        repeated_lines(documents(spark, map("\n".join, zip(originals, variants))))
    )
    assert 300 < len(similar_ids) < 1400 and 0.8 < median(similarities) < 0.83
    assert all(row["kept_doc_id"] == row["doc_id"] in similar_ids for row in removed)
    assert len(removed) >= 0.98 * len(similar_ids)


def test_short_lines_have_high_recall_at_threshold(spark):
    rng = random.Random(4)
    lengths = (11, 15, 19, 23)
    num_pairs = 1000
    lines = [
        "".join(rng.choices(ascii_letters, k=n))
        for n in lengths
        for _ in range(num_pairs)
    ]
    lines.append("Back to top")
    variants = [line + "." * (len(shingles(line)) // 4) for line in lines]
    assert {jaccard(shingles(a), shingles(b)) for a, b in zip(lines, variants)} == {0.8}
    removed = collect_records(
        repeated_lines(documents(spark, map("\n".join, zip(lines, variants))))
    )
    assert all(row["kept_doc_id"] == row["doc_id"] for row in removed)
    matched_lines = {lines[row["doc_id"]] for row in removed}
    counts_by_length = Counter(map(len, matched_lines - {"Back to top"}))
    assert all(
        counts_by_length[length] >= 0.98 * num_pairs for length in lengths
    ), counts_by_length
    assert "Back to top" in matched_lines


def test_fast_path_resolves_most_signatures_and_fallback_completes_the_rest(spark):
    texts = [prose(seed, 5 + seed % 60) for seed in range(300)] + [
        "x",
        "=" * 900,
        "ab " * 400,
    ]
    lines_df = line_dedup._explode_lines(documents(spark, texts))
    similarity = LineSimilarity()
    fast_df, full_df = (
        line_dedup._compute_signatures(lines_df, similarity, low_only)
        for low_only in (True, False)
    )
    assert 2 <= fast_df.filter("array_contains(signature, -1)").count() <= 30
    expected = collect_records(line_dedup._explode_bands(full_df, similarity))
    assert len(expected) == similarity.bands * len(texts)
    assert_same_rows(line_dedup._assign_lsh_buckets(lines_df, similarity), expected)
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_buckets_match_reference_minhash_and_are_materialized_once_per_line(
    spark, rows_stored
):
    letters = "".join(random.Random(5).choices(ascii_letters + "éß", k=140))
    texts = [letters[:length] for length in range(1, 141)] + ["=" * 900, "=" * 901]
    lines_df = line_dedup._explode_lines(documents(spark, texts))
    actual = defaultdict(set)
    expected = defaultdict(set)
    for row in collect_records(
        line_dedup._assign_lsh_buckets(lines_df, LineSimilarity()).join(
            lines_df, "line_id"
        )
    ):
        actual[row["bucket"]].add(row["line"])
    for text in texts:
        for band in reference_bands(text):
            expected[band].add(text)
    assert Counter(map(frozenset, actual.values())) == Counter(
        map(frozenset, expected.values())
    )
    assert rows_stored() < 2 * len(texts)


def test_removes_all_duplicates_without_materializing_unique_line_positions(
    spark, rows_stored
):
    rng = random.Random(6)
    unique_lines = ["".join(rng.choices(ascii_letters, k=50)) for _ in range(3000)]
    texts = [
        "\n".join(unique_lines[start : start + 10])
        for start in range(0, len(unique_lines), 10)
    ]
    # These lines have so few distinct shingles that their signatures need the second pass.
    separator = "=" * 900
    repetitive_line = "tra la la, " * 80
    texts += [
        f"{separator}\n{repetitive_line}",
        f"{unique_lines[0]}\n{separator}",
        f"{repetitive_line * 2}\n{unique_lines[11]}.",
    ]
    removed_df = repeated_lines(
        documents(spark, texts), LineSimilarity(bands=7, rows=3)
    )
    expected = [(301, 0, 0, 0), (301, 1, 300, 0), (302, 0, 300, 1), (302, 1, 1, 1)]
    assert_same_rows(removed_df.drop("edition"), expected)
    assert rows_stored() < 1.2 * len(unique_lines)


def test_trims_only_leading_and_trailing_whitespace(spark):
    paddings = ["", " ", "\t", "\r", " \t ", "\r "]
    texts = [
        a + content + b
        for a in paddings
        for content in ("", "x y", "x\t\ry")
        for b in paddings
    ]
    expected = [
        (doc_id, text.strip()) for doc_id, text in enumerate(texts) if text.strip()
    ]
    assert_same_rows(
        line_dedup._explode_lines(documents(spark, texts)).select("doc_id", "line"),
        expected,
    )


def test_edge_case_rows_produce_expected_text(spark):
    long_text = prose(1, 40_000)
    cases = [
        (None, "first", "first", 0),
        (1, "a\n\n a\r\n \nfirst\nA\n", "a\n\n \nA\n", 2),
        (1, "a\n\n a\r\n \nfirst\nA\n", "a\n\n \nA\n", 2),
        (2, None, None, 0),
        (3, "", "", 0),
        (4, long_text, long_text, 0),
        (5, f"{long_text} 😀", "", 1),
        (5, "same id, other text", "same id, other text", 0),
    ]
    rows = collect_records(
        remove_duplicate_lines(table(spark, "documents", [case[:2] for case in cases]))
    )
    assert_same_rows(
        [(row["doc_id"], row["text"], row["lines_removed"]) for row in rows],
        [(doc_id, *expected) for doc_id, _, *expected in cases],
    )
    assert preserves_conflicting_columns(rows)


def test_union_find_matches_reference_on_long_paths_stars_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(150, 260)),
        (7, 7),
        (900, 900),
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    forest_df = build_union_find_forest(
        make_dataframe(spark, {"one": "bigint", "other": "bigint"}, edges)
    )
    assert_same_rows(forest_df, [pair for pair in roots.items() if pair[0] != pair[1]])
