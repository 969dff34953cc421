"""Test that mix targets respect weights and caps, and are met to within one document."""

import random
from collections import Counter, defaultdict

import pytest

from tests.builders import make_dataframe
from tests.compare import assert_same_rows, collect_records
from tests.llm.corpus import preserves_conflicting_columns, table
from tramlake.llm import mixing, queries

SIZE_SCHEMA = {"doc_id": "bigint", "source": "string", "size": "bigint"}
WEIGHT_SCHEMA = {"source": "string", "weight": "double"}


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        budget_per_weight = remaining_budget / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: budget_per_weight * weight for source, weight in weights.items()
        } | capped
        newly_capped = {
            source: 2.0 * size
            for source, size in sizes.items()
            if targets[source] > 2 * size
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def assert_meets_targets(plan_rows):
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            row["source_size"] == sizes[source] and 0 <= row["copies"] <= 2
            for row in rows
        )
        assert [row["target"] for row in rows] == pytest.approx([target] * len(rows))
        sampled_size = sum(row["copies"] * row["size"] for row in rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in rows)


def test_edge_case_sources_meet_targets_regardless_of_input_order(spark):
    rng = random.Random(1)
    sources = ["hot"] * 8 + ["", "Z", "é", "😀", "\uffff", None]
    rows = [
        (n, "w\t" * rng.randint(0, 9), None, rng.choice(sources)) for n in range(600)
    ]
    rows += [(None, "no id", None, "hot"), (700, None, None, "wordless")]
    rows += [(701, "w " * 90_000, None, "Z")]
    corpus_df = table(spark, "documents", rows + rows[:5])
    plan_df = mixing.plan_standard_mix(corpus_df)
    plan_rows = collect_records(plan_df)
    assert_meets_targets(plan_rows)
    assert_same_rows(mixing.plan_standard_mix(corpus_df.repartition(5)), plan_rows)

    mixed_rows = collect_records(mixing.apply_mix(corpus_df, plan_df))
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row["doc_id"]] += len(row["text"].split())
    assert word_counts == Counter(
        {row["doc_id"]: row["copies"] * row["size"] for row in plan_rows}
    )
    assert {row["copy"] for row in mixed_rows} == {
        1,
        2,
    } and preserves_conflicting_columns(mixed_rows)


def test_document_sampling_is_unbiased_across_offsets(spark):
    sizes_df = make_dataframe(
        spark,
        SIZE_SCHEMA,
        [(n, str(source), n) for source in range(500) for n in (1, 2, 7)],
    )
    weights_df = make_dataframe(
        spark, WEIGHT_SCHEMA, [(str(source), 1.0) for source in range(500)]
    )
    avg_copies = (
        mixing.plan_mix(sizes_df, weights_df, budget=0.3)
        .groupBy("doc_id")
        .avg("copies")
        .collect()
    )
    assert [row[1] for row in avg_copies] == pytest.approx([0.3] * 3, abs=0.06)


def test_excludes_unweighted_sources_even_if_budget_is_unmet(spark):
    sizes_df = make_dataframe(
        spark, SIZE_SCHEMA, [(1, "a", 10), (2, "b", 90), (3, "c", 5)]
    )
    weights_df = make_dataframe(
        spark, WEIGHT_SCHEMA, [("a", 1.0), ("c", None), ("absent", 9.0)]
    )
    plan_df = mixing.plan_mix(sizes_df, weights_df, max_epochs=3).select(
        "source", "target", "copies"
    )
    assert_same_rows(plan_df, [("a", 30.0, 3), ("b", 0.0, 0), ("c", 0.0, 0)])


def test_sample_mix_meets_targets(spark, sample_dir):
    plan_rows = collect_records(queries.source_mix(spark, sample_dir))
    assert_meets_targets(plan_rows)
    assert all(row["taken"] == row["copies"] * row["size"] for row in plan_rows)
