"""Tests that cover-tree top-k search exactly matches brute-force search."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import table
from tramlake.llm import queries
from tramlake.llm.cover_tree import CoverTree, DualTreeSearch
from tramlake.llm.top_k import quantize, top_inner_products
from tramlake.plans.catalog import get_query_sql


def brute_force_top_k(query_ids, vectors, k):
    def inner_product(left_id, right_id):
        return sum(int(x) * int(y) for x, y in zip(vectors[left_id], vectors[right_id]))

    return [
        (query, rank, candidate, -negated_score)
        for query in query_ids
        for rank, (negated_score, candidate) in enumerate(
            sorted(
                (-inner_product(query, candidate), candidate)
                for candidate in vectors
                if candidate != query
            )[:k],
            1,
        )
    ]


def run_search(vectors, every, k, leaf_points):
    ids = np.arange(len(vectors))
    query_tree = CoverTree(ids[::every], vectors[::every], leaf_points)
    search = DualTreeSearch(
        query_tree, CoverTree(ids, vectors, leaf_points), k, skip_own_id=True
    )
    actual = sorted(zip(*(column.tolist() for column in search.run())))
    expected = brute_force_top_k(ids[::every].tolist(), dict(enumerate(vectors)), k)
    assert actual == sorted(
        (query, candidate, score) for query, _, candidate, score in expected
    )
    return search


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.integers(0, 999),
    st.integers(1, 90),
    st.integers(1, 6),
    st.sampled_from([1, 50, 10**9]),
)
def test_search_is_exact_with_ties_duplicates_and_scores_beyond_double_precision(
    seed, size, dim, max_abs
):
    vectors = np.random.default_rng(seed).integers(-max_abs, max_abs + 1, (size, dim))
    run_search(vectors, every=3, k=1 + seed % 6, leaf_points=1 + seed % 4)


def test_prunes_most_pairs_of_clustered_vectors():
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16))
    centres *= 1000 / np.linalg.norm(centres, axis=1, keepdims=True)
    vectors = (
        centres[rng.integers(30, size=1500)] + rng.normal(0, 8, (1500, 16))
    ).astype(int)
    assert (
        run_search(vectors, every=15, k=5, leaf_points=2).products < 0.25 * 100 * 1500
    )


def test_every_node_covers_its_vectors_and_shares_centre_with_first_child():
    tree = CoverTree(
        np.arange(500), np.random.default_rng(1).integers(-99, 99, (500, 3)), 4
    )
    for node, children in enumerate(tree.children):
        node_points = tree.points[tree.start[node] : tree.end[node]]
        assert (
            np.linalg.norm(node_points - tree.centre[node], axis=1).max()
            <= tree.radius[node]
        )
        assert not len(children) or tree.start[children[0]] == tree.start[node]


@pytest.mark.parametrize("components_per_block", [30, 1 << 20])
def test_edge_case_vectors_match_brute_force_across_block_sizes(
    spark, components_per_block
):
    valid = {n: [(n % 7 - 3) / 3, (n % 3) / 256, -0.001] for n in range(40)} | {
        40: [],
        41: [9.0],
    }
    invalid = [
        (50, None),
        (51, [None]),
        (52, [math.nan]),
        (53, [math.inf]),
        (None, [1.0]),
    ]
    vectors_df = quantize(
        table(spark, "embeddings", [*valid.items(), (41, [9.0]), *invalid])
    )
    result_df = top_inner_products(
        vectors_df, vectors_df, 5, components_per_block=components_per_block
    )
    quantized = {
        vector_id: np.floor(256 * np.float32(vector))
        for vector_id, vector in valid.items()
    }
    assert_same_rows(result_df, brute_force_top_k(valid, quantized, 5))


def test_returns_all_candidates_when_fewer_than_k_and_saturates_on_overflow(spark):
    vectors_df = quantize(table(spark, "embeddings", [(1, [1e15]), (2, [1e15])]))
    max_score = 2**63 - 1
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 5),
        [(1, 1, 2, max_score), (2, 1, 1, max_score)],
    )


def test_sample_search_matches_reference_sql(spark, sample_dir):
    sql = get_query_sql(queries.nearest_vectors)
    assert_matches_sql(queries.nearest_vectors(spark, sample_dir), sql, sample_dir)
