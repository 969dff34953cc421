"""Exact maximum inner product search of a query set against a table of vectors.

Queries and data are hash-partitioned into blocks by id, so duplicate vectors do not cause skew
and nothing is broadcast. For each pair of query and data blocks, a task builds cover trees and
runs a dual-tree search; Spark then merges the per-block top-k results.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from tramlake.llm.cover_tree import CoverTree, DualTreeSearch

COMPONENTS_PER_BLOCK = 1 << 21
_MAX_BLOCK_ROWS = 1 << 15


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` to an integer ``vector`` using ``floor(scale * x)``.

    Rows are dropped if the embedding is null or contains a null or non-finite component.
    """
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('infinity'))"
    )
    vector_expr = f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    return embeddings.filter(is_finite).selectExpr("vec_id", vector_expr)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    valid_vectors = df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return valid_vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )


def _replicate_to_block_pairs(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    return df.selectExpr(
        "*",
        f"int(pmod(xxhash64(vec_id), {num_blocks})) AS {block_col}",
        f"explode(sequence(0, {num_other_blocks - 1})) AS {other_block_col}",
    )


def _build_cover_tree(block: pa.Table, dim: int) -> CoverTree:
    lengths = pc.list_value_length(block["vector"]).to_numpy()
    vectors = np.zeros((len(block), dim), np.int64)
    vectors[np.arange(dim) < lengths[:, None]] = pc.list_flatten(
        block["vector"]
    ).to_numpy()
    return CoverTree(block["vec_id"].to_numpy(), vectors)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    exclude_self: bool = True,
    components_per_block: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must have ``vec_id`` and an integer ``vector``. Ties are broken by the smaller
    ``vec_id``, and a query with fewer than ``k`` candidates returns them all. Rows with a null id,
    vector or component are dropped, and duplicate ids keep their lexicographically largest vector.
    Shorter vectors are zero-padded, and scores saturate on 64-bit overflow. The result is empty if
    either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    inputs = [_prepare_vectors(df) for df in (queries, data)]
    shapes = [df.selectExpr("count(*)", "max(size(vector))").first() for df in inputs]
    dim = max(dim or 1 for _, dim in shapes)
    rows_per_block = min(max(components_per_block // dim, 1), _MAX_BLOCK_ROWS)
    num_query_blocks, num_data_blocks = (
        max(math.ceil(num_rows / rows_per_block), 1) for num_rows, _ in shapes
    )
    parallelism = data.sparkSession.sparkContext.defaultParallelism
    num_data_blocks = max(num_data_blocks, parallelism // num_query_blocks)

    def search_block_pair(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
        matches = [np.empty(0, np.int64)] * 3
        if len(query_block) and len(data_block):
            trees = _build_cover_tree(query_block, dim), _build_cover_tree(
                data_block, dim
            )
            matches = DualTreeSearch(*trees, k, exclude_self).run()
        return pa.table(list(matches), ["query_id", "vec_id", "score"])

    query_vectors, data_vectors = (
        df.groupBy("vec_id").agg(F.max("vector").alias("vector")) for df in inputs
    )
    query_vectors = _replicate_to_block_pairs(
        query_vectors, "query_block", num_query_blocks, "data_block", num_data_blocks
    )
    data_vectors = _replicate_to_block_pairs(
        data_vectors, "data_block", num_data_blocks, "query_block", num_query_blocks
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        query_vectors.groupBy("query_block", "data_block")
        .cogroup(data_vectors.groupBy("query_block", "data_block"))
        .applyInArrow(search_block_pair, "query_id long, vec_id long, score long")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )
