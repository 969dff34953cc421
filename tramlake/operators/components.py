"""Connected components of a graph given as an edge table.

Iterations alternate the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014), written as aggregates and joins to avoid collecting adjacency
lists. In between, each task contracts its partition's edges locally, which saves most iterations.
The centre of a star is a hot key, so aggregates are rebalanced to let Spark split skewed joins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tramlake.runtime import materialize, register_pickle_by_value

EDGES_PER_CONTRACTION = 1_000_000


def _contract_edges(edges: pa.Table) -> pa.Table:
    """Return one edge from each non-root node to the smallest node of its local component."""
    nodes = (
        pa.chunked_array(edges["node"].chunks + edges["root"].chunks).unique().sort()
    )
    left, right = (pc.index_in(column, nodes).to_numpy() for column in edges.columns)
    parent = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        left, right = parent[left], parent[right]
    children = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.table(
        {"node": nodes.take(children), "root": nodes.take(parent[children])}
    )


def spanning_edges(
    batches: Iterable[pa.RecordBatch], edges_at_once: int = EDGES_PER_CONTRACTION
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's (``node``, ``root``) edges in chunks, preserving connectivity."""
    buffer: list[pa.RecordBatch] = []
    num_rows = 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        while num_rows >= edges_at_once:
            table = pa.Table.from_batches(buffer)
            yield from _contract_edges(table.slice(0, edges_at_once)).to_batches()
            buffer = table.slice(edges_at_once).to_batches()
            num_rows = num_rows - edges_at_once
    if num_rows:
        yield from _contract_edges(pa.Table.from_batches(buffer)).to_batches()


def _contract_partitions(edges: DataFrame, edges_at_once: int) -> DataFrame:
    node_type = edges.dtypes[0][1]
    contract = partial(spanning_edges, edges_at_once=edges_at_once)
    return edges.mapInArrow(contract, f"node {node_type}, root {node_type}")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy(expr("node AS root")).agg(expr("min(root) AS least"))
    joined = edges.join(min_neighbours.hint("rebalance"), "root", "left")
    return joined.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(expr("min(root) AS least"))
    joined = edges.join(min_neighbours.hint("rebalance"), "node")
    return joined.selectExpr("if(root = least, node, root) AS node", "least AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    not_converged = expr("bool_or(has_root) AND count(*) > 1 AS unsettled")
    return endpoints.groupBy("node").agg(not_converged).filter("unsettled").isEmpty()


def component_roots(
    edges: DataFrame, edges_at_once: int = EDGES_PER_CONTRACTION
) -> DataFrame:
    """Map each ``node`` to the ``root`` (smallest node) of its connected component.

    ``edges`` must have two non-null columns of the same type. Roots and isolated nodes get no row.
    """
    current_edges = (
        edges.toDF("one", "other")
        .filter("one <> other")
        .selectExpr("greatest(one, other) AS node", "least(one, other) AS root")
    )
    while True:
        current_edges = materialize(
            _contract_partitions(current_edges.distinct(), edges_at_once), "components"
        )
        if _is_star_forest(current_edges):
            return current_edges
        current_edges = _small_star(_large_star(current_edges))


register_pickle_by_value(__name__)
