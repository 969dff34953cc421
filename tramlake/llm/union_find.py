"""Distributed union-find (connected components) using only DataFrame operations.

A forest is a table of (``node``, ``root``), where the root is the smallest node in the component
and has no row of its own. Each iteration hooks every node to its smallest neighbour and applies
path halving. Only aggregations and joins are used, so a node's neighbours are never collected in
a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from tramlake.runtime import materialize_and_count


def _hook_and_shortcut(edges: DataFrame) -> DataFrame:
    """Point each node at its grandparent and reassign its other edges to its parent."""
    parents = edges.groupBy("node").agg(F.min("root").alias("parent")).hint("rebalance")
    return (
        edges.join(parents, "node")
        .join(parents.toDF("root", "above"), "root", "left")
        .selectExpr(
            "if(root = parent, node, parent) AS one",
            "coalesce(above, root) AS other",
            "root <> parent OR above IS NOT NULL AS moved",
        )
        .filter("one <> other")
        .groupBy(
            expr("greatest(one, other) AS node"), expr("least(one, other) AS root")
        )
        .agg(expr("bool_or(moved) AS moved"))
    )


def build_union_find_forest(node_pairs: DataFrame) -> DataFrame:
    """Build the forest of components from ``node_pairs``, two non-null columns of the same type."""
    edges = (
        node_pairs.toDF("one", "other")
        .filter("one <> other")
        .selectExpr("greatest(one, other) AS node", "least(one, other) AS root")
    )
    while True:
        updated, n_changed = materialize_and_count(
            _hook_and_shortcut(edges), "moved", "union-find"
        )
        edges = updated.drop("moved")
        if not n_changed:
            return edges


def find(df: DataFrame, forest: DataFrame, node_col: str, root_col: str) -> DataFrame:
    """Add the root of each row's ``node_col`` as column ``root_col``."""
    joined = df.join(forest.toDF(node_col, root_col), node_col, "left")
    return joined.withColumn(root_col, coalesce(root_col, node_col))
