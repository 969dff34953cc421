"""Extract the main text of web pages with site style trees (Yi, Liu and Li, 2003).

Spark merges the DOMs of a host by grouping on node keys, and computes two entropies per node:

- presentation: how much the arrangement of an element's children varies between pages;
- content: how evenly the blocks of a content node are spread over the pages that have it.

Templates repeat the same layout and text across pages, so their subtrees get low importance and
are pruned from each page. Entropy cannot distinguish reader comments from articles, as both are
unique, so importance is also reduced for boilerplate markup and for siblings of the main branch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    lit,
    log,
    shiftrightunsigned,
    sort_array,
    when,
    xxhash64,
)

from tramlake.llm.dom import LAYOUT_TAGS, Node, Page, stable_hash
from tramlake.llm.frames import pack_columns, unpack_columns
from tramlake.llm.urls import extract_host
from tramlake.runtime import materialize

_ATTENUATION = 0.9
_BOILERPLATE_WEIGHT = 0.25
_ARTICLE_WEIGHT = 4.0
_MAX_DATED_BLOCK_LENGTH = 200
_NUMBER = re.compile(r"\d+")
_NODE_POSITION_COLUMNS = ["site", "node", "parent", "depth"]
_NODE_KEY = ["site", "node"]
_FEATURE_COLUMNS = ["node", "parent", "depth", "feature", "characters", "unlinked"]


class NodeRating(NamedTuple):
    """A node's importance (0 to 1) and its mean importance-weighted character count per page."""

    importance: float
    mass: float


def _site_key() -> Column:
    """Hash the URL host into a site key, falling back to the HTML if there is no host."""
    return shiftrightunsigned(xxhash64(coalesce(extract_host("url"), "html")), 1).alias(
        "site"
    )


def _page_key() -> list[Column]:
    return [_site_key(), xxhash64("html").alias("page")]


def _parse_pages(html: pa.Array, sites: pa.Array) -> Iterator[Page]:
    for raw, site in zip(html.cast(pa.large_binary()), sites.to_pylist()):
        yield Page((raw.as_py() or b"").decode("utf-8-sig", errors="replace"), site)


def _extract_features(page: Page) -> Iterator[tuple[Node, int, int, int]]:
    """Yield (node, feature hash, text length, non-link length) per distinct style and text block.

    Digits are stripped from short blocks so that dates and counters do not count as unique content.
    """
    styles = {(node.key, " ".join(node.style)): node for node in page.nodes}
    for (_, style), node in styles.items():
        yield node, stable_hash(style, 1), 0, 0
    blocks = {}
    for block in page.blocks:
        length = len(block.text)
        normalized_text = (
            _NUMBER.sub("", block.text)
            if length <= _MAX_DATED_BLOCK_LENGTH
            else block.text
        )
        blocks[block.node.key, stable_hash(normalized_text)] = block
    for (_, feature), block in blocks.items():
        yield block.node, feature, len(block.text), len(
            block.text
        ) - block.linked_characters


def _extract_feature_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    features_type = pa.list_(
        pa.struct([(name, pa.int64()) for name in _FEATURE_COLUMNS])
    )
    for batch in filter(len, batches):
        features = [
            [
                (node.key, (node.parent or node).key, node.depth, *rest)
                for node, *rest in page_features
            ]
            for page_features in map(
                _extract_features, _parse_pages(batch["html"], batch["site"])
            )
        ]
        yield batch.drop_columns("html").append_column(
            "features", pa.array(features, features_type)
        )


def _build_page_outlines(pages: DataFrame) -> DataFrame:
    """Extract each page's ``features``. Pages with the same node set share a ``layout`` hash."""
    fields = ", ".join(f"{name}: long" for name in _FEATURE_COLUMNS)
    outlines = (
        pages.select(*_page_key(), "html")
        .mapInArrow(
            _extract_feature_batches,
            f"site long, page long, features array<struct<{fields}>>",
        )
        .withColumn("layout", xxhash64(sort_array(array_distinct("features.node"))))
    )
    return materialize(outlines, "page-outlines")


def _merged(outlines: DataFrame) -> DataFrame:
    is_style = col("characters") == 0
    style_pages = when(is_style, col("pages"))
    nodes = (
        outlines.selectExpr("site", "page", "1L AS pages", "inline(features)")
        .groupBy(*_NODE_POSITION_COLUMNS, "feature")
        .agg(
            *(F.sum(name).alias(name) for name in ("pages", "characters", "unlinked")),
            F.min(when(is_style, col("page"))).alias("first_page"),
            F.max(when(is_style, col("page"))).alias("last_page"),
        )
        .groupBy(*_NODE_POSITION_COLUMNS)
        .agg(
            F.sum(style_pages).alias("pages"),
            count(style_pages).alias("styles"),
            F.sum(style_pages * log(style_pages)).alias("style_spread"),
            F.sum("characters").alias("characters"),
            F.sum("unlinked").alias("unlinked"),
            F.sum(col("unlinked") * log("pages")).alias("text_spread"),
            expr("min(first_page) < max(last_page) AS is_shared"),
        )
    )
    nodes = materialize(nodes, "style-nodes")
    site_page_counts = nodes.filter("depth = 0").selectExpr(
        "site", "pages AS site_pages"
    )
    entropy_normalizer = "ln(if(is_shared, pages, site_pages) + 1)"
    return nodes.join(site_page_counts, "site").selectExpr(
        *_NODE_POSITION_COLUMNS,
        "pages",
        "styles",
        "characters",
        "if(pages = 1, 1, 1 - style_spread / pages / ln(pages)) AS presentation",
        f"(unlinked - text_spread / {entropy_normalizer}) / greatest(characters, 1) AS content",
    )


def merge_style_trees(pages: DataFrame) -> DataFrame:
    """Compute ``presentation`` and ``content`` importance, one row per ``site`` and ``node``.

    Entropy is normalized by the number of pages containing the node, so section templates are
    detected on sites of any size. Duplicate pages are not evidence of a template, so the content
    entropy of nodes found only in copies of one page is normalized by the site's page count.
    """
    return _merged(_build_page_outlines(pages))


def _build_ancestor_jumps(tree: DataFrame) -> list[DataFrame]:
    """Link nodes to the ``ancestor`` 1, 2, 4, ... levels up, with the path's ``sameness`` product."""
    max_depth = tree.agg(F.max("depth")).first()[0] or 0
    jumps = [
        tree.filter("depth > 0").selectExpr(
            *_NODE_KEY, "parent AS ancestor", "sameness"
        )
    ]
    while len(jumps) < max_depth.bit_length():
        next_hop = jumps[-1].toDF("site", "ancestor", "further", "factor")
        joined = jumps[-1].join(next_hop, ["site", "ancestor"])
        doubled = joined.selectExpr(
            *_NODE_KEY, "further AS ancestor", "sameness * factor AS sameness"
        )
        jumps.append(materialize(doubled, "style-jumps"))
    return jumps


def _propagate_to_ancestors(
    values: DataFrame, jumps: Sequence[DataFrame], *agg_exprs: str
) -> DataFrame:
    """Append partial aggregates until each node's rows cover its subtree exactly once."""
    for jump in jumps:
        partial_aggs = (
            values.join(jump, _NODE_KEY)
            .groupBy("site", "ancestor")
            .agg(*map(expr, agg_exprs))
        )
        values = values.union(
            materialize(partial_aggs.toDF(*values.columns), "style-totals")
        )
    return values


def _rate_nodes(tree: DataFrame) -> DataFrame:
    """Aggregate importance bottom-up into one ``rating`` per ``site`` and ``node``.

    A subtree's base importance is the mean of its children, weighted by text length. Presentation
    entropy increases it, with more weight the more distinct styles there are. Each node then takes
    the maximum importance in its subtree.

    Equivalently, each node scales its subtree's ``noise`` (unimportant character count) by its
    ``sameness``. This is a weighted sum, so it can be computed in O(log depth) steps.
    """
    similarity_expr = (
        f"1 - (1 - pow({_ATTENUATION}D, styles)) * presentation AS sameness"
    )
    noise_expr = "characters * (1 - content) AS noise"
    tree = tree.selectExpr(
        *_NODE_POSITION_COLUMNS, "pages", "characters", noise_expr, similarity_expr
    )
    tree = materialize(tree, "style-trees")
    jumps = _build_ancestor_jumps(tree)
    node_stats = tree.select(*_NODE_KEY, "characters", "noise")
    subtree_stats = (
        _propagate_to_ancestors(
            node_stats, jumps, "sum(characters)", "sum(noise * sameness)"
        )
        .groupBy(*_NODE_KEY)
        .agg(expr("sum(characters) AS size"), expr("sum(noise) AS noise"))
        .join(tree.select(*_NODE_KEY, "pages", "sameness"), _NODE_KEY)
        .withColumn("importance", expr("1 - sameness * if(size = 0, 1, noise / size)"))
        .selectExpr(*_NODE_KEY, "importance", "importance * size / pages AS mass")
    )
    subtree_stats = materialize(subtree_stats, "style-branches")
    return (
        _propagate_to_ancestors(subtree_stats.drop("mass"), jumps, "max(importance)")
        .unionByName(subtree_stats.drop("importance"), allowMissingColumns=True)
        .groupBy(*_NODE_KEY)
        .agg(expr("array(float(max(importance)), float(max(mass))) AS rating"))
    )


def _rate_layouts(outlines: DataFrame) -> DataFrame:
    """Build a ``ratings`` map per layout, containing only that layout's nodes."""
    return (
        outlines.selectExpr("site", "layout", "explode(features.node) AS node")
        .distinct()
        .join(materialize(_rate_nodes(_merged(outlines)), "node-ratings"), _NODE_KEY)
        .groupBy("site", "layout")
        .agg(expr("map_from_entries(collect_list(struct(node, rating))) AS ratings"))
    )


def _find_main_branch(parent: Node, ratings: Mapping[Node, NodeRating]) -> Node | None:
    """Return the child holding most of the important content under ``parent``, if any."""
    masses = {
        child: ratings[child].mass
        * (_ARTICLE_WEIGHT if "article" in child.landmarks else 1)
        for child in parent.children
        if child.characters and not child.is_furniture
    }
    best_child = max(masses, key=masses.get, default=None)
    min_mass = max(sum(masses.values()) / 2, ratings[parent].mass / _ARTICLE_WEIGHT)
    return best_child if best_child and masses[best_child] > min_mass else None


def _is_peripheral(
    node: Node, main: Node, follows_main: bool, ratings: Mapping[Node, NodeRating]
) -> bool:
    """Return whether ``node`` is a secondary container beside the article, such as comments."""
    if node.parent.in_article or node.label == main.label or "h1" in node.landmarks:
        return False
    is_trailing_section = follows_main and (
        "h1" in main.landmarks or ratings[node].mass < ratings[main].mass / 2
    )
    return {node.tag, main.tag} <= LAYOUT_TAGS and (
        is_trailing_section or "article" in main.landmarks
    )


def _extract_page_text(
    page: Page, template: Mapping[int, list[float]], threshold: float
) -> str:
    """Prune low-importance nodes top-down and return the remaining text."""
    ratings = {node: NodeRating(*template[node.key]) for node in page.nodes}
    content_nodes = {page.nodes[0]}
    for parent in filter(content_nodes.__contains__, page.nodes):
        main = _find_main_branch(parent, ratings)
        for child in parent.children:
            is_peripheral = main is not None and _is_peripheral(
                child, main, main in content_nodes, ratings
            )
            is_boilerplate = child.is_furniture or is_peripheral
            importance = ratings[child].importance * (
                _BOILERPLATE_WEIGHT if is_boilerplate else 1
            )
            if child is main or importance >= threshold:
                content_nodes.add(child)
    return " ".join(block.text for block in page.blocks if block.node in content_nodes)


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Replace ``html`` with ``text``: the space-joined text blocks of the important subtrees.

    Character references are decoded and whitespace is collapsed. All rows and other columns are
    preserved, and an existing ``text`` column is overwritten. Null or empty ``html`` gives empty
    text. A page whose ``url`` is null or has no host is treated as its own site. Duplicate pages
    keep their main branch, and page length and depth are not limited. Empty input returns no rows.
    """
    outlines = _build_page_outlines(pages)
    page_layouts = materialize(
        outlines.select("site", "page", "layout").distinct(), "page-layouts"
    )
    templates = materialize(_rate_layouts(outlines), "layout-ratings")
    prune = partial(_extract_page_text, threshold=threshold)

    @arrow_udf("string")
    def extract_text(
        html: pa.Array, sites: pa.Array, layouts: pa.Array, ratings: pa.Array
    ) -> pa.Array:
        keys = list(zip(sites.to_pylist(), layouts.to_pylist()))
        index_by_key = {key: index for index, key in enumerate(keys)}
        ratings_by_key = {
            key: dict(ratings[index].as_py()) for key, index in index_by_key.items()
        }
        texts = [
            prune(page, ratings_by_key[key])
            for page, key in zip(_parse_pages(html, sites), keys)
        ]
        return pa.array(texts, pa.string())

    output_row = col("row").withField("text", lit("")).dropFields("html")
    extracted = (
        pack_columns(pages, *_page_key(), "html")
        .withColumn("row", output_row)
        .join(page_layouts, ["site", "page"], "left")
        .join(templates, ["site", "layout"], "left")
        .select("row", extract_text("html", "site", "layout", "ratings").alias("text"))
    )
    return unpack_columns(extracted, {"text": col("text")})
