"""Mix sources to target weights by systematic sampling. No Python runs on executors.

Within a source, documents are assigned consecutive intervals whose length is their expected number
of copies. After one random offset is applied, a document is sampled once per integer in its
interval. Documents are sorted by size, so a source misses its target by less than its largest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    try_divide,
    when,
    xxhash64,
)

from tramlake.llm.frames import WORD_PATTERN, pack_columns, unpack_columns
from tramlake.operators.ordering import with_distributed_row_number
from tramlake.runtime import materialize

_OFFSET_STEPS = 1 << 20


def document_sizes(documents: DataFrame) -> DataFrame:
    """Compute the word count (``size``) per ``doc_id`` and ``source``, and write it to shared storage.

    Null text counts as zero words. Rows with the same id within a source are treated as one
    document, and their sizes are summed.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
    sizes = documents.groupBy("doc_id", "source").agg(F.sum(word_count).alias("size"))
    return materialize(sizes, "document-sizes")


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each source a ``weight`` by cycling through ``pattern``.

    Sources are sorted in code-point order with nulls last.
    """
    sources = sizes.select("source").distinct()
    ranked = with_distributed_row_number(
        sources, [], [asc_nulls_last("source")], "rank"
    )
    weights = lit([float(weight) for weight in pattern])
    weight_index = expr(f"int((rank - 1) % {len(pattern)})")
    return ranked.select("source", weights[weight_index].alias("weight"))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate ``budget`` times the total word count to sources in proportion to ``weight``.

    Each ``target`` is capped at ``max_epochs`` times its ``source_size``, and the excess is
    redistributed to the other sources by weight. A source without a positive weight gets a target
    of zero, and multiple weights for the same source are summed.
    """
    source_totals = (
        sizes.select("source", "size")
        .unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(
            expr("sum(size) AS source_size"),
            expr("greatest(sum(weight), 0D) AS weight"),
        )
        .filter("source_size IS NOT NULL")
        .withColumn("most", col("source_size") * float(max_epochs))
    )
    sources = materialize(source_totals, "source-sizes")
    scale, previous_capped_count = 0.0, -1
    while True:
        is_capped = col("weight") * scale >= col("most")
        capped_words = F.sum(when(is_capped, col("source_size")).otherwise(0)) * float(
            max_epochs
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        scale_expr = try_divide(
            F.sum("source_size") * float(budget) - capped_words, uncapped_weight
        )
        next_scale, capped_count = sources.agg(scale_expr, count_if(is_capped)).first()
        if next_scale is None or capped_count == previous_capped_count:
            target = least(col("weight") * scale, "most").alias("target")
            return sources.select("source", "source_size", target)
        scale = max(scale, next_scale)
        previous_capped_count = capped_count


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and the number of ``copies`` to :func:`document_sizes`.

    A null source is treated like any other, documents without words are not sampled, and empty
    input returns an empty plan. Ties in size are broken by a hash of ``doc_id``, so the plan depends
    on ``seed`` and not on input order. The prefix sum for a large source is distributed across tasks.
    """
    targets = compute_source_targets(
        sizes, weights, budget, max_epochs
    ).withColumnRenamed("source", "of")
    sort_keys = ["size", xxhash64(lit(seed), "doc_id"), "doc_id"]
    ranked = with_distributed_row_number(sizes, ["source"], sort_keys, "place")

    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0))
    offset = pmod(xxhash64(lit(seed), "source"), lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    # Expected copies are constant within a source, so the prefix sum reduces to a multiplication.
    start = expected_copies * (col("place") - 1)
    end = expected_copies * col("place")
    sample_count = least(
        floor(end + offset) - floor(start + offset), ceil(expected_copies)
    )
    copies = when(col("size") > 0, sample_count).otherwise(0).alias("copies")
    joined = ranked.join(targets, expr("source <=> of"))
    return joined.select("doc_id", "source", "size", "source_size", "target", copies)


def plan_standard_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix with a 150% word budget, cyclic source weights 5, 2, 1 and at most two epochs."""
    sizes = document_sizes(documents)
    return plan_mix(
        sizes, assign_cyclic_weights(sizes, (5, 2, 1)), budget=1.5, max_epochs=2
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row according to ``plan``, keeping all columns and numbering ``copy`` from 1.

    An existing ``copy`` column is replaced.
    """
    sampled = plan.filter("copies > 0").selectExpr(
        "doc_id AS taken_id", "source AS of", "copies"
    )
    join_condition = expr("doc_id <=> taken_id AND source <=> of")
    replicated = (
        pack_columns(documents, "doc_id", "source")
        .join(sampled, join_condition)
        .selectExpr("row", "explode(sequence(1, int(copies))) AS copy")
    )
    return unpack_columns(replicated, {"copy": col("copy")})
