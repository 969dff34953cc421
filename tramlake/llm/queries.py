"""Named queries that apply each corpus operator to the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    count_if,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
    struct,
    when,
)

from tramlake.llm import (
    decontamination,
    language,
    line_dedup,
    mixing,
    personal_data,
    quality,
    simhash,
    style_tree,
    top_k,
    toxicity,
)
from tramlake.llm.frames import in_fold, read_corpus_table
from tramlake.llm.personal_kinds import PII_KINDS


def nearest_vectors(
    spark: SparkSession, data_dir: str, every: int = 50, k: int = 5
) -> DataFrame:
    """Return each query's top ``k`` other embeddings by quantized inner product.

    The queries are the embeddings whose ``vec_id`` is a multiple of ``every``.
    """
    vectors = top_k.quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k.top_inner_products(
        vectors.filter(col("vec_id") % every == 0), vectors, k
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    extracted = style_tree.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    documents = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(documents, benchmark)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII detected in each document.

    Includes counts and a digest of the high-confidence spans, and all spans as ``kind:start:end``.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    spans = personal_data.detect_pii_spans(documents)
    kind_order = array_position(lit([kind.name for kind in PII_KINDS]), col("kind"))
    span = struct(
        kind_order, "start", concat_ws(":", "kind", "start", "end").alias("label")
    )

    def format_spans(condition: Column) -> Column:
        return array_join(sort_array(collect_list(when(condition, span)))["label"], ",")

    high_confidence_kinds = [kind.name for kind in PII_KINDS if kind.certain]
    return (
        spans.unionByName(documents.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            *(
                count_if(col("kind") == name).alias(f"n_{name}")
                for name in high_confidence_kinds
            ),
            sha2(format_spans(col("certain")), 256).alias("base_sha256"),
            format_spans(col("kind").isNotNull()).alias("spans"),
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on a 75% training split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    profiles = language.fit_language_profiles(documents.filter(~held_out))
    predictions = language.identify_languages(
        documents.select("doc_id", "text"), profiles
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained on 80% of the labels.

    The table has no URLs, so ``source`` is used as the host and ``lang`` as the path.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = quality.score_quality(documents, labels, col("source"), col("lang"))
    prediction_columns = [
        expr("score >= 0.5 AS keep"),
        "score",
        held_out.alias("held_out"),
    ]
    return scored.select(
        "doc_id", *prediction_columns, "text_score", "host_prior", "path_prior"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are near duplicates of an earlier corpus line."""
    deduplicated = line_dedup.remove_duplicate_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.withColumn("n_chars", length("text").cast("bigint"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained on 80% of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = toxicity.score_toxicity(
        documents, toxicity.train_toxicity_model(documents, labels)
    )
    predicted = expr("int(score >= 0.5) AS predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, with its source's target."""
    plan = mixing.plan_standard_mix(read_corpus_table(spark, data_dir, "documents"))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )
