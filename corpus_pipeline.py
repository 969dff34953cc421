"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory with the ``documents``, ``labels`` and ``benchmark`` tables. Every stage
processes texts without truncation, preserves extra columns and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tramlake.llm import decontamination, line_dedup, mixing, simhash, toxicity
from tramlake.llm.frames import in_fold, read_corpus_table
from tramlake.runtime import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows, scoring each independently; null and empty texts count as having no insults.

    One fifth of the labels is held out for evaluation.
    """
    labelled_corpus = read_corpus_table(spark, sf_dir, "documents")
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~in_fold(0, 5))
    return toxicity.drop_toxic(
        docs, toxicity.train_toxicity_model(labelled_corpus, labels)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one line per near-duplicate cluster and drop documents that become empty as a result.

    The line is kept in the document with the lowest ``doc_id``. Null texts, already empty texts
    and duplicate rows are preserved.
    """
    deduplicated_df = line_dedup.remove_duplicate_lines(
        docs, count_column=None, drop_emptied=True
    )
    length_columns = (
        {"n_chars": length("text").cast("bigint")} if "n_chars" in docs.columns else {}
    )
    return deduplicated_df.withColumns(length_columns)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per cluster, linking SimHashes within a Hamming distance of four.

    Null and empty texts form one cluster. All rows with a cluster's lowest ``doc_id`` are kept.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item; null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, numbering each document's copies in ``copy``.

    A null source is treated as its own source, texts without words are excluded, and duplicate
    rows are sampled together.
    """
    return mixing.apply_mix(docs, mixing.plan_standard_mix(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
