"""DataFrame helpers for reading corpus tables and joining without shuffling long texts."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, expr, struct

from tramlake.runtime import repartition_if_small

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

MOST_SIEVE_WORDS = 1 << 20
_BLOOM_BITS_PER_KEY = 16
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with enough partitions to use the available cores."""
    return repartition_if_small(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def in_fold(fold_index: int, num_folds: int) -> Column:
    """Return a predicate for documents in the given fold, assigned by hashing ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold_index)


def pack_columns(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Select ``keys`` and nest all columns in a ``row`` struct to avoid column name collisions."""
    return rows.select(*keys, struct("*").alias("row"))


def unpack_columns(rows: DataFrame, updates: Mapping[str, Column]) -> DataFrame:
    """Expand the struct from :func:`pack_columns`, replacing or appending ``updates`` columns."""
    row = col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``documents`` to ``excluded`` on ``doc_id`` (null-safe), preserving all columns."""
    ids = excluded.select("doc_id").alias("unwanted")
    return documents.alias("kept").join(
        ids, expr("kept.doc_id <=> unwanted.doc_id"), "anti"
    )


def bloom_filter_size(keys: int) -> int:
    """Return the Bloom filter size in 64-bit words for a key count: a power of two, up to 8 MB."""
    return min(1 << (keys * _BLOOM_BITS_PER_KEY // 64).bit_length(), MOST_SIEVE_WORDS)


def _bloom_word_index(key: str, words: int) -> Column:
    return expr(f"shiftrightunsigned({key}, 6) & {words - 1}")


def build_bloom_filter(hashes: DataFrame, key: str, words: int) -> DataFrame:
    """Build a Bloom filter over a 64-bit hash column, as at most ``words`` rows of (word, bits)."""
    bits = expr(f"bit_or(shiftleft(1L, int({key} & 63))) AS bits")
    return hashes.groupBy(_bloom_word_index(key, words).alias("word")).agg(bits)


def _build_bloom_probe(
    lookup_keys: DataFrame, key: str
) -> tuple[DataFrame, Column, Column]:
    """Return a broadcast Bloom filter, its word-index join condition and its bit test."""
    num_words = bloom_filter_size(lookup_keys.count())
    join_condition = _bloom_word_index(key, num_words) == col("word")
    has_bit = expr(f"getbit(bits, int({key} & 63)) <=> 1")
    return (
        broadcast(build_bloom_filter(lookup_keys, key, num_words)),
        join_condition,
        has_bit,
    )


def flag_bloom_matches(rows: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Add ``passes``, true if hash ``key`` may be in ``lookup_keys``, without shuffling ``rows``.

    Only the Bloom filter is broadcast. Saturation adds false positives, but never false negatives.
    """
    bloom, join_condition, has_bit = _build_bloom_probe(lookup_keys, key)
    return rows.join(bloom, join_condition, "left").select(
        *rows.columns, has_bit.alias("passes")
    )


def filter_bloom_matches(
    rows: DataFrame, lookup_keys: DataFrame, key: str
) -> DataFrame:
    """Keep the rows that :func:`flag_bloom_matches` would flag.

    Spark drops the other rows as soon as ``key`` is available.
    """
    bloom, join_condition, has_bit = _build_bloom_probe(lookup_keys, key)
    return rows.join(bloom, join_condition & has_bit, "semi")


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each action, for steps that write out their result."""
    return _temporary_conf(spark, _SHUFFLE_CLEANUP, "true")


def unchecked_arithmetic(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable ANSI mode so expressions built here wrap integers without costly overflow checks."""
    return _temporary_conf(spark, "spark.sql.ansi.enabled", "false")
