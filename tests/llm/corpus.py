"""Synthetic texts and small corpus tables for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_dataframe

TEXT_SCHEMA = {"doc_id": "bigint", "text": "string"}
TABLE_SCHEMAS = {
    "documents": {
        **TEXT_SCHEMA,
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
}
# Column names that the operators use internally for temporary columns.
CONFLICTING_COLUMNS = (
    "row line line_id position edition size words start end kind label site ratings removed "
    "fingerprint root host path signals verdict of copies window vector weight"
).split()

_SYLLABLES = [consonant + vowel for consonant in "bdfghklmnprstvz" for vowel in "aeiou"]


def prose(seed: int, words: int = 40) -> str:
    """Generate a text of pseudo-words that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMNS`` that is not already present."""
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a corpus table with extra columns that conflict with internal column names."""
    return with_conflicting_columns(make_dataframe(spark, TABLE_SCHEMAS[name], rows))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents table with IDs starting at 0 and the extra conflicting columns."""
    return table(spark, "documents", enumerate(texts))


def preserves_conflicting_columns(rows: Iterable[dict]) -> bool:
    """Return whether the conflicting columns are unchanged in every row."""
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
