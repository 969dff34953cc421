"""Tests for the effect of each pipeline stage and for all queries on empty tables."""

import inspect

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import make_arrow_table
from tests.compare import collect_records
from tests.concurrency import submit_for_selected_tests
from tests.llm.corpus import TABLE_SCHEMAS, preserves_conflicting_columns, prose, table
from tramlake.llm import queries
from tramlake.runtime import materialize

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
} | {"pipeline": corpus_pipeline.run}


def write_corpus(corpus_dir, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    # The insults and the benchmark question are synthetic test data.
    texts = {n: f"{prose(n)} {'you idiot' * (n < 20)}".strip() for n in range(100)}
    story, question = prose(500, 300), prose(501, 20)
    texts |= {
        100: f"{prose(502)} 1d10t",
        101: texts[50],
        102: f"{texts[51]}!\n{prose(503)}",
        103: story,
        104: "\n".join(" ".join(story.split()[n : n + 10]) for n in range(0, 300, 10)),
        105: f"{prose(504)} {question}",
        106: None,
        107: "",
    }
    # Source "a" is smaller, so even when it is upsampled 2x the other source is kept in full.
    rows = [
        (doc_id, text, None, ["a", None][doc_id % 2], len(text or ""))
        for doc_id, text in texts.items()
    ]
    labels = [(n, None, int(n < 20)) for n in range(100)]
    corpus_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, question)]
    )
    removed_ids_by_stage = [{*range(20), 100}, {101}, {104, 107}, {105}, {106}]

    docs_df = table(spark, "documents", rows)
    expected_ids = set(texts)
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, removed_ids_by_stage, strict=True
    ):
        result_df = materialize(stage(spark, docs_df, corpus_dir), name)
        result_rows, expected_ids = (
            collect_records(result_df),
            expected_ids - removed_ids,
        )
        assert {
            row["doc_id"] for row in result_rows
        } == expected_ids and preserves_conflicting_columns(result_rows)
        assert result_df.drop("copy").dtypes == docs_df.dtypes
        docs_df = result_df
    trimmed = {
        (row["text"], row["n_chars"]) for row in result_rows if row["doc_id"] == 102
    }
    assert trimmed == {(prose(503), len(prose(503)))} and len(result_rows) > 1.4 * len(
        expected_ids
    )


@pytest.fixture(scope="module")
def empty_runs(request, spark, tmp_path_factory):
    corpus_dir = write_corpus(tmp_path_factory.mktemp("empty"))
    yield from submit_for_selected_tests(
        request, lambda name: QUERIES[name](spark, corpus_dir).collect()
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_return_empty_result(empty_runs, name):
    assert empty_runs[name].result() == []
