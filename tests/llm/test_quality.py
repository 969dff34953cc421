"""Tests for quality scoring from text signals, with site priors deciding ambiguous texts."""

import pytest

from tests.builders import make_dataframe
from tests.compare import collect_records, read_table_records
from tests.llm.corpus import TEXT_SCHEMA, prose, table, with_conflicting_columns
from tramlake.llm import queries
from tramlake.llm.quality import SIGNALS, score_quality, text_signals, with_site_priors

EVIDENCE_SCHEMA = {"host": "string", "path": "string", "good": "double"}


def collect_quality_scores(spark, rows, labels):
    pages_df = with_conflicting_columns(
        make_dataframe(spark, {**TEXT_SCHEMA, "url": "string"}, rows)
    )
    return collect_records(score_quality(pages_df, table(spark, "labels", labels)))


def collect_path_priors(spark, rows):
    prior_rows = collect_records(
        with_site_priors(make_dataframe(spark, EVIDENCE_SCHEMA, rows), fallback=0.5)
    )
    return {
        (row["host"], row["path"], row["good"]): row["path_prior"] for row in prior_rows
    }


def test_text_signals_match_hand_computed_values(spark):
    row = (
        make_dataframe(spark, TEXT_SCHEMA, [(1, "Ab 12 $$.\nab 12 $$.")])
        .select(text_signals("text"))
        .first()
    )
    expected_ratios = [1, 1 / 14, 4 / 14, 2 / 14, 4 / 14, 1 / 6, 1 / 2, 1 / 4, 1 / 2]
    assert len(row[0]) == len(SIGNALS) and row[0][2:] == pytest.approx(expected_ratios)


def test_leave_one_out_priors_shrink_sparse_groups_more(spark):
    rows = (
        [("fine", "news", 1.0)] * 90
        + [("fine", "forum", 0.0)] * 10
        + [("spam", "", 0.0)] * 50
    )
    rows += [("small", "", 0.0)] * 2 + [
        ("lone", "", 0.0),
        ("fine", "new", 0.0),
        (None, "", 0.0),
    ]
    priors = collect_path_priors(spark, rows)
    mean = 90 / 154
    assert priors["lone", "", 0] == pytest.approx(mean) == priors[None, "", 0]
    assert priors["spam", "", 0] < 0.05 < priors["small", "", 0] < mean
    assert (
        priors["fine", "forum", 0]
        < mean
        < priors["fine", "new", 0]
        < priors["fine", "news", 1]
    )


def test_hosts_within_sampling_noise_get_corpus_prior(spark):
    rows = [
        (str(host), "", float(n < 10 + host % 2))
        for host in range(10)
        for n in range(20)
    ]
    assert list(collect_path_priors(spark, rows).values()) == pytest.approx(
        [0.525] * 20, abs=1e-3
    )


def test_site_prior_determines_score_of_ambiguous_text(spark):
    # The spam is synthetic test data.
    text_generators = {
        "fine": prose,
        "spam": lambda seed: prose(seed).upper().replace(" ", "!!! "),
    }
    rows, labels = [], []
    for doc_id in range(120):
        host = "fine" if doc_id % 2 else "spam"
        text = "read more" if doc_id < 20 else text_generators[host](doc_id)
        rows.append((doc_id, text, f"https://{host}.example/a/{doc_id}"))
        labels.append((doc_id, doc_id % 2))
    by_id = {
        row["doc_id"]: row for row in collect_quality_scores(spark, rows, labels[2:])
    }
    assert by_id[0]["text_score"] == pytest.approx(by_id[1]["text_score"])
    assert by_id[0]["score"] < 0.2 and by_id[1]["score"] > 0.8


@pytest.mark.parametrize("labels", [[], [(1, 1), (1, 0), (2, None), (None, 1), (3, 0)]])
def test_scores_every_edge_case_row(spark, labels):
    rows = [(1, prose(1, 100_000), "http://a/b/c")] * 2 + [
        (2, None),
        (3, "", "x"),
        (None, " "),
    ]
    scores = [row["score"] for row in collect_quality_scores(spark, rows, labels)]
    assert len(scores) == 5 and all(0 <= score <= 1 for score in scores)
    assert labels or scores == pytest.approx([0.5] * 5)


def test_predicts_held_out_sample_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_records(sample_dir, "labels")
    }
    rows = collect_records(
        queries.document_quality(spark, sample_dir).filter("held_out")
    )
    matches = [
        row["keep"] == labels[row["doc_id"]] for row in rows if row["doc_id"] in labels
    ]
    assert len(matches) > 50 and sum(matches) >= 0.97 * len(matches)
