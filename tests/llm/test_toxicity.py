"""Tests that obfuscated insults are decoded and scored like plain ones. All are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_records, read_table_records
from tests.llm.corpus import documents, preserves_conflicting_columns, prose, table
from tramlake.llm import queries
from tramlake.llm.characters import Chunk
from tramlake.llm.deobfuscation import deobfuscate_texts
from tramlake.llm.toxicity import drop_toxic, train_toxicity_model, score_toxicity

INSULTS = ["idiot", "stupid", "loser", "worthless", "fool"]
OBFUSCATED_TEXTS = {
    "1d10t": "idiot",
    "you $tup!d 1o$er!!": "you stupid loser!!",
    "I D I O T": "idiot",
    "s.t.u.p.1.d": "stupid",
    "stuuuuuupid": "stupid",
    "fooooool": "fool",
    "worthle$$": "worthless",
    "id*ot lo\u200bser stu-pid": "idiot loser stupid",
}


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"you {prose(n)} {INSULTS[n % 5] if n % 4 == 0 else 'good'}" for n in range(400)
    ]
    labels = [(n, None, int(n % 4 == 0)) for n in range(400)] + [
        (None, None, 1),
        (1, None, None),
    ]
    return train_toxicity_model(
        documents(spark, [*texts, None, ""]), table(spark, "labels", labels)
    )


def test_decodes_obfuscated_text_and_preserves_plain_text(spark, model):
    cases = OBFUSCATED_TEXTS | {
        "Good fool, 1000 $5 in 2024!": "good fool, 1000 $5 in 2024!",
        None: "",
    }
    restored = collect_records(
        deobfuscate_texts(documents(spark, cases), model.spelling)
    )
    assert {row["text"]: row["restored_text"] for row in restored} == cases


@settings(deadline=None, database=None)
@given(st.lists(st.text("ai1o0$!. -*é\n\u200bİ", max_size=25), min_size=1, max_size=5))
def test_batch_decoding_matches_individual_decoding(model, texts):
    expected = [model.spelling.restore(Chunk.of([text])).texts()[0] for text in texts]
    assert model.spelling.restore(Chunk.of(texts)).texts() == expected


def test_detects_obfuscated_insults_even_at_end_of_long_text(spark, model):
    toxic = [f"{prose(999)} {obfuscated}" for obfuscated in OBFUSCATED_TEXTS]
    toxic.append(f"{prose(998, 60_000)} {'1d10t ' * 100}")
    clean = [None, "", prose(997), prose(997), "a1" * 50_000, "z" * 500_000]
    clean.append(f"fool {prose(996, 9000)}")
    rows = collect_records(
        score_toxicity(documents(spark, toxic + clean), model).orderBy("doc_id")
    )
    assert [row["score"] >= 0.5 for row in rows] == [True] * len(toxic) + [False] * len(
        clean
    )
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_drop_toxic_preserves_other_rows_and_columns(spark, model):
    docs_df = table(spark, "documents", [(None, "good"), (1, "l0ser")]).selectExpr(
        "*", "7 AS score"
    )
    (clean_row,) = collect_records(drop_toxic(docs_df, model))
    assert (clean_row["text"], clean_row["score"]) == (
        "good",
        7,
    ) and preserves_conflicting_columns([clean_row])


def test_model_trained_without_labels_drops_no_rows(spark):
    docs_df = documents(spark, ["idiot"])
    assert (
        drop_toxic(
            docs_df, train_toxicity_model(docs_df, table(spark, "labels", []))
        ).count()
        == 1
    )


def test_predicts_held_out_sample_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_records(sample_dir, "labels")
    }
    rows = collect_records(
        queries.document_toxicity(spark, sample_dir).filter("held_out")
    )
    outcomes = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["doc_id"] in labels
    ]
    assert outcomes.count((1, 1)) > outcomes.count((1, 0))
    assert outcomes.count((0, 0)) > 30 * outcomes.count((0, 1))
