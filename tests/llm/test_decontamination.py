"""Test detection of verbatim and re-parameterised benchmark items. All questions are synthetic."""

import re

import pytest

from tests.compare import assert_same_rows, collect_records, read_table_records
from tests.llm.corpus import documents, preserves_conflicting_columns, prose, table
from tramlake.llm import frames, queries
from tramlake.llm.decontamination import drop_contaminated, flag_contamination

QUESTION = (
    "{} walks {} {} to the market and then meets {} near the old bridge. If {} gives {} a lift for "
    "the last {} {} of the way, how far did they travel together?"
).format
ITEM = QUESTION("Alice", "12", "miles", "Bob", "Alice", "Bob", "3.5", "miles")
SHORT_ITEM = "which planet has the tallest volcano"
BENCHMARK = [(1, ITEM), (1, ITEM), (2, SHORT_ITEM), (3, None), (4, "yes")]
CASES = {
    f"{prose(1)} {ITEM} {prose(2)}": (1, False),
    ITEM.upper().replace(" ", " |\n"): (1, False),
    ITEM.lower(): (1, False),
    " ".join(ITEM.split()[5:18]): (1, False),
    f"{prose(3, 150_000)} {ITEM}": (1, False),
    QUESTION("Zoë", "1,200", "km", "Omar", "Zoë", "Omar", "seven", "km"): (1, True),
    "Quiz: Which planet has the tallest volcano?": (2, False),
    QUESTION("Zoë", "9", "km", "Omar", "Ines", "Zoë", "4", "pounds"): (None, False),
    QUESTION("Zoë", "9", "km", "Zoë", "Zoë", "Zoë", "4", "km"): (None, False),
    " ".join(ITEM.split()[5:17]): (None, False),
    "yes 1 2 3 4 5 6 7 8 9 10 11 12 13 14": (None, False),
    "": (None, False),
    None: (None, False),
}


@pytest.mark.parametrize("sieve_words", [1, frames.MOST_SIEVE_WORDS])
def test_flags_only_verbatim_or_consistently_reparameterised_items(
    spark, monkeypatch, sieve_words
):
    monkeypatch.setattr(frames, "MOST_SIEVE_WORDS", sieve_words)
    flags_df = flag_contamination(
        documents(spark, CASES), table(spark, "benchmark", BENCHMARK)
    )
    assert_same_rows(
        flags_df.select(
            "doc_id", "contaminated", "items", "item_id", "reparameterised"
        ),
        [
            (doc_id, bool(item_id), int(bool(item_id)), item_id, reparameterised)
            for doc_id, (item_id, reparameterised) in enumerate(CASES.values())
        ],
    )


def test_parameter_heavy_items_match_variants_but_not_arbitrary_number_lists(spark):
    def format_numbers(start, count=20):
        return ", ".join(map(str, range(start, start + count)))

    race_question = "{} ran {} {} in {} minutes and {} ran {} {} in {} minutes. Who was faster?".format
    items = [
        race_question("Tom", 5, "km", 30, "Anna", 8, "km", 50),
        f"find the mean of {format_numbers(1)}",
        f"{format_numbers(1)} have which sum?",
        "Tom: 5 km, 30 minutes; Anna: 8 km, 50 minutes",
        format_numbers(1, 6),
    ]
    expected_token_counts = {
        race_question("Omar", 7, "miles", 45, "Lena", 9, "miles", 70): 18,
        race_question("Omar", 7, "miles", 45, "Omar", 9, "yards", 70): 0,
        f"{prose(1)} find the mean of {format_numbers(40)} {prose(2)}": 24,
        f"{prose(3)} {format_numbers(40, 30)} have which sum? {prose(4)}": 23,
        f"{prose(5)} Quiz 3. Omar: 7 miles, 2 hours; Lena: 9 miles, 3 hours. Next": 10,
        f"{prose(6)} {format_numbers(1, 6)}": 6,
        f"{prose(7)} {format_numbers(40, 500)} {prose(8)}": 0,
        format_numbers(40): 0,
    }
    benchmark_df = table(spark, "benchmark", enumerate(items))
    flags_df = flag_contamination(documents(spark, expected_token_counts), benchmark_df)
    actual = [
        row["matched_tokens"] for row in collect_records(flags_df.orderBy("doc_id"))
    ]
    assert actual == list(expected_token_counts.values())


def test_drop_contaminated_preserves_clean_rows_and_handles_null_ids(spark):
    docs_df = table(spark, "documents", [(None, ITEM), *[(1, ITEM), (2, "clean")] * 2])
    clean_rows = collect_records(
        drop_contaminated(docs_df, table(spark, "benchmark", [(None, ITEM)]))
    )
    assert [row["doc_id"] for row in clean_rows] == [
        2,
        2,
    ] and preserves_conflicting_columns(clean_rows)
    assert drop_contaminated(docs_df, table(spark, "benchmark", [])).count() == 5


def test_sample_flags_match_reference_ngram_overlap(spark, sample_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    item_ngrams = set().union(
        *(
            extract_ngrams(row["text"])
            for row in read_table_records(sample_dir, "benchmark")
        )
    )
    rows = read_table_records(sample_dir, "documents")
    expected = [
        (row["doc_id"], bool(item_ngrams & extract_ngrams(row["text"]))) for row in rows
    ]
    flags_df = queries.benchmark_leaks(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert any(contaminated for _, contaminated in expected)
    assert_same_rows(flags_df, expected)
