"""Test language identification against a reference implementation and on held-out texts."""

from collections import Counter
from itertools import groupby
from statistics import fmean

from tests.compare import assert_same_rows, collect_records, read_table_records
from tests.llm.corpus import documents, preserves_conflicting_columns, prose, table
from tramlake.llm import queries
from tramlake.llm.language import identify_languages, fit_language_profiles

EXAMPLES = {
    "de": "Über den Fluss führt eine schöne alte Brücke, und die Stadt schläft noch.",
    "en": "The quick brown fox jumps over the lazy dog, and then the dog sleeps.",
    "ru": "Быстрая лиса прыгает через ленивую собаку.",
    "zh": "今天天气很好 我们去公园",
    "zz": "今天天气很好 我们去公园",
}
SIZE, TEXT_SIZE = 60, 25


def build_ngram_profile(text, size):
    words = (
        f" {''.join(chars).lower()} "
        for is_alpha, chars in groupby(text, str.isalpha)
        if is_alpha
    )
    ngram_counts = Counter(
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del ngram_counts[" "]
    ranked = sorted(ngram_counts, key=lambda ngram: (-ngram_counts[ngram], ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def reference_prediction(text):
    text_profile = build_ngram_profile(text or "", TEXT_SIZE)
    if not text_profile:
        return "und", 0.0
    distances = []
    for language, example in EXAMPLES.items():
        lang_profile = build_ngram_profile(example, SIZE)
        out_of_place = [
            abs(lang_profile[g] - rank) if g in lang_profile else SIZE
            for g, rank in text_profile.items()
        ]
        distances.append((sum(out_of_place), language))
    distance, language = min(distances)
    return language, 1 - distance / (SIZE * len(text_profile))


def test_predictions_match_reference_out_of_place_distances(spark):
    rows = [(None, text, lang) for lang, text in EXAMPLES.items()]
    rows += [(1, None, "xx"), (2, "ab", None)]
    profiles = fit_language_profiles(table(spark, "documents", rows), SIZE)
    texts = [
        None,
        "",
        "12 + 3 😀",
        "a",
        "ξ",
        "THE DOG",
        "THE DOG",
        "die Brücke",
        "лиса",
        "天气",
    ]
    texts.append(prose(1))
    texts.append("the dog " * 10_000 + "schöne Brücke " * 40_000)
    predictions = collect_records(
        identify_languages(documents(spark, texts), profiles, TEXT_SIZE)
    )
    assert_same_rows(
        [(row["doc_id"], row["lang_pred"], row["score"]) for row in predictions],
        [(doc_id, *reference_prediction(text)) for doc_id, text in enumerate(texts)],
    )
    assert preserves_conflicting_columns(predictions)


def test_language_is_undetermined_without_training_data(spark):
    predictions_df = identify_languages(
        documents(spark, ["words"]), fit_language_profiles(documents(spark, []))
    )
    assert_same_rows(predictions_df.select("lang_pred", "score"), [("und", 0.0)])


def test_predicts_language_of_held_out_sample_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_records(sample_dir, "documents")
    }
    rows = collect_records(queries.document_languages(spark, sample_dir))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert (
        len(rows) == len(labels) and len(is_correct) > 200 and fmean(is_correct) >= 0.99
    )
