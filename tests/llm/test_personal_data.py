"""Test rule-based PII spans against reference regexes, and classifier spans against examples.

All names, addresses, numbers and keys in this file are synthetic test data.
"""

import random
import re
from hashlib import sha256

import numpy as np

from tests.compare import assert_same_rows, collect_records, read_table_records
from tests.llm.corpus import documents, prose, table
from tramlake.llm import queries
from tramlake.llm.personal_data import estimate_reliabilities, detect_pii_spans


def digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    reversed_digits = digits(text)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_rule_based_spans_match_reference_on_pii_dense_texts(spark):
    rng = random.Random(1)
    parts = [
        *"..@@+- ()é😀\n_a07",
        "b.c",
        "255",
        "256",
        "0001",
        "1.2.3.4",
        "4111 1111 1111 1111",
    ]
    parts += ["x@y.org", "+49 30 123456", "4222222222222"]
    texts = [None, "", *("".join(rng.choices(parts, k=30)) for _ in range(300))]
    spans_df = detect_pii_spans(documents(spark, texts)).filter("certain")
    expected = [
        (n, *span) for n, text in enumerate(texts) for span in reference_spans(text)
    ]
    assert {kind for _, kind, _, _ in expected} == set(REFERENCE_DETECTORS)
    assert_same_rows(spans_df.select("doc_id", "kind", "start", "end"), expected)


def test_handles_long_runs_without_overflow_or_missed_spans_and_counts_duplicates_once(
    spark,
):
    text = f"{'a' * 300_000} {'1 ' * 100_000}, {'7' * 100_000} x@y{'.z' * 50_000} me@example.org"
    spans_df = detect_pii_spans(table(spark, "documents", [(None, text), (None, text)]))
    expected = [(None, "email", len(text) - 15), (None, "email", len(text))]
    assert_same_rows(spans_df.select("doc_id", "kind", "end"), expected)


def test_classifier_detects_pii_in_context_and_ignores_lookalikes(spark):
    pii_examples = {
        "Dear {},": ("name", "Maria Quental"),
        "ask Dr. {} first": ("name", "Okafor"),
        "call me on {} today": ("local_phone", "(415) 555-0132"),
        "my SSN is {}": ("ssn", "123-45-6789"),
        "pay to account {}.": ("iban", "DE89 3704 0044 0532 0130 00"),
        'api_key = "{}"': ("secret", "0123456789abcdef0123456789abcdef"),
        "she lives at {} now": ("address", "12 Maple Street"),
        "write to {}": ("masked_email", "jo [at] example [dot] org"),
    }
    non_pii_texts = [
        "under the Apache License",
        "the Quiet Valley is green",
        "see commit 0123456789abcdef0123456789abcd",
        "order 000-12-3456 left on 2024-01-15",
    ]
    texts = [
        template.format(value) for template, (_, value) in pii_examples.items()
    ] + non_pii_texts
    spans_df = detect_pii_spans(
        documents(spark, [f"{prose(1, 5)} {text}" for text in texts])
    )
    assert_same_rows(
        spans_df.filter("NOT certain").select("kind", "value"), pii_examples.values()
    )


def test_recovers_reliabilities_without_labels_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.97, 0.9, 0.7, 0.6, 0.6])
    labels = rng.choice([-1, 1], 20_000)
    votes = labels[:, None] * np.where(
        rng.random((len(labels), 5)) < true_reliabilities, 1, -1
    )
    votes *= rng.random(votes.shape) < 0.7
    reliabilities, probabilities = estimate_reliabilities(votes, np.ones(len(votes)))
    assert np.abs(reliabilities - true_reliabilities).max() < 0.03
    assert np.mean((probabilities > 0.5) == (labels > 0)) > np.mean(
        (votes.sum(1) > 0) == (labels > 0)
    )


def test_sample_report_hashes_rule_based_spans_and_lists_them_first(spark, sample_dir):
    rows = collect_records(queries.personal_data_report(spark, sample_dir))
    report = {row["doc_id"]: row for row in rows}
    for document in read_table_records(sample_dir, "documents"):
        row, spans = report.pop(document["doc_id"]), reference_spans(document["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row["base_sha256"] == sha256(serialized.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            serialized.count(kind) for kind in REFERENCE_DETECTORS
        ]
        assert row["spans"].startswith(serialized)
        secret_match = re.search(r'(?i)AKIA\w{16}|"\w{40}"', document["text"])
        assert ("secret" in row["spans"]) == bool(secret_match)
    assert not report
