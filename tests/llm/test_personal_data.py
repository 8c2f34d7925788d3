"""Test that rule-based PII spans match reference regexes and the model detects what they miss."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from ledgerwatch.llm import queries
from ledgerwatch.llm.personal_data import (
    default_detector,
    find_personal_data,
    fit_detector,
    redact,
)
from ledgerwatch.llm.personal_data_examples import (
    LABELLED_SCHEMA,
    generate_synthetic_examples,
)
from tests.llm.support import TEXTS_SCHEMA, table
from tests.support import assert_rows, to_rows, sample_dir

# All addresses, numbers and passwords in this module are synthetic.


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    terms = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        13 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(term, 10)) for term in terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return default_detector(spark)


def test_rule_based_spans_match_reference_regexes(spark, detector):
    rng = random.Random(0)
    parts = [*"..@@ -+_()0😀é\n", "a", "b.c", "255", "256", "1.2.", "0007"]
    parts += ["4111111111111111", "+49 30 "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4", "1.2.3.4 " * 70]
    rows = find_personal_data(
        table(spark, TEXTS_SCHEMA, enumerate(texts)), detector
    ).collect()
    for row in rows:
        rule_spans = [span[:3] for span in row.spans if span.kind in REFERENCE_RULES]
        assert sorted(rule_spans) == sorted(reference_spans(row.text))
    assert {span.kind for row in rows for span in row.spans} >= REFERENCE_RULES.keys()


def test_model_is_accurate_and_calibrated_on_held_out_examples(spark, detector):
    held_out_df = generate_synthetic_examples(spark, 1500, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = find_personal_data(held_out_df, detector).collect()
    spans = [(bool(row.truth), span) for row in rows for span in row.spans]
    predictions = [
        (is_correct, span.probability)
        for is_correct, span in spans
        if span.kind not in REFERENCE_RULES
    ]
    precision, mean_probability = (
        sum(column) / len(predictions) for column in zip(*predictions)
    )
    covered = [
        any(
            span.start <= true_span.start and span.end >= true_span.end
            for span in row.spans
        )
        for row in rows
        for true_span in row.truth
    ]
    assert precision > 0.95 and abs(precision - mean_probability) < 0.03
    assert sum(covered) / len(covered) > 0.93


def test_redaction_depends_on_context(spark, detector):
    clean_texts = [
        "Your order 030 1234567 left on 12.03.2021 at 10:30:00.",
        "Between 1990-2005 it grew to 1 200 000 people, see version 10.2.33.",
        "commit: 3e5cb3f9186ce4f749644b4847d287be561795be",
        "The key: understanding comes first.",
    ]
    redactions = {
        "Please call 030 1234567 today.": "Please call [TELEPHONE] today.",
        "She was born on 12.03.1981.": "She was born on [BIRTHDATE].",
        "😀 jo [at] example [dot] org 😀": "😀 [MAILBOX] 😀",
        "zoé.b@example.org\ufeff or 10.0.0.1": "[MAILBOX]\ufeff or [IP]",
        'token = "3e5cb3f9186ce4f749644b4847d287be561795be"': 'token = "[SECRET]"',
        "4111 1111 1111 1111 12/29": "[ACCOUNT] 12/29",
        "+1 (202) 555-0143, a@example.org, 4111111111111111": "[PHONE], [EMAIL], [CARD]",
    }
    docs = table(spark, TEXTS_SCHEMA, enumerate([*clean_texts, *redactions]))
    assert_rows(redact(docs, detector), enumerate([*clean_texts, *redactions.values()]))


def test_handles_edge_case_rows(spark, detector):
    long_text = "a" * 300_000 + "@ " + "1" * 300_000 + " é"
    cases = [(None, None), ("", ""), ("a@b.cd", "[EMAIL]"), ("a@b.cd", "[EMAIL]")]
    cases.append((long_text + " x 1.1.1.1" * 5000, long_text + " x [IP]" * 5000))
    schema = f"{TEXTS_SCHEMA}, content int, span int, spans int"
    docs = table(spark, schema, [(None, text, 1, 2, None) for text, _ in cases])
    assert_rows(redact(docs, detector), [(None, text, 1, 2, None) for _, text in cases])
    counts = find_personal_data(docs, detector).selectExpr("size(spans)")
    assert_rows(counts, [(0,), (0,), (1,), (1,), (5000,)])
    assert_rows(redact(table(spark, TEXTS_SCHEMA), detector), [])


def test_redacts_only_rule_based_spans_without_training_examples(spark):
    docs = table(spark, TEXTS_SCHEMA, [(1, "call (202) 555-0143 or a@b.cd")])
    detector = fit_detector(table(spark, LABELLED_SCHEMA))
    assert_rows(redact(docs, detector), [(1, "call (202) 555-0143 or [EMAIL]")])


def test_sample_corpus_report_matches_reference(spark):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = reference_spans(text)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()

    docs = queries.read_table(spark, sample_dir("sf0.01"), "documents").select(
        "doc_id", "text"
    )
    report = queries.personal_data_spans(spark, sample_dir("sf0.01")).drop("spans")
    assert_rows(report, [build_expected_row(*row) for row in to_rows(docs)])
