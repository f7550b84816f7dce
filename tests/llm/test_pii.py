"""Tests for weakly supervised PII detection. All names, numbers and addresses are synthetic."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import values
from tests.llm import brute_force
from tests.llm.samples import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    get_preserved_columns,
    make_docs_df,
    sort_rows,
    prose,
    add_colliding_columns,
)
from tidebook.llm.pii import (
    estimate_reliabilities,
    find_personal_data,
    redact_personal_data,
    train_pii_model,
)
from tidebook.llm.pii_labelers import PII_KINDS

FRAGMENTS = [
    *"aZ@.+-_ ()é01",
    "255",
    "256",
    "x.org",
    "1.2",
    "4111 1111 1111 1111",
    "+1 (555) 010-",
    "0000000",
]
# Templates where `{}` is PII, followed by hard negatives where it is not. Each # is replaced with a random digit.
PII_TEMPLATES = [
    ("call me on {} tonight", "(55#) 555-01##"),
    ("their SSN is {} now", "12#-4#-678#"),
    ("they were born on {} there", "1#/0#/198#"),
    ("ask Dr. {} about it", "Vexmor"),
    ("and {} said so", "Maria Garcia"),
    ("who lives at {} today", "1# Maple Street"),
    ("write to {} please", "someone# [at] example [dot] org"),
    ("pay into account {} soon", "GB82 WEST 1234 5698 7654 32"),
    ("a request from {} failed", "2001:db8::8a2e:370:733#"),
]
NON_PII_TEMPLATES = [
    ("see invoice {} below", "20## 555 01##"),
    ("it was published on {} there", "1#/0#/202#"),
    ("the part {} is sold out", "90#-4#-678#"),
    ("we flew to {} again", "New Haven Airport"),
    ("about {} were sold", "1# Blue Widgets"),
    ("the code {} expired", "QQ1# ABCD 1234 5678"),
    ("after {} it stopped", "01:2#:3#:4#"),
]


def make_redaction_cases(seed: int) -> list[tuple[str, str]]:
    """Return (input text, expected redacted text) pairs."""
    rng, cases = random.Random(seed), []
    for index, (template, pattern) in enumerate(
        (PII_TEMPLATES + NON_PII_TEMPLATES) * 15
    ):
        value = "".join(
            str(rng.randint(1, 9)) if char == "#" else char for char in pattern
        )
        text = f"{prose((seed, index), 8)} {template} {prose((index, seed), 8)}"
        cases.append(
            (
                text.format(value),
                text.format(
                    "[PERSONAL]" if (template, pattern) in PII_TEMPLATES else value
                ),
            )
        )
    return cases


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_search_matches_reference_regexes(text):
    actual = [
        (kind.name, *span)
        for kind in PII_KINDS
        if kind.base
        for span in kind.find(text)
    ]
    assert sorted(actual, key=lambda span: span[1]) == brute_force.spans(
        text, brute_force.PII_PATTERNS
    )


def test_base_spans_are_reported_regardless_of_labeler_votes(spark):
    rng = random.Random(8)
    texts = ["order " + "".join(rng.choices(FRAGMENTS, k=150)) for _ in range(300)] + [
        "version 10.0.0.1%"
    ]
    actual = values(find_personal_data(make_docs_df(spark, texts)))
    base_spans = [
        [span[:3] for span in spans if span.kind in brute_force.PII_PATTERNS]
        for _, spans in actual
    ]
    assert base_spans == [
        brute_force.spans(text, brute_force.PII_PATTERNS) for text in texts
    ]
    assert {span[0] for spans in base_spans for span in spans} == set(
        brute_force.PII_PATTERNS
    )


def test_expectation_maximisation_distinguishes_reliable_from_random_labelers():
    rng = np.random.default_rng(9)
    accuracies = np.array([0.95, 0.85, 0.7, 0.5, 0.5])
    labels = rng.random(20_000) < 0.3
    is_correct = rng.random((len(labels), 5)) < accuracies
    votes = np.where(is_correct == labels[:, None], 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True), prior=0.5
    )
    estimated = model.rates[:, 0, 0] / (model.rates[:, 0, 0] + model.rates[:, 0, 2])
    assert (
        np.allclose(estimated, accuracies, atol=0.06)
        and abs(model.prevalence - 0.3) < 0.06
    )
    assert (
        np.mean((model.posterior(votes) > 0.5) == labels)
        > np.mean((votes.sum(axis=1) > 0) == labels) + 0.05
    )


def test_model_trained_without_labels_redacts_unseen_texts(spark):
    model = train_pii_model(
        make_docs_df(spark, [text for text, _ in make_redaction_cases(1)])
    )
    texts, expected = zip(*make_redaction_cases(2))
    redacted = [
        text
        for _, text in values(
            redact_personal_data(make_docs_df(spark, texts), model), "doc_id", "text"
        )
    ]
    assert redacted == list(expected)


def test_detects_and_redacts_pii_at_end_of_edge_case_rows(spark):
    pathological_rows = [
        (8, "1" * 100_000, None),
        (9, "1." * 3 + "9" * 100_000, None),
        (10, "@a" * 50_000, None),
    ]
    rows = [
        (doc_id, text and f"{text} x@example.org", source)
        for doc_id, text, source in EDGE_CASE_ROWS + pathological_rows
    ]
    docs = add_colliding_columns(documents(spark, rows))
    actual = (
        find_personal_data(docs).select("doc_id", "spans.kind", "spans.end").collect()
    )
    assert sort_rows(actual) == sort_rows(
        (row[0], ["email"], [len(row[1])]) if row[1] else (row[0], [], [])
        for row in rows
    )
    redacted_df = redact_personal_data(docs, train_pii_model(docs.limit(0)))
    assert redacted_df.columns == docs.columns and get_preserved_columns(
        redacted_df
    ) == set(COLLIDING_COLUMNS)
    expected = [
        text and text.replace("x@example.org", "[PERSONAL]") for _, text, _ in rows
    ]
    assert [row.text for row in redacted_df.collect()] == expected
