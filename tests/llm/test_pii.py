"""All names, addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm import pii, pii_labelers, queries
from tests.compare import assert_same_rows
from tests.llm.corpora import create_df, make_edge_case_documents, prose, stored

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.-_+ (é",
    "a",
    "a@b.c",
    "0",
    "255",
    "256",
    "1.2.3",
    "4111111111111111",
    "+1555010",
]

PII_EXAMPLES = {
    "Write to {} today.": ("email", "ann [at] mail [dot] example"),
    "Call {} now.": ("phone", "(202) 555-0143"),
    "My card is {}.": ("card", "3782 822463 10005"),
    "SSN: {}": ("ssn", "123-45-6789"),
    "We met {} there.": ("name", "Jane Doe"),
    "Dear {}, welcome.": ("name", "Maria Quillfeather"),
    "The host {} is down.": ("ip", "2001:db8::8a2e:370"),
    "Use password={} here.": ("secret", "n0tAr3alOne"),
}
NON_PII_EXAMPLES = [
    "Released under the Apache License, Version 2.0.",
    "See you on 2023-05-17 at 12:30:45 in Central Park.",
    "Order 1234567890123 costs 12 500 euros.",
    "Set password=changeme first.",
]


def expected_spans(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert list(pii_labelers.find_base_spans(text)) == list(expected_spans(text))


@pytest.mark.parametrize("unit", ["a", "1", "1.", "1 ", "+1 ", "a@", "a[at]", "f:"])
def test_repetitive_input_does_not_cause_excessive_backtracking(unit):
    assert not [
        span for span in pii_labelers.candidates(unit * 100_000) if span.kind == "card"
    ]


def test_label_model_recovers_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    reliability = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random((40_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((40_000, 4)) < reliability, true_labels, -true_labels)
    votes, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    model = pii.fit_label_model(np.zeros(len(votes), int), votes, counts)
    assert model.reliability[0] == pytest.approx(reliability, abs=0.02)
    assert model.prevalence[0] == pytest.approx(0.3, abs=0.02)


def test_classifier_adds_spans_without_flagging_non_pii_text(spark, as_on_a_cluster):
    texts = [
        f"\U0001f600 {template.format(value)}"
        for template, (_, value) in PII_EXAMPLES.items()
    ]
    texts = dict(enumerate([*texts, "version 1.2.3.4", *NON_PII_EXAMPLES], 100))
    texts[200] = f"{prose(0, 120_000)} last@example.org"
    rows = make_edge_case_documents() + [
        (doc_id, text, "s") for doc_id, text in texts.items()
    ]
    result = pii.detect_pii(create_df(spark, rows)).collect()
    assert len(result) == len(rows)
    actual = [
        (s.kind, texts[row.doc_id][s.start : s.end], s.base)
        for row in result
        for s in row.spans
    ]
    expected = [(*span, False) for span in PII_EXAMPLES.values()]
    assert_same_rows(
        actual,
        [*expected, ("ip", "1.2.3.4", True), ("email", "last@example.org", True)],
    )


def collect_added_spans(spark, texts):
    result = pii.detect_pii(
        create_df(spark, [(n, text, "s") for n, text in enumerate(texts)])
    )
    spans = [
        (row.doc_id, span)
        for row in result.collect()
        for span in row.spans
        if not span.base
    ]
    return {(n, span.kind, texts[n][span.start : span.end]) for n, span in spans}


def test_card_with_invalid_checksum_requires_context_keyword(spark):
    rng = random.Random(0)
    texts = [
        f"{prose(n, 5)} 4{rng.randrange(10**15):015} {prose(-n, 5)}" for n in range(600)
    ]
    added_spans = collect_added_spans(
        spark, [*texts, "My credit card is 4111 1111 1111 1112."]
    )
    assert added_spans == {(600, "card", "4111 1111 1111 1112")}


def test_detects_unlisted_names_even_when_all_labelers_abstain(spark):
    given_names = "Kevin Jessica Tobias Ingrid Rohan Noor Dmitri Yuki Amara Lorenzo Freya Mateo".split()
    surnames = "Anderson Thompson Okafor Lindqvist Romano Haddad Novak Tanaka Brennan Kowal".split()
    assert not {word.lower() for word in given_names} & pii_labelers.GIVEN_NAMES
    assert not {word.lower() for word in surnames} & pii_labelers.SURNAMES
    cue_templates = [
        "Dear {}, it came.",
        "The patient {} is well.",
        "Then {} said no.",
        "Made by {}.",
    ]
    neutral_templates = [
        "Yesterday {} left early.",
        "It belongs to {} now.",
        "Neither {} nor I knew.",
    ]
    distractors = "Machine Learning,Golden Gate,Red Cross,Middle Ages,South Africa,Black Sea".split(
        ","
    )
    rng, texts, expected = random.Random(0), [], set()
    for name in (
        f"{rng.choice(given_names)} {rng.choice(surnames)}" for _ in range(40)
    ):
        for template in (rng.choice(cue_templates), *rng.sample(neutral_templates, 2)):
            expected.add((len(texts), "name", name))
            texts.append(template.format(name))
    templates = [*neutral_templates, "We read about {} all day.", "{} is a heading."]
    texts += [
        template.format(phrase) for phrase in distractors for template in templates
    ] + ["Of Of " * 500]
    actual = collect_added_spans(spark, texts)
    assert len(actual & expected) >= 0.9 * len(expected) and len(
        actual & expected
    ) >= 0.9 * len(actual)


def test_query_matches_reference_on_sample_tables(spark, typical):
    expected = []
    for doc_id, text in stored(typical, "documents", "doc_id", "text"):
        spans = list(expected_spans(text))
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    actual = queries.personal_data_spans(spark, typical).collect()
    assert_same_rows([row[:-2] for row in actual], expected)
    assert all(row.n_spans == row.spans.count(":") // 2 for row in actual)
