"""Tests for weakly supervised PII detection. All names, numbers and addresses are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from cartflow.llm import pii
from cartflow.llm.pii_labelers import BASE_KINDS, find_candidates
from cartflow.llm.queries import personal_data
from tests.llm.texts import (
    make_documents_df,
    generate_text,
    load_sample_texts,
    span_text,
    add_conflicting_columns,
)
from tests.support import collect_records, sample_dir, values


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    luhn_terms = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    ]
    return (
        12 <= len(luhn_terms) <= 19
        and sum(value - 9 * (value > 9) for value in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def brute_force_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_brute_force_on_random_text():
    parts = [
        "a",
        "_",
        "@",
        "@b.c",
        ".",
        ".1",
        ".255",
        ".256",
        ".00007",
        "0000",
        "4242",
        "+1",
        " ",
        "-",
        "(",
        "😀",
        "٣",
    ]
    seen_kinds = set()
    for seed in range(5000):
        text = "".join(random.Random(seed).choices(parts, k=40))
        expected = brute_force_pii_spans(text)
        assert sorted(
            span[:3] for span in find_candidates(text) if span.kind in BASE_KINDS
        ) == sorted(expected)
        seen_kinds |= {kind for kind, _, _ in expected}
    assert seen_kinds == set(BASE_KINDS)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "+1(", "a@", "a at ", "Aa", "2000 "]
)
def test_repetitive_input_avoids_catastrophic_backtracking(unit):
    spans = list(find_candidates(unit * 100_000 + " dot @"))
    assert all(
        labeler(span) in (-1, 0, 1) for span in spans for labeler in pii.LABELERS
    )


def test_detects_sample_base_spans_without_false_positives(spark):
    expected = {
        doc_id: span_text(brute_force_pii_spans(text))
        for doc_id, text in load_sample_texts(spark).items()
    }
    detections = collect_records(personal_data(spark, sample_dir("sf0.01")))
    assert {row["doc_id"]: row["spans"] for row in detections} == expected
    for row in detections:
        assert row["base_sha256"] == sha256(row["spans"].encode()).hexdigest()
        assert all(row[f"n_{kind}"] == row["spans"].count(kind) for kind in BASE_KINDS)


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (100_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((100_000, 4)) < accuracies, 1, -1)
        * (rng.random((100_000, 4)) < 0.7)
    )
    estimate = pii.estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimate == pytest.approx(accuracies, abs=0.02)


def generate_sentence(seed):
    """Return a synthetic sentence and a list holding its PII ``(kind, value)`` pair, empty if there is none."""
    rng = random.Random(seed)
    phone = f"{rng.randint(200, 999)}-555-{rng.randint(1000, 9999)}"
    prefix, kind, value = rng.choice(
        [
            ("please call", "local_phone", phone),
            (
                "ssn",
                "national_id",
                f"{rng.randint(100, 600)}-{rng.randint(10, 99)}-{rng.randint(1000, 9999)}",
            ),
            (
                "Dear",
                "person",
                f"{rng.choice(['Anna', 'Luis', 'Zorbo'])} {rng.choice(['Smith', 'Weber', 'Quux'])}",
            ),
            ("she lives at", "address", f"{rng.randint(1, 999)} Maple Street"),
            ("write to", "spelled_email", f"user{seed} at example dot org"),
            ("write to", "email", f"user{seed}@example.org"),
            ("order", None, str(rng.randint(10**7, 10**9))),
            (
                "on",
                None,
                f"20{rng.randint(10, 30)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}",
            ),
            (
                "under the",
                None,
                rng.choice(["General Public License", "Quantum Widget"]),
            ),
        ]
    )
    return f"{generate_text(9, seed)} {prefix} {value} {generate_text(9, -seed - 7)}", [
        (kind, value)
    ] * bool(kind)


def test_classifier_detects_additional_pii_kinds_in_held_out_text(spark):
    model = pii.fit_span_model(
        pii.label_candidates(
            make_documents_df(spark, [(n, generate_sentence(n)[0]) for n in range(600)])
        )
    )
    holdout = {doc_id: generate_sentence(doc_id) for doc_id in range(600, 900)}
    detections = pii.detect_pii(
        make_documents_df(spark, [(n, text) for n, (text, _) in holdout.items()]),
        model=model,
    )
    is_correct = [
        [
            (span["kind"], holdout[doc_id][0][span["start"] : span["end"]])
            for span in spans
        ]
        == holdout[doc_id][1]
        for doc_id, spans in values(detections)
    ]
    assert len(is_correct) == 300 and np.mean(is_correct) >= 0.98


def test_returns_one_row_per_edge_case_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "😀 a@b.c"),
        (3, "version 1.2.3.4"),
        (3, "version 1.2.3.4"),
    ]
    rows += [(4, "x " * 500_000 + "+1 555 010 9999")]
    detections = pii.detect_pii(
        add_conflicting_columns(
            make_documents_df(spark, rows), "candidates", "spans", "votes"
        )
    )
    assert [
        (doc_id, span_text(span.values() for span in spans))
        for doc_id, spans in values(detections)
    ] == [
        *((1, ""), (2, ""), (None, "email:2:7"), (3, "ip:8:15"), (3, "ip:8:15")),
        (4, "phone:1000000:1000015"),
    ]
