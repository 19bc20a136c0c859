"""Tests for PII detection: `certain` spans against reference regexes, plus weak supervision.

All people, numbers and addresses here are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pytest

from daybook.llm.pii import estimate_reliabilities, find_personal_data, soft_labels
from daybook.llm.queries import personal_data_findings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    format_spans,
)
from tests.support import sort_rows, collect_sorted_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    digit_sums = (
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(value)))
    )
    return sum(digit_sums) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda v: all(int(octet) <= 255 for octet in v.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 14 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 10 <= len(extract_digits(v)) <= 15),
}


def expected_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_certain_spans_match_reference_on_random_and_edge_case_texts(spark):
    parts = "a|b.c|@|_|.| |-|+1|(|0|25|256|1.2|4111|4111 1111 1111 1111|555-0100|🙂|\n|٣".split(
        "|"
    )
    rng = random.Random(0)
    rows = [
        (n // 2, "".join(rng.choices(parts, k=rng.randrange(80)))) for n in range(1500)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (None, "a@b.c_d@e.f 1.2.3.4.5.6.7.8 0255.0.0.01 999.1.2.3.4"),
    ]
    expected = sort_rows((doc_id, expected_spans(text)) for doc_id, text in rows)
    assert {kind for _, spans in expected for kind, *_ in spans} == set(
        REFERENCE_DETECTORS
    )
    findings = find_personal_data(documents(spark, rows)).collect()
    certain_spans = [
        (n, [(s.kind, s.start, s.end) for s in spans if s.certain])
        for n, spans in findings
    ]
    assert sort_rows(certain_spans) == expected


def test_long_character_runs_are_scanned_in_linear_time(spark):
    text = f"{'a' * 500_000} {'7' * 500_000} 1.2 {'Aa' * 200_000} x@y.example"
    [(_, spans)] = find_personal_data(documents(spark, [(1, text)])).collect()
    assert [(span.kind, span.end) for span in spans] == [("email", len(text))]


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.97, 0.8, 0.6, 0.6, 0.6])
    true_labels = rng.choice([-1, 1], size=(20_000, 1))
    is_correct = rng.random((20_000, 5)) < reliabilities
    has_vote = rng.random((20_000, 5)) < 0.7
    votes = np.where(is_correct, true_labels, -true_labels) * has_vote
    estimated = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(reliabilities, abs=0.03)
    weighted_vote = soft_labels(votes, estimated) > 0.5
    majority_vote = votes.sum(axis=1) > 0
    assert (
        np.mean(weighted_vote == (true_labels[:, 0] > 0))
        > np.mean(majority_vote == (true_labels[:, 0] > 0)) + 0.05
    )


def test_context_and_gazetteers_resolve_ambiguous_matches(spark):
    cases = {
        "please call (212) 555-0142 soon": "local_phone",
        "see invoice 2120 555 0142 soon": None,
        "written by Maria Quillfeather today": "name",
        "Dear Zorba Quillfeather, thanks": "name",
        "the Annual Report says": None,
        "was born on 1980-02-03 there": "birth_date",
        "the release of 1980-02-03 there": None,
        "with ssn 123-45-6789 too": "national_id",
        "who lives at 12 Maple Street now": "address",
        "write to jo [at] example [dot] org": "spelled_email",
        "my card is 4111 1111 1111 1112 sadly": "card_like",
        "tracking 98765432109876543 left": None,
    }
    rows = [
        (n, f"{generate_text(n, 9)} {text} {generate_text(-n, 9)}")
        for n, text in enumerate([*cases] * 8)
    ]
    findings = sorted(find_personal_data(documents(spark, rows)).collect())
    kinds = [[span.kind for span in spans] for _, spans in findings]
    assert kinds == [[kind] if kind else [] for kind in cases.values()] * 8


def test_handles_empty_input_and_documents_without_candidates(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()
    findings = collect_sorted_rows(
        find_personal_data(documents(spark, EDGE_CASE_ROWS)), "spans"
    )
    assert findings == [([],)] * len(EDGE_CASE_ROWS)


def test_sample_findings_include_certain_spans_and_leave_clean_documents_unflagged(
    spark, sample_data
):
    data_dir = sample_data / "sf0.01"
    findings_by_id = {
        row[0]: row[1:]
        for row in personal_data_findings(spark, str(data_dir)).collect()
    }
    for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text"):
        spans, (*counts, digest, reported_spans) = expected_spans(
            text
        ), findings_by_id.pop(doc_id)
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        assert digest == hashlib.sha256(format_spans(spans).encode()).hexdigest()
        assert {format_spans([span]) for span in spans} <= set(
            reported_spans.split(",")
        )
        assert re.search("[0-9@]", text) or not reported_spans
    assert not findings_by_id
