"""Tests for the trigram-indexed secret scan against Python regexes. All credentials are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import trigrams
from daybook.llm.queries import secret_findings
from daybook.llm.secret_scan import (
    FORMAT_RULES,
    RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from daybook.llm.trigrams import MATCH_ALL, AllOf, AnyOf, trigram_query
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_sample_rows, format_spans
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows

REFERENCE_DETECTORS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}


def expected_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(findings_df):
    return sort_rows(
        (row.doc_id, [(s.kind, s.start, s.end) for s in row.spans])
        for row in findings_df.collect()
    )


def matches_query(query, text):
    if isinstance(query, str):
        return query in text
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


def test_trigram_query_handles_literals_alternation_and_unindexable_patterns():
    assert trigram_query("AKIA[A-Z0-9]+") == AllOf(frozenset({"aki", "kia"}))
    assert trigram_query("a[bc]d.*") == AnyOf(frozenset({"abd", "acd"}))
    assert trigram_query("(abc)+x?") == "abc"
    unindexable = [
        "[0-9a-f]+",
        "(abc)*",
        "abc|d",
        "[^a]bc",
        r"\p{L}abc",
        "[a-z&&[^b]]abc",
        "äbc",
    ]
    assert {trigram_query(pattern) for pattern in unindexable} == {MATCH_ALL}


@pytest.mark.parametrize(
    "pattern", [RULES[0].pattern, "ab(c|de){1,3}f?(gh|ijk.)+", "(?i)x[yz]{2}_?w"]
)
@settings(deadline=None, database=None, max_examples=50)
@given(data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(pattern, alphabet=st.characters(codec="ascii")))
    assert trigram_query(pattern) != MATCH_ALL
    assert matches_query(trigram_query(pattern), text.lower())


def test_candidates_returns_documents_matching_query(spark):
    texts = {1: "my TOKEN", 63: "tok oke ken", 64: "toke", -3: "a secret", 700: None}
    index = trigrams.trigram_index(documents(spark, texts.items()))
    bitmaps = trigrams.candidates(
        index, {"found": trigram_query("token|secret")}
    ).collect()
    doc_ids = {
        64 * block + bit
        for block, bitmap in bitmaps
        for bit in range(64)
        if bitmap >> bit & 1
    }
    assert doc_ids == {1, 63, -3}


def test_findings_match_full_scan_on_random_and_edge_case_texts(spark, no_broadcast):
    parts = 'token|PassWord|api_key|ſecret|=|: |"| |\n|AKIA|ABCDEFG1|0123abcd|f|🙂|/x.'.split(
        "|"
    )
    rng = random.Random(0)
    rows = [
        (n // 2, "".join(rng.choices(parts, k=rng.randrange(60)))) for n in range(600)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (None, "token=token: abcdefghijklmnop"),
        (7000, "é 0123456789abcdef" * 20_000),
    ]
    docs_df = documents(spark, rows)
    expected = sort_rows((doc_id, expected_spans(text)) for doc_id, text in rows)
    assert {kind for _, spans in expected for kind, *_ in spans} == set(
        REFERENCE_DETECTORS
    )
    assert collect_spans(find_secrets(docs_df)) == expected
    assert (
        collect_spans(find_secrets(docs_df, index=trigrams.trigram_index(docs_df)))
        == expected
    )


def test_detects_all_known_secret_formats(spark):
    pem_boundary = "-----{} RSA PRIVATE KEY-----"
    texts = {
        "private_key": f"{pem_boundary.format('BEGIN')}\nXYZ\n{pem_boundary.format('END')}",
        "github_token": "ghp_" + "X" * 36,
        "slack_token": "xoxb-" + "X" * 10,
        "stripe_key": "sk_live_" + "X" * 16,
        "google_key": "AIza" + "X" * 35,
        "web_token": ".".join(["eyJ" + "X" * 8] * 3),
        "url_password": "://user:word@",
    }
    assert list(texts) == [rule.kind for rule in FORMAT_RULES]
    findings_df = find_secrets(
        documents(spark, enumerate(f"a {text} z" for text in texts.values()))
    )
    assert collect_spans(findings_df) == [
        (n, [(kind, 2, 2 + len(text))]) for n, (kind, text) in enumerate(texts.items())
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark):
    hex_secret = "0123456789abcdef"
    cases = {
        f"\ufeff🙂 token={hex_secret}xyz then {hex_secret}.": "\ufeff🙂 [REDACTED] then [REDACTED].",
        f"{hex_secret} é" * 700: "[REDACTED] é" * 700,
    }
    redacted_df = redact_secrets(documents(spark, [*EDGE_CASE_ROWS, *enumerate(cases)]))
    expected_df = documents(spark, [*EDGE_CASE_ROWS, *enumerate(cases.values())])
    assert (redacted_df.columns, collect_sorted_rows(redacted_df)) == (
        expected_df.columns,
        collect_sorted_rows(expected_df),
    )


def test_handles_empty_input_and_rules_without_trigrams(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
    findings_df = find_secrets(
        documents(spark, [(1, "pin 1234")]), [SecretRule("pin", r"\d{4}")]
    )
    assert collect_spans(findings_df) == [(1, [("pin", 4, 8)])]


def test_sample_scan_matches_reference_without_python_udfs(spark, sample_data):
    expected = []
    for doc_id, text in read_sample_rows(
        sample_data / "sf0.01", "documents", "doc_id", "text"
    ):
        spans = expected_spans(text)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        digest = hashlib.sha256(format_spans(spans).encode()).hexdigest()
        expected.append((doc_id, *counts, digest, format_spans(spans)))
    findings_df = secret_findings(spark, str(sample_data / "sf0.01"))
    assert collect_sorted_rows(findings_df) == sort_rows(expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(findings_df))
